"""Detect passages from evaluation benchmarks in documents.

The benchmark is broadcast to avoid shuffling the documents. A benchmark larger than ``shard_bytes`` is
hash-partitioned into shards based on measured size, and the documents are scanned once per shard.
"""

import uuid
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotfire.llm import arrays
from hotfire.llm.corpus import (
    WorkerCached,
    deduplicate_by_key,
    saved,
    make_text_udf,
    without,
)
from hotfire.llm.spans import SPANS_TYPE, span_lists
from hotfire.llm.text import LETTERS_AND_DIGITS, Texts, Words, sequence_hashes
from hotfire.llm.wu_manber import WuManber
from hotfire.operators.frames import union_all

_HITS_SCHEMA = f"n_words long, spans {SPANS_TYPE}, item_ids array<string>"


def _split_words(strings: pa.Array) -> Words:
    return Texts.of(strings).lowered().words(LETTERS_AND_DIGITS)


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique(left << 32 | right)
    return pairs >> 32, pairs & 0xFFFFFFFF


@dataclass(frozen=True)
class _BenchmarkShard:
    """A shard of benchmark items. Its search index is built lazily on each worker."""

    item_ids: pa.Array
    texts: pa.Array
    window: int

    @cached_property
    def _index(self) -> tuple[WuManber, np.ndarray, np.ndarray]:
        """Build a matcher for the distinct word windows, and an inverted index (items, offsets) keyed by window."""
        words = _split_words(self.texts)
        counts = np.where(
            words.counts > 0, np.maximum(words.counts - self.window + 1, 1), 0
        )
        starts = arrays.concat_ranges(words.offsets[:-1], counts)
        items = np.repeat(np.arange(len(counts)), counts)
        lengths = np.minimum(words.counts, self.window)[items]
        hashes = sequence_hashes(words.hashes(), starts, starts + lengths)
        _, first_indices, patterns = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        patterns, items = _distinct_pairs(patterns, items)
        return (
            WuManber(words, starts[first_indices], lengths[first_indices]),
            items,
            arrays.run_offsets(patterns),
        )

    def hits(self, strings: pa.Array) -> pa.StructArray:
        """Return the benchmark matches in each text as a ``_HITS_SCHEMA`` struct."""
        matcher, items, item_offsets = self._index
        words = _split_words(strings)
        positions, patterns = matcher.find(words)
        rows = np.searchsorted(words.offsets, positions, "right") - 1
        starts = positions - words.offsets[rows]
        spans = span_lists(
            rows, starts, starts + matcher.lengths[patterns], len(strings)
        )

        rows, patterns = _distinct_pairs(rows, patterns)
        n_items = item_offsets[patterns + 1] - item_offsets[patterns]
        rows, hit_items = _distinct_pairs(
            np.repeat(rows, n_items),
            items[arrays.concat_ranges(item_offsets[patterns], n_items)],
        )
        item_ids = arrays.to_list_array(
            self.item_ids.take(hit_items),
            np.searchsorted(rows, np.arange(len(strings) + 1)),
        )
        return arrays.to_struct_array(
            n_words=words.counts, spans=spans, item_ids=item_ids
        )


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Split the benchmark into shards of at most ``shard_bytes``, not counting each shard's largest item."""
    items = (
        benchmark.selectExpr("string(item_id) AS item_id", "text")
        .filter("text IS NOT NULL")
        .distinct()
    )
    item_bytes, n_shards = (
        F.octet_length("text") + F.coalesce(F.octet_length("item_id"), F.lit(0)),
        1,
    )
    while True:
        shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
        shard_sizes = items.groupBy(shard_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("size")
        )
        max_size = shard_sizes.agg(F.max("size")).first()[0] or 0
        if max_size <= shard_bytes:
            return [items.filter(shard_id == i) for i in range(n_shards)]
        n_shards = n_shards * max_size // shard_bytes + 1


def _find_hits(items: DataFrame, window: int) -> Column:
    """Match benchmark items against the ``text`` column and return a ``_HITS_SCHEMA`` struct column."""
    if window < 1:
        raise ValueError("A window needs at least one word.")
    item_ids, item_texts = (
        column.combine_chunks() for column in items.toArrow().columns
    )
    shard = WorkerCached(
        items.sparkSession, _BenchmarkShard(item_ids, item_texts, window)
    )
    return make_text_udf(lambda strings: shard.get().hits(strings), _HITS_SCHEMA)(
        "text"
    )


def _count_span_words(spans: Column) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def _is_contaminated(n_hit: Column, n_words: Column, min_percent: int) -> Column:
    return (n_hit > 0) & (100 * n_hit >= min_percent * n_words)


def _merge_spans(spans: pa.Array) -> pa.Array:
    starts, ends = (spans.flatten().field(name).to_numpy() for name in ("start", "end"))
    return span_lists(
        arrays.offsets_to_row_indices(arrays.list_offsets(spans)),
        starts,
        ends,
        len(spans),
    )


def _compute_contamination(
    texts: DataFrame, shards: list[DataFrame], window: int, min_percent: int
) -> DataFrame:
    shard_hits = (
        texts.select("doc_id", _find_hits(shard, window).alias("hits")).select(
            "doc_id", "hits.*"
        )
        for shard in shards
    )
    if len(shards) == 1:
        [hits] = shard_hits
    else:
        agg_exprs = (
            F.flatten(F.collect_list(name)).alias(name)
            for name in ("spans", "item_ids")
        )
        hits = (
            union_all(map(saved, shard_hits))
            .groupBy("doc_id", "n_words")
            .agg(*agg_exprs)
        )
        hits = hits.withColumn("spans", F.arrow_udf(_merge_spans, SPANS_TYPE)("spans"))
    item_ids = F.sort_array(F.array_distinct(F.array_compact("item_ids"))).alias(
        "item_ids"
    )
    hit_counts = hits.select(
        "doc_id",
        "n_words",
        "spans",
        _count_span_words(F.col("spans")).alias("n_hit"),
        item_ids,
    )
    return hit_counts.withColumn(
        "contaminated", _is_contaminated(F.col("n_hit"), F.col("n_words"), min_percent)
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Find the document spans that match ``window`` consecutive words of any benchmark item.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A to Z lowercased. An item shorter than ``window`` counts as one window, an item with no words
    matches nothing, and an item with a null id is matched but omitted from ``item_ids``.

    Returns one row per document: ``doc_id``, ``n_words``, the matched ``spans`` (zero-based word indices, end
    exclusive), the matched word count ``n_hit``, the distinct ``item_ids`` as sorted strings, and ``contaminated``,
    which is true if ``n_hit`` is positive and at least ``min_percent`` percent of ``n_words``. A null text has no
    words. Rows with a null id are dropped, rows are deduplicated by id, other columns are ignored, and empty input
    produces an empty result.
    """
    return _compute_contamination(
        deduplicate_by_key(docs.select("doc_id", "text")),
        _shard_benchmark(benchmark, shard_bytes),
        window,
        min_percent,
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Drop the documents that ``find_contamination`` flags as contaminated, preserving all columns.

    With a single-shard benchmark this is a filter: the texts are scanned once without a shuffle, however many are
    dropped. Texts with no words are kept, rows with a null id are dropped, rows are deduplicated by id, and empty
    input produces an empty result.
    """
    docs = deduplicate_by_key(docs)
    shards = _shard_benchmark(benchmark, shard_bytes)
    if len(shards) > 1:
        return without(
            docs,
            _compute_contamination(docs, shards, window, min_percent).filter(
                "contaminated"
            ),
        )
    temp_col = f"hits_{uuid.uuid4().hex}"
    contaminated = _is_contaminated(
        _count_span_words(F.col(temp_col)["spans"]),
        F.col(temp_col)["n_words"],
        min_percent,
    )
    return (
        docs.withColumn(temp_col, _find_hits(shards[0], window))
        .filter(~contaminated)
        .drop(temp_col)
    )
