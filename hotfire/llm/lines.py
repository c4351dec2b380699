"""Remove near-duplicate lines using an exact set-similarity join.

One match with an earlier line is enough to remove a line, so the join never enumerates all pairs in a large group:

1. The prefix index (``line_index``) reports duplicate word sets, and the first few candidates for all other lines.
2. Each line's best candidate is verified against the actual words. This resolves nearly all lines.
3. Only the unresolved lines are verified against all of their candidates.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotfire.llm import arrays, line_index
from hotfire.llm.blocks import Buckets, map_texts_to_blocks, get_shuffle_partitions
from hotfire.llm.corpus import (
    BATCH_BYTES,
    CHUNK_BYTES,
    WorkerCached,
    broadcast_if_small,
    as_nondeterministic,
    deduplicate_by_key,
    map_batches,
    saved,
    sum_arrays,
)
from hotfire.llm.line_index import JaccardBounds
from hotfire.llm.text import Texts, iter_chunks, to_bytes_list

_LINE_KEY = ["doc_id", "line_no"]
_OTHER_LINE_KEY = ["other_doc_id", "other_line_no"]


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
    counts = np.zeros(1 << line_index.SLOT_BITS, np.int64)
    for chunk in iter_chunks(batches, CHUNK_BYTES):
        np.add.at(
            counts,
            line_index.hashes_to_slots(
                Texts.of(chunk["text"]).lowered().words().hashes()
            ),
            1,
        )
    return {"tokens": counts} if counts.any() else {}


def _search_index(texts: DataFrame, jaccard: JaccardBounds) -> DataFrame:
    spark = texts.sparkSession
    counts = sum_arrays(texts.select("text"), _count_tokens).get("tokens", np.zeros(1))
    ranks = WorkerCached(spark, line_index.frequency_ranks(counts))
    buckets = Buckets.holding(
        counts.sum(), line_index.FIELDS, get_shuffle_partitions(spark)
    )
    entries = map_texts_to_blocks(
        texts,
        lambda chunk: line_index.build_prefix_blocks(
            chunk, ranks.get(), jaccard, buckets
        ),
        BATCH_BYTES,
    )
    search = partial(line_index.search, jaccard=jaccard)
    return saved(buckets.each(entries, search, line_index.RESULT_SCHEMA))


def _group_lines_by_document(lines: DataFrame) -> DataFrame:
    grouped = lines.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("line_no")).alias("line_nos")
    )
    return broadcast_if_small(saved(grouped), "size(line_nos)")


def _extract_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = pc.split_pattern(batch["text"], "\n")
        line_nos = batch["line_nos"].flatten()
        rows = arrays.offsets_to_row_indices(arrays.list_offsets(batch["line_nos"]))
        selected_lines = lines.flatten().take(
            arrays.list_offsets(lines)[rows] + line_nos.to_numpy()
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "line_no": line_nos,
                "line": selected_lines,
            }
        )


def _matched(pairs: DataFrame, texts: DataFrame, jaccard: JaccardBounds) -> DataFrame:
    """Return the key of the later line in each pair whose word sets meet the Jaccard threshold."""

    def is_similar(line: bytes, other_line: bytes) -> bool:
        words = set(line.lower().split())
        other_words = set(other_line.lower().split())
        return jaccard.suffices(len(words & other_words), len(words), len(other_words))

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            match_flags = map(
                is_similar,
                to_bytes_list(batch["line"]),
                to_bytes_list(batch["other_line"]),
            )
            yield batch.select(_LINE_KEY).filter(pa.array(match_flags, pa.bool_()))

    pairs = saved(pairs.select(*_LINE_KEY, *_OTHER_LINE_KEY))
    if pairs.isEmpty():
        return pairs.select(_LINE_KEY)
    candidate_docs = texts.join(
        _group_lines_by_document(
            pairs.select(_LINE_KEY).union(pairs.select(_OTHER_LINE_KEY)).distinct()
        ),
        "doc_id",
    )
    line_texts = saved(
        map_batches(
            candidate_docs, _extract_lines, "doc_id long, line_no long, line string"
        )
    )
    pairs_with_text = pairs.join(line_texts, _LINE_KEY).join(
        line_texts.toDF(*_OTHER_LINE_KEY, "other_line"), _OTHER_LINE_KEY
    )
    return saved(
        map_batches(
            pairs_with_text.select(*_LINE_KEY, "line", "other_line"),
            verify_pairs,
            "doc_id long, line_no long",
        )
    )


def _size_bucket(size: Column) -> Column:
    """Bucket sizes on a log scale. Small sizes get a bucket each; larger sizes a few per cent apart share one."""
    return F.floor(32 * F.ln(size))


def _join_remaining_candidates(
    unfinished: DataFrame, entries: DataFrame, jaccard: JaccardBounds
) -> DataFrame:
    """Find all candidates for ``unfinished`` entries, using the index filters in a join that Spark splits on skew."""
    size = F.col("size")
    other_size = F.col("other_size")
    min_size = jaccard.smallest_partner(size)
    max_size = jaccard.largest_partner(size, F.col("position"))
    size_buckets = F.sequence(
        _size_bucket(F.ceil(min_size)), _size_bucket(F.floor(max_size))
    )
    other_entries = entries.select(
        "token",
        *(F.col(name).alias(f"other_{name}") for name in line_index.ENTRY_COLUMNS[1:]),
    )
    distance = sum(
        F.expr(f"bit_count({name} ^ other_{name})")
        for name in line_index.BITMAP_COLUMNS
    )
    return (
        unfinished.select(
            *line_index.ENTRY_COLUMNS, F.explode(size_buckets).alias("size_class")
        )
        .join(
            other_entries.withColumn("size_class", _size_bucket(other_size)),
            ["token", "size_class"],
        )
        .filter(other_size.between(min_size, max_size))
        .filter(
            "other_doc_id < doc_id OR other_doc_id = doc_id AND other_line_no < line_no"
        )
        .filter(
            jaccard.suffices(other_size - F.col("other_position"), size, other_size)
        )
        .filter(jaccard.allows(distance, size, other_size))
        .select(*_LINE_KEY, *_OTHER_LINE_KEY)
    )


def _find_duplicate_lines(texts: DataFrame, jaccard: JaccardBounds) -> DataFrame:
    """Return ``doc_id`` and ``line_no`` for every line similar to an earlier one. A line may appear more than once."""
    results = _search_index(texts, jaccard)
    kind = F.col("kind")
    candidates = results.filter(kind == line_index.CANDIDATE)
    best_candidates = candidates.groupBy(_LINE_KEY).agg(
        F.min(F.struct("distance", *_OTHER_LINE_KEY)).alias("best")
    )
    matched = _matched(best_candidates.select(*_LINE_KEY, "best.*"), texts, jaccard)
    confirmed_duplicates = (
        results.filter(kind == line_index.COPY).select(_LINE_KEY).union(matched)
    )

    possible_duplicates = results.filter(
        kind.isin(line_index.CANDIDATE, line_index.UNFINISHED)
    )
    unresolved = saved(
        possible_duplicates.join(confirmed_duplicates, _LINE_KEY, "anti")
    )
    entries = results.filter(kind.isin(line_index.UNFINISHED, line_index.LISTED))
    remaining_pairs = _join_remaining_candidates(
        unresolved.filter(kind == line_index.UNFINISHED), entries, jaccard
    )
    remaining_pairs = remaining_pairs.union(
        unresolved.filter(kind == line_index.CANDIDATE).select(
            *_LINE_KEY, *_OTHER_LINE_KEY
        )
    )
    return confirmed_duplicates.union(
        _matched(remaining_pairs.distinct(), texts, jaccard)
    )


def _remove_lines(texts: pa.Array, line_nos: pa.Array) -> pa.Array:
    lines = pc.split_pattern(texts, "\n")
    removed_offsets = arrays.list_offsets(line_nos)
    offsets = arrays.list_offsets(lines)
    keep_mask = np.ones(offsets[-1], bool)
    keep_mask[
        offsets[arrays.offsets_to_row_indices(removed_offsets)]
        + line_nos.flatten().to_numpy()
    ] = False
    joined = pc.binary_join(
        arrays.to_list_array(
            lines.flatten().filter(keep_mask), offsets - removed_offsets
        ),
        "\n",
    )
    return pc.if_else(texts.is_valid(), joined, None)


def remove_similar_lines(
    docs: DataFrame, threshold: float = 0.8, report: str = "removed_lines"
) -> DataFrame:
    """Remove every line whose word set has a Jaccard similarity of at least ``threshold`` with an earlier line.

    Lines are split on line feeds and ordered by ``doc_id``, then by line number. Words are split on ASCII
    whitespace, with A to Z lowercased. Lines are compared against the original input, so a removed line can still
    cause later ones to be removed. Identical sets are detected by a 64-bit hash; all other matches are verified
    against the actual words.

    Returns one row per document with all its columns, the remaining lines as ``text``, and the zero-based numbers
    of the removed lines in the column ``report``, replacing any existing column of that name. Blank lines and null
    texts are preserved. Rows with a null id are dropped, rows are deduplicated by id, and empty input produces an
    empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    jaccard = JaccardBounds(
        *Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
    )
    docs = deduplicate_by_key(docs).drop(report)
    duplicate_lines = _find_duplicate_lines(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text"), jaccard
    )
    annotated = docs.join(
        _group_lines_by_document(duplicate_lines).toDF("doc_id", report),
        "doc_id",
        "left",
    )
    annotated = annotated.select(
        docs["*"], F.coalesce(report, F.array().cast("array<long>")).alias(report)
    )
    return annotated.withColumn(
        "text",
        as_nondeterministic(F.arrow_udf(_remove_lines, "string"))("text", report),
    )
