"""Substring deduplication: remove passages that already appear in an earlier document.

Each sliding window of ``window`` words gets a Rabin-Karp hash. Identical windows are shuffled to the same bucket,
where all occurrences outside the document with the smallest id are marked as duplicates. Each document's duplicate
windows are then merged into maximal intervals. To limit skew, duplicates within a chunk are resolved before the
shuffle: even a passage shared by a third of the corpus emits one record per chunk, and its bucket retains only the
earliest of those.

A second hash selects the bucket, and bucket size is bounded, so the collision probability per window is about
1e-13 regardless of corpus size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotfire.llm.arrays import (
    list_offsets,
    to_list_array,
    offsets_to_row_indices,
    concat_ranges,
    reduce_rows,
    run_offsets,
)
from hotfire.llm.blocks import (
    BLOCK_SCHEMA,
    Buckets,
    RecordChunks,
    Records,
    map_texts_to_blocks,
    joined,
    get_shuffle_partitions,
    take,
)
from hotfire.llm.corpus import (
    BATCH_BYTES,
    CHUNK_BYTES,
    broadcast_if_small,
    deduplicate_by_key,
    map_batches,
    saved,
)
from hotfire.llm.spans import SPANS_TYPE, merge_ranges, span_lists
from hotfire.llm.text import Texts, iter_chunks, sequence_hashes

# A record is either an unchecked window or, if ``end`` is set, a confirmed duplicate word range.
_FIELDS = ("hash", "doc_id", "start", "end")
_BUCKET_HASH_BASE = 0xA0761D6478BD642D
_BYTES_PER_WORD = 6


def _seen_in_earlier_document(hashes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of windows whose hash also appears in a document with a smaller id."""
    order = np.argsort(hashes)
    runs = run_offsets(hashes[order])
    doc_ids = doc_ids[order]
    is_duplicate = np.zeros(len(order), bool)
    is_duplicate[
        order[
            doc_ids > np.repeat(reduce_rows(np.minimum, doc_ids, runs), np.diff(runs))
        ]
    ] = True
    return is_duplicate


def _build_window_blocks(
    chunk: pa.RecordBatch, window: int, buckets: Buckets
) -> Iterator[pa.RecordBatch]:
    words = Texts.of(chunk["text"]).words()
    doc_ids = chunk["doc_id"].to_numpy()
    counts = np.maximum(words.counts - window + 1, 0)
    flat_starts = concat_ranges(words.offsets[:-1], counts)
    rows = np.repeat(np.arange(len(counts)), counts)
    word_hashes = words.hashes()
    starts = flat_starts - words.offsets[rows]
    windows = {
        "hash": sequence_hashes(word_hashes, flat_starts, flat_starts + window),
        "doc_id": doc_ids[rows],
        "start": starts,
    }
    is_duplicate = _seen_in_earlier_document(windows["hash"], windows["doc_id"])

    flat_starts = flat_starts[~is_duplicate]
    bucket_hashes = sequence_hashes(
        word_hashes, flat_starts, flat_starts + window, _BUCKET_HASH_BASE
    )
    yield buckets.pack(bucket_hashes, take(windows, ~is_duplicate))

    positions = rows[is_duplicate] << 32 | starts[is_duplicate]
    begins, ends = merge_ranges(positions, positions + window)
    duplicates = {
        "doc_id": doc_ids[begins >> 32],
        "start": begins.astype(np.int32),
        "end": ends.astype(np.int32),
    }
    yield buckets.pack(duplicates["doc_id"], duplicates)


def _find_duplicate_intervals(texts: DataFrame, window: int) -> DataFrame:
    """Return ``doc_id`` and the merged ``intervals`` of duplicate words for each document that has any."""
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = Buckets.holding(
        text_bytes // _BYTES_PER_WORD,
        _FIELDS,
        get_shuffle_partitions(texts.sparkSession),
    )

    def mark_duplicates(chunks: RecordChunks) -> Iterator[pa.RecordBatch]:
        earliest: list[Records] = []
        for chunk in chunks:
            records = joined([*earliest, chunk])
            pending = np.flatnonzero(records["end"] == 0)
            duplicate_rows = pending[
                _seen_in_earlier_document(
                    records["hash"][pending], records["doc_id"][pending]
                )
            ]
            records["end"][duplicate_rows] = records["start"][duplicate_rows] + window
            duplicates = take(
                {name: records[name] for name in _FIELDS[1:]}, records["end"] > 0
            )
            yield buckets.pack(duplicates["doc_id"], duplicates)
            earliest = [take(records, records["end"] == 0)]

    def merge_intervals(chunks: RecordChunks) -> Iterator[pa.RecordBatch]:
        duplicates = joined(chunks)
        doc_ids, rows = np.unique(duplicates["doc_id"], return_inverse=True)
        intervals = span_lists(
            rows, duplicates["start"], duplicates["end"], len(doc_ids)
        )
        yield pa.record_batch({"doc_id": doc_ids, "intervals": intervals})

    windows = map_texts_to_blocks(
        texts,
        partial(_build_window_blocks, window=window, buckets=buckets),
        BATCH_BYTES // 2,
    )
    duplicate_blocks = buckets.each(windows, mark_duplicates, BLOCK_SCHEMA)
    return saved(
        buckets.each(
            duplicate_blocks, merge_intervals, f"doc_id long, intervals {SPANS_TYPE}"
        )
    )


def _remove_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, CHUNK_BYTES):
        texts = Texts.of(chunk["text"])
        intervals, offsets = chunk["intervals"].flatten(), list_offsets(
            chunk["intervals"]
        )
        words, rows = texts.words(), offsets_to_row_indices(offsets)
        starts, ends = (
            intervals.field(name).to_numpy() + words.offsets[rows]
            for name in ("start", "end")
        )
        next_word_starts = np.minimum(
            np.append(words.starts, len(texts.raw))[ends], texts.offsets[rows + 1]
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": texts.without(words.starts[starts], next_word_starts),
                "n_words": words.counts,
                "n_removed": reduce_rows(np.add, ends - starts, offsets),
                "intervals": to_list_array(intervals, offsets),
            }
        )


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. Windows are matched against the
    original input. A passage repeated only within the first document that contains it is kept.

    Returns one row per document: ``doc_id``, the remaining ``text`` with its original whitespace, ``n_words``
    before removal, ``n_removed``, and the removed ``intervals`` of word indices (zero-based, end-exclusive). Null
    text has no words and is returned as an empty string; text shorter than the window is unchanged. Rows with a null
    id are dropped, rows are deduplicated by id, other columns are ignored, and empty input gives an empty result.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    texts = deduplicate_by_key(docs.selectExpr("bigint(doc_id) AS doc_id", "text"))
    intervals = broadcast_if_small(
        _find_duplicate_intervals(texts, window), "2 * size(intervals)"
    )
    annotated = texts.join(intervals, "doc_id", "left")
    return map_batches(
        annotated,
        _remove_intervals,
        f"doc_id long, text string, n_words long, n_removed long, intervals {SPANS_TYPE}",
    )
