"""Prefix index for a set-similarity join over lines (Xiao, Wang, Lin and Yu, 2008).

With tokens in a global order, rarest first, two sets can be similar only if their short prefixes share a token.
An *entry* represents one token of one line's prefix, and the entries for a token form its *posting list*.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa

from hotfire.llm import arrays
from hotfire.llm.blocks import Buckets, RecordChunks, Records, take
from hotfire.llm.text import Texts

SLOT_BITS = 22
# Every line has a 128-bit bitmap. Long lines, which would saturate it, also have a 512-bit bitmap.
BITMAP_COLUMNS = ("bits0", "bits1")
_WIDE_BITMAP_COLUMNS = tuple(f"wide{word}" for word in range(8))
_WIDE_BITMAP_MIN_SIZE = 192
FIELDS = (
    "token",
    "doc_id",
    "line_no",
    "size",
    "position",
    "set_hash",
    "spread",
    *BITMAP_COLUMNS,
    *_WIDE_BITMAP_COLUMNS,
)

# Search result kinds: a duplicate of an earlier line, a candidate pair, an entry whose search is incomplete,
# or another entry in the same posting list as an incomplete one.
COPY, CANDIDATE, UNFINISHED, LISTED = range(4)
ENTRY_COLUMNS = ("token", "doc_id", "line_no", "size", "position", *BITMAP_COLUMNS)
_RESULT_COLUMNS = ("kind", *ENTRY_COLUMNS, "other_doc_id", "other_line_no", "distance")
RESULT_SCHEMA = ", ".join(f"{name} long" for name in _RESULT_COLUMNS)

_MAX_INITIAL_CANDIDATES = 2
_PAIRS_PER_BATCH = 1 << 18
_MIN_SALTED_LIST_LENGTH = 32


@dataclass(frozen=True)
class JaccardBounds:
    """Filter bounds for a Jaccard threshold of ``top / bottom``. Methods accept NumPy arrays or Spark columns."""

    top: int
    bottom: int

    def suffices(self, overlap, size, other_size):
        """Return whether two sets that share ``overlap`` tokens meet the threshold."""
        return (self.top + self.bottom) * overlap >= self.top * (size + other_size)

    def allows(self, difference, size, other_size):
        """Return whether two sets with a symmetric difference of ``difference`` tokens meet the threshold."""
        return (self.top + self.bottom) * difference <= (self.bottom - self.top) * (
            size + other_size
        )

    def smallest_partner(self, size):
        """Return the minimum size of a similar set (the length filter), before rounding up."""
        return size * self.top / self.bottom

    def largest_partner(self, size, position):
        """Return the maximum size of a similar set that shares no token before ``position``, before rounding down."""
        return (size - position) * (self.top + self.bottom) / self.top - size


def hashes_to_slots(token_hashes: np.ndarray) -> np.ndarray:
    """Map token hashes to counter slots. Collisions only inflate counts; the join is exact for any fixed order."""
    return (token_hashes >> 64 - SLOT_BITS).view(np.int64)


def frequency_ranks(counts: np.ndarray) -> np.ndarray:
    """Quantise slot counts to one-byte log-scale ranks. Rank 0 means that no token in the slot occurs twice."""
    return np.minimum(np.ceil(6 * np.log2(np.maximum(counts, 1))), 255).astype(np.uint8)


def _ordered_token_sets(
    chunk: pa.RecordBatch, ranks: np.ndarray
) -> tuple[Records, np.ndarray, np.ndarray]:
    """Return records for the non-blank lines, their distinct tokens (rarest first) and per-line token offsets."""
    texts = Texts.of(chunk["text"]).lowered()
    words, breaks = texts.words(), texts.line_breaks()
    word_counts = np.diff(np.searchsorted(words.starts, breaks))
    non_blank = np.flatnonzero(word_counts)
    first_lines = np.searchsorted(breaks, texts.offsets)
    rows = arrays.offsets_to_row_indices(first_lines)[non_blank]

    tokens = words.hashes()
    line_bits = max(len(non_blank), 1).bit_length()
    line_idx = np.repeat(np.arange(len(non_blank)), word_counts[non_blank])
    rank_keys = ranks[hashes_to_slots(tokens)].astype(np.uint64) << 56 | tokens >> 8
    order = np.argsort(
        keys := line_idx.view(np.uint64) << 64 - line_bits | rank_keys >> line_bits
    )
    distinct = arrays.is_run_start(keys[order])
    if (arrays.is_run_start(tokens[order]) & ~distinct).any():
        # Two tokens in a line collided on the packed 64-bit sort key, so fall back to a full sort.
        order = np.lexsort((tokens, rank_keys, line_idx))
        distinct = arrays.is_run_start(line_idx, tokens[order])
    tokens = tokens[order[distinct]]
    offsets = arrays.run_offsets(line_idx[distinct])

    lines = {
        "doc_id": chunk["doc_id"].to_numpy()[rows],
        "line_no": non_blank - first_lines[rows],
        "size": np.diff(offsets),
        "set_hash": arrays.reduce_rows(np.add, tokens, offsets),
    }
    wide_bitmaps = arrays.parity_bitmaps(tokens, offsets, len(_WIDE_BITMAP_COLUMNS)).T
    lines |= {
        name: np.bitwise_xor.reduce(wide_bitmaps[word::2])
        for word, name in enumerate(BITMAP_COLUMNS)
    }
    return (
        lines | dict(zip(_WIDE_BITMAP_COLUMNS, wide_bitmaps, strict=True)),
        tokens,
        offsets,
    )


def build_prefix_blocks(
    chunk: pa.RecordBatch, ranks: np.ndarray, jaccard: JaccardBounds, buckets: Buckets
) -> Iterator[pa.RecordBatch]:
    """Yield the prefix entries for a chunk's lines, partitioned into buckets by token.

    A line whose token set occurs earlier in the chunk emits only a record of size 0. A posting list that would skew
    its bucket is salted: each chunk sends its entries to a salted bucket, and only its earliest to the unsalted one.
    """
    lines, tokens, offsets = _ordered_token_sets(chunk, ranks)
    line_order = np.lexsort((lines["line_no"], lines["doc_id"]))
    is_first = np.zeros(len(line_order), bool)
    is_first[np.unique(lines["set_hash"][line_order], return_index=True)[1]] = True
    duplicates = take(
        {name: lines[name] for name in ("doc_id", "line_no")}, line_order[~is_first]
    )
    yield buckets.pack(duplicates["doc_id"], duplicates)

    indexed_lines = line_order[is_first]
    sizes = lines["size"][indexed_lines]
    prefix_lengths = (
        sizes - np.ceil(jaccard.smallest_partner(sizes)).astype(np.int64) + 1
    )
    line_idx, token_idx = np.repeat(
        indexed_lines, prefix_lengths
    ), arrays.concat_ranges(offsets[indexed_lines], prefix_lengths)
    is_repeated = ranks[hashes_to_slots(tokens[token_idx])] > 0
    line_idx, token_idx = line_idx[is_repeated], token_idx[is_repeated]

    keys = tokens[token_idx]
    unique_keys, key_counts = np.unique(keys, return_counts=True)
    is_salted = np.isin(
        keys,
        unique_keys[
            key_counts > max(_MIN_SALTED_LIST_LENGTH, len(keys) // buckets.count)
        ],
    )
    earliest = np.flatnonzero(is_salted)[
        np.unique(keys[is_salted], return_index=True)[1]
    ]
    salt = arrays.mix64(chunk["doc_id"].to_numpy()[:1] ^ 1)
    partition_keys = np.append(np.where(is_salted, keys ^ salt, keys), keys[earliest])
    line_idx, token_idx, is_salted = (
        np.append(values, values[earliest])
        for values in (line_idx, token_idx, is_salted)
    )

    entries = {
        "token": tokens[token_idx].astype(np.uint32),
        "position": token_idx - offsets[line_idx],
        "spread": is_salted,
    }
    is_wide = lines["size"][line_idx] >= _WIDE_BITMAP_MIN_SIZE
    narrow_lines = {
        name: values
        for name, values in lines.items()
        if name not in _WIDE_BITMAP_COLUMNS
    }
    yield buckets.pack(
        partition_keys[is_wide], take(entries, is_wide) | take(lines, line_idx[is_wide])
    )
    yield buckets.pack(
        partition_keys[~is_wide],
        take(entries, ~is_wide) | take(narrow_lines, line_idx[~is_wide]),
    )


def _filter_pairs(
    entries: Records, later: np.ndarray, earlier: np.ndarray, jaccard: JaccardBounds
) -> Records:
    """Return the entry pairs that are correctly ordered and pass the bitmap and positional filters."""
    size = entries["size"]
    doc_id = entries["doc_id"]
    line_no = entries["line_no"]

    def hamming_distance(bitmap_columns: tuple[str, ...]) -> np.ndarray:
        words = (entries[name].view(np.uint64) for name in bitmap_columns)
        return sum(
            np.bitwise_count(word[later] ^ word[earlier]).astype(np.int64)
            for word in words
        )

    is_close = jaccard.allows(
        hamming_distance(BITMAP_COLUMNS), size[later], size[earlier]
    )
    later, earlier = later[is_close], earlier[is_close]
    distances = np.where(
        np.minimum(size[later], size[earlier]) >= _WIDE_BITMAP_MIN_SIZE,
        hamming_distance(_WIDE_BITMAP_COLUMNS),
        hamming_distance(BITMAP_COLUMNS),
    )
    same_doc = doc_id[earlier] == doc_id[later]
    passed = np.where(
        same_doc, line_no[earlier] < line_no[later], doc_id[earlier] < doc_id[later]
    )
    passed &= jaccard.suffices(
        size[earlier] - entries["position"][earlier], size[later], size[earlier]
    )
    passed &= jaccard.allows(distances, size[later], size[earlier])
    return take({"later": later, "earlier": earlier, "distance": distances}, passed)


def _find_candidates(
    entries: Records, jaccard: JaccardBounds
) -> tuple[list[Records], np.ndarray]:
    """Return the first few candidate pairs for each entry, and a mask of the entries that have more."""
    keys = entries["token"] << 31 | entries["size"]
    size = entries["size"]
    min_size = np.ceil(jaccard.smallest_partner(size)).astype(np.int64)
    max_size = np.minimum(
        jaccard.largest_partner(size, entries["position"]), (1 << 31) - 1
    ).astype(np.int64)
    cursor = np.searchsorted(keys, keys - size + min_size)
    stop = np.searchsorted(keys, keys - size + max_size, "right")

    pairs = []
    candidate_counts = np.zeros(len(keys), np.int64)
    step = 32
    while len(
        active_rows := np.flatnonzero(
            (cursor < stop) & (candidate_counts <= _MAX_INITIAL_CANDIDATES)
        )
    ):
        widths = np.minimum(stop[active_rows] - cursor[active_rows], step)
        for batch_slice in arrays.bounded_slices(widths, _PAIRS_PER_BATCH):
            rows = active_rows[batch_slice]
            width = widths[batch_slice]
            new_pairs = _filter_pairs(
                entries,
                np.repeat(rows, width),
                arrays.concat_ranges(cursor[rows], width),
                jaccard,
            )
            new_pairs = take(
                new_pairs, np.lexsort((new_pairs["distance"], new_pairs["later"]))
            )
            runs = arrays.run_offsets(new_pairs["later"])
            matched_rows = new_pairs["later"][runs[:-1]]
            pairs.append(
                take(
                    new_pairs,
                    arrays.concat_ranges(candidate_counts[matched_rows], np.diff(runs))
                    < _MAX_INITIAL_CANDIDATES,
                )
            )
            candidate_counts[matched_rows] += np.diff(runs)
        cursor[active_rows] += widths
        step *= 2
    return pairs, candidate_counts > _MAX_INITIAL_CANDIDATES


def _to_result_batch(kind: int | np.ndarray, records: Records) -> pa.RecordBatch:
    zeros = np.zeros(len(records["doc_id"]), np.int64)
    records = records | {"kind": zeros + kind}
    return pa.record_batch({name: records.get(name, zeros) for name in _RESULT_COLUMNS})


def search(portions: RecordChunks, jaccard: JaccardBounds) -> Iterator[pa.RecordBatch]:
    """Yield ``RESULT_SCHEMA`` batches for one bucket. If it spans several chunks, treat all posting lists as split."""
    first_chunks = list(islice(portions, 2))
    for records in chain(first_chunks, portions):
        yield _search_chunk(
            records | {"spread": records["spread"] | (len(first_chunks) > 1)}, jaccard
        )


def _search_chunk(records: Records, jaccard: JaccardBounds) -> pa.RecordBatch:
    def select_line_keys(
        source: Records, selector: np.ndarray, prefix: str = ""
    ) -> Records:
        return {prefix + name: source[name][selector] for name in ("doc_id", "line_no")}

    results = [_to_result_batch(COPY, select_line_keys(records, records["size"] == 0))]
    keys = records["token"] << 31 | records["size"]
    order = np.lexsort(
        (records["line_no"], records["doc_id"], records["set_hash"], keys)
    )
    entries = take(records, order[records["size"][order] > 0])
    split_tokens = entries["token"][entries["spread"] > 0]

    is_first = arrays.is_run_start(
        entries["token"], entries["size"], entries["set_hash"]
    )
    is_duplicate = (
        ~is_first
        & arrays.is_run_start(entries["doc_id"], entries["line_no"])
        & (entries["position"] == 0)
    )
    results.append(_to_result_batch(COPY, select_line_keys(entries, is_duplicate)))
    entries = take(entries, is_first)

    pairs, is_unfinished = _find_candidates(entries, jaccard)
    for pair_batch in pairs:
        pair_keys = select_line_keys(entries, pair_batch["later"]) | select_line_keys(
            entries, pair_batch["earlier"], "other_"
        )
        results.append(
            _to_result_batch(
                CANDIDATE, pair_keys | {"distance": pair_batch["distance"]}
            )
        )
    is_unfinished |= np.isin(entries["token"], split_tokens)
    in_unfinished_list = np.isin(entries["token"], entries["token"][is_unfinished])
    results.append(
        _to_result_batch(
            np.where(is_unfinished, UNFINISHED, LISTED)[in_unfinished_list],
            take(entries, in_unfinished_list),
        )
    )
    return pa.concat_batches(results)
