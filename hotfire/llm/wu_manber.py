"""Wu-Manber (1994) multi-pattern matching over words instead of characters."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hotfire.llm.arrays import bounded_slices, mix64, concat_ranges
from hotfire.llm.text import Words

_WORDS_PER_CURSOR = 128
_COMPARISONS_PER_BATCH = 1 << 18


class _SearchTables:
    """The shift table and suffix buckets for the first ``length`` words of a group of patterns."""

    def __init__(
        self,
        hashes: np.ndarray,
        starts: np.ndarray,
        pattern_ids: np.ndarray,
        length: int,
    ):
        self.length = length
        self.block = min(3, (length + 1) // 2)
        self.bits = min(24, max(12, (len(pattern_ids) * length * 8).bit_length()))
        self.shifts = np.full(
            1 << self.bits, min(length - self.block + 1, 255), np.uint8
        )
        for shift in reversed(range(self.shifts[0])):
            blocks = self._block_hashes(hashes, starts + length - 1 - shift)
            self.shifts[blocks >> 64 - self.bits] = shift
        order = np.argsort(blocks)
        self.suffixes = blocks[order]
        self.patterns = pattern_ids[order]

    def _block_hashes(
        self, hashes: np.ndarray, end_positions: np.ndarray
    ) -> np.ndarray:
        blocks = hashes[end_positions]
        for offset in range(1, self.block):
            blocks = mix64(blocks) + hashes[end_positions - offset]
        return blocks

    def _stops(self, hashes: np.ndarray) -> np.ndarray:
        """Return the scanned word positions with a zero shift. The scan is vectorised, with one cursor per segment."""
        cursors = np.arange(self.length - 1, len(hashes), _WORDS_PER_CURSOR)
        limits = np.minimum(cursors + _WORDS_PER_CURSOR, len(hashes))
        hits = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._block_hashes(hashes, cursors) >> 64 - self.bits]
            hits.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(hits)

    def candidates(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate matches from the suffix buckets as (start positions, pattern ids)."""
        hits = self._stops(hashes)
        suffixes = self._block_hashes(hashes, hits)
        bucket_starts = np.searchsorted(self.suffixes, suffixes)
        bucket_sizes = np.searchsorted(self.suffixes, suffixes, "right") - bucket_starts
        for batch in bounded_slices(bucket_sizes, _COMPARISONS_PER_BATCH):
            positions = np.repeat(hits[batch] - self.length + 1, bucket_sizes[batch])
            yield positions, self.patterns[
                concat_ranges(bucket_starts[batch], bucket_sizes[batch])
            ]


class WuManber:
    """Matches the patterns defined by word offsets ``starts`` and ``lengths`` in ``source``.

    A table's maximum shift is bounded by its shortest pattern, so patterns of very different lengths use
    separate tables.
    """

    def __init__(self, source: Words, starts: np.ndarray, lengths: np.ndarray):
        self.words = source.strings()
        self.starts = starts
        self.lengths = lengths
        hashes = source.hashes()
        length_tiers = np.log2(lengths).astype(np.int64)
        pattern_groups = (
            np.flatnonzero(length_tiers == tier) for tier in np.unique(length_tiers)
        )
        self._tables = [
            _SearchTables(hashes, starts[ids], ids, int(lengths[ids].min()))
            for ids in pattern_groups
        ]

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and pattern id of every match. Matches may overlap but never span two texts."""
        hashes = words.hashes()
        strings = words.strings()
        matches = [np.empty((2, 0), np.int64)]
        for tables in self._tables:
            for positions, pattern_ids in tables.candidates(hashes):
                in_bounds = (
                    positions + self.lengths[pattern_ids]
                    <= words.offsets[np.searchsorted(words.offsets, positions, "right")]
                )
                matches.append(
                    self._confirmed(
                        strings, positions[in_bounds], pattern_ids[in_bounds]
                    )
                )
        positions, pattern_ids = np.concatenate(matches, axis=1)
        return positions, pattern_ids

    def _confirmed(
        self, strings: pa.Array, positions: np.ndarray, pattern_ids: np.ndarray
    ) -> np.ndarray:
        for word_index in range(self.lengths[pattern_ids].max(initial=0)):
            offsets = np.minimum(word_index, self.lengths[pattern_ids] - 1)
            is_match = pc.equal(
                strings.take(positions + offsets),
                self.words.take(self.starts[pattern_ids] + offsets),
            )
            is_match = is_match.to_numpy(zero_copy_only=False)
            positions = positions[is_match]
            pattern_ids = pattern_ids[is_match]
        return np.stack([positions, pattern_ids])
