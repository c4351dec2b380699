"""Cache token ids per word, since most words in a corpus are repeats and tokenization is slow."""

from collections.abc import Callable
from dataclasses import replace
from itertools import chain

import numpy as np
import pyarrow as pa

from hotfire.llm.arrays import (
    LOW_BYTE_MASKS,
    hash_bucket,
    sliding_uint64_view,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
)
from hotfire.llm.text import Words, to_bytes_list

_WORDS_PER_BATCH = 4096
_KEY_PARTS = 3
_MAX_CACHED_WORD_BYTES = 8 * _KEY_PARTS - 1


def _build_cache_keys(words: Words) -> np.ndarray:
    """Pack each word's leading bytes into a column of ``_KEY_PARTS`` uint64s, with its length in the last byte."""
    uint64_view = sliding_uint64_view(words.raw)
    lengths = words.ends - words.starts
    keys = np.zeros((_KEY_PARTS, len(lengths)), np.uint64)
    prefix_lengths = np.minimum(lengths, _MAX_CACHED_WORD_BYTES)
    for i, key_part in enumerate(keys):
        rows = np.flatnonzero(prefix_lengths > 8 * i) if i else slice(None)
        key_part[rows] = (
            uint64_view[words.starts[rows] + 8 * i]
            & LOW_BYTE_MASKS[np.minimum(prefix_lengths[rows] - 8 * i, 8)]
        )
    keys[-1] |= np.minimum(lengths, 255).view(np.uint64) << 56
    return keys


class WordCache:
    """Caches the token ids of up to ``capacity`` short words. ``encode`` returns each word's ids as packed int32 bytes.

    Each word hashes to a single slot, and occupied slots are not overwritten. Entries store the full word, so a hash
    collision causes a cache miss and never returns incorrect ids.
    """

    def __init__(
        self, encode: Callable[[list[bytes]], list[bytes]], capacity: int = 1_250_000
    ):
        self._encode = encode
        self._slots = np.zeros(4 * capacity, np.int32)
        # Each entry holds a key and the packed (offset, count) of its ids in the pool. Entry 0 marks an empty slot.
        self._entries = np.zeros((capacity, _KEY_PARTS + 1), np.uint64)
        self._n_entries = 1
        self._pool = np.zeros(6 * capacity, np.int32)
        self._n_ids = 0

    def encode(self, words: Words) -> pa.ListArray:
        """Return the token ids of each text."""
        self._make_room()
        keys = _build_cache_keys(words)
        slots = hash_bucket(
            keys[0] + 0x9E3779B97F4A7C15 * keys[1] + 0xD6E8FEB86659FD93 * keys[2],
            len(self._slots),
        )
        *cached_keys, spans = self._entries.take(self._slots.take(slots), axis=0).T
        misses = np.flatnonzero(
            np.logical_or.reduce(
                [part != cached for part, cached in zip(keys, cached_keys, strict=True)]
            )
        )

        missed_words = (
            replace(words, starts=words.starts[misses], ends=words.ends[misses])
            .strings()
            .dictionary_encode()
        )
        new_spans = self._add_to_pool(to_bytes_list(missed_words.dictionary))
        codes = missed_words.indices.to_numpy()
        spans[misses] = new_spans[codes]
        unique_misses = np.empty(len(new_spans), np.int64)
        unique_misses[codes] = misses
        is_cacheable = (words.ends - words.starts)[
            unique_misses
        ] <= _MAX_CACHED_WORD_BYTES
        to_insert = unique_misses[
            is_cacheable & (self._slots[slots[unique_misses]] == 0)
        ][: len(self._entries) - self._n_entries]
        entry_ids = self._n_entries + np.arange(len(to_insert))
        self._entries[entry_ids], self._slots[slots[to_insert]] = (
            np.vstack([keys[:, to_insert], spans[to_insert]]).T,
            entry_ids,
        )
        self._n_entries += len(to_insert)

        starts = (spans >> 32).view(np.int64)
        counts = (spans & 0xFFFFFFFF).view(np.int64)
        return to_list_array(
            self._pool.take(concat_ranges(starts, counts)),
            sizes_to_offsets(counts)[words.offsets],
        )

    def _add_to_pool(self, words: list[bytes]) -> np.ndarray:
        batches = (
            words[start : start + _WORDS_PER_BATCH]
            for start in range(0, len(words), _WORDS_PER_BATCH)
        )
        encoded = list(chain.from_iterable(map(self._encode, batches)))
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        offsets = self._n_ids + sizes_to_offsets(counts)
        if offsets[-1] > len(self._pool):
            self._pool = np.pad(self._pool, (0, offsets[-1] - len(self._pool)))
        self._pool[offsets[0] : offsets[-1]], self._n_ids = (
            np.frombuffer(b"".join(encoded), np.int32),
            offsets[-1],
        )
        return (offsets[:-1] << 32 | counts).view(np.uint64)

    def _make_room(self) -> None:
        """Evict the newest quarter of the cache when it is full, since frequent words tend to be cached early."""
        max_entries = len(self._entries)
        max_ids = 5 * len(self._entries)
        if self._n_entries == max_entries or self._n_ids > max_ids:
            spans = self._entries[: min(self._n_entries, max_entries * 3 // 4), -1]
            ends = (spans >> 32) + (spans & 0xFFFFFFFF)
            self._n_entries = int(np.searchsorted(ends, max_ids * 3 // 4, "right"))
            self._n_ids = int(ends[self._n_entries - 1])
            self._slots[self._slots >= self._n_entries] = 0
