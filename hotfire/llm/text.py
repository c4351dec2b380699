"""Store batches of texts as flat byte arrays for vectorised word splitting and hashing."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hotfire.llm.arrays import (
    LOW_BYTE_MASKS,
    bounded_slices,
    sliding_uint64_view,
    mix64,
    sizes_to_offsets,
)

WHITE_SPACE = b" \t\n\v\f\r"
# Appended after the last text so that an eight-byte read from any position in it stays in bounds.
PADDING = b"\n" * 8
_MAX_VECTORISED_WORD_BYTES = 32
# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
_ROW_BYTES = 32
# Odd multipliers for hashing.
_LENGTH_FACTOR = 0x9E3779B97F4A7C15
_HASH_BASE = 0xD6E8FEB86659FD93


def byte_table(classify: Callable[[int], int]) -> bytes:
    """Build a lookup table for ``Texts.classes`` that maps each byte to ``classify(byte)``."""
    return bytes(int(classify(byte)) for byte in range(256))


NOT_WHITE_SPACE = byte_table(lambda byte: byte not in WHITE_SPACE)
LETTERS_AND_DIGITS = byte_table(lambda byte: byte > 127 or chr(byte).isalnum())


def text_slices(strings: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split rows into consecutive slices of about ``target_bytes`` each, without splitting any text."""
    return bounded_slices(
        pc.binary_length(strings).fill_null(0).to_numpy() + _ROW_BYTES, target_bytes
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], target_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about ``target_bytes`` of data in ``column``."""
    for batch in batches:
        for rows in text_slices(batch[column], target_bytes):
            yield batch[rows]


def to_binary_array(raw: bytes | np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Wrap ``raw`` as a zero-copy Arrow binary array, with values delimited by ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(raw)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_bytes_list(strings: pa.Array) -> list[bytes]:
    """Return each value as UTF-8 bytes, treating null as empty."""
    return (
        strings.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one UTF-8 buffer, each preceded by a newline at ``offsets``. Nulls are stored as empty."""

    raw: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Texts":
        """Create a batch from an Arrow column."""
        values = to_bytes_list(strings)
        sizes = np.fromiter(map(len, values), np.int64, len(values))
        return cls(b"\n".join([b"", *values, PADDING]), sizes_to_offsets(sizes + 1))

    @property
    def data(self) -> np.ndarray:
        """A uint8 view of the buffer."""
        return np.frombuffer(self.raw, np.uint8)

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(self.raw.lower(), self.offsets)

    def classes(self, table: bytes) -> np.ndarray:
        """Classify each byte using a lookup table from ``byte_table``."""
        return np.frombuffer(self.raw.translate(table), np.uint8)

    def words(self, word_bytes: bytes = NOT_WHITE_SPACE) -> "Words":
        """Split the texts into words: maximal runs of bytes flagged in the ``word_bytes`` lookup table."""
        in_word = self.classes(word_bytes)
        bounds = np.flatnonzero(in_word[1:] != in_word[:-1])
        return self.words_at(bounds[0::2] + 1, bounds[1::2] + 1)

    def words_at(self, starts: np.ndarray, ends: np.ndarray) -> "Words":
        """Return the words at the given byte ranges, which must be in ascending order."""
        return Words(self.raw, starts, ends, np.searchsorted(starts, self.offsets))

    def line_breaks(self) -> np.ndarray:
        """Return the byte offsets of the newlines before each line and after the last line."""
        return np.flatnonzero(self.data[: self.offsets[-1] + 1] == ord("\n"))

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.StringArray:
        """Return the texts with the given byte ranges removed. Ranges must be disjoint and must not span texts."""
        starts = np.sort(np.append(starts, self.offsets))
        ends = np.sort(np.append(ends, self.offsets + 1))
        bounds = np.column_stack([starts, ends]).ravel()
        keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 1, np.diff(bounds))
        removed_before = sizes_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return to_binary_array(
            self.data[: len(keep_mask)][keep_mask], self.offsets - removed_before
        ).view(pa.string())


@dataclass(frozen=True)
class Words:
    """Words stored as byte ranges in ``raw``. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    raw: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        blocks = sliding_uint64_view(self.raw)
        lengths = self.ends - self.starts
        prefixes = blocks[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(prefixes + lengths.view(np.uint64) * _LENGTH_FACTOR)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _MAX_VECTORISED_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ blocks[self.starts[pending] + offset]
                & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            pending = pending[remaining > 8]
        for word_idx in pending:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.raw[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes

    def strings(self) -> pa.BinaryArray:
        """Return the words as an Arrow binary array."""
        bounds = np.append(0, np.column_stack([self.starts, self.ends]))
        return to_binary_array(self.raw, bounds).take(np.arange(1, len(bounds) - 1, 2))


def sequence_hashes(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _HASH_BASE
) -> np.ndarray:
    """Compute the Rabin-Karp polynomial hash of each ``hashes[start:end]`` modulo 2**64. ``base`` must be odd.

    The rolling hash is vectorised across all windows as a difference of prefix sums.
    """
    powers = np.cumprod(np.full(len(hashes), base, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(hashes) + 1, pow(base, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
