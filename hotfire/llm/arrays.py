"""NumPy helpers for ragged arrays, stored as a flat array plus ``offsets`` marking the start of each row."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# LOW_BYTE_MASKS[n] selects the n least significant bytes of a 64-bit integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser (Steele, Lea and Flood, 2014)."""
    values = values.view(np.uint64)
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def hash_bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Hash 64-bit keys uniformly to bucket ids in ``[0, buckets)``."""
    return ((mix64(keys) >> 32) * buckets >> 32).astype(np.min_scalar_type(buckets))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values in sorted columns."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of equal values in sorted columns."""
    return np.append(np.flatnonzero(is_run_start(*columns)), len(columns[0]))


def reduce_rows(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Reduce each row's elements with ``ufunc``, returning 0 for empty rows."""
    result = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    result[non_empty_rows] = ufunc.reduceat(
        values[: offsets[-1]], offsets[non_empty_rows], dtype=result.dtype
    )
    return result


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``limit``. An oversized element gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sliding_uint64_view(buffer: bytes) -> np.ndarray:
    """Return a view whose element ``i`` is ``buffer[i : i + 8]`` read as a little-endian uint64."""
    return np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))


def parity_bitmaps(hashes: np.ndarray, offsets: np.ndarray, n_words: int) -> np.ndarray:
    """Build a bitmap of ``n_words`` x 64 bits for each set of hashes, where each member toggles one bit.

    The Hamming distance of two bitmaps is a lower bound on the size of the sets' symmetric difference
    (Sandes et al., 2017).
    """
    bitmaps = np.zeros((len(offsets) - 1) * n_words, np.uint64)
    word_indices = offsets_to_row_indices(offsets) * n_words + (
        (hashes >> 6) % n_words
    ).astype(np.int64)
    np.bitwise_xor.at(bitmaps, word_indices, np.uint64(1) << (hashes & 63))
    return bitmaps.reshape(-1, n_words).view(np.int64)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list column with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def list_offsets(column: pa.ListArray) -> np.ndarray:
    """Return the row offsets into ``column.flatten()``, treating null lists as empty."""
    return sizes_to_offsets(column.value_lengths().fill_null(0).to_numpy())


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine named columns into one Arrow struct column."""
    return pa.record_batch(fields).to_struct_array()
