"""Utilities for half-open word ranges within documents."""

import numpy as np
import pyarrow as pa

from hotfire.llm.arrays import to_list_array, to_struct_array

SPANS_TYPE = "array<struct<start: int, end: int>>"


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges and return them in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(ends[gaps], ends[-1:])


def span_lists(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, row_count: int
) -> pa.ListArray:
    """Build a ``SPANS_TYPE`` column of merged ranges per row. The input ranges need not be sorted."""
    starts, ends = merge_ranges(rows << 32 | starts, rows << 32 | ends)
    offsets = np.searchsorted(starts >> 32, np.arange(row_count + 1))
    return to_list_array(
        to_struct_array(start=starts.astype(np.int32), end=ends.astype(np.int32)),
        offsets,
    )
