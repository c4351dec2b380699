"""Streaming state keyed by run segment, to distribute long firings across tasks and keep state entries small."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hotfire.operators.frames import with_columns

SEGMENT_BITS = 12
SEGMENT_SIZE = 2**SEGMENT_BITS
SEGMENT_KEYS = ["uid", "segment"]

Chunks = Iterator[pd.DataFrame]

# Takes the (uid, segment) key, the segment's rows in the micro-batch and its state; yields the output rows.
StateUpdateFn = Callable[[tuple[int, int], Chunks, GroupState], Chunks]


def segment_expr(pos_expr: str) -> str:
    """Return a SQL expression that maps a position to its segment."""
    return f"shiftright({pos_expr}, {SEGMENT_BITS})"


def update_segments(
    df: DataFrame, update_fn: StateUpdateFn, output_schema: str, state_schema: str
) -> DataFrame:
    """Apply the stateful ``update_fn`` to each ``(uid, segment)`` group in a micro-batch."""
    grouped = df.groupBy(*SEGMENT_KEYS)
    return grouped.applyInPandasWithState(
        update_fn, output_schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )


def pack(flags: np.ndarray) -> bytes:
    """Pack a boolean array into a bitmap, stripping trailing zero bytes."""
    return np.packbits(flags).tobytes().rstrip(b"\0")


def unpack_bitmap(bitmap: bytes, size: int = SEGMENT_SIZE) -> np.ndarray:
    """Unpack a bitmap produced by ``pack`` into a boolean array of length ``size``."""
    return np.unpackbits(np.frombuffer(bitmap + b"\0", np.uint8), count=size).astype(
        bool
    )


def deduplicate_by_position(readings_df: DataFrame) -> DataFrame:
    """Deduplicate a stream on ``uid`` and ``pos``, regardless of how late duplicates arrive.

    The columns pass through pandas, so convert timestamps to microseconds first.
    """

    def drop_seen_rows(_, chunks: Chunks, state: GroupState) -> Chunks:
        seen = unpack_bitmap(state.get[0] if state.exists else b"")
        for chunk in chunks:
            offsets, first_idx = np.unique(
                chunk["pos"].to_numpy() % SEGMENT_SIZE, return_index=True
            )
            unseen_idx = first_idx[~seen[offsets]]
            seen[offsets] = True
            if len(unseen_idx):
                yield chunk if len(unseen_idx) == len(chunk) else chunk.take(unseen_idx)
        state.update((pack(seen),))

    df = with_columns(readings_df, {"segment": segment_expr("pos")})
    return update_segments(
        df, drop_seen_rows, df.schema.toNullable().toDDL(), "seen binary"
    ).drop("segment")
