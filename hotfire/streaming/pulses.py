"""Streaming valve pulse detection that handles out-of-order readings and pulses spanning micro-batches.

Each segment's state is two bitmaps: which readings have arrived and which have the valve on. Inner pulses lie
between two off readings of one segment and are derived from its bitmaps alone. Outer pulses depend on
neighbouring segments and are detected from each segment's *outline*, a summary of at most five boundary
readings. A micro-batch therefore processes only the segments it changed and the outlines of their runs.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState

from hotfire.operators.frames import aggregate
from hotfire.operators.recordings import Recordings
from hotfire.operators.staging import stage
from hotfire.runs.pulses import PULSE_DURATION_EXPR, VALVE_ON, detect_pulses
from hotfire.sources.versioned_table import VersionedTable, keep_latest_by
from hotfire.streaming.job import StreamJob
from hotfire.streaming.segments import (
    SEGMENT_KEYS,
    SEGMENT_SIZE,
    Chunks,
    pack,
    segment_expr,
    unpack_bitmap,
    update_segments,
)

_TRACE_SCHEMA = (
    "uid bigint, segment bigint, inner_starts array<bigint>, inner_ends array<bigint>, "
    "outline_pos array<bigint>, outline_on array<boolean>"
)
_SAVED_SCHEMA = f"{_TRACE_SCHEMA}, outer_pulses array<struct<start_pos: bigint, end_pos: bigint, closed: boolean>>"
# Concurrent runs have nearby uids, so a micro-batch touches few partitions.
_PARTITION_EXPR = "pmod(shiftright(uid, 8), 4096)"
_INNER_PULSES_EXPR = """
    zip_with(inner_starts, inner_ends, (s, e) -> struct(s AS start_pos, e AS end_pos, true AS closed))"""


def _trace_segment(key: tuple[int, int], chunks: Chunks, state: GroupState) -> Chunks:
    seen, is_on = map(unpack_bitmap, state.get if state.exists else (b"", b""))
    for chunk in chunks:
        offsets = chunk["pos"].to_numpy() % SEGMENT_SIZE
        seen[offsets], is_on[offsets] = True, chunk["is_on"].to_numpy()
    state.update((pack(seen), pack(is_on)))

    uid, segment = key
    positions = segment * SEGMENT_SIZE + np.flatnonzero(seen)
    valve_on = is_on[seen]
    off_idx = np.flatnonzero(~valve_on)
    last_idx = len(positions) - 1
    encloses_pulse = np.diff(off_idx) > 1
    boundary_idx = np.unique(
        np.concatenate(
            [[0, last_idx], off_idx[:1], off_idx[-1:], off_idx[-1:] + 1]
        ).clip(max=last_idx)
    )
    yield pd.DataFrame(
        {
            "uid": [uid],
            "segment": [segment],
            "inner_starts": [positions[off_idx[:-1][encloses_pulse] + 1]],
            "inner_ends": [positions[off_idx[1:][encloses_pulse]]],
            "outline_pos": [positions[boundary_idx]],
            "outline_on": [valve_on[boundary_idx]],
        }
    )


def _with_outer_pulses(segments_df: DataFrame) -> DataFrame:
    """Add a ``found`` column with the pulses (at most two) that start in the segment and touch its boundary."""
    boundaries_df = segments_df.selectExpr(
        "uid", "inline(arrays_zip(outline_pos, outline_on)) AS (pos, is_on)"
    )
    outer_pulses_df = Recordings.of(
        boundaries_df.selectExpr("uid", "pos", "int(is_on) AS ton")
    ).compute(detect_pulses)
    segment_pulses_df = aggregate(
        outer_pulses_df.selectExpr("*", f"{segment_expr('start_pos')} AS segment"),
        SEGMENT_KEYS,
        {"found": "sort_array(collect_list(struct(start_pos, end_pos, closed)))"},
    )
    return segments_df.join(segment_pulses_df, SEGMENT_KEYS, "left")


class ValvePulsesJob(StreamJob):
    """Maintain a table of each live run's pulses, replacing any pulse that a late reading changes."""

    name = "pulses"

    @property
    def table(self) -> VersionedTable:
        return VersionedTable(
            self.out / self.name,
            keep_latest_by(SEGMENT_KEYS),
            _SAVED_SCHEMA,
            _PARTITION_EXPR,
        )

    def writer(self, feed):
        commands_df = feed.selectExpr(
            "uid", "pos", f"{segment_expr('pos')} AS segment", f"{VALVE_ON} AS is_on"
        )
        summaries_df = update_segments(
            commands_df, _trace_segment, _TRACE_SCHEMA, "seen binary, is_on binary"
        )
        return summaries_df.writeStream.foreachBatch(self._save_batch)

    def result(self):
        all_pulses_expr = (
            f"concat({_INNER_PULSES_EXPR}, coalesce(outer_pulses, array()))"
        )
        pulses_df = self.table.read().selectExpr("uid", f"inline({all_pulses_expr})")
        return pulses_df.selectExpr(
            "uid",
            "start_pos",
            "end_pos",
            f"{PULSE_DURATION_EXPR} AS duration_s",
            "closed",
        )

    def _save_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        changed_df = stage(batch_df.selectExpr("*", "true AS changed"))
        unchanged_df = self.table.read(only=changed_df.select("uid")).join(
            changed_df, SEGMENT_KEYS, "left_anti"
        )
        segments_df = _with_outer_pulses(
            stage(changed_df.unionByName(unchanged_df, allowMissingColumns=True))
        )
        updates_df = segments_df.where("changed OR NOT found <=> outer_pulses").drop(
            "changed", "outer_pulses"
        )
        self.table.upsert(
            updates_df.withColumnRenamed("found", "outer_pulses"), batch_id
        )
