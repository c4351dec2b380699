"""Interval detection within a run: valve pulses and anomaly episodes. Gaps in ``pos`` do not end an interval."""

from pyspark.sql import DataFrame

from hotfire.operators.frames import aggregate, with_columns
from hotfire.operators.layouts import RunLayout
from hotfire.schema import SAMPLING_RATE_HZ

VALVE_ON = "ton <=> 1"
PULSE_DURATION_EXPR = f"(end_pos - start_pos) / {SAMPLING_RATE_HZ}"


def detect_pulses(readings: DataFrame, layout: RunLayout) -> DataFrame:
    """Return one row per pulse of nonzero length, with ``start_pos``, ``end_pos``, ``n_rows`` and ``closed``.

    A pulse ends at the next valve-off reading. If there is none, ``closed`` is false and the pulse ends at the
    run's last reading.
    """
    next_off_df = layout.with_nearest(
        with_columns(readings, {"off": f"if({VALVE_ON}, NULL, pos)"}), after=["off"]
    )
    pulses_df = aggregate(
        next_off_df.filter(VALVE_ON),
        [layout.key, "off_after"],
        {
            "start_pos": "min(pos)",
            "end_pos": "coalesce(off_after, max(pos))",
            "n_rows": "count(*)",
            "closed": "off_after IS NOT NULL",
        },
    )
    return pulses_df.filter("end_pos > start_pos").drop("off_after")


def detect_numbered_pulses(readings: DataFrame, layout: RunLayout) -> DataFrame:
    """Return each run's pulses, numbered from 1, with their duration in seconds."""
    pulses_df = layout.keep(
        with_columns(detect_pulses(readings, layout), {"pos": "start_pos"})
    )
    return layout.with_total_before(pulses_df, "1", "earlier").selectExpr(
        layout.key,
        "earlier + 1 AS pulse_no",
        "start_pos",
        "end_pos",
        "n_rows",
        f"{PULSE_DURATION_EXPR} AS duration_s",
    )


def detect_anomaly_episodes(readings: DataFrame, layout: RunLayout) -> DataFrame:
    """Return one row per sequence of consecutive readings with the same positive anomaly code."""
    anomalies_df = layout.with_nearest(readings, before=["anomaly_code"]).filter(
        "anomaly_code > 0"
    )
    flagged_df = with_columns(
        anomalies_df, {"start": "if(anomaly_code <=> anomaly_code_before, NULL, pos)"}
    )
    return aggregate(
        with_columns(
            layout.with_nearest(flagged_df, before=["start"]),
            {"start_pos": "coalesce(start, start_before)"},
        ),
        [layout.key, "start_pos"],
        {
            "last_pos": "max(pos)",
            "anomaly_code": "min(anomaly_code)",
            "duration_s": f"count(*) / {SAMPLING_RATE_HZ}",
            "thrust_mean": f"avg(if({VALVE_ON}, thrust, NULL))",
        },
    )
