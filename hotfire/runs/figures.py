"""The 18 summary metrics computed for each cleaned recording."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hotfire.functions.statistics import sample_std
from hotfire.operators.frames import aggregate, with_columns
from hotfire.operators.layouts import RunLayout
from hotfire.runs.pulses import VALVE_ON
from hotfire.schema import RUN_METRICS, SAMPLING_RATE_HZ, SIGNALS

FIRING_SIGNALS = {signal: f"if({VALVE_ON}, {signal}, NULL)" for signal in SIGNALS}

SIGNAL_AGGS = {
    f"{signal}_{stat}": agg_expr
    for signal in SIGNALS
    for stat, agg_expr in (
        ("mean", f"avg({signal})"),
        ("std", sample_std(signal)),
        ("min", f"min({signal})"),
        ("max", f"max({signal})"),
    )
}

MEDIAN_QUANTILES = {f"{signal}_median": (signal, 0.5) for signal in SIGNALS}

TIME_AGGS = {
    "on_time_test": f"count_if({VALVE_ON}) / {SAMPLING_RATE_HZ}",
    "duty_cycle": f"count_if({VALVE_ON}) / count(*)",
    "duration": "max(time_s) - min(time_s)",
    "anomaly_duration": f"count_if(anomaly_code > 0) / {SAMPLING_RATE_HZ}",
}

# A closed pulse ends at the next valve-off reading. A pulse still open at the end of the run ends at the
# last reading and is included only if its length is nonzero.
_PULSE_START_EXPR = (
    f"if({VALVE_ON} AND (on_before IS NULL OR on_before < off_before), pos, NULL)"
)
_CLOSED_LENGTH_EXPR = "off_after - pulse_start"
_OPEN_LENGTH_EXPR = (
    "nullif(max(pos) - max(if(off_after IS NULL, pulse_start, NULL)), 0)"
)
_TOTAL_LENGTH_EXPR = (
    f"coalesce(sum({_CLOSED_LENGTH_EXPR}), 0) + coalesce({_OPEN_LENGTH_EXPR}, 0)"
)
_MEASURED_PULSE_COUNT_EXPR = (
    f"count({_CLOSED_LENGTH_EXPR}) + int({_OPEN_LENGTH_EXPR} IS NOT NULL)"
)
PULSE_AGGS = {
    "pulses_count": "count_if(pulse_start IS NOT NULL AND off_before IS NOT NULL)",
    "avg_pulse_duration": f"try_divide({_TOTAL_LENGTH_EXPR}, {_MEASURED_PULSE_COUNT_EXPR}) / {SAMPLING_RATE_HZ}",
    "max_pulse_duration": f"greatest(max({_CLOSED_LENGTH_EXPR}), {_OPEN_LENGTH_EXPR}) / {SAMPLING_RATE_HZ}",
    "min_pulse_duration": f"least(min({_CLOSED_LENGTH_EXPR}), {_OPEN_LENGTH_EXPR}) / {SAMPLING_RATE_HZ}",
}


def compute_run_metrics(
    readings: DataFrame, layout: RunLayout, wanted: Sequence[str] = RUN_METRICS
) -> DataFrame:
    """Return one row per run with valve-on thrust and flow statistics, pulse metrics and timing metrics.

    Each pulse is measured at its first reading, so a single aggregation computes all metrics. ``pulses_count``
    counts off-to-on transitions, so it excludes a pulse already active when the run starts. Median and pulse
    metrics need extra passes over long runs and are computed only if listed in ``wanted``.
    """
    valve_position_exprs = {
        "on": f"if({VALVE_ON}, pos, NULL)",
        "off": f"if({VALVE_ON}, NULL, pos)",
    }
    df = with_columns(readings, valve_position_exprs | FIRING_SIGNALS)
    if MEDIAN_QUANTILES.keys() & wanted:
        df = layout.with_quantiles(df, MEDIAN_QUANTILES)
    if PULSE_AGGS.keys() & wanted:
        df = with_columns(
            layout.with_nearest(df, before=["on", "off"], after=["off"]),
            {"pulse_start": _PULSE_START_EXPR},
        )
    agg_exprs = (
        SIGNAL_AGGS
        | PULSE_AGGS
        | TIME_AGGS
        | {median: f"min({median})" for median in MEDIAN_QUANTILES}
    )
    return aggregate(df, [layout.key], {name: agg_exprs[name] for name in wanted})


def with_file_metrics(files_df: DataFrame, metrics_df: DataFrame) -> DataFrame:
    """Left join ``metrics_df`` to the audited files on ``file_id``.

    A file with no data rows or no valve command gets a pulse count of 0 and null for all other metrics.
    """
    metric_exprs = {metric: f"if(has_ton, {metric}, NULL)" for metric in RUN_METRICS}
    metric_exprs["pulses_count"] = "coalesce(pulses_count, 0)"
    return with_columns(files_df.join(metrics_df, "file_id", "left"), metric_exprs)
