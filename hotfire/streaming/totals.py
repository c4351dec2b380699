"""Streaming aggregates per run and per one-second window."""

import logging

from pyspark.sql import DataFrame

from hotfire.operators.frames import aggregate, with_columns
from hotfire.runs.figures import FIRING_SIGNALS, SIGNAL_AGGS, TIME_AGGS
from hotfire.runs.pulses import VALVE_ON
from hotfire.schema import SIGNALS, to_ddl
from hotfire.sources.versioned_table import VersionedTable, keep_latest_by
from hotfire.streaming.job import StreamJob
from hotfire.streaming.readings import deduplicate_readings

log = logging.getLogger(__name__)

MICROS_PER_SECOND = 1_000_000
MAX_DELAY_SECONDS = 10

_RUN_TOTAL_AGGS = {
    "n_rows": "count(*)",
    **SIGNAL_AGGS,
    **TIME_AGGS,
    "duration": f"(max(measured_us) - min(measured_us)) / {MICROS_PER_SECOND}",
}


class RunTotalsJob(StreamJob):
    """Maintain thrust, flow, on-time and anomaly metrics for each live run, upserting only changed runs."""

    name = "run_totals"

    @property
    def table(self) -> VersionedTable:
        column_types = {
            "uid": "bigint",
            **dict.fromkeys(_RUN_TOTAL_AGGS, "double"),
            "n_rows": "bigint",
        }
        return VersionedTable(
            self.out / self.name, keep_latest_by(["uid"]), to_ddl(column_types)
        )

    def writer(self, feed):
        totals_df = aggregate(
            with_columns(deduplicate_readings(feed), FIRING_SIGNALS),
            ["uid"],
            _RUN_TOTAL_AGGS,
        )
        return totals_df.writeStream.outputMode("update").foreachBatch(
            self.table.upsert
        )

    def result(self):
        return self.table.read()


_WINDOW_KEYS = ["uid", "window_start"]
_COUNT_AGGS = {
    "n_late": "count_if(late)",
    "n_rows": "count_if(NOT late)",
    "n_anomalous": "count_if(NOT late AND anomaly_code > 0)",
    "n_on": f"count_if(NOT late AND {VALVE_ON})",
    "n_thrust": "count(thrust)",
    "n_mfr": "count(mfr)",
}
_SUM_AGGS = {
    "thrust_sum": "sum(thrust)",
    "mfr_sum": "sum(mfr)",
    "thrust_squares": "var_pop(thrust) * count(thrust)",
}


def _merge_partial_aggregates(parts: DataFrame) -> DataFrame:
    """Merge each window's partial aggregates across micro-batches. ``thrust_squares`` sums squared deviations."""
    window = f"OVER (PARTITION BY {', '.join(_WINDOW_KEYS)})"
    mean_delta = f"try_divide(thrust_sum, n_thrust) - try_divide(sum(thrust_sum) {window}, sum(n_thrust) {window})"
    adjusted_df = with_columns(
        parts, {"thrust_squares": f"thrust_squares + n_thrust * power({mean_delta}, 2)"}
    )
    return aggregate(
        adjusted_df,
        _WINDOW_KEYS,
        {name: f"sum({name})" for name in (*_COUNT_AGGS, *_SUM_AGGS)},
    )


class WindowStatisticsJob(StreamJob):
    """Compute per-run statistics over one-second tumbling windows. Readings sent late are counted but excluded.

    Each micro-batch writes mergeable partial aggregates, so no window state or watermark is needed.
    The table is partitioned by day, and only partitions with new readings are rewritten.
    """

    name = "seconds"

    @property
    def table(self) -> VersionedTable:
        column_types = {"uid": "bigint", "window_start": "timestamp"}
        column_types |= dict.fromkeys(_COUNT_AGGS, "bigint") | dict.fromkeys(
            _SUM_AGGS, "double"
        )
        return VersionedTable(
            self.out / self.name,
            _merge_partial_aggregates,
            to_ddl(column_types),
            "unix_seconds(window_start) DIV 86400",
        )

    def writer(self, feed):
        is_late = f"sent_us - measured_us > {MAX_DELAY_SECONDS * MICROS_PER_SECOND}"
        windowed_df = with_columns(
            deduplicate_readings(feed),
            {
                "late": is_late,
                "window_start": f"timestamp_micros(measured_us - pmod(measured_us, {MICROS_PER_SECOND}))",
                **{signal: f"if({is_late}, NULL, {signal})" for signal in SIGNALS},
            },
        )
        return windowed_df.writeStream.foreachBatch(
            lambda df, batch_id: self.table.upsert(
                aggregate(df, _WINDOW_KEYS, _COUNT_AGGS | _SUM_AGGS), batch_id
            )
        )

    def result(self):
        nonempty_windows_df = self.table.read().filter("n_rows > 0")
        return nonempty_windows_df.selectExpr(
            *_WINDOW_KEYS,
            "n_rows",
            "n_anomalous",
            "n_on / n_rows AS duty_cycle",
            "try_divide(thrust_sum, n_thrust) AS thrust_mean",
            "sqrt(try_divide(thrust_squares, n_thrust)) AS thrust_std",
            "try_divide(mfr_sum, n_mfr) AS mfr_mean",
        )

    def late_readings(self) -> int:
        """Return the number of distinct readings excluded so far for being sent late."""
        return self.table.read().selectExpr("coalesce(sum(n_late), 0)").first()[0]

    def catch_up(self, feed):
        result = super().catch_up(feed)
        log.info(
            "Left out %d readings sent over %d seconds late.",
            self.late_readings(),
            MAX_DELAY_SECONDS,
        )
        return result
