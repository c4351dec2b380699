"""Imputation, deduplication and range filtering of recordings, with data quality counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hotfire.functions.values import finite_or_null, interpolate, within_sensor_range
from hotfire.operators.frames import aggregate, with_columns
from hotfire.operators.layouts import RunLayout
from hotfire.operators.recordings import Recordings
from hotfire.runs.metadata import MEDIAN_IMPUTED_METADATA_COLUMNS
from hotfire.runs.outliers import with_outliers
from hotfire.schema import READING_VALUE_COLUMNS, SIGNALS

MEDIAN_IMPUTED_COLUMNS = ("time_s", "ton")
MEASURED_COLUMNS = (*MEDIAN_IMPUTED_COLUMNS, *SIGNALS)
CLEAN_COLUMNS = ("uid", "pos", *READING_VALUE_COLUMNS)


def clean_readings(
    readings: DataFrame, layout: RunLayout, carried: Sequence[str] = ()
) -> DataFrame:
    """Impute each run's missing values, then deduplicate its readings.

    Thrust and flow are interpolated by position, time and valve command are filled with the run's median, and
    the vapour-lock flag and anomaly code default to 0. Deduplication keeps the first reading and its ``pos``.
    Outliers are retained. Each output row includes the number of raw rows it represents (``n_raw``) and their
    missing value count (``n_missing``), so reports do not need to rescan the raw data. The ``carried`` columns
    pass through unchanged and are part of the deduplication key.
    """
    sanitised = with_columns(
        readings,
        {
            **{
                column: finite_or_null(f"double({column})")
                for column in MEASURED_COLUMNS
            },
            "vl": "coalesce(vl, 0)",
            "anomaly_code": f"coalesce({finite_or_null('anomaly_code')}, 0D)",
        },
    )
    with_medians = layout.with_quantiles(
        sanitised, {f"{c}_median": (c, 0.5) for c in MEDIAN_IMPUTED_COLUMNS}
    )
    position_exprs = {
        f"{signal}_pos": f"if({signal} IS NULL, NULL, pos)" for signal in SIGNALS
    }
    fill_columns = [*SIGNALS, *position_exprs]
    imputed = with_columns(
        layout.with_nearest(
            with_columns(with_medians, position_exprs),
            before=fill_columns,
            after=fill_columns,
        ),
        {
            **{
                column: f"coalesce({column}, {column}_median, 0D)"
                for column in MEDIAN_IMPUTED_COLUMNS
            },
            **{signal: _interpolation_expr(signal) for signal in SIGNALS},
            "n_missing": _null_count_expr(MEASURED_COLUMNS),
        },
    )
    aggregations = {
        "pos": "min(pos)",
        "n_raw": "count(*)",
        "n_missing": "sum(n_missing)",
    }
    deduplicated = aggregate(
        imputed, [layout.key, *READING_VALUE_COLUMNS, *carried], aggregations
    )
    return deduplicated.select(
        layout.key, "pos", *READING_VALUE_COLUMNS, *carried, "n_raw", "n_missing"
    )


def cleaned(recordings: Recordings) -> Recordings:
    """Return the cleaned recordings, ready for downstream transformations."""
    return recordings.transform(clean_readings).kept()


def drop_out_of_range(
    readings: DataFrame, counts: Observation | None = None
) -> DataFrame:
    """Keep only readings within the sensors' physical range, as an optional final cleaning step.

    After an action has run on the result, ``counts`` holds the ``removed`` row count, without an extra scan.
    """
    if counts is not None:
        readings = readings.observe(
            counts, F.expr(f"count_if(NOT {within_sensor_range()}) AS removed")
        )
    return readings.filter(within_sensor_range())


def compute_cleaning_counts(readings: DataFrame, layout: RunLayout) -> DataFrame:
    """Count input rows, output rows, missing values and statistical outliers for each cleaned run."""
    aggregations = {
        "rows_in": "sum(n_raw)",
        "rows_out": "count(*)",
        "missing_handled": "sum(n_missing)",
        "outliers_detected": " + ".join(
            f"count({signal}_outlier)" for signal in SIGNALS
        ),
    }
    return aggregate(with_outliers(readings, layout), [layout.key], aggregations)


def build_cleaning_report(
    raw_metadata: DataFrame, counts_per_run: DataFrame
) -> DataFrame:
    """Summarise the cleaning counts in one row for the metadata and one for the readings."""
    missing_count_expr = _null_count_expr(
        [*map(finite_or_null, MEDIAN_IMPUTED_METADATA_COLUMNS), "test_mode"]
    )
    metadata_counts = raw_metadata.selectExpr(
        "'metadata' AS source",
        "count(*) AS rows_in",
        "count(DISTINCT uid) AS rows_out",
        f"coalesce(sum({missing_count_expr}), 0) AS missing_handled",
        "0L AS outliers_detected",
    )
    total_exprs = (
        f"coalesce(sum({column}), 0) AS {column}"
        for column in metadata_counts.columns[1:]
    )
    sample_counts = counts_per_run.selectExpr("'samples' AS source", *total_exprs)
    return metadata_counts.unionByName(sample_counts).selectExpr(
        "source",
        "rows_in",
        "rows_out",
        "rows_in - rows_out AS duplicates_removed",
        "missing_handled",
        "outliers_detected",
    )


def _interpolation_expr(signal: str) -> str:
    before = f"{signal}_before"
    after = f"{signal}_after"
    fraction = (
        f"(pos - {signal}_pos_before) / ({signal}_pos_after - {signal}_pos_before)"
    )
    return (
        f"coalesce({signal}, {interpolate(before, after, fraction)}, {before}, {after})"
    )


def _null_count_expr(exprs) -> str:
    return " + ".join(f"int({expr} IS NULL)" for expr in exprs)
