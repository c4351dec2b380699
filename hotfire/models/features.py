"""Build the feature table: valve command, recent history and unit age for each reading, with thrust as the target."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hotfire.functions.values import all_not_null, finite_or_null, alias_expressions
from hotfire.operators.frames import with_columns, union_all
from hotfire.operators.layouts import Lags, RunLayout
from hotfire.operators.recordings import Recordings
from hotfire.schema import LAST_TRAIN_UNIT, SPLITS

TARGET = "thrust"
ROW_KEY = ("uid", "pos")
LINEAGE = (*ROW_KEY, "sn", "split")
HISTORY_COLUMNS = ("ton", "thrust", "mfr")

# Unlike in the exploration jobs, the training split also includes units numbered below 1.
MODEL_SPLIT_EXPR = f"if(sn <= {LAST_TRAIN_UNIT}, 'train', 'test')"

# Features that are constant within a run, mapped to their source metadata columns.
RUN_FEATURES = {
    "pressure": "test_pressure",
    "on_time": "cumulated_on_time",
    "pulses": "cumulated_pulses",
    "throughput": "cumulated_throughput",
}


@dataclass(frozen=True)
class FeatureSpec:
    """Specifies which features to build. ``candidates`` adds the six features pruned from the standard set."""

    lag: int = 10
    rolling_window: int = 10
    candidates: bool = False

    def __post_init__(self):
        if self.lag < 1 or self.rolling_window < 1:
            raise ValueError("The lag and the rolling window must be at least 1.")

    @property
    def names(self) -> tuple[str, ...]:
        """The ordered feature column names (18 by default)."""
        thrust_lags = (f"thrust_lag{offset}" for offset in range(2, self.lag + 1))
        history_features = (
            "ton_lag3",
            "ton_lag5",
            "mfr_lag1",
            "rolling_mean",
            "rolling_std",
        )
        pruned = (
            "thrust_lag1",
            "ton_lag1",
            "ton_lag2",
            "ton_lag4",
            "throughput",
            "time_progress",
        )
        return (
            "ton",
            *thrust_lags,
            *history_features,
            "pressure",
            "on_time",
            "pulses",
            *(pruned if self.candidates else ()),
        )

    @property
    def lags(self) -> Lags:
        """The lag columns required by the features, as ``{name: (column, row offset)}``."""
        offsets = {
            "thrust": range(1, max(self.lag, self.rolling_window) + 1),
            "ton": range(1, 6) if self.candidates else (3, 5),
            "mfr": (1,),
        }
        return {
            f"{column}_lag{offset}": (column, offset)
            for column in offsets
            for offset in offsets[column]
        }


STANDARD_SPEC = FeatureSpec()
CANDIDATE_SPEC = FeatureSpec(candidates=True)


def select_model_runs(metadata: DataFrame, max_runs: int | None = None) -> DataFrame:
    """Deduplicate the uncleaned runs and add ``split``. ``max_runs`` limits each split to its lowest uids."""
    runs = with_columns(metadata.dropDuplicates(["uid"]), {"split": MODEL_SPLIT_EXPR})
    if max_runs is None:
        return runs
    return union_all(
        runs.filter(f"split = '{split}'").orderBy("uid").limit(max_runs)
        for split in SPLITS
    )


def select_run_covariates(runs: DataFrame, join_key: str = "uid") -> DataFrame:
    """Select each run's identifiers, split and run-level features, along with its recording's ``join_key``."""
    feature_exprs = {
        feature: finite_or_null(column) for feature, column in RUN_FEATURES.items()
    }
    return runs.selectExpr(
        *dict.fromkeys([join_key, "uid", "sn", "split"]),
        *alias_expressions(feature_exprs),
    )


def normalize_history_columns(
    readings: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Cast valve command, thrust and flow to double, replacing non-finite values with null."""
    return readings.selectExpr(
        *passthrough_columns,
        *alias_expressions(
            {column: finite_or_null(f"double({column})") for column in HISTORY_COLUMNS}
        ),
    )


def with_rolling_features(
    lagged: DataFrame, spec: FeatureSpec, row_index_column: str | None = None
) -> DataFrame:
    """Add the rolling features and a ``complete`` flag that is true when the target and all inputs are non-null.

    ``row_index_column`` optionally names a column that counts the preceding rows in the run. If given, the window
    is truncated to the available history.
    """
    window_size = (
        f"least({row_index_column}, {spec.rolling_window})"
        if row_index_column
        else str(spec.rolling_window)
    )

    def window_sum_expr(term: str) -> str:
        offsets = range(spec.rolling_window, 0, -1)
        return " + ".join(
            f"if({offset} <= {window_size}, {term.format(x=f'thrust_lag{offset}')}, 0D)"
            for offset in offsets
        )

    sum_abs_diffs = window_sum_expr("abs({x} - thrust_lag1)")
    sum_squares = window_sum_expr("({x} - rolling_mean) * ({x} - rolling_mean)")
    required_columns = [TARGET, *(name for name in spec.names if name != "rolling_std")]
    return with_columns(
        with_columns(
            lagged,
            {"rolling_mean": f"({window_sum_expr('{x}')}) / nullif({window_size}, 0)"},
        ),
        {
            "rolling_std": f"if({sum_abs_diffs} = 0, 0D, sqrt(({sum_squares}) / {window_size}))",
            "complete": all_not_null(required_columns),
        },
    )


def build_feature_rows(
    recordings: Recordings,
    runs: DataFrame,
    spec: FeatureSpec = STANDARD_SPEC,
    passthrough_columns: Sequence[str] = (),
    counts: Observation | None = None,
) -> DataFrame:
    """Build one feature row for each reading in ``runs`` that has enough history and no missing values.

    Lags are row-based and ignore gaps in ``pos``. Dropped rows still provide lag values for later rows.
    ``passthrough_columns`` lists additional reading columns to include. After an action runs, ``counts`` reports
    the number of rows dropped for missing values as ``left_out``, without an extra pass. If ``runs`` is a small
    subset, pass ``recordings.only(runs)`` to filter out the other runs before the window functions.
    """
    needs_row_count = spec.candidates or spec.lag < spec.rolling_window

    def with_history(readings: DataFrame, layout: RunLayout) -> DataFrame:
        df = normalize_history_columns(
            readings, [layout.key, "pos", *passthrough_columns]
        )
        if spec.candidates:
            df = layout.with_aggregates(df, {"n_rows": "count(*)"})
        if needs_row_count:
            df = layout.with_total_before(df, "1", "earlier")
        lagged = layout.with_lags(df, {**spec.lags, "oldest_pos": ("pos", spec.lag)})
        return layout.join(lagged, select_run_covariates(runs, layout.key))

    df = recordings.compute(with_history)
    if spec.candidates:
        df = with_columns(df, {"time_progress": "earlier / n_rows"})
    df = with_rolling_features(df, spec, "earlier" if needs_row_count else None)
    if counts is not None:
        df = df.observe(
            counts,
            F.expr("count_if(oldest_pos IS NOT NULL AND NOT complete) AS left_out"),
        )
    return df.filter("complete").select(
        *LINEAGE, *spec.names, TARGET, *passthrough_columns
    )
