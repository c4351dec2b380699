"""Run-level feature engineering. The run dataset is scanned several times, so pass a staged DataFrame."""

from pyspark.sql import DataFrame

from hotfire.functions.statistics import linear_fit, sample_std
from hotfire.functions.values import double_literal, alias_expressions
from hotfire.operators.frames import aggregate
from hotfire.operators.ranking import with_row_number
from hotfire.operators.staging import SideTable
from hotfire.schema import (
    FIRST_ACCEPTANCE_TEST,
    FLAG_COLUMNS,
    LAST_ACCEPTANCE_TEST,
    SIGNALS,
)

IS_ACCEPTANCE_RUN = f"(split = 'test' AND test_id BETWEEN {FIRST_ACCEPTANCE_TEST} AND {LAST_ACCEPTANCE_TEST})"

# Add an epsilon to the on-time hours to avoid division by zero for a unit that has never fired.
_ON_TIME_HOURS_EXPR = f"cumulated_on_time + {double_literal(1e-6)}"
DERIVED_FEATURES = {
    "pressure_throughput_interaction": "test_pressure * cumulated_throughput",
    "pressure_duty_interaction": "test_pressure * duty_cycle",
    "pulses_duration_interaction": "cumulated_pulses * avg_pulse_duration",
    "throughput_per_hour": f"try_divide(cumulated_throughput, {_ON_TIME_HOURS_EXPR})",
    "pulses_per_hour": f"try_divide(cumulated_pulses, {_ON_TIME_HOURS_EXPR})",
}

# Identifiers and anomaly labels, which must not leak into model inputs.
NON_MODEL_COLUMNS = (
    "uid",
    "filename",
    *FLAG_COLUMNS,
    "anomaly_code",
    "anomaly_duration",
)


def with_mode_flags(dataset: DataFrame) -> DataFrame:
    """Add ``mode_index``, ``mode_name`` and one-hot ``mode_flags`` for the distinct modes, in code point order."""
    modes_df = with_row_number(
        dataset.select("test_mode").distinct(), [], ["test_mode"], "mode_no"
    )
    indexed_df = SideTable.of(modes_df).join_to(dataset, ["test_mode"])
    return indexed_df.selectExpr(
        *dataset.columns,
        "int(mode_no - 1) AS mode_index",
        "concat('mode_', test_mode) AS mode_name",
        f"transform(sequence(1, {modes_df.count()}), place -> place = mode_no) AS mode_flags",
    )


def compute_acceptance_baselines(dataset: DataFrame) -> DataFrame:
    """Compute each test unit's mean, standard deviation and slope of mean thrust and flow over acceptance runs."""
    agg_exprs = {"n_runs": "count(*)"}
    for signal in SIGNALS:
        metric = f"{signal}_mean"
        agg_exprs[f"acceptance_{signal}_mean"] = f"avg({metric})"
        agg_exprs[f"acceptance_{signal}_std"] = sample_std(metric)
        agg_exprs[f"acceptance_{signal}_trend"] = (
            f"coalesce({linear_fit('test_id', metric)['slope']}, 0D)"
        )
    return aggregate(dataset.filter(IS_ACCEPTANCE_RUN), ["sn"], agg_exprs)


def run_features(dataset: DataFrame) -> DataFrame:
    """Replace ``test_mode`` with one-hot flags and add per-unit baselines, interaction terms and age ratios."""
    baselines = SideTable.of(compute_acceptance_baselines(dataset).drop("n_runs"))
    return baselines.join_to(with_mode_flags(dataset), ["sn"], "left").selectExpr(
        *(column for column in dataset.columns if column != "test_mode"),
        "mode_flags",
        *baselines.frame.columns[1:],
        *alias_expressions(DERIVED_FEATURES),
    )


def model_table(
    features_df: DataFrame, without_acceptance_runs: bool = True
) -> DataFrame:
    """Drop identifier and label columns and, by default, the acceptance runs used to compute the baselines."""
    runs_df = (
        features_df.filter(f"NOT {IS_ACCEPTANCE_RUN}")
        if without_acceptance_runs
        else features_df
    )
    return runs_df.drop(*NON_MODEL_COLUMNS)
