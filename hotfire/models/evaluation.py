"""Single-pass scoring of multiple models, and error metrics for comparing them."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotfire.analysis.statistics import estimated_percentiles
from hotfire.functions.statistics import (
    error_metrics,
    population_skewness,
    population_std,
)
from hotfire.functions.values import double_literal, alias_expressions, unit_label
from hotfire.models.features import ROW_KEY, TARGET
from hotfire.models.linear import EMPTY_MODEL, LinearModel, linear_prediction_expr
from hotfire.models.trainers import Model
from hotfire.operators.frames import aggregate, with_columns, create_local_df
from hotfire.operators.quantiles import summarise_groups
from hotfire.operators.sampling import sample_rows
from hotfire.operators.staging import SideTable

METRICS = error_metrics(TARGET, "residual")
ERROR_PERCENTILES = (50, 90, 95, 99)

# Compare the current valve command with its lag-5 value to distinguish transitions from steady states.
VALVE_PHASE = """
    CASE WHEN ton = 1 AND ton_lag5 = 1 THEN 'firing'
         WHEN ton = 1 THEN 'opening'
         WHEN ton_lag5 = 1 THEN 'closing'
         ELSE 'idle' END"""


def score(
    df: DataFrame,
    models: Mapping[str, Model],
    passthrough_columns: Sequence[str] = (*ROW_KEY, "sn"),
    target: str = TARGET,
) -> DataFrame:
    """Score ``df`` with every model, returning one row per model and input row.

    The output contains ``model_name``, the passthrough columns, the target, ``prediction`` and ``residual``.
    """
    indexed_models = dict(enumerate(models.values()))
    linear_models = {
        index: model
        for index, model in indexed_models.items()
        if isinstance(model, LinearModel)
    }
    tree_models = {
        index: model
        for index, model in indexed_models.items()
        if index not in linear_models
    }
    features = list(
        dict.fromkeys(
            name for model in linear_models.values() for name in model.features
        )
    )

    def params_struct_expr(index: int) -> str:
        values = linear_models.get(index, EMPTY_MODEL).parameters(features)
        return f"struct({', '.join(alias_expressions({name: double_literal(value) for name, value in values.items()}))})"

    # Add a dummy element and slice it off so the array is typed even when there are no models.
    params_array_expr = f"slice(array({', '.join(map(params_struct_expr, range(len(models) + 1)))}), 1, {len(models)})"
    prediction_exprs = [
        *(f"if(_at = {index}, _trees{index}, NULL)" for index in tree_models),
        linear_prediction_expr(features),
    ]
    for index, model in tree_models.items():
        df = model.with_prediction(df, f"_trees{index}")
    return (
        df.selectExpr("*", f"posexplode({params_array_expr}) AS (_at, _parameters)")
        .select(
            "*", "_parameters.*", F.get(F.lit([*models, ""]), "_at").alias("model_name")
        )
        .selectExpr(
            "model_name",
            *passthrough_columns,
            target,
            f"coalesce({', '.join(prediction_exprs)}) AS prediction",
        )
        .selectExpr("*", f"{target} - prediction AS residual")
    )


def compute_error_metrics(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_rows``, ``rmse``, ``mae`` and ``r2`` per group, weighting all readings equally."""
    return aggregate(scored, keys, METRICS)


def errors_overall_and_by_unit(scored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute each model's overall and per-unit error metrics in a single pass."""
    grouped = scored.groupingSets(
        [["model_name"], ["model_name", "sn"]], "model_name", "sn"
    )
    metrics = SideTable.of(grouped.agg(*map(F.expr, alias_expressions(METRICS)))).frame
    labelled = metrics.selectExpr(
        "model_name", "sn", f"{unit_label('sn')} AS unit", *METRICS
    )
    return metrics.filter("sn IS NULL").drop("sn"), labelled.filter("sn IS NOT NULL")


def errors_by_run(scored: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute each model's error metrics per run, joined with the run's firing conditions."""
    conditions = runs.select(
        "uid", "sn", "test_mode", "test_pressure", "cumulated_throughput"
    )
    run_metrics = compute_error_metrics(scored, ["model_name", "uid"]).join(
        conditions, "uid"
    )
    return run_metrics.select("model_name", *conditions.columns, *METRICS)


def errors_by_valve_phase(df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Compute each model's error metrics and bias per valve phase: opening, firing, closing and idle."""
    scored = score(with_columns(df, {"phase": VALVE_PHASE}), models, ["phase"])
    return aggregate(
        scored, ["model_name", "phase"], {**METRICS, "mean_residual": "avg(residual)"}
    )


def residual_diagnostics(scored: DataFrame) -> DataFrame:
    """Compute each model's residual mean, standard deviation and skewness, and exact absolute error percentiles.

    ``scored`` should already be staged.
    """
    residual_aggs = {
        "n_rows": "count(*)",
        "residual_mean": "avg(residual)",
        "residual_std": population_std("residual"),
        "residual_skewness": population_skewness("residual"),
    }
    abs_errors = scored.selectExpr("model_name", "residual", "abs(residual) AS value")
    return summarise_groups(
        abs_errors,
        ["model_name"],
        residual_aggs,
        {f"p{p}": p / 100 for p in ERROR_PERCENTILES},
    )


def estimated_error_percentiles(scored: DataFrame) -> DataFrame:
    """Estimate absolute error percentiles per model and unit using a quantile sketch."""
    abs_errors = scored.selectExpr("model_name", "sn", "abs(residual) AS value")
    return estimated_percentiles(abs_errors, ["model_name", "sn"], ERROR_PERCENTILES)


def prediction_scatter(scored: DataFrame, sample_size: int = 10_000) -> DataFrame:
    """Sample the same staged readings for every model and add axis limits that exclude outliers.

    The limits are computed from all rows: the central 99.8% of measured and predicted thrust combined, padded by
    5% on each side, with the lower limit clamped at 0.
    """
    thrust_values = scored.selectExpr(
        "model_name", f"explode(array({TARGET}, prediction)) AS value"
    )
    axis_limits = SideTable.of(
        summarise_groups(
            thrust_values, ["model_name"], {}, {"low": 0.001, "high": 0.999}
        ).selectExpr(
            "model_name",
            "greatest(0D, low - 0.05D * (high - low)) AS axis_min",
            "high + 0.05D * (high - low) AS axis_max",
        )
    )
    reference_model = axis_limits.narrowed(lambda df: df.select("model_name").limit(1))
    row_keys = reference_model.join_to(scored, ["model_name"]).select(*ROW_KEY)
    sampled_keys = SideTable.of(sample_rows(row_keys, ROW_KEY, sample_size))
    points = scored.join(sampled_keys.hinted(), list(ROW_KEY), "left_semi").selectExpr(
        "model_name",
        *ROW_KEY,
        TARGET,
        "prediction",
        "residual",
        "abs(residual) AS abs_error",
    )
    return axis_limits.join_to(points, ["model_name"])


def with_run_errors(scored: DataFrame) -> DataFrame:
    """Add the error metrics for each row's model and run. Expects staged rows from a small number of runs."""
    keys = ["model_name", "uid"]
    return SideTable.of(compute_error_metrics(scored, keys).drop("n_rows")).join_to(
        scored, keys
    )


def rank_descending(values: Sequence[float]) -> list[int]:
    """Return the 1-based descending rank of each value, breaking ties by input order."""
    return (np.argsort(np.argsort(-np.asarray(values), kind="stable")) + 1).tolist()


def importance_table(spark: SparkSession, models: Mapping[str, Model]) -> DataFrame:
    """Return feature importances, ranked within each model."""
    rows = []
    for name, model in models.items():
        importance = model.importance()
        rows += [
            (name, *entry)
            for entry in zip(
                model.features, importance, rank_descending(importance), strict=True
            )
        ]
    return create_local_df(
        spark, rows, "model string, feature string, importance double, rank_no int"
    )
