"""Per-run outlier detection using the interquartile range (IQR) rule. Outliers are reported, never removed."""

from pyspark.sql import DataFrame

from hotfire.functions.values import finite_or_null, outlier_fences
from hotfire.operators.frames import aggregate, with_columns
from hotfire.operators.layouts import RunLayout
from hotfire.schema import SIGNALS

QUARTILES = {"q1": 0.25, "q3": 0.75}

# Accuracy for approx_percentile: the relative rank error within a run is at most 1 / QUARTILE_ACCURACY.
QUARTILE_ACCURACY = 1000


def with_outliers(readings: DataFrame, layout: RunLayout) -> DataFrame:
    """Add exact per-run quartiles and ``<signal>_outlier``: the value if outside the IQR fences, otherwise null."""
    quartile_specs = {
        f"{signal}_{name}": (signal, p)
        for signal in SIGNALS
        for name, p in QUARTILES.items()
    }
    return _mark_outliers(layout.with_quantiles(readings, quartile_specs))


def summarise_outliers(readings: DataFrame, layout: RunLayout) -> DataFrame:
    """Return exact quartiles, IQR fences and the outlier count, minimum and maximum for each run and signal."""
    return _summarise_per_signal(with_outliers(readings, layout), layout.key)


def summarise_outliers_approx(readings: DataFrame, layout: RunLayout) -> DataFrame:
    """Screen raw runs cheaply using approximate quartiles. Counts outside the resulting fences are exact."""
    finite_df = readings.selectExpr(
        layout.key, *(f"{finite_or_null(signal)} AS {signal}" for signal in SIGNALS)
    )
    quartile_exprs = {
        f"{signal}_{name}": f"approx_percentile({signal}, array(0.25, 0.75), {QUARTILE_ACCURACY})[{index}]"
        for signal in SIGNALS
        for index, name in enumerate(QUARTILES)
    }
    flagged_df = _mark_outliers(
        layout.join(finite_df, aggregate(finite_df, [layout.key], quartile_exprs))
    )
    return _summarise_per_signal(flagged_df, layout.key).drop(
        "min_outlier", "max_outlier"
    )


def _mark_outliers(readings: DataFrame) -> DataFrame:
    outlier_exprs = {}
    for signal in SIGNALS:
        lower, upper = outlier_fences(f"{signal}_q1", f"{signal}_q3")
        outlier_exprs[f"{signal}_outlier"] = (
            f"if({signal} < {lower} OR {signal} > {upper}, {signal}, NULL)"
        )
    return with_columns(readings, outlier_exprs)


def _summarise_per_signal(flagged_df: DataFrame, key: str) -> DataFrame:
    def build_summary_expr(signal: str) -> str:
        q1 = f"min({signal}_q1)"
        q3 = f"min({signal}_q3)"
        outlier = f"{signal}_outlier"
        lower, upper = outlier_fences(q1, q3)
        return f"""struct(
            '{signal}' AS signal, count({signal}) AS n, {q1} AS q1, {q3} AS q3,
            {lower} AS lower_fence, {upper} AS upper_fence,
            count({outlier}) AS n_outliers, min({outlier}) AS min_outlier, max({outlier}) AS max_outlier)"""

    per_run_df = aggregate(
        flagged_df,
        [key],
        {"signals": f"array({', '.join(map(build_summary_expr, SIGNALS))})"},
    )
    return per_run_df.selectExpr(key, "inline(signals)").filter("n > 0")
