"""Build one table per exploration chart from the run dataset. Rendering is left to downstream tools."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hotfire.analysis.distributions import (
    box_plot,
    fliers,
    histogram,
    normal_probability_plot,
)
from hotfire.analysis.statistics import correlation_matrix, describe
from hotfire.functions.statistics import linear_fit
from hotfire.functions.values import interpolate, unit_label
from hotfire.operators.frames import (
    aggregate,
    with_columns,
    create_local_df,
    unpivot_columns,
)
from hotfire.operators.ranking import with_row_number
from hotfire.operators.sampling import sample_rows
from hotfire.operators.staging import SideTable
from hotfire.schema import AGE_COLUMNS, PERFORMANCE_COLUMNS

KEY_VARIABLES = (*PERFORMANCE_COLUMNS, "test_pressure", "cumulated_throughput")
BOX_VARIABLES = (*PERFORMANCE_COLUMNS, "test_pressure", *AGE_COLUMNS)


def performance_histograms(dataset: DataFrame, bins: int = 50) -> DataFrame:
    """Compute histograms of mean thrust and mean flow over all runs, with summary statistics."""
    values = unpivot_columns(dataset, [], PERFORMANCE_COLUMNS, "metric")
    summary = describe(values, ["metric"]).select("metric", "median", "std", "skewness")
    return histogram(values, ["metric"], bins).join(summary, "metric")


def split_histograms(dataset: DataFrame, bins: int = 30) -> DataFrame:
    """Compute histograms of the key variables per split, to check whether the test units are representative."""
    return histogram(
        unpivot_columns(dataset, ["split"], KEY_VARIABLES, "variable"),
        ["variable", "split"],
        bins,
    )


def anomaly_histograms(dataset: DataFrame, bins: int = 30) -> DataFrame:
    """Compute histograms of mean thrust for normal and anomalous runs."""
    values = unpivot_columns(dataset, ["anomalous"], ["thrust_mean"], "metric")
    return histogram(values, ["anomalous"], bins).drop("mean")


def box_by_split(dataset: DataFrame) -> DataFrame:
    """Compute box plot statistics for performance, pressure and age per split."""
    return box_plot(
        unpivot_columns(dataset, ["split"], BOX_VARIABLES, "variable"),
        ["variable", "split"],
    )


def box_by_pressure(dataset: DataFrame) -> DataFrame:
    """Compute box plot statistics for mean thrust and mean flow per inlet pressure."""
    return box_plot(
        unpivot_columns(dataset, ["test_pressure"], PERFORMANCE_COLUMNS, "metric"),
        ["metric", "test_pressure"],
    )


def outlier_runs(dataset: DataFrame) -> DataFrame:
    """Return runs whose mean thrust or flow is an outlier among runs at the same inlet pressure."""
    values = unpivot_columns(
        dataset, ["uid", "sn", "test_pressure"], PERFORMANCE_COLUMNS, "metric"
    )
    return fliers(values, ["metric", "test_pressure"])


def box_by_mode(dataset: DataFrame) -> DataFrame:
    """Compute box plot statistics for mean thrust and mean flow per test mode."""
    return box_plot(
        unpivot_columns(dataset, ["test_mode"], PERFORMANCE_COLUMNS, "metric"),
        ["metric", "test_mode"],
    )


def correlation_heatmap(dataset: DataFrame) -> DataFrame:
    """Return the triangle of the correlation matrix shown in the heatmap."""
    return correlation_matrix(dataset).filter("in_heatmap")


def ageing_trends(dataset: DataFrame, points: int = 100) -> DataFrame:
    """Fit a fleet-wide linear regression of each performance metric on each age variable."""
    by_factor = unpivot_columns(
        dataset, PERFORMANCE_COLUMNS, AGE_COLUMNS, "factor"
    ).withColumnRenamed("value", "age")
    fits = aggregate(
        by_factor.unpivot(
            ["factor", "age"], list(PERFORMANCE_COLUMNS), "metric", "value"
        ),
        ["factor", "metric"],
        {
            "n": "count(value)",
            **linear_fit("age", "value"),
            "x_min": "min(age)",
            "x_max": "max(age)",
        },
    )
    pairs = [
        (factor, metric) for factor in AGE_COLUMNS for metric in PERFORMANCE_COLUMNS
    ]
    all_keys = create_local_df(
        dataset.sparkSession, pairs, "factor string, metric string"
    )
    x_expr = interpolate("x_min", "x_max", f"step / {points - 1}")
    line_expr = f"if(slope IS NULL, NULL, transform(sequence(0, {points - 1}), step -> intercept + slope * {x_expr}))"
    return with_columns(
        all_keys.join(fits, ["factor", "metric"], "left"),
        {"n": "coalesce(n, 0)", "line_y": line_expr},
    )


def unit_degradation_rates(dataset: DataFrame) -> DataFrame:
    """Fit a linear regression of performance on cumulative propellant throughput for each unit."""
    values = dataset.unpivot(
        ["sn", "split", "cumulated_throughput"],
        list(PERFORMANCE_COLUMNS),
        "metric",
        "value",
    )
    fit_exprs = {"n": "count(value)", **linear_fit("cumulated_throughput", "value")}
    return aggregate(values, ["sn", "metric", "split"], fit_exprs)


def performance_points(dataset: DataFrame) -> DataFrame:
    """Return scatter plot points for performance against pressure and age."""
    points = unpivot_columns(
        dataset,
        ["uid", "split", "test_pressure", *AGE_COLUMNS],
        PERFORMANCE_COLUMNS,
        "metric",
    )
    return points.select(
        "uid", "metric", "split", "value", "test_pressure", *AGE_COLUMNS
    )


def normal_qq(dataset: DataFrame) -> DataFrame:
    """Compute normal Q-Q plot data for mean thrust and mean flow."""
    return normal_probability_plot(
        unpivot_columns(dataset, ["uid"], PERFORMANCE_COLUMNS, "metric"),
        ["metric"],
        "uid",
    )


def pair_sample(dataset: DataFrame, size: int = 500) -> DataFrame:
    """Return a deterministic sample of runs with the key variables, for a pair plot."""
    return sample_rows(dataset.select("uid", "split", *KEY_VARIABLES), ["uid"], size)


def degradation_series(dataset: DataFrame, units_per_split: int = 3) -> DataFrame:
    """Return lifetime performance for the first units of each split, numbered by cumulative propellant throughput."""
    rank_expr = "row_number() OVER (PARTITION BY split ORDER BY sn)"
    ranked_units = with_columns(
        dataset.select("split", "sn").distinct(), {"place": rank_expr}
    )
    first_units = SideTable.of(
        ranked_units.filter(f"place <= {units_per_split}").select("sn")
    )
    runs = first_units.join_to(
        dataset.select(
            "uid", "sn", "split", "cumulated_throughput", *PERFORMANCE_COLUMNS
        ),
        ["sn"],
    )
    return with_row_number(
        runs, ["sn"], ["cumulated_throughput", "uid"], "point_no"
    ).selectExpr(
        "uid",
        "sn",
        f"{unit_label('sn')} AS unit",
        "split",
        "point_no",
        "cumulated_throughput",
        *PERFORMANCE_COLUMNS,
    )


def anomalies_by_split(dataset: DataFrame) -> DataFrame:
    """Count normal and anomalous runs per split."""
    count_exprs = {
        "n_normal": "count_if(NOT anomalous)",
        "n_anomalous": "count_if(anomalous)",
    }
    return aggregate(dataset, ["split"], count_exprs)


def anomalies_by_unit(dataset: DataFrame) -> DataFrame:
    """Count total and anomalous runs per unit."""
    return aggregate(
        dataset,
        ["sn", "split"],
        {"n_runs": "count(*)", "n_anomalous": "count_if(anomalous)"},
    )


def top_anomaly_codes(dataset: DataFrame, top: int = 10) -> DataFrame:
    """Return the most frequent anomaly codes, breaking ties by the lower code."""
    counts = aggregate(
        dataset.filter("anomaly_code > 0"), ["anomaly_code"], {"n_runs": "count(*)"}
    )
    top_codes = (
        counts.orderBy(["n_runs", "anomaly_code"], ascending=[False, True])
        .limit(top)
        .collect()
    )
    rows = [(rank, *row) for rank, row in enumerate(top_codes, start=1)]
    return create_local_df(
        dataset.sparkSession, rows, "rank_no int, anomaly_code double, n_runs bigint"
    )


@dataclass(frozen=True)
class Chart:
    """A chart's table builder and the run dataset columns it requires."""

    build: Callable[[DataFrame], DataFrame]
    needs: tuple[str, ...]


CHARTS = {
    "performance_histograms": Chart(performance_histograms, PERFORMANCE_COLUMNS),
    "split_histograms": Chart(split_histograms, ("split", *KEY_VARIABLES)),
    "anomaly_histograms": Chart(anomaly_histograms, ("anomalous", "thrust_mean")),
    "box_by_split": Chart(box_by_split, ("split", *BOX_VARIABLES)),
    "box_by_pressure": Chart(box_by_pressure, ("test_pressure", *PERFORMANCE_COLUMNS)),
    "box_by_mode": Chart(box_by_mode, ("test_mode", *PERFORMANCE_COLUMNS)),
    "correlation_matrix": Chart(correlation_heatmap, ()),
    "ageing_trends": Chart(ageing_trends, (*AGE_COLUMNS, *PERFORMANCE_COLUMNS)),
    "performance_points": Chart(performance_points, ("uid", "split", *BOX_VARIABLES)),
    "normal_qq": Chart(normal_qq, ("uid", *PERFORMANCE_COLUMNS)),
    "pair_sample": Chart(pair_sample, ("uid", "split", *KEY_VARIABLES)),
    "degradation_series": Chart(
        degradation_series,
        ("uid", "sn", "split", "cumulated_throughput", *PERFORMANCE_COLUMNS),
    ),
    "anomalies_by_split": Chart(anomalies_by_split, ("split", "anomalous")),
    "anomalies_by_unit": Chart(anomalies_by_unit, ("sn", "split", "anomalous")),
    "top_anomaly_codes": Chart(top_anomaly_codes, ("anomaly_code",)),
}
