"""Test random samples and approximate quantiles against the full dataset, as their exact output is unspecified."""

import math
from statistics import NormalDist

import numpy as np
import pyarrow as pa

from hotfire.analysis import charts
from hotfire.queries import archive, exploration, scoring
from tests.support import assert_same_rows, run_sql_query


def assert_sampled_from(
    sample: pa.Table, population: pa.Table, join_keys: list[str]
) -> None:
    assert_same_rows(
        sample,
        population.join(sample, join_keys, join_type="left semi").select(
            sample.column_names
        ),
    )


def assert_within_rank_error(
    estimate: float, values, probability: float, rank_error: float
) -> None:
    sorted_values, n = np.sort(values), len(values)
    min_rank = math.floor((probability - rank_error) * n)
    max_rank = math.ceil((probability + rank_error) * n) + 1
    assert (
        sorted_values[max(min_rank, 1) - 1]
        <= estimate
        <= sorted_values[min(max_rank, n) - 1]
    )


def test_pair_sample_preserves_run_values(spark, awkward):
    dataset = run_sql_query("run_dataset", awkward)
    full_sample = exploration.pair_sample(spark, awkward).toArrow()
    assert_same_rows(full_sample, dataset.select(full_sample.column_names))
    assert (
        charts.pair_sample(spark.createDataFrame(dataset), size=20).distinct().count()
        == 20
    )


def test_example_traces_contain_three_complete_runs_with_error_metrics(spark, awkward):
    traces = scoring.example_traces(spark, awkward).toArrow()
    assert len(traces["uid"].unique()) == 3
    readings_df = spark.read.parquet(f"{awkward}/run_samples.parquet").select(
        "uid", "pos", "time_s", "ton"
    )
    errors = run_sql_query("run_errors", awkward).select(
        ["model_name", "uid", "rmse", "mae", "r2"]
    )
    scored = run_sql_query("score_saved_models", awkward).join(
        errors, ["model_name", "uid"]
    )
    assert_sampled_from(
        traces, scored.join(readings_df.toArrow(), ["uid", "pos"]), ["uid"]
    )


def test_scatter_shares_sample_across_models_and_derives_axis_limits_from_all_rows(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    points = scoring.prediction_scatter(spark, data_dir).toArrow()
    scored = run_sql_query("score_saved_models", data_dir)
    assert_sampled_from(
        points.drop_columns(["abs_error", "axis_min", "axis_max"]),
        scored,
        ["uid", "pos"],
    )
    points_by_model = points.to_pandas().groupby("model_name")
    for model_name, rows in scored.to_pandas().groupby("model_name"):
        low, high = np.quantile([rows.thrust, rows.prediction], [0.001, 0.999])
        margin = 0.05 * (high - low)
        model_points = points_by_model.get_group(model_name)
        assert len(model_points) == 10_000
        assert np.allclose(
            model_points[["axis_min", "axis_max"]],
            [max(0, low - margin), high + margin],
        )
        assert (model_points.abs_error == model_points.residual.abs()).all()


def test_approx_signal_quantiles_are_within_rank_error(spark, awkward):
    units = run_sql_query("clean_metadata", awkward).to_pandas()[["uid", "sn"]]
    firing_readings = (
        run_sql_query("present_samples", awkward)
        .to_pandas()
        .query("ton == 1")
        .merge(units)
    )
    groups = (
        firing_readings.melt("sn", ["thrust", "mfr"], "signal")
        .dropna()
        .groupby(["sn", "signal"])
        .value
    )
    actual = archive.approx_signal_quantiles(spark, awkward).collect()
    assert {(row.sn, row.signal): row.n for row in actual} == groups.count().to_dict()
    for sn, signal, _, *estimates in actual:
        for estimate, probability in zip(
            estimates, (0.01, 0.25, 0.5, 0.75, 0.99), strict=True
        ):
            assert_within_rank_error(
                estimate, groups.get_group((sn, signal)), probability, 0.001
            )


def test_outlier_counts_are_exact_for_approx_iqr_fences(spark, awkward):
    readings = run_sql_query("present_samples", awkward).to_pandas()
    groups = (
        readings.melt("uid", ["thrust", "mfr"], "signal")
        .dropna()
        .groupby(["uid", "signal"])
        .value
    )
    actual = archive.approx_outlier_fences(spark, awkward).collect()
    assert {(row.uid, row.signal): row.n for row in actual} == groups.count().to_dict()
    for uid, signal, _, q1, q3, lower, upper, n_outliers in actual:
        values = groups.get_group((uid, signal))
        assert_within_rank_error(q1, values, 0.25, 0.005)
        assert_within_rank_error(q3, values, 0.75, 0.005)
        assert (lower, upper) == (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
        assert n_outliers == (~values.between(lower, upper)).sum()


def test_approx_error_percentiles_are_within_rank_error(spark, awkward):
    # Bounds are compared without tolerance, so use Spark's residuals; the SQL reference may round differently.
    scored = scoring.score_saved_models(spark, awkward).toPandas()
    groups = scored.residual.abs().groupby([scored.model_name, scored.sn])
    actual = scoring.approx_error_percentiles(spark, awkward).collect()
    assert {
        (row.model_name, row.sn): row.n for row in actual
    } == groups.count().to_dict()
    for model_name, sn, _, *estimates in actual:
        for estimate, probability in zip(
            estimates, (0.5, 0.9, 0.95, 0.99), strict=True
        ):
            assert_within_rank_error(
                estimate, groups.get_group((model_name, sn)), probability, 0.001
            )


def test_normal_probability_plot_uses_filliben_positions(spark, awkward):
    dataset = run_sql_query("run_dataset", awkward).to_pandas()
    for metric, points in (
        exploration.normal_qq(spark, awkward)
        .toPandas()
        .sort_values("rank_no")
        .groupby("metric")
    ):
        values = np.sort(dataset[metric].dropna())
        n = len(values)
        positions = [
            1 - 0.5 ** (1 / n),
            *((np.arange(2, n) - 0.3175) / (n + 0.365)),
            0.5 ** (1 / n),
        ]
        quantiles = [NormalDist().inv_cdf(position) for position in positions]
        assert list(points.rank_no) == list(range(1, n + 1))
        assert np.allclose([points.value, points.normal_quantile], [values, quantiles])
        expected_fit = [
            *np.polyfit(quantiles, values, 1),
            np.corrcoef(quantiles, values)[0, 1],
        ]
        assert np.allclose(points[["slope", "intercept", "r"]], expected_fit)
