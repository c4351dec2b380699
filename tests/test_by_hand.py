"""Test statistics, chart data, run features and error tables against hand-computed or pandas results."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from hotfire.analysis import charts, statistics
from hotfire.operators.recordings import Recordings
from hotfire.queries import scoring
from hotfire.runs import features
from hotfire.runs.pulses import detect_anomaly_episodes
from tests.awkward import run, write_tables

# Nine synthetic runs: five from a train unit and four from a test unit.
RUNS = pd.DataFrame(
    {
        "uid": range(1, 10),
        "sn": [1] * 5 + [13] * 4,
        "split": ["train"] * 5 + ["test"] * 4,
        "test_id": [1, 2, 3, 4, 5, 1, 2, 12, 13],
        "test_mode": ["b", "a", "B"] * 3,
        "test_pressure": 10.0,
        "thrust_mean": [1.0, 2, 3, 4, 5, 6, 7, 8, 41],
        "mfr_mean": [None, *[20.0] * 8],
        "cumulated_throughput": np.arange(9.0),
        "cumulated_on_time": 2.0,
        "cumulated_pulses": 100.0,
        "duty_cycle": 0.25,
        "avg_pulse_duration": 0.5,
    }
)


@pytest.fixture(scope="module")
def dataset(spark):
    return spark.createDataFrame(pa.Table.from_pandas(RUNS))


def test_summary_statistics_match_pandas(dataset):
    actual = (
        statistics.summary_statistics(dataset)
        .toPandas()
        .set_index(["scope", "variable"])
    )
    for scope, rows in [("all", RUNS), *RUNS.groupby("split")]:
        for column in ("thrust_mean", "mfr_mean", "test_id"):
            values = rows[column]
            q1, q3 = values.quantile([0.25, 0.75])
            expected = [
                *values.agg(["count", "mean", "median", "std", "min", "max"]),
                q1,
                q3,
                q3 - q1,
                values.skew(),
            ]
            assert list(actual.loc[scope, column]) == pytest.approx(expected)


def test_histograms_match_numpy(dataset):
    actual = charts.performance_histograms(dataset, bins=10).toPandas()
    for metric in ("thrust_mean", "mfr_mean"):
        counts, edges = np.histogram(RUNS[metric].dropna(), 10)
        histogram = actual[actual.metric == metric].sort_values("bin_low")
        assert list(histogram.n) == list(counts)
        assert [*histogram.bin_low, histogram.bin_high.max()] == pytest.approx(edges)


def test_box_plot_statistics_and_outliers(dataset):
    box = charts.box_by_pressure(dataset).where("metric = 'thrust_mean'").first()
    assert (box.n, box.q1, box.median, box.q3) == (9, 3, 5, 7)
    assert (box.whisker_low, box.whisker_high, box.fliers) == (1, 8, [41])
    assert charts.outlier_runs(dataset).select("uid", "metric", "value").collect() == [
        (9, "thrust_mean", 41)
    ]


def test_ageing_trends_match_least_squares_fit(dataset):
    trends = {
        (row.factor, row.metric): row for row in charts.ageing_trends(dataset).collect()
    }
    fit = trends["cumulated_throughput", "thrust_mean"]
    age = RUNS.cumulated_throughput
    slope, intercept = np.polyfit(age, RUNS.thrust_mean, 1)
    assert (fit.slope, fit.intercept, fit.r2) == pytest.approx(
        (slope, intercept, age.corr(RUNS.thrust_mean) ** 2)
    )
    assert fit.line_y == pytest.approx(intercept + slope * np.linspace(0, 8, 100))
    assert trends["cumulated_on_time", "thrust_mean"].slope is None


def test_build_run_features(dataset):
    by_uid = {row.uid: row for row in features.run_features(dataset).collect()}
    last_run = by_uid[9]
    assert (by_uid[1].mode_flags, last_run.mode_flags) == (
        [False, False, True],
        [True, False, False],
    )
    assert by_uid[1].acceptance_thrust_mean is None
    baseline = (
        last_run.acceptance_thrust_mean,
        last_run.acceptance_thrust_std,
        last_run.acceptance_thrust_trend,
    )
    assert baseline == pytest.approx((7, 1, 11 / 74))
    assert [last_run[name] for name in features.DERIVED_FEATURES] == pytest.approx(
        [80, 2.5, 50, 8 / 2.000001, 100 / 2.000001]
    )


def test_episode_ends_when_anomaly_code_changes(spark):
    codes = {0: 0.0, 1: 3.0, 5: 3.0, 6: 4.0, 7: 0.0, 8: 3.0}
    rows = [(1, pos, float(pos != 6), float(pos), code) for pos, code in codes.items()]
    readings_df = spark.createDataFrame(
        rows, "uid long, pos long, ton double, thrust double, anomaly_code double"
    )
    assert sorted(
        Recordings.of(readings_df).compute(detect_anomaly_episodes).collect()
    ) == [
        (1, 1, 5, 3, 0.02, 3),
        (1, 6, 6, 4, 0.01, None),
        (1, 8, 8, 3, 0.01, 8),
    ]


def test_saved_model_error_metrics(spark, tmp_path):
    """The model predicts 1 + 2 * (ton - 0.5) / 0.5, which is 3 here. Each run's first ten readings are not scored."""
    thrust_by_uid = {1: [0] * 10 + [2, 4], 2: [0] * 10 + [3, 7]}
    samples = [
        {"uid": uid, "pos": pos, "ton": 1, "thrust": thrust, "mfr": 1}
        for uid, values in thrust_by_uid.items()
        for pos, thrust in enumerate(values)
    ]
    terms = [
        {
            "model_name": "m",
            "feature": "ton",
            "feature_mean": 0.5,
            "feature_std": 0.5,
            "coefficient": 2,
        },
        {
            "model_name": "m",
            "feature": "intercept",
            "feature_mean": 0,
            "feature_std": 1,
            "coefficient": 1,
        },
    ]
    data_dir = write_tables(
        tmp_path,
        run_metadata=[run(1, 13), run(2, 14)],
        run_samples=samples,
        saved_models=terms,
    )
    [overall] = scoring.evaluate_saved_models(spark, data_dir).collect()
    assert overall[1:] == pytest.approx((4, (18 / 4) ** 0.5, 1.5, 1 - 18 / 14))
    by_unit = {
        row.unit: row[3:] for row in scoring.unit_errors(spark, data_dir).collect()
    }
    assert by_unit == {
        "SN13": pytest.approx((2, 1, 1, 0)),
        "SN14": pytest.approx((2, 8**0.5, 2, -1)),
    }
    residuals = scoring.residual_diagnostics(spark, data_dir).first()
    assert (
        residuals.residual_mean,
        residuals.residual_std,
        residuals.p50,
    ) == pytest.approx((1, 3.5**0.5, 1))
