"""Test cleaning, pulses and features on small hand-computed cases, and check their query plans."""

import re
from statistics import fmean, pstdev

import pytest

from hotfire.models.features import FeatureSpec, build_feature_rows, select_model_runs
from hotfire.operators.recordings import Recordings
from hotfire.queries import archive, scoring
from hotfire.runs.cleaning import cleaned
from hotfire.runs.figures import compute_run_metrics
from hotfire.runs.metadata import clean_metadata
from tests.awkward import NAN, to_arrow_table, run
from tests.support import run_sql_query


def recordings(spark, runs: dict[int, dict[str, list]]) -> Recordings:
    """Build recordings from ``{uid: {column: values}}``; ``pos`` and ``time_s`` default to sequential values."""
    rows = [
        {"uid": uid, "pos": pos, "time_s": pos / 100}
        | dict(zip(columns, values, strict=True))
        for uid, columns in runs.items()
        for pos, values in enumerate(zip(*columns.values(), strict=True))
    ]
    return Recordings.of(spark.createDataFrame(to_arrow_table("run_samples", rows)))


def test_cleaning_interpolates_by_position_then_deduplicates(spark):
    runs = {
        1: {"thrust": [None, 1, NAN, None, 4, None, 6, None]},
        2: {"pos": [0, 1, 10], "thrust": [0, None, 10], "ton": [0, None, 1]},
        3: {"time_s": [5, 6, None, 5, 4], "thrust": [1, 1, None, 1, 1]},
    }
    actual = (
        cleaned(recordings(spark, runs))
        .rows.toPandas()
        .sort_values("pos")
        .groupby("uid")
        .agg(list)
    )
    assert actual.thrust[1] == [1, 1, 2, 3, 4, 5, 6, 6]
    assert (actual.thrust[2], actual.ton[2]) == ([0, 1, 10], [0, 0.5, 1])
    assert actual.pos[3] == [0, 1, 4]


def test_pulse_metrics_at_run_boundaries(spark):
    commands = {1: [1, 1, 0, 0, 1, 1], 2: [0, 0, 1], 3: [0, 0, 0], 4: [1, 1, 1, 1]}
    runs = {uid: {"ton": ton} for uid, ton in commands.items()} | {
        5: {"pos": [0, 1, 3, 7], "ton": [0, 1, 1, 0]}
    }
    metrics_df = cleaned(recordings(spark, runs)).compute(compute_run_metrics)
    columns = (
        "pulses_count",
        "min_pulse_duration",
        "max_pulse_duration",
        "on_time_test",
    )
    assert {
        uid: values for uid, *values in metrics_df.select("uid", *columns).collect()
    } == {
        1: [1, 0.01, 0.02, 0.04],
        2: [1, None, None, 0.01],
        3: [0, None, None, 0.0],
        4: [0, 0.03, 0.03, 0.04],
        5: [1, 0.06, 0.06, 0.02],
    }


def test_lag_and_rolling_window_are_configurable(spark):
    spec = FeatureSpec(lag=6, rolling_window=2)
    readings = recordings(
        spark, {1: {"thrust": range(1, 9), "ton": [0, 1] * 4, "mfr": range(11, 19)}}
    )
    runs = select_model_runs(
        spark.createDataFrame(to_arrow_table("run_metadata", [run(1, 1)]))
    )
    first, second = sorted(build_feature_rows(readings, runs, spec).collect())
    assert len(spec.names) == 14
    assert (
        first.pos,
        first.thrust,
        first.thrust_lag2,
        first.thrust_lag6,
        first.mfr_lag1,
    ) == (6, 7, 5, 1, 16)
    assert (second.rolling_mean, second.rolling_std, second.ton, second.ton_lag5) == (
        6.5,
        0.5,
        1,
        0,
    )


def test_rolling_window_longer_than_lag_starts_with_partial_windows(spark):
    thrust = [float(n * n) for n in range(12)]
    readings = recordings(
        spark, {1: {"thrust": thrust, "ton": [1] * 12, "mfr": thrust}}
    )
    runs = select_model_runs(
        spark.createDataFrame(to_arrow_table("run_metadata", [run(1, 1)]))
    )
    rows = sorted(
        build_feature_rows(
            readings, runs, FeatureSpec(lag=6, rolling_window=10)
        ).collect()
    )
    assert [row.pos for row in rows] == list(range(6, 12))
    for row in rows:
        window = thrust[max(0, row.pos - 10) : row.pos]
        assert (row.rolling_mean, row.rolling_std) == pytest.approx(
            (fmean(window), pstdev(window))
        )


def test_null_flag_can_default_to_true(spark):
    metadata_df = spark.createDataFrame(
        to_arrow_table("run_metadata", [run(1, 1, vl2=False, vl3=None)])
    )
    assert clean_metadata(metadata_df, missing_flag=True).select(
        "vl2", "vl3"
    ).collect() == [(False, True)]


def test_out_of_range_readings_are_counted(spark, awkward, out):
    valid_count = archive.physical_range_filter(spark, awkward, out.location).count()
    counts = out.read("possible_readings_counts").first()
    assert counts.asDict() == {
        "removed": run_sql_query("clean_samples", awkward).num_rows - valid_count
    }


@pytest.mark.parametrize(
    "query",
    [
        archive.run_aggregates,
        archive.valve_pulses,
        archive.iqr_outliers,
        scoring.score_saved_models,
    ],
)
def test_normal_sized_runs_are_scanned_and_shuffled_once_without_python_udfs(
    spark, awkward, capsys, query
):
    query(spark, awkward).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("run_samples.parquet") == 1
    assert len(re.findall(r"\) Exchange\nInput [^\n]*\bpos#", plan)) == 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)
