"""Test coverage, response delay, drift and error intervals on cases that can be verified by hand."""

import numpy as np
import pandas as pd
import pytest

from hotfire.analysis.campaign import compute_unit_drift
from hotfire.models.bootstrap import bootstrap_error_intervals
from hotfire.queries import archive
from hotfire.session import MAX_GROUP_ROWS
from tests.awkward import make_firing_readings, run, write_tables
from tests.brute_force import compute_error_metrics
from tests.support import assert_same_rows, settings, get_staged_file_sizes


def test_coverage_counts_test_as_done_when_any_run_has_readings(spark, tmp_path):
    metadata = [
        run(1, 3, test_id=1),
        run(1, 3, test_id=1),
        run(2, 3, test_id=1),
        run(3, 3, test_id=2),
    ]
    metadata += [run(4, 3, test_id=200), run(5, 25, test_id=112)]
    samples = [
        reading for uid in (1, 2, 4, 5, 6) for reading in make_firing_readings(uid, 10)
    ]
    coverage_df = archive.campaign_coverage(
        spark, write_tables(tmp_path, run_metadata=metadata, run_samples=samples)
    )
    by_unit = {row.sn: row[1:] for row in coverage_df.collect()}
    assert sorted(by_unit) == list(range(1, 26))
    assert by_unit[3] == ("train", 4, 3, 30, 1, list(range(2, 113)), False)
    assert by_unit[24] == ("test", 0, 0, 0, 0, list(range(1, 113)), False)
    assert by_unit[25] == ("test", 1, 1, 10, 1, list(range(1, 112)), False)


def test_correlation_peaks_at_true_response_delay(spark, tmp_path):
    ton = np.random.default_rng(0).integers(0, 2, 200).tolist()
    samples = [
        {"uid": 1, "pos": 3 * i, "ton": ton[i], "thrust": ton[i - 7] * 2.0, "mfr": 5.0}
        for i in range(200)
    ]
    delay_df = archive.response_delay(
        spark, write_tables(tmp_path, run_metadata=[run(1, 4)], run_samples=samples)
    )
    assert delay_df.count() == 102
    assert delay_df.where("peak").collect() == [
        (4, "thrust", 7, 0.07, 193, pytest.approx(1), True)
    ]


def test_drift_matches_hand_computed_values(spark):
    values_by_unit = {
        1: [1, 2, 2, 3],
        13: [0, 2, 2, 2, 9],
        14: [2, 3, 1, 2],
        15: [3, 3],
    }
    rows = [
        (sn, "train" if sn == 1 else "test", float(x))
        for sn, values in values_by_unit.items()
        for x in values
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        actual = compute_unit_drift(
            spark.createDataFrame(rows, "sn long, split string, x double"), ["x"]
        ).collect()
    assert {row.sn: row[2:] for row in actual} == {
        13: pytest.approx((5, 4, 1, 1, 2**0.5, 0.2)),
        14: pytest.approx((4, 4, 0, 0, 0, 0)),
        15: pytest.approx((2, 4, 0, 0, 2**0.5, 0.75)),
    }


def test_drift_is_exact_across_buckets_and_passes_without_staging_values(spark):
    df = spark.range(60_000).selectExpr(
        "12 + id % 3 AS sn",
        "if(id % 3 = 0, 'train', 'test') AS split",
        "if(id % 11 = 0, NULL, sin(id) * (1 + id % 3 / 50)) AS smooth",
        "greatest(0D, round(cos(id) + id % 3 / 5, 1)) AS tied",
    )
    existing_files = get_staged_file_sizes(spark)
    with settings(spark, {MAX_GROUP_ROWS: 200}):
        actual = compute_unit_drift(df, ["smooth", "tied"]).collect()
    assert (
        sum(
            size
            for path, size in get_staged_file_sizes(spark).items()
            if path not in existing_files
        )
        < 60_000 * 4
    )

    pdf = df.toPandas()
    assert len(actual) == 4
    for row in actual:
        train, test = (
            np.sort(pdf[pdf.sn == sn][row.variable].dropna()) for sn in (12, row.sn)
        )
        ecdfs = [
            np.searchsorted(sample, np.append(train, test), "right") / len(sample)
            for sample in (train, test)
        ]
        assert row[2:6] == (
            len(test),
            len(train),
            (test < train[0]).sum(),
            (test > train[-1]).sum(),
        )
        assert row.ks_distance == np.abs(ecdfs[0] - ecdfs[1]).max()


def test_error_intervals_match_reference_bootstrap(spark):
    rng = np.random.default_rng(1)
    runs = [rng.normal(0, [3, 0.2 + uid / 10], (5 + uid, 2)) for uid in range(16)]
    scored_pdf = pd.concat(
        pd.DataFrame(values, columns=["thrust", "residual"]).assign(
            uid=uid, sn=13 if uid else 14, model_name=model
        )
        for uid, values in enumerate(runs)
        for model in ("one", "twin")
    )
    intervals = bootstrap_error_intervals(spark.createDataFrame(scored_pdf)).toArrow()
    assert_same_rows(
        bootstrap_error_intervals(
            spark.createDataFrame(scored_pdf[::-1]).repartition(3)
        ),
        intervals,
    )
    actual = {
        tuple(row.values())[:3]: tuple(row.values())[3:]
        for row in intervals.to_pylist()
    }

    def evaluate_runs(uids) -> list[float]:
        thrust, residual = np.vstack([runs[uid] for uid in uids]).T
        return compute_error_metrics(thrust, thrust - residual)

    resampled = np.array(
        [evaluate_runs(rng.integers(0, 16, 16)) for _ in range(10_000)]
    )
    for metric, expected, replicates, single_run_value in zip(
        ("rmse", "mae", "r2"), evaluate_runs(range(16)), resampled.T, evaluate_runs([0])
    ):
        n_runs, estimate, low, high = actual["one", "test", metric]
        assert (n_runs, estimate) == (16, pytest.approx(expected))
        assert (
            0.01 < (replicates < low).mean() < 0.045
            and 0.955 < (replicates < high).mean() < 0.99
        )
        assert actual["twin", "test", metric] == pytest.approx(
            actual["one", "test", metric]
        )
        assert actual["one", "SN14", metric] == pytest.approx(
            (1, single_run_value, single_run_value, single_run_value)
        )
