"""Test the distributed operators against NumPy and pandas on every code path selected by input size."""

from collections import Counter
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from hotfire.errors import TooManyRowsError
from hotfire.functions.normal import normal_quantile
from hotfire.operators import layouts
from hotfire.operators.frames import collect_at_most, create_local_df
from hotfire.operators.layouts import SegmentedRuns, WholeRunLayout
from hotfire.operators.moments import pool_moments_excluding, compute_grouped_moments
from hotfire.operators.quantiles import (
    build_rank_predicates,
    compute_equal_frequency_edges,
    summarise_groups,
)
from hotfire.operators.ranking import with_row_number
from hotfire.operators.recordings import Recordings
from hotfire.operators.sampling import sample_rows, sample_share
from hotfire.operators.staging import SideTable, get_staging_dir
from hotfire.session import MAX_GROUP_ROWS
from tests.support import assert_same_rows, settings

RNG = np.random.default_rng(1)
GROUPS = {
    "one": np.array([3.0]),
    "small": RNG.normal(size=10),
    "smooth": RNG.normal(size=3001),
    "constant": np.full(500, 0.1),
    "ties": RNG.choice([-1.0, 0.0, 0.5, 7.0], 2000),
    "far outliers": np.concatenate([RNG.normal(size=900), [1e300, -1e300, 1e150, 1e9]]),
    "adjacent doubles": 1 + RNG.integers(0, 9, 700) * 2.0**-52,
}


@pytest.fixture(params=["defaults", "small_tasks", "small_tasks no_broadcasts"])
def any_size(request):
    """Simulate small input, oversized groups, and oversized groups with side tables too large to broadcast."""
    for fixture_name in request.param.removeprefix("defaults").split():
        request.getfixturevalue(fixture_name)


@pytest.fixture
def values(spark):
    rows = [(name, value) for name, group in GROUPS.items() for value in group]
    return create_local_df(spark, rows, "name string, value double")


@pytest.mark.usefixtures("any_size")
def test_quantiles_are_exact(values):
    probabilities = {
        "lowest": 0,
        "tail": 0.001,
        "median": 0.5,
        "q3": 0.75,
        "highest": 1,
    }
    actual = summarise_groups(
        values, ["name"], {"n": "count(*)"}, probabilities
    ).collect()
    assert {row.name: row.n for row in actual} == {
        name: len(group) for name, group in GROUPS.items()
    }
    for name, _, *quantiles in actual:
        assert quantiles == pytest.approx(
            np.quantile(GROUPS[name], list(probabilities.values())), rel=1e-12
        ), name


@pytest.mark.usefixtures("small_tasks")
def test_edges_produce_equal_frequency_bins(values):
    for name, edges in compute_equal_frequency_edges(values, ["name"], 8).collect():
        group = GROUPS[name]
        ranks = (group[None, :] < group[:, None]).sum(axis=1)
        assert np.array_equal(
            np.searchsorted(edges, group), 8 * ranks // len(group)
        ), name


@pytest.mark.usefixtures("small_tasks")
def test_rank_predicates_are_exact_within_hot_key_and_near_integer_limits(spark):
    keys = [
        (-(2**63), 0),
        *((uid, 1) for uid in range(-50, 50)),
        *((2**63 - 9 + n, 0) for n in range(9)),
    ]
    keys = sorted(keys + [(2**60, pos * 7) for pos in range(-100, 300)])
    df = create_local_df(spark, keys, "uid bigint, pos bigint")
    ranks = [0, 1, 60, 250, len(keys) - 4, len(keys)]
    for rank, predicate in zip(
        ranks, build_rank_predicates(df, ["uid", "pos"], lambda _: ranks), strict=True
    ):
        assert sorted(map(tuple, df.where(predicate).collect())) == keys[:rank]


def test_rows_are_numbered_across_partitions(spark):
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, id % 2, 9) AS grp", "hash(id) AS value", "id"
    )
    numbered = (
        with_row_number(df, ["grp"], ["value", "id"], "number")
        .toPandas()
        .sort_values(["value", "id"])
    )
    assert len(numbered) == 3000
    assert (numbered["number"] == numbered.groupby("grp").cumcount() + 1).all()


@pytest.mark.parametrize("size", [0, 3, 1500, 9000])
def test_sample_has_exact_size_regardless_of_partitioning(spark, size):
    df = spark.range(6000).selectExpr("id DIV 2000 AS uid", "id % 2000 AS pos")
    sample = set(sample_rows(df, ["uid", "pos"], size).collect())
    assert len(sample) == min(size, 6000)
    assert sample == set(sample_rows(df.repartition(5), ["uid", "pos"], size).collect())
    for count in Counter(row.uid for row in sample).values():
        assert abs(count - len(sample) / 3) <= 4 * (len(sample) / 3) ** 0.5


def test_fractional_sample_size_rounds_down_without_float_error(spark):
    assert sample_share(spark.range(100), ["id"], 0.29).count() == 29
    with pytest.raises(ValueError, match="share"):
        sample_share(spark.range(100), ["id"], 1.5)


def test_moments_are_numerically_stable_with_large_mean(spark):
    matrix = np.column_stack(
        [1e9 + RNG.normal(size=900), RNG.normal(size=900), np.full(900, 0.1)]
    )
    rows = [(i % 3, *row) for i, row in enumerate(matrix)]
    moments = compute_grouped_moments(
        create_local_df(spark, rows, "part int, a double, b double, c double"),
        "part",
        "abc",
    )
    pooled = pool_moments_excluding(moments, 0)
    expected = matrix[np.arange(900) % 3 != 0]
    assert pooled.n == 600
    assert pooled.comoment[:2, :2] / 600 == pytest.approx(
        np.cov(expected[:, :2].T, bias=True), abs=1e-6
    )
    assert (pooled.mean[2], pooled.scale[2], pooled.correlation("a", "c")) == (
        0.1,
        1.0,
        None,
    )


def make_ordered_runs() -> pd.DataFrame:
    """Build a short run, a long dense run with many consecutive missing values, and a long sparse run."""
    positions = {1: np.arange(5), 2: np.arange(-200, 500), 3: np.arange(100) ** 2}
    runs = pd.concat(
        pd.DataFrame({"uid": uid, "pos": pos}) for uid, pos in positions.items()
    )
    has_value = (RNG.random(len(runs)) < 0.4) & ~runs["pos"].between(50, 300)
    return runs.assign(
        x=np.where(has_value, RNG.normal(size=len(runs)), np.nan)
    ).reset_index(drop=True)


@pytest.mark.usefixtures("any_size")
def test_all_layouts_process_complete_runs_in_order(spark):
    runs = make_ordered_runs()

    def apply_layout_operations(df, layout):
        df = layout.with_nearest(df, before=["x"], after=["x"])
        df = layout.keep(layout.with_lags(df, {"x1": ("x", 1), "x20": ("x", 20)}))
        df = layout.with_total_before(df, "1", "earlier")
        df = layout.with_quantiles(
            layout.with_aggregates(df, {"n": "count(x)"}), {"q": ("x", 0.25)}
        )
        return layout.join(
            df,
            create_local_df(
                spark, [(1, 10), (2, 20), (3, 30), (4, 40)], "uid long, sn long"
            ),
        )

    x, previous, following = (
        runs.groupby("uid")["x"].shift(offset).groupby(runs["uid"])
        for offset in (0, 1, -1)
    )
    expected = runs.assign(
        x_before=previous.ffill(),
        x_after=following.bfill(),
        x1=x.shift(1),
        x20=x.shift(20),
        earlier=x.cumcount(),
        n=x.transform("count"),
        q=x.transform("quantile", 0.25),
        sn=runs["uid"] * 10,
    )
    actual_df = Recordings.of(
        spark.createDataFrame(pa.Table.from_pandas(runs))
    ).compute(apply_layout_operations)
    assert_same_rows(
        actual_df.select(*expected.columns), pa.Table.from_pandas(expected)
    )


@pytest.mark.usefixtures("small_tasks")
def test_segmentation_applies_only_to_long_runs_and_recurses_on_summaries(spark):
    (short_df, short_layout), (long_df, long_layout) = Recordings.of(
        spark.createDataFrame(make_ordered_runs())
    ).parts
    assert isinstance(short_layout, WholeRunLayout)
    assert isinstance(long_layout.outer, SegmentedRuns)
    assert [{row.uid for row in df.collect()} for df in (short_df, long_df)] == [
        {1},
        {2, 3},
    ]


@pytest.mark.usefixtures("no_broadcasts")
def test_side_table_is_computed_once(spark):
    row_counter = spark.sparkContext.accumulator(0)
    df = spark.range(10).mapInArrow(
        lambda batches: (row_counter.add(len(batch)) or batch for batch in batches),
        "id long",
    )
    assert SideTable.of(df).frame.count() == row_counter.value == 10


@pytest.mark.parametrize("sketch_accuracy", [layouts.MAX_SKETCH_ACCURACY, 0])
def test_long_run_quantiles_are_exact_with_and_without_sketch(
    spark, monkeypatch, sketch_accuracy
):
    monkeypatch.setattr(layouts, "MAX_SKETCH_ACCURACY", sketch_accuracy)
    values_by_uid = {
        1: RNG.normal(size=20_000),
        2: RNG.normal(size=1002),
        3: np.repeat([0.0, 1.0], 3000),
        4: [1.0, 2.0],
    }
    runs = pd.concat(
        pd.DataFrame({"uid": uid, "x": [*group, *[None] * 1200]})
        for uid, group in values_by_uid.items()
    )
    quantile_specs = {
        f"q{percent}": ("x", percent / 100) for percent in (0, 25, 50, 100)
    }
    with settings(spark, {MAX_GROUP_ROWS: 1000}):
        recordings = Recordings.of(
            spark.createDataFrame(pa.Table.from_pandas(runs.reset_index(names="pos")))
        )
        actual = recordings.compute(
            lambda df, layout: layout.with_quantiles(df, quantile_specs)
        )
        actual = {
            uid: quantiles
            for uid, *quantiles in actual.select("uid", *quantile_specs)
            .distinct()
            .collect()
        }
    assert actual == {
        uid: pytest.approx(np.quantile(group, [0, 0.25, 0.5, 1]))
        for uid, group in values_by_uid.items()
    }


@pytest.mark.usefixtures("no_broadcasts", "small_tasks")
def test_salted_join_with_large_side_table_preserves_all_rows(spark):
    side_table = SideTable.of(spark.range(3).selectExpr("id AS key", "id * 2 AS twice"))
    skewed_df = spark.range(1000).selectExpr("id", "if(id < 900, 1, id % 5) AS key")
    assert not side_table.small
    assert_same_rows(
        side_table.join_to(skewed_df, ["key"], "left"),
        skewed_df.join(side_table.frame, "key", "left"),
    )


def test_collect_at_most_raises_instead_of_truncating(spark):
    with pytest.raises(TooManyRowsError, match="at most 5 rows of numbers"):
        collect_at_most(spark.range(6), 5, "numbers")


def test_staging_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir", "hotfire-") in get_staging_dir(spark)


def test_normal_quantiles_are_accurate_in_extreme_tails(spark):
    probabilities = [1e-300, 1e-12, 1e-5, 0.07, 0.08, 0.5, 0.9, 0.99, 1 - 1e-13]
    actual = (
        create_local_df(spark, zip(probabilities), "p double")
        .selectExpr("p", normal_quantile("p"))
        .collect()
    )
    assert dict(actual) == pytest.approx(
        {p: NormalDist().inv_cdf(p) for p in probabilities}, rel=1e-13
    )
