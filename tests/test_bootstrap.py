"""Test that bootstrap draws are aggregated in blocks and that intervals are independent of block size."""

from hotfire.models import bootstrap
from tests.support import assert_same_rows


def test_draws_are_aggregated_in_blocks_without_join(spark, monkeypatch):
    scored_df = spark.range(600).selectExpr(
        "if(id % 7 = 0, 'sparse', 'dense') AS model_name",
        "id DIV 5 AS uid",
        "13 + id DIV 5 % 3 AS sn",
        "sin(id) AS thrust",
        "cos(3 * id) / 4 AS residual",
    )
    single_block_result = bootstrap.bootstrap_error_intervals(
        scored_df, resamples=50
    ).toArrow()
    monkeypatch.setattr(bootstrap, "DRAWS_AT_ONCE", 51 * 17, raising=False)
    multi_block_df = bootstrap.bootstrap_error_intervals(scored_df, resamples=50)
    downstream_plan, marker, _ = (
        multi_block_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .partition("[resample#")
    )
    assert marker and "Join" not in downstream_plan
    assert_same_rows(multi_block_df, single_block_result)
