"""Task count scales with input size while partition sizes stay bounded and results are unchanged."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hotfire.operators.recordings import Recordings
from hotfire.runs.cleaning import cleaned
from hotfire.runs.figures import compute_run_metrics
from hotfire.session import MAX_TASK_ROWS
from hotfire.sources.tables import read_table
from tests.support import settings


@pytest.mark.parametrize("waves", [2, 5])
def test_cleaning_bounds_partition_size_with_single_shuffle(spark, waves):
    readings = spark.range(
        waves * spark.sparkContext.defaultParallelism * 1000
    ).selectExpr(
        "id DIV 5 AS uid",
        "id % 5 AS pos",
        "id / 100 AS time_s",
        "int(id % 2) AS ton",
        "sin(id) AS thrust",
        "cos(id) AS mfr",
        "0 AS vl",
        "0D AS anomaly_code",
    )
    with settings(spark, {MAX_TASK_ROWS: 1000}):
        recordings = cleaned(Recordings.of(readings))
    assert (
        max(
            n
            for _, n in recordings.rows.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        < 1500
    )
    assert (
        recordings.compute(compute_run_metrics)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 1
    )


def test_filtering_many_runs_bounds_partition_size(spark, no_broadcasts):
    num_runs = 600 * spark.sparkContext.defaultParallelism
    readings = spark.range(5 * num_runs).selectExpr("id DIV 5 AS uid", "id % 5 AS pos")
    with settings(spark, {MAX_TASK_ROWS: 300}):
        filtered = Recordings.of(readings).only(spark.range(1, num_runs).toDF("uid"))
    partition_sizes = [
        n for _, n in filtered.rows.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 5 * (num_runs - 1)
    assert max(partition_sizes) < 500


def test_write_task_count_scales_with_row_count(spark):
    expected_tasks = 20 * spark.sparkContext.defaultParallelism
    readings = spark.range(expected_tasks * 100).selectExpr(
        "id DIV 5 AS uid", "id % 5 AS pos"
    )
    with settings(spark, {MAX_TASK_ROWS: 100}):
        assert Recordings.of(readings).file_tasks == expected_tasks
