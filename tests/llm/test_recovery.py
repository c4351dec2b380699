"""Test that results are unchanged when shuffle output is lost mid-stage and only some tasks are retried."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import SparkSession

from hotfire.llm import queries
from tests.support import assert_same_rows, settings


@contextmanager
def simulate_shuffle_loss(spark: SparkSession, after_tasks: int) -> Iterator[set[int]]:
    """Simulate executor loss by unregistering all map output once per job, after ``after_tasks`` tasks complete.

    Yields the IDs of the stages for which a retry was observed.
    """
    spark_env = spark.sparkContext._jsc.sc().env()
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = Event()
    faulted_jobs = set()
    retried_stages = set()

    def inject_faults() -> None:
        while not stop_event.wait(0.005):
            active_jobs = set(status_tracker.getActiveJobsIds())
            active_stages = [
                stage
                for stage in map(
                    status_tracker.getStageInfo, status_tracker.getActiveStageIds()
                )
                if stage
            ]
            retried_stages.update(
                stage.stageId for stage in active_stages if stage.currentAttemptId
            )
            if active_jobs - faulted_jobs and any(
                stage.numCompletedTasks >= after_tasks for stage in active_stages
            ):
                faulted_jobs.update(active_jobs)
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    # Use more tasks than cores so that some read the first attempt's output and the rest read the retry's.
    multi_wave_conf = {
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism + 4,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, multi_wave_conf), ThreadPoolExecutor(1) as pool:
        injector_future = pool.submit(inject_faults)
        try:
            yield retried_stages
        finally:
            stop_event.set()
            injector_future.result()


@pytest.mark.parametrize(
    "query",
    [
        queries.document_languages,
        queries.repeated_passages,
        queries.near_duplicates,
        queries.stored_tokens,
        queries.similar_lines,
        queries.similar_embeddings,
    ],
)
def test_results_are_unchanged_after_shuffle_loss(spark, data_root, query):
    data_dir = str(data_root / "sf0.01")
    expected = query(spark, data_dir).toArrow()
    # In a short job the loss can come too late to trigger a retry. If so, rerun the query and inject it earlier.
    for after_tasks in (1, 0, 0, 0, 0):
        with simulate_shuffle_loss(spark, after_tasks) as retried_stages:
            actual = query(spark, data_dir).toArrow()
        assert_same_rows(actual, expected)
        if retried_stages:
            return
    pytest.fail("No stage had to run again.")
