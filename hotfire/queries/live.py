"""Queries that stream all currently available data from a table and return the job's saved result.

When rerun with the same ``output_dir``, they process only newly added files.
"""

from pyspark.sql import DataFrame, SparkSession

from hotfire.models.features import STANDARD_SPEC, select_model_runs
from hotfire.models.linear import models_from_terms
from hotfire.sources.outputs import OutputFolder
from hotfire.sources.tables import read_table, stream_table
from hotfire.streaming.files import FileMetricsJob
from hotfire.streaming.models import LiveScoringJob, RidgeRefreshJob
from hotfire.streaming.pulses import ValvePulsesJob
from hotfire.streaming.readings import ArchiveReadingsJob
from hotfire.streaming.totals import RunTotalsJob, WindowStatisticsJob


def _read_live_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "live_samples")


def _read_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_model_runs(read_table(spark, data_dir, "run_metadata"))


def stream_file_aggregates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the 18 metrics of every readable recording as files arrive, are corrected or become unreadable."""
    files = stream_table(spark, data_dir, "recording_files")
    return FileMetricsJob(OutputFolder.at(spark, output_dir)).catch_up(files)


def stream_archive_samples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the deduplicated live readings, flagging those that are out of range."""
    return ArchiveReadingsJob(OutputFolder.at(spark, output_dir)).catch_up(
        _read_live_stream(spark, data_dir)
    )


def stream_run_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute thrust, flow, on-time and anomaly metrics for each live run."""
    return RunTotalsJob(OutputFolder.at(spark, output_dir)).catch_up(
        _read_live_stream(spark, data_dir)
    )


def stream_window_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate thrust, flow, duty cycle and anomalies per live run in one-second windows, dropping late data."""
    return WindowStatisticsJob(OutputFolder.at(spark, output_dir)).catch_up(
        _read_live_stream(spark, data_dir)
    )


def stream_valve_pulses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect valve pulses in the live runs, including pulses still in progress."""
    return ValvePulsesJob(OutputFolder.at(spark, output_dir)).catch_up(
        _read_live_stream(spark, data_dir)
    )


def stream_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each live reading with every saved model once the preceding readings it needs have arrived."""
    models = models_from_terms(
        read_table(spark, data_dir, "saved_models"), STANDARD_SPEC.names
    )
    job = LiveScoringJob(
        OutputFolder.at(spark, output_dir), _read_model_runs(spark, data_dir), models
    )
    return job.catch_up(_read_live_stream(spark, data_dir))


def stream_ridge_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit the ridge model on all live readings received so far from train units."""
    job = RidgeRefreshJob(
        OutputFolder.at(spark, output_dir), _read_model_runs(spark, data_dir)
    )
    return job.catch_up(_read_live_stream(spark, data_dir))
