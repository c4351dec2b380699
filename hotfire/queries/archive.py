"""Queries that clean the archive and aggregate its recordings into pulses, metrics and the run dataset."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hotfire.analysis import campaign, statistics
from hotfire.operators.frames import with_columns
from hotfire.operators.recordings import Recordings
from hotfire.operators.staging import stage
from hotfire.plans import processing
from hotfire.runs import metadata, outliers, pulses
from hotfire.runs.cleaning import (
    CLEAN_COLUMNS,
    clean_readings,
    cleaned,
    drop_out_of_range,
)
from hotfire.runs.figures import compute_run_metrics
from hotfire.schema import SIGNALS
from hotfire.sources.outputs import OutputFolder
from hotfire.sources.tables import Archive, read_table


def _read_recordings(spark: SparkSession, data_dir: str) -> Recordings:
    return Recordings.of(read_table(spark, data_dir, "run_samples"))


def unmatched_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that have metadata but no readings, or readings but no metadata."""
    archive = Archive.read(spark, data_dir)
    return metadata.find_unmatched_runs(archive.metadata, archive.samples)


def campaign_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each unit's runs with the test plan and list its missing tests."""
    archive = Archive.read(spark, data_dir)
    return campaign.compute_test_coverage(archive.metadata, archive.samples)


def response_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each unit's thrust and flow delay after the valve command, to help choose the command lags."""
    return campaign.compute_response_delay(
        _read_recordings(spark, data_dir), read_table(spark, data_dir, "run_metadata")
    )


def clean_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one metadata row per run, with missing values imputed and the split assigned."""
    return metadata.clean_metadata(read_table(spark, data_dir, "run_metadata"))


def clean_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values and deduplicate the readings of every recording."""
    return (
        _read_recordings(spark, data_dir).compute(clean_readings).select(*CLEAN_COLUMNS)
    )


def physical_range_filter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and return the cleaned readings within the sensor range. The ``removed`` count is also saved."""
    build = partial(drop_out_of_range, clean_samples(spark, data_dir))
    return OutputFolder.at(spark, output_dir).write_counted("possible_readings", build)


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the thrust and flow quartiles, IQR fences and outliers of each cleaned run."""
    return cleaned(_read_recordings(spark, data_dir)).compute(
        outliers.summarise_outliers
    )


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the thrust and flow outliers of each raw run, using fences from approximate quartiles."""
    return _read_recordings(spark, data_dir).compute(outliers.summarise_outliers_approx)


def cleaning_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and return the counts of duplicates, missing values and outliers found during cleaning."""
    report = processing.build_archive_cleaning_report(Archive.read(spark, data_dir))
    return OutputFolder.at(spark, output_dir).report("cleaning_report", report)


def valve_pulses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, end and duration of every valve pulse in each cleaned run."""
    return cleaned(_read_recordings(spark, data_dir)).compute(
        pulses.detect_numbered_pulses
    )


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, timing and duration of the anomaly episodes in each cleaned run."""
    return cleaned(_read_recordings(spark, data_dir)).compute(
        pulses.detect_anomaly_episodes
    )


def run_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 18 thrust, flow, pulse and timing metrics for every cleaned recording."""
    return cleaned(_read_recordings(spark, data_dir)).compute(compute_run_metrics)


def run_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and return the run dataset: cleaned metadata joined with each run's 18 metrics."""
    return processing.process_archive(
        Archive.read(spark, data_dir), OutputFolder.at(spark, output_dir)
    )


def signal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise thrust and flow per split over all cleaned valve-on readings, with exact quartiles."""
    runs = with_columns(
        read_table(spark, data_dir, "run_metadata"), {"split": metadata.SPLIT_EXPR}
    )
    splits = runs.select("uid", "split").distinct()
    readings = (
        _read_recordings(spark, data_dir).transform(clean_readings).joined(splits).rows
    )
    valve_on_readings = stage(
        readings.filter(pulses.VALVE_ON).select("split", *SIGNALS)
    )
    return statistics.describe_by_scope(valve_on_readings, SIGNALS, "signal")


def approx_signal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of raw valve-on thrust and flow for each unit."""
    units = read_table(spark, data_dir, "run_metadata").select("uid", "sn").distinct()
    valve_on_readings = (
        _read_recordings(spark, data_dir).joined(units).rows.filter("ton = 1")
    )
    return statistics.estimated_signal_quantiles(valve_on_readings)
