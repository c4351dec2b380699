"""ETL jobs that build and save the run dataset (one row per run) from the archive or a delivery."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from hotfire.errors import MissingOutputError
from hotfire.operators.frames import run_concurrently, with_columns
from hotfire.operators.recordings import Recordings
from hotfire.operators.staging import stage
from hotfire.runs.cleaning import (
    clean_readings,
    cleaned,
    compute_cleaning_counts,
    build_cleaning_report,
)
from hotfire.runs.figures import compute_run_metrics, with_file_metrics
from hotfire.runs.metadata import clean_metadata, impute_metadata
from hotfire.schema import CLEAN_METADATA_COLUMNS, RUN_METRICS
from hotfire.sources.delivery import Delivery
from hotfire.sources.metadata_csv import (
    ParsedMetadata,
    latest_line_per_run,
    parse_metadata,
)
from hotfire.sources.outputs import OutputFolder
from hotfire.sources.recording_csv import (
    ParsedFiles,
    current_files,
    failed_runs,
    with_recording,
)
from hotfire.sources.recording_export import export_recordings
from hotfire.sources.tables import Archive
from hotfire.sources.versioned_table import VersionedTable, keep_latest_by

log = logging.getLogger(__name__)

DATASET_COLUMNS = (*CLEAN_METADATA_COLUMNS, *RUN_METRICS)


def build_run_dataset(
    archive: Archive, metrics: Sequence[str] = RUN_METRICS
) -> DataFrame:
    """Join cleaned metadata with the requested ``metrics`` for every listed run that has readings."""

    def compute_metrics() -> DataFrame:
        if not metrics:
            return archive.samples.select("uid").distinct()
        return cleaned(Recordings.of(archive.samples)).compute(
            partial(compute_run_metrics, wanted=metrics)
        )

    spark = archive.metadata.sparkSession
    metadata, run_metrics = run_concurrently(
        spark, [lambda: clean_metadata(archive.metadata), compute_metrics]
    )
    return metadata.join(run_metrics, "uid")


def build_archive_cleaning_report(archive: Archive) -> DataFrame:
    """Build the cleaning report for the archive's metadata and the readings of its listed runs."""
    listed_recordings = Recordings.of(archive.samples).only(archive.metadata)
    return build_cleaning_report(
        archive.metadata, cleaned(listed_recordings).compute(compute_cleaning_counts)
    )


def process_archive(archive: Archive, out: OutputFolder) -> DataFrame:
    """Save and return the archive's run dataset, and report the listed runs that have no readings."""
    dataset = _save_run_dataset(build_run_dataset(archive), "archive", out)
    unmatched_runs = (
        archive.metadata.select("uid", "filename", "sn")
        .join(dataset, "uid", "left_anti")
        .distinct()
    )
    reports = out.report_all(
        {**_build_output_tables(dataset), "runs_without_readings": unmatched_runs}
    )
    log.info(
        "%d listed runs have no readings.", reports["runs_without_readings"].count()
    )
    return dataset


@dataclass(frozen=True)
class MatchedDelivery:
    """A parsed delivery. ``runs`` holds each run's cleaned metadata and recording status."""

    metadata: ParsedMetadata
    files: ParsedFiles
    runs: DataFrame

    @classmethod
    def of(cls, delivery: Delivery) -> "MatchedDelivery":
        """Parse metadata and recordings concurrently, then join each run to its file."""

        def prepare_metadata() -> tuple[ParsedMetadata, DataFrame]:
            parsed = parse_metadata(delivery.metadata_lines)
            return parsed, latest_line_per_run(impute_metadata(parsed.accepted))

        (metadata, runs), files = run_concurrently(
            delivery.spark,
            [
                prepare_metadata,
                lambda: ParsedFiles.of(current_files(delivery.recording_files)),
            ],
        )
        return cls(metadata, files, stage(with_recording(runs, files.current())))

    @property
    def kept(self) -> DataFrame:
        """The runs with a readable recording."""
        return self.runs.filter("status = 'ok'")

    def cleaned(self) -> Recordings:
        """Return the cleaned recordings of the readable runs, keyed by ``file_id``."""
        return self.files.recordings(self.kept).transform(clean_readings)

    def run_dataset(self, recordings: Recordings) -> DataFrame:
        """Join the readable runs with the metrics of their cleaned ``recordings``."""
        return with_file_metrics(
            self.kept, recordings.compute(compute_run_metrics)
        ).select(*DATASET_COLUMNS)

    def report_problems(self, out: OutputFolder) -> None:
        """Save the rejected metadata lines and the runs without a readable recording."""
        out.report("rejected_lines", self.metadata.rejected)
        skipped = out.report("failed_runs", failed_runs(self.runs))
        log.info(
            "Skipped %d runs whose recording is missing or unreadable.", skipped.count()
        )


def process_delivery(
    delivery: Delivery, out: OutputFolder, export: bool = False
) -> DataFrame:
    """Save a delivery's run dataset, cleaned metadata and cleaning report, and return the dataset.

    A bad recording never fails the job: its run is reported and skipped. With ``export``, every cleaned
    recording is also written as CSV.
    """
    matched = MatchedDelivery.of(delivery)
    recordings = matched.cleaned().staged()

    def save_dataset() -> DataFrame:
        dataset = _save_run_dataset(matched.run_dataset(recordings), "delivery", out)
        out.report_all(_build_output_tables(dataset))
        return dataset

    def save_cleaning_report() -> None:
        counts = matched.kept.select("file_id").join(
            recordings.compute(compute_cleaning_counts), "file_id"
        )
        out.report(
            "cleaning_report", build_cleaning_report(matched.metadata.accepted, counts)
        )

    steps = [save_dataset, save_cleaning_report, lambda: matched.report_problems(out)]
    if export:
        steps.append(lambda: export_recordings(recordings, matched.kept, out))
    return run_concurrently(out.spark, steps)[0]


def export_delivery(delivery: Delivery, out: OutputFolder) -> None:
    """Write one cleaned CSV recording per readable run, and report the skipped runs."""
    matched = MatchedDelivery.of(delivery)
    recordings = matched.cleaned().kept()
    steps = [
        lambda: export_recordings(recordings, matched.kept, out),
        lambda: matched.report_problems(out),
    ]
    run_concurrently(out.spark, steps)


def merge_delivery(delivery: Delivery, out: OutputFolder) -> DataFrame:
    """Upsert a delivery's runs into the saved run dataset, and return the table with each row's ``origin``.

    Only the delivered runs are computed. The merge is atomic and idempotent. The plain output tables that
    downstream tools read are refreshed afterwards.
    """
    table = _require_saved_table(out)
    matched = MatchedDelivery.of(delivery)
    updates = _prepare_for_write(
        matched.run_dataset(matched.cleaned().kept()), "delivery"
    )
    run_concurrently(
        out.spark, [lambda: table.upsert(updates), lambda: matched.report_problems(out)]
    )
    merged = table.read()
    out.report_all(_build_output_tables(merged.drop("origin")))
    return merged


def load_run_dataset(out: OutputFolder) -> DataFrame:
    """Load the run dataset saved in ``out``."""
    return _require_saved_table(out).read().drop("origin")


def get_run_dataset_table(out: OutputFolder) -> VersionedTable:
    """Return the versioned table that stores the run dataset."""
    return VersionedTable(out / "run_dataset_versions", keep_latest_by(["uid"]))


def _require_saved_table(out: OutputFolder) -> VersionedTable:
    table = get_run_dataset_table(out)
    if not table.exists():
        raise MissingOutputError(
            f"No run dataset is saved in {out.location}. Run the process stage first."
        )
    return table


def _prepare_for_write(dataset: DataFrame, origin: str) -> DataFrame:
    """Add the ``origin`` column and an assertion that fails the write before commit if ``uid`` is not unique."""
    with_counts = with_columns(
        dataset,
        {"origin": f"'{origin}'", "_copies": "count(*) OVER (PARTITION BY uid)"},
    )
    unique_check = "assert_true(_copies = 1, concat('Run ', uid, ' has ', _copies, ' rows in the run dataset.'))"
    return with_counts.filter(f"{unique_check} IS NULL").drop("_copies")


def _save_run_dataset(dataset: DataFrame, origin: str, out: OutputFolder) -> DataFrame:
    return (
        get_run_dataset_table(out)
        .replace(_prepare_for_write(dataset, origin))
        .drop("origin")
    )


def _build_output_tables(dataset: DataFrame) -> dict[str, DataFrame]:
    return {
        "run_dataset": dataset,
        "clean_metadata": dataset.select(*CLEAN_METADATA_COLUMNS),
    }
