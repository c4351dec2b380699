"""Streaming per-recording metrics, updated as CSV files arrive or are replaced by corrected or corrupt versions."""

from pyspark.sql import DataFrame

from hotfire.runs.cleaning import cleaned
from hotfire.runs.figures import compute_run_metrics, with_file_metrics
from hotfire.schema import RUN_METRIC_TYPES, RUN_METRICS, to_ddl
from hotfire.sources.recording_csv import (
    FILE_KEY,
    ParsedFiles,
    newest_versions,
    unreadable,
)
from hotfire.sources.versioned_table import VersionedTable, keep_latest_by
from hotfire.streaming.job import StreamJob

_VERSION_TYPES = {
    "folder": "string",
    "filename": "string",
    "file_id": "bigint",
    "delivered_at": "timestamp",
}
_METRIC_TYPES = {**_VERSION_TYPES, "status": "string", **RUN_METRIC_TYPES}


class FileMetricsJob(StreamJob):
    """Incrementally maintain the 18 metrics for every readable recording.

    The table keeps each file's latest version by *delivery* time, readable or not. An unreadable version therefore
    excludes the file from the result, late-arriving older versions are ignored, and a batch never reads earlier ones.
    """

    name = "figures"

    @property
    def table(self) -> VersionedTable:
        return VersionedTable(
            self.out / self.name, newest_versions, to_ddl(_METRIC_TYPES)
        )

    @property
    def unreadable_table(self) -> VersionedTable:
        schema = to_ddl({**_VERSION_TYPES, "reason": "string"})
        return VersionedTable(
            self.out / "unreadable_files", keep_latest_by(["file_id"]), schema
        )

    def writer(self, stream_df):
        return stream_df.writeStream.foreachBatch(self._save_batch)

    def result(self):
        return (
            self.table.read()
            .filter("status = 'ok'")
            .select(*FILE_KEY, "file_id", *RUN_METRICS)
        )

    def _save_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_files = ParsedFiles.of(batch_df)
        metrics_df = cleaned(parsed_files.recordings(parsed_files.readable())).compute(
            compute_run_metrics
        )
        self.table.upsert(
            with_file_metrics(parsed_files.current(), metrics_df).select(
                *_METRIC_TYPES
            ),
            batch_id,
        )
        self.unreadable_table.upsert(unreadable(parsed_files.versions), batch_id)
