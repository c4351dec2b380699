"""Test that streaming results match batch results regardless of arrival order, micro-batching and restarts."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hotfire import cli
from hotfire.sources.outputs import OutputFolder
from hotfire.streaming.totals import WindowStatisticsJob
from tests.support import run_sql_query


class FileStreamSource:
    """A data directory that simulates a streaming source by receiving a table one file at a time."""

    def __init__(
        self, folder: Path, static_tables_dir: str, table: str = "live_samples"
    ):
        self.data_dir = str(folder)
        self.landing = folder / f"{table}.parquet"
        self.landing.mkdir(parents=True)
        for filename in ("run_metadata.parquet", "saved_models.parquet"):
            shutil.copy(Path(static_tables_dir, filename), folder)

    def deliver(self, rows: pa.Table) -> None:
        pq.write_table(
            rows, self.landing / f"part-{len(list(self.landing.iterdir()))}.parquet"
        )


def split_table_randomly(
    data_dir: str, table: str, num_splits: int = 3
) -> list[pa.Table]:
    rows = pq.read_table(f"{data_dir}/{table}.parquet")
    return [
        rows.take(indices)
        for indices in np.array_split(
            np.random.default_rng(5).permutation(len(rows)), num_splits
        )
    ]


def delete_last_commit(out: OutputFolder) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    [commits_dir] = Path(out.location).glob("checkpoints/*/commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_late_readings_are_counted_once_across_backlog_batches(
    spark, awkward, tmp_path, out
):
    source = FileStreamSource(tmp_path, awkward)
    for batch in split_table_randomly(awkward, "live_samples"):
        source.deliver(batch)
    assert (
        cli.main(
            [
                "stream",
                source.data_dir,
                out.location,
                "--job",
                "seconds",
                "--files-per-batch",
                "1",
            ],
            spark,
        )
        == 0
    )
    on_time_count = sum(
        run_sql_query("stream_window_statistics", awkward)["n_rows"].to_pylist()
    )
    assert (
        WindowStatisticsJob(out).late_readings()
        == run_sql_query("stream_archive_samples", awkward).num_rows - on_time_count
        > 0
    )
