"""Base class for streaming jobs."""

import json
from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hotfire.errors import CheckpointMismatchError
from hotfire.sources.files import read_text_file, write_text_file
from hotfire.sources.outputs import OutputFolder, matching_paths


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that writes its table to ``out/<name>`` and its checkpoint to ``out/checkpoints/<name>``.

    Restarting with the same output folder resumes from the checkpoint. Different jobs can share a folder.
    """

    name: ClassVar[str]
    out: OutputFolder

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the last completed micro-batch."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start the streaming query, passing ``trigger`` to ``DataStreamWriter.trigger``.

        Raises ``CheckpointMismatchError`` if the table and checkpoint do not match, which would lose or duplicate data.
        """
        spark = self.out.spark
        table_path = self.out.path(self.name)
        checkpoint_path = self.out.path(f"checkpoints/{self.name}")
        table_query_id = read_text_file(spark, f"{table_path}/_stream")
        checkpoint_query_id = json.loads(
            read_text_file(spark, f"{checkpoint_path}/metadata") or "{}"
        ).get("id")
        is_table_missing = not matching_paths(spark, table_path) and matching_paths(
            spark, f"{checkpoint_path}/commits/[0-9]*"
        )
        if is_table_missing or table_query_id and table_query_id != checkpoint_query_id:
            raise CheckpointMismatchError(
                f"The table {table_path} and the checkpoint {checkpoint_path} do not belong together. "
                "Restore the missing one, or start again in a new output folder."
            )
        writer = self.writer(stream_df).option("checkpointLocation", checkpoint_path)
        query = (writer.trigger(**trigger) if trigger else writer).start()
        if not table_query_id:
            write_text_file(spark, f"{table_path}/_stream", str(query.id))
        return query

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data available since the last checkpoint, then stop and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()
