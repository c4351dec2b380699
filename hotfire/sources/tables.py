"""Readers for the Parquet tables in a data directory, using explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hotfire.schema import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a stream that also picks up newly added files."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source accepts a single file only if its path is a glob pattern.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


@dataclass(frozen=True)
class Archive:
    """Metadata and readings of archived runs. The metadata has one row per run, but may contain duplicates."""

    metadata: DataFrame
    samples: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Archive":
        """Read the ``run_metadata`` and ``run_samples`` tables from ``data_dir``."""
        return cls(
            read_table(spark, data_dir, "run_metadata"),
            read_table(spark, data_dir, "run_samples"),
        )
