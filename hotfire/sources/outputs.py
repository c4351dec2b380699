"""Reading and writing job output tables."""

import hashlib
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import AtomicType

from hotfire.errors import MissingOutputError
from hotfire.operators.frames import run_concurrently, with_columns, create_local_df
from hotfire.operators.staging import new_staging_path
from hotfire.schema import to_ddl
from hotfire.sources.files import glob_statuses

log = logging.getLogger(__name__)

# Spark writes this marker last, so a directory without it holds an incomplete write.
SUCCESS_MARKER = "_SUCCESS"
# RFC 4180 quoting, with leading and trailing whitespace preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern on any filesystem accessible to Spark."""
    return [status.path for status in glob_statuses(spark, pattern)]


def compute_fingerprint(spark: SparkSession, pattern: str) -> str:
    """Return a short hash of the matching paths, sizes and modification times. Detects changes without reading data."""
    file_stats = [
        (status.path, status.size, status.modified)
        for status in glob_statuses(spark, pattern)
    ]
    return hashlib.sha256(repr(sorted(file_stats)).encode()).hexdigest()[:16]


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the table at ``path`` has a success marker."""
    return bool(matching_paths(spark, f"{path}/{SUCCESS_MARKER}"))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, raising ``MissingOutputError`` if it is missing or incomplete."""
    if not is_complete(spark, path):
        raise MissingOutputError(f"There is no complete table at {path}.")
    return spark.read.parquet(path)


@dataclass(frozen=True)
class OutputFolder:
    """A directory of named Parquet tables. With ``csv_copies``, reports are also written as CSV.

    A job overwrites only the tables it writes; the directory and its other contents are left untouched.
    """

    spark: SparkSession
    location: str
    csv_copies: bool = False

    @classmethod
    def at(cls, spark: SparkSession, location: str | None) -> "OutputFolder":
        """Return an output folder at ``location``, defaulting to a new path in the shared staging directory."""
        return cls(spark, str(location or new_staging_path(spark, "output")))

    def path(self, name: str) -> str:
        """Return the path of the table or subdirectory ``name``."""
        return f"{self.location}/{name}"

    def __truediv__(self, name: str) -> "OutputFolder":
        return replace(self, location=self.path(name))

    def has(self, name: str) -> bool:
        """Return whether the table exists and is complete."""
        return is_complete(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read a previously written table."""
        return read_parquet(self.spark, self.path(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table for downstream jobs, write its success marker and return the saved data."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.mode("overwrite").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a user-facing report and return the saved data. Local DataFrames are coalesced to one file."""
        saved_df = self.write(name, df.coalesce(1) if df.isLocal() else df)
        self.copy_as_csv(name, saved_df)
        return saved_df

    def report_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several reports concurrently."""
        write_fns = [partial(self.report, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, write_fns), strict=True))

    def copy_as_csv(self, name: str, df: DataFrame) -> None:
        """Write ``<name>.csv`` if ``csv_copies`` is enabled."""
        if self.csv_copies:
            self.write_csv(name, df)

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Overwrite ``<name>.csv``, serializing nested columns as JSON."""
        nested_columns = [
            field.name
            for field in df.schema
            if not isinstance(field.dataType, AtomicType)
        ]
        serialized_df = with_columns(
            df, {column: f"to_json({column})" for column in nested_columns}
        )
        serialized_df.write.options(**CSV_DIALECT).csv(
            self.path(f"{name}.csv"), mode="overwrite"
        )

    def write_counted(
        self, name: str, build_df: Callable[[Observation], DataFrame]
    ) -> DataFrame:
        """Write the result of ``build_df``, then log its observed counts and save them as ``<name>_counts``."""
        observation = Observation(f"{name}_counts")
        saved_df = self.write(name, build_df(observation))
        log.info("Counted for %s: %s", name, observation.get)
        schema = to_ddl(dict.fromkeys(observation.get, "bigint"))
        self.report(
            f"{name}_counts",
            create_local_df(self.spark, [observation.get.values()], schema),
        )
        return saved_df
