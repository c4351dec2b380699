"""Merge-on-read upserts on plain Parquet.

Each write creates a version directory with one subdirectory per partition, and a small manifest maps each partition
to its versions. Upsert cost therefore depends only on the affected partitions, old versions are never listed, and an
interrupted write leaves the table unchanged. Directories no longer referenced by the manifest may be expired.
"""

import json
from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hotfire.errors import MissingOutputError
from hotfire.operators.frames import with_columns, create_local_df
from hotfire.sources.files import read_text_file, write_text_file
from hotfire.sources.outputs import OutputFolder, matching_paths

CombineFn = Callable[[DataFrame], DataFrame]


def keep_latest_by(keys: Sequence[str]) -> CombineFn:
    """Return a combine function that deduplicates on ``keys``, keeping the row with the latest version."""
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY version DESC)"
    )
    return (
        lambda df: with_columns(df, {"_age": row_number_expr})
        .filter("_age = 1")
        .drop("_age")
    )


@dataclass
class _TableManifest:
    """Table state. Commits alternate between two files so that one is always intact."""

    schema: str | None = None
    commits: int = 0
    versions: int = 0
    last_batch: int = -1
    parts: dict[str, list[int]] = field(default_factory=dict)


@dataclass(frozen=True)
class VersionedTable:
    """A versioned Parquet table that supports one writer at a time.

    ``combine`` merges rows from multiple writes, each tagged with its ``version``, into one row per key.
    ``partition`` is an integer SQL expression over the key. A partition with more than ``max_changes`` upserts
    is compacted to keep reads cheap. If ``schema`` is set, reading a table that was never written returns an
    empty DataFrame.
    """

    folder: OutputFolder
    combine: CombineFn
    schema: str | StructType | None = None
    partition: str = "0"
    max_changes: int = 64

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._index().commits > 0

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot. If ``only`` is given, prune to its partitions and semi-join against it."""
        manifest = self._index()
        if not (manifest.schema or self.schema):
            raise MissingOutputError(
                f"There is no complete table at {self.folder.location}."
            )
        if only is None:
            return self._current(manifest, manifest.parts)
        requested_partitions = {
            partition
            for (partition,) in only.selectExpr(f"string({self.partition})")
            .distinct()
            .collect()
        }
        return self._current(
            manifest, requested_partitions & manifest.parts.keys(), only
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the new snapshot."""
        manifest = self._index()
        manifest.parts = {}
        self._add(manifest, df)
        self._commit(manifest)
        return self._current(manifest, manifest.parts)

    def upsert(self, updates_df: DataFrame, batch_id: int | None = None) -> None:
        """Merge ``updates_df``, which must have one row per key, into the table.

        Streaming callers pass ``batch_id`` to make the write idempotent when a micro-batch is replayed.
        """
        manifest = self._index()
        if batch_id is not None and batch_id <= manifest.last_batch:
            # A replayed batch must still be evaluated for the streaming state to advance.
            updates_df.write.format("noop").mode("append").save()
            return
        manifest.last_batch = manifest.last_batch if batch_id is None else batch_id
        self._add(manifest, updates_df)
        if partitions_to_compact := [
            partition
            for partition, versions in manifest.parts.items()
            if len(versions) > self.max_changes + 1
        ]:
            compacted_df = self._current(manifest, partitions_to_compact).select(
                *updates_df.columns
            )
            manifest.parts = {
                partition: versions
                for partition, versions in manifest.parts.items()
                if partition not in partitions_to_compact
            }
            self._add(manifest, compacted_df)
        self._commit(manifest)

    def _add(self, manifest: _TableManifest, df: DataFrame) -> None:
        path = self.folder.path(f"version={manifest.versions}")
        writer = df.withColumn("part", F.expr(self.partition)).write.option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(path, mode="overwrite", partitionBy="part")
        for partition_path in matching_paths(self.folder.spark, f"{path}/part=*"):
            manifest.parts.setdefault(partition_path.rpartition("=")[2], []).append(
                manifest.versions
            )
        manifest.schema, manifest.versions = (
            df.schema.toNullable().toDDL(),
            manifest.versions + 1,
        )

    def _current(
        self,
        manifest: _TableManifest,
        partitions: Iterable[str],
        only: DataFrame | None = None,
    ) -> DataFrame:
        partition_versions = {
            partition: manifest.parts[partition] for partition in partitions
        }
        paths = [
            self.folder.path(f"version={version}/part={partition}")
            for partition in partition_versions
            for version in partition_versions[partition]
        ]
        if not paths:
            return create_local_df(
                self.folder.spark, [], manifest.schema or self.schema
            )
        reader = self.folder.spark.read.schema(manifest.schema).option(
            "basePath", self.folder.location
        )
        df = reader.parquet(*paths).drop("part")
        if only is not None:
            df = df.join(only, only.columns, "left_semi")
        return (self.combine(df) if len(paths) > len(partition_versions) else df).drop(
            "version"
        )

    def _index(self) -> _TableManifest:
        manifests = [_TableManifest()]
        for slot in (0, 1):
            with suppress(json.JSONDecodeError):
                manifests.append(
                    _TableManifest(
                        **json.loads(
                            read_text_file(self.folder.spark, self._index_path(slot))
                            or ""
                        )
                    )
                )
        return max(manifests, key=lambda manifest: manifest.commits)

    def _commit(self, manifest: _TableManifest) -> None:
        manifest.commits += 1
        write_text_file(
            self.folder.spark,
            self._index_path(manifest.commits % 2),
            json.dumps(asdict(manifest)),
        )

    def _index_path(self, slot: int) -> str:
        return self.folder.path(f"_index-{slot}.json")
