"""File-level I/O on cluster storage, for operations that Spark's readers and writers do not support.

PySpark has no public API for listing or opening files. The driver therefore uses the Hadoop FileSystem API through
the JVM, while executor tasks, which have no JVM gateway, use PyArrow filesystems.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyarrow import NativeFile, fs
from pyspark import RDD
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileStatus:
    """File or directory metadata, with size in bytes and modification time in epoch milliseconds."""

    path: str
    size: int
    modified: int
    is_file: bool


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_statuses(
    spark: SparkSession, pattern: str, only_empty: bool = False
) -> Iterator[FileStatus]:
    """Yield the status of each path matching a glob pattern, including hidden files that Spark's readers skip."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, pattern)
    for status in filesystem.globStatus(hadoop_path) or ():
        if not ((size := status.getLen()) and only_empty):
            yield FileStatus(
                status.getPath().toString(),
                size,
                status.getModificationTime(),
                status.isFile(),
            )


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a small text file. Return None if it is missing or was only partially written."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode(errors="replace")
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() in (
            "ChecksumException",
            "EOFException",
        ):
            return None
        raise
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


class CheckpointManager:
    """Manage the checkpoints of an RDD lineage, where only the latest one is needed.

    Spark cleans up checkpoints only after garbage collection, if at all. Only those created via ``add`` are deleted.
    """

    def __init__(self):
        self._marked: list[RDD] = []

    def add(self, rdd: RDD) -> None:
        """Mark ``rdd`` for checkpointing by the next job. It must derive from the previously added RDDs."""
        rdd.checkpoint()
        self._marked.append(rdd)

    def drop_superseded(self) -> None:
        """Delete all older checkpoints once the latest one is complete."""
        while len(self._marked) > 1 and self._marked[-1].isCheckpointed():
            self._drop_oldest()

    def drop_all(self) -> None:
        """Delete all checkpoints; the RDDs cannot be used afterwards."""
        while self._marked:
            self._drop_oldest()

    def _drop_oldest(self) -> None:
        if checkpoint_path := self._marked.pop(0).getCheckpointFile():
            filesystem, hadoop_path = _resolve_hadoop_path(
                SparkSession.active(), checkpoint_path
            )
            filesystem.delete(hadoop_path, True)


def _resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    if remote_match := re.fullmatch(r"(?!file:)(\w+)://([^/]*)(.*)", path, re.DOTALL):
        scheme, authority, uri_path = remote_match.groups()
        return fs.FileSystem.from_uri(
            f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(uri_path)}"
        )
    return fs.LocalFileSystem(), re.sub("^file:(//)?", "", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, as required by executor tasks."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def read_in_task(path: str) -> bytes:
    """Read the file at a fully qualified path (see ``qualify_path``)."""
    filesystem, arrow_path = _resolve_arrow_path(path)
    with filesystem.open_input_stream(arrow_path, compression=None) as stream:
        return stream.read()


def open_all_in_task(directory: str, suffix: str) -> Iterator[NativeFile]:
    """Open each file ending in ``suffix`` in a fully qualified directory, one at a time, if the directory exists."""
    filesystem, arrow_path = _resolve_arrow_path(directory)
    for file_info in filesystem.get_file_info(
        fs.FileSelector(arrow_path, allow_not_found=True)
    ):
        if file_info.path.endswith(suffix):
            with filesystem.open_input_stream(
                file_info.path, compression=None
            ) as stream:
                yield stream


def write_in_task(path: str, chunks: Iterable[bytes]) -> None:
    """Write to a fully qualified path via a temporary file, so failed or retried tasks never expose partial output."""
    filesystem, arrow_path = _resolve_arrow_path(path)
    parent_dir = arrow_path.rpartition("/")[0]
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(
        temp_path := f"{parent_dir}/.{uuid.uuid4().hex}.part", compression=None
    ) as stream:
        stream.writelines(chunks)
    filesystem.move(temp_path, arrow_path)
