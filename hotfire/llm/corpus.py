"""Spark utilities for the corpus operators: batched text UDFs, broadcast models, staging and array aggregation."""

import ctypes
import pickle
import sys
import uuid
from collections.abc import Callable, Iterator, Mapping
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotfire.llm.text import text_slices
from hotfire.operators.staging import stage_table
from hotfire.session import temporary_conf_defaults, max_broadcast_rows

T = TypeVar("T")

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MATERIALIZE_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_ARRAY_CHUNK_SCHEMA = "name string, length long, start long, numbers binary"
_ARRAY_CHUNK_LENGTH = 8192
# The broadcast budget is 32 numeric values per row of the session's limit. A key plus its overhead counts as four.
_NUMBERS_PER_BROADCAST_ROW = 32
_NUMBERS_PER_KEY = 4


class WorkerCached(Generic[T]):
    """A broadcast object of bounded size, unpickled once per Python worker and reused across tasks with its caches."""

    def __init__(self, spark: SparkSession, value: T):
        self._slot = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get(self) -> T:
        """Return this worker's copy, unpickling it on first access."""
        cache = self._slot.value
        if "loaded" not in cache:
            _release_free_memory()
            cache["loaded"] = pickle.loads(cache.pop("pickled"))
        return cache["loaded"]


def _release_free_memory() -> None:
    """Release unused memory to the OS. Reused workers would otherwise retain peak allocations from earlier stages."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``BATCH_BYTES``, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))


def map_batches(rows: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Run ``mapInArrow`` with a bounded batch size."""
    limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def as_nondeterministic(udf: Callable) -> Callable:
    """Stop Spark from inlining an expensive UDF into downstream filters, where a second worker would rerun it."""
    return udf.asNondeterministic()


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array], schema: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable:
    """Create an Arrow UDF that applies ``kernel`` to chunks of about ``chunk_bytes``, never splitting a text."""
    limit_arrow_batch_size(SparkSession.active())

    @F.arrow_udf(schema)
    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for strings in batches:
            for rows in text_slices(strings, chunk_bytes):
                yield kernel(strings[rows])

    return as_nondeterministic(apply_in_chunks)


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing existing columns of the same name."""
    temp_col = f"fields_{uuid.uuid4().hex}"
    rows = rows.withColumn(temp_col, struct)
    return rows.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in rows.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def deduplicate_by_key(
    rows: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Return one row per non-null key, keeping the row with the greatest ``order_col``.

    The duplicate check reads only the key column, and full rows are shuffled only if duplicates exist.
    """
    rows = rows.filter(F.col(key).isNotNull())
    if rows.groupBy(key).count().filter("count > 1").isEmpty():
        return rows
    row_struct = F.struct("*")
    max_row = F.max_by(
        row_struct, F.struct(F.col(order_col), F.xxhash64(F.to_json(row_struct)))
    )
    return rows.groupBy(key).agg(max_row.alias("chosen")).select("chosen.*")


def saved(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared staging directory, with skew join handling and shuffle file cleanup."""
    with temporary_conf_defaults(rows.sparkSession, _MATERIALIZE_CONF):
        return stage_table(rows)


def broadcast_if_small(side: DataFrame, numbers_per_row: str = "0") -> DataFrame:
    """Broadcast a staged table if its measured size fits the budget, so that joining it does not shuffle the texts."""
    [total_size] = side.selectExpr(
        f"coalesce(sum({_NUMBERS_PER_KEY} + {numbers_per_row}), 0)"
    ).first()
    limit = _NUMBERS_PER_BROADCAST_ROW * max_broadcast_rows(side.sparkSession)
    return F.broadcast(side) if total_size <= limit else side


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``rejected`` on ``doc_id``, preserving column order."""
    rejected = broadcast_if_small(saved(rejected.select("doc_id")))
    return docs.join(rejected, docs["doc_id"] == rejected["doc_id"], "anti")


def sum_arrays(
    rows: DataFrame,
    partition_func: Callable[[Iterator[pa.RecordBatch]], Mapping[str, np.ndarray]],
) -> dict[str, np.ndarray]:
    """Sum the named vectors from ``partition_func`` across partitions. Vectors sharing a name must match in length.

    Vectors are shuffled in chunks and summed incrementally, so only the totals are collected to the driver.
    """

    def make_chunk(
        name: str, length: int, start: int, values: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "name": [name],
                "length": [length],
                "start": [start],
                "numbers": [values.tobytes()],
            }
        )

    def split_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, vector in partition_func(batches).items():
            for start in range(0, len(vector), _ARRAY_CHUNK_LENGTH):
                yield make_chunk(
                    name,
                    len(vector),
                    start,
                    vector[start : start + _ARRAY_CHUNK_LENGTH].astype(np.float64),
                )

    def sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                key = row["name"], row["length"], row["start"]
                sums[key] = sums.get(key, 0) + np.frombuffer(row["numbers"])
        for key, values in sums.items():
            yield make_chunk(*key, values)

    chunk_sums = (
        map_batches(rows, split_vectors, _ARRAY_CHUNK_SCHEMA)
        .repartition("name", "start")
        .mapInArrow(sum_chunks, _ARRAY_CHUNK_SCHEMA)
    )
    with temporary_conf_defaults(rows.sparkSession, _MATERIALIZE_CONF):
        summed_rows = chunk_sums.collect()
    vectors = {
        name: np.zeros(length)
        for name, length in {(row.name, row.length) for row in summed_rows}
    }
    for row in summed_rows:
        vectors[row.name][row.start : row.start + _ARRAY_CHUNK_LENGTH] = np.frombuffer(
            row.numbers
        )
    return vectors
