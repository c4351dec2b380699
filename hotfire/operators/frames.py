"""Utilities for building and transforming DataFrames."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hotfire.errors import TooManyRowsError
from hotfire.functions.values import alias_expressions

MAX_CONCURRENT_ACTIONS = 8
CHUNK_ROWS = 1 << 18


def aggregate(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Group by ``keys`` and compute ``{name: SQL aggregate}``."""
    return df.groupBy(*keys).agg(*map(F.expr, alias_expressions(aggregates)))


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace the columns ``{name: SQL expression}``."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def unpivot_columns(
    df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str], variable_col: str
) -> DataFrame:
    """Unpivot ``value_cols`` into ``variable_col`` (the column name) and ``value`` (a double), dropping nulls."""
    stack_args = ", ".join(f"'{name}', double({name})" for name in value_cols)
    stacked_df = df.selectExpr(
        *id_cols, f"stack({len(value_cols)}, {stack_args}) AS ({variable_col}, value)"
    )
    return stacked_df.where("value IS NOT NULL")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows. Uses Arrow so that reading it does not start a Python worker."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising ``TooManyRowsError`` instead of truncating if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooManyRowsError(
            f"Expected at most {limit} rows of {description}; process them in smaller sets."
        )
    return rows


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int = CHUNK_ROWS
) -> Iterator[pa.RecordBatch]:
    """Concatenate a task's batches into chunks of about ``target_rows`` rows to amortise per-batch overhead."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_rows := buffered_rows + len(batch)) >= target_rows:
            yield pa.concat_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.concat_batches(buffer)


def pack_binary_array(values: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Pack the bytes of ``values`` into an Arrow binary array, with one element starting at each row offset."""
    row_bytes = values[:1].nbytes
    byte_offsets = (np.append(row_offsets, len(values)) * row_bytes).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(row_offsets), buffers)


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Any]],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list:
    """Run independent Spark actions concurrently, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
