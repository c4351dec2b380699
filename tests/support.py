"""Helpers for comparing Spark results with independently computed reference results."""

import inspect
import math
import os
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hotfire.operators.staging import get_staging_dir
from hotfire.queries import archive, sql
from hotfire.schema import TABLE_SCHEMAS

TOLERANCE = 1e-8


def run_sql_query(name: str, data_dir: str, **table_overrides: pa.Table) -> pa.Table:
    """Run the named query's SQL in DuckDB, using ``table_overrides`` in place of matching tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            if table in table_overrides:
                connection.register(table, table_overrides[table])
            else:
                connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(
                    table
                )
        return connection.sql(sql.build_statement(name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within ``TOLERANCE``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    exact_cols = [
        f.name
        for f in actual.schema
        if not (pa.types.is_floating(f.type) or pa.types.is_nested(f.type))
    ]
    float_cols = [f.name for f in actual.schema if pa.types.is_floating(f.type)]

    def sort_key(row: dict) -> list:
        rounded = (
            None if row[name] is None else round(row[name], 6) for name in float_cols
        )
        return [
            (value is not None, value)
            for value in (*(row[name] for name in exact_cols), *rounded)
        ]

    for got, wanted in zip(
        *(sorted(table.to_pylist(), key=sort_key) for table in (actual, expected)),
        strict=True,
    ):
        differences = {
            name: (got[name], wanted[name])
            for name in got
            if not _values_match(got[name], wanted[name])
        }
        assert (
            not differences
        ), f"{differences} in the row {[got[name] for name in exact_cols]}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    if isinstance(got, list) and wanted is not None:
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    return got == wanted


def get_staged_file_sizes(spark: SparkSession) -> dict[Path, int]:
    """Return the size in bytes of each file in the session's staging directory."""
    sizes = {}
    for dirpath, _, filenames in os.walk(urlparse(get_staging_dir(spark)).path):
        for filename in filenames:
            with suppress(FileNotFoundError):
                sizes[Path(dirpath, filename)] = Path(dirpath, filename).stat().st_size
    return sizes


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
