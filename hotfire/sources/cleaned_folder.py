"""Export a delivery's cleaned recordings as plain CSV files, preserving their folders, filenames and columns.

Each job run writes a new directory under ``cleaned/`` and points ``cleaned/CURRENT`` at it once the write is
complete. Readers therefore never see a stale or partially written recording, and nothing has to be deleted.
"""

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotfire.operators.frames import aggregate, with_columns
from hotfire.operators.layouts import RunLayout
from hotfire.operators.recordings import Recordings
from hotfire.operators.staging import stage_table
from hotfire.schema import SIGNALS
from hotfire.sources.delivery import file_text
from hotfire.sources.files import write_in_task
from hotfire.sources.recording_csv import (
    HEADER_NAMES,
    OTHER_CELLS,
    headers,
    typed_lines,
)

_CSV_FIELD_EXPRS = {
    "time": "string(time_s)",
    "ton": "if(ton = floor(ton), string(floor(ton)), string(ton))",
    **{column: f"string({column})" for column in (*SIGNALS, "vl", "anomaly_code")},
}


def _sanitize_filename(column: str) -> str:
    """Return a SQL expression that replaces invalid or path-traversing filenames with a safe, MD5-prefixed name."""
    sanitized_name = f"concat(md5({column}), '_', right(regexp_replace({column}, '[^A-Za-z0-9._-]', '_'), 200))"
    is_unsafe = rf"{column} IN ('', '.', '..') OR {column} RLIKE r'[/\x00]' OR octet_length({column}) > 255"
    return f"if({is_unsafe}, {sanitized_name}, {column})"


def _format_csv_lines(
    readings: DataFrame, layout: RunLayout, files_df: DataFrame
) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN {column}_at THEN coalesce({expr}, '')"
        for column, expr in _CSV_FIELD_EXPRS.items()
    )
    line_expr = f"array_join(transform({OTHER_CELLS}, (cell, at) -> CASE at {when_clauses} ELSE cell END), ',')"
    joined_df = layout.join(
        readings,
        files_df.select("file_id", *(f"{column}_at" for column in HEADER_NAMES)),
    )
    # CSV readers skip blank lines, so write NaN when a row's only field is missing.
    return joined_df.selectExpr(
        "file_id", "pos", f"coalesce(nullif({line_expr}, ''), 'NaN') AS line"
    )


def _write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*batch.select(["file_id", "path", "line"]).to_pydict().values())
    )
    for file_id, file_rows in groupby(rows, lambda row: row[0]):
        _, path, header = next(file_rows)
        write_in_task(
            path,
            (
                f"{line}\n".encode()
                for section in ([header], (row[2] for row in file_rows))
                for line in section
            ),
        )
        yield pa.record_batch({"file_id": [file_id], "path": [path]})


def write_recordings(
    recordings: Recordings, files_df: DataFrame, output_dir: str
) -> DataFrame:
    """Write each file in ``files_df`` with its header under ``output_dir``, then read it back and summarise it.

    Returns ``file_id``, ``header``, ``rows_out`` and the mean of each signal.
    """
    header_expr = "transform(header, (name, at) -> if(at = time_at, 'timestamp', name))"
    path = F.concat_ws(
        "/",
        F.lit(output_dir),
        F.expr(_sanitize_filename("folder")),
        F.expr(_sanitize_filename("filename")),
    )
    header_lines_df = with_columns(
        files_df, {"pos": "-1L", "line": f"array_join({header_expr}, ',')"}
    ).withColumn("path", path)
    lines_df = recordings.compute(
        lambda readings, layout: _format_csv_lines(readings, layout, files_df)
    )
    lines_df = lines_df.unionByName(
        header_lines_df.select(*lines_df.columns, "path"), allowMissingColumns=True
    )

    num_partitions = recordings.file_tasks
    sorted_df = lines_df.repartition(num_partitions, "file_id").sortWithinPartitions(
        "file_id", "pos"
    )
    written_df = stage_table(
        sorted_df.mapInArrow(_write_files, "file_id long, path string")
    )
    contents_df = stage_table(
        written_df.repartition(num_partitions).withColumn("csv_text", file_text("path"))
    )
    agg_exprs = {
        "rows_out": "count(pos)",
        **{f"{signal}_mean": f"avg({signal})" for signal in SIGNALS},
    }
    metrics_df = aggregate(typed_lines(contents_df), ["file_id"], agg_exprs)
    return headers(contents_df).select("file_id", "header").join(metrics_df, "file_id")
