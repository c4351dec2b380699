"""Jobs that export results as plain CSV for downstream tools."""

import time
import uuid

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, StringType, StructType

from hotfire.functions.values import within_sensor_range, title
from hotfire.operators.frames import (
    aggregate,
    run_concurrently,
    with_columns,
    union_all,
)
from hotfire.operators.staging import stage
from hotfire.plans.processing import DATASET_COLUMNS, load_run_dataset
from hotfire.runs.cleaning import clean_readings
from hotfire.schema import CLEAN_METADATA_COLUMNS, SIGNALS, to_ddl
from hotfire.sources.cleaned_folder import write_recordings
from hotfire.sources.delivery import Delivery
from hotfire.sources.files import qualify_path, read_text_file, write_text_file
from hotfire.sources.outputs import CSV_DIALECT, OutputFolder
from hotfire.sources.recording_csv import (
    FILE_KEY,
    OTHER_CELLS,
    ParsedFiles,
    current_files,
    headers,
)

PUBLISHED_COLUMNS = {
    "run_dataset": DATASET_COLUMNS,
    "clean_metadata": CLEAN_METADATA_COLUMNS,
}
_CURRENT_POINTER_PATH = "cleaned/CURRENT"


def write_cleaned_delivery(
    delivery: Delivery, out: OutputFolder, drop_out_of_range: bool = True
) -> DataFrame:
    """Write a cleaned copy of every readable CSV in a delivery, and report the dropped row counts per file.

    Unknown columns pass through as strings and must also match for a row to count as a duplicate.
    With ``drop_out_of_range``, a row is dropped if any signal in its file is null or outside the sensor's range.
    """
    latest_files = current_files(delivery.recording_files)
    parsed = ParsedFiles.of(latest_files, other_cells=True)
    files = stage(parsed.readable().join(headers(latest_files), "file_id"))
    in_range_expr = " AND ".join(
        f"({signal}_at IS NULL OR {within_sensor_range([signal])})"
        for signal in SIGNALS
    )
    flagged = (
        parsed.recordings(files, carried=[OTHER_CELLS])
        .transform(
            lambda readings, layout: clean_readings(
                readings, layout, carried=[OTHER_CELLS]
            )
        )
        .joined(files.select("file_id", *(f"{signal}_at" for signal in SIGNALS)))
        .transform(
            lambda df, _: with_columns(
                df, {"stays": in_range_expr if drop_out_of_range else "true"}
            )
        )
        .transform(lambda df, _: df.drop(*(f"{signal}_at" for signal in SIGNALS)))
        .staged()
    )
    version = f"{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    root = qualify_path(out.spark, out.path(f"cleaned/{version}"))
    write_stats = write_recordings(
        flagged.transform(lambda df, _: df.filter("stays")), files, root
    )

    drop_count_exprs = {
        "duplicates_removed": "sum(n_raw - 1)",
        "impossible_removed": "count_if(NOT stays)",
    }
    drop_counts = aggregate(flagged.rows, ["file_id"], drop_count_exprs)
    file_stats = parsed.versions.join(write_stats, "file_id", "left").join(
        drop_counts, "file_id", "left"
    )
    report = file_stats.selectExpr(
        *FILE_KEY,
        "status",
        "header",
        "if(status = 'ok', n_lines, NULL) AS rows_in",
        *(
            f"if(status = 'ok', coalesce({column}, 0), NULL) AS {column}"
            for column in drop_count_exprs
        ),
        "rows_out",
        *(f"{signal}_mean" for signal in SIGNALS),
    )
    saved_report = out.report("cleaned_files", report)
    write_text_file(out.spark, out.path(_CURRENT_POINTER_PATH), version)
    return saved_report


def get_cleaned_folder(out: OutputFolder) -> str | None:
    """Return the recordings folder of the last completed ``write_cleaned_delivery`` call, if any."""
    version = read_text_file(out.spark, out.path(_CURRENT_POINTER_PATH))
    return version and out.path(f"cleaned/{version}")


def publish_datasets(out: OutputFolder) -> DataFrame:
    """Write the saved run dataset and its metadata columns as CSV under ``published/``, with a manifest.

    The manifest is computed by reading the CSV back. It lists each column's title and control totals, so that
    consumers can verify that no data was lost.
    """
    dataset = load_run_dataset(out)
    folder = out / "published"

    def publish_dataset(name: str) -> DataFrame:
        df = dataset.select(*PUBLISHED_COLUMNS[name])
        folder.write_csv(name, df)
        reader = out.spark.read.options(**CSV_DIALECT, multiLine=True).schema(
            to_ddl(dict.fromkeys(df.columns, "string"))
        )
        return _build_manifest(name, reader.csv(folder.path(f"{name}.csv")), df.schema)

    manifests = run_concurrently(
        out.spark,
        [lambda name=name: publish_dataset(name) for name in PUBLISHED_COLUMNS],
    )
    manifest = folder.write("manifest", union_all(manifests))
    folder.write_csv(
        "manifest", manifest.coalesce(1).sortWithinPartitions("dataset", "column_no")
    )
    return manifest


def _build_manifest(name: str, csv_df: DataFrame, schema: StructType) -> DataFrame:
    def build_stats_expr(ordinal: int, column: str) -> str:
        value_expr_by_type = {
            StringType(): f"length({column})",
            BooleanType(): f"int({column} = 'true')",
        }
        value_expr = value_expr_by_type.get(
            schema[column].dataType, f"nullif({column}, '')"
        )
        return f"""struct(
            '{column}' AS column_name, {ordinal} AS column_no, '{title(column)}' AS title, count(*) AS n_rows,
            count_if(coalesce({column}, '') = '') AS n_empty, coalesce(sum(double({value_expr})), 0D) AS total)"""

    exprs = ", ".join(
        build_stats_expr(ordinal, column)
        for ordinal, column in enumerate(schema.names, start=1)
    )
    return csv_df.selectExpr(f"array({exprs}) AS described").selectExpr(
        f"'{name}' AS dataset", "inline(described)"
    )
