"""Test end-to-end job outputs and behaviour on reruns, interruptions and missing upstream data."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from hotfire import cli
from hotfire.analysis.charts import CHARTS
from hotfire.operators.frames import create_local_df
from hotfire.plans import exploration, processing
from hotfire.queries import sql
from hotfire.sources import versioned_table
from hotfire.sources.tables import Archive
from hotfire.sources.versioned_table import VersionedTable, keep_latest_by
from tests.awkward import make_firing_readings, run, write_tables
from tests.support import run_sql_query


def list_parquet_files(location: str) -> set[Path]:
    return set(Path(location).rglob("*.parquet"))


def save_dataset(spark, data_dir: str, out, drop_cols: tuple[str, ...] = ()) -> None:
    dataset_df = spark.createDataFrame(run_sql_query("run_dataset", data_dir)).drop(
        *drop_cols
    )
    processing.get_run_dataset_table(out).replace(
        dataset_df.selectExpr("*", "'archive' AS origin")
    )


@pytest.mark.parametrize("stage", ["statistics", "charts"])
def test_downstream_stages_require_saved_dataset(spark, awkward, out, capsys, stage):
    assert cli.main(["explore", awkward, out.location, "--stages", stage], spark) == 1
    assert "Run the process stage first" in capsys.readouterr().err


def test_unknown_stage_is_rejected(out):
    with pytest.raises(ValueError, match="Unknown stages"):
        exploration.run_exploration(processing.load_run_dataset, out, ["plots"])


def test_conflicting_run_metadata_fails_without_publishing(spark, tmp_path, out):
    data_dir = write_tables(
        tmp_path,
        run_metadata=[run(1, 1), run(1, 2)],
        run_samples=make_firing_readings(1, 5),
    )
    with pytest.raises(SparkRuntimeException, match="Run 1 has 2 rows"):
        processing.process_archive(Archive.read(spark, data_dir), out)
    assert not processing.get_run_dataset_table(out).exists()


def test_versioned_table_handles_upsert_replays_compaction_and_overwrite(spark, out):
    schema = "key int, value string"
    table = VersionedTable(out, keep_latest_by(["key"]), schema, max_changes=1)
    assert table.read().isEmpty()
    batches = [
        (0, [(1, "a"), (2, "b")]),
        (1, [(2, None)]),
        (1, [(9, "replay")]),
        (2, [(3, "c")]),
        (4, [(1, "d")]),
    ]
    for batch_id, rows in batches:
        table.upsert(create_local_df(spark, rows, schema), batch_id)
    assert dict(table.read().collect()) == {1: "d", 2: None, 3: "c"}
    assert not any(
        "version=0" in file or "version=1" in file for file in table.read().inputFiles()
    )
    table.replace(create_local_df(spark, [(7, "e")], schema))
    assert table.read().collect() == [(7, "e")]


def test_upsert_does_not_read_rewrite_or_list_unaffected_partitions(
    spark, out, monkeypatch
):
    schema = "key int, value int"
    table = VersionedTable(
        out, keep_latest_by(["key"]), schema, partition="key DIV 10", max_changes=1
    )
    table.upsert(create_local_df(spark, [(1, 0), (15, 0)], schema))
    unaffected_files = {
        file: file.read_bytes()
        for file in list_parquet_files(out.path("version=0/part=1"))
    }
    for file in unaffected_files:
        file.write_bytes(b"deliberately corrupted for the test")

    listings = []
    list_paths = versioned_table.matching_paths
    monkeypatch.setattr(
        versioned_table,
        "matching_paths",
        lambda *args: listings.append(list_paths(*args)) or listings[-1],
    )
    for value in range(1, 6):
        table.upsert(create_local_df(spark, [(1, value)], schema))
        assert table.read(only=create_local_df(spark, [(1,)], "key int")).collect() == [
            (1, value)
        ]
    assert list(map(len, listings)) == [1] * 7
    assert set(Path(out.location).glob("*/part=1/*.parquet")) == set(unaffected_files)

    for file, content in unaffected_files.items():
        file.write_bytes(content)
    assert dict(table.read().collect()) == {1: 5, 15: 0}


@pytest.fixture(scope="module")
def without_train_rows(tmp_path_factory) -> str:
    tables = {
        "run_metadata": [run(1, 1), run(2, 13)],
        "run_samples": make_firing_readings(1, 10) + make_firing_readings(2, 30),
    }
    return write_tables(tmp_path_factory.mktemp("short"), **tables)
