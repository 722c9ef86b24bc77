"""Tests for warehouse tables and fact table loads, checking contents after completed and interrupted writes."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, input_file_name

from seatwise.schemas import ADMISSION_COLUMNS
from seatwise.scratch import materialize, release, shared_folder
from seatwise.sources import storage
from seatwise.sources.facts import FactTable
from seatwise.sources.warehouse import Warehouse
from tests.support import assert_rows, facts, create_df, line, stopping, collect_tuples


def create_numbers_df(spark, *values):
    return create_df(spark, zip(values), "n long")


def get_table_comment(warehouse, name):
    return warehouse.spark.catalog.getTable(warehouse.full_name(name)).description


def local(folder: str) -> Path:
    return Path(folder.removeprefix("file:"))


def test_store_if_absent_does_not_overwrite_existing_table(spark, warehouse):
    warehouse.store_if_absent("t", create_numbers_df(spark, 1), "first")
    assert_rows(
        warehouse.store_if_absent("t", create_numbers_df(spark, 2), "second"), [(1,)]
    )
    assert get_table_comment(warehouse, "t") == "first"


def test_replace_can_read_from_target_table_and_preserves_comment(spark, warehouse):
    warehouse.replace("t", create_numbers_df(spark, 1, 2), "it's 招生")
    assert_rows(
        warehouse.replace(
            "t", warehouse.table("t").selectExpr("n * 2 AS n"), run="two"
        ),
        [(2,), (4,)],
    )
    assert (get_table_comment(warehouse, "t"), warehouse.run_of("t")) == (
        "it's 招生",
        "two",
    )
    assert_rows(
        warehouse.replace("t", warehouse.table("t").selectExpr("string(n) AS text")),
        [("2",), ("4",)],
    )
    assert get_table_comment(warehouse, "t") == "it's 招生"
    warehouse.replace("t", warehouse.table("t"), "new")
    assert get_table_comment(warehouse, "t") == "new"


def test_interrupted_write_leaves_tables_unchanged_and_next_write_cleans_up(
    spark, warehouse
):
    warehouse.replace("old", create_numbers_df(spark, 1))
    for name in ("old", "new"):
        with stopping(Warehouse, "_write", after=True):
            warehouse.replace(name, create_numbers_df(spark, 2))
    assert_rows(warehouse.table("old"), [(1,)])
    assert not warehouse.has("new")
    orphan_dirs = warehouse.unused_folders()
    assert len(orphan_dirs) == 2
    for name in ("old", "new"):
        assert_rows(warehouse.replace(name, create_numbers_df(spark, 3)), [(3,)])
    assert not any(local(orphan_dir).exists() for orphan_dir in orphan_dirs)


def test_cleanup_removes_only_directories_created_by_current_process(spark, tmp_path):
    warehouse = Warehouse(spark, "shared_folder", str(tmp_path / "with space"))
    other_process_dir = local(warehouse.location) / "t" / f"stored-{'0' * 32}"
    other_process_dir.mkdir(parents=True)
    for value in range(4):
        warehouse.replace("t", create_numbers_df(spark, value))
    assert other_process_dir.exists()
    assert len(list(other_process_dir.parent.iterdir())) == 3
    warehouse.drop("t")
    assert not warehouse.has("t")
    assert sorted(map(local, warehouse.unused_folders())) == sorted(
        other_process_dir.parent.iterdir()
    )


def test_replace_and_drop_reject_externally_created_tables(spark, warehouse):
    create_numbers_df(spark, 1).write.saveAsTable(warehouse.full_name("theirs"))
    with pytest.raises(ValueError, match="left alone"):
        warehouse.replace("theirs", create_numbers_df(spark, 2))
    with pytest.raises(ValueError, match="left alone"):
        warehouse.drop("theirs")
    assert_rows(warehouse.table("theirs"), [(1,)])


def test_rejects_path_traversal_and_conflicting_database_location(
    spark, warehouse, tmp_path
):
    with pytest.raises(ValueError, match="Names"):
        warehouse.replace("../t", create_numbers_df(spark, 1))
    with pytest.raises(ValueError, match="Labels"):
        FactTable(warehouse).append(facts(spark, "id", []), "../x")
    with pytest.raises(ValueError, match="already exists"):
        Warehouse(spark, warehouse.database, str(tmp_path))


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = storage.qualify_path(spark, spark.conf.get("spark.checkpoint.dir"))
    assert all(
        local(checkpoint_dir) in local(file).parents
        for file in materialize(create_numbers_df(spark, 1)).inputFiles()
    )


def test_release_deletes_materialized_files_but_not_input_files(spark, tmp_path):
    create_numbers_df(spark, 1).write.parquet(str(tmp_path / "input"))
    input_df = spark.read.parquet(str(tmp_path / "input"))
    materialized_df = materialize(input_df)
    files = materialized_df.inputFiles()
    release(materialized_df, input_df)
    assert files and not any(local(file).exists() for file in files)
    assert_rows(input_df, [(1,)])


def test_table_becomes_stale_when_any_upstream_table_changes(spark, warehouse):
    warehouse.replace("a", create_numbers_df(spark, 1))
    warehouse.replace("b", warehouse.table("a"), sources=warehouse.versions(["a"]))
    warehouse.replace("c", warehouse.table("b"), sources=warehouse.versions(["b"]))
    assert warehouse.is_current("c")
    warehouse.replace("a", create_numbers_df(spark, 2))
    assert not warehouse.is_current("c")
    warehouse.replace("c", create_numbers_df(spark, 3))
    assert warehouse.is_current("c")


def test_get_checkpoint_dir_raises_when_unconfigured_on_cluster():
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)


def test_fact_table_is_created_empty_with_column_comments(spark, warehouse):
    df = FactTable(warehouse).read()
    assert (tuple(df.columns), df.count()) == (ADMISSION_COLUMNS, 0)
    assert all(
        column.description
        for column in spark.catalog.listColumns(warehouse.full_name("admissions"))
    )
    assert get_table_comment(warehouse, "admissions").startswith("Planned intake")


def test_retrying_append_interrupted_before_commit_does_not_duplicate_rows(
    spark, warehouse
):
    table = FactTable(warehouse)
    df = facts(spark, "id year", [("1", "2024"), ("2", None)])
    with stopping(Warehouse, "note"):
        table.append(df, "march")
    assert_rows(warehouse.table("admissions"), [])
    assert table.append(df, "march")
    assert_rows(table.read(), df)
    assert len(warehouse.unused_folders()) == 1


def test_replace_year_leaves_other_years_unchanged(spark, warehouse):
    table = FactTable(warehouse)
    other_year_rows = [("1", "2025"), ("2", " 2026"), ("3", None), ("4", "")]
    table.append(facts(spark, "id year", [*other_year_rows, ("5", "2026")]))
    table.append(facts(spark, "id year", [("6", "2026")]))

    def get_other_year_files():
        return set(
            table.read()
            .filter(~col("year").eqNullSafe("2026"))
            .select(input_file_name())
            .collect()
        )

    original_files = get_other_year_files()
    for _ in range(2):
        table.replace_year(
            facts(spark, "id year", [("7", "2026"), ("8", "2025")]), "2026"
        )
        assert_rows(
            table.read().select("id", "year"), [*other_year_rows, ("7", "2026")]
        )
    table.replace_year(facts(spark, "id year", []), "2026")
    assert_rows(table.read().select("id", "year"), other_year_rows)
    assert get_other_year_files() == original_files


@pytest.mark.parametrize(
    "statement",
    [" ADD PARTITION", " SET TBLPROPERTIES", " AS SELECT", " DROP IF EXISTS"],
)
def test_replace_year_is_atomic_when_interrupted(spark, warehouse, statement):
    table = FactTable(warehouse)
    old_rows = [("1", "2026"), ("2", "2026")]
    new_rows = [("3", "2026"), ("4", "2026")]
    table.append(facts(spark, "id year", old_rows))
    with stopping(
        SparkSession,
        "sql",
        when=lambda query, *_: query.startswith("ALTER") and statement in query,
    ):
        table.replace_year(facts(spark, "id year", new_rows), "2026")
    for actual_df in (table.read(), warehouse.table("admissions")):
        assert sorted(collect_tuples(actual_df.select("id", "year"))) in (
            old_rows,
            new_rows,
        )
    table.replace_year(facts(spark, "id year", new_rows), "2026")
    assert_rows(warehouse.table("admissions").select("id", "year"), new_rows)
