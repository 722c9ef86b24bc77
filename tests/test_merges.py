"""Tests for fact table merges, deletes and compaction."""

import math
from collections import Counter, defaultdict
from unittest import mock

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import input_file_name

from seatwise.plans.compaction import compact
from seatwise.scratch import materialize
from seatwise.sources.facts import FactTable
from seatwise.sources.warehouse import Warehouse
from tests.support import (
    timestamp_for_day,
    facts,
    create_df,
    line,
    lines,
    stage_totals,
    stopping,
    collect_tuples,
)

COLUMNS = "id year plan"
EXISTING_ROWS = [
    ("1", "2023", "5"),
    ("1", "2024", "6"),
    ("01", "2024", "7"),
    (None, "2024", "8"),
    ("2", "2025", "9"),
]
CHANGE_ROWS = [("1", "2026", None), ("3", "2024", "1")]
MERGED_ROWS = [*EXISTING_ROWS[2:], *CHANGE_ROWS]
UNCHANGED_ROWS = [(str(record_id), "2022", "1") for record_id in range(100, 3100)]
CATALOG_WRITES = [" ADD PARTITION", " SET TBLPROPERTIES", " AS SELECT"]


@pytest.fixture
def table(spark, warehouse) -> FactTable:
    fact_table = FactTable(warehouse)
    fact_table.append(facts(spark, COLUMNS, EXISTING_ROWS))
    return fact_table


def create_daily_changes_df(spark, **rows_by_file: list[tuple]):
    """Create a DataFrame of raw lines from files that arrive on consecutive days."""
    records = [
        (file_name, day, row)
        for day, (file_name, rows) in enumerate(rows_by_file.items())
        for row in rows
    ]
    return lines(
        spark,
        [
            (
                file_name,
                None,
                timestamp_for_day(day),
                line(**dict(zip(COLUMNS.split(), row))),
            )
            for file_name, day, row in records
        ],
    )


def read_row_counts(table: FactTable) -> Counter:
    return Counter(
        collect_tuples(table.warehouse.table(table.name).select(*COLUMNS.split()))
    )


def crash_on_alter(clause: str):
    return stopping(
        SparkSession,
        "sql",
        when=lambda query, *_: query.startswith("ALTER") and clause in query,
    )


@pytest.mark.parametrize("ids, size", [(["1", "22", "22", None], 5 + 3 * 32), ([], 0)])
def test_supersede_writes_and_measures_ids_in_single_pass(spark, table, ids, size):
    ids_df = materialize(create_df(spark, zip(ids), "id string"))
    with stage_totals(spark) as metrics:
        table.supersede(ids_df, table.read("source_file").limit(0))
    assert metrics["read"] == len(ids)
    assert table.snapshot().superseded_bytes == size


def test_append_avoids_sort_and_preserves_spark_conf(spark, table):
    df = facts(spark, COLUMNS, EXISTING_ROWS)
    original_conf = spark.conf.getAll
    with stage_totals(spark) as metrics:
        table.append(df)
    assert metrics["memory"] == 0
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("limit", [7, 1000])
def test_compaction_bounds_file_size_and_count_and_is_idempotent(
    spark, warehouse, limit
):
    counts_by_year = {
        "2024": 30,
        "2025": 5,
        None: 9,
        "": 3,
        " 2024": 2,
        "x": 1,
        "y": 1,
        "z": 1,
    }
    rows = [
        ("7", year, "1") for year, count in counts_by_year.items() for _ in range(count)
    ]
    table = FactTable(warehouse)
    for start in range(2):
        table.append(facts(spark, COLUMNS, rows[start::2]).repartition(6))
    version = warehouse.version_of("admissions")
    assert compact(table, limit) == ["2024", "2025", "other"]

    year_file_pairs = collect_tuples(
        warehouse.table("admissions").select("year", input_file_name())
    )
    files_by_year = defaultdict(set)
    for year, file in year_file_pairs:
        files_by_year[year].add(file)
    assert read_row_counts(table) == Counter(rows)
    assert max(Counter(file for _, file in year_file_pairs).values()) <= limit
    assert all(
        len(files_by_year[year]) <= math.ceil(2 * count / limit)
        for year, count in counts_by_year.items()
    )
    assert all(
        column.description
        for column in spark.catalog.listColumns(warehouse.full_name("admissions"))
    )
    assert warehouse.version_of("admissions") == version
    with mock.patch.object(Warehouse, "_write") as mock_write:
        assert compact(table, limit) == []
    assert not mock_write.called


def test_compaction_does_not_shuffle_large_year_partition(spark, table):
    table.append(facts(spark, COLUMNS, UNCHANGED_ROWS).repartition(12))
    with stage_totals(spark) as metrics:
        assert "2022" in compact(table, 700)
    assert 0 < metrics["shuffled"] < len(UNCHANGED_ROWS) / 10
    rows_per_file = Counter(
        collect_tuples(table.read().filter("year = '2022'").select(input_file_name()))
    ).values()
    assert max(rows_per_file) <= 700 and len(rows_per_file) <= math.ceil(
        2 * len(UNCHANGED_ROWS) / 700
    )
    assert read_row_counts(table) == Counter([*EXISTING_ROWS, *UNCHANGED_ROWS])


def test_mixed_partition_supports_replace_year_and_is_split_by_compaction(
    spark, warehouse
):
    table = FactTable(warehouse)
    other_year_rows = [*EXISTING_ROWS[1:], ("4", None, "1")]
    table.append(
        facts(spark, COLUMNS, [EXISTING_ROWS[0], *other_year_rows]).coalesce(1),
        by_year=False,
    )
    assert table.read().select(input_file_name()).distinct().count() == 1
    table.replace_year(facts(spark, COLUMNS, [("5", "2023", "2")]), "2023")
    table.append(facts(spark, COLUMNS, [("6", "2023", "3")]), by_year=False)
    expected = Counter([*other_year_rows, ("5", "2023", "2"), ("6", "2023", "3")])
    assert read_row_counts(table) == expected
    assert compact(table) == ["2023", "2024", "2025", "mixed", "other"]
    assert sorted(year for year, _ in warehouse.partitions("admissions_rows")) == [
        "2023",
        "2024",
        "2025",
        "other",
    ]
    assert read_row_counts(table) == expected and compact(table) == []


def test_compaction_scans_once_to_count_and_once_to_rewrite(spark, warehouse):
    table = FactTable(warehouse)
    table.append(facts(spark, COLUMNS, UNCHANGED_ROWS).repartition(12))
    with stage_totals(spark) as metrics:
        assert compact(table, 2000) == ["2022"]
    assert metrics["read"] < 2.1 * len(UNCHANGED_ROWS)


def test_compaction_does_not_rescan_mixed_partition_per_year(spark, warehouse):
    years = ["0123", "2021", "2022", "2023", "2024", "2025"]
    table = FactTable(warehouse)
    rows = [(str(record_id), year, "1") for record_id in range(500) for year in years]
    rows += [
        (None, None, None),
        ("1", "", " "),
        ("1", " 2024", ""),
        (None, "2026", "1"),
    ] * 2
    table.append(facts(spark, COLUMNS, rows).repartition(3), by_year=False)
    with stage_totals(spark) as metrics:
        assert compact(table, 1000) == [*years, "2026", "mixed", "other"]
    assert metrics["read"] < 3.1 * len(rows)
    assert metrics["shuffled"] < len(rows) / 10
    assert read_row_counts(table) == Counter(rows)
    assert len(
        set(collect_tuples(table.read().select("year", input_file_name())))
    ) == len({year for _, year, _ in rows})


def test_compaction_crash_after_splitting_mixed_partition_preserves_rows(
    spark, warehouse
):
    rows = [("1", year, "1") for year in ("2023", "2024", "2025", None)] * 2
    table = FactTable(warehouse)
    table.append(facts(spark, COLUMNS, rows).repartition(3), by_year=False)
    version = warehouse.version_of("admissions")
    with stopping(FactTable, "rewrite"):
        compact(table, 10)
    assert (
        read_row_counts(table) == Counter(rows)
        and warehouse.version_of("admissions") == version
    )
    compact(table, 10)
    assert read_row_counts(table) == Counter(rows)
    assert len(set(collect_tuples(table.read().select(input_file_name())))) == 4


def test_split_mixed_avoids_sort_with_many_years(spark, warehouse):
    years = [str(year) for year in range(2000, 2020)]
    table = FactTable(warehouse)
    rows = [("1", year, "1") for year in [*years, None]] * 2
    table.append(facts(spark, COLUMNS, rows), by_year=False)
    with stage_totals(spark) as metrics:
        table.split_mixed(years, n_tasks=1)
    assert metrics["memory"] == 0
    assert read_row_counts(table) == Counter(rows)
