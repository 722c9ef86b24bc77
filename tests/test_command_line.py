"""Tests for the CLI commands."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

import seatwise
from seatwise import cli
from seatwise.sources.facts import FactTable
from seatwise.streaming.totals import COHORT_SHARE
from tests.support import assert_rows, timestamp_for_day, create_df, line, lines

VALID_RECORD = {
    "id": "1",
    "city": "甲",
    "subject": "文史",
    "major_code": "01",
    "year": "2026",
    "plan": "3",
    "uniname": "A",
}


@pytest.fixture
def files(tmp_path) -> Path:
    for name, text in {
        "plans": line(**VALID_RECORD),
        "regions": "甲\n乙",
        "cohort": "A",
    }.items():
        (tmp_path / name).write_text(text + "\n")
    return tmp_path


@pytest.fixture
def command(spark, warehouse):
    return lambda *args: cli.main(
        [*map(str, args), "--database", warehouse.database], spark
    )


def test_load_merge_and_reload_commands_update_fact_table(
    spark, warehouse, command, files, capsys
):
    def read_plan_values() -> list[str]:
        return sorted(row.plan for row in FactTable(warehouse).read().collect())

    lines(
        spark, [("f", None, timestamp_for_day(0), line(**VALID_RECORD | {"plan": "4"}))]
    ).write.parquet(str(files / "lines"))
    command("load", "--input", files / "plans")
    command("validate", "--lines", files / "lines")
    command("load-new", "--lines", files / "lines")
    assert read_plan_values() == ["3", "4", "4"]
    command("merge", "--lines", files / "lines")
    assert read_plan_values() == ["4"]
    command("reload-year", "--input", files / "plans", "--year", "2026")
    assert read_plan_values() == ["3"]
    command("unused")
    assert capsys.readouterr().out.count("/admissions_rows/") == 4


def test_stream_command_processes_inbox_files(spark, warehouse, command, tmp_path):
    warehouse.replace("name_985", create_df(spark, zip("A"), "uni_name string"))
    lines(
        spark, [("f", None, timestamp_for_day(0), line(**VALID_RECORD))]
    ).write.parquet(str(tmp_path / "inbox"))
    command("stream", "cohort-share", "--inbox", tmp_path / "inbox")
    assert_rows(warehouse.table(COHORT_SHARE), [("A", 3.0, 1.0)])


def test_query_command_runs_against_data_directory(spark, sample_data, tmp_path):
    cli.main(
        [
            "query",
            "top_majors",
            "--data",
            sample_data,
            "--output",
            str(tmp_path / "out"),
        ],
        spark,
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 10
