"""Tests for delimited text and CSV result files, including byte-level output checks."""

import csv
import io

import pytest
from pyspark.errors import AnalysisException, NumberFormatException
from pyspark.sql.types import StructType

from seatwise.plans import queries as plans
from seatwise.reports import sql
from seatwise.sources.delimited import CONTROL_A, read_delimited, write_delimited
from seatwise.sources.result_csv import write_result_csv
from seatwise.sources.storage import list_backups
from tests.support import assert_rows, create_df, line, lines, read_data_bytes


@pytest.fixture
def three_texts(spark) -> StructType:
    return StructType.fromDDL("a string, b string, c string")


def test_reads_fields_verbatim_by_position(spark, tmp_path, three_texts):
    (tmp_path / "plans.txt").write_text(
        '"甲\t\t\\N\n\nshort\n1\t2\t3\t4\n \\N\tNone\t007 \nshort\n'
    )
    assert_rows(
        read_delimited(spark, str(tmp_path), three_texts),
        [('"甲', "", None), ("", None, None), ("1", "2", "3"), (" \\N", "None", "007 ")]
        + [("short", None, None)] * 2,
    )


@pytest.mark.parametrize("separator", ["\t", ",", "|", ".", CONTROL_A, "、"])
def test_round_trip_preserves_rows(spark, tmp_path, three_texts, separator):
    rows = [
        ("会计 ", None, ""),
        ('"', "a\\", "\U00020000"),
        (None, None, None),
        ("", "", ""),
        ("", "", ""),
    ]
    write_delimited(
        create_df(spark, rows, three_texts), str(tmp_path / "out"), separator
    )
    assert_rows(
        read_delimited(spark, str(tmp_path / "out"), three_texts, separator), rows
    )


def test_replaces_embedded_separators_and_newlines_with_spaces(spark, tmp_path):
    write_delimited(
        create_df(spark, [("a,b\r\nc", None, 7)], "a string, b string, c long"),
        str(tmp_path / "out"),
        ",",
    )
    assert read_data_bytes(tmp_path / "out") == b"a b  c,\\N,7\n"


@pytest.mark.parametrize("separator", ["", "ab", "x", " ", "\n"])
def test_rejects_invalid_separators(spark, tmp_path, three_texts, separator):
    with pytest.raises(ValueError, match="separator"):
        write_delimited(
            create_df(spark, [], three_texts), str(tmp_path / "out"), separator
        )


def test_overwrite_requires_replace_flag_and_keeps_backup(spark, tmp_path):
    output_path = str(tmp_path / "out")
    write_delimited(create_df(spark, [("old",)], "a string"), output_path)
    with pytest.raises(AnalysisException, match="already exists"):
        write_delimited(create_df(spark, [("new",)], "a string"), output_path)
    write_delimited(create_df(spark, [("new",)], "a string"), output_path, replace=True)
    (backup_path,) = tmp_path.glob("_out.until-*")
    assert (read_data_bytes(output_path), read_data_bytes(backup_path)) == (
        b"new\n",
        b"old\n",
    )
    assert list_backups(spark, str(tmp_path)) == [f"file:{backup_path}"]


def test_failed_write_preserves_existing_output(spark, tmp_path):
    write_delimited(create_df(spark, [("old",)], "a string"), str(tmp_path / "out"))
    failing_df = spark.range(2).selectExpr(
        "if(id = 0, 'new', raise_error('made-up failure')) AS a"
    )
    with pytest.raises(Exception, match="made-up failure"):
        write_delimited(failing_df, str(tmp_path / "out"), replace=True)
    assert [path.name for path in tmp_path.iterdir()] == ["out"]
    assert read_data_bytes(tmp_path / "out") == b"old\n"


def test_string_and_numeric_columns_use_separate_null_tokens(spark, tmp_path):
    (tmp_path / "in.txt").write_text("NULL\t-\n-\t5\n")
    schema = StructType.fromDDL("a string, n long")
    assert_rows(
        read_delimited(spark, str(tmp_path), schema, "\t", "NULL", "-"),
        [(None, None), ("-", 5)],
    )
    with pytest.raises(NumberFormatException):
        read_delimited(spark, str(tmp_path), schema).collect()


def test_result_csv_uses_plain_decimal_notation_and_minimal_quoting(spark, tmp_path):
    rows = [
        ("甲 ", 12.0),
        ('a,"b', 0.00005),
        ("", None),
        (None, -3.5),
        ("x\r\ny", 1e21),
    ]
    write_result_csv(
        create_df(spark, rows, "name string, seats double"), str(tmp_path / "out")
    )
    expected = (
        '甲 ,12\n"a,""b",0.00005\n,NULL\nNULL,-3.5\nx  y,1000000000000000000000\n'
    )
    assert read_data_bytes(tmp_path / "out") == expected.encode()


def _replace_newlines(value):
    if value is None:
        return "NULL"
    return value.replace("\n", " ") if isinstance(value, str) else value
