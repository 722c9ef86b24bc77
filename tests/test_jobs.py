"""Tests for multi-step jobs: stored output and idempotent recovery after a crash."""

from pathlib import Path

import pytest

from seatwise.plans import upkeep
from seatwise.reports.standard import BOTTOM_MAJORS, NATIONAL_TOTAL, TOP_MAJORS
from seatwise.sources.warehouse import Warehouse
from tests.support import assert_rows, facts, create_df, line, lines, stopping

COLUMNS = "city subject major_code profess uniname plan"
RECORDS = [
    ("甲", "文史", "01", "法学", "A", "10"),
    ("乙", "理工", "02", None, "B", "30"),
]
PUBLISHED = [
    ("province_plan", "甲", None, 10.0),
    ("province_plan", "丙", None, None),
    ("hot_major", "01", "法学", 10.0),
    ("hot_major", "02", None, 30.0),
    ("cool_major", "01", "法学", 10.0),
    ("cool_major", "02", None, 30.0),
    ("enrollment_plan", "A", None, 10.0),
    ("enrollment_plan", "B", None, 30.0),
]


@pytest.fixture
def lists(spark):
    return {
        "province_name": create_df(spark, zip("甲丙"), "p_name string"),
        "name_985": create_df(spark, zip("A"), "uni_name string"),
        "name_211": create_df(spark, zip("AB"), "uni_name string"),
    }


@pytest.fixture
def delivery(tmp_path) -> str:
    path = tmp_path / "plans.txt"
    path.write_text(
        "".join(line(**dict(zip(COLUMNS.split(), record))) + "\n" for record in RECORDS)
    )
    return str(path)


def match_table_write(table_name: str):
    return lambda _df, path, *_: Path(path).parent.name == table_name


def test_merge_university_totals_is_idempotent_per_batch(spark, warehouse):
    march_df = facts(spark, "uniname plan", [("A", "1"), ("B", "x"), (None, "5")])
    april_df = facts(spark, "uniname plan", [("A", "2"), ("C", "4")])
    upkeep.merge_university_totals(warehouse, march_df, "march")
    with stopping(Warehouse, "_write", after=True):
        upkeep.merge_university_totals(warehouse, april_df, "april")
    for batch_df, batch_id in (
        (april_df, "april"),
        (april_df, "april"),
        (march_df, "march"),
    ):
        totals_df = upkeep.merge_university_totals(warehouse, batch_df, batch_id)
        assert_rows(totals_df, [("A", 2, 3.0), ("B", 1, None), ("C", 1, 4.0)])
