"""Tests for reports, drill-downs, data quality checks and analytics on a small dataset with hand-computed results."""

import pytest
from seatwise.models import planning
from seatwise.quality import queries as quality
from seatwise.reports import drilldowns
from seatwise.reports import queries as reports
from tests.messy import write_tables
from tests.support import assert_rows, fact, create_df, create_plans_df, collect_tuples

COLUMNS = "id sid city subject major_code profess year plan uniname".split()
RECORDS = [
    ("1", "u1", "甲", "文史", "01", "b", "2020", "10", "A"),
    ("2", "u1", "甲", "理工", "01", "a", "2021", "20", "A"),
    ("3", "u1", "乙", "理工", "01", None, "2023", "40", "B"),
    ("3", "None", "乙", "理工", "01", None, "2023", "x", "A"),
    ("4", None, "甲", "综合", "None", "z", "2021", "20", "B"),
    ("5", None, None, "文史", "02", None, None, "10", None),
    ("6", None, "丙", None, "02", None, "2020", None, "C"),
]
LOCATIONS = [
    ("甲", "A"),
    ("甲", "A"),
    ("乙", "A"),
    ("乙", "B"),
    (None, "D"),
    ("丁", None),
]
ACCOUNTS = [(1, "u1", "甲"), (2, "u1", None), (3, "None", "乙")]
PER_PROVINCE = [("甲", 1), ("乙", 2), (None, 1), ("丁", 0)]
TABLES = {
    "admissions": [fact(**dict(zip(COLUMNS, record))) for record in RECORDS],
    "province_name": list(zip("甲甲丁")),
    "name_985": list(zip("AA")),
    "name_211": list(zip("ABE")),
    "province_985": LOCATIONS[:3],
    "province_211": LOCATIONS,
    "first_class": [("乙", "B", "化学"), ("乙", "B", "法学")],
    "universities": [(name, city, None) for city, name in LOCATIONS],
    "exam_candidates": [
        ("s", city, "2020", None, n)
        for city, n in [("甲", 100), ("甲", 100), ("乙", 0), ("丁", 5)]
    ],
    "student": [(n, sid, None, city, *[None] * 5) for n, sid, city in ACCOUNTS],
}


@pytest.fixture(scope="module")
def example(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("example"), TABLES)


def test_rankings_return_top_k_and_bottom_k(spark, example):
    assert collect_tuples(drilldowns.largest_origins(spark, example, k=2)) == [
        ("甲", 50.0),
        ("乙", 40.0),
    ]
    assert collect_tuples(drilldowns.smallest_universities(spark, example, k=2)) == [
        ("C", None),
        ("A", 30.0),
    ]


def test_origin_and_track_totals_match_national_total_when_both_are_populated(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path, {"admissions": TABLES["admissions"][:4]})
    origin_total = sum(
        seats for _, seats in collect_tuples(reports.seats_by_origin(spark, data_dir))
    )
    track_total = sum(
        query(spark, data_dir).first()[1]
        for query in (reports.liberal_arts_seats, reports.science_seats)
    )
    assert (
        origin_total
        == track_total
        == reports.national_total(spark, data_dir).first()[0]
        == 70
    )


def test_balance_seats_allocates_by_candidate_count_and_preserves_university_totals(
    spark,
):
    plans_df = create_plans_df(
        spark,
        "uniname city plan",
        [("A", "甲", "4"), ("A", "乙", "4"), ("B", "甲", "2"), ("B", "乙", "2")],
    )
    candidates_df = create_df(
        spark, [("甲", 30), ("乙", 10), ("丙", 99)], "city string, candidates long"
    )
    balanced_df = planning.balance_seats(plans_df, candidates_df).drop("sum_plan")
    assert_rows(
        balanced_df,
        [("A", "甲", 6.0), ("A", "乙", 2.0), ("B", "甲", 3.0), ("B", "乙", 1.0)],
    )
