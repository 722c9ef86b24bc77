"""Tests for report edge cases and physical query plans."""

import re

import pytest

from seatwise.reports import listings, seats
from seatwise.reports.standard import ALL_REPORTS, REPORT_LOOKUPS
from seatwise.sources.tables import read_plans, read_table, read_tables
from tests.support import (
    assert_rows,
    create_df,
    get_physical_plan,
    create_plans_df,
    collect_tuples,
)


def test_seats_by_origin_excludes_only_null_origins(spark):
    rows = [("甲", plan) for plan in ("12", " 7 ", "3.5", "", "None", None)] + [
        (None, "1"),
        ("", "2"),
        ("None", "x"),
    ]
    assert_rows(
        seats.seats_by_origin(create_plans_df(spark, "city plan", rows)),
        [("甲", 22.5), ("", 2.0), ("None", None)],
    )


def test_canonical_major_name_is_first_in_code_point_order(spark):
    rows = [("1", name) for name in ("b", "a(x)", "a", "a", None)]
    rows += [("None", "\U00020000"), ("None", "～"), ("2", None)]
    assert_rows(
        seats.canonical_major_names(create_plans_df(spark, "major_code profess", rows)),
        [("1", "a"), ("None", "～")],
    )


def test_major_rankings_break_ties_by_code_and_skip_placeholders(spark):
    codes = [f"{n:02}" for n in range(12)]
    rows = [(code, "5") for code in reversed(codes)] + [
        ("None", "99"),
        (None, "-99"),
        ("zz", "若干"),
    ]
    tied_rows = [(code, None, 5.0) for code in codes]
    assert (
        collect_tuples(
            seats.top_majors(create_plans_df(spark, "major_code plan", rows))
        )
        == tied_rows[:10]
    )
    assert collect_tuples(
        seats.bottom_majors(create_plans_df(spark, "major_code plan", rows))
    ) == [("zz", None, None), *tied_rows[:9]]


def test_seats_by_province_returns_one_row_per_lookup_row(spark):
    provinces_df = create_df(spark, zip(["甲", "甲", "乙", None]), "p_name string")
    plans_df = create_plans_df(
        spark, "city plan", [("甲", "3"), ("丙", "4"), (None, "5")]
    )
    assert_rows(
        seats.seats_by_province(plans_df, provinces_df),
        [("甲", 3.0), ("甲", 3.0), ("乙", None), (None, None)],
    )


def test_empty_input_returns_no_track_rows_and_null_national_total(spark):
    empty_df = create_plans_df(spark, "plan", [])
    assert_rows(seats.track_seats(empty_df, "文史", "la_sum"), [])
    assert_rows(seats.national_total(empty_df), [(None,)])


def test_cohort_share_divides_by_total_seats_and_deduplicates_members(spark):
    plans_df = create_plans_df(
        spark, "uniname plan", [("A", "10"), ("B", "20"), (None, "10")]
    )
    cohort_df = create_df(spark, zip(["A", "A", "C", None]), "uni_name string")
    assert_rows(seats.cohort_share(plans_df, cohort_df), [("A", 10.0, 0.25)])
    assert_rows(
        listings.cohort_records(plans_df, cohort_df).select("uniname"), [("A",), ("A",)]
    )
    assert_rows(
        seats.cohort_share(
            create_plans_df(spark, "uniname plan", [("A", "1"), ("B", "-1")]), cohort_df
        ),
        [("A", 1.0, None)],
    )


def get_fact_scan_columns(physical_plan: str) -> list[set[str]]:
    """Return the columns read by each fact table scan in the physical plan."""
    schemas = re.findall(
        r"admissions\.parquet.*?ReadSchema: struct<(.*?)>", physical_plan, re.DOTALL
    )
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


@pytest.mark.parametrize("report", ALL_REPORTS[:-2], ids=lambda report: report.name)
def test_report_scans_fact_table_once_with_column_pruning(
    spark, setting, sample_data, report
):
    setting("spark.sql.maxMetadataStringLength", "1000")
    physical_plan = get_physical_plan(
        report.compute(
            read_plans(spark, sample_data),
            read_tables(spark, sample_data, *REPORT_LOOKUPS),
        )
    )
    (columns,) = get_fact_scan_columns(physical_plan)
    assert columns <= {*report.grain, "plan"}
    assert not re.search("Python|Cartesian|NestedLoop|Window", physical_plan)
    assert ("TakeOrderedAndProject" in physical_plan) == (report.order is not None)


def test_track_filter_is_pushed_down_to_scan(spark, sample_data):
    assert "EqualTo(subject,理工)" in get_physical_plan(
        seats.track_seats(read_plans(spark, sample_data), "理工", "s_sum")
    )


def test_cohort_share_scans_fact_table_once_without_shuffling_it(spark, sample_data):
    shares_df = seats.cohort_share(
        read_plans(spark, sample_data), read_table(spark, sample_data, "name_985")
    )
    shares_df.collect()
    physical_plan = get_physical_plan(shares_df)
    assert re.search(
        r"ReusedExchange.*\nOutput \[2\]: \[member#\d+, sum#", physical_plan
    )
    assert not re.search("SortMergeJoin|Cartesian|NestedLoop|Window", physical_plan)
