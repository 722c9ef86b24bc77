"""Streaming aggregations. State holds one row per province, major, cohort member or day, however long a stream runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    pmod,
    row_number,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from seatwise.functions.records import has_major, issue_time, with_seats
from seatwise.operators.ranking import largest_first
from seatwise.reports.seats import seats_by_member, with_national_share
from seatwise.sources.delimited import parse_lines
from seatwise.sources.warehouse import Warehouse
from seatwise.streaming.io import mirror_to_table

SEATS_BY_ORIGIN = "live_seats_by_origin"
TOP_MAJORS = "live_top_majors"
COHORT_SHARE = "live_cohort_share"
DAILY_DELIVERIES = "live_daily_deliveries"

_MICROSECONDS_PER_DAY = 24 * 60 * 60 * 1_000_000


def seats_by_origin(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of seat totals per province of origin: (city, n_rows, sum_plan). Lines are not deduplicated."""
    totals_df = (
        with_seats(parse_lines(lines))
        .filter(col("city").isNotNull())
        .groupBy("city")
        .agg(count("*").alias("n_rows"), F.sum("seats").alias("sum_plan"))
    )
    return mirror_to_table(
        totals_df,
        warehouse,
        SEATS_BY_ORIGIN,
        "Delivered seats per province of origin",
        every,
    )


def top_majors(
    facts: DataFrame, warehouse: Warehouse, every: str | None = None, k: int = 10
) -> StreamingQuery:
    """Maintain a table of the top `k` majors by seats: (place, m_code, m_name, profess_cnt).

    `facts` is a stream of plan records.
    """
    totals_df = (
        with_seats(facts)
        .filter(has_major())
        .groupBy(col("major_code").alias("m_code"))
        .agg(F.min("profess").alias("m_name"), F.sum("seats").alias("profess_cnt"))
    )

    def rank_top_majors(majors_df: DataFrame) -> DataFrame:
        order = largest_first("profess_cnt", "m_code")
        return (
            majors_df.orderBy(*order)
            .limit(k)
            .select(row_number().over(Window.orderBy(*order)).alias("place"), "*")
        )

    output_schema = "place int, m_code string, m_name string, profess_cnt double"
    return mirror_to_table(
        totals_df,
        warehouse,
        TOP_MAJORS,
        "The majors with the most seats so far",
        every,
        rank_top_majors,
        output_schema,
    )


def cohort_share(
    lines: DataFrame,
    warehouse: Warehouse,
    cohort: DataFrame,
    every: str | None = None,
    name: str = COHORT_SHARE,
) -> StreamingQuery:
    """Maintain a table of seat shares for the members of a static cohort: (uniname, cohort_cnt, whole_ratio)."""
    totals_df = seats_by_member(with_seats(parse_lines(lines)), cohort)
    comment = "Each member's share of all delivered seats"
    output_schema = "uniname string, cohort_cnt double, whole_ratio double"
    return mirror_to_table(
        totals_df, warehouse, name, comment, every, with_national_share, output_schema
    )


def daily_deliveries(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of delivery totals per UTC issue date: (issue_day, n_lines, n_late, sum_plan).

    A line is late if it arrives more than 24 hours after it was issued.
    """
    issue_micros = unix_micros(issue_time())
    epoch_day = (
        issue_micros - pmod(issue_micros, _MICROSECONDS_PER_DAY)
    ) / _MICROSECONDS_PER_DAY
    is_late = unix_micros("arrived_at") - issue_micros > _MICROSECONDS_PER_DAY
    totals_df = (
        with_seats(parse_lines(lines))
        .groupBy(date_from_unix_date(epoch_day.cast("int")).alias("issue_day"))
        .agg(
            count("*").alias("n_lines"),
            count_if(is_late).alias("n_late"),
            F.sum("seats").alias("sum_plan"),
        )
    )
    return mirror_to_table(
        totals_df,
        warehouse,
        DAILY_DELIVERIES,
        "Delivered lines and seats per day of issue",
        every,
    )
