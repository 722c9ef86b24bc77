"""Seat totals, rankings and shares.

Each report takes `plans`, a DataFrame with a numeric `seats` column and the report's grouping keys. It may hold fact
records or partial aggregates. Filters intentionally differ between reports: only the major rankings exclude the
placeholder code, and the national total is unfiltered.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from seatwise.functions.evaluation import evaluate_once
from seatwise.functions.records import has_major
from seatwise.operators.joins import lookup_join
from seatwise.operators.ranking import largest_first, smallest_first


def seats_by(plans: DataFrame, key: str, name: str = "sum_plan") -> DataFrame:
    """Sum seats by non-null `key` into the column `name`. The total is null if all of a group's seats are null."""
    return (
        plans.filter(col(key).isNotNull()).groupBy(key).agg(F.sum("seats").alias(name))
    )


def seats_by_origin(plans: DataFrame) -> DataFrame:
    """Return total seats by student province of origin as (city, sum_plan)."""
    return seats_by(plans, "city")


def seats_by_province(plans: DataFrame, provinces: DataFrame) -> DataFrame:
    """Return (p_name, sum_plan) for every row in `provinces`. Regions without plans get null, not zero."""
    return provinces.join(
        seats_by_origin(plans).withColumnRenamed("city", "p_name"), "p_name", "left"
    )


def canonical_major_names(plans: DataFrame) -> DataFrame:
    """Return (m_code, m_name), using each code's first name in code point order as its display name."""
    # min() on strings requires a sort. Deduplicate with a hash aggregate first so only distinct names are sorted.
    names = plans.select(col("major_code").alias("m_code"), "profess")
    non_null_names = names.filter("m_code IS NOT NULL AND profess IS NOT NULL")
    return (
        non_null_names.distinct()
        .groupBy("m_code")
        .agg(F.min("profess").alias("m_name"))
    )


def major_totals(plans: DataFrame, summed: bool = False) -> DataFrame:
    """Return each major's display name and seat total as (m_code, m_name, profess_cnt), using one scan and no join.

    Set `summed` to skip a shuffle when `plans` is pre-aggregated by code and name. The result is the same.
    """
    major_plans = plans.filter(has_major())
    if not summed:
        major_plans = major_plans.groupBy("major_code", "profess").agg(
            F.sum("seats").alias("seats")
        )
    return major_plans.groupBy(col("major_code").alias("m_code")).agg(
        F.min("profess").alias("m_name"), F.sum("seats").alias("profess_cnt")
    )


def top_majors(plans: DataFrame, k: int = 10, summed: bool = False) -> DataFrame:
    """Return the `k` majors with the most seats."""
    return (
        major_totals(plans, summed)
        .orderBy(*largest_first("profess_cnt", "m_code"))
        .limit(k)
    )


def bottom_majors(plans: DataFrame, k: int = 10, summed: bool = False) -> DataFrame:
    """Return the `k` majors with the fewest seats. Those with no valid seat count sort first."""
    return (
        major_totals(plans, summed)
        .orderBy(*smallest_first("profess_cnt", "m_code"))
        .limit(k)
    )


def top_universities(plans: DataFrame, k: int = 10) -> DataFrame:
    """Return (uniname, plan_sum) for the `k` universities with the most seats."""
    return (
        seats_by(plans, "uniname", "plan_sum")
        .orderBy(*largest_first("plan_sum", "uniname"))
        .limit(k)
    )


def track_seats(plans: DataFrame, track: str, name: str) -> DataFrame:
    """Return total seats for an exam track as (subject, `name`). The result is empty if the track has no plans."""
    return seats_by(plans.filter(col("subject") == track), "subject", name)


def rows_and_seats_by_year(plans: DataFrame) -> DataFrame:
    """Return control totals for a reload: (year, n_rows, sum_plan) per distinct year string, including null."""
    return plans.groupBy("year").agg(
        count("*").alias("n_rows"), F.sum("seats").alias("sum_plan")
    )


def national_total(plans: DataFrame) -> DataFrame:
    """Return exactly one row with the national seat total in `number1`."""
    return plans.agg(F.sum("seats").alias("number1"))


def cohort_share(plans: DataFrame, cohort: DataFrame) -> DataFrame:
    """Return each cohort member's seat total and share as (uniname, cohort_cnt, whole_ratio).

    Shares are relative to the national total, not the cohort total. Duplicate members are counted once.
    """
    return with_national_share(seats_by_member(plans, cohort))


def seats_by_member(plans: DataFrame, cohort: DataFrame) -> DataFrame:
    """Return (uniname, cohort_cnt) per member. Non-members are grouped under a null key to minimize the shuffle."""
    members = cohort.selectExpr("uni_name AS uniname", "uni_name AS member").distinct()
    return (
        lookup_join(plans.select("uniname", "seats"), members, "uniname", "left")
        .groupBy(col("member").alias("uniname"))
        .agg(F.sum("seats").alias("cohort_cnt"))
    )


def with_national_share(member_seats: DataFrame) -> DataFrame:
    """Add the national share, `whole_ratio`, to the output of `seats_by_member` and drop the non-member row."""
    national_share = try_divide(
        "cohort_cnt", member_seats.agg(F.sum("cohort_cnt")).scalar()
    )
    # Block predicate pushdown so the total can reuse the aggregation. Otherwise the fact table is scanned twice.
    members = member_seats.withColumn("uniname", evaluate_once(col("uniname"))).filter(
        col("uniname").isNotNull()
    )
    return members.withColumn("whole_ratio", national_share)
