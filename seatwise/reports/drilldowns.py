"""Drill-down queries for tracing standard report metrics back to their source records and subtotals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    lit,
    try_divide,
)

from seatwise.functions.records import has_major
from seatwise.operators.ordering import number_rows
from seatwise.operators.ranking import first_k_per_group, largest_first, smallest_first
from seatwise.reports import listings
from seatwise.reports.seats import canonical_major_names, seats_by
from seatwise.schemas import LIBERAL_ARTS
from seatwise.scratch import materialize
from seatwise.sources.tables import read_plans, read_table

_RECORD = ("id", "uniname", "city", "subject", "major_code", "year", "plan")


def major_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the major code and name of every record, aliased to the report column names."""
    return listings.major_names(read_table(spark, data_dir, "admissions"))


def complete_major_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null (code, name) pairs from which display names are selected."""
    return listings.complete_major_names(read_table(spark, data_dir, "admissions"))


def records_with_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records included in the seat totals by province of origin."""
    return (
        read_table(spark, data_dir, "admissions")
        .filter(col("city").isNotNull())
        .select(*_RECORD)
    )


def records_with_major(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records included in the major rankings."""
    return (
        read_table(spark, data_dir, "admissions").filter(has_major()).select(*_RECORD)
    )


def records_of_track(
    spark: SparkSession, data_dir: str, track: str = LIBERAL_ARTS
) -> DataFrame:
    """Return the records included in the total for an exam track."""
    return (
        read_table(spark, data_dir, "admissions")
        .filter(col("subject") == track)
        .select(*_RECORD)
    )


def major_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct names for each major code, numbered in sort order. The first is the display name."""
    return number_rows(
        complete_major_name_pairs(spark, data_dir).distinct(),
        ["m_name"],
        "spelling_no",
        ["m_code"],
    )


def display_name_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record containing the display name of each major code."""
    named_df = read_table(spark, data_dir, "admissions").filter(
        "major_code IS NOT NULL AND profess IS NOT NULL"
    )
    sort_cols = [asc_nulls_last(name) for name in ("profess", "id", "uniname")]
    return first_k_per_group(named_df, "major_code", sort_cols, 1).select(
        "major_code", "profess", "id", "uniname"
    )


def seats_by_university(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total seats for every university, without the top-ten limit."""
    return seats_by(read_plans(spark, data_dir), "uniname", "plan_sum")


def seats_by_major(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total seats and the display name, if any, for each major code, including the placeholder."""
    plans = materialize(
        read_plans(spark, data_dir)
        .groupBy("major_code", "profess")
        .agg(F.sum("seats").alias("seats"))
    )
    totals = seats_by(plans, "major_code", "profess_cnt").withColumnRenamed(
        "major_code", "m_code"
    )
    return totals.join(canonical_major_names(plans), "m_code", "left").select(
        "m_code", "m_name", "profess_cnt"
    )


def seats_by_registered_university(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total seats for each registered university, or null if it has no plans."""
    names = (
        read_table(spark, data_dir, "universities")
        .select(col("uni_name").alias("uniname"))
        .dropna()
        .distinct()
    )
    return names.join(seats_by_university(spark, data_dir), "uniname", "left")


def national_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each university's share of all seats. Null university names form one group, so the shares sum to 1."""
    totals = (
        read_plans(spark, data_dir)
        .groupBy("uniname")
        .agg(F.sum("seats").alias("plan_sum"))
    )
    return totals.withColumn(
        "whole_ratio", try_divide("plan_sum", totals.agg(F.sum("plan_sum")).scalar())
    )


def above_average_universities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the universities with above-average seat totals."""
    totals = seats_by_university(spark, data_dir)
    return totals.filter(col("plan_sum") > totals.agg(avg("plan_sum")).scalar())


def national_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national seat total, the record count and the number of records with a valid seat count."""
    return read_plans(spark, data_dir).agg(
        count("*").alias("n_rows"),
        count("seats").alias("n_figures"),
        F.sum("seats").alias("sum_plan"),
    )


def seats_per_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each university's average seats over records with a valid seat count, or null if it has none."""
    return (
        read_plans(spark, data_dir)
        .filter(col("uniname").isNotNull())
        .groupBy("uniname")
        .agg(
            count("seats").alias("n_figures"),
            coalesce(F.sum("seats"), lit(0.0)).alias("plan_sum"),
        )
        .withColumn("seats_per_record", try_divide("plan_sum", "n_figures"))
    )


def largest_origins(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the `k` provinces of origin with the most seats."""
    return (
        seats_by(read_plans(spark, data_dir), "city")
        .orderBy(*largest_first("sum_plan", "city"))
        .limit(k)
    )


def smallest_universities(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the `k` universities with the fewest seats. Those with no valid seat count sort first."""
    return (
        seats_by_university(spark, data_dir)
        .orderBy(*smallest_first("plan_sum", "uniname"))
        .limit(k)
    )
