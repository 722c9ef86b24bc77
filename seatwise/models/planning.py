"""Forecast next year's seats and rebalance seat allocations across provinces."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, regr_intercept, regr_slope

from seatwise.analytics.provinces import seats_by_university_and_origin
from seatwise.functions.numbers import year_number
from seatwise.functions.records import has_major
from seatwise.operators.joins import lookup_join
from seatwise.reports.provinces import candidates_by_province
from seatwise.scratch import materialize, materialize_and_measure
from seatwise.session import choose_num_partitions


def forecast_major_seats(
    plans: DataFrame, year: int = 2026, min_years: int = 3
) -> DataFrame:
    """Forecast each major's seats in `year` by linear regression on earlier years.

    Returns (m_code, n_years, slope, forecast).
    """
    # Measuring time relative to the forecast year makes the intercept the forecast and keeps the sums small.
    year_offset = year_number(col("year")) - year
    return (
        plans.filter(has_major() & (year_offset < 0))
        .groupBy(col("major_code").alias("m_code"), "year")
        .agg(F.sum("seats").alias("seats"))
        .groupBy("m_code")
        .agg(
            count("seats").cast("int").alias("n_years"),
            regr_slope("seats", year_offset).alias("slope"),
            regr_intercept("seats", year_offset).alias("forecast"),
        )
        .filter(col("n_years") >= min_years)
    )


def balance_seats(
    plans: DataFrame, exam_candidates: DataFrame, iterations: int = 10
) -> DataFrame:
    """Rebalance seats by iterative proportional fitting and return (uniname, city, sum_plan, balanced_seats).

    Each iteration scales provinces to their share of candidates, then rescales universities to their original
    totals. The only state between iterations is one scaling factor per province. Allocations are partitioned by
    university and cached, so each iteration scans them once and shuffles only per-province sums.
    """
    if iterations < 1:
        raise ValueError("iterations must be positive")
    candidate_counts = candidates_by_province(exam_candidates).filter(
        col("candidates") > 0
    )
    valid_plans = plans.filter((col("seats") > 0) & col("uniname").isNotNull())
    allocations = lookup_join(
        seats_by_university_and_origin(valid_plans), candidate_counts, "city"
    )
    allocations, allocation_metrics = materialize_and_measure(
        allocations, cells=count("*")
    )
    provinces, province_metrics = materialize_and_measure(
        allocations.groupBy("city", "candidates").agg(F.sum("sum_plan").alias("seats")),
        seats_per_candidate=F.sum("seats") / F.sum("candidates"),
    )
    target = col("candidates") * lit(province_metrics["seats_per_candidate"]).cast(
        "double"
    )
    factors = provinces.select(
        "city", target.alias("target"), (target / col("seats")).alias("factor")
    )

    # Each university has one row per province, so the window partitions are small.
    window = Window.partitionBy("uniname")
    weighted_seats = col("sum_plan") * col("factor")
    rescaled_seats = (
        weighted_seats
        / F.sum(weighted_seats).over(window)
        * F.sum("sum_plan").over(window)
    )
    next_factor = (F.max("factor") * col("target") / F.sum("balanced_seats")).alias(
        "factor"
    )

    def apply_factors(df: DataFrame, factors: DataFrame) -> DataFrame:
        return lookup_join(df, factors, "city").withColumn(
            "balanced_seats", rescaled_seats
        )

    allocations = allocations.drop("candidates")
    num_partitions = choose_num_partitions(
        allocations.sparkSession, allocation_metrics["cells"]
    )
    cached_df = (
        allocations.repartition(num_partitions, "uniname")
        .sortWithinPartitions("uniname")
        .cache()
    )
    try:
        for _ in range(iterations - 1):
            factors = materialize(
                apply_factors(cached_df, factors)
                .groupBy("city", "target")
                .agg(next_factor)
            )
    finally:
        cached_df.unpersist()
    return apply_factors(allocations, factors).select(
        "uniname", "city", "sum_plan", "balanced_seats"
    )
