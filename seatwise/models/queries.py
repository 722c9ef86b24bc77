"""Entry points that run each model on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from seatwise.models import clusters, gaps, planning
from seatwise.sources.tables import read_plans, read_table


def estimate_missing_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seats for records with a missing or unparseable seat count, and for the held-out year."""
    return gaps.estimate_seats(read_plans(spark, data_dir))


def predict_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the track for records where it is missing, and for the held-out year."""
    return gaps.predict_track(read_table(spark, data_dir, "admissions"))


def suggest_major_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a code for each major name that appears without one or occurs in the held-out year."""
    return gaps.suggest_major_codes(read_table(spark, data_dir, "admissions"))


def cluster_universities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group universities into eight clusters by their distribution of seats across major categories."""
    return clusters.cluster_universities(read_plans(spark, data_dir))


def forecast_major_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend for each major and forecast its seats for the next admission year."""
    return planning.forecast_major_seats(read_plans(spark, data_dir))


def balance_seats_to_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reallocate each university's seats so that province totals are roughly proportional to candidate counts."""
    return planning.balance_seats(
        read_plans(spark, data_dir), read_table(spark, data_dir, "exam_candidates")
    )
