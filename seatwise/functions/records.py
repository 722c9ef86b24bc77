"""Derived columns and predicates for plan records, shared by all analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from seatwise.functions.numbers import lenient_number
from seatwise.schemas import PLACEHOLDER


def with_seats(facts_df: DataFrame) -> DataFrame:
    """Add a numeric `seats` column parsed from `plan`. Reports and analyses call the resulting rows *plans*."""
    return facts_df.withColumn("seats", lenient_number(col("plan")))


def has_major() -> Column:
    """Return whether a record has a major code. An empty string counts as a code; null and the placeholder do not."""
    return col("major_code").isNotNull() & (col("major_code") != PLACEHOLDER)


def is_offer() -> Column:
    """Return whether a record has a university name, a major code and a positive seat count."""
    return col("uniname").isNotNull() & has_major() & (col("seats") > 0)


def issue_time() -> Column:
    """Return the issue time of a delivered line, falling back to its arrival time."""
    return coalesce("issued_at", "arrived_at")
