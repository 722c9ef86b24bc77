"""Detail reports with one row per plan record."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from seatwise.operators.joins import lookup_join
from seatwise.operators.ordering import number_rows


def major_names(facts: DataFrame) -> DataFrame:
    """Return (m_code, m_name) for every record."""
    return facts.select(
        col("major_code").alias("m_code"), col("profess").alias("m_name")
    )


def complete_major_names(facts: DataFrame) -> DataFrame:
    """Return (m_code, m_name) for records where both are non-null."""
    return major_names(facts).filter(
        col("m_code").isNotNull() & col("m_name").isNotNull()
    )


def sorted_major_names(facts: DataFrame) -> DataFrame:
    """Return (row_no, m_code, m_name) for every record, numbered by code and name with nulls first."""
    return number_rows(major_names(facts), ["m_code", "m_name"], "row_no").select(
        "row_no", "m_code", "m_name"
    )


def numbered_major_names(facts: DataFrame) -> DataFrame:
    """Return (m_code, m_name, rnk1), where `rnk1` is the row number within each code, ordered by name."""
    return number_rows(
        complete_major_names(facts), ["m_name"], "rnk1", restart_by=["m_code"]
    )


def cohort_records(facts: DataFrame, cohort: DataFrame) -> DataFrame:
    """Return the records for universities in `cohort`. Duplicate cohort entries produce duplicate rows."""
    columns = ["id", "uniname", "city", "major_code", "year", "plan"]
    members = cohort.select(col("uni_name").alias("uniname"))
    return lookup_join(facts.select(*columns), members, "uniname").select(*columns)
