"""Entry points that run data quality checks on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from seatwise.quality import copies, names
from seatwise.sources.tables import read_plans, read_table, read_tables
from seatwise.sources.warehouse import Warehouse


def unmatched_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find provinces and universities that appear only in the facts or only in the lookup tables."""
    tables = read_tables(
        spark,
        data_dir,
        "admissions",
        "province_name",
        "universities",
        "name_985",
        "name_211",
    )
    return names.find_unmatched_names(*tables.values())


def match_misspelt_universities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match unregistered university names to registered names at edit distance 1."""
    return names.match_misspelt(
        read_table(spark, data_dir, "admissions"),
        read_table(spark, data_dir, "universities"),
    )


def university_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group university names that refer to the same institution across renames, code changes and mergers."""
    return names.find_identity_groups(read_table(spark, data_dir, "admissions"))


def audit_student_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that differ between the warehouse copy of the student table and a later full extract."""
    return copies.audit_copy(
        *read_tables(spark, data_dir, "student", "student_later").values(),
        "id",
        "updated_at"
    )
