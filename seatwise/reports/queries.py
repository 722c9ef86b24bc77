"""Run reports on a data directory. Persisted reports are written to a new scratch warehouse and read back."""

from pyspark.sql import DataFrame, SparkSession

from seatwise.reports import listings, standard
from seatwise.sources.tables import read_plans, read_table, read_tables
from seatwise.sources.warehouse import Warehouse

# Default filter values for the first-class disciplines query.
UNIVERSITY = "峤崧筠垣财贸大学"
DISCIPLINE = "星轨测绘科学"


def _stored(spark: SparkSession, data_dir: str, report: standard.Report) -> DataFrame:
    report_df = report.compute(
        read_plans(spark, data_dir), read_tables(spark, data_dir, *report.lists)
    )
    return Warehouse.scratch(spark).replace(report.name, report_df, report.comment)


def seats_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total seats by student province of origin."""
    return _stored(spark, data_dir, standard.SEATS_BY_ORIGIN)


def canonical_major_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one display name for each major code."""
    return _stored(spark, data_dir, standard.CANONICAL_MAJOR_NAMES)


def top_majors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten majors with the most seats, including their display names."""
    return _stored(spark, data_dir, standard.TOP_MAJORS)


def bottom_majors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten majors with the fewest seats, including their display names."""
    return _stored(spark, data_dir, standard.BOTTOM_MAJORS)


def seats_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total seats for every region in the lookup table, including regions without plans."""
    return _stored(spark, data_dir, standard.SEATS_BY_PROVINCE)


def top_universities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten universities with the most seats."""
    return _stored(spark, data_dir, standard.TOP_UNIVERSITIES)


def liberal_arts_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total seats for the liberal-arts track."""
    return _stored(spark, data_dir, standard.LIBERAL_ARTS_SEATS)


def science_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total seats for the science track."""
    return _stored(spark, data_dir, standard.SCIENCE_SEATS)


def national_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national seat total."""
    return _stored(spark, data_dir, standard.NATIONAL_TOTAL)


def share_985(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each 985 university's seat total and national share."""
    return _stored(spark, data_dir, standard.SHARE_985)


def share_211(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each 211 university's seat total and national share."""
    return _stored(spark, data_dir, standard.SHARE_211)


def sorted_major_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every record's major code and name, sorted by code and name."""
    pairs = listings.sorted_major_names(read_table(spark, data_dir, "admissions"))
    return Warehouse.scratch(spark).replace(
        "sorted_major_names", pairs, "Every record's major code and name, in order"
    )


def number_major_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers within each major code, ordered by name."""
    return listings.numbered_major_names(read_table(spark, data_dir, "admissions"))


def records_of_211(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan records for 211 universities, once per matching row in the lookup table."""
    return listings.cohort_records(
        read_table(spark, data_dir, "admissions"),
        read_table(spark, data_dir, "name_211"),
    )
