"""Entry points that run each analytics query against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from seatwise.analytics import majors, students, universities
from seatwise.operators.sketches import frequent_values
from seatwise.sources.tables import read_plans, read_table


def student_record_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count, university count and total seats for each student account."""
    return students.summarize_records(
        read_table(spark, data_dir, "student"), read_plans(spark, data_dir)
    )


def score_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the students at or above each score, by province, year and track."""
    return students.compute_score_ranks(read_table(spark, data_dir, "student"))


def cutoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum admission score for each province, year and track."""
    accounts = read_table(spark, data_dir, "student")
    candidates = read_table(spark, data_dir, "exam_candidates")
    return students.compute_cutoff_scores(
        accounts, read_plans(spark, data_dir), candidates
    )


def university_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-over-year seat change for each university."""
    return universities.compute_yearly_change(read_plans(spark, data_dir))


def university_cumulative_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all universities by total seats, with the cumulative seat share at each rank."""
    return universities.compute_cumulative_share(read_plans(spark, data_dir))


def peer_universities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five peers with a similar mix of majors for each university."""
    return universities.find_peers(read_plans(spark, data_dir))


def seats_by_parent_university(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total seats for each institution, including all its branches."""
    return universities.roll_up_branch_seats(
        read_plans(spark, data_dir), read_table(spark, data_dir, "universities")
    )


def top_universities_per_major(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten universities by seats for each major, including ties."""
    return majors.rank_top_universities(read_plans(spark, data_dir))


def major_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each major's seats are across universities."""
    return majors.compute_concentration(read_plans(spark, data_dir))


def major_offering_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of consecutive years in which each university offered each major."""
    return majors.find_offering_spans(read_table(spark, data_dir, "admissions"))


def major_growth_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each major's year-over-year seat change into openings, closures, expansions and reductions."""
    return majors.decompose_seat_growth(read_plans(spark, data_dir))


def major_qualifier_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate seats by campus, special class or other parenthesized qualifier in major names."""
    return majors.aggregate_seats_by_qualifier(read_plans(spark, data_dir))


def co_offered_majors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of majors that tend to be offered by the same universities."""
    return majors.find_co_offered_majors(read_table(spark, data_dir, "admissions"))


def approx_seat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of seats per record for each major."""
    return majors.estimate_seat_quantiles(read_plans(spark, data_dir))


def approx_frequent_major_names(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Return major name variants found in at least `min_share` of records (default 0.2%), with estimated counts."""
    return frequent_values(
        read_table(spark, data_dir, "admissions"), "profess", min_share
    )
