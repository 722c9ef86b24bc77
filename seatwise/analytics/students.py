"""Student analytics: plan record summaries, score ranks and admission cutoff scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnan,
    least,
    lit,
    when,
)

from seatwise.functions.numbers import year_number
from seatwise.functions.text import is_known
from seatwise.operators.joins import lookup_join, lookup_joins
from seatwise.operators.ordering import running_totals
from seatwise.scratch import materialize

# Candidates compete only within the same province, year and track.
_EXAM_KEY_COLUMNS = ["city", "year", "subject"]


def summarize_records(students: DataFrame, plans: DataFrame) -> DataFrame:
    """Summarize the plan records for every student account.

    Records are aggregated by user ID in a single scan before the join, to avoid fan-out when accounts share an ID.

    Output columns: student_id, sid, n_records, n_universities, n_home, sum_plan.
    """
    record_totals = materialize(
        plans.filter(is_known(col("sid")))
        .groupBy("sid", "city", "uniname")
        .agg(count("*").alias("n"), F.sum("seats").alias("seats"))
    )
    user_totals = record_totals.groupBy("sid").agg(
        F.sum("n").alias("n_records"),
        count_distinct("uniname").alias("n_universities"),
        F.sum("seats").alias("sum_plan"),
    )
    province_counts = record_totals.groupBy("sid", "city").agg(
        F.sum("n").alias("n_home")
    )
    accounts = students.select(col("id").alias("student_id"), "sid", "city")
    summary = lookup_joins(
        accounts, [(province_counts, ["sid", "city"]), (user_totals, "sid")], "left"
    )
    count_cols = ["n_records", "n_universities", "n_home"]
    return summary.select("student_id", "sid", *count_cols, "sum_plan").fillna(
        0, count_cols
    )


def compute_score_ranks(
    students: DataFrame, valid: tuple[float, float] | None = None
) -> DataFrame:
    """Compute the number and share of students at or above each distinct score in each exam.

    Applicants compare years by rank because scores vary with exam difficulty. Null and NaN scores are excluded, and
    `valid` optionally restricts scores to an inclusive (min, max) range. An exam does not need to fit in one task.

    Output columns: city, year, subject, score, n_students, n_at_or_above, top_share.
    """
    score = col("score")
    n_students = col("n_students")
    has_exam_key = (
        is_known(col("city")) & is_known(col("subject")) & col("exam_year").isNotNull()
    )
    counts = (
        students.filter(
            has_exam_key
            & (score.between(*valid) if valid else score.isNotNull() & ~isnan(score))
        )
        .groupBy("city", col("exam_year").alias("year"), "subject", "score")
        .agg(count("*").alias("n_students"))
    )
    counts, _ = running_totals(
        counts, [*_EXAM_KEY_COLUMNS, score.desc()], through=n_students
    )
    exam_offset = F.min(col("through") - n_students).alias("before")
    exam_size = F.sum(n_students).alias("size")
    n_at_or_above = col("through") - col("before")
    return (
        lookup_join(
            counts,
            counts.groupBy(*_EXAM_KEY_COLUMNS).agg(exam_offset, exam_size),
            _EXAM_KEY_COLUMNS,
        )
        .withColumns(
            {"n_at_or_above": n_at_or_above, "top_share": n_at_or_above / col("size")}
        )
        .drop("through", "before", "size")
    )


def compute_cutoff_scores(
    students: DataFrame,
    plans: DataFrame,
    exam_candidates: DataFrame,
    valid: tuple[float, float] | None = None,
) -> DataFrame:
    """Compute the admission cutoff score for each exam that has both candidates and seats.

    `cutoff` is the lowest admitted score, assuming seats go to the highest-scoring candidates. Student accounts are
    treated as a sample of the candidates: `n_scores` is the sample size, and `cutoff` is null if the sample is empty.
    See `compute_score_ranks` for `valid`.

    Output columns: city, year, subject, candidates, sum_plan, ratio, n_scores, cutoff.
    """

    def sum_by_exam(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        positive_rows = df.filter(col(value_col) > 0).withColumn(
            "year", year_number(col("year"))
        )
        return positive_rows.groupBy(*_EXAM_KEY_COLUMNS).agg(
            F.sum(value_col).alias(output_col)
        )

    ratios = (
        sum_by_exam(exam_candidates, "candidates", "candidates")
        .join(sum_by_exam(plans, "seats", "sum_plan"), _EXAM_KEY_COLUMNS)
        .withColumn("ratio", col("sum_plan") / col("candidates"))
    )
    fills_all_seats = col("top_share") >= least("ratio", lit(1.0))
    return (
        ratios.join(compute_score_ranks(students, valid), _EXAM_KEY_COLUMNS, "left")
        .groupBy(*ratios.columns)
        .agg(
            coalesce(F.sum("n_students"), lit(0)).alias("n_scores"),
            F.max(when(fills_all_seats, col("score"))).alias("cutoff"),
        )
    )
