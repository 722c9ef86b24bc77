"""Analytics by major: university rankings, seat distribution, offering history and co-occurrence."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    lit,
    percentile_approx,
    row_number,
    stack,
    when,
)

from seatwise.functions.numbers import is_year
from seatwise.functions.records import has_major, is_offer
from seatwise.functions.text import qualifiers
from seatwise.operators.cooccurrence import count_cooccurrences
from seatwise.operators.ranking import top_k_with_ties
from seatwise.scratch import materialize


def _seats_by_major_and_university(plans: DataFrame) -> DataFrame:
    return plans.groupBy(col("major_code").alias("m_code"), "uniname").agg(
        F.sum("seats").alias("plan_sum")
    )


def rank_top_universities(plans: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` universities by seats for each major. Tied universities share a rank and are all included.

    Output columns: m_code, uniname, plan_sum, place.
    """
    valid_plans = plans.filter(col("uniname").isNotNull() & has_major())
    totals = _seats_by_major_and_university(valid_plans).filter(
        col("plan_sum").isNotNull()
    )
    return top_k_with_ties(totals, "m_code", "plan_sum", k).select(
        "m_code", "uniname", "plan_sum", "place"
    )


def compute_concentration(plans: DataFrame) -> DataFrame:
    """Compute the largest university's seat share and the Herfindahl index (sum of squared shares) for each major."""
    seats = col("plan_sum")
    total = F.sum("plan_sum")
    return (
        _seats_by_major_and_university(plans.filter(is_offer()))
        .groupBy("m_code")
        .agg(
            total.alias("profess_cnt"),
            count("*").alias("n_universities"),
            (F.max(seats) / total).alias("top_share"),
            (F.sum(seats * seats) / total / total).alias("concentration"),
        )
    )


def find_offering_spans(facts: DataFrame) -> DataFrame:
    """Find each span of consecutive years in which a university offered a major.

    Output columns: uniname, m_code, first_year, last_year, n_years.
    """
    years = (
        facts.filter(col("uniname").isNotNull() & has_major() & is_year(col("year")))
        .select(
            "uniname", col("major_code").alias("m_code"), col("year").try_cast("int")
        )
        .distinct()
    )
    # Gaps and islands: year minus row number is constant across consecutive years, so it identifies the span.
    span_id = col("year") - row_number().over(
        Window.partitionBy("uniname", "m_code").orderBy("year")
    )
    return (
        years.withColumn("run", span_id)
        .groupBy("uniname", "m_code", "run")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            count("*").cast("int").alias("n_years"),
        )
        .drop("run")
    )


def decompose_seat_growth(plans: DataFrame) -> DataFrame:
    """Decompose each major's year-over-year seat change into openings, closures, expansions and reductions.

    `opened` counts seats at universities that had none for the major in the previous year, and `closed` counts the
    previous year's seats at universities that now have none. `expanded` and `reduced` are the gains and losses at
    universities that offered it in both years. All four are non-negative, and opened - closed + expanded - reduced
    equals the net change. A year is reported only if both it and the previous year have offers for any major.

    Output columns: m_code, year, opened, closed, expanded, reduced.
    """
    year = col("year").try_cast("int")
    seats = col("seats")
    zero = lit(0.0)
    # Emit each seat count as `now` for its own year and as `before` for the next, to avoid a join or a sort.
    stacked_years = stack(lit(2), year, seats, zero, year + 1, zero, seats).alias(
        "year", "now", "before"
    )
    current, previous = col("now"), col("before")
    seat_sums = F.sum(current).alias("now"), F.sum(previous).alias("before")
    components = {
        "opened": when(previous == 0, current),
        "closed": when(current == 0, previous),
        "expanded": when((previous > 0) & (current > previous), current - previous),
        "reduced": when((current > 0) & (current < previous), previous - current),
    }
    changes = materialize(
        plans.filter(is_offer() & is_year(col("year")))
        .select(col("major_code").alias("m_code"), "uniname", stacked_years)
        .groupBy("m_code", "uniname", "year")
        .agg(*seat_sums)
        .groupBy("m_code", "year")
        .agg(
            *seat_sums,
            *(
                F.sum(delta.otherwise(0.0)).alias(name)
                for name, delta in components.items()
            )
        )
    )
    # Safe to broadcast: years have four digits, so there are at most 10,000 rows.
    comparable_years = (
        changes.groupBy("year").agg(*seat_sums).filter((current > 0) & (previous > 0))
    )
    return changes.join(broadcast(comparable_years), "year", "left_semi").select(
        "m_code", "year", *components
    )


def aggregate_seats_by_qualifier(plans: DataFrame) -> DataFrame:
    """Aggregate seats by the parenthesized qualifiers in major names, such as a campus.

    Output columns: qualifier, n_rows, n_majors, sum_plan.
    """
    # Major names repeat heavily, so pre-aggregate to avoid parsing the same name on every row.
    name_totals = plans.groupBy("profess", "major_code").agg(
        count("*").alias("n"), F.sum("seats").alias("seats")
    )
    return (
        name_totals.withColumn("qualifier", explode(qualifiers(col("profess"))))
        .groupBy("qualifier")
        .agg(
            F.sum("n").alias("n_rows"),
            count_distinct(when(has_major(), col("major_code"))).alias("n_majors"),
            F.sum("seats").alias("sum_plan"),
        )
    )


def find_co_offered_majors(facts: DataFrame, min_support: int = 3) -> DataFrame:
    """Find pairs of majors offered together by at least `min_support` universities.

    A `lift` above 1 means the pair co-occurs more often than expected by chance.
    """
    offers = facts.filter(col("uniname").isNotNull() & has_major())
    lift = (
        col("n_both").cast("double")
        * col("n_baskets")
        / (col("n_a").cast("double") * col("n_b"))
    )
    return count_cooccurrences(offers, "uniname", "major_code", min_support).select(
        col("item_a").alias("code_a"),
        col("item_b").alias("code_b"),
        "n_both",
        "n_a",
        "n_b",
        lift.alias("lift"),
    )


def estimate_seat_quantiles(plans: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate quantiles of seats per record for each major, with a rank error of at most `n_rows` / `accuracy`.

    Output columns: m_code, n_rows, p50, p90, p99.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return (
        plans.filter(has_major() & col("seats").isNotNull())
        .groupBy(col("major_code").alias("m_code"))
        .agg(
            count("*").alias("n_rows"),
            percentile_approx("seats", list(quantiles.values()), accuracy).alias("at"),
        )
        .select(
            "m_code",
            "n_rows",
            *(col("at")[i].alias(name) for i, name in enumerate(quantiles))
        )
    )
