"""University analytics: year-over-year change, cumulative seat share, peer similarity and branch rollups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, try_divide

from seatwise.functions.numbers import is_year
from seatwise.functions.records import is_offer
from seatwise.operators.hierarchy import descendant_totals
from seatwise.operators.ordering import running_totals
from seatwise.operators.ranking import largest_first
from seatwise.operators.similarity import nearest_by_cosine
from seatwise.reports.seats import seats_by
from seatwise.scratch import materialize


def compute_yearly_change(plans: DataFrame) -> DataFrame:
    """Compare each university's yearly seat total with that of the previous calendar year.

    Output columns: uniname, year, plan_sum, previous_sum, growth_ratio.
    """
    previous_year_window = (
        Window.partitionBy("uniname").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        plans.filter(col("uniname").isNotNull() & is_year(col("year")))
        .groupBy("uniname", col("year").try_cast("int").alias("year"))
        .agg(F.sum("seats").alias("plan_sum"))
        .withColumn("previous_sum", F.max("plan_sum").over(previous_year_window))
        .withColumn("growth_ratio", try_divide("plan_sum", "previous_sum"))
    )


def compute_cumulative_share(plans: DataFrame) -> DataFrame:
    """Rank all universities by total seats, descending, and compute the cumulative seat share.

    Output columns: uniname, plan_sum, place, running_sum, running_share.
    """
    totals = seats_by(plans.filter(col("seats") > 0), "uniname", "plan_sum")
    sort_order = largest_first("plan_sum", "uniname")
    ranked, grand_totals = running_totals(
        totals, sort_order, place=lit(1), running_sum=col("plan_sum")
    )
    return ranked.withColumn(
        "running_share", try_divide("running_sum", lit(grand_totals["running_sum"]))
    )


def find_peers(plans: DataFrame, k: int = 5) -> DataFrame:
    """Find `k` approximate nearest neighbors for each university, based on its seat distribution across majors.

    The reported cosine similarities are exact, and their sum is at least 95% of the sum for the true nearest neighbors.

    Output columns: uniname, place, peer_name, similarity.
    """
    profiles = (
        plans.filter(is_offer())
        .groupBy("uniname", "major_code")
        .agg(F.sum("seats").alias("seats"))
    )
    neighbors = nearest_by_cosine(profiles, "uniname", "major_code", "seats", k)
    return neighbors.select(
        col("id").alias("uniname"),
        "place",
        col("peer").alias("peer_name"),
        "similarity",
    )


def roll_up_branch_seats(plans: DataFrame, universities: DataFrame) -> DataFrame:
    """Sum the seats of each institution and its branches at any depth.

    Output columns: uni_name, n_members, own_seats, family_seats.
    """
    edges = universities.select(
        col("uni_name").alias("node"), col("parent_name").alias("parent")
    )
    node_names = (
        edges.select(explode(array("node", "parent")).alias("node")).dropna().distinct()
    )
    own_seats = seats_by(plans, "uniname", "amount").withColumnRenamed(
        "uniname", "node"
    )
    nodes = materialize(
        node_names.join(own_seats, "node", "left").fillna(0.0, "amount")
    )
    return descendant_totals(nodes, edges).select(
        col("node").alias("uni_name"),
        col("size").alias("n_members"),
        col("amount").alias("own_seats"),
        col("total").alias("family_seats"),
    )
