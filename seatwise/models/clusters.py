"""Cluster universities by their distribution of seats across major categories."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
    when,
)
from pyspark.sql.types import StructType

from seatwise.concurrency import map_concurrently
from seatwise.operators.joins import lookup_join
from seatwise.operators.ordering import running_totals
from seatwise.scratch import materialize


def cluster_universities(
    plans: DataFrame, num_clusters: int = 8, num_runs: int = 3, seed: int = 1
) -> DataFrame:
    """Cluster universities with k-means on their share of seats in each major category.

    Returns (uniname, plan_sum, cluster_no, distance), where `distance` is the Euclidean distance to the cluster
    centroid. A single initialization can waste clusters on a few outliers, so the best of `num_runs` fits is used.
    """
    shares = materialize(
        plans.filter(
            (col("seats") > 0)
            & col("uniname").isNotNull()
            & col("sub_type").isNotNull()
        )
        .groupBy("uniname", "sub_type")
        .agg(F.sum("seats").alias("seats"))
        .withColumn("plan_sum", F.sum("seats").over(Window.partitionBy("uniname")))
        .select(
            "uniname",
            "plan_sum",
            "sub_type",
            (col("seats") / col("plan_sum")).alias("share"),
        )
    )
    labels = materialize(
        _assign_clusters(shares, num_clusters, range(seed, seed + num_runs))
    )
    return _with_centroid_distance(shares.join(labels, "uniname"), labels)


def _assign_clusters(shares: DataFrame, num_clusters: int, seeds: range) -> DataFrame:
    """Return (uniname, cluster_no) by clustering sparse feature vectors with one dimension per category."""
    categories, totals = running_totals(
        shares.select("sub_type").distinct(), ["sub_type"], number=lit(1)
    )
    if not totals["number"]:
        return shares.select("uniname", lit(0).alias("cluster_no"))
    entries = sort_array(
        collect_list(
            struct((col("number") - 1).cast("int").alias("dimension"), "share")
        )
    )
    # Match the Parquet schema of a sparse vector so the struct can be read back as VectorUDT.
    vector = struct(
        lit(0).cast("byte").alias("type"),
        lit(totals["number"]).alias("size"),
        entries["dimension"].alias("indices"),
        entries["share"].alias("values"),
    )
    features_df = materialize(
        lookup_join(shares, categories, "sub_type")
        .groupBy("uniname")
        .agg(vector.alias("features")),
        read_as=StructType().add("uniname", "string").add("features", VectorUDT()),
    )
    return (
        _fit_best_kmeans(features_df, num_clusters, seeds)
        .transform(features_df)
        .select("uniname", "cluster_no")
    )


def _fit_best_kmeans(
    features_df: DataFrame, num_clusters: int, seeds: range
) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        # The block solver fails if there are fewer distinct feature vectors than clusters.
        return KMeans(
            k=num_clusters, seed=seed, solver="row", predictionCol="cluster_no"
        ).fit(features_df)

    return min(
        map_concurrently(features_df.sparkSession, fit, seeds),
        key=lambda model: model.summary.trainingCost,
    )


def _with_centroid_distance(labeled_shares: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute each university's distance to its cluster centroid without densifying the features.

    Categories that a university lacks contribute the remainder of the centroid's squared norm.
    """
    cluster_window = Window.partitionBy("cluster_no")
    centroids = (
        labeled_shares.groupBy("cluster_no", "sub_type")
        .agg(F.sum("share").alias("total"))
        .join(labels.groupBy("cluster_no").count(), "cluster_no")
        .select("cluster_no", "sub_type", (col("total") / col("count")).alias("mean"))
        .withColumn("squared_length", F.sum(F.pow("mean", 2)).over(cluster_window))
        .withColumn("categories", count("*").over(cluster_window))
    )
    present_sq_dist = F.sum(F.pow(col("share") - col("mean"), 2))
    missing_sq_dist = when(
        count("*") < F.max("categories"),
        F.max("squared_length") - F.sum(F.pow("mean", 2)),
    )
    return (
        lookup_join(labeled_shares, centroids, ["cluster_no", "sub_type"])
        .groupBy("uniname", "plan_sum", "cluster_no")
        .agg(
            sqrt(present_sq_dist + greatest(missing_sq_dist, lit(0.0))).alias(
                "distance"
            )
        )
    )
