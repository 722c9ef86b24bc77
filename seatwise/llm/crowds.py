"""Candidate generation for oversized buckets: many documents that share boilerplate but are not near-duplicates.

MinHash banding puts a fixed fraction of such documents into the same buckets, where all-pairs comparison is quadratic.
This module buckets sets by their rarest shingles instead (prefix and positional filtering; Xiao et al., 2008). Shared
boilerplate sorts last in that order, so it yields a candidate pair only if it alone could make them near-duplicates.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    posexplode,
    sort_array,
    struct,
)

from seatwise.operators.joins import lookup_join
from seatwise.operators.sieve import BloomFilter
from seatwise.scratch import materialize, release


def bucket_by_rare_shingles(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (node, group) such that any two sets with different labels and similarity >= `threshold` share a group.

    `shingle_sets` has columns (node, label, shingles). Sets with the same `label` are already connected, so a large
    cluster of near-duplicates creates no buckets on its own. Shingle counts are pre-aggregated map-side, and frequent
    shingles are salted.
    """
    shingle_sets = materialize(shingle_sets)
    set_cols = "node", "label", "n_shingles"
    postings = shingle_sets.withColumn("n_shingles", F.size("shingles").cast("long"))
    postings = postings.select(*set_cols, explode("shingles").alias("group"))
    shared_shingles = materialize(
        _find_cross_label_shingles(postings).select("group", "holders")
    )
    postings = lookup_join(
        BloomFilter(shared_shingles.select("group")).possible(postings, col("group")),
        shared_shingles,
        "group",
    )
    by_frequency_desc = sort_array(collect_list(struct("holders", "group")), asc=False)[
        "group"
    ].alias("shingles")
    ranked = (
        postings.groupBy(*set_cols)
        .agg(by_frequency_desc)
        .select(*set_cols, posexplode("shingles").alias("rank", "group"))
    )

    # Upper bound on the overlap of two sets whose rarest shared shingle is the current one.
    max_overlap = col("rank").cast("long") + 1
    size = col("n_shingles")
    numerator, denominator = threshold.as_integer_ratio()
    prefixes = materialize(ranked.filter(denominator * max_overlap >= numerator * size))
    release(shingle_sets, shared_shingles)
    candidates = lookup_join(
        prefixes,
        _find_cross_label_shingles(prefixes).select("group", "smallest"),
        "group",
    )
    return candidates.filter(
        denominator * max_overlap >= numerator * (size + col("smallest") - max_overlap)
    ).select("node", "group")


def _find_cross_label_shingles(postings: DataFrame) -> DataFrame:
    """Return shingles shared across labels, with their set count (`holders`) and minimum set size (`smallest`)."""
    is_shared = (F.min("label") != F.max("label")).alias("is_shared")
    aggregates = count("*").alias("holders"), F.min("n_shingles").alias("smallest")
    return postings.groupBy("group").agg(is_shared, *aggregates).filter("is_shared")
