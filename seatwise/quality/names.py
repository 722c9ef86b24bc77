"""Referential integrity checks, fuzzy matching and entity resolution for names."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    overlay,
    sequence,
    struct,
    substring,
    when,
)

from seatwise.functions.text import cleaned, is_known
from seatwise.operators.components import connected_components
from seatwise.operators.joins import lookup_join
from seatwise.scratch import materialize, materialize_and_measure
from seatwise.session import get_shuffle_partitions

# Maps each finding to (source that contains the name, source that lacks it).
_FINDINGS = {
    "origin_not_listed": ("origins", "provinces"),
    "province_without_plans": ("provinces", "origins"),
    "university_not_registered": ("planners", "register"),
    "985_without_plans": ("list_985", "planners"),
    "211_without_plans": ("list_211", "planners"),
}


def find_unmatched_names(
    facts: DataFrame,
    provinces: DataFrame,
    universities: DataFrame,
    name_985: DataFrame,
    name_211: DataFrame,
) -> DataFrame:
    """Return (finding, name, n_rows) for names a report would drop or leave empty. Uses one aggregation, no joins."""
    sources = {
        "origins": facts.select("city"),
        "planners": facts.select("uniname"),
        "provinces": provinces.select("p_name"),
        "register": universities.select("uni_name"),
        "list_985": name_985.select("uni_name"),
        "list_211": name_211.select("uni_name"),
    }
    tagged_dfs = (
        df.toDF("name").withColumn("source", lit(source))
        for source, df in sources.items()
    )
    findings = (
        struct(
            lit(finding).alias("finding"),
            col(present).alias("n_rows"),
            col(missing).alias("matches"),
        )
        for finding, (present, missing) in _FINDINGS.items()
    )
    return (
        reduce(DataFrame.union, tagged_dfs)
        .filter(col("name").isNotNull())
        .groupBy("name")
        .agg(*(count_if(col("source") == source).alias(source) for source in sources))
        .select("name", inline(array(*findings)))
        .filter((col("n_rows") > 0) & (col("matches") == 0))
        .select("finding", "name", "n_rows")
    )


def match_misspelt(
    facts: DataFrame, universities: DataFrame, keys_per_task: int = 250_000
) -> DataFrame:
    """Match unregistered names to registered ones at edit distance 1, as (uniname, n_rows, n_candidates, matched_name).

    Two distinct names are one edit apart if and only if they share a join key from `_with_edit_keys`, and they never
    share more than one. Registered names can therefore be counted per key without generating name pairs.
    `keys_per_task` does not affect the result.
    """
    registered, registered_stats = materialize_and_measure(
        universities.select(col("uni_name").alias("uniname")).dropna().distinct(),
        longest=F.max(F.length("uniname")),
        keys=_max_edit_keys(F.length("uniname")),
    )
    counts = (
        facts.filter(is_known(col("uniname")))
        .groupBy("uniname")
        .agg(count("*").alias("n_rows"))
    )
    # Use a left join, because an anti join would be pushed below the aggregation, onto the skewed facts.
    unmatched = counts.join(
        registered.withColumn("known", lit(True)), "uniname", "left"
    ).filter(isnull("known"))
    # Skip deletion keys for names at least two characters longer than every registered name, as they cannot match.
    length = when(
        F.length("uniname") <= (registered_stats["longest"] or 0) + 1,
        F.length("uniname"),
    ).otherwise(0)
    unmatched, unmatched_stats = materialize_and_measure(
        unmatched, keys=_max_edit_keys(length)
    )
    n_partitions = max(
        get_shuffle_partitions(facts.sparkSession),
        math.ceil((registered_stats["keys"] + unmatched_stats["keys"]) / keys_per_task),
    )

    candidates = (
        _with_edit_keys(
            registered, F.length("uniname"), n_partitions, shortened=-1, whole=-2
        )
        .groupBy("edit", "rest")
        .agg(count("*").alias("n"), F.min("uniname").alias("candidate"))
    )
    n_candidates = coalesce(F.sum("n"), lit(0))
    return (
        _with_edit_keys(unmatched, length, n_partitions, shortened=-2, whole=-1)
        # Force a sort-merge join: Spark estimates the exploded keys to be as small as the names and would broadcast.
        .join(candidates.hint("merge"), ["edit", "rest"], "left")
        .groupBy("uniname", "n_rows")
        .agg(
            n_candidates.alias("n_candidates"),
            when(n_candidates == 1, F.min("candidate")).alias("matched_name"),
        )
    )


def _max_edit_keys(length: Column) -> Column:
    return coalesce(F.sum(2 * length + 1), lit(0))


def _with_edit_keys(
    names: DataFrame, length: Column, n_partitions: int, shortened: int, whole: int
) -> DataFrame:
    """Explode each `uniname` into the distinct (edit, rest) join keys that match names at edit distance 1.

    For a substitution, `edit` is the character's position and `rest` is the name without it. For an insertion or
    deletion, the full name on one side joins to a shortened name on the other, so the two sides must swap the negative
    sentinels passed as `shortened` and `whole`.
    """
    name = col("uniname")
    position = col("position")
    # Deleting any character in a run of identical characters yields the same `rest`.
    repeats_previous = (position > 1) & (
        substring(name, position, 1) == substring(name, position - 1, 1)
    )
    edits = (
        when(position == 0, array(lit(whole)))
        .when(repeats_previous, array(position))
        .otherwise(array(position, lit(shortened)))
    )
    return (
        # Each name explodes into many rows, so repartition first even if the input is small.
        names.repartition(n_partitions, name)
        .withColumn("position", explode(sequence(lit(0), length)))
        .withColumn(
            "rest",
            when(position == 0, name).otherwise(overlay(name, lit(""), position, 1)),
        )
        .withColumn("edit", explode(edits))
        .repartition(n_partitions, "edit", "rest")
    )


def find_identity_groups(facts: DataFrame) -> DataFrame:
    """Group names transitively linked by shared university codes, as (uniname, group_name, n_names)."""
    name_codes = facts.select(
        cleaned(col("uniname")).alias("uniname"), cleaned(col("unicode")).alias("code")
    )
    name_codes = materialize(name_codes.filter(col("uniname").isNotNull()).distinct())
    with_code = name_codes.filter(col("code").isNotNull())
    # Linking each name to the smallest name for its code connects them all with one edge per name.
    edges = lookup_join(
        with_code,
        with_code.groupBy("code").agg(F.min("uniname").alias("first_name")),
        "code",
    )
    components = connected_components(edges, "uniname", "first_name")
    group_sizes = components.groupBy(col("root").alias("group_name")).agg(
        (count("*") + 1).alias("n_names")
    )
    name_groups = (
        name_codes.select("uniname")
        .distinct()
        .join(components.withColumnRenamed("node", "uniname"), "uniname", "left")
        .select("uniname", coalesce("root", "uniname").alias("group_name"))
    )
    return lookup_join(name_groups, group_sizes, "group_name", "left").select(
        "uniname", "group_name", coalesce("n_names", lit(1)).alias("n_names")
    )
