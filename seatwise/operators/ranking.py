"""Top-k and median operators. Nulls sort as the smallest values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    avg,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    when,
)

from seatwise.operators.joins import lookup_join
from seatwise.scratch import materialize


def largest_first(value: str, tie_break: str) -> list[Column]:
    """Return sort keys for `value` descending with nulls last, then `tie_break` ascending."""
    return [desc_nulls_last(value), asc(tie_break)]


def smallest_first(value: str, tie_break: str) -> list[Column]:
    """Return sort keys for `value` ascending with nulls first, then `tie_break` ascending."""
    return [asc_nulls_first(value), asc(tie_break)]


def first_k_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the first `k` rows per group, numbered in `place`. Each task applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def top_k_with_ties(df: DataFrame, group_col: str, value: str, k: int) -> DataFrame:
    """Return the top `k` rows per group, including ties, with their rank in `place`.

    `group_col` and `value` must not contain nulls. Ranks are computed on distinct values and joined back, so large
    ties do not cause skew.
    """
    df = materialize(df)
    value_counts = df.groupBy(group_col, value).agg(count("*").alias("_tied"))
    preceding = (
        Window.partitionBy(group_col)
        .orderBy(desc(value))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = (
        first_k_per_group(value_counts, group_col, [desc(value)], k)
        .withColumn("place", coalesce(F.sum("_tied").over(preceding), lit(0)) + 1)
        .filter(col("place") <= k)
        .select(group_col, value, col("place").cast("int"))
    )
    return lookup_join(df, ranks, [group_col, value])


def values_with_median(
    df: DataFrame, group_cols: Sequence[str], value: str
) -> DataFrame:
    """Return one row per group and distinct non-null value, with the group's `n_rows` and exact `median`.

    Rows are pre-aggregated by value before the shuffle, so a group's cost scales with its number of distinct values.
    """
    running_window = Window.partitionBy(*group_cols).orderBy(value)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    value_counts = (
        df.filter(col(value).isNotNull())
        .groupBy(*group_cols, value)
        .agg(count("*").alias("_equal"))
        .withColumns(
            {
                "_up_to": F.sum("_equal").over(running_window),
                "n_rows": F.sum("_equal").over(full_window),
            }
        )
    )
    is_middle_value = col("n_rows").between(
        2 * (col("_up_to") - col("_equal")), 2 * col("_up_to")
    )
    median = avg(when(is_middle_value, col(value))).over(full_window)
    return value_counts.select(*group_cols, value, "n_rows", median.alias("median"))
