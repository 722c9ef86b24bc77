"""Window functions over a whole table or over very large groups.

A standard window sends each group to one task. These operators range-partition the rows into partitions of similar
size, evaluate the window within each one, and combine the results using a summary with about one row per partition.
"""

import math
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from seatwise.operators.joins import lookup_join
from seatwise.scratch import materialize
from seatwise.session import choose_num_partitions

_PARTITION_ID_COL = "_slice"

# Maximum length of a single generated array of row numbers.
_MAX_SEQUENCE_LENGTH = 4096


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition `df` and add a partition ID column.

    Range boundaries are sampled, so materialize the result before using it more than once.
    """
    return df.repartitionByRange(*order_by).withColumn(
        _PARTITION_ID_COL, spark_partition_id()
    )


def running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **amounts: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Add a global running total for each of the non-null `amounts` and return the result with the grand totals.

    `order_by` must uniquely identify each row. An amount of `lit(1)` gives the row number.
    """
    partitioned_df = materialize(_range_partition(df, order_by))
    sum_exprs = [F.sum(amount).alias(name) for name, amount in amounts.items()]
    # Safe to collect: there is at most one row per shuffle partition.
    subtotals = {
        row[_PARTITION_ID_COL]: row
        for row in partitioned_df.groupBy(_PARTITION_ID_COL).agg(*sum_exprs).collect()
    }
    running_window = (
        Window.partitionBy(_PARTITION_ID_COL)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    columns, totals = {}, {}
    for name, amount in amounts.items():
        offsets = [0]
        for partition_id in range(max(subtotals, default=0) + 1):
            offsets.append(
                offsets[-1]
                + (subtotals[partition_id][name] if partition_id in subtotals else 0)
            )
        columns[name] = lit(offsets)[col(_PARTITION_ID_COL)] + F.sum(amount).over(
            running_window
        )
        totals[name] = offsets[-1]
    return partitioned_df.withColumns(columns).drop(_PARTITION_ID_COL), totals


def number_rows(
    df: DataFrame, order_by: Sequence[str], name: str, restart_by: Sequence[str] = ()
) -> DataFrame:
    """Sort by `restart_by` and `order_by`, nulls first, and number the rows from 1 within each `restart_by` group.

    Returns only those columns and `name`. Duplicate rows are collapsed into counts before the sort, then expanded
    into equally sized partitions that follow the sort order.
    """
    columns = [*restart_by, *order_by]
    runs = df.groupBy(*columns).agg(count("*").alias("_copies"))
    runs, totals = running_totals(runs, columns, _last=col("_copies"))
    runs = runs.withColumn("_first", col("_last") - col("_copies") + 1)
    if restart_by:
        runs = runs.withColumn("_group", struct(*restart_by))
        runs = lookup_join(
            runs, runs.groupBy("_group").agg(F.min("_first").alias("_start")), "_group"
        )
    else:
        runs = runs.withColumn("_start", lit(1))
    numbered_df = _explode_runs(runs, totals["_last"])
    return numbered_df.select(
        *columns, (col("_position") - col("_start") + 1).alias(name)
    )


def _explode_runs(runs: DataFrame, total_rows: int) -> DataFrame:
    """Explode each run into one row per `_position` from `_first` to `_last`, splitting long runs across tasks."""
    num_blocks = choose_num_partitions(runs.sparkSession, total_rows)
    block_size = max(1, math.ceil(total_rows / num_blocks))
    block_id = col("_block")
    first_pos = greatest(col("_first"), block_id * block_size + 1)
    last_pos = least(col("_last"), (block_id + 1) * block_size)
    return (
        runs.withColumn(
            "_block",
            explode(
                expr(
                    f"sequence((_first - 1) div {block_size}, (_last - 1) div {block_size})"
                )
            ),
        )
        .repartitionById(num_blocks, block_id.cast("int"))
        .sortWithinPartitions("_first")
        .withColumn(
            "_from", explode(sequence(first_pos, last_pos, lit(_MAX_SEQUENCE_LENGTH)))
        )
        .withColumn(
            "_position",
            explode(
                sequence(
                    "_from", least(col("_from") + _MAX_SEQUENCE_LENGTH - 1, last_pos)
                )
            ),
        )
    )


def build_validity_periods(
    df: DataFrame, key: str, value: str, time: str, tie_break: str
) -> DataFrame:
    """Build an SCD Type 2 history with one row for each period in which a key's value was unchanged.

    `key` and `time` must not be null. Returns (key, version_no, value, valid_from, valid_to), where `valid_to` is
    null for the latest version of each key.
    """
    partitioned_df = _range_partition(
        df.select(key, value, time, tie_break), [key, time, tie_break]
    )
    window = Window.partitionBy(key, _PARTITION_ID_COL).orderBy(time, tie_break)
    is_start = (row_number().over(window) == 1) | ~col(value).eqNullSafe(
        lag(value).over(window)
    )
    period_starts = materialize(
        partitioned_df.withColumn("_is_start", is_start)
        .filter("_is_start")
        .withColumns(
            {"_number": row_number().over(window), "_next": lead(time).over(window)}
        )
        .drop("_is_start", tie_break)
    )
    return (
        # Safe to broadcast: only keys that span partitions have boundary rows, so there are at most two per partition.
        period_starts.join(
            broadcast(_get_partition_boundaries(period_starts, key, value, time)),
            [key, _PARTITION_ID_COL],
            "left",
        )
        .filter(col("_number") > coalesce("_false_starts", lit(0)))
        .select(
            key,
            (col("_number") + coalesce("_shift", lit(0)))
            .cast("int")
            .alias("version_no"),
            value,
            col(time).alias("valid_from"),
            coalesce("_next", "_next_in_later_slice").alias("valid_to"),
        )
    )


def _get_partition_boundaries(
    period_starts: DataFrame, key: str, value: str, time: str
) -> DataFrame:
    """Return per-partition corrections to version numbers and period boundaries for keys that span partitions.

    Only the first and last key of a partition can span a boundary. If the previous partition ended with the same
    value, the first row continues an existing period and is flagged in `_false_starts`.
    """
    boundary_keys = (
        period_starts.groupBy(_PARTITION_ID_COL)
        .agg(array(F.min(key), F.max(key)).alias(key))
        .select(explode(key).alias(key))
    )
    boundary_starts = period_starts.join(broadcast(boundary_keys), key, "left_semi")
    partition_stats = boundary_starts.groupBy(key, _PARTITION_ID_COL).agg(
        count("*").alias("_starts"),
        min_by(value, "_number").alias("_opening"),
        max_by(value, "_number").alias("_closing"),
        F.min(time).alias("_first_time"),
        F.min("_next").alias("_second_time"),
    )
    key_window = Window.partitionBy(key).orderBy(_PARTITION_ID_COL)
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = key_window.rowsBetween(1, Window.unboundedFollowing)
    has_prev_partition = lag(_PARTITION_ID_COL).over(key_window).isNotNull()
    is_continuation = has_prev_partition & col("_opening").eqNullSafe(
        lag("_closing").over(key_window)
    )
    continuation_count = col("_false_starts")
    prior_version_count = coalesce(
        F.sum(col("_starts") - continuation_count).over(preceding_window), lit(0)
    )
    first_change_time = when(continuation_count == 0, col("_first_time")).otherwise(
        col("_second_time")
    )
    return (
        partition_stats.withColumn("_false_starts", is_continuation.cast("int"))
        .withColumn(
            "_is_cut",
            has_prev_partition | lead(_PARTITION_ID_COL).over(key_window).isNotNull(),
        )
        .filter("_is_cut")
        .select(
            key,
            _PARTITION_ID_COL,
            continuation_count,
            (prior_version_count - continuation_count).alias("_shift"),
            F.min(first_change_time)
            .over(following_window)
            .alias("_next_in_later_slice"),
        )
    )
