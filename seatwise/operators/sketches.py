"""Single-pass approximate aggregations with bounded memory."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    inline,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

# Task sketches are merged in this many groups first, so that no single task has to merge them all.
_MERGE_GROUPS = 256

# A frequent-items sketch that tracks m values has a count error below _SKETCH_ERROR * rows / m.
_SKETCH_ERROR = 3.5


def frequent_values(rows: DataFrame, column: str, share: float) -> DataFrame:
    """Return (column, n_rows) for the values that make up at least `share` of the non-null values in `column`.

    The count error is at most `share` / 5 times the row count, regardless of row order. There are no false negatives,
    and no value with a frequency below 0.6 times `share` is returned.
    """
    max_error = share / 5
    max_tracked = math.ceil(_SKETCH_ERROR / max_error)
    max_results = math.ceil(1 / (share - 2 * max_error))
    return (
        rows.filter(col(column).isNotNull())
        .select(
            col(column).alias("value"),
            (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(value, {max_tracked})").alias("sketch"),
            count("*").alias("total"),
        )
        # Group by a constant, because an ungrouped merge fails in any task that receives no sketches.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
            F.sum("total").alias("total"),
        )
        .select("total", inline(expr(f"approx_top_k_estimate(sketch, {max_results})")))
        .filter(col("count") >= (share - max_error) * col("total"))
        .select(col("item").alias(column), col("count").alias("n_rows"))
    )


def distinct_estimate(value: Column, precision: int = 14) -> Column:
    """Return a HyperLogLog aggregate that estimates the number of distinct non-null values.

    The relative standard error is 1.04 / sqrt(2 ** precision).
    """
    # Hash the values first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), precision)
    # After a union the estimate depends only on the registers, so row order and duplicates cannot affect it.
    return hll_sketch_estimate(hll_union(sketch, sketch))
