"""Count item co-occurrences in baskets using a sharded sparse matrix product.

For the basket-by-item matrix A, the counts are A^T A. Each shard of baskets is multiplied within one task, which
emits one partial count per item pair. Individual baskets are never exploded into one row per pair.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    desc,
    lit,
    pmod,
    when,
    xxhash64,
)

from seatwise.operators.joins import lookup_join
from seatwise.scratch import materialize, materialize_and_measure
from seatwise.session import get_shuffle_partitions

_ENTRIES_PER_SHARD = 2_000_000
_BITS_IN_MASK = 63


def count_cooccurrences(
    df: DataFrame, basket_col: str, item_col: str, at_least: int
) -> DataFrame:
    """Compute exact counts for pairs of string items that co-occur in `at_least` or more baskets.

    Neither column may contain nulls. Returns (item_a, item_b, n_both, n_a, n_b, n_baskets), with `item_a < item_b`.
    """
    if at_least < 1:
        raise ValueError("at_least must be positive")
    entries = df.select(
        col(basket_col).alias("basket"), col(item_col).alias("item")
    ).distinct()
    entries, metrics = materialize_and_measure(entries, entries=count("*"))
    basket_sizes = entries.groupBy("basket").count()

    # A frequent pair must also occur outside the `at_least - 1` largest baskets, so exclude those from the product.
    # Track membership in them with a per-item bitmask, then add the number of shared bits to each pair's count.
    largest_baskets = basket_sizes.orderBy(desc("count"), "basket").take(
        min(at_least - 1, _BITS_IN_MASK)
    )
    bit_exprs = [
        when(col("basket") == row.basket, 1 << index)
        for index, row in enumerate(largest_baskets)
    ]
    basket_bit = coalesce(*bit_exprs, lit(0)).cast("long")
    frequent_items = materialize(
        entries.groupBy("item")
        .agg(count("*").alias("n"), bit_or(basket_bit).alias("mask"))
        .filter(col("n") >= at_least)
    )

    num_shards = max(
        get_shuffle_partitions(df.sparkSession),
        math.ceil(metrics["entries"] / _ENTRIES_PER_SHARD),
    )
    pairs = materialize(
        lookup_join(
            entries.filter(basket_bit == 0),
            frequent_items.select("item"),
            "item",
            "left_semi",
        )
        .groupBy(pmod(xxhash64("basket"), num_shards))
        .applyInArrow(_count_shard_pairs, "item_a string, item_b string, n_both long")
        .groupBy("item_a", "item_b")
        .agg(F.sum("n_both").alias("n_both"))
    )
    for side in "ab":
        pairs = lookup_join(
            pairs,
            frequent_items.toDF(f"item_{side}", f"n_{side}", f"mask_{side}"),
            f"item_{side}",
        )
    return (
        pairs.withColumn(
            "n_both", col("n_both") + bit_count(col("mask_a").bitwiseAND(col("mask_b")))
        )
        .filter(col("n_both") >= at_least)
        .select(
            "item_a",
            "item_b",
            "n_both",
            "n_a",
            "n_b",
            basket_sizes.agg(count("*")).scalar().alias("n_baskets"),
        )
    )


def _count_shard_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the upper triangle of A^T A one matrix row at a time, using memory proportional to the shard size."""
    shard = pa.Table.from_batches(batches)
    names = pc.unique(shard["item"]).sort()
    item_ids = pc.index_in(shard["item"], names).to_numpy()
    basket_ids = pc.index_in(shard["basket"], pc.unique(shard["basket"])).to_numpy()
    order = np.lexsort((item_ids, basket_ids))
    item_ids = item_ids[order]
    basket_ids = basket_ids[order]
    remaining_in_basket = (
        np.searchsorted(basket_ids, basket_ids, side="right")
        - np.arange(len(basket_ids))
        - 1
    )
    indices_by_item = np.split(
        np.argsort(item_ids), np.cumsum(np.bincount(item_ids))[:-1]
    )
    for name, indices in zip(names, indices_by_item):
        lengths = remaining_in_basket[indices]
        paired_indices = np.repeat(
            indices + 1 + lengths - np.cumsum(lengths), lengths
        ) + np.arange(lengths.sum())
        paired_ids, counts = np.unique(item_ids[paired_indices], return_counts=True)
        if len(paired_ids):
            yield pa.record_batch(
                {
                    "item_a": pa.repeat(name, len(paired_ids)),
                    "item_b": names.take(paired_ids),
                    "n_both": counts,
                }
            )
