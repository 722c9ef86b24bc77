"""Skew-aware joins between a large DataFrame and a lookup table with few rows per key."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from seatwise.operators.sieve import BloomFilter
from seatwise.operators.sketches import frequent_values
from seatwise.scratch import is_materialized, materialize
from seatwise.session import get_shuffle_partitions

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")

# Minimum fraction of rows for a key to count as hot. This bounds the number of hot keys.
_MIN_HOT_KEY_FRACTION = 0.001

# Salted keys are hash-partitioned, so use several buckets per task to even out collisions.
_SALT_BUCKETS_PER_TASK = 16

_Keys = tuple[str, ...]


def broadcast_limit(spark: SparkSession) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold`, in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of `rows` is within the session's broadcast threshold."""
    size_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return size_bytes <= broadcast_limit(rows.sparkSession)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform `rows.join(lookup, on, how)` without sending all rows of a hot key to one task.

    The lookup is broadcast if it is small enough. If its estimated size exceeds the threshold, it is materialized
    and checked again by file size. If it is still too large, a shuffle join is used with the hot keys of `rows` salted.
    """
    return lookup_joins(rows, [(lookup, on)], how)


def lookup_joins(
    rows: DataFrame,
    lookups: Iterable[tuple[DataFrame, str | Sequence[str]]],
    how: str = "inner",
) -> DataFrame:
    """Apply `lookup_join` for each (lookup, on) pair in order. All join keys must be columns of `rows`.

    Hot keys for all joins are detected in a single pass over `rows`, which avoids recomputing earlier joins.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"how must be one of {_JOIN_TYPES}, not {how!r}")
    join_specs = [
        (*_prepare_lookup(lookup), (on,) if isinstance(on, str) else tuple(on))
        for lookup, on in lookups
    ]
    salt_buckets = _compute_salt_buckets(
        rows,
        sorted({keys for _, can_broadcast, keys in join_specs if not can_broadcast}),
    )
    for lookup, can_broadcast, keys in join_specs:
        if can_broadcast:
            rows = rows.join(broadcast(lookup), list(keys), how)
        else:
            rows = _salted_join(rows, lookup, keys, how, salt_buckets[keys])
    return rows


def selective_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str,
    how: str = "inner",
    read_once: bool = False,
) -> DataFrame:
    """Perform an inner or semi `lookup_join` where few rows match, filtering out most others before any shuffle.

    The join key must have the same type on both sides. If the lookup is too large to broadcast, a Bloom filter is
    applied to `rows`, which is then scanned by both hot key detection and the join. With `read_once`, the filtered
    rows are materialized so that both steps read only those.
    """
    if how not in ("inner", "left_semi"):
        raise ValueError(f"how must be 'inner' or 'left_semi', not {how!r}")
    lookup, can_broadcast = _prepare_lookup(lookup)
    if not can_broadcast:
        filtered_df = BloomFilter(lookup.select(on)).possible(rows, col(on))
        rows = materialize(filtered_df) if read_once else filtered_df
    return lookup_join(rows, lookup, on, how)


def _prepare_lookup(lookup: DataFrame) -> tuple[DataFrame, bool]:
    """Return the lookup, materialized if needed to determine its size, and whether it can be broadcast."""
    if fits_broadcast(lookup):
        return lookup, True
    materialized_df = lookup if is_materialized(lookup) else materialize(lookup)
    return materialized_df, fits_broadcast(materialized_df)


def _salted_join(
    rows: DataFrame, lookup: DataFrame, keys: _Keys, how: str, num_buckets: Column
) -> DataFrame:
    """Join on salted keys, splitting each hot key into buckets and replicating its lookup rows for each bucket."""
    hashable_cols = [name for name, dtype in rows.dtypes if "map<" not in dtype]
    # The partition ID spreads duplicate rows across buckets. Unlike a random salt, it is stable across task retries.
    salted_df = rows.withColumn(
        "_salt", pmod(F.hash(spark_partition_id(), *hashable_cols), num_buckets)
    )
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def _compute_salt_buckets(
    rows: DataFrame, join_keys: Sequence[_Keys]
) -> dict[_Keys, Column]:
    """Return an expression for each join that gives the number of salt buckets per key.

    Hot keys, which have more rows than an average task, share a fixed number of buckets in proportion to their row
    counts. All other keys get one bucket.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    if rows.isStreaming or not join_keys:
        # Key frequencies in a stream are not known in advance, so treat every key as hot.
        return dict.fromkeys(join_keys, lit(num_partitions))
    key_hashes = [
        xxhash64(
            lit(index),
            *(col(name).try_cast(rows.schema[name].dataType) for name in keys),
        )
        for index, keys in enumerate(join_keys)
    ]
    min_fraction = max(1 / num_partitions, _MIN_HOT_KEY_FRACTION) / len(join_keys)
    hot_keys = dict(
        frequent_values(
            rows.select(explode(array(*key_hashes)).alias("key")), "key", min_fraction
        ).collect()
    )
    if not hot_keys:
        return dict.fromkeys(join_keys, lit(1))
    rows_per_bucket = sum(hot_keys.values()) / (
        _SALT_BUCKETS_PER_TASK * num_partitions * len(join_keys)
    )
    bucket_counts = map_from_arrays(
        lit(list(hot_keys)),
        lit([math.ceil(count / rows_per_bucket) for count in hot_keys.values()]),
    )
    return {
        keys: when(key.isin(list(hot_keys)), bucket_counts[key]).otherwise(1)
        for keys, key in zip(join_keys, key_hashes)
    }
