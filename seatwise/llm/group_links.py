"""Connected components within groups under a pairwise predicate.

Pairs are never materialized, and no task receives an entire large group. Each task merges its members, skips pairs that
are already connected, and emits one link per member. A large group is split into partitions, with a few anchor members
replicated to all of them. The largest resulting component is the group's core and needs no further internal
comparisons, so a well-connected group of any size takes linear work. Only non-core members are then compared with all
others, in tiles of two partitions each. This is quadratic in the number of non-core members, so callers with a better
strategy for oversized groups (those with very many non-core members) can have them returned instead.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from seatwise.llm.batches import concat_ranges, find_run_starts
from seatwise.operators.joins import lookup_join
from seatwise.scratch import materialize, materialize_and_measure
from seatwise.session import get_shuffle_partitions

_ANCHORS = 8
_TILE_KEY_COLUMNS = ("group", "low", "high")

# Given a batch of members, returns a vectorized predicate that maps two arrays of row indices to a linked-pair mask.
PairPredicate = Callable[
    [pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]
]


class SpanningResult(NamedTuple):
    """`links` has columns (node, other). `crowd` lists each `node` in an oversized group, or is None if none exist."""

    links: DataFrame
    crowd: DataFrame | None


def find_spanning_links(
    members: DataFrame, predicate: PairPredicate, most_loose_parts: float = math.inf
) -> SpanningResult:
    """Return links that yield the same connected components as testing all pairs within each group.

    `members` has the integer columns `group` and `node`, the group's `size`, the number of partitions (`parts`) needed
    for each to fit in a task, and any columns `predicate` reads. It is scanned twice if a group has several partitions.

    A group is oversized if its non-core members fill more than `most_loose_parts` partitions. Only links within its
    partitions are returned; cross-partition links are left to the caller.
    """
    partition_id = _hash_partition_id("parts")
    is_anchor = (col("parts") > 1) & (
        pmod(xxhash64("node", "group"), "size") < _ANCHORS
    )
    target_partitions = when(is_anchor, sequence(lit(0), col("parts") - 1)).otherwise(
        array(partition_id)
    )
    partitioned_df = members.withColumn("part", explode(target_partitions)).withColumns(
        {
            "low": col("part"),
            "high": col("part"),
            "goes_first": is_anchor,
            "label": col("node"),
        }
    )
    is_split = col("parts") > 1
    labels, metrics = materialize_and_measure(
        _merge_tiles(partitioned_df, predicate).filter(
            is_split | (col("label") != col("merged"))
        ),
        cut=count_if(is_split),
    )
    links = labels.select("label", "merged")
    oversized_nodes = None
    if metrics["cut"]:
        is_oversized = col("loose_parts") > most_loose_parts
        # Materialize so that all tasks see the same labels and the planner knows this side of the join is small.
        unresolved_df, metrics = materialize_and_measure(
            _find_unresolved_groups(labels.filter(is_split)),
            crowded=count_if(is_oversized),
            tiled=count_if(~is_oversized),
        )
        if metrics["tiled"]:
            cross_links = _merge_tiles(
                _build_cross_partition_tiles(
                    members.filter(is_split), unresolved_df.filter(~is_oversized)
                ),
                predicate,
            )
            links = links.union(cross_links.select(links.columns))
        if metrics["crowded"]:
            oversized_nodes = unresolved_df.filter(is_oversized).select("node")
    return SpanningResult(
        links.filter(col("label") != col("merged")).toDF("node", "other"),
        oversized_nodes,
    )


def _hash_partition_id(num_partitions: Column | str) -> Column:
    return pmod(xxhash64("group", "node"), num_partitions)


def _find_unresolved_groups(labels: DataFrame) -> DataFrame:
    """Return (group, node, label, core, loose_parts, core_parts) for all members of groups with non-core members."""

    def required_partitions(member_count: Column) -> Column:
        return ceil(col("parts") * member_count / F.sum("count"))

    labels = labels.groupBy("group", "parts", col("label").alias("node")).agg(
        F.min("merged").alias("label")
    )
    cores = (
        labels.groupBy("group", "parts", "label")
        .count()
        .groupBy("group", "parts")
        .agg(
            F.max(struct("count", "label"))["label"].alias("core"),
            required_partitions(F.sum("count") - F.max("count")).alias("loose_parts"),
            required_partitions(F.max("count")).alias("core_parts"),
        )
        .filter(col("loose_parts") > 0)
    )
    return lookup_join(labels.drop("parts"), cores.drop("parts"), "group")


def _build_cross_partition_tiles(
    members: DataFrame, unresolved_df: DataFrame
) -> DataFrame:
    """Partition non-core and core members separately, pairing each non-core partition with itself and later ones."""
    non_core_parts = col("loose_parts")
    core_parts = col("core_parts")
    is_core = col("label") == col("core")
    partition_id = col("part")
    paired_partitions = sequence(
        lit(0), when(is_core, non_core_parts).otherwise(non_core_parts + core_parts) - 1
    )
    return (
        members.join(unresolved_df, ["group", "node"])
        .withColumn(
            "part",
            when(is_core, non_core_parts + _hash_partition_id(core_parts)).otherwise(
                _hash_partition_id(non_core_parts)
            ),
        )
        .withColumn("partner", explode(paired_partitions))
        .withColumns(
            {
                "low": least(partition_id, "partner"),
                "high": greatest(partition_id, "partner"),
            }
        )
        .withColumn("goes_first", partition_id == col("low"))
    )


def _merge_tiles(tiles: DataFrame, predicate: PairPredicate) -> DataFrame:
    """Return (group, parts, label, merged), where `merged` is the label of the member's component root in its tile."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            root_labels = batch["label"].take(
                _find_component_roots(batch, predicate(batch))
            )
            yield batch.select(["group", "parts", "label"]).append_column(
                "merged", root_labels
            )

    return (
        tiles.repartition(
            get_shuffle_partitions(tiles.sparkSession), *_TILE_KEY_COLUMNS
        )
        .sortWithinPartitions(*_TILE_KEY_COLUMNS, desc("goes_first"), "label")
        .mapInArrow(merge, "group long, parts long, label long, merged long")
    )


def _tile_keys(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [batch[name].to_numpy() for name in _TILE_KEY_COLUMNS]


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign batch boundaries so that no tile is split across batches."""
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        last_tile_start = find_run_starts(*_tile_keys(batch))[-1]
        remainder = batch[last_tile_start:]
        if last_tile_start:
            yield batch[:last_tile_start]
    if remainder is not None:
        yield remainder


def _find_component_roots(
    batch: pa.RecordBatch, is_linked: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return, for each row, the index of the first row of its connected component within the tile.

    In step k, the k-th member of every active tile is compared with the later members it is not yet connected to.
    """
    group, low, high = _tile_keys(batch)
    starts = find_run_starts(group, low, high)
    ends = np.append(starts[1:], len(batch))
    low_ends = starts + np.add.reduceat(
        batch["part"].to_numpy() == low, starts, dtype=np.int64
    )
    label_starts = find_run_starts(group, low, high, batch["label"].to_numpy())
    roots = np.repeat(label_starts, np.diff(label_starts, append=len(batch)))
    for step in itertools.count():
        is_active = (starts + step < low_ends) & (
            np.maximum.reduceat(roots, starts) > starts
        )
        if not is_active.any():
            return roots
        probes = starts[is_active] + step
        scan_starts = np.where(
            low[probes] == high[probes], probes + 1, low_ends[is_active]
        )
        left = np.repeat(probes, ends[is_active] - scan_starts)
        right = concat_ranges(scan_starts, ends[is_active] - scan_starts)
        is_disconnected = roots[left] != roots[right]
        left = left[is_disconnected]
        right = right[is_disconnected]
        if len(left) and (matches := is_linked(left, right)).any():
            left = roots[left[matches]]
            right = roots[right[matches]]
            root_mapping = np.arange(len(batch))
            np.minimum.at(root_mapping, left, right)
            root_mapping[right] = root_mapping[left]
            roots = root_mapping[roots]
