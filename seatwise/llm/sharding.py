"""Partition documents into size-balanced shards, using k-d tree leaves to colocate documents with similar metadata.

The tree is built level by level on a narrow table of coordinates and sizes. Each node is split along its widest
dimension at the exact byte-weighted median, found with running totals over range partitions so that no node has to fit
in a single task. A hash of id and text breaks ties, so a skewed source or a large group of duplicate texts can still
be split. The texts themselves are shuffled once.
"""

import itertools
import math
import sys
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from seatwise.llm.columns import nested_literal, temp_column_name, text_or_empty
from seatwise.operators.ordering import running_totals
from seatwise.scratch import materialize_and_measure
from seatwise.session import get_shuffle_partitions

# Each shard is numbered in buckets (runs) that are hash-partitioned across tasks. Several per task reduce skew.
_RUNS_PER_TASK = 16


@dataclass
class _KDTreeNode:
    """A k-d tree node. Points at or above (`value`, `tie`) along `dimension` go to the child at `lower` + 1."""

    first_shard: int
    n_shards: int
    dimension: int = 0
    value: float | None = None
    tie: int | None = None
    lower: int | None = None


_TREE_TYPE = (
    "array<struct<first_shard:int,dimension:int,value:double,tie:long,lower:int>>"
)


def stored_size(text_col: str = "text") -> Column:
    """Return a document's stored size in bytes: its UTF-8 text plus a separator."""
    return octet_length(text_or_empty(text_col)).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    *,
    target_bytes: int | None = None,
    n_shards: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add a zero-based `shard` and `slot`, the document's contiguous zero-based index within the shard.

    Pass either `target_bytes` or `n_shards`, which sets the target to the total size divided by `n_shards`. A shard
    deviates from the mean size by less than the largest document, including its exact duplicates: rows with the same
    id, text and dimensions go to the same shard, each in its own slot.

    Numeric dimensions are ordered by value and all others by hash; null and non-finite numbers sort first. A null text
    has size 1, and a null id is treated like any other id. Texts are never split, so some shards may be empty if
    documents are few or very long. Empty input returns an empty result. Input columns named like an output column are
    overwritten, and all others pass through.
    """
    if (
        (target_bytes is None) == (n_shards is None)
        or (n_shards or target_bytes or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "Give at least one dimension and either a positive target_bytes or a positive n_shards"
        )
    point = _build_point(docs, dimensions, id_col, text_col)
    points_df = docs.groupBy(point.alias("point")).agg(
        F.sum(stored_size(text_col)).alias("size"), count("*").alias("rows")
    )
    points_df, totals = materialize_and_measure(points_df, size=F.sum("size"))
    n_shards = n_shards or max(1, math.ceil((totals["size"] or 0) / target_bytes))
    tree = _build_kd_tree(points_df, len(dimensions), n_shards)
    return _place(docs, point, points_df, tree)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` as Parquet, partitioned by shard with each file sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _build_point(
    docs: DataFrame, dimensions: Sequence[str], id_col: str, text_col: str
) -> Column:
    def to_coordinate(col_name: str) -> Column:
        if not isinstance(docs.schema[col_name].dataType, NumericType):
            return xxhash64(col(col_name).cast("string")).cast("double")
        value = col(col_name).cast("double")
        return when(F.abs(value) <= sys.float_info.max, value)

    return struct(
        array(*map(to_coordinate, dimensions)).alias("coordinates"),
        xxhash64(id_col, text_or_empty(text_col)).alias("tie"),
    )


def _dimension_sort_key(point: Column, dimension: Column) -> Column:
    """Return a point's sort key along one dimension."""
    value = coalesce(point["coordinates"][dimension], lit(-sys.float_info.max))
    return struct(value.alias("value"), point["tie"].alias("tie"))


def _tree_to_literal(tree: Sequence[_KDTreeNode]) -> Column:
    return nested_literal([asdict(node) for node in tree], _TREE_TYPE)


def _find_leaf(point: Column, tree: Sequence[_KDTreeNode]) -> Column:
    """Return the index of the leaf node that contains the point."""
    nodes = _tree_to_literal(tree)

    def descend(node_index: Column, _: Column) -> Column:
        node = nodes[node_index]
        is_upper = _dimension_sort_key(point, node["dimension"]) >= struct(
            node["value"].alias("value"), node["tie"].alias("tie")
        )
        return coalesce(node["lower"] + is_upper.cast("int"), node_index)

    return aggregate(
        sequence(lit(1), lit(tree[0].n_shards.bit_length())), lit(0), descend
    )


def _build_kd_tree(
    points_df: DataFrame, n_dimensions: int, n_shards: int
) -> list[_KDTreeNode]:
    """Build the tree, collecting only per-node aggregates. There are fewer than two nodes per shard."""
    tree = [_KDTreeNode(first_shard=0, n_shards=n_shards)]
    coordinates = [
        col("point")["coordinates"][dimension] for dimension in range(n_dimensions)
    ]
    widths = array(
        *(
            coalesce(F.max(value) / 2 - F.min(value) / 2, lit(0.0))
            for value in coordinates
        )
    )
    root_widths = None
    for _ in range((n_shards - 1).bit_length()):
        assigned_df = points_df.withColumn("box", _find_leaf(col("point"), tree))
        node_stats = sorted(
            assigned_df.groupBy("box")
            .agg(F.sum("size").alias("size"), widths.alias("widths"))
            .collect()
        )
        split_offsets, offset = [None] * len(tree), 0
        for node_index, size, node_widths in node_stats:
            node, root_widths = tree[node_index], root_widths or node_widths
            if node.n_shards > 1:
                relative_widths = [
                    width / root_width if root_width else 0.0
                    for width, root_width in zip(node_widths, root_widths)
                ]
                node.dimension = relative_widths.index(max(relative_widths))
                split_offsets[node_index] = (
                    offset + size * (node.n_shards // 2) / node.n_shards
                )
            offset += size
        for node_index, (value, tiebreaker) in _weighted_medians(
            assigned_df, tree, split_offsets
        ):
            node = tree[node_index]
            n_lower = tree[node_index].n_shards // 2
            node.value, node.tie, node.lower = value, tiebreaker, len(tree)
            tree += [
                _KDTreeNode(node.first_shard, n_lower),
                _KDTreeNode(node.first_shard + n_lower, node.n_shards - n_lower),
            ]
    return tree


def _weighted_medians(
    assigned_df: DataFrame,
    tree: Sequence[_KDTreeNode],
    split_offsets: Sequence[float | None],
) -> list[Row]:
    """For each node with a split offset, return the first point whose byte midpoint reaches that global offset."""
    sort_key = _dimension_sort_key(
        col("point"), _tree_to_literal(tree)[col("box")]["dimension"]
    )
    cumulative_df, _ = running_totals(
        assigned_df.select("box", sort_key.alias("place"), "size"),
        ["box", "place"],
        through=col("size"),
    )
    is_upper = (
        col("through") - col("size") / 2
        >= nested_literal(split_offsets, "array<double>")[col("box")]
    )
    return sorted(
        cumulative_df.filter(is_upper).groupBy("box").agg(F.min("place")).collect()
    )


def _place(
    docs: DataFrame, point: Column, points_df: DataFrame, tree: Sequence[_KDTreeNode]
) -> DataFrame:
    """Assign shards and slots by numbering rows in small buckets, offset by the rows in the shard's earlier buckets."""
    n_shards = tree[0].n_shards
    buckets_per_shard = math.ceil(
        _RUNS_PER_TASK * get_shuffle_partitions(docs.sparkSession) / n_shards
    )

    def get_bucket(point: Column) -> Column:
        return _tree_to_literal(tree)[_find_leaf(point, tree)][
            "first_shard"
        ] * buckets_per_shard + pmod(point["tie"], buckets_per_shard).cast("int")

    row_counts = dict(
        points_df.groupBy(get_bucket(col("point"))).agg(F.sum("rows")).collect()
    )
    slot_offsets = []
    for shard in range(n_shards):
        slot_offsets += itertools.accumulate(
            (
                row_counts.get(shard * buckets_per_shard + bucket, 0)
                for bucket in range(buckets_per_shard - 1)
            ),
            initial=0,
        )

    point_col = temp_column_name("point")
    bucket_col = temp_column_name("run")
    bucket = col(bucket_col)
    row_index = (
        row_number().over(Window.partitionBy(bucket).orderBy(col(point_col)["tie"])) - 1
    )
    return (
        docs.withColumn(point_col, point)
        .withColumn(bucket_col, get_bucket(col(point_col)))
        .withColumns(
            {
                "shard": (bucket / buckets_per_shard).cast("int"),
                "slot": nested_literal(slot_offsets, "array<long>")[bucket] + row_index,
            }
        )
        .drop(point_col, bucket_col)
    )
