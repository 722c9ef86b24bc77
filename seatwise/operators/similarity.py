"""Approximate nearest neighbours of sparse vectors by cosine similarity, using sorted-neighbourhood blocking.

Each vector gets one blocking key per top-weighted feature, which sorts it next to vectors with the same top features.
The sorted rows are split into equal-sized blocks, regardless of feature skew, and adjacent blocks are compared. The
result is then audited against an exact search on a sample of the vectors. While it misses the quality target, the
number of blocking keys per vector is doubled. More distant blocks are compared only once all features are in use.
"""

import math
import statistics
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    array_remove,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from seatwise.operators.ordering import running_totals
from seatwise.operators.ranking import first_k_per_group, largest_first
from seatwise.scratch import materialize, materialize_and_measure, release

_MATCH_SCHEMA = "id string, peer string, similarity double"

# The audit sample is shipped in the task closure, in batches of about this many entries. Each batch takes one scan.
_AUDIT_BATCH_SIZE = 5_000_000

# Maximum number of features (and, in the audit, scanned vectors) per dense matrix.
_TILE_SIZE = 2048


def nearest_by_cosine(
    entries: DataFrame,
    id_col: str,
    feature_col: str,
    weight_col: str,
    k: int,
    quality: float = 0.95,
    block_size: int = 512,
    initial_keys: int = 4,
    audit_sample_size: int = 500,
) -> DataFrame:
    """Return `k` neighbours per string id as (id, peer, similarity, place), with exact cosine similarities.

    `entries` has one row per id and feature, with a positive weight. The search starts with `initial_keys` blocking
    keys per vector. It stops when, on a sample of `audit_sample_size` vectors, the summed similarities exceed
    `quality` times those of the true nearest neighbours by four standard errors, or when the search is exhaustive.
    """
    vectors = _build_unit_vectors(entries, id_col, feature_col, weight_col)
    vectors, metrics = materialize_and_measure(
        vectors, longest=F.max(F.size("features"))
    )
    exact_sums = _sample_exact_top_k_sums(vectors, k, audit_sample_size)
    searches = _iter_expanding_searches(
        vectors, k, block_size, initial_keys, metrics["longest"] or 0
    )
    top_k = materialize(_keep_top_k(next(searches), k))
    while (
        not _passes_audit(top_k, exact_sums, quality)
        and (matches := next(searches, None)) is not None
    ):
        previous = top_k
        top_k = materialize(_keep_top_k(top_k.drop("place").union(matches), k))
        release(previous)
    return top_k


def _iter_expanding_searches(
    vectors: DataFrame, k: int, block_size: int, n_keys: int, max_keys: int
) -> Iterator[DataFrame]:
    while True:
        # Size blocks to hold more than `k` distinct vectors, even though each vector appears once per blocking key.
        block_size = max(block_size, n_keys * (k + 1))
        blocks, totals = running_totals(
            _explode_blocking_keys(vectors, n_keys), ["shelf", "id"], position=lit(1)
        )
        blocks = blocks.select(
            *vectors.columns, expr(f"(position - 1) div {block_size}").alias("block")
        )
        n_blocks = math.ceil(totals["position"] / block_size)
        yield _compare_blocks(blocks, n_blocks, 1, 1, k)
        if n_keys >= max_keys:
            break
        n_keys *= 2
    offset = 1
    while offset < n_blocks - 1:
        yield _compare_blocks(blocks, n_blocks, offset + 1, 2 * offset, k)
        offset *= 2


def _build_unit_vectors(
    entries: DataFrame, id_col: str, feature_col: str, weight_col: str
) -> DataFrame:
    """Build L2-normalized vectors as (id, features, weights), with entries sorted by descending weight.

    A vector has one entry per distinct feature, not per input record.
    """
    entry = struct(
        col(weight_col).alias("weight"), xxhash64(feature_col).alias("feature")
    )
    return (
        entries.groupBy(col(id_col).alias("id"))
        .agg(
            sort_array(collect_list(entry), asc=False).alias("entry"),
            sqrt(F.sum(F.pow(weight_col, 2))).alias("norm"),
        )
        .select(
            "id",
            col("entry.feature").alias("features"),
            transform("entry.weight", lambda weight: weight / col("norm")).alias(
                "weights"
            ),
        )
    )


def _explode_blocking_keys(vectors: DataFrame, n_keys: int) -> DataFrame:
    """Emit one row per vector and top feature. The blocking key `shelf` is that feature, then the other top ones."""
    top_features = F.slice("features", 1, n_keys)
    keys = transform(
        top_features,
        lambda feature: array_prepend(array_remove(top_features, feature), feature),
    )
    return vectors.withColumn("shelf", explode(keys))


def _compare_blocks(
    blocks: DataFrame, n_blocks: int, min_offset: int, max_offset: int, k: int
) -> DataFrame:
    """Find each vector's top `k` matches within every pair of blocks `min_offset` to `max_offset` apart."""
    offsets = concat(
        sequence(lit(-max_offset), lit(-min_offset)),
        sequence(lit(min_offset), lit(max_offset)),
    )
    other_block = col("block") + col("step")

    def search_block_pair(table: pa.Table) -> pa.Table:
        deduplicated = table.take(
            pc.index_in(pc.unique(table["id"]), table["id"].combine_chunks())
        )
        return _find_top_k_matches(deduplicated, deduplicated, k)

    return (
        blocks.withColumn("step", explode(offsets))
        .filter(other_block.between(0, max(n_blocks - 1, 1)))
        .groupBy(least("block", other_block), greatest("block", other_block))
        .applyInArrow(search_block_pair, _MATCH_SCHEMA)
    )


def _keep_top_k(matches: DataFrame, k: int) -> DataFrame:
    deduplicated = (
        matches.repartition("id")
        .groupBy("id", "peer")
        .agg(F.max("similarity").alias("similarity"))
    )
    return first_k_per_group(deduplicated, "id", largest_first("similarity", "peer"), k)


def _sample_exact_top_k_sums(
    vectors: DataFrame, k: int, sample_size: int
) -> dict[str, float]:
    """Sample vectors regardless of their length and return the exact sum of each one's top `k` similarities."""
    id_batches, n_entries = defaultdict(list), 0
    for vector_id, size in (
        vectors.select("id", F.size("features"))
        .orderBy(xxhash64("id"))
        .limit(sample_size)
        .collect()
    ):
        id_batches[n_entries // _AUDIT_BATCH_SIZE].append(vector_id)
        n_entries += size
    sums = {}
    for ids in id_batches.values():
        sample = vectors.filter(col("id").isin(ids)).toArrow()
        matches = vectors.mapInArrow(
            partial(_scan_for_matches, sample, k), _MATCH_SCHEMA
        )
        sums |= _sum_similarity_by_id(
            first_k_per_group(matches, "id", [desc("similarity")], k)
        )
    return sums


def _passes_audit(
    top_k: DataFrame, exact_sums: dict[str, float], quality: float
) -> bool:
    if quality >= 1 or len(exact_sums) < 2:
        return False
    approx_sums = _sum_similarity_by_id(top_k.filter(col("id").isin(list(exact_sums))))
    margins = [
        approx_sums[vector_id] - quality * exact_sum
        for vector_id, exact_sum in exact_sums.items()
    ]
    return statistics.fmean(margins) >= 4 * statistics.stdev(margins) / math.sqrt(
        len(margins)
    )


def _sum_similarity_by_id(matches: DataFrame) -> dict[str, float]:
    return dict(matches.groupBy("id").sum("similarity").collect())


def _scan_for_matches(
    sample: pa.Table, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _TILE_SIZE):
            yield from _find_top_k_matches(
                sample, pa.table(batch.slice(start, _TILE_SIZE)), k
            ).to_batches()


def _find_top_k_matches(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the `k` most similar candidates for each query vector, excluding self-matches."""
    cosines = _compute_cosine_similarities(queries, candidates)
    self_idx = (
        pc.index_in(queries["id"], candidates["id"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    cosines[np.flatnonzero(self_idx >= 0), self_idx[self_idx >= 0]] = -1
    k = min(k, len(candidates))
    query_idx = np.repeat(np.arange(len(queries)), k)
    peer_idx = np.argpartition(-cosines, k - 1, axis=1)[:, :k].ravel()
    similarity = np.minimum(cosines[query_idx, peer_idx], 1.0)
    matches = pa.table(
        {
            "id": queries["id"].take(query_idx),
            "peer": candidates["id"].take(peer_idx),
            "similarity": similarity,
        }
    )
    return matches.filter(similarity >= 0)


def _compute_cosine_similarities(left: pa.Table, right: pa.Table) -> np.ndarray:
    shared_features = np.intersect1d(
        pc.list_flatten(left["features"]), pc.list_flatten(right["features"])
    )
    cosines = np.zeros((len(left), len(right)))
    for start in range(0, len(shared_features), _TILE_SIZE):
        features = pa.array(shared_features[start : start + _TILE_SIZE])
        matrix = _to_dense_matrix(left, features)
        cosines += (
            matrix @ (matrix if right is left else _to_dense_matrix(right, features)).T
        )
    return cosines


def _to_dense_matrix(vectors: pa.Table, features: pa.Array) -> np.ndarray:
    row_idx = pc.list_parent_indices(vectors["features"]).to_numpy()
    col_idx = (
        pc.index_in(pc.list_flatten(vectors["features"]), features)
        .fill_null(-1)
        .to_numpy()
    )
    mask = col_idx >= 0
    matrix = np.zeros((len(vectors), len(features)))
    matrix[row_idx[mask], col_idx[mask]] = pc.list_flatten(
        vectors["weights"]
    ).to_numpy()[mask]
    return matrix
