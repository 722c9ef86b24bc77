"""Near-duplicate document clustering with MinHash LSH, odd sketches and exact Jaccard verification.

1. Sketch each document and collapse documents with identical shingle sets into one node.
2. Compare the odd sketches of nodes that share an LSH band. The resulting candidate links form candidate clusters.
3. Shuffle and re-shingle only the documents in candidate clusters, then verify their links on the full shingle sets.
4. For large, poorly connected buckets or candidate clusters (skewed groups, see `seatwise.llm.crowds`), repeat steps 2
   and 3, bucketing by the rarest shingles instead of by band. This fallback loses no links.

All comparisons go through `find_spanning_links`, so candidate pairs are never materialized and no bucket is capped.
"""

import itertools
import math
from collections.abc import Callable
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    monotonically_increasing_id,
    struct,
)

from seatwise.llm.batches import (
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)
from seatwise.llm.columns import (
    left_join_on_key,
    row_key,
    temp_column_name,
    text_or_empty,
    with_struct_fields,
)
from seatwise.llm.crowds import bucket_by_rare_shingles
from seatwise.llm.group_links import PairPredicate, find_spanning_links
from seatwise.llm.odd_sketches import (
    Filters,
    compute_band_keys,
    compute_minhash_samples,
    hamming_distance,
    build_odd_sketches,
    build_shingle_sets,
)
from seatwise.operators.components import connected_components
from seatwise.operators.joins import lookup_join
from seatwise.operators.sieve import BloomFilter
from seatwise.scratch import materialize, release

# Average size of one partition of a group, measured in sketches, or in full sets and their total shingles.
_PART_SKETCHES = 512
_PART_SETS, _PART_SHINGLES = 128, 1 << 20
# Replicating a member to more tiles than this costs more than counting its shingles. Affects performance only.
_MOST_LOOSE_PARTS = 32


def find_near_duplicates(
    docs: DataFrame,
    *,
    similarity: float = 0.8,
    shingle_words: int = 5,
    miss_probability: float = 1e-6,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the smallest id in the row's cluster) and `kept` (whether the row has that id).

    Documents are linked when the Jaccard similarity of their word shingle sets is greater than or equal to
    `similarity`. Shingles are compared by 64-bit hash after ASCII lowercasing. The band and sketch filters each miss a
    pair at the threshold with probability at most `miss_probability`, and more similar pairs far less often.

    A text shorter than `shingle_words` forms a single shingle, and long texts are never truncated. Null and empty texts
    match nothing. Matching is based on text, so sharing an id does not link documents, and duplicate rows get the same
    result. `component_id` is null only if every id in the cluster is null. Empty input produces empty output. Output
    columns overwrite input columns of the same name; all other columns are preserved.
    """
    clusters = _cluster_duplicates(
        docs, similarity, shingle_words, miss_probability, id_col, text_col
    )
    annotations = clusters.select(
        "key", "n_shingles", col("keeper")["id"].alias("component_id")
    )
    annotations = annotations.withColumn(
        "kept", col("key")["id"].eqNullSafe(col("component_id"))
    )
    return left_join_on_key(docs, row_key(id_col, text_col), annotations)


def drop_near_duplicates(
    docs: DataFrame,
    *,
    similarity: float = 0.8,
    shingle_words: int = 5,
    miss_probability: float = 1e-6,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row with the smallest id per `find_near_duplicates` cluster, even if rows are identical.

    Documents without duplicates pass through without a shuffle.
    """
    clusters = _cluster_duplicates(
        docs, similarity, shingle_words, miss_probability, id_col, text_col
    )
    is_duplicate = col("key") != col("keeper")
    key = row_key(id_col, text_col)
    key_col = temp_column_name("key")
    duplicate_filter = BloomFilter(
        clusters.filter(is_duplicate | (col("repeats") > 1)).select("key")
    )
    deduped = (
        duplicate_filter.possible(docs, key)
        .withColumn(key_col, key)
        .dropDuplicates([key_col])
    )
    deduped = deduped.join(
        clusters.filter(is_duplicate).select(col("key").alias(key_col)),
        key_col,
        "left_anti",
    )
    return duplicate_filter.impossible(docs, key).union(deduped.drop(key_col))


def _cluster_duplicates(
    docs: DataFrame,
    similarity: float,
    shingle_words: int,
    miss_probability: float,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return (key, n_shingles, keeper, repeats) per row key; `keeper` is the key of the cluster's canonical row."""
    if not 0 < similarity <= 1 or shingle_words < 1:
        raise ValueError(
            "similarity must be above 0 and at most 1, and a shingle needs a word"
        )
    filters = Filters.for_similarity(similarity, miss_probability)
    texts = docs.select(
        row_key(id_col, text_col).alias("key"), text_or_empty(text_col).alias("text")
    )
    sketches = with_struct_fields(
        texts, _compute_sketch(col("text"), shingle_words, filters)
    ).drop("text")
    sketches = materialize(sketches.withColumn("node", monotonically_increasing_id()))

    # Collapse rows with identical shingle sets into one node, represented by the smallest key (null ids last).
    sort_keys = col("key")["id"].isNull().alias("lacks_id"), "key"
    first = F.min(struct(*sort_keys, "node", "n_shingles", "bands", "sketch")).alias(
        "first"
    )
    nodes = materialize(
        sketches.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(first)
        .select("digest", "first.*")
    )

    components = _find_connected_components(
        nodes,
        texts,
        shingle_words,
        filters,
        Fraction(similarity).limit_denominator(1_000_000),
    )
    digest_roots = nodes.select("digest", "key", "node").join(
        components, "node", "left"
    )
    digest_roots = materialize(
        digest_roots.select("digest", "key", coalesce("root", "node").alias("root"))
    )
    canonical_keys = digest_roots.groupBy("root").agg(
        F.min(struct(*sort_keys))["key"].alias("keeper")
    )
    canonical_by_digest = lookup_join(
        digest_roots.drop("key"), canonical_keys, "root"
    ).drop("root")
    clusters = materialize(
        lookup_join(
            sketches.select("key", "digest", "n_shingles"),
            canonical_by_digest,
            "digest",
            "left",
        )
        .groupBy("key", "n_shingles", coalesce("keeper", "key").alias("keeper"))
        .agg(count("*").alias("repeats"))
    )
    release(sketches, nodes, digest_roots)
    return clusters


def _find_connected_components(
    nodes: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    filters: Filters,
    threshold: Fraction,
) -> DataFrame:
    """Return (node, root) for each node connected to a smaller node by verified links."""

    def verify_buckets(
        buckets: DataFrame, most_loose_parts: float
    ) -> tuple[DataFrame, list[DataFrame]]:
        candidate_clusters, skewed_bucket_nodes = _connect_within_groups(
            _bucket_members(buckets, nodes),
            _make_sketch_predicate(filters),
            most_loose_parts,
        )
        members = _neighbourhood_members(
            candidate_clusters, nodes, texts, shingle_words
        )
        components, skewed_cluster_nodes = _connect_within_groups(
            members, _make_jaccard_predicate(filters, threshold), most_loose_parts
        )
        return components, [
            df for df in (skewed_bucket_nodes, skewed_cluster_nodes) if df is not None
        ]

    components, skewed_dfs = verify_buckets(
        nodes.select("node", explode("bands").alias("group")), _MOST_LOOSE_PARTS
    )
    if not skewed_dfs:
        return components
    skewed_nodes = (
        reduce(DataFrame.union, skewed_dfs)
        .distinct()
        .join(nodes, "node")
        .join(components, "node", "left")
    )
    skewed_nodes = materialize(
        skewed_nodes.select("node", "key", coalesce("root", "node").alias("label"))
    )
    shingle_sets = _with_sets(
        skewed_nodes, skewed_nodes.select("key"), texts, shingle_words
    ).select("node", "label", "shingles")
    fallback_components, _ = verify_buckets(
        materialize(bucket_by_rare_shingles(shingle_sets, threshold)), math.inf
    )
    return connected_components(components.union(fallback_components), "node", "root")


def _connect_within_groups(
    members: DataFrame, predicate: PairPredicate, most_loose_parts: float
) -> tuple[DataFrame, DataFrame | None]:
    """Return (node, root) for members connected to a smaller node by in-group links, and any nodes in skewed groups."""
    members = materialize(members)
    links, skewed_nodes = find_spanning_links(members, predicate, most_loose_parts)
    components = connected_components(links, "node", "other")
    release(members)
    return components, skewed_nodes


def _compute_sketch(text: Column, shingle_words: int, filters: Filters) -> Column:
    def sketch_batch(texts: pa.Array) -> pa.StructArray:
        shingle_sets = build_shingle_sets(texts, shingle_words)
        samples = compute_minhash_samples(shingle_sets)
        fields = {
            "digest": pa.array(
                [
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in shingle_sets
                ]
            ),
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "bands": _to_list_array(list(compute_band_keys(samples, filters))),
            "sketch": _to_list_array(list(build_odd_sketches(samples))),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    return map_texts(
        sketch_batch,
        text,
        "struct<digest:binary,n_shingles:long,bands:array<long>,sketch:array<long>>",
    )


def _to_list_array(hashes: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(list(map(len, hashes))),
        np.concatenate(hashes).view(np.int64),
    )


def _bucket_members(buckets: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the nodes of each non-singleton bucket, with their sketches."""
    bucket_sizes = materialize(
        buckets.groupBy("group").agg(count("*").alias("size")).filter(col("size") > 1)
    )
    buckets = BloomFilter(bucket_sizes.select("group")).possible(buckets, col("group"))
    members = lookup_join(buckets, bucket_sizes, "group").join(
        nodes.select("node", "sketch"), "node"
    )
    return members.withColumn("parts", ceil(col("size") / _PART_SKETCHES))


def _neighbourhood_members(
    candidate_clusters: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    shingle_words: int,
) -> DataFrame:
    """Return the nodes of each candidate cluster, with their sketches and full shingle sets."""
    members = candidate_clusters.select(
        col("root").alias("group"), explode(array("node", "root")).alias("node")
    )
    members = materialize(
        members.distinct().join(
            nodes.select("node", "key", "n_shingles", "sketch"), "node"
        )
    )
    load = greatest(count("*") / _PART_SETS, F.sum("n_shingles") / _PART_SHINGLES)
    sizes = members.groupBy("group").agg(
        count("*").alias("size"), least(ceil(load), count("*")).alias("parts")
    )
    members = _with_sets(
        lookup_join(members, sizes, "group"),
        members.select("key"),
        texts,
        shingle_words,
    )
    return members.select("group", "node", "size", "parts", "sketch", "shingles")


def _with_sets(
    members: DataFrame, keys: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Add a `shingles` column. A Bloom filter on the materialized member `keys` avoids shuffling other texts."""

    def shingle_batch(texts: pa.Array) -> pa.ListArray:
        return _to_list_array(build_shingle_sets(texts, shingle_words))

    members = members.join(
        BloomFilter(keys).possible(texts, col("key")), "key"
    ).dropDuplicates(["key"])
    return members.withColumn(
        "shingles", map_texts(shingle_batch, col("text"), "array<long>")
    )


def _make_sketch_predicate(filters: Filters) -> PairPredicate:
    def prepare(
        members: pa.RecordBatch,
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        sketches = (
            members["sketch"]
            .flatten()
            .to_numpy()
            .view(np.uint64)
            .reshape(len(members), -1)
        )
        return (
            lambda left, right: hamming_distance(sketches[left], sketches[right])
            <= filters.most_odd_bits
        )

    return prepare


def _make_jaccard_predicate(filters: Filters, threshold: Fraction) -> PairPredicate:
    def prepare(
        members: pa.RecordBatch,
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        passes_sketch_filter = _make_sketch_predicate(filters)(members)
        shingles = members["shingles"].flatten().to_numpy().view(np.uint64)
        sizes = members["shingles"].value_lengths().to_numpy().astype(np.int64)
        offsets = lengths_to_offsets(sizes)

        def meets_threshold(left: int, right: np.ndarray) -> np.ndarray:
            left_shingles = shingles[offsets[left] : offsets[left + 1]]
            right_shingles = shingles[concat_ranges(offsets[right], sizes[right])]
            is_shared = (
                left_shingles.take(
                    np.searchsorted(left_shingles, right_shingles), mode="clip"
                )
                == right_shingles
            )
            n_shared = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[right])[:-1], dtype=np.int64
            )
            return threshold.denominator * n_shared >= threshold.numerator * (
                sizes[left] + sizes[right] - n_shared
            )

        def match_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_match = passes_sketch_filter(left, right)
            pairs = np.flatnonzero(is_match)
            for start, stop in itertools.pairwise(
                [*find_run_starts(left[pairs]), len(pairs)]
            ):
                is_match[pairs[start:stop]] = meets_threshold(
                    left[pairs[start]], right[pairs[start:stop]]
                )
            return is_match

        return match_pairs

    return prepare
