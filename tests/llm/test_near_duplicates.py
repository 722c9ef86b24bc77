"""Tests for near-duplicate clustering, using a brute-force all-pairs reference."""

import itertools
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from seatwise.llm import near_duplicates
from seatwise.llm.crowds import bucket_by_rare_shingles
from seatwise.llm.group_links import find_spanning_links
from seatwise.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from seatwise.llm.odd_sketches import (
    Filters,
    compute_band_keys,
    estimate_similarity,
    compute_minhash_samples,
    hamming_distance,
    build_odd_sketches,
    build_shingle_sets,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    document,
    create_documents_df,
    ascii_lower,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_rows, create_df, collect_tuples


def shingles(text: str | None) -> set[tuple]:
    tokens = split_words(ascii_lower(text))
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def find_components(n_nodes: int, edges) -> list[frozenset[int]]:
    components = [frozenset([node]) for node in range(n_nodes)]
    for left, right in edges:
        if right not in components[left]:
            for node in (merged := components[left] | components[right]):
                components[node] = merged
    return components


def brute_force(rows: list[tuple], threshold_pct: int) -> list[tuple]:
    shingle_sets = [shingles(row[1]) for row in rows]
    pairs = itertools.combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and (100 + threshold_pct) * len(a & b) >= threshold_pct * (len(a) + len(b))
    ]
    member_ids = [
        [rows[n][0] for n in members if rows[n][0] is not None]
        for members in find_components(len(rows), edges)
    ]
    component_ids = [min(doc_ids, default=None) for doc_ids in member_ids]
    return [
        (row[0], len(shingle_set), component_id, row[0] == component_id)
        for row, shingle_set, component_id in zip(rows, shingle_sets, component_ids)
    ]


def make_numbered_text(start: int, n_shingles: int) -> str:
    return " ".join(f"w{i}" for i in range(start, start + n_shingles + 4))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    tokens, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(tokens)), n_edits):
        tokens[position] = f"edit{seed}"
    return " ".join(tokens)


@pytest.mark.parametrize("way", ["in_tiles", "as_crowds"])
def test_clusters_match_brute_force_when_groups_are_split(
    spark, monkeypatch, request, way
):
    if way == "in_tiles":
        request.getfixturevalue("as_if_large")
    else:
        monkeypatch.setattr(near_duplicates, "_MOST_LOOSE_PARTS", 0)
    monkeypatch.setattr(near_duplicates, "_PART_SKETCHES", 16)
    monkeypatch.setattr(near_duplicates, "_PART_SETS", 16)
    texts = [
        make_numbered_text(0, 100),
        make_numbered_text(0, 85),
        make_numbered_text(1000, 100),
        make_numbered_text(1000, 84),
    ]
    texts += [make_numbered_text(2000 + 6 * step, 100) for step in range(6)]
    texts += [
        apply_random_edits(generate_text(1, 250), seed, seed % 6) for seed in range(120)
    ]
    texts += ["One two", "one\tTWO\n", "one two three", "É", "é"] + [
        generate_text(seed, 60) for seed in range(10, 30)
    ]
    rows = [document(1000 - i, text) for i, text in enumerate(texts)] + EDGE_CASE_ROWS
    rows.append(document(2000, apply_random_edits(EDGE_CASE_ROWS[3][1], 0, 300)))

    actual = collect_and_check_passthrough(
        find_near_duplicates(
            with_clashing_columns(create_documents_df(spark, rows)), similarity=0.85
        )
    )
    expected = brute_force(rows, 85)
    assert_rows(
        [
            (row["doc_id"], row["n_shingles"], row["component_id"], row["kept"])
            for row in actual
        ],
        expected,
    )
    assert [row[2] for row in expected[:5]] == [999, 999, 998, 997, 991]


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = [
        document(1, make_numbered_text(0, 100)),
        document(2, make_numbered_text(0, 80)),
        document(None, make_numbered_text(0, 100)),
        *EDGE_CASE_ROWS,
    ]
    docs_df = with_clashing_columns(create_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(
        row["doc_id"] for row in collect_and_check_passthrough(deduplicated_df)
    ) == Counter([1, *range(-7, 0), None, None, -9, -11])


def test_spanning_links_preserve_connected_components_of_large_group(spark):
    values = random.Random(1).choices(range(900), k=300)
    schema = "group long, node long, size long, parts long, value long"
    members_df = create_df(
        spark, [(7, node, 300, 10, value) for node, value in enumerate(values)], schema
    )

    def build_matcher(batch):
        batch_values = batch["value"].to_numpy()
        return lambda left, right: abs(batch_values[left] - batch_values[right]) <= 4

    expected_edges = [
        (i, j)
        for (i, a), (j, b) in itertools.combinations(enumerate(values), 2)
        if abs(a - b) <= 4
    ]
    edges_df, deferred_nodes_df = find_spanning_links(members_df, build_matcher)
    assert (
        find_components(300, collect_tuples(edges_df))
        == find_components(300, expected_edges)
        and deferred_nodes_df is None
    )
    assert_rows(
        find_spanning_links(members_df, build_matcher, most_loose_parts=2).crowd,
        [(node,) for node in range(300)],
    )


def buckets_by_node(
    spark, shingle_sets: list[set[int]], labels: list[int]
) -> dict[int, set[int]]:
    rows = [
        (node, label, sorted(shingle_set))
        for node, (label, shingle_set) in enumerate(zip(labels, shingle_sets))
    ]
    bucketed_df = bucket_by_rare_shingles(
        create_df(spark, rows, "node long, label long, shingles array<long>"),
        Fraction(4, 5),
    )
    buckets = defaultdict(set)
    for node, bucket_id in collect_tuples(bucketed_df):
        buckets[node].add(bucket_id)
    return buckets


def test_similar_sets_in_different_clusters_share_a_rare_shingle_bucket(
    spark, as_if_large
):
    rng = random.Random(2)
    shingle_sets = [set(rng.sample(range(12), rng.randint(1, 12))) for _ in range(300)]
    labels = rng.choices(range(40), k=len(shingle_sets))
    buckets = buckets_by_node(spark, shingle_sets, labels)
    pairs = itertools.combinations(enumerate(shingle_sets), 2)
    margins = {
        (i, j): 5 * len(a & b) - 4 * len(a | b)
        for (i, a), (j, b) in pairs
        if labels[i] != labels[j]
    }
    assert 0 in margins.values()
    assert all(
        buckets[i] & buckets[j] for (i, j), margin in margins.items() if margin >= 0
    )


def test_shared_templates_and_known_clusters_produce_no_buckets(spark):
    # Any two templated sets have a Jaccard similarity of 100 / 126, just below the threshold.
    # The last input set duplicates the first.
    templated_sets = [
        {*range(100), *range(1000 * i, 1000 * i + 13)} for i in range(1, 101)
    ]
    known_cluster = [{*range(200, 300), -i} for i in range(1, 51)]
    buckets = buckets_by_node(
        spark,
        [*templated_sets, *known_cluster, templated_sets[0]],
        [*range(100), *[100] * 50, 150],
    )
    assert set(buckets) == {0, 150}


@pytest.mark.parametrize("shared", [850, 950, 990])
def test_high_similarity_pairs_are_estimated_accurately_and_pass_both_filters(shared):
    filters = Filters.for_similarity(0.85, 1e-6)
    full_minhashes, subset_minhashes = (
        compute_minhash_samples(
            build_shingle_sets(
                pa.array(
                    [make_numbered_text(2000 * pair, size) for pair in range(100)]
                ),
                5,
            )
        )
        for size in (1000, shared)
    )
    distances = hamming_distance(
        build_odd_sketches(full_minhashes), build_odd_sketches(subset_minhashes)
    )
    estimates = np.array(
        [estimate_similarity(distance) for distance in distances.tolist()]
    )
    assert estimates.mean() == pytest.approx(shared / 1000, abs=0.007)
    assert estimates.std() < 0.025
    assert (distances <= filters.most_odd_bits).all()
    assert (
        (
            compute_band_keys(full_minhashes, filters)
            == compute_band_keys(subset_minhashes, filters)
        )
        .any(axis=1)
        .all()
    )


def test_odd_sketch_filter_rejects_moderately_similar_candidates():
    full_sketch, half_sketch = build_odd_sketches(
        compute_minhash_samples(
            build_shingle_sets(
                pa.array([make_numbered_text(0, 1000), make_numbered_text(0, 500)]), 5
            )
        )
    )
    assert (
        hamming_distance(full_sketch, half_sketch)
        > Filters.for_similarity(0.85, 1e-6).most_odd_bits
    )
