"""Tests that compare the generic operators with brute-force results on skewed, multi-partition inputs."""

import itertools
import random
import statistics
from collections import Counter, defaultdict
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import col

from seatwise.operators import hierarchy, joins
from seatwise.operators.components import connected_components
from seatwise.operators.cooccurrence import count_cooccurrences
from seatwise.operators.hierarchy import descendant_totals
from seatwise.operators.joins import lookup_join, lookup_joins
from seatwise.operators.ordering import (
    number_rows,
    running_totals,
    build_validity_periods,
)
from seatwise.operators.ranking import top_k_with_ties, values_with_median
from seatwise.operators.similarity import nearest_by_cosine
from seatwise.operators.sketches import frequent_values
from tests.support import (
    assert_rows,
    create_df,
    get_max_partition_fraction,
    get_physical_plan,
    collect_tuples,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


def find_reachable_nodes(start, adjacency: dict) -> set:
    visited, frontier = {start}, [start]
    while frontier:
        frontier = [
            node
            for current in frontier
            for node in adjacency[current]
            if node not in visited
        ]
        visited.update(frontier)
    return visited


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, how):
    rng = random.Random(1)
    keys = (
        [("hot", 1)] * 6
        + [(None, 1), ("hot", None)] * 3
        + [(f"k{n}", n % 2) for n in range(6)]
    )
    df = create_df(
        spark,
        [(*rng.choice(keys), n % 50) for n in range(400)],
        "a string, b int, n int",
    )
    lookup_df = create_df(
        spark,
        [(*key, index) for index, key in enumerate(keys[4:-2])],
        "a string, b long, place int",
    )
    assert_rows(
        lookup_join(df, lookup_df, ["a", "b"], how), df.join(lookup_df, ["a", "b"], how)
    )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_large_lookup_join_avoids_broadcast_and_partition_skew(spark, hot_key):
    df = spark.range(20_000).selectExpr("id", f"if(id % 5 > 0, {hot_key}, id) AS key")
    joined_df = lookup_join(
        df, spark.range(20_000).selectExpr("id AS key", "id AS value"), "key", "left"
    )
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert get_max_partition_fraction(joined_df) < 0.5


def test_chained_large_lookups_detect_hot_keys_in_single_pass_without_join(spark):
    df = spark.range(20_000).selectExpr(
        "id", "if(id % 3 > 0, 5, id) AS a", "if(id % 5 > 0, 7, id) AS b"
    )
    lookup_a_df, lookup_b_df = (
        spark.range(0, 20_000, 7).selectExpr(f"id AS {key}", f"-id AS of_{key}")
        for key in "ab"
    )
    with mock.patch.object(
        joins, "frequent_values", wraps=frequent_values
    ) as frequent_values_spy:
        joined_df = lookup_joins(df, [(lookup_a_df, "a"), (lookup_b_df, "b")], "left")
    assert frequent_values_spy.call_count == 1 and "Join" not in get_physical_plan(
        frequent_values_spy.call_args.args[0]
    )
    assert get_max_partition_fraction(joined_df) < 0.5
    assert_rows(
        joined_df, df.join(lookup_a_df, "a", "left").join(lookup_b_df, "b", "left")
    )


def test_lookup_is_broadcast_when_measured_size_is_within_threshold(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "100k")
    df = spark.range(1_000_000).selectExpr("id % 3 AS few", "xxhash64(id) AS many")
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(df, df.groupBy("few").count(), "few")
    )
    assert "Broadcast" not in get_physical_plan(
        lookup_join(df, df.groupBy("many").count(), "many")
    )


def test_running_totals_accumulate_across_partitions(spark):
    amounts = random.Random(2).choices(range(9), k=500)
    df = create_df(spark, enumerate(amounts), "n int, amount int").repartition(3)
    result_df, totals = running_totals(df, ["n"], so_far=col("amount"))
    assert_rows(
        result_df.select("n", "so_far"), enumerate(itertools.accumulate(amounts))
    )
    assert totals == {"so_far": sum(amounts)}


def test_number_rows_sorts_nulls_first_and_restarts_per_group(spark):
    rows = [("b", "x"), (None, "y"), ("b", None), ("b", "x"), (None, ""), ("a", "z")]
    assert collect_tuples(
        number_rows(create_df(spark, rows, "g string, v string"), ["v"], "n", ["g"])
    ) == [
        (None, "", 1),
        (None, "y", 2),
        ("a", "z", 1),
        ("b", None, 1),
        ("b", "x", 2),
        ("b", "x", 3),
    ]


def test_number_rows_distributes_skewed_sort_key_across_partitions(spark):
    numbered_df = number_rows(
        spark.range(240_001).selectExpr("if(id % 10 > 0, 5, id) AS v"), ["v"], "n"
    )
    values, row_numbers = zip(*collect_tuples(numbered_df))
    assert list(row_numbers) == list(range(1, 240_002))
    assert list(values) == sorted(5 if n % 10 else n for n in range(240_001))
    assert get_max_partition_fraction(numbered_df) < 0.3


@pytest.mark.parametrize("change_rate", [0, 0.004, 0.5])
def test_validity_periods_for_key_spanning_multiple_partitions(spark, change_rate):
    rng, rows, value = random.Random(3), [], None
    for seq in range(900):
        value = rng.choice(["1", "2", None]) if rng.random() < change_rate else value
        rows.append(
            ("hot" if rng.random() < 0.8 else rng.choice("abxyz"), value, seq // 3, seq)
        )
    expected = []
    for key in {row[0] for row in rows}:
        starts = [
            next(run)
            for _, run in itertools.groupby(
                (r for r in rows if r[0] == key), lambda r: r[1]
            )
        ]
        ends = [start[2] for start in starts[1:]] + [None]
        expected += [
            (key, n, start[1], start[2], end)
            for n, (start, end) in enumerate(zip(starts, ends), 1)
        ]
    rng.shuffle(rows)
    assert_rows(
        build_validity_periods(
            create_df(spark, rows, "k string, v string, t int, n int"),
            "k",
            "v",
            "t",
            "n",
        ),
        expected,
    )


def test_top_k_gives_ties_equal_rank_with_gaps(spark):
    df = create_df(
        spark,
        [("a", v) for v in (9, 7, 7, 5, 5, 5, 1)] + [("b", 1)] * 6,
        "g string, v int",
    )
    expected = [("a", 9, 1)] + [("a", 7, 2)] * 2 + [("a", 5, 4)] * 3 + [("b", 1, 1)] * 6
    assert_rows(top_k_with_ties(df, "g", "v", 4), expected)


def test_medians_are_exact(spark):
    rng = random.Random(4)
    groups = {
        g: [float(rng.randrange(6)) for _ in range(rng.randrange(1, 9))]
        for g in range(80)
    }
    df = create_df(
        spark,
        [(g, v) for g, values in groups.items() for v in [*values, None]],
        "g int, v double",
    )
    expected = [
        (g, v, len(values), statistics.median(values))
        for g, values in groups.items()
        for v in set(values)
    ]
    assert_rows(values_with_median(df, ["g"], "v"), expected)


def test_connected_components_on_chain_star_and_random_edges(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "10m")
    rng = random.Random(5)
    edges = list(itertools.pairwise(rng.sample(range(60), 60))) + [
        (150, n) for n in range(100, 200)
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)] + [
        (400, 400)
    ]
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    roots = {node: min(find_reachable_nodes(node, adjacency)) for node in adjacency}
    components_df = connected_components(
        create_df(spark, edges * 2, "a int, b int"), "a", "b"
    )
    assert_rows(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


def _generate_random_edges(seed: int, count: int) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    return [(rng.randrange(60), rng.randrange(60)) for _ in range(count)]


HIERARCHIES = {
    "a chain": [(n, n + 1) for n in range(40)],
    "cycles with tails": [(n, (n + 1) % 7) for n in range(7)]
    + [(10, 11), (11, 10), (12, 12), (20, 21), (21, 3)],
    "a diamond": [(0, 1), (0, 2), (1, 3), (2, 3), (4, 0), (4, 0)],
    "few random links": _generate_random_edges(6, 45),
    "many random links": _generate_random_edges(7, 90),
}


@pytest.mark.parametrize("links", HIERARCHIES.values(), ids=HIERARCHIES)
def test_descendant_totals_count_each_descendant_once(spark, setting, links):
    setting("spark.sql.autoBroadcastJoinThreshold", "10m")
    children = defaultdict(set)
    for child, parent in links:
        children[parent].add(child)
    reachable_by_node = {
        node: find_reachable_nodes(node, children) for node in range(60)
    }
    nodes_df = create_df(
        spark,
        [(node, node + 0.5) for node in reachable_by_node],
        "node int, amount double",
    )
    assert_rows(
        descendant_totals(
            nodes_df, create_df(spark, links, "node int, parent int")
        ).select("node", "size", "total"),
        [
            (node, len(reachable), sum(reachable) + len(reachable) / 2)
            for node, reachable in reachable_by_node.items()
        ],
    )


# Ladder graphs of 1,000 nodes, as functions giving a node's two parents and its descendant count (including itself).
LADDERS = {
    "parent and grandparent": (
        lambda node: (node + 1, node + 2),
        lambda node: node + 1,
    ),
    "two crossed rails": (
        lambda node: (node + 2, (node + 2) ^ 1),
        lambda node: node // 2 * 2 + 1,
    ),
}


@pytest.mark.parametrize(("parents", "family"), LADDERS.values(), ids=LADDERS)
def test_descendant_totals_converge_in_few_passes_on_ladder_graph(
    spark, setting, parents, family
):
    setting("spark.sql.autoBroadcastJoinThreshold", "10m")
    nodes_df = create_df(
        spark, [(node, 1.0) for node in range(1000)], "node int, amount double"
    )
    edges = [
        (node, parent)
        for node in range(1000)
        for parent in parents(node)
        if parent < 1000
    ]
    with mock.patch.object(
        hierarchy, "materialize_and_measure", wraps=hierarchy.materialize_and_measure
    ) as materialize_spy:
        sizes_df = descendant_totals(
            nodes_df, create_df(spark, edges, "node int, parent int")
        ).select("node", "size")
    assert_rows(sizes_df, [(node, family(node)) for node in range(1000)])
    assert materialize_spy.call_count <= 15


@pytest.mark.parametrize("at_least", [1, 3])
def test_cooccurrence_counts_with_basket_containing_all_items(spark, at_least):
    rng = random.Random(8)
    items = ["", "～", "\U00020000", *"abcdefghijkl"]
    baskets = {
        f"b{n}": set(rng.sample(items, rng.randrange(1, 6))) for n in range(40)
    } | {"all": set(items)}
    item_counts = Counter(item for basket in baskets.values() for item in basket)
    pair_counts = Counter(
        pair
        for basket in baskets.values()
        for pair in itertools.combinations(sorted(basket), 2)
    )
    df = create_df(
        spark,
        [(name, item) for name, basket in baskets.items() for item in basket] * 2,
        "b string, i string",
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b], len(baskets))
        for (a, b), n in pair_counts.items()
        if n >= at_least
    ]
    assert_rows(count_cooccurrences(df, "b", "i", at_least), expected)


@pytest.mark.parametrize(
    ("vectors", "quality"), [(1, 0.95), (4, 0.95), (400, 0.95), (150, 1.0)]
)
def test_nearest_neighbours_have_exact_similarities_and_meet_quality_target(
    spark, vectors, quality
):
    rng = np.random.default_rng(9)
    matrix = rng.random((vectors, 60)) * (rng.random((vectors, 60)) < 0.15)
    matrix[np.arange(vectors), rng.integers(60, size=vectors)] += 0.1
    entries = [
        (str(row), str(column), matrix[row, column])
        for row, column in zip(*matrix.nonzero())
    ]
    entries = create_df(spark, entries, "k string, f string, w double")
    neighbours = collect_tuples(
        nearest_by_cosine(entries, "k", "f", "w", 5, quality, block_size=32)
    )

    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T - 2 * np.eye(vectors)
    k = min(5, vectors - 1)
    assert (
        len({(key, neighbour) for key, neighbour, _, _ in neighbours})
        == len(neighbours)
        == vectors * k
    )
    assert all(
        similarity == pytest.approx(similarities[int(key), int(neighbour)])
        for key, neighbour, similarity, _ in neighbours
    )
    assert (
        sum(row[2] for row in neighbours)
        >= quality * -np.sort(-similarities)[:, :k].sum() - 1e-9
    )
    ranked_rows = sorted(neighbours, key=lambda row: (row[0], row[3]))
    assert [row[3] for row in ranked_rows] == list(range(1, k + 1)) * vectors
    assert ranked_rows == sorted(ranked_rows, key=lambda row: (row[0], -row[2]))


def test_frequent_values_finds_heavy_hitters_in_high_cardinality_column(spark):
    value_expr = "CASE WHEN id < 400 THEN 'early' WHEN id % 500 = 1 THEN '' WHEN id % 1100 = 2 THEN 'rare' ELSE id || '' END"
    df = (
        spark.range(199_000)
        .selectExpr(f"{value_expr} AS v")
        .union(create_df(spark, [(None,)] * 5000, "v string"))
    )
    counts = dict(collect_tuples(frequent_values(df, "v", 0.002)))
    assert counts["early"] == pytest.approx(400, abs=80)
    assert counts.keys() <= {"early", ""}
    assert frequent_values(df.filter("v IS NULL"), "v", 0.002).count() == 0
