"""Roll up descendant totals in a hierarchy of any depth, allowing cycles and multiple parents.

Enumerating all ancestor-descendant pairs would be quadratic in the depth. Instead, single-parent links are
aggregated by pointer doubling, which keeps one row per node and takes about log2(depth) iterations. These links split
the graph into disjoint *trees*, each ending in a root or a cycle. A node with multiple parents, a *fork*, is the root
of its tree. Only forks are paired with their ancestors, with each fork representing its whole tree. The path length
covered between forks also doubles with each iteration.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    struct,
    when,
)

from seatwise.operators.joins import lookup_join
from seatwise.scratch import materialize, materialize_and_measure

_TOTALS = ("size", "total")


def descendant_totals(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add `size` (node count) and `total` (sum of amounts) over each node and its descendants, counting each once.

    `nodes` has one (node, amount) row per node. `links` is (node, parent), and both endpoints must be in `nodes`.
    """
    links = links.filter(col("node") != col("parent")).select("node", "parent")
    linked_nodes, fork_links = _get_linked_nodes(nodes, links)
    if fork_links is not None:
        linked_nodes, fork_links = _get_linked_nodes(
            nodes, _drop_transitive_links(links.distinct(), fork_links)
        )
    rollups, shortcuts = _sum_within_trees(linked_nodes)
    if fork_links is not None:
        rollups = _add_fork_totals(materialize(rollups), fork_links, shortcuts)
    return nodes.join(rollups.select("node", *_TOTALS), "node", "left").withColumns(
        {"size": coalesce("size", lit(1)), "total": coalesce("total", "amount")}
    )


def _get_linked_nodes(
    nodes: DataFrame, links: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Return the non-isolated nodes and the links from forks to their parents (None if there are no forks).

    For single-parent nodes, `jump` is set to the parent.
    """
    endpoints = links.unionByName(
        links.select(col("parent").alias("node")), allowMissingColumns=True
    )
    is_fork = coalesce(F.min("parent") != F.max("parent"), lit(False))
    linked_nodes, metrics = materialize_and_measure(
        endpoints.groupBy("node")
        .agg(is_fork.alias("is_fork"), when(~is_fork, F.min("parent")).alias("jump"))
        .join(
            nodes.selectExpr("node", "amount", "1L AS size", "amount AS total"), "node"
        ),
        forks=count_if("is_fork"),
    )
    if not metrics["forks"]:
        return linked_nodes, None
    forks = linked_nodes.filter("is_fork").select("node")
    return linked_nodes, materialize(
        lookup_join(links, forks, "node", "left_semi").distinct()
    )


def _drop_transitive_links(links: DataFrame, fork_links: DataFrame) -> DataFrame:
    """Drop fork links that are implied by a two-hop path through another parent.

    Both links of that path must be retained, otherwise a cycle could lose all of its links.
    """
    candidate_links = fork_links.join(
        _compose_links(fork_links, links), links.columns, "left_semi"
    )
    retained_links = materialize(
        links.join(candidate_links, links.columns, "left_anti")
    )
    implied_links = _compose_links(
        fork_links.join(retained_links, links.columns, "left_semi"), retained_links
    )
    return materialize(links.join(implied_links, links.columns, "left_anti"))


def _build_sum_exprs(prefix: str) -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in _TOTALS]


def _sum_within_trees(linked_nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Roll up totals over single-parent links.

    Returns (node, tree, size, total) and the (node, parent) shortcuts produced by pointer doubling.
    """
    # The root, if there is one, has the minimum `mark` on a path. The minimum mark identifies the tree.
    state = linked_nodes.withColumn(
        "mark", struct(col("jump").isNotNull().alias("has_parent"), "node")
    )
    shortcuts, prev_target_count = [], None
    while True:
        shortcuts.append(state.select("node", col("jump").alias("parent")).dropna())
        state, metrics = materialize_and_measure(
            _pointer_jump(state),
            targets=count_if("is_target"),
            unsettled=count_if(col("is_target") & ~col("met_mark_twice")),
        )
        # Once the number of jump targets stops decreasing, the remaining targets are the nodes on cycles.
        if metrics["targets"] in (0, prev_target_count) and not metrics["unsettled"]:
            break
        prev_target_count = metrics["targets"]
    # A node on a cycle has every node in its tree as a descendant.
    cycle_totals = (
        state.filter(col("jump").isNotNull())
        .groupBy("tree")
        .agg(count("*").alias("cycle_size"), F.sum("amount").alias("cycle_total"))
    )
    rollups = lookup_join(
        state.select("node", "tree", "is_target", *_TOTALS),
        cycle_totals,
        "tree",
        "left",
    ).select(
        "node",
        "tree",
        *(
            when(col("is_target"), col("cycle_" + name))
            .otherwise(col(name))
            .alias(name)
            for name in _TOTALS
        ),
    )
    return rollups, reduce(DataFrame.union, shortcuts)


def _pointer_jump(state: DataFrame) -> DataFrame:
    """Run one pointer-doubling step.

    At jump distance n, `jump` is the ancestor n hops up, `mark` is the minimum mark fewer than n hops up, and the
    totals cover the descendants fewer than n hops down.
    """
    descendant_sums = (
        state.filter(col("jump").isNotNull())
        .groupBy(col("jump").alias("node"))
        .agg(*_build_sum_exprs("below_"))
    )
    ancestors = state.select(
        col("node").alias("jump"),
        col("jump").alias("far_jump"),
        col("mark").alias("far_mark"),
    )
    return (
        lookup_join(state, ancestors, "jump", "left")
        .join(descendant_sums, "node", "left")
        .select(
            "node",
            "amount",
            col("far_jump").alias("jump"),
            least("mark", "far_mark").alias("mark"),
            coalesce("far_mark", "mark")["node"].alias("tree"),
            col("below_size").isNotNull().alias("is_target"),
            col("mark").eqNullSafe(col("far_mark")).alias("met_mark_twice"),
            *(
                (col(name) + coalesce("below_" + name, lit(0))).alias(name)
                for name in _TOTALS
            ),
        )
    )


def _add_fork_totals(
    rollups: DataFrame, fork_links: DataFrame, shortcuts: DataFrame
) -> DataFrame:
    """Add the totals of each fork's tree to every ancestor of that fork."""
    tree_totals = rollups.select(col("node").alias("fork"), *_TOTALS)
    ancestors = _find_fork_ancestors(fork_links, materialize(shortcuts))
    # An ancestor inside the fork's own tree gets the whole tree's totals, so drop its subtotal to avoid counting twice.
    own_totals = rollups.join(
        ancestors.withColumnRenamed("fork", "tree"), ["node", "tree"], "left_anti"
    )
    fork_totals = lookup_join(ancestors, tree_totals, "fork")
    return (
        own_totals.unionByName(fork_totals, allowMissingColumns=True)
        .groupBy("node")
        .agg(*_build_sum_exprs(""))
    )


def _find_fork_ancestors(fork_links: DataFrame, shortcuts: DataFrame) -> DataFrame:
    """Return (fork, node) for every node reachable from a fork in one or more hops."""
    reachable = frontier = fork_links.select("node", "parent")
    while (
        frontier := _find_new_pairs(_compose_links(frontier, shortcuts), reachable)
    ) is not None:
        reachable = reachable.union(frontier)
    forks = fork_links.select(col("node").alias("parent")).distinct()
    fork_closure = _compute_transitive_closure(
        materialize(
            lookup_join(reachable, forks, "parent", "left_semi").select(
                "node", "parent"
            )
        )
    )
    return materialize(
        reachable.union(_compose_links(fork_closure, reachable)).distinct()
    ).toDF("fork", "node")


def _compute_transitive_closure(links: DataFrame) -> DataFrame:
    """Return the transitive closure of `links` as (node, parent), in log2(diameter) iterations (Ioannidis, 1986).

    `closure` holds the pairs up to n hops apart and `frontier` those exactly n apart. Extending only the frontier
    derives each new pair from a single split point on its path instead of from every one.
    """
    closure = frontier = links
    while True:
        # Find all pairs fewer than 2n hops apart first, so that they can be excluded from the next frontier.
        shorter_paths = closure.union(
            _compose_links(
                frontier, closure.join(frontier, closure.columns, "left_anti")
            )
        )
        shorter_paths = materialize(shorter_paths.distinct())
        if (
            frontier := _find_new_pairs(
                _compose_links(frontier, frontier), shorter_paths
            )
        ) is None:
            return shorter_paths
        closure = shorter_paths.union(frontier)


def _compose_links(first: DataFrame, second: DataFrame) -> DataFrame:
    return lookup_join(
        first.toDF("node", "via"), second.toDF("via", "parent"), "via"
    ).select("node", "parent")


def _find_new_pairs(pairs: DataFrame, known: DataFrame) -> DataFrame | None:
    """Materialize and return the distinct pairs that are not in `known`, or None if there are none."""
    new_pairs, metrics = materialize_and_measure(
        pairs.distinct().join(known, known.columns, "left_anti"), rows=count("*")
    )
    return new_pairs if metrics["rows"] else None
