"""Tests for k-d tree sharding: shard sizes, slot assignment and data locality."""

import random
from collections import Counter, defaultdict

import pytest

from seatwise.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    document,
    create_documents_df,
    with_clashing_columns,
)
from tests.support import assert_rows, create_df, collect_tuples

DIMENSIONS = ["lang", "source", "n_chars"]


def size_of(row: dict) -> int:
    return len((row["text"] or "").encode()) + 1


def validate_and_get_shard_sizes(rows: list[dict]) -> Counter:
    """Assert that each shard's slots are contiguous from zero and return the shard sizes in bytes."""
    sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        sizes[row["shard"]] += size_of(row)
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def test_shards_meet_target_size_despite_text_and_source_skew(spark, as_if_large):
    rng = random.Random(1)
    rows = [
        document(n, "é" * rng.randrange(150), rng.choice("ab"), rng.choice("hhhxyz"))
        for n in range(2000)
    ]
    rows += [document(n, "copy " * 30, "a", "h") for n in range(2000, 3000)]
    sharded_rows = collect_and_check_passthrough(
        assign_shards(
            with_clashing_columns(create_documents_df(spark, rows)),
            DIMENSIONS,
            target_bytes=70_000,
        )
    )
    sizes = validate_and_get_shard_sizes(sharded_rows)
    assert sorted(row["doc_id"] for row in sharded_rows) == list(range(3000))
    assert sorted(sizes) == list(range(7))
    assert all(
        abs(size - sizes.total() / 7) < max(map(size_of, sharded_rows))
        for size in sizes.values()
    )


def test_splits_at_weighted_median_of_widest_dimension(spark, tmp_path):
    # Rows with x = 0 hold as many bytes as those with the other three x values combined.
    rows = [
        (4 * x + y, "a" * (29 if x == 0 else 9), x, y)
        for x in range(4)
        for y in range(4)
    ]
    sharded_df = assign_shards(
        create_df(spark, rows, "doc_id long, text string, x int, y int"),
        ["x", "y"],
        n_shards=4,
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows(
        stored_df.select("text", "x", "y", "shard"),
        [(text, x, y, 2 * (x > 0) + (y > 1)) for _, text, x, y in rows],
    )


def test_edge_case_rows_get_same_slots_regardless_of_input_order(spark):
    docs_df = with_clashing_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    sharded_rows = collect_and_check_passthrough(
        assign_shards(docs_df.withColumn("shard", docs_df.text), DIMENSIONS, n_shards=2)
    )
    assert validate_and_get_shard_sizes(sharded_rows).keys() == {0, 1}
    reordered_df = assign_shards(
        create_documents_df(spark, EDGE_CASE_ROWS[::-1]).repartition(3),
        DIMENSIONS,
        n_shards=2,
    )
    assert_rows(
        reordered_df.select("doc_id", "shard", "slot"),
        [(row["doc_id"], row["shard"], row["slot"]) for row in sharded_rows],
    )


def test_null_and_non_finite_values_sort_first(spark):
    rows = list(enumerate([None, float("nan"), float("inf"), -1e308, 0.0, 1e308]))
    docs_df = create_df(spark, rows, "doc_id long, value double").selectExpr(
        "*", "'' AS text"
    )
    shard_by_doc_id = dict(
        collect_tuples(
            assign_shards(docs_df, ["value"], n_shards=2).select("doc_id", "shard")
        )
    )
    assert shard_by_doc_id == dict(enumerate([0, 0, 0, 1, 1, 1]))


@pytest.mark.parametrize(
    "target", [{}, {"n_shards": 0}, {"n_shards": 2, "target_bytes": 5}]
)
def test_requires_exactly_one_positive_target(spark, target):
    with pytest.raises(ValueError, match="either"):
        assign_shards(create_documents_df(spark, []), DIMENSIONS, **target)
