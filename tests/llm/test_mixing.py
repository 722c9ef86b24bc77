"""Tests for temperature-based source mixing: exponent selection and how closely samples match the target weights."""

import math
import random
from collections import Counter

import pytest

from seatwise.llm.mixing import choose_exponent, mix_sources
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    document,
    create_documents_df,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_rows, get_max_partition_fraction, collect_tuples

TOKEN_COUNTS = (90_000, 9_000, 1_000)


def weights(token_counts, exponent: float) -> list[float]:
    return [
        count**exponent / sum(other_count**exponent for other_count in token_counts)
        for count in token_counts
    ]


@pytest.fixture(scope="module")
def skewed() -> list[tuple]:
    rng = random.Random(1)
    sources = ["hot"] * 1500 + ["mid"] * 300 + [None] * 100
    return [
        document(n, "w " * rng.randrange(1, 40), source=source)
        for n, source in enumerate(sources)
    ]


def test_exponent_achieves_target_entropy():
    exponent = choose_exponent(
        Counter(TOKEN_COUNTS), budget_share=1, target_entropy=0.8, most_epochs=100
    )
    assert -sum(
        weight * math.log(weight, 3) for weight in weights(TOKEN_COUNTS, exponent)
    ) == pytest.approx(0.8)


def test_exponent_respects_epoch_limit_for_smallest_source():
    exponent = choose_exponent(
        Counter(TOKEN_COUNTS), budget_share=1, target_entropy=1, most_epochs=4
    )
    assert weights(TOKEN_COUNTS, exponent)[-1] * sum(TOKEN_COUNTS) == pytest.approx(
        4 * TOKEN_COUNTS[-1]
    )


@pytest.mark.parametrize("tokens", [(), (5,), (5, 5), (50, 51)])
def test_balanced_sources_are_not_reweighted(tokens):
    assert (
        choose_exponent(
            Counter(tokens), budget_share=1, target_entropy=0.9, most_epochs=2
        )
        == 1
    )


def test_source_quotas_are_met_evenly_across_documents_and_progress(
    spark, skewed, as_if_large
):
    mixed_df = mix_sources(
        create_documents_df(spark, skewed),
        target_entropy=0.9,
        most_epochs=4,
        block_tokens=400,
    )
    rows = mixed_df.toArrow().to_pylist()
    tokens_by_source = Counter()
    for _, text, _, source, _ in skewed:
        tokens_by_source[source] += len(split_words(text))
    for source, weight in zip(
        tokens_by_source, weights(tokens_by_source.values(), rows[0]["exponent"])
    ):
        source_rows, quota = [
            row for row in rows if row["source"] == source
        ], weight * tokens_by_source.total()
        assert source_rows[0]["weight"] == pytest.approx(weight)
        for progress in (0.3, 1):
            assert (
                abs(
                    sum(
                        row["n_tokens"]
                        for row in source_rows
                        if row["progress"] < progress
                    )
                    - progress * quota
                )
                <= 20.5
            )
        epochs = quota / tokens_by_source[source]
        assert set(Counter(row["doc_id"] for row in source_rows).values()) <= {
            math.floor(epochs),
            math.ceil(epochs),
        }
    assert len({(row["doc_id"], row["epoch"]) for row in rows}) == len(rows)
    assert get_max_partition_fraction(mixed_df) < 0.4


def test_sample_depends_on_seed_but_not_row_order(spark, skewed):
    def collect_sample(rows: list[tuple], seed: int) -> set[tuple]:
        mixed_df = mix_sources(
            create_documents_df(spark, rows),
            budget_share=0.3,
            block_tokens=400,
            seed=seed,
        )
        return set(collect_tuples(mixed_df.select("doc_id", "progress")))

    assert (
        collect_sample(skewed, 1)
        == collect_sample(skewed[::-1], 1)
        != collect_sample(skewed, 2)
    )


def test_single_epoch_samples_every_non_blank_edge_case_row(spark):
    actual = collect_and_check_passthrough(
        mix_sources(
            with_clashing_columns(create_documents_df(spark, EDGE_CASE_ROWS)),
            most_epochs=1,
        )
    )
    expected = [
        (row[0], len(split_words(row[1])))
        for row in EDGE_CASE_ROWS
        if split_words(row[1])
    ]
    assert_rows([(row["doc_id"], row["n_tokens"]) for row in actual], expected)
