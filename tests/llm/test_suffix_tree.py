"""Tests comparing the distributed suffix tree with an in-memory reference implementation."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from seatwise.llm import suffix_tree, token_cells
from seatwise.llm.suffix_tree import fit_suffix_tree, score_texts
from seatwise.llm.token_cells import iter_token_blocks
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    document,
    create_documents_df,
    ascii_lower,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_rows, stage_totals, collect_tuples

END = None
METRIC_COLUMNS = ("n_tokens", "n_known", "base_score", "score")


def get_context_token_pairs(text: str | None, depth: int = 3) -> list[tuple]:
    tokens = [END, *split_words(ascii_lower(text)), END]
    return [
        (tuple(tokens[max(i - depth, 0) : i]), tokens[i]) for i in range(1, len(tokens))
    ]


class ReferenceSuffixTree:
    def __init__(self, texts: list[str | None]):
        self.counts = defaultdict(Counter)
        self.totals = Counter()
        for context, token in (
            pair for text in texts for pair in get_context_token_pairs(text)
        ):
            for start in range(len(context) + 1):
                self.counts[context[start:]][token] += 1
                self.totals[context[start:]] += 1
        frequent_contexts = [
            ctx for ctx, total in self.totals.items() if ctx and total >= 5
        ]
        self.kept = {
            ctx[start:]
            for ctx in frequent_contexts
            if self.divergence(ctx) >= 5
            for start in range(len(ctx))
        } | {()}

    def probability(
        self, context: tuple, token: str | None, left_out: int = 0
    ) -> float:
        backoff_prob = (
            self.probability(context[1:], token, left_out)
            if context
            else 1 / (len(self.counts[()]) + 1)
        )
        prior_strength = 4 * len(self.counts[context])
        count = self.counts[context][token] - left_out
        total = self.totals[context] - left_out
        return (count + prior_strength * backoff_prob) / (total + prior_strength)

    def divergence(self, context: tuple) -> float:
        return sum(
            count
            * math.log(
                self.probability(context, token, 1)
                / self.probability(context[1:], token, 1)
            )
            for token, count in self.counts[context].items()
        )

    def figures(self, text: str | None) -> tuple:
        unigrams = self.counts[()]
        pairs = get_context_token_pairs(text)
        states = [
            next(ctx[start:] for start in range(4) if ctx[start:] in self.kept)
            for ctx, _ in pairs
        ]
        return (
            len(pairs),
            sum(token in unigrams for _, token in pairs),
            sum(
                math.log10(
                    (unigrams[token] + 1) / (self.totals[()] + len(unigrams) + 1)
                )
                for _, token in pairs
            ),
            sum(
                math.log10(self.probability(state, token))
                for state, (_, token) in zip(states, pairs)
            ),
        )


def phrases(seed: int) -> str:
    """Generate random text where the word after `to` or `of the` depends on the word before that phrase."""
    rng = random.Random(seed)
    choices = [
        "Go to bed",
        "talk to me",
        "top of the hill",
        "end of the day",
        "well",
        f"noise{rng.randrange(300)}",
    ]
    return " ".join(rng.choices(choices, k=rng.randrange(12)))


@pytest.mark.parametrize(
    ("broadcast_share", "broadcast_pairs"),
    [(1e-6, 100_000), (1e-6, 0), (0.03, 10), (1, 0)],
)
def test_scores_match_reference_across_broadcast_settings(
    spark, broadcast_share, broadcast_pairs
):
    train_rows = (
        [document(seed, phrases(seed)) for seed in range(300)]
        + EDGE_CASE_ROWS[:3]
        + EDGE_CASE_ROWS[4:]
    )
    rows = [document(seed, phrases(seed)) for seed in range(280, 320)] + EDGE_CASE_ROWS
    reference = ReferenceSuffixTree([row[1] for row in train_rows])
    tree = fit_suffix_tree(
        with_clashing_columns(create_documents_df(spark, train_rows)),
        broadcast_share=broadcast_share,
    )
    docs_df = with_clashing_columns(create_documents_df(spark, rows))
    scored_rows = collect_and_check_passthrough(
        score_texts(docs_df, tree, broadcast_pairs=broadcast_pairs)
    )

    assert tree.train_tokens == reference.totals[()]
    assert {("go", "to"), ("top", "of", "the")} <= reference.kept and (
        "hill",
        "well",
    ) not in reference.kept
    assert Counter(row["doc_id"] for row in scored_rows) == Counter(
        row[0] for row in rows
    )
    for row in scored_rows:
        assert tuple(row[name] for name in METRIC_COLUMNS) == pytest.approx(
            reference.figures(row["text"]), rel=1e-9
        )
    held_out_rows = [row for row in scored_rows if (row["doc_id"] or 0) >= 300]
    assert sum(row["score"] for row in held_out_rows) > 0.6 * sum(
        row["base_score"] for row in held_out_rows
    )


def test_keeps_informative_context_despite_low_relative_frequency(spark):
    texts = (
        ["north gate opens"] * 12
        + ["south gate closes"] * 12
        + ["west door"] * 4
        + ["filler " * 3000] * 100
    )
    reference = ReferenceSuffixTree(texts)
    tree = fit_suffix_tree(
        create_documents_df(spark, map(document, range(len(texts)), texts))
    )
    query_texts = [
        "north gate opens",
        "north gate closes",
        "south gate closes",
        "west door",
    ]

    assert ("north", "gate") in reference.kept and ("west",) not in reference.kept
    for row in score_texts(
        create_documents_df(spark, map(document, range(4), query_texts)), tree
    ).collect():
        assert tuple(row[name] for name in METRIC_COLUMNS) == pytest.approx(
            reference.figures(row["text"]), rel=1e-9
        )


def test_multi_pass_scoring_covers_all_rows_and_restores_spark_conf(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "_PASS_BYTES", 1)
    texts = [phrases(seed) for seed in range(100)]
    original_conf = spark.conf.get(suffix_tree._SHUFFLE_CLEANUP_CONF)
    reference = ReferenceSuffixTree(texts)
    docs_df = create_documents_df(spark, map(document, range(100), texts))
    scored_rows = score_texts(
        docs_df,
        fit_suffix_tree(docs_df, broadcast_share=0.1, shard_tokens=200),
        most_passes=2,
    ).collect()

    assert (
        len(scored_rows) == 100
        and spark.conf.get(suffix_tree._SHUFFLE_CLEANUP_CONF) == original_conf
    )
    for row in scored_rows:
        assert tuple(row[name] for name in METRIC_COLUMNS) == pytest.approx(
            reference.figures(row["text"]), rel=1e-9
        )


def test_scores_are_independent_of_chunk_and_buffer_sizes(spark, monkeypatch):
    for module in ("suffix_tree", "token_cells", "branches"):
        monkeypatch.setattr(f"seatwise.llm.{module}.PIECE_RECORDS", 7)
    monkeypatch.setattr(suffix_tree, "PIECE_BYTES", 100)
    monkeypatch.setattr(token_cells, "PIECE_BYTES", 100)
    monkeypatch.setattr(token_cells, "_OUTBOX_RECORDS", 30)
    texts = [phrases(seed) for seed in range(100)] + [" ".join(map(phrases, range(20)))]
    reference = ReferenceSuffixTree(texts)
    docs_df = create_documents_df(spark, map(document, range(101), texts))
    scored_rows = score_texts(
        docs_df, fit_suffix_tree(docs_df, broadcast_share=0.1), broadcast_pairs=10
    ).collect()

    assert len(scored_rows) == 101
    for row in scored_rows:
        assert tuple(row[name] for name in METRIC_COLUMNS) == pytest.approx(
            reference.figures(row["text"]), rel=1e-9
        )


def test_text_probabilities_sum_to_one(spark):
    tree = fit_suffix_tree(
        create_documents_df(
            spark, [document(n, ["", "a", "a a"][n % 3]) for n in range(3000)]
        )
    )
    texts = [
        " ".join(["a", "unknown"][int(bit)] for bit in f"{number:b}"[1:])
        for number in range(1, 1024)
    ]
    scores = collect_tuples(
        score_texts(
            create_documents_df(spark, map(document, range(1024), texts)), tree
        ).select("score")
    )
    assert 0.9999 < sum(10**score for (score,) in scores) <= 1


def test_tree_fitted_on_empty_corpus_returns_zero_scores(spark):
    scored_df = score_texts(
        create_documents_df(spark, [document(1, "a b")]),
        fit_suffix_tree(create_documents_df(spark, [])),
    )
    assert_rows(scored_df.select(*METRIC_COLUMNS), [(3, 0, 0.0, 0.0)])


def test_sum_by_state_avoids_shuffling_one_row_per_state_and_shard(spark):
    text = " ".join(
        f"w{number}" for number in random.Random(0).choices(range(500), k=10_000)
    )
    tree = fit_suffix_tree(create_documents_df(spark, [document(1, text)]), depth=1)
    with stage_totals(spark) as metrics:
        (sums,) = suffix_tree._sum_by_state(
            tree.counts, tree.smoothing.contexts, total=lambda counts: counts["count"]
        )
    assert sorted(sums) == sorted([10_001, 1, *Counter(text.split()).values()])
    assert 0 < metrics["shuffled"] < len(sums) / 10


def test_token_hashes_match_iff_normalized_words_match():
    stems = ["a" * length for length in range(80)]
    texts = [
        " ".join(stem + suffix for stem in stems)
        for suffix in ("", "b", "B", "\0", "é", "É", "\x1f\xa0")
    ]
    texts += [
        "",
        " \t\n\v\f\r",
        "\ra\x08b\x0ec\fa",
        "abcdefgh12345678 12345678abcdefgh",
    ]
    ((_, tokens),) = iter_token_blocks(
        [pa.record_batch({"text": ["skipped", *texts]})[1:]]
    )
    expected = [[*split_words(ascii_lower(text)), END] for text in texts]
    assert tokens.lengths.tolist() == [len(doc_tokens) for doc_tokens in expected]
    token_hash_pairs = set(zip(sum(expected, []), tokens.hashes.tolist(), strict=True))
    assert (
        len(token_hash_pairs)
        == len(dict(token_hash_pairs))
        == len(np.unique(tokens.hashes))
    )
