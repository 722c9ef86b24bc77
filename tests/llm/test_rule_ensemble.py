"""Tests for the rule ensemble's held-out accuracy and its compiled scoring expression."""

import math
import random
from collections import Counter

import pytest

from seatwise.llm.rule_ensemble import (
    Condition,
    RuleEnsemble,
    fit_ensemble,
    score_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SCHEMAS,
    collect_and_check_passthrough,
    document,
    create_documents_df,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_rows, create_df, get_physical_plan, collect_tuples


def test_learns_conjunction_with_few_rules_from_bounded_sample(spark):
    rng = random.Random(1)
    doc_specs = [(rng.randrange(20, 200), rng.random() < 0.4) for _ in range(900)]
    rows = [
        document(n, generate_text(n, length) + " |" * 9 * is_menu)
        for n, (length, is_menu) in enumerate(doc_specs)
    ]
    true_labels = [int(length > 80 and not is_menu) for length, is_menu in doc_specs]
    docs_df = with_clashing_columns(create_documents_df(spark, rows + EDGE_CASE_ROWS))
    labels_df = create_df(
        spark,
        [*enumerate(true_labels[:600]), (-1, 0), (None, 1), (-9, None)],
        SCHEMAS["labels"],
    )

    ensemble = fit_ensemble(docs_df, labels_df, most_documents=400)
    scores = collect_tuples(
        score_quality(docs_df.filter("doc_id >= 600"), ensemble).select(
            "doc_id", "score"
        )
    )
    assert (
        sum((score >= 0.5) == true_labels[doc_id] for doc_id, score in scores)
        >= 0.97 * 300
    )
    assert len(ensemble.weights) <= 12 and max(map(len, ensemble.weights)) > 1
    assert not fit_ensemble(docs_df, labels_df, penalty=1.0).weights


def test_compiled_expression_sums_weights_of_matching_rules(spark):
    is_long = Condition("words", True, 80)
    ensemble = RuleEnsemble(
        -1.0, {(is_long,): 0.5, (is_long, Condition("symbols_per_word", False, 0)): 2.0}
    )
    rows = [
        *EDGE_CASE_ROWS,
        document(1, generate_text(1, 81)),
        document(2, generate_text(1, 81) + "#"),
    ]
    scored_df = score_quality(
        with_clashing_columns(create_documents_df(spark, rows)), ensemble
    )
    scored_rows = collect_and_check_passthrough(scored_df)
    assert Counter(row["doc_id"] for row in scored_rows) == Counter(
        row[0] for row in rows
    )
    for row in scored_rows:
        log_odds = -1 + (len(split_words(row["text"])) > 80) * (
            0.5 if "#" in (row["text"] or "") else 2.5
        )
        assert row["score"] == pytest.approx(1 / (1 + math.exp(-log_odds)))
    assert "Python" not in get_physical_plan(
        scored_df
    ) and "Exchange" not in get_physical_plan(scored_df)
    assert (
        str(ensemble).splitlines()[2]
        == "+2.000 if words > 80 and symbols_per_word <= 0"
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1), (1, 1), (2, 0), (2, 1)], 2 / 3)]
)
def test_falls_back_to_smoothed_prior_without_consistent_labels_for_both_classes(
    spark, labels, score
):
    docs_df = create_documents_df(
        spark, [document(1, "a"), document(1, "a"), document(2, None)]
    )
    ensemble = fit_ensemble(docs_df, create_df(spark, labels, SCHEMAS["labels"]))
    assert_rows(score_quality(docs_df, ensemble).select("score"), [(score,)] * 3)
