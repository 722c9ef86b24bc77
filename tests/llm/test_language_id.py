"""Tests for the byte-level language classifier: gradient checks and accuracy on unseen text."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from seatwise.llm.language_id import (
    WINDOW_BYTES,
    ByteNetwork,
    identify_languages,
    train_network,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    collect_and_check_passthrough,
    document,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.llm.gradients import assert_gradients
from tests.support import assert_rows, collect_tuples


@pytest.fixture(scope="module")
def network(spark) -> ByteNetwork:
    doc_counts = {"aa": 600, "bb": 60, "cc": 6}
    rows = [
        document(n, generate_text(n, 60, lang), lang)
        for lang, count in doc_counts.items()
        for n in range(count)
    ]
    return train_network(
        with_clashing_columns(create_documents_df(spark, rows + EDGE_CASE_ROWS)),
        most_documents=90,
        steps=120,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    *filters, output, bias = (
        weights.astype(float)
        for weights in ByteNetwork.untrained(list("abc"), 4, rng).weights
    )
    network = ByteNetwork(list("abc"), filters, output, bias)
    windows = rng.integers(257, size=(WINDOW_BYTES, 9))
    labels = rng.integers(3, size=9)

    def compute_loss() -> float:
        return -network.log_probabilities(windows)[np.arange(9), labels].mean()

    assert_gradients(network.weights, network.gradients(windows, labels), compute_loss)


def test_classifies_unseen_text_despite_class_imbalance_and_wrong_input_labels(
    spark, network
):
    rows = [
        document(n, generate_text(n, 12, lang), "wrong", lang)
        for lang in SYLLABLES
        for n in range(1000, 1050)
    ]
    predictions = collect_tuples(
        identify_languages(create_documents_df(spark, rows), network).select(
            "source", "lang_pred", "score"
        )
    )
    assert len(predictions) == 150 and all(
        expected == predicted and 0.5 < score <= 1
        for expected, predicted, score in predictions
    )


def test_prediction_uses_full_text_and_is_independent_of_batch(network):
    mixed_text = f"{generate_text(1, 3000, 'aa')} {generate_text(1, 20_000, 'bb')}"
    single_result = network.identify(pa.array([mixed_text]))
    batch_result = network.identify(pa.array(["да", mixed_text, "ka"]))
    assert single_result[0]["lang_pred"].as_py() == "bb"
    assert batch_result[1].as_py() == pytest.approx(single_result[0].as_py())


def test_texts_without_letters_are_undetermined(spark, network):
    rows = [*EDGE_CASE_ROWS, document(1, "12 + 3 = ½ 😀")]
    predictions = collect_and_check_passthrough(
        identify_languages(
            with_clashing_columns(create_documents_df(spark, rows)), network
        )
    )
    assert Counter(row["doc_id"] for row in predictions) == Counter(
        row[0] for row in rows
    )
    for row in predictions:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in SYLLABLES and 0 < row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0)


@pytest.mark.parametrize(
    ("lang", "expected"), [(None, ("und", 0.0)), ("bb", ("bb", 1.0))]
)
def test_trains_on_zero_or_one_language(spark, lang, expected):
    docs_df = create_documents_df(spark, [document(1, "some words", lang)])
    assert_rows(
        identify_languages(docs_df, train_network(docs_df)).select(
            "lang_pred", "score"
        ),
        [expected],
    )


def test_tie_resolves_to_first_language():
    uniform_network = ByteNetwork.untrained(["aa", "bb"], 2, np.random.default_rng(0))
    uniform_network.output[:] = 0
    assert uniform_network.identify(pa.array(["text"])).to_pylist() == [
        {"lang_pred": "aa", "score": pytest.approx(0.5)}
    ]
