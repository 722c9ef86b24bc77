"""Tests for the prefix-filtered contamination join, using a brute-force sliding-window reference."""

import math
import random
import re
from collections import Counter

import pytest

from seatwise.llm.decontamination import find_contamination
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    SCHEMAS,
    collect_and_check_passthrough,
    document,
    create_documents_df,
    ascii_lower,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows, create_df


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force(
    text: str | None, items: list[tuple], window_words: int | None, containment: float
) -> tuple:
    doc_tokens = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_tokens in (
        (item_id, tokenize(item_text))
        for item_id, item_text in items
        if tokenize(item_text)
    ):
        window_size = min(len(item_tokens), window_words or len(item_tokens))
        shingle_size = min(3, window_size)
        offsets = range(window_size - shingle_size + 1)
        for item_start in range(len(item_tokens) - window_size + 1):
            for doc_start in range(len(doc_tokens) - window_size + 1):
                n_matches = sum(
                    doc_tokens[doc_start + n : doc_start + n + shingle_size]
                    == item_tokens[item_start + n : item_start + n + shingle_size]
                    for n in offsets
                )
                if n_matches >= math.ceil(containment * len(offsets)):
                    hit_positions.update(range(doc_start, doc_start + window_size))
                    matched_ids.add(item_id)
    return (
        len(doc_tokens),
        len(hit_positions),
        sorted(matched_ids - {None}),
        bool(hit_positions),
    )


def findings(row: dict) -> tuple:
    return row["n_words"], row["n_hit"], row["item_ids"], row["contaminated"]


@pytest.mark.parametrize(
    ("window_words", "containment", "block_bytes"),
    [(10, 1.0, 1 << 20), (6, 1.0, 10_000), (None, 0.5, 1 << 20)],
)
def test_matches_brute_force_on_small_vocabulary(
    spark, window_words, containment, block_bytes
):
    rng = random.Random(1)

    def make_text(n_words: int) -> str:
        return "".join(
            rng.choice(["a", "A", "é", "é", "b1"]) + rng.choice([" ", ", ", "_"])
            for _ in range(n_words)
        )

    items = [(item_id, make_text(rng.randrange(7, 15))) for item_id in range(12)]
    items += [
        items[0],
        (20, items[1][1]),
        (21, "Rare!"),
        (22, "two words"),
        (None, "nameless"),
        (23, "?"),
        (24, None),
    ]
    texts = [
        make_text(rng.randrange(40))
        + rng.choice(items[:12])[1][rng.randrange(9) :]
        + make_text(3)
        for _ in range(40)
    ]
    texts += [
        "rare",
        "a RARE two words",
        "two, é words",
        "nameless",
        "É " * 20,
        items[2][1],
        "",
        None,
    ]
    options = {"window_words": window_words, "containment": containment}
    result_df = find_contamination(
        create_documents_df(spark, map(document, range(100), texts)),
        create_df(spark, items, SCHEMAS["benchmark"]),
        block_bytes=block_bytes,
        **options,
    )
    expected = [brute_force(text, items, **options) for text in texts]
    assert (
        list(map(findings, result_df.orderBy("doc_id").toArrow().to_pylist()))
        == expected
    )
    assert sum(contaminated for *_, contaminated in expected) > 10


def test_checks_edge_case_rows_independently_and_scans_long_texts_fully(
    spark, as_if_large
):
    long_text_words = LONG_TEXT.split()
    items = [
        (1, " ".join(long_text_words[500:530])),
        (2, " ".join(long_text_words[-10:])),
        (3, generate_text(-9, 12)),
        (4, generate_text(-8, 10)),
    ]
    docs_df = with_clashing_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    actual = collect_and_check_passthrough(
        find_contamination(docs_df, create_df(spark, items, SCHEMAS["benchmark"]))
    )
    assert Counter(row["doc_id"] for row in actual) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert all(row["n_words"] == len(tokenize(row["text"])) for row in actual)
    hits = [
        (row["doc_id"], row["n_hit"], *row["item_ids"])
        for row in actual
        if row["contaminated"]
    ]
    assert Counter(hits) == {
        (-4, 40, 1, 2): 1,
        (-9, 12, 3): 3,
        (-11, 12, 3): 1,
        (None, 10, 4): 1,
    }


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_contamination(
        create_documents_df(spark, [document(1, "a b")]),
        create_df(spark, [], SCHEMAS["benchmark"]),
    )
    assert_rows(
        result_df.select("n_words", "n_hit", "item_ids", "contaminated"),
        [(2, 0, [], False)],
    )
