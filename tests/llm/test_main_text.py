"""Tests for HTML block segmentation and main-content classification. All pages are synthetic."""

import time
from random import Random

import numpy as np
import pytest

from seatwise.llm.block_labeller import (
    BlockLabeller,
    extract_shape_features,
    vectorize_blocks,
)
from seatwise.llm.html_blocks import extract_text_blocks
from seatwise.llm.main_text import extract_main_text, fit_labeller, train_labeller
from seatwise.llm.page_examples import build_training_examples
from tests.llm.corpus import (
    SCHEMAS,
    collect_and_check_passthrough,
    generate_text,
    with_clashing_columns,
)
from tests.llm.gradients import assert_gradients
from tests.support import assert_rows, create_df

MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{word}">{word}</a>' for word in ("Home", "News", "About"))
    + "</ul>"
)
TITLE = generate_text(1, 5)
FIRST = generate_text(2, 70) + "."
SECOND = generate_text(3, 45) + "."
NOISE = generate_text(4, 40) + "."
BODY = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p>"

# None of these layouts appear in the training data.
LAYOUTS = {
    "named by classes": f"""<div id="top" class="navbar">{MENU}</div><div class="wrap has-sidebar">
        <div class="post-body">{BODY}</div><div class="sidebar"><p>{NOISE}</p></div></div>
        <div class="site-footer">© Nobody</div>""",
    "reader comments": f"""<header><h1>Site</h1>{MENU}</header><main><article>{BODY}</article>
        <section id="comments"><h2>2 replies</h2><article class="comment"><p>{NOISE}</p></article></section></main>""",
    "adverts and forms inside": f"""<div class="cookie-banner">We use cookies.</div><article><h1>{TITLE}</h1>
        <p>{FIRST}</p><div class="ad">{NOISE}</div><script>x("<p>")</script><p>{SECOND}</p>
        <form><p>Your address</p><input><button>Send</button></form></article><aside><p>{NOISE}</p></aside>""",
    "no names": f"""<div>{MENU}</div><div>{BODY}</div><div><a href="/t">Terms</a> | <a href="/p">Privacy</a></div>""",
    "a table": f"<table><tr><td>{MENU}<td>{BODY}</table>",
    "nothing else": BODY,
}


@pytest.fixture(scope="module")
def labeller(spark) -> BlockLabeller:
    def make_page(seed: int) -> str:
        paragraphs = "".join(
            f"<p>{generate_text(100 * seed + n, 10 + 17 * n)}.</p>"
            for n in range(1 + seed % 5)
        )
        return f"<nav>{MENU}</nav><article><h1>{generate_text(seed, 6)}</h1>{paragraphs}</article><footer>© Nobody</footer>"

    rows = [(seed, None, make_page(seed)) for seed in range(10, 50)] + [
        (None, None, None)
    ]
    return train_labeller(
        with_clashing_columns(create_df(spark, rows, SCHEMAS["pages"]))
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p> a\n\t<b>b</b>c<br>d<p>e &amp;lt; &#x1F600;&copy;",
            ["a bc d", "e &lt; 😀©"],
        ),
        (
            "<title>t</title><style>p{}</style><script>'</p>'</script><!-- <p>x -->a",
            ["a"],
        ),
        (
            "<div title='a > b'>one<div>two</div>1 < 2</div></span></div>",
            ["one", "two", "1 < 2"],
        ),
        ("a<br> <br>b<script>never closed", ["a", "b"]),
    ],
)
def test_extracts_blocks_from_valid_and_malformed_html(page, blocks):
    assert [block.text for block in extract_text_blocks(page)] == blocks


def test_block_path_excludes_article_metadata_classes():
    blocks = extract_text_blocks(
        '<article class="post tag-menu comments-open">a</article><div class="category-menu">b</div>'
    )
    assert [block.path for block in blocks] == [
        {"article", "post"},
        {"div", "category", "menu"},
    ]


@pytest.mark.parametrize(
    "piece", ["<", "<a ", "<div>", "</div>", "<!--", '<p x="', "<p x='<p x=", "&#1"]
)
def test_parses_pathological_html_in_linear_time(piece):
    start_time = time.process_time()
    extract_text_blocks(piece * 30_000)
    assert time.process_time() - start_time < 5


def test_gradients_match_finite_differences():
    network = BlockLabeller(np.random.default_rng(1))
    network.condense, *network.gates, network.output = (
        weights.astype(float) for weights in network.weights
    )
    blocks = extract_text_blocks(LAYOUTS["no names"])
    vectors = vectorize_blocks(blocks, extract_shape_features([blocks])).astype(float)
    lengths = np.array([2, 5])
    targets = np.array([0, 0, 0, 1, 1, 1, 0.0])

    def compute_loss() -> float:
        log_odds = network.log_odds(network.condensed(vectors), lengths)
        return (np.logaddexp(0, log_odds) - targets * log_odds).mean()

    assert_gradients(
        network.weights, network.gradients(vectors, lengths, targets), compute_loss
    )


def test_block_context_is_bidirectional_and_limited_to_its_page():
    network = BlockLabeller(np.random.default_rng(1))
    inputs = np.random.default_rng(2).normal(size=(5, 32))
    baseline = network.log_odds(inputs, np.array([3, 2]))
    inputs[1] += 1
    assert list(network.log_odds(inputs, np.array([3, 2])) != baseline) == [
        True,
        True,
        True,
        False,
        False,
    ]


def test_training_does_not_truncate_long_pages(monkeypatch):
    pages = [
        f"<nav>{MENU}</nav><article>{'<p>Words.' * n}</article><footer>©</footer>"
        for n in (96, 2996, 4996)
    ]
    (example,) = build_training_examples(pages[:1], 0, Random(0))
    assert example.is_content == [False] * 3 + [True] * 96 + [False]

    batch_lengths = []
    original_gradients = BlockLabeller.gradients

    def spy_gradients(network, vectors, lengths, targets):
        batch_lengths.append(list(lengths))
        return original_gradients(network, vectors, lengths, targets)

    monkeypatch.setattr(BlockLabeller, "gradients", spy_gradients)
    fit_labeller(pages, n_layouts=0, epochs=1)
    assert sorted(batch_lengths) == [[100, 3000], [5000]]


def test_extracts_article_from_unseen_layouts(spark, labeller):
    pages_df = create_df(
        spark, [(1, name, page) for name, page in LAYOUTS.items()], SCHEMAS["pages"]
    )
    expected = [(name, f"{TITLE}\n\n{FIRST}\n\n{SECOND}") for name in LAYOUTS]
    assert_rows(extract_main_text(pages_df, labeller).select("url", "text"), expected)


def test_pages_without_content_yield_empty_text_and_long_pages_are_not_truncated(
    spark, labeller
):
    paragraphs = [generate_text(seed, 1 + seed % 40) + "." for seed in range(5000)]
    long_page = f"<nav>{MENU}</nav><article><p>{'<p>'.join(paragraphs)}</article><footer>© Nobody</footer>"
    expected_by_html = {
        None: "",
        "": "",
        "<html> </html>": "",
        f"<nav>{MENU}</nav>": "",
        long_page: "\n\n".join(paragraphs),
    }
    pages_df = with_clashing_columns(
        create_df(
            spark,
            [(None, None, page) for page in expected_by_html] * 2,
            SCHEMAS["pages"],
        )
    )
    actual = collect_and_check_passthrough(extract_main_text(pages_df, labeller))
    assert len(actual) == 10 and all(
        row["text"] == expected_by_html[row["html"]] for row in actual
    )
