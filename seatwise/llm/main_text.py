"""Main content extraction from web pages with a recurrent block labeller.

The labeller is trained on a bounded sample of pages and serialized with each task, so extraction needs no shuffle.
"""

import itertools
from collections.abc import Iterator, Sequence
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8, octet_length, struct

from seatwise.llm.batches import map_texts
from seatwise.llm.block_labeller import (
    BlockLabeller,
    extract_shape_features,
    vectorize_blocks,
)
from seatwise.llm.columns import text_or_empty, with_struct_fields
from seatwise.llm.html_blocks import extract_text_blocks
from seatwise.llm.page_examples import Example, build_training_examples
from seatwise.llm.training import Adam, sample_at_most

_BATCH_PAGES, _BATCH_BLOCKS = 32, 4096


def train_labeller(
    pages: DataFrame,
    *,
    max_pages: int = 256,
    max_page_bytes: int = 1 << 18,
    html_col: str = "html",
    **options
) -> BlockLabeller:
    """Train a labeller on up to `max_pages` sampled pages, skipping any over `max_page_bytes`. See `fit_labeller`."""
    sample = sample_at_most(
        pages.select(make_valid_utf8(text_or_empty(html_col)).alias("html")),
        max_pages,
        "html",
    )
    sample = sample.filter(octet_length("html") <= max_page_bytes)
    return fit_labeller(sorted({row.html for row in sample.collect()}), **options)


def fit_labeller(
    pages: Sequence[str], *, n_layouts: int = 3000, epochs: int = 6, seed: int = 0
) -> BlockLabeller:
    """Fit on pages whose markup identifies the main content, plus `n_layouts` synthetic pages built from their text."""
    examples = build_training_examples(pages, n_layouts, Random(seed))

    # Batch pages of similar length to minimize the time steps spent on only the longest page in each batch.
    Random(seed).shuffle(examples)
    examples.sort(key=lambda example: len(example.blocks))
    batches = []
    for batch in _batch_examples(examples):
        blocks, labels = zip(*batch)
        lengths = np.array([len(page) for page in blocks])
        targets = np.concatenate(labels, dtype=np.float32)
        batches.append(
            (
                list(itertools.chain(*blocks)),
                extract_shape_features(blocks),
                lengths,
                targets,
            )
        )

    rng = np.random.default_rng(seed)
    labeller = BlockLabeller(rng)
    optimiser = Adam(
        labeller.weights, rate=0.02, steps=epochs * len(batches), decay=0.1
    )
    for _ in range(epochs):
        for batch_index in rng.permutation(len(batches)):
            blocks, shape_features, lengths, targets = batches[batch_index]
            # Vectorize per batch: with long pages, the feature vectors are too large to cache for the whole sample.
            optimiser.step(
                labeller.gradients(
                    vectorize_blocks(blocks, shape_features), lengths, targets
                )
            )
    return labeller


def extract_main_text(
    pages: DataFrame, labeller: BlockLabeller, html_col: str = "html"
) -> DataFrame:
    """Add a `text` column with the blocks classified as content, in page order and separated by blank lines.

    Every block is classified regardless of page length, and a probability of exactly 0.5 counts as content. Null or
    empty pages and pages without content produce an empty string. Duplicate rows get the same text, nulls in other
    columns have no effect, and empty input produces empty output. An existing `text` column is overwritten; all other
    columns are preserved.
    """

    def extract_batch(html_pages: pa.Array) -> pa.Array:
        page_blocks = [extract_text_blocks(page) for page in html_pages.to_pylist()]
        content_blocks = map(
            itertools.compress, page_blocks, labeller.label(page_blocks)
        )
        return pa.array(
            ["\n\n".join(block.text for block in blocks) for blocks in content_blocks],
            pa.string(),
        )

    text = map_texts(extract_batch, make_valid_utf8(text_or_empty(html_col)), "string")
    return with_struct_fields(pages, struct(text.alias("text")))


def _batch_examples(examples: Sequence[Example]) -> Iterator[list[Example]]:
    """Batch consecutive examples within the page and block limits. An oversized page gets its own batch, unsplit."""
    batch, n_blocks = [], 0
    for example in examples:
        if batch and (
            len(batch) == _BATCH_PAGES or n_blocks + len(example.blocks) > _BATCH_BLOCKS
        ):
            yield batch
            batch, n_blocks = [], 0
        batch.append(example)
        n_blocks += len(example.blocks)
    if batch:
        yield batch
