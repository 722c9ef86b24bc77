"""Language identification using a convolutional network over UTF-8 bytes.

Filters of several widths are convolved over fixed-length text windows, their activations are max-pooled, and a softmax
layer predicts the language (the architecture of Kim, 2014, applied to bytes). The network is trained in NumPy on a
bounded sample. It has about 40,000 weights and is serialized with the tasks, so labelling a corpus needs no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    sequence,
    substring,
    transform,
)

from seatwise.llm.batches import map_texts, concat_ranges
from seatwise.llm.columns import let, text_or_empty, with_struct_fields
from seatwise.llm.training import Adam, hash_to_uniform
from seatwise.operators.joins import lookup_join
from seatwise.scratch import materialize_and_measure

UNDETERMINED = "und"

WINDOW_BYTES = 64
FILTER_WIDTHS = (2, 3, 5)
# Windows overlap enough for every filter to cover every byte n-gram.
_STRIDE = WINDOW_BYTES - max(FILTER_WIDTHS) + 1
_PADDING = 256
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.intp)
# This batch size keeps the filter activations in the CPU cache.
_BATCH_WINDOWS = 128


@dataclass
class ByteNetwork:
    """Byte-level CNN classifier. `filters` holds one array of shape (width, byte value, filter) per filter width."""

    languages: list[str]
    filters: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, languages: list[str], filters_per_width: int, rng: np.random.Generator
    ) -> "ByteNetwork":
        """Initialize a network with small random weights."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        filters = [
            init_weights(width, _PADDING + 1, filters_per_width)
            for width in FILTER_WIDTHS
        ]
        output = init_weights(len(FILTER_WIDTHS) * filters_per_width, len(languages))
        return cls(languages, filters, output, np.zeros(len(languages), np.float32))

    @property
    def weights(self) -> list[np.ndarray]:
        """All weights, in the same order as `gradients`."""
        return [*self.filters, self.output, self.bias]

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return log-probabilities of shape (window, language) for input of shape (position, window)."""
        return self._classify(
            np.hstack([_convolve(bank, windows).max(axis=0) for bank in self.filters])
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean cross-entropy. Max pooling routes each filter's gradient to its argmax."""
        activations = [_convolve(bank, windows) for bank in self.filters]
        pooled = np.hstack([activation.max(axis=0) for activation in activations])
        sample_indices = np.arange(len(labels))
        logit_grads = np.exp(self._classify(pooled))
        logit_grads[sample_indices, labels] -= 1
        logit_grads /= len(labels)
        pooled_grads = np.hsplit(
            (logit_grads @ self.output.T) * (pooled > 0), len(self.filters)
        )
        filter_grads = [np.zeros_like(bank) for bank in self.filters]
        for filter_grad, activation, pooled_grad in zip(
            filter_grads, activations, pooled_grads
        ):
            max_positions = activation.argmax(axis=0)
            filter_indices = np.arange(filter_grad.shape[2])
            for offset, offset_grad in enumerate(filter_grad):
                np.add.at(
                    offset_grad,
                    (
                        windows[max_positions + offset, sample_indices[:, None]],
                        filter_indices,
                    ),
                    pooled_grad,
                )
        return [
            *filter_grads,
            np.maximum(pooled, 0).T @ logit_grads,
            logit_grads.sum(axis=0),
        ]

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Predict (lang_pred, score) per text from the mean log-probability of its windows, weighted by byte length."""
        predictions = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letter.any():
            probabilities = np.exp(
                _log_softmax(self._mean_evidence(texts.filter(has_letter)))
            )
            predictions[has_letter], scores[has_letter] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        predicted_langs = pa.array([*self.languages, UNDETERMINED]).take(predictions)
        return pa.StructArray.from_arrays(
            [predicted_langs, pa.array(scores)], ["lang_pred", "score"]
        )

    def _mean_evidence(self, texts: pa.Array) -> np.ndarray:
        data, offsets = _concat_text_bytes(texts)
        window_counts = (
            1 + np.maximum(np.diff(offsets) - WINDOW_BYTES + _STRIDE - 1, 0) // _STRIDE
        )
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        starts = offsets[text_indices] + _STRIDE * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        lengths = np.minimum(offsets[text_indices + 1] - starts, WINDOW_BYTES)
        log_prob_sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(starts), _BATCH_WINDOWS):
            batch = slice(batch_start, batch_start + _BATCH_WINDOWS)
            log_probs = self.log_probabilities(
                _extract_byte_windows(data, starts[batch], lengths[batch])
            )
            np.add.at(
                log_prob_sums, text_indices[batch], log_probs * lengths[batch, None]
            )
        return log_prob_sums / np.bincount(text_indices, lengths)[:, None]

    def _classify(self, pooled: np.ndarray) -> np.ndarray:
        return _log_softmax(np.maximum(pooled, 0) @ self.output + self.bias)


def train_network(
    docs: DataFrame,
    *,
    most_documents: int = 4000,
    windows_per_document: int = 16,
    filters_per_width: int = 16,
    steps: int = 800,
    seed: int = 0,
    text_col: str = "text",
    lang_col: str = "lang",
) -> ByteNetwork:
    """Train a network on a sample of about `most_documents` documents, balanced across languages.

    Each document contributes up to `windows_per_document` evenly spaced windows; the product of the two parameters is a
    hard limit on the windows collected. Documents with a null language or a null or empty text are ignored.
    """
    sample = _sample_windows(
        docs, most_documents, windows_per_document, text_col, lang_col
    ).toArrow()
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(list(languages), filters_per_width, rng)
    if len(languages) > 1:
        data, offsets = _concat_text_bytes(sample["window"].combine_chunks())
        lengths = np.diff(offsets)
        sampling_probs = 1 / (np.bincount(labels)[labels] * len(languages))
        optimizer = Adam(network.weights, rate=0.02, steps=steps)
        for batch in rng.choice(len(labels), (steps, _BATCH_WINDOWS), p=sampling_probs):
            optimizer.step(
                network.gradients(
                    _extract_byte_windows(data, offsets[batch], lengths[batch]),
                    labels[batch],
                )
            )
    return network


def identify_languages(
    docs: DataFrame, network: ByteNetwork, text_col: str = "text"
) -> DataFrame:
    """Add the predicted language `lang_pred` and its probability `score`, based only on the full text.

    Texts that are null or contain no letters get `und` and 0, as do all texts if the network has no languages. Ties
    resolve to the language that sorts first. Duplicate rows get the same result, nulls in other columns have no effect,
    and empty input gives an empty result. Long texts are not truncated. Input columns named like an output column are
    overwritten; all others pass through.
    """
    return with_struct_fields(
        docs,
        map_texts(
            network.identify,
            text_or_empty(text_col),
            "struct<lang_pred:string,score:double>",
        ),
    )


def _sample_windows(
    docs: DataFrame,
    most_documents: int,
    windows_per_document: int,
    text_col: str,
    lang_col: str,
) -> DataFrame:
    labelled = docs.select(
        col(lang_col).cast("string").alias("lang"),
        text_or_empty(text_col).alias("text"),
    )
    labelled = labelled.filter(
        col("lang").isNotNull() & (col("text") != "")
    ).withColumn("draw", hash_to_uniform("text"))
    lang_stats = labelled.groupBy("lang").agg(
        count("*").alias("documents"), F.min("draw").alias("lowest")
    )
    lang_stats, metrics = materialize_and_measure(lang_stats, count=count("*"))
    sample_fraction = most_documents / max(metrics["count"], 1) / col("documents")

    def extract_windows(data: Column) -> Column:
        n_windows = least(ceil(length(data) / WINDOW_BYTES), lit(windows_per_document))
        stride = greatest(length(data) - WINDOW_BYTES, lit(0)) / greatest(
            n_windows - 1, lit(1)
        )
        starts = transform(
            sequence(lit(0), n_windows - 1), lambda i: (i * stride).cast("int") + 1
        )
        return transform(starts, lambda start: substring(data, start, WINDOW_BYTES))

    return (
        lookup_join(labelled, lang_stats, "lang")
        .withColumn("turn", (col("draw") - col("lowest")) / sample_fraction)
        .filter(col("turn") < 1)
        .select(
            "turn",
            "lang",
            explode(let(col("text").cast("binary"), extract_windows)).alias("window"),
        )
        .distinct()
        .orderBy("turn", "lang", "window")
        .limit(most_documents * windows_per_document)
    )


def _concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    return np.frombuffer(data, np.uint8), np.frombuffer(
        offsets, np.int64, len(texts) + 1, 8 * texts.offset
    )


def _extract_byte_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return byte values of shape (position, window), with ASCII letters lowercased and short windows padded."""
    positions = np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        positions < lengths,
        _LOWER_CASE[data.take(starts + positions, mode="clip")],
        _PADDING,
    )


def _convolve(filter_bank: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return activations of shape (position, window, filter). On one-hot bytes, convolution is a sum of lookups."""
    n_positions = len(windows) - len(filter_bank) + 1
    activations = filter_bank[0].take(windows[:n_positions], axis=0)
    for offset in range(1, len(filter_bank)):
        activations += filter_bank[offset].take(
            windows[offset : offset + n_positions], axis=0
        )
    return activations


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    logits = logits - logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))
