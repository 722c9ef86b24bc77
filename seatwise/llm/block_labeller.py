"""A bidirectional LSTM that classifies the blocks of a page as content or boilerplate (Leonhardt et al., 2020).

Each block is represented by hashed path features, hashed word features and a few shape and position features. A dense
layer embeds these, a forward and a backward LSTM process the embeddings, and a logistic output layer takes the
embedding and both hidden states.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash

from seatwise.llm.batches import lengths_to_offsets, hash_words
from seatwise.llm.html_blocks import Block
from seatwise.llm.training import sigmoid

_PATH_SIZE, _WORD_SIZE, _SHAPE_SIZE = 512, 64, 8
# Hash each name to several positions so an unseen name rarely collides with a known one on all of them.
_POSITIONS_PER_NAME = 3
_CONDENSED, _HIDDEN = 32, 16
# The input vectors are wide, so build them in batches of this many blocks.
_BATCH_BLOCKS = 4096


def extract_shape_features(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Return a (block, feature) matrix of shape and position features.

    The features are text length, link density, terminal punctuation, the share of non-link text in the block's regions,
    whether those regions have an `h1`, and whether the block continues a region of the previous block.
    """
    features = []
    for blocks in pages:
        direct_lengths = Counter()
        inclusive_lengths = Counter()
        prev_regions = ()
        for text, _, (inner, outer), link_density in blocks:
            non_link_length = len(text) * (1 - link_density)
            direct_lengths[inner] += non_link_length
            inclusive_lengths[inner] += non_link_length
            inclusive_lengths[outer] += non_link_length
        h1_regions = {block.regions[0] for block in blocks if "h1" in block.path}
        total_length = direct_lengths.total() + 1
        for text, _, (inner, outer), link_density in blocks:
            text_features = (
                math.log(len(text)) / 2 - 2,
                link_density,
                text[-1] in ".!?。",
            )
            region_features = (
                2 * direct_lengths[inner] / total_length,
                2 * inclusive_lengths[outer] / total_length,
                inner in h1_regions,
                outer in h1_regions,
            )
            features.append((*text_features, *region_features, inner in prev_regions))
            prev_regions = inner, outer
    return np.array(features, np.float32).reshape(-1, _SHAPE_SIZE)


def vectorize_blocks(blocks: Sequence[Block], shape_features: np.ndarray) -> np.ndarray:
    """Return the (block, feature) input matrix of path, word and shape features."""
    path_indices = {
        path: index for index, path in enumerate({block.path for block in blocks})
    }
    path_vectors = np.zeros((len(path_indices), _PATH_SIZE), np.float32)
    for path, vector in zip(path_indices, path_vectors):
        seeds = range(_POSITIONS_PER_NAME)
        vector[
            [
                xxhash.xxh32_intdigest(name.encode(), seed) % _PATH_SIZE
                for name in path
                for seed in seeds
            ]
        ] = 1

    word_hashes, word_counts = hash_words(
        pa.array([block.text for block in blocks], pa.large_string())
    )
    flat_indices = (word_hashes % np.uint64(_WORD_SIZE)).astype(
        np.intp
    ) + _WORD_SIZE * np.repeat(np.arange(len(blocks)), word_counts)
    term_freqs = (
        np.bincount(flat_indices, minlength=len(blocks) * _WORD_SIZE).reshape(
            -1, _WORD_SIZE
        )
        / word_counts[:, None]
    )
    return np.hstack(
        [
            path_vectors[[path_indices[block.path] for block in blocks]],
            term_freqs,
            shape_features,
        ],
        dtype=np.float32,
    )


class BlockLabeller:
    """Bidirectional LSTM block classifier. The last row of each weight matrix is its bias."""

    def __init__(self, rng: np.random.Generator):
        def init_weights(n_inputs: int, n_outputs: int, std: float) -> np.ndarray:
            return rng.normal(0, std, (n_inputs + 1, n_outputs)).astype(np.float32)

        self.condense = init_weights(
            _PATH_SIZE + _WORD_SIZE + _SHAPE_SIZE, _CONDENSED, 0.02
        )
        self.gates = [
            init_weights(_CONDENSED + _HIDDEN, 4 * _HIDDEN, 0.1) for _ in range(2)
        ]
        self.output = init_weights(_CONDENSED + 2 * _HIDDEN, 1, 0.1)

    @property
    def weights(self) -> list[np.ndarray]:
        """All weight matrices, in the same order as `gradients`."""
        return [self.condense, *self.gates, self.output]

    def label(self, pages: Sequence[Sequence[Block]]) -> list[np.ndarray]:
        """Return a boolean mask of the content blocks for each page."""
        blocks = [block for page in pages for block in page]
        lengths = np.array([len(page) for page in pages])
        embeddings = np.empty((len(blocks), _CONDENSED), np.float32)
        shape_features = extract_shape_features(pages)
        for start in range(0, len(blocks), _BATCH_BLOCKS):
            batch = slice(start, start + _BATCH_BLOCKS)
            embeddings[batch] = self.condensed(
                vectorize_blocks(blocks[batch], shape_features[batch])
            )
        return np.split(
            self.log_odds(embeddings, lengths) >= 0, lengths_to_offsets(lengths)[1:-1]
        )

    def condensed(self, features: np.ndarray) -> np.ndarray:
        """Embed each block independently with the dense input layer."""
        return np.tanh(_affine(features, self.condense))

    def log_odds(self, embeddings: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the log-odds that each block is content. `lengths` holds the block count of each consecutive page."""
        states = [
            _lstm_forward(gate_weights, embeddings, steps)
            for gate_weights, steps in zip(
                self.gates, _bidirectional_step_indices(lengths)
            )
        ]
        return _affine(np.hstack([embeddings, *states]), self.output)[:, 0]

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, targets: np.ndarray
    ) -> list[np.ndarray]:
        """Return the weight gradients of the mean cross-entropy loss over all blocks."""
        embeddings = self.condensed(features)
        caches = ([], [])
        states = [
            _lstm_forward(*args)
            for args in zip(
                self.gates,
                [embeddings] * 2,
                _bidirectional_step_indices(lengths),
                caches,
            )
        ]
        combined = np.hstack([embeddings, *states])
        logit_grads = (
            sigmoid(_affine(combined, self.output)) - targets[:, None]
        ) / len(targets)
        embedding_grads, *state_grads = np.hsplit(
            logit_grads @ self.output[:-1].T, [_CONDENSED, _CONDENSED + _HIDDEN]
        )
        gate_weight_grads = [
            _lstm_backward(*args, embedding_grads)
            for args in zip(self.gates, caches, state_grads)
        ]
        dense_weight_grad = _affine_gradient(
            features, embedding_grads * (1 - embeddings**2)
        )
        return [
            dense_weight_grad,
            *gate_weight_grads,
            _affine_gradient(combined, logit_grads),
        ]


def _affine(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return inputs @ weights[:-1] + weights[-1]


def _affine_gradient(inputs: np.ndarray, output_grads: np.ndarray) -> np.ndarray:
    return np.vstack([inputs.T @ output_grads, output_grads.sum(axis=0)])


def _bidirectional_step_indices(
    lengths: np.ndarray,
) -> tuple[Iterator[np.ndarray], Iterator[np.ndarray]]:
    """Return the block indices per time step for the forward and backward directions.

    Pages are sorted by descending length, so the active pages always form a prefix of the batch.
    """
    order = np.argsort(-lengths, kind="stable")
    offsets = lengths_to_offsets(lengths)
    batch_sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max()))
    first_indices = offsets[order]
    last_indices = offsets[order + 1] - 1
    return (
        (
            first_indices[:batch_size] + step
            for step, batch_size in enumerate(batch_sizes)
        ),
        (
            last_indices[:batch_size] - step
            for step, batch_size in enumerate(batch_sizes)
        ),
    )


def _lstm_forward(
    gate_weights: np.ndarray,
    inputs: np.ndarray,
    steps: Iterator[np.ndarray],
    cache: list | None = None,
) -> np.ndarray:
    """Return one LSTM's hidden state after each block. `cache`, if given, collects activations for `_lstm_backward`."""
    states = np.empty((len(inputs), _HIDDEN), inputs.dtype)
    state = cell = np.zeros_like(states)
    for indices in steps:
        combined = np.hstack([inputs[indices], state[: len(indices)]])
        prev_cell = cell[: len(indices)]
        preactivations = _affine(combined, gate_weights)
        gates = sigmoid(preactivations[:, :-_HIDDEN])
        candidate = np.tanh(preactivations[:, -_HIDDEN:])
        input_gate, forget_gate, output_gate = gates.reshape(-1, 3, _HIDDEN).swapaxes(
            0, 1
        )
        cell = forget_gate * prev_cell + input_gate * candidate
        cell_tanh = np.tanh(cell)
        state = states[indices] = output_gate * cell_tanh
        if cache is not None:
            cache.append((indices, combined, prev_cell, gates, candidate, cell_tanh))
    return states


def _lstm_backward(
    gate_weights: np.ndarray,
    cache: list,
    state_grads: np.ndarray,
    input_grads: np.ndarray,
) -> np.ndarray:
    """Backpropagate through one LSTM: accumulate into `input_grads` in place and return the gate weight gradient."""
    weight_grad = np.zeros_like(gate_weights)
    next_state_grad = np.zeros_like(state_grads)
    next_cell_grad = np.zeros_like(state_grads)
    for indices, combined, prev_cell, gates, candidate, cell_tanh in reversed(cache):
        batch_size = len(indices)
        input_gate, forget_gate, output_gate = gates.reshape(-1, 3, _HIDDEN).swapaxes(
            0, 1
        )
        state_grad = state_grads[indices] + next_state_grad[:batch_size]
        cell_grad = (
            state_grad * output_gate * (1 - cell_tanh**2) + next_cell_grad[:batch_size]
        )
        gate_grads = (
            np.hstack(
                [cell_grad * candidate, cell_grad * prev_cell, state_grad * cell_tanh]
            )
            * gates
            * (1 - gates)
        )
        preactivation_grads = np.hstack(
            [gate_grads, cell_grad * input_gate * (1 - candidate**2)]
        )
        weight_grad += _affine_gradient(combined, preactivation_grads)
        combined_grads = preactivation_grads @ gate_weights[:-1].T
        input_grads[indices] += combined_grads[:, :_CONDENSED]
        next_state_grad[:batch_size], next_cell_grad[:batch_size] = (
            combined_grads[:, _CONDENSED:],
            cell_grad * forget_gate,
        )
    return weight_grad
