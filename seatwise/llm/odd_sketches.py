"""MinHash signatures, LSH band keys and odd sketches for shingle sets.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit per MinHash sample. Samples shared by two sets cancel in
the XOR of their sketches, so the Hamming distance reflects only the samples that differ. At high similarities, a
128-byte sketch is about as accurate as the full signature, which takes ten times the space.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from seatwise.llm.batches import lengths_to_offsets, find_run_starts, mix64, hash_words

NUM_MINHASH_SAMPLES = 320
SKETCH_BITS = 1024

# Shingles per batch, sized so that all their hash values fit in the CPU cache.
_BATCH_SHINGLES = 256


@dataclass(frozen=True)
class Filters:
    """LSH and sketch filter parameters. Two sets are a candidate pair if they match in any of `bands` bands of `rows`
    samples each, and the Hamming distance between their sketches is at most `most_odd_bits`.
    """

    rows: int
    bands: int
    most_odd_bits: int

    @classmethod
    def for_similarity(cls, similarity: float, miss_probability: float) -> "Filters":
        """Return the strictest filters, each with a false negative rate at `similarity` of at most `miss_probability`."""
        for rows in range(NUM_MINHASH_SAMPLES, 0, -1):
            for bands in range(1, NUM_MINHASH_SAMPLES // rows + 1):
                if (1 - similarity**rows) ** bands <= miss_probability:
                    tail_probs = np.cumsum(odd_bit_distribution(similarity)[::-1])[::-1]
                    return cls(
                        rows,
                        bands,
                        int(np.flatnonzero(tail_probs > miss_probability)[-1]),
                    )
        raise ValueError(
            f"{NUM_MINHASH_SAMPLES} samples cannot find a similarity of {similarity} that reliably"
        )


def odd_bit_distribution(similarity: float) -> np.ndarray:
    """Return the distribution of the Hamming distance between sketches. Each differing sample flips two random bits."""
    set_bit_fraction = np.arange(SKETCH_BITS + 1) / SKETCH_BITS

    def flip_bit(probs: np.ndarray) -> np.ndarray:
        return np.roll(probs * (1 - set_bit_fraction), 1) + np.roll(
            probs * set_bit_fraction, -1
        )

    probs = (set_bit_fraction == 0).astype(float)
    for _ in range(NUM_MINHASH_SAMPLES):
        probs = similarity * probs + (1 - similarity) * flip_bit(flip_bit(probs))
    return probs


def estimate_similarity(distance: int) -> float:
    """Estimate the Jaccard similarity from the Hamming distance between two sketches."""
    if 2 * distance >= SKETCH_BITS:
        return 0.0
    return max(
        0.0,
        1
        + SKETCH_BITS
        / (4 * NUM_MINHASH_SAMPLES)
        * math.log(1 - 2 * distance / SKETCH_BITS),
    )


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. A text shorter than `shingle_words` is one shingle."""
    word_hashes, word_counts = hash_words(texts)
    ngram_hashes = [word_hashes]
    for step in range(1, shingle_words):
        ngram_hashes.append(mix64(ngram_hashes[-1][:-1]) + word_hashes[step:])
    shingle_sets = []
    for start, count in zip(
        lengths_to_offsets(word_counts).tolist(), word_counts.tolist()
    ):
        length = max(1, min(count, shingle_words))
        shingles = np.sort(ngram_hashes[length - 1][start : start + count - length + 1])
        shingle_sets.append(shingles[find_run_starts(shingles)])
    return shingle_sets


def compute_minhash_samples(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return MinHash signatures of shape (n_sets, n_samples), hashing each permutation's minimum with its sample id."""
    sample_ids = np.arange(1, NUM_MINHASH_SAMPLES + 1, dtype=np.uint64)
    multipliers = mix64(sample_ids).astype(np.uint32) | np.uint32(1)
    signatures = np.full(
        (len(shingle_sets), NUM_MINHASH_SAMPLES), np.iinfo(np.uint32).max, np.uint32
    )
    for shingles, signature in zip(shingle_sets, signatures):
        hashes = shingles.astype(np.uint32)
        for start in range(0, len(hashes), _BATCH_SHINGLES):
            permuted = hashes[start : start + _BATCH_SHINGLES, None] * multipliers
            np.minimum(signature, permuted.min(axis=0), out=signature)
    return mix64(sample_ids << np.uint64(32) | signatures)


def compute_band_keys(samples: np.ndarray, filters: Filters) -> np.ndarray:
    """Return LSH keys of shape (n_sets, n_bands). Keys differ across bands because each sample hash includes its id."""
    return (
        samples[:, : filters.bands * filters.rows]
        .reshape(-1, filters.bands, filters.rows)
        .sum(axis=2)
    )


def build_odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Return one sketch per set, packed into 64-bit words. Each bit is the parity of the samples hashed to it."""
    bit_indices = (samples % np.uint64(SKETCH_BITS)).astype(
        np.intp
    ) + SKETCH_BITS * np.arange(len(samples))[:, None]
    counts = np.bincount(bit_indices.ravel(), minlength=len(samples) * SKETCH_BITS)
    return (
        np.packbits(counts.astype(np.uint8) & 1)
        .view(np.uint64)
        .reshape(-1, SKETCH_BITS // 64)
    )


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the number of differing bits for each pair of sketches."""
    return np.bitwise_count(left ^ right).sum(axis=-1)
