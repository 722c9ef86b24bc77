"""Shared training utilities: label cleaning, bounded sampling and an optimizer."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from seatwise.llm.columns import temp_column_name

_HASH_BUCKETS = 1 << 52


def get_consistent_labels(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """Return one (id, label) row per id. Drop null ids, labels other than 0 and 1, and ids with conflicting labels."""
    normalized = labels.select(
        col(id_col).alias("id"), col(label_col).cast("int").alias("label")
    )
    return (
        normalized.filter(col("id").isNotNull() & col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(col("label") == col("highest"))
        .drop("highest")
    )


def hash_to_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a pseudorandom value in [0, 1) that is deterministic across task retries."""
    return pmod(xxhash64(lit("sample"), *keys), lit(_HASH_BUCKETS)) / _HASH_BUCKETS


def sample_at_most(df: DataFrame, max_rows: int, *keys: Column | str) -> DataFrame:
    """Uniformly sample up to `max_rows` rows. Prefiltering keeps the final sort close to that size."""
    rand_col = temp_column_name("draw")
    fraction = (1.2 * max_rows + 50) / max(df.count(), 1)
    return (
        df.withColumn(rand_col, hash_to_uniform(*keys))
        .filter(col(rand_col) < fraction)
        .orderBy(rand_col)
        .limit(max_rows)
        .drop(rand_col)
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """In-place Adam optimizer (Kingma and Ba, 2015) whose learning rate decays linearly to zero over `steps`.

    `decay` is the weight decay: it shrinks all weights towards zero, which suppresses uninformative features.
    """

    def __init__(
        self, weights: list[np.ndarray], rate: float, steps: int, decay: float = 0.0
    ):
        self._weights = weights
        self._rate = rate
        self._steps = steps
        self._decay = decay
        self._means = [np.zeros_like(weight) for weight in weights]
        self._squares = [np.zeros_like(weight) for weight in weights]
        self._taken = 0

    def step(self, gradients: list[np.ndarray]) -> None:
        """Apply one optimization step to the weights."""
        rate = self._rate * (1 - self._taken / self._steps)
        decay_factor = 1 - rate * self._decay
        self._taken += 1
        rate *= (1 - 0.999**self._taken) ** 0.5 / (1 - 0.9**self._taken)
        for weight, first_moment, second_moment, gradient in zip(
            self._weights, self._means, self._squares, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weight *= decay_factor
            weight -= rate * first_moment / (np.sqrt(second_moment) + 1e-8)
