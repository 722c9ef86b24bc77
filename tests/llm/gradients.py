"""Finite-difference checks for analytic gradients."""

from collections.abc import Callable

import numpy as np
import pytest


def assert_gradients(
    weights: list[np.ndarray], gradients: list[np.ndarray], loss_fn: Callable[[], float]
) -> None:
    """Assert that each weight array's gradient matches a central difference of the loss along a random direction."""
    rng, epsilon = np.random.default_rng(0), 1e-7
    for weight, gradient in zip(weights, gradients, strict=True):
        direction = rng.normal(size=weight.shape)
        weight += epsilon * direction
        loss_plus = loss_fn()
        weight -= 2 * epsilon * direction
        loss_minus = loss_fn()
        weight += epsilon * direction
        assert (loss_plus - loss_minus) / (2 * epsilon) == pytest.approx(
            (gradient * direction).sum(), rel=1e-4, abs=1e-7
        )
