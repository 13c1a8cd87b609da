"""The cube method of balanced sampling (Deville and Tillé, 2004), for two balanced totals.

Each unit has a size and an inclusion probability. The flight phase runs a random walk on the
probabilities, preserving the expected unit count and expected total size, until at most two are
fractional. Every step has zero mean, so each unit's inclusion probability is preserved. The landing
phase rounds the remaining two.
"""

from itertools import product

import numpy as np

_WINDOW = 512
_EPSILON = 1e-9


def fly(sizes: np.ndarray, probs: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Run the flight phase, preserving both totals and leaving at most two probabilities fractional.

    Each step updates only a window of undecided units (Chauvet and Tillé, 2006). The window
    slides from the largest units to the smallest, so that small ones remain for the landing phase.
    """
    probs = probs.astype(float)
    by_size = np.argsort(-sizes, kind="stable")
    pending = by_size[_is_undecided(probs[by_size])]
    window = pending[:0]
    while len(window) + len(pending) > 2:
        n_new = _WINDOW - len(window)
        window = np.concatenate([window, pending[:n_new]])
        pending = pending[n_new:]
        updated = _random_step(
            probs[window], _null_direction(sizes[window]), rng.random()
        )
        probs[window] = updated
        window = window[_is_undecided(updated)]
    return probs


def _is_undecided(probs: np.ndarray) -> np.ndarray:
    return (probs > 0) & (probs < 1)


def _null_direction(sizes: np.ndarray) -> np.ndarray:
    """Project the first unit's basis vector onto the null space of the count and size constraints.

    If all other units have the same size, only they can move, so the second unit is used instead.
    """
    pivot = 0 if sizes[1] != sizes[-1] else 1
    centred = sizes - sizes.sum() / len(sizes)
    direction = centred * (-centred[pivot] / (centred @ centred or 1)) - 1 / len(sizes)
    direction[pivot] += 1
    return direction


def _random_step(probs: np.ndarray, direction: np.ndarray, draw: float) -> np.ndarray:
    """Step along or against ``direction`` to a face of the unit cube, with zero expected change."""
    rate_to_one = direction / (1 - probs)
    rate_to_zero = direction / probs
    forward = 1 / max(rate_to_one.max(), -rate_to_zero.min())
    backward = 1 / max(-rate_to_one.min(), rate_to_zero.max())
    updated = probs + direction * (
        forward if draw * (forward + backward) < backward else -backward
    )
    updated[updated < _EPSILON], updated[updated > 1 - _EPSILON] = 0, 1
    return updated


def run_landing_phase(sizes: np.ndarray, probs: np.ndarray) -> np.ndarray:
    """Round the few fractional probabilities, minimizing the error in total size, then in count."""
    undecided = np.flatnonzero(_is_undecided(probs))

    def compute_imbalance(candidate: tuple[int, ...]) -> tuple[float, float]:
        delta = candidate - probs[undecided]
        return round(abs(delta @ sizes[undecided]), 6), abs(delta.sum())

    rounded = probs.copy()
    rounded[undecided] = min(
        product((0, 1), repeat=len(undecided)), key=compute_imbalance
    )
    return rounded
