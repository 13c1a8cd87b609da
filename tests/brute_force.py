"""Slow and obvious versions of the scorers and matchers, to check the real ones against."""

import re

import numpy as np

from samefirm.operators.spec import MatchSpec


def lcs_length(left: str, right: str) -> int:
    above = [0] * (len(right) + 1)
    for letter in left:
        row = [0]
        for at, other in enumerate(right):
            row.append(
                above[at] + 1 if letter == other else max(above[at + 1], row[at])
            )
        above = row
    return above[-1]


def ratio(left: str | None, right: str | None) -> int:
    if left is None or right is None:
        return 0
    if left == right:
        return 100
    return round(100 * (2 * lcs_length(left, right) / (len(left) + len(right))))


def partial_ratio(left: str | None, right: str | None) -> int:
    if not left or not right:
        return ratio(left, right)
    shorter, longer = sorted((left, right), key=len)
    return max(
        ratio(shorter, longer[at : at + len(shorter)]) for at in range(len(longer))
    )


def tokens(text: str) -> list[str]:
    return sorted(
        word.lower() for word in re.findall(r"\w+", re.sub("[\x80-\xff]", "", text))
    )


def token_sort(left: str | None, right: str | None) -> int:
    if left is None or right is None:
        return 0
    return ratio(" ".join(tokens(left)), " ".join(tokens(right)))


def token_set(left: str | None, right: str | None) -> int:
    ours = set(tokens(left or ""))
    theirs = set(tokens(right or ""))
    if not ours or not theirs:
        return 0
    rests = ((), ours - theirs, theirs - ours)
    shared, one, other = (
        " ".join(sorted(ours & theirs) + sorted(rest)) for rest in rests
    )
    return max(ratio(shared, one), ratio(shared, other), ratio(one, other))


def score_blocked_pairs(
    left: list[dict], right: list[dict], spec: MatchSpec
) -> list[tuple]:
    """(left record, right record, points) for every pair that shares a block."""

    def agree(one: dict, other: dict, column: str) -> bool:
        return one[column] is not None and one[column] == other[column]

    def fuzzy(one: dict, other: dict, name: str) -> int:
        scorers = {f.__name__: f for f in (ratio, partial_ratio, token_sort, token_set)}
        return scorers[spec.scorer(name)](
            one[spec.fuzzy[name]], other[spec.fuzzy[name]]
        )

    return [
        (
            one,
            other,
            sum(fuzzy(one, other, name) for name in spec.fuzzy)
            + sum(100 * agree(one, other, column) for column in spec.exact.values()),
        )
        for one in left
        for other in right
        if all(agree(one, other, column) for column in spec.block)
    ]


def greedy_assignment(pairs: list[tuple]) -> list[tuple]:
    """The chosen ones among (left ID, right ID, score)."""
    chosen = []
    for pair in sorted(pairs, key=lambda pair: (-pair[2], pair[0], pair[1])):
        if all(pair[0] != earlier[0] and pair[1] != earlier[1] for earlier in chosen):
            chosen.append(pair)
    return chosen


def fit_logistic_newton(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights, then intercept, for summed log loss plus half the squared weights, by Newton."""
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    solution = np.zeros(design.shape[1])
    for _ in range(50):
        probability = 1 / (1 + np.exp(-design @ solution))
        gradient = design.T @ (probability - labels) + penalty @ solution
        hessian = (design.T * (probability * (1 - probability))) @ design + penalty
        solution -= np.linalg.solve(hessian, gradient)
    return solution
