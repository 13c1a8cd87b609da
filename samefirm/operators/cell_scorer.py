"""Executor-side block scoring: compare the records in each cell and filter the pairs."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from samefirm.functions.subsequence import TextPairs
from samefirm.functions.token_sets import TokenSetPairs
from samefirm.operators.cells import Cells
from samefirm.operators.scoring import POINTS_PER_FIELD
from samefirm.operators.spec import MatchSpec

# Optional pair filter columns: the minimum points required by a left record, a value that excludes
# a pair when equal on both sides, and a sort key that excludes a pair when left > right.
MIN_POINTS_COL = "_floor"
EXCLUDE_COL = "_exclude"
ORDER = "_order"
SELECTOR_COLUMNS = (MIN_POINTS_COL, EXCLUDE_COL, ORDER)

# Pairs as row indices: entry k pairs left record i[k] with right record j[k].
Positions = np.ndarray
ScoredPositions = tuple[Positions, Positions, dict[str, np.ndarray]]
_PairFunction = Callable[[Positions, Positions], np.ndarray]


def value_column(name: str) -> str:
    """Return the name of the column that holds a field's prepared comparison value."""
    return f"_value_{name}"


class _FuzzyField(NamedTuple):
    """A fuzzy field's scoring function and a cheap upper bound on its points."""

    points: _PairFunction
    ceiling: _PairFunction = lambda i, _: np.full(len(i), POINTS_PER_FIELD)


def _build_fuzzy_field(scorer: str, left: pa.Array, right: pa.Array) -> _FuzzyField:
    if scorer == "token_set":
        return _FuzzyField(TokenSetPairs(left, right).ratio)
    text_pairs = TextPairs(left, right)
    if scorer == "partial_ratio":
        return _FuzzyField(text_pairs.partial_ratio)
    return _FuzzyField(text_pairs.ratio, text_pairs.ratio_ceiling)


@dataclass(frozen=True)
class CellScorer:
    """Scores pairs per cell. ``depth`` allows pruning to each left record's top-k totals."""

    spec: MatchSpec
    depth: int | None = None

    def score(self, cells: Cells) -> Iterator[ScoredPositions]:
        """Yield batches of the pairs that pass the filters, with their points columns."""

        def get_sides(column: str) -> tuple[pa.Array, pa.Array]:
            return cells.left[column], cells.right[column]

        exact = {
            name: build_equality_check(*get_sides(value_column(name)))
            for name in self.spec.exact
        }
        fuzzy = {
            name: _build_fuzzy_field(
                self.spec.scorer(name), *get_sides(value_column(name))
            )
            for name in self.spec.fuzzy
        }
        is_excluded = (
            build_equality_check(*get_sides(EXCLUDE_COL))
            if EXCLUDE_COL in cells.left.schema.names
            else None
        )
        min_points = (
            cells.left[MIN_POINTS_COL].to_numpy().copy()
            if MIN_POINTS_COL in cells.left.schema.names
            else None
        )
        match_points = np.int32(POINTS_PER_FIELD)

        for i, j in cells.pair_positions():
            if ORDER in cells.left.schema.names:
                left_order, right_order = (side.to_numpy() for side in get_sides(ORDER))
                in_order = left_order.take(i) <= right_order.take(j)
                i, j = i[in_order], j[in_order]
            if is_excluded:
                allowed = ~is_excluded(i, j)
                i, j = i[allowed], j[allowed]
            # Score cheap fields first, and prune a pair as soon as it cannot reach the minimum.
            points = {
                name: is_equal(i, j) * match_points for name, is_equal in exact.items()
            }
            pending = list(fuzzy.values())
            for name in fuzzy:
                i, j, points = self._prune((i, j, points), pending, min_points)
                points[name] = pending.pop(0).points(i, j)
            i, j, points = self._prune((i, j, points), pending, min_points)
            columns = {f"{name}_points": points[name] for name in self.spec.fields}
            yield i, j, columns | {"points": sum(points.values())}

    def _prune(
        self,
        pairs: ScoredPositions,
        pending: list[_FuzzyField],
        min_points: np.ndarray | None,
    ) -> ScoredPositions:
        """Keep the pairs that can still reach ``min_points`` with the ``pending`` fields."""
        i, j, points = pairs
        if min_points is None or not len(i):
            return pairs
        totals = sum(points.values(), np.zeros(len(i), np.int32))
        if self.depth:
            _update_min_points(min_points, i, totals, self.depth)
        points_needed = min_points.take(i) - totals
        keep = np.flatnonzero(points_needed <= POINTS_PER_FIELD * len(pending))
        upper_bound = sum(
            field.ceiling(i.take(keep), j.take(keep)) for field in pending
        )
        keep = keep[points_needed.take(keep) <= upper_bound]
        return (
            i.take(keep),
            j.take(keep),
            {name: pts.take(keep) for name, pts in points.items()},
        )


def build_equality_check(left: pa.Array, right: pa.Array) -> _PairFunction:
    """Build a vectorized predicate for ``left[i] == right[j]``. Nulls never match."""
    codes = pa.concat_arrays([left, right]).dictionary_encode().indices
    left_codes = codes[: len(left)].fill_null(-1).to_numpy()
    right_codes = codes[len(left) :].fill_null(-2).to_numpy()
    return lambda i, j: left_codes.take(i) == right_codes.take(j)


def _update_min_points(
    min_points: np.ndarray, i: Positions, totals: np.ndarray, depth: int
) -> None:
    """Raise each left record's minimum, in place, to its ``depth``-th highest distinct total."""
    starts = np.flatnonzero(np.diff(i, prepend=-1))
    best = np.maximum.reduceat(totals, starts)
    for _ in range(depth - 1):
        totals = np.where(
            totals < np.repeat(best, np.diff(starts, append=len(i))), totals, 0
        )
        best = np.maximum.reduceat(totals, starts)
    min_points[i[starts]] = np.maximum(min_points[i[starts]], best)
