"""Blocking and comparison settings for matching two tables of records."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samefirm.functions.similarity import FUZZY_SCORERS
from samefirm.operators.scoring import POINTS_PER_FIELD


@dataclass(frozen=True)
class MatchSpec:
    """The blocking columns and the compared fields. Both tables use the same column names.

    ``fuzzy`` and ``exact`` map score names to columns. A fuzzy field scores 0 to 100 points using
    its scorer in ``scorers``, which defaults to ``token_sort``. An exact field scores 100 points
    if the values are equal. Nulls score 0.
    """

    block: tuple[str, ...]
    fuzzy: Mapping[str, str]
    exact: Mapping[str, str]
    scorers: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for name, scorer in self.scorers.items():
            if name not in self.fuzzy or scorer not in FUZZY_SCORERS:
                raise ValueError(f"Cannot score {name!r} by {scorer!r}")

    def scorer(self, name: str) -> str:
        """Return the name of a fuzzy field's scorer."""
        return self.scorers.get(name, "token_sort")

    def scored_by(self, **scorers: str) -> "MatchSpec":
        """Return a copy of this spec with the given fuzzy field scorers overridden."""
        return replace(self, scorers={**self.scorers, **scorers})

    @property
    def fields(self) -> dict[str, str]:
        return {**self.fuzzy, **self.exact}

    @property
    def columns(self) -> list[str]:
        """All distinct columns used for blocking or comparison."""
        return list(dict.fromkeys([*self.block, *self.fields.values()]))

    @property
    def max_points(self) -> int:
        return POINTS_PER_FIELD * len(self.fields)

    @property
    def point_columns(self) -> list[str]:
        return [f"{name}_points" for name in self.fields]

    @property
    def score_columns(self) -> list[str]:
        return [f"{name}_score" for name in self.fields]

    def blocked_on(self, *columns: str) -> "MatchSpec":
        """Return a copy of this spec with different blocking columns."""
        return replace(self, block=columns)

    def with_scores(self, pairs: DataFrame) -> DataFrame:
        """Derive per-field scores (0 to 1), ``scores_sum`` and ``score_normalized`` from points."""
        return pairs.selectExpr(
            "*",
            *(
                f"`{name}_points` / {POINTS_PER_FIELD} AS `{name}_score`"
                for name in self.fields
            ),
            f"points / {POINTS_PER_FIELD} AS scores_sum",
            f"points / {self.max_points} AS score_normalized",
        )


def scores_sum(points_expr: str = "points", alias: str = "scores_sum") -> Column:
    """Convert integer points to the user-facing score sum, where each field contributes 0 to 1."""
    return F.expr(f"{points_expr} / {POINTS_PER_FIELD}").alias(alias)


def points_needed(cutoff: float) -> int:
    """Return the minimum integer points that meet a cutoff on the score sum."""
    return math.ceil(round(cutoff * POINTS_PER_FIELD, 6))
