"""Score a DataFrame of already joined record pairs, with one pair per row."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samefirm.functions.similarity import Scorer, exact_match

POINTS_PER_FIELD = 100


def add_scores(
    pairs: DataFrame,
    fuzzy: Mapping[str, tuple[str, str, Scorer]] | None = None,
    exact: Mapping[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """Append one ``<name>_score`` per comparison, without a shuffle.

    ``fuzzy`` maps a name to (left column, right column, scorer), with a scorer from
    ``functions.similarity`` or any other function of two columns. ``exact`` maps a name to two
    columns that score 1 if equal and 0 otherwise. If a name is in both, ``exact`` takes precedence.
    """
    comparisons = dict(fuzzy or {})
    comparisons.update(
        {name: (*cols[:2], exact_match) for name, cols in (exact or {}).items()}
    )
    return pairs.withColumns(
        {
            f"{name}_score": scorer(F.col(left_col), F.col(right_col))
            for name, (left_col, right_col, scorer) in comparisons.items()
        }
    )


def add_score_sum(
    pairs: DataFrame, fuzzy: Iterable[str], exact: Iterable[str]
) -> DataFrame:
    """Append ``points``, ``scores_sum`` (each field 0 to 1) and ``score_normalized`` (their mean).

    Integer points are summed and divided only once, so equal totals produce identical doubles and
    rounding cannot push a total that equals a cutoff below it.
    """
    terms = [f"`{name}_score`" for name in fuzzy]
    terms += [f"{POINTS_PER_FIELD} * `{name}_score`" for name in exact]
    return pairs.withColumn("points", F.expr(" + ".join(terms))).selectExpr(
        "*",
        f"points / {POINTS_PER_FIELD} AS scores_sum",
        f"points / {POINTS_PER_FIELD * len(terms)} AS score_normalized",
    )


def rescale_scores(
    pairs: DataFrame, fuzzy: Iterable[str], exact: Iterable[str]
) -> DataFrame:
    """Rescale the named scores to doubles in [0, 1] so fuzzy and exact ones have equal weight."""
    scales = {**dict.fromkeys(fuzzy, POINTS_PER_FIELD), **dict.fromkeys(exact, 1)}
    return pairs.withColumns(
        {
            f"{name}_score": F.expr(f"`{name}_score` / {scale}")
            for name, scale in scales.items()
        }
    )


def add_label(pairs: DataFrame, left_id: str, right_id: str) -> DataFrame:
    """Append ``label``: 1 if the business IDs match, 0 if they differ, null if either is null."""
    return pairs.withColumn("label", (F.col(left_id) == F.col(right_id)).cast("int"))
