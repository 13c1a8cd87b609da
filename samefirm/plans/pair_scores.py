"""Scoring jobs for the review queue, a table in which each row holds both records of a pair."""

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession

from samefirm.functions import numbers, similarity, text
from samefirm.operators import cleaning, scoring
from samefirm.sources import tables

_CLEANERS = {
    "name": text.clean_company_name,
    "street": text.clean_street,
    "city": text.normalize_text,
    "phone": numbers.clean_phone,
    "postal": numbers.clean_postal_code,
}

FUZZY_COMPARISONS = {
    "name": ("name_1_clean", "name_2_clean", similarity.token_sort_ratio),
    "street": ("street_1_clean", "street_2_clean", similarity.token_sort_ratio),
}
EXACT_COMPARISONS = {
    "city": ("city_1_clean", "city_2_clean"),
    "phone": ("phone_1_clean", "phone_2_clean"),
    "postalcode": ("postal_1_clean", "postal_2_clean"),
}


@cache
def _build_clean_field_exprs() -> dict[str, Column]:
    return {
        f"{field}_{side}_clean": clean(f"{field}_{side}")
        for field, clean in _CLEANERS.items()
        for side in (1, 2)
    }


def with_clean_pair_fields(pairs: DataFrame) -> DataFrame:
    """Add ``<field>_1_clean`` and ``<field>_2_clean`` for the five comparison fields."""
    return pairs.withColumns(_build_clean_field_exprs())


def with_scores(
    pairs: DataFrame,
    fuzzy: Mapping[str, tuple[str, str, similarity.Scorer]] = FUZZY_COMPARISONS,
    exact: Mapping[str, tuple[str, str]] = EXACT_COMPARISONS,
) -> DataFrame:
    """Clean raw pairs and add per-field, total and mean scores. Supports streaming DataFrames."""
    scored = scoring.add_scores(with_clean_pair_fields(pairs), fuzzy, exact)
    return scoring.add_score_sum(
        scored, [name for name in fuzzy if name not in exact], exact
    )


def with_features(pairs: DataFrame) -> DataFrame:
    """Apply ``with_scores`` and rescale all five scores to [0, 1]."""
    return scoring.rescale_scores(
        with_scores(pairs), FUZZY_COMPARISONS, EXACT_COMPARISONS
    )


def read_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw review queue."""
    return tables.REVIEW_PAIRS.read(spark, data_dir, spread=True)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the queued pairs and drop those with a missing field in either record."""
    cleaned = with_clean_pair_fields(read_pairs(spark, data_dir))
    return cleaning.drop_incomplete(cleaned, _build_clean_field_exprs()).select(
        "pair_id", *_build_clean_field_exprs()
    )


def score_pairs(
    spark: SparkSession,
    data_dir: str,
    fuzzy: Mapping[str, tuple[str, str, similarity.Scorer]] = FUZZY_COMPARISONS,
    exact: Mapping[str, tuple[str, str]] = EXACT_COMPARISONS,
) -> DataFrame:
    """Clean the queued pairs and return their fuzzy, exact, total and mean scores."""
    score_columns = [f"{name}_score" for name in {**fuzzy, **exact}]
    scored = with_scores(read_pairs(spark, data_dir), fuzzy, exact)
    return scored.select("pair_id", *score_columns, "scores_sum", "score_normalized")


def score_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each queued pair's exact-match scores for the cleaned city, phone and postal code."""
    return score_pairs(spark, data_dir, fuzzy={}).drop("scores_sum", "score_normalized")


def rescale_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each queued pair's five scores, rescaled to [0, 1] for use as model features."""
    features = [f"{name}_score" for name in (*FUZZY_COMPARISONS, *EXACT_COMPARISONS)]
    return with_features(read_pairs(spark, data_dir)).select("pair_id", *features)


def sum_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each queued pair's total score, from 0 to 5."""
    return score_pairs(spark, data_dir).select("pair_id", "scores_sum")


def normalize_score_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each queued pair's mean score, from 0 to 1, for comparison with a tuned cutoff."""
    return score_pairs(spark, data_dir).select("pair_id", "score_normalized")


def _score_raw_text(
    spark: SparkSession, data_dir: str, scorer: similarity.Scorer
) -> DataFrame:
    fuzzy = {
        field: (f"{field}_1", f"{field}_2", scorer) for field in ("name", "street")
    }
    scored = scoring.add_scores(read_pairs(spark, data_dir), fuzzy)
    return scored.select("pair_id", "name_score", "street_score")


def score_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score raw names and streets by whole-string similarity, 0 to 100."""
    return _score_raw_text(spark, data_dir, similarity.ratio)


def score_partial_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score raw names and streets by best substring similarity, 0 to 100."""
    return _score_raw_text(spark, data_dir, similarity.partial_ratio)


def score_token_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score raw names and streets by similarity that ignores token order, 0 to 100."""
    return _score_raw_text(spark, data_dir, similarity.token_sort_ratio)


def score_token_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score raw names and streets by token set similarity, 0 to 100.

    Ignores token order, duplicate tokens, and extra tokens when only one side has them.
    """
    return _score_raw_text(spark, data_dir, similarity.token_set_ratio)


def trigram_overlap(left: str, right: str) -> float:
    """Return the case-insensitive Jaccard similarity of two strings' character trigrams."""
    left_trigrams, right_trigrams = (
        {value[i : i + 3] for i in range(len(value) - 2)}
        for value in (left.lower(), right.lower())
    )
    return len(left_trigrams & right_trigrams) / (
        len(left_trigrams | right_trigrams) or 1
    )


def score_custom(
    spark: SparkSession,
    data_dir: str,
    scorer: Callable[[str, str], float] = trigram_overlap,
) -> DataFrame:
    """Score raw names and streets with any two-argument Python function."""
    return _score_raw_text(spark, data_dir, similarity.python_scorer(scorer))
