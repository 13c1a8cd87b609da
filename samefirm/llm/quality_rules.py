"""Reject documents whose text statistics are outliers for their language and source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samefirm.llm.robust_covariance import RobustCovariance, chi_square_quantile
from samefirm.llm.text_statistics import text_statistics
from samefirm.sources.workspace import stage


def apply_quality_rules(
    documents: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    inlier_probability: float = 0.999,
) -> DataFrame:
    """Return ``doc_id``, ``text_statistics`` and quality flags for each input row.

    ``base_failed`` flags texts that are too short or too repetitive, including null and empty ones.
    The rest are used to fit a robust covariance estimate per ``lang`` and ``source``, with null
    treated as a regular grouping value. ``distance`` is the squared Mahalanobis distance under that
    estimate. ``kept`` is true if the text passes the base rules and its distance is within the
    chi-square quantile for ``inlier_probability``.

    Duplicate rows all count, and identical texts in a group get the same flags. Groups of one or
    two documents are too small for outlier detection, so their documents are kept. Texts are never
    truncated, other columns are ignored, and empty input produces empty output.
    """
    group_key = F.struct("lang", "source").alias("origin")
    stats_df = documents.select(
        "doc_id", group_key, F.inline(F.array(text_statistics()))
    )
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < max(min_words, 1)) | too_repetitive
    features = _features()
    features_df = stage(stats_df.withColumns({"base_failed": base_failed, **features}))

    covariance = RobustCovariance(
        features_df.filter("NOT base_failed"), "origin", list(features)
    )
    is_inlier = F.col("distance") <= chi_square_quantile(
        inlier_probability, len(features)
    )
    return covariance.with_distance(features_df).select(
        *stats_df.drop("origin", "n_lines").columns,
        "base_failed",
        (~F.col("base_failed") & is_inlier).alias("kept"),
        "n_lines",
        F.when(~F.col("base_failed"), F.col("distance")).alias("distance"),
    )


def _features() -> dict[str, Column]:
    """Transform the statistics to be roughly normal, in units of a negligible difference.

    Document length is excluded so that unusually long documents are not penalized.
    """

    def arcsine_transform(numerator: str, denominator: str) -> Column:
        return F.asin(F.sqrt(F.try_divide(numerator, denominator)))

    return {
        "word_length": F.log(F.try_divide("word_chars", "n_words")) / 0.08,
        "symbols": arcsine_transform("n_symbols", "word_chars") / 0.04,
        "repeated_lines": arcsine_transform("n_dup_lines", "n_lines") / 0.2,
        "repeated_words": arcsine_transform("n_repeat_words", "n_words") / 0.2,
    }
