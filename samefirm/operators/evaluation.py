"""Evaluate scores and predictions against labels.

Every function first aggregates the pairs to a few counts, and accepts a ``weight`` column for rows
that represent multiple pairs. A ratio whose denominator is 0 is reported as 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Scores are ratios of small integers. Decimals avoid floating-point errors at bin boundaries.
_EXACT_SCORE = "decimal(18, 12)"


def _ratio(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0)"


def _class_metrics(tp: str, fp: str, misses: str) -> list[str]:
    return [
        _ratio(tp, f"{tp} + {fp}"),
        _ratio(tp, f"{tp} + {misses}"),
        _ratio(f"2 * {tp}", f"2 * {tp} + {fp} + {misses}"),
    ]


def match_metrics(misses: str = "fn") -> list[Column]:
    """Return ``precision``, ``recall`` and ``f1`` for the match class from confusion counts."""
    metrics = _class_metrics("tp", "fp", misses)
    return [
        F.expr(sql).alias(name)
        for sql, name in zip(metrics, ("precision", "recall", "f1"))
    ]


def confusion_counts(label: str, prediction: str, weight: str = "1") -> list[Column]:
    """Return ``tp``, ``fp``, ``fn`` and ``tn`` aggregates, ignoring values other than 0 and 1."""
    outcomes = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    return [
        F.expr(
            f"coalesce(sum(IF({label} = {actual} AND {prediction} = {predicted}, {weight}, 0)), 0)"
        ).alias(name)
        for name, (actual, predicted) in outcomes.items()
    ]


def classification_report(
    pairs: DataFrame,
    label: str,
    prediction: str,
    by: Sequence[str] = (),
    weight: str = "1",
) -> DataFrame:
    """Compute precision, recall, F1 and support per class and overall, for each ``by`` group."""
    counts_df = pairs.groupBy(*by).agg(*confusion_counts(label, prediction, weight))
    return report_from_counts(counts_df, by)


def report_from_counts(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Expand each row of confusion counts into five classification report rows.

    ``report_row`` is ``0``, ``1``, ``accuracy``, ``macro avg`` or ``weighted avg``.
    """
    total = "tp + fp + fn + tn"
    negative = _class_metrics("tn", "fn", "fp")
    positive = _class_metrics("tp", "fp", "fn")
    metric_pairs = list(zip(negative, positive))
    weighted = [
        _ratio(f"{n} * (tn + fp) + {p} * (tp + fn)", total) for n, p in metric_pairs
    ]
    rows = {
        "0": [*negative, "tn + fp"],
        "1": [*positive, "tp + fn"],
        "accuracy": [*[_ratio("tp + tn", total)] * 3, total],
        "macro avg": [*(f"({n} + {p}) / 2" for n, p in metric_pairs), total],
        "weighted avg": [*weighted, total],
    }
    stack_args = ", ".join(
        f"'{name}', {', '.join(values)}" for name, values in rows.items()
    )
    return counts_df.selectExpr(
        *by,
        f"stack({len(rows)}, {stack_args}) AS (report_row, precision, recall, f1, support)",
    )


def threshold_sweep(
    pairs: DataFrame, score: str, label: str, weight: str = "1", steps: int = 100
) -> DataFrame:
    """Compute confusion counts and metrics at each ``cutoff`` = ``step / steps`` from 0 to 1.

    A score equal to the cutoff is a match. ``is_best`` marks the lowest cutoff that maximizes F1.
    """
    last_step = (
        F.floor(F.col(score).cast(_EXACT_SCORE) * steps).cast("int").alias("last_step")
    )
    buckets_df = pairs.groupBy(last_step, label).agg(F.expr(f"sum({weight}) AS n"))
    # A zero-weight placeholder row keeps all cutoffs in the output when the input is empty.
    placeholder_df = pairs.sparkSession.sql("SELECT NULL, NULL, 0")
    f1_window = Window.orderBy(F.desc("f1"), "step")
    return (
        buckets_df.union(placeholder_df)
        .withColumn("step", F.expr(f"explode(sequence(0, {steps}))"))
        .groupBy("step")
        .agg(*confusion_counts(label, "int(last_step >= step)", "n"))
        .select("*", *match_metrics(), F.expr(f"step / {steps} AS cutoff"))
        .withColumn("is_best", F.row_number().over(f1_window) == 1)
    )


def best_cutoff(
    pairs: DataFrame, score: str, label: str, weight: str = "1", steps: int = 100
) -> float:
    """Return the lowest cutoff that maximizes F1 in ``threshold_sweep``."""
    return (
        threshold_sweep(pairs, score, label, weight, steps)
        .filter("is_best")
        .first()
        .cutoff
    )


def score_histogram(
    pairs: DataFrame, score: str, weight: str = "1", bins: int = 10
) -> DataFrame:
    """Count pairs in equal-width bins over the score range; the last includes its upper edge.

    If all scores are equal, the range is widened by 0.5 on each side. Empty if there are no scores.
    """
    counts_df = (
        pairs.dropna(subset=score)
        .groupBy(score)
        .agg(F.expr(f"sum({weight}) AS n"))
        .select(F.col(score).cast(_EXACT_SCORE).alias("value"), "n")
    )
    margin = "IF(min(value) OVER () = max(value) OVER (), 0.5, 0)"
    return (
        counts_df.selectExpr(
            "*",
            f"min(value) OVER () - {margin} AS low",
            f"max(value) OVER () + {margin} AS high",
        )
        .selectExpr(
            "*",
            f"least(((value - low) * {bins}) div (high - low) + 1, {bins}) AS own_bin",
            f"explode(sequence(1, {bins})) AS bin",
        )
        .groupBy("bin", "low", "high")
        .agg(F.expr("sum(IF(bin = own_bin, n, 0)) AS n_pairs"))
        .selectExpr(
            "bin",
            f"double(low + (high - low) * smallint(bin - 1) / {bins}) AS lower_edge",
            f"double(low + (high - low) * smallint(bin) / {bins}) AS upper_edge",
            "n_pairs",
        )
    )


def score_separation(
    pairs: DataFrame, score: str, label: str, by: Sequence[str]
) -> DataFrame:
    """Compute ``mean_match``, ``mean_nonmatch`` and ``auc`` for a low-cardinality score.

    The AUC is the probability that a match outscores a non-match, with ties counting as 0.5. It is
    computed from cumulative counts per score value, and is null unless both labels are present.
    """
    counts_df = pairs.groupBy(*by, score).agg(
        F.expr(f"double(count_if({label} = 1)) AS matches"),
        F.expr(f"double(count_if({label} = 0)) AS others"),
    )
    cumulative_nonmatches = F.sum("others").over(Window.partitionBy(*by).orderBy(score))
    return (
        counts_df.withColumn("beaten", cumulative_nonmatches - F.col("others") / 2)
        .groupBy(*by)
        .agg(
            F.expr(f"try_divide(sum({score} * matches), sum(matches)) AS mean_match"),
            F.expr(f"try_divide(sum({score} * others), sum(others)) AS mean_nonmatch"),
            F.expr(
                "try_divide(sum(matches * beaten), sum(matches) * sum(others)) AS auc"
            ),
        )
    )
