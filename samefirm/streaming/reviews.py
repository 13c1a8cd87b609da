"""Streaming match quality metrics for the review queue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samefirm.operators.decisions import reaches_cutoff
from samefirm.operators.evaluation import confusion_counts, match_metrics
from samefirm.plans import pair_scores
from samefirm.plans.companies import DEFAULT_CUTOFF
from samefirm.sources import tables
from samefirm.sources.outputs import SnapshotTable
from samefirm.sources.workspace import output_folder
from samefirm.streaming.runner import process_available, utc_date


def stream_review_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    cutoff: float = DEFAULT_CUTOFF,
) -> DataFrame:
    """Track confusion counts and F1 at ``cutoff`` against the review labels, per UTC date.

    The state is one row per day, so no watermark is needed and late pairs are still counted.
    """
    source = tables.REVIEW_PAIRS
    pairs = source.stream_at(spark, source.location(data_dir), files_per_batch)
    *_, f1 = match_metrics()
    metrics = (
        pair_scores.with_scores(pairs)
        .withColumn("accepted", reaches_cutoff("scores_sum", cutoff))
        .groupBy(utc_date("queued_at").alias("queue_date"))
        .agg(F.count("*").alias("n_pairs"), *confusion_counts("is_match", "accepted"))
        .select("*", f1)
    )
    folder = output_folder(spark, output_dir, "stream_review_quality")
    daily_quality = SnapshotTable(
        spark, f"{folder}/daily_review_quality", metrics.schema
    )
    process_available(
        metrics,
        daily_quality.location,
        lambda df, _: daily_quality.replace(df),
        "complete",
    )
    return daily_quality.read()
