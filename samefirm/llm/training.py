"""Fit a text classifier on a bounded, deterministic sample of the labelled documents."""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samefirm.llm.tables import text_or_empty
from samefirm.sources.workspace import stage, temporary_stages

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class SampleLimit:
    """Maximum documents and text bytes in a training sample. Each class gets up to half of both."""

    documents: int = 10_000
    text_bytes: int = 32 * 1024 * 1024


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_on_sample(
    documents: DataFrame,
    labels: DataFrame,
    sample_limit: SampleLimit,
    train_fn: Callable[[pa.Array, np.ndarray], Weights],
) -> Weights:
    """Run ``train_fn`` in a single task on untruncated texts and labels, and return its weights.

    ``labels`` has ``doc_id`` and ``label`` columns. Labels other than 0 and 1, and those with a
    null or unknown ID, are ignored. IDs are deduplicated by taking the maximum label and text.
    Documents are sampled in ID hash order, so the sample does not depend on partitioning or row
    order.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"text": pa.large_string(), "label": pa.int32(), "draw": pa.int64()}
        )
        table = pa.Table.from_batches(
            (b.cast(schema) for b in batches), schema
        ).sort_by("draw")
        weights = train_fn(table["text"].combine_chunks(), table["label"].to_numpy())
        yield pa.record_batch({"weights": [pickle.dumps(weights)]})

    with temporary_stages():
        candidates = stage(
            _sample_per_class(documents, labels, sample_limit.documents // 2)
        )
        sample = _apply_byte_budget(candidates, sample_limit.text_bytes // 2)
        model_rows = (
            sample.repartition(1).mapInArrow(fit_partition, "weights binary").collect()
        )
    if model_rows:
        return pickle.loads(model_rows[0].weights)
    return train_fn(pa.array([], pa.large_string()), np.zeros(0, np.int32))


def _sample_per_class(
    documents: DataFrame, labels: DataFrame, n_per_class: int
) -> DataFrame:
    valid_labels = (
        labels.select("doc_id", F.col("label").cast("int"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64("doc_id"))
    )
    negative, positive = (
        valid_labels.filter(F.col("label") == label).orderBy("draw").limit(n_per_class)
        for label in (0, 1)
    )
    return (
        documents.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(negative.union(positive)), "doc_id")
        .groupBy("label", "draw")
        .agg(F.max("text").alias("text"))
        .select("text", "label", "draw")
    )


def _apply_byte_budget(candidates: DataFrame, bytes_per_class: int) -> DataFrame:
    """Keep each text, in ``draw`` order, that fits within its class's remaining byte budget."""
    sizes = candidates.select("draw", "label", F.octet_length("text")).collect()
    remaining_bytes = [bytes_per_class, bytes_per_class]
    selected_hashes = []
    for id_hash, label, size in sorted(sizes):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_hashes.append(id_hash)
    selected = candidates.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(selected_hashes, pa.int64())})
    )
    return candidates.join(F.broadcast(selected), "draw").select(candidates.columns)
