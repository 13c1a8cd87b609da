"""Document quality classification with a byte-level convolutional network."""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from samefirm.llm import byte_network
from samefirm.llm.training import SampleLimit, Weights, fit_on_sample
from samefirm.llm.words import apply_text_udf


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    steps: int = 800,
    seed: int = 0,
    sample_limit: SampleLimit = SampleLimit(),
) -> Weights:
    """Train on a bounded sample of the documents that ``labels`` marks as good (1) or bad (0).

    Classes are weighted equally. With empty input or no valid labels, the model scores every
    text 0.5. See ``fit_on_sample`` for how invalid labels and duplicate rows are handled.
    """
    train_fn = partial(byte_network.train, steps=steps, seed=seed)
    return fit_on_sample(documents, labels, sample_limit, train_fn)


def quality_score(spark: SparkSession, model: Weights) -> Column:
    """Return the probability that ``text`` is good quality, independent of other columns and rows.

    Texts are never truncated, and identical texts get the same score. Null text is scored as an
    empty string. The broadcast model has fewer than 5,000 weights.
    """
    broadcast_model = spark.sparkContext.broadcast(model)
    return apply_text_udf(
        lambda texts: pa.array(byte_network.predict(broadcast_model.value, texts)),
        "double",
    )
