"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

Two word n-gram models are fitted with the same order, smoothing and vocabulary: a target model on
the target documents and a background model on all documents. A document with a lower loss under
the target model resembles the target.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samefirm.functions.runs import concat_ranges
from samefirm.llm.shards import PartialAggregate, map_with_totals
from samefirm.llm.tables import text_or_empty
from samefirm.llm.vocabulary import (
    SUM_COUNTS,
    MAX_COMMON_WORDS,
    RARE,
    TOKEN_BITS,
    TOKENS_PER_SHARD,
    Vocabulary,
    count_keys,
    unpack_texts,
)
from samefirm.llm.words import hash_uint64

_HASHED_KEY_FLAG = np.uint64(1 << 63)
_SCORES_SCHEMA = "doc_id long, in_target boolean, n_tokens long, target_loss double, background_loss double"


def cross_entropy_difference(
    documents: DataFrame,
    in_target: Column,
    order: int = 2,
    prior_strength: float = 1000.0,
    min_count: int = 2,
    broadcast_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Return both models' losses in bits per token, and their difference ``score``, for each row.

    Lower scores are closer to the target. ``in_target`` flags the target rows; null is treated as
    false.

    The vocabulary contains words that occur at least ``min_count`` times in the target; all others
    map to a single unknown token. Up to ``broadcast_words`` vocabulary words are broadcast and the
    rest are looked up, which affects the query plan but not the scores. Each order is smoothed
    towards the next lower order with ``prior_strength`` pseudo-counts (MacKay and Peto, 1995).
    Counts are leave-one-out, so a token does not inflate its own probability.

    Every text has an end-of-text token, which is the only token of a null or empty text. Duplicate
    rows are counted each time. With no target rows, all words are unknown and scores reflect only
    length. Texts are never truncated, null IDs are kept, other columns are ignored, and empty input
    produces empty output.
    """
    if order not in (2, 3):
        raise ValueError("order must be 2 or 3")
    texts = documents.select(
        F.col("doc_id").cast("long"),
        F.coalesce(in_target, F.lit(False)).alias("in_target"),
        text_or_empty().alias("text"),
    )
    vocabulary = Vocabulary(texts, min_count, broadcast_words)
    count_ngrams = partial(
        _count_shard_ngrams,
        token_counts=vocabulary.token_counts,
        vocabulary_size=vocabulary.size,
        order=order,
        prior=prior_strength,
    )
    encoded = vocabulary.encoded_texts()
    row_hash = F.col("row_hash")
    n_shards = vocabulary.n_tokens * (order - 1) // TOKENS_PER_SHARD
    losses = map_with_totals(
        encoded, row_hash, n_shards, count_ngrams, SUM_COUNTS, _SCORES_SCHEMA
    )
    return losses.withColumn("score", F.col("target_loss") - F.col("background_loss"))


def _ngram_keys(
    tokens: np.ndarray, rare_hashes: np.ndarray, end_positions: list[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield the keys of the n-grams ending at ``end_positions``, for each order n >= 2.

    A key is the n-gram's bit-packed token IDs. No token ID is 0, so different orders cannot
    collide. Rare words have no ID of their own, so n-grams containing one are hashed instead and
    flagged with the top bit.
    """
    is_rare = tokens == RARE
    symbols = tokens.astype(np.uint64)
    symbols[is_rare] = rare_hashes
    for n, end in enumerate(end_positions, start=2):
        keys = sum(symbols[end - lag] << TOKEN_BITS * lag for lag in range(n))
        rare_idx = np.flatnonzero(
            np.any([is_rare[end - lag] for lag in range(n)], axis=0)
        )
        hashes = np.full(len(rare_idx), n, np.uint64)
        for lag in range(n):
            hashes = hash_uint64(hash_uint64(hashes) + symbols[end[rare_idx] - lag])
        keys[rare_idx] = hashes | _HASHED_KEY_FLAG
        yield keys


def _count_shard_ngrams(
    shard: pa.Table,
    token_counts: Broadcast,
    vocabulary_size: int,
    order: int,
    prior: float,
) -> PartialAggregate:
    """Count the shard's n-grams (n >= 2) for the target and background models."""
    tokens, lengths, rare_words = unpack_texts(shard)
    in_target = np.repeat(shard["in_target"].to_numpy(), lengths)
    end_positions = [
        np.flatnonzero(concat_ranges(0, lengths) >= lag) for lag in range(1, order)
    ]
    keys = np.concatenate(list(_ngram_keys(tokens, rare_words["hash"], end_positions)))
    unique_keys, counts, key_indices = count_keys(
        keys, in_target[np.concatenate(end_positions)]
    )
    key_indices = np.split(
        key_indices, np.cumsum([len(part) for part in end_positions])
    )

    def compute_loss(
        model_idx: int, ngram_counts: np.ndarray, own_counts: np.ndarray
    ) -> np.ndarray:
        word_counts = token_counts.value[:, model_idx]
        observed = word_counts[tokens]
        observed[tokens == RARE] = rare_words["counts"][:, model_idx]
        observed -= own_counts
        probs = (observed + 1) / (word_counts.sum() - own_counts + vocabulary_size)
        for end, key_idx in zip(end_positions, key_indices):
            context_counts = observed[end - 1]
            observed[end] = ngram_counts[key_idx, model_idx] - own_counts[end]
            probs[end] = (observed[end] + prior * probs[end]) / (context_counts + prior)
        text_idx = np.repeat(np.arange(len(shard)), lengths - 1)
        return np.bincount(text_idx, -np.log2(probs[end_positions[0]])) / (lengths - 1)

    def score_shard(totals: np.ndarray) -> pa.Table:
        return pa.table(
            {
                "doc_id": shard["doc_id"],
                "in_target": shard["in_target"],
                "n_tokens": lengths - 1,
                "target_loss": compute_loss(0, totals, in_target),
                "background_loss": compute_loss(1, totals, np.ones_like(in_target)),
            }
        )

    return PartialAggregate(unique_keys, counts, score_shard)
