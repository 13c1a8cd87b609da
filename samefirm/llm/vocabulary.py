"""Build the vocabulary shared by the target and background language models, and tokenize texts.

The vocabulary has no size limit and includes every word that is frequent enough in the target. Common
words get token IDs and are broadcast. If the broadcast limit is exceeded, the remaining words are
treated as rare: each shard looks them up through a shuffle, and each text stores their hashes and
counts alongside its tokens.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samefirm.functions.runs import offsets
from samefirm.llm.number_codes import DELTA_CODEC, VARINT_CODEC, VARINT_PAIR_CODEC
from samefirm.llm.shards import Reducer, PartialAggregate, map_with_totals
from samefirm.llm.words import iter_text_batches, normalized_words, pack, unpack
from samefirm.sources.workspace import release_staged, stage

TOKEN_BITS = 21
BOUNDARY = 1
RARE = 2
UNKNOWN = 3
_FIRST_COMMON = 4
MAX_COMMON_WORDS = (1 << TOKEN_BITS) - _FIRST_COMMON
TOKENS_PER_SHARD = 1_000_000

# Counts are (target, background) pairs, where the background is the whole corpus.
SUM_COUNTS = Reducer(
    np.add.reduceat,
    keys=DELTA_CODEC,
    values=VARINT_PAIR_CODEC,
    totals=VARINT_PAIR_CODEC,
)
RARE_WORD_DTYPE = np.dtype([("hash", "u8"), ("counts", "2i8")])

_BYTES_PER_COUNT = 8 * 1024 * 1024
_ENCODED_SCHEMA = "doc_id long, in_target boolean, tokens binary, rare_words binary"


class Vocabulary:
    """The words that occur at least ``min_count`` times in the ``in_target`` rows of ``texts``.

    ``size`` includes the unknown and boundary tokens. ``token_counts`` is a broadcast of each
    token's target and background counts, and ``n_tokens`` is the corpus length. At most
    ``max_common`` words are broadcast, at 24 bytes each, which never exceeds 48 MiB.
    """

    def __init__(
        self, texts: DataFrame, min_count: int, max_common: int = MAX_COMMON_WORDS
    ):
        if not 0 <= max_common <= MAX_COMMON_WORDS:
            raise ValueError(f"From 0 to {MAX_COMMON_WORDS} words can be broadcast")
        sum_exprs = [F.sum(name).alias(name) for name in ("target", "background")]
        token_type = F.when(F.isnull("word"), BOUNDARY).when(
            F.col("target") >= min_count, RARE
        )
        partial_counts = texts.mapInArrow(
            _count_words, "word long, target long, background long"
        )
        counts = stage(partial_counts.groupBy("word").agg(*sum_exprs))
        counts = counts.withColumn("kind", token_type.otherwise(UNKNOWN))

        totals = np.zeros((_FIRST_COMMON, 3), np.int64)
        for token, *total in (
            counts.groupBy("kind").agg(*sum_exprs, F.count("*")).collect()
        ):
            totals[token] = total
        _, n_known_tokens, n_words = totals[RARE].tolist()
        self._has_rare_words = n_words > max_common
        # At most max_common words can have a count above this threshold.
        rare_threshold = (
            n_known_tokens // (max_common + 1) if self._has_rare_words else 0
        )
        common_words = counts.where(
            (F.col("kind") == RARE) & (F.col("background") > rare_threshold)
        )
        sort_keys = [("background", "descending"), ("word", "ascending")]
        common_words = common_words.drop("kind").toArrow().sort_by(sort_keys)
        common_counts = np.column_stack(
            [common_words["target"], common_words["background"]]
        )
        token_counts = np.vstack([totals[:, :2], common_counts])
        token_counts[RARE] -= common_counts.sum(axis=0)

        broadcast = texts.sparkSession.sparkContext.broadcast
        self._texts, self._min_count = texts, min_count
        self._common = broadcast(common_words["word"].to_numpy())
        self.token_counts = broadcast(token_counts)
        self.size = n_words + 2
        self.n_tokens = int(totals[:, 1].sum())

    def encoded_texts(self) -> DataFrame:
        """Encode each text as ``tokens``, with a boundary token at each end.

        Each rare token has a ``RARE_WORD_DTYPE`` entry in ``rare_words``. ``row_hash`` differs even
        between duplicate rows. It is materialized to storage, so task retries cannot change it.
        """
        fallback_token = RARE if self._has_rare_words else UNKNOWN
        encode = partial(_encode, common=self._common, others=fallback_token)
        row_hash = F.xxhash64(F.monotonically_increasing_id())
        encoded_df = stage(
            self._texts.mapInArrow(encode, _ENCODED_SCHEMA).withColumn(
                "row_hash", row_hash
            )
        )
        if not self._has_rare_words:
            return encoded_df
        count_rare_words = partial(_count_shard_rare_words, min_count=self._min_count)
        n_shards = self.n_tokens // TOKENS_PER_SHARD
        schema = encoded_df.schema.toDDL()
        resolved_df = stage(
            map_with_totals(
                encoded_df,
                F.col("row_hash"),
                n_shards,
                count_rare_words,
                SUM_COUNTS,
                schema,
            )
        )
        release_staged(encoded_df)
        return resolved_df


def unpack_texts(encoded: pa.Table) -> tuple[np.ndarray, ...]:
    """Return the flattened tokens, per-text token counts and rare words of encoded texts."""
    return (
        *VARINT_CODEC.unpack(encoded["tokens"]),
        unpack(encoded["rare_words"], RARE_WORD_DTYPE)[0],
    )


def count_keys(keys: np.ndarray, in_target: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the unique keys, their target and background counts, and the inverse indices."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    counts = np.empty((len(unique_keys), 2), np.uint32)
    for model_index, key_indices in enumerate((inverse[in_target], inverse)):
        counts[:, model_index] = np.bincount(key_indices, minlength=len(unique_keys))
    return unique_keys, counts, inverse


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    batch_results = [
        (words.hashes(), words.counts)
        for words in map(normalized_words, iter_text_batches(texts))
    ]
    hashes, counts = map(np.concatenate, zip(*batch_results))
    return hashes.view(np.int64), counts


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts. A null word represents the end-of-text boundary."""
    for batch in batches:
        for is_target in (True, False):
            texts = batch["text"].filter(
                batch["in_target"].to_numpy(False) == is_target
            )
            for text_batch in iter_text_batches(texts, _BYTES_PER_COUNT):
                words, counts = np.unique(
                    _word_hashes(text_batch)[0], return_counts=True
                )
                words = pa.concat_arrays([pa.array(words), pa.nulls(1, pa.int64())])
                counts = np.append(counts, len(text_batch))
                names = ["word", "target", "background"]
                yield pa.record_batch([words, counts * is_target, counts], names)


def _encode(
    batches: Iterator[pa.RecordBatch], common: Broadcast, others: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize texts, mapping words outside ``common`` to ``others``. Rare word counts are set later."""
    vocab_index = pd.Index(common.value)
    for batch in batches:
        for texts in iter_text_batches(batch["text"]):
            hashes, n_words = _word_hashes(texts)
            word_indices = vocab_index.get_indexer(hashes)
            tokens = np.where(word_indices < 0, others, word_indices + _FIRST_COMMON)
            rare_words = np.zeros(np.count_nonzero(tokens == RARE), RARE_WORD_DTYPE)
            rare_words["hash"] = hashes[tokens == RARE]
            tokens = np.insert(
                tokens, np.append(offsets(n_words), np.cumsum(n_words)), BOUNDARY
            )
            passthrough_cols = {
                name: batch[name][: len(texts)] for name in ("doc_id", "in_target")
            }
            yield pa.record_batch(
                passthrough_cols | _pack_texts(tokens, n_words + 2, rare_words)
            )
            batch = batch[len(texts) :]


def _count_shard_rare_words(shard: pa.Table, min_count: int) -> PartialAggregate:
    """Count a shard's non-broadcast words. Global totals then classify each as rare or unknown."""
    tokens, lengths, rare_words = unpack_texts(shard)
    rare_indices = np.flatnonzero(tokens == RARE)
    in_target = np.repeat(shard["in_target"].to_numpy(), lengths)[rare_indices]
    unique_hashes, counts, inverse = count_keys(rare_words["hash"], in_target)

    def apply_totals(totals: np.ndarray) -> pa.Table:
        resolved_tokens = tokens.copy()
        resolved_words = rare_words.copy()
        resolved_words["counts"] = totals[inverse]
        is_known = resolved_words["counts"][:, 0] >= min_count
        resolved_tokens[rare_indices[~is_known]] = UNKNOWN
        columns = dict(zip(shard.column_names, shard.columns))
        return pa.table(
            columns | _pack_texts(resolved_tokens, lengths, resolved_words[is_known])
        ).drop("shard")

    return PartialAggregate(unique_hashes, counts, apply_totals)


def _pack_texts(
    tokens: np.ndarray, lengths: np.ndarray, rare_words: np.ndarray
) -> dict[str, pa.Array]:
    n_rare = np.diff(
        np.searchsorted(np.flatnonzero(tokens == RARE), np.cumsum(lengths)), prepend=0
    )
    return {
        "tokens": VARINT_CODEC.pack(tokens, lengths),
        "rare_words": pack(rare_words, n_rare),
    }
