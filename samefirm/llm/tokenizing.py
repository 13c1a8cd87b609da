"""Tokenize documents and split the token IDs into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from samefirm.functions.runs import offsets, concat_ranges
from samefirm.llm.tables import text_or_empty
from samefirm.llm.words import iter_text_batches, is_ascii_letter, pack, unpack

TOKEN_DTYPE = np.dtype("<u4")

_BYTES_PER_STEP = 4 * 1024 * 1024
_MAX_CACHE_BYTES = 48 * 1024 * 1024


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_file: str, max_tokens: int, eos_token_id: int
) -> DataFrame:
    """Return ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32).

    Each text is tokenized in full and followed by ``eos_token_id``, so a null or empty text yields
    one token. Only documents over ``max_tokens`` are split, with the remainder in the first piece.
    Rows are processed independently, even with null or duplicate IDs. Other columns are ignored,
    and empty input produces empty output. The ``tokenizers`` file is read on the driver and
    broadcast to the executors.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be at least 1")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    # Workers keep broadcast values between tasks, so the encoder and its word cache are reused.
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        state = broadcast_state.value
        if "encoder" not in state:
            # A task has one core, but the tokenizer defaults to one thread per core on the machine.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["encoder"] = Encoder(state["definition"])
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in iter_text_batches(batch["text"], _BYTES_PER_STEP):
                ids, counts = unpack(state["encoder"].encode(texts), TOKEN_DTYPE)
                ids = np.insert(ids, np.cumsum(counts), eos_token_id)
                yield _build_piece_batch(doc_ids, ids, counts + 1, max_tokens)
                doc_ids = doc_ids[len(texts) :]

    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    n_pieces = -(-counts // max_tokens)
    doc_idx = np.repeat(np.arange(len(counts)), n_pieces)
    piece_idx = concat_ranges(0, n_pieces)
    ends = counts[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * max_tokens
    starts = np.maximum(ends - max_tokens, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": pack(ids, ends - starts),
        }
    )


class Encoder:
    """A tokenizer that caches token IDs per word when doing so cannot change the output."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._goes_by_words = _goes_by_words(json.loads(definition))
        self._known_words = self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token IDs packed into one binary value."""
        if not self._goes_by_words:
            return self._encode_each(texts)
        data, sizes = unpack(texts)
        starts = _word_starts(data, sizes)
        words = pack(data, np.diff(starts, append=len(data))).dictionary_encode()
        ids, counts = unpack(
            self._recall(words.dictionary).take(words.indices), TOKEN_DTYPE
        )
        end_offsets = np.append(0, np.cumsum(counts))[
            np.searchsorted(starts, np.cumsum(sizes))
        ]
        return pack(ids, np.diff(end_offsets, prepend=0))

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the token IDs of distinct words, caching new ones while under the size limit."""
        input_indices = pc.index_in(self._known_words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null()] = pc.indices_nonzero(
            input_indices.is_valid()
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(misses)
        )
        ids = pa.concat_arrays(
            [self._known_ids, self._encode_each(misses.cast(pa.string()))]
        )
        if self._known_words.nbytes + ids.nbytes < _MAX_CACHE_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, misses]),
                ids,
            )
        return ids.take(cache_indices)

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        parts = [pa.array([], pa.binary())]
        for batch in iter_text_batches(texts):
            encoded = self._tokenizer.encode_batch_fast(
                batch.to_pylist(), add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encoded]
            parts.append(
                pack(
                    np.fromiter(chain.from_iterable(ids), TOKEN_DTYPE),
                    list(map(len, ids)),
                )
            )
        return pa.concat_arrays(parts)


def _word_starts(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return offsets where the byte-level pre-tokenizer always splits, regardless of context.

    These are whitespace after a visible character, a space before one, and a comma or period after
    a letter. Visible means printable ASCII, or a UTF-8 lead byte that cannot start whitespace.
    """
    prev_byte = np.roll(data, 1)
    byte = data
    next_byte = np.roll(data, -1)
    next_byte[np.cumsum(sizes[sizes > 0]) - 1] = 0
    is_start = (prev_byte - 33 < 94) & ((byte == ord(" ")) | (byte == ord("\n")))
    is_start |= (byte == ord(" ")) & (
        (next_byte - 33 < 94) | (next_byte - 0xC3 < 30) | (next_byte > 0xE3)
    )
    is_start |= is_ascii_letter(prev_byte) & ((byte == ord(",")) | (byte == ord(".")))
    is_start[offsets(sizes)[sizes > 0]] = True
    return np.flatnonzero(is_start)


def _goes_by_words(definition: dict) -> bool:
    """Check that the byte-level regex runs on raw text and no added token spans a word boundary."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    required_config = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    contents = pa.array([token["content"] for token in added_tokens], pa.string())
    return (
        definition["normalizer"] is None
        and required_config.items() <= pre_tokenizer.items()
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
        and not any(
            char.isspace() for token in added_tokens for char in token["content"]
        )
        and len(_word_starts(*unpack(contents))) == len(added_tokens)
    )
