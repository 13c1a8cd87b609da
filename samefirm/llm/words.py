"""Vectorized word tokenization, representing words as offsets into a flat UTF-8 byte array."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from samefirm.functions.runs import offsets, concat_ranges, split_by_weight
from samefirm.llm.tables import text_or_empty

# Sized so that a batch's intermediate arrays fit in the CPU cache.
_BYTES_PER_STEP = 256 * 1024
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply a vectorized function to the ``text`` column, treating nulls as empty strings."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(batch) for batch in iter_text_batches(texts)])

    return F.arrow_udf(apply, return_type)(text_or_empty())


def iter_text_batches(
    texts: pa.Array, batch_bytes: int = _BYTES_PER_STEP
) -> Iterator[pa.Array]:
    """Yield consecutive batches of about ``batch_bytes`` each, without splitting any text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 64
    for row_indices in split_by_weight(np.arange(len(texts)), sizes, batch_bytes):
        yield texts.slice(row_indices[0], len(row_indices))


def unpack(
    values: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return string or binary values as a flat ``dtype`` array, plus the item count of each value."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, byte_offsets, data = values.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[values.offset :][
        : len(values) + 1
    ]
    items = np.frombuffer(
        memoryview(data or b"")[byte_offsets[0] : byte_offsets[-1]], dtype
    )
    return items, np.diff(byte_offsets) // np.dtype(dtype).itemsize


def pack(items: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack a flat array into binary values of ``counts[i]`` items each. The inverse of ``unpack``."""
    item_bytes = items.nbytes // max(len(items), 1)
    byte_offsets = np.append(0, np.cumsum(counts, dtype=np.int64)) * item_bytes
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(items.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(counts), buffers).cast(
        pa.binary()
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers."""
    for shift in (32, 29):
        values = (values ^ values >> shift) * _GOLDEN_RATIO
    return values ^ values >> 32


@dataclass(frozen=True)
class WordSpans:
    """Word offsets into ``data``, the concatenated bytes of the newline-terminated texts."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte chunks."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return hash_uint64(
                uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]
            )

        hashes = hash_chunks(self.starts, self.ends)
        long_word_indices = np.flatnonzero(self.ends - self.starts > 8)
        n_tail_chunks = (
            self.ends[long_word_indices] - self.starts[long_word_indices] - 1
        ) // 8
        word_indices = np.repeat(long_word_indices, n_tail_chunks)
        chunk_indices = concat_ranges(1, n_tail_chunks)
        tail_hashes = hash_chunks(
            self.starts[word_indices] + 8 * chunk_indices, self.ends[word_indices]
        ) + chunk_indices.astype(np.uint64)
        hashes[long_word_indices] += np.add.reduceat(
            hash_uint64(tail_hashes), offsets(n_tail_chunks)
        )
        return hashes


def split_on_whitespace(texts: pa.Array) -> WordSpans:
    """Split texts into words on ASCII whitespace."""
    return _split(texts, is_not_space)


def normalized_words(texts: pa.Array) -> WordSpans:
    """Lowercase texts and split them into alphanumeric words."""
    return _split(pc.utf8_lower(texts), _is_alphanumeric)


def is_not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are not ASCII whitespace (space, or tab through carriage return)."""
    return (data != 32) & (data - 9 > 4)


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes in A-Z or a-z."""
    return (data | 32) - ord("a") < 26


def _is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of alphanumeric bytes.

    All non-ASCII characters count, except Latin-1 symbols and general and CJK punctuation.
    """
    mask = is_ascii_letter(data) | (data - ord("0") < 10) | (data > 127)
    lead_offsets = np.flatnonzero((data == 0xC2) | (data - 0xE2 < 2))
    prefixes = data[lead_offsets].astype(np.int32) << 8 | data[lead_offsets + 1]
    two_byte_starts = lead_offsets[data[lead_offsets] == 0xC2]
    three_byte_starts = lead_offsets[np.isin(prefixes, (0xE280, 0xE281, 0xE380))]
    mask[two_byte_starts[:, None] + np.arange(2)] = False
    mask[three_byte_starts[:, None] + np.arange(3)] = False
    return mask


def _split(
    texts: pa.Array, is_word_byte: Callable[[np.ndarray], np.ndarray]
) -> WordSpans:
    data, sizes = unpack(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
    )
    boundaries = np.flatnonzero(np.diff(is_word_byte(data), prepend=False))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    return WordSpans(
        data,
        starts,
        ends,
        np.diff(np.searchsorted(starts, np.cumsum(sizes)), prepend=0),
    )
