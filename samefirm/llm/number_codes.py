"""Compact binary codecs for integer lists, for shuffles dominated by integer data.

Spark's shuffle compression finds little redundancy in such data. Varint encoding (seven bits per
byte, no leading zeros) saves far more space when most values are small.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from samefirm.functions.runs import offsets
from samefirm.llm.words import pack, unpack

RaggedArray = tuple[np.ndarray, np.ndarray]


class Codec(NamedTuple):
    """Encoder and decoder between flat values with list lengths and one binary value per list."""

    pack: Callable[[np.ndarray, np.ndarray], pa.Array]
    unpack: Callable[[pa.Array | pa.ChunkedArray], RaggedArray]


def _pack_varints(numbers: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Encode as little-endian varints, using each byte's high bit as the continuation bit."""
    numbers, widths = numbers.astype(np.uint64), np.ones(len(numbers), np.uint8)
    for bits in range(7, int(numbers.max(initial=0)).bit_length(), 7):
        widths += numbers >= 1 << bits
    bounds = np.append(0, np.cumsum(widths, dtype=np.int64))
    data = np.empty(bounds[-1], np.uint8)
    positions = bounds[:-1]
    while len(positions):
        data[positions] = numbers.astype(np.uint8) | 128
        pending = np.flatnonzero(numbers > 127)
        positions = positions[pending] + 1
        numbers = numbers[pending] >> 7
    data[bounds[1:] - 1] &= 127
    return pack(data, np.diff(bounds[np.cumsum(counts)], prepend=0))


def _unpack_varints(values: pa.Array | pa.ChunkedArray) -> RaggedArray:
    data, sizes = unpack(values)
    last_bytes = np.flatnonzero(data < 128)
    numbers = data[last_bytes].astype(np.int64)
    widths = np.diff(last_bytes, prepend=-1)
    pending = np.flatnonzero(widths > 1)
    for lookback in range(1, widths.max(initial=0)):
        numbers[pending] = (
            numbers[pending] << 7 | data[last_bytes[pending] - lookback] & 127
        )
        pending = pending[widths[pending] > lookback + 1]
    return numbers, np.diff(np.searchsorted(last_bytes, np.cumsum(sizes)), prepend=0)


def _pack_pairs(pairs: np.ndarray, counts: np.ndarray) -> pa.Array:
    return _pack_varints(pairs.ravel(), 2 * counts)


def _unpack_pairs(values: pa.Array | pa.ChunkedArray) -> RaggedArray:
    numbers, counts = _unpack_varints(values)
    return numbers.reshape(-1, 2), counts // 2


def _pack_deltas(keys: np.ndarray, counts: np.ndarray) -> pa.Array:
    deltas = np.diff(keys, prepend=np.uint64(0))
    list_starts = offsets(counts)[counts > 0]
    deltas[list_starts] = keys[list_starts]
    return _pack_varints(deltas, counts)


def _unpack_deltas(values: pa.Array | pa.ChunkedArray) -> RaggedArray:
    deltas, counts = _unpack_varints(values)
    prefix_sums = np.append(np.uint64(0), np.cumsum(deltas.view(np.uint64)))
    return prefix_sums[1:] - np.repeat(prefix_sums[offsets(counts)], counts), counts


# Fixed-width encoding for arbitrary uint64 values.
HASH_CODEC = Codec(pack, partial(unpack, dtype=np.uint64))
# Delta encoding for uint64 values sorted in ascending order within each list.
DELTA_CODEC = Codec(_pack_deltas, _unpack_deltas)
# Varint encoding for mostly small, positive int64 values, as scalars or pairs.
VARINT_CODEC = Codec(_pack_varints, _unpack_varints)
VARINT_PAIR_CODEC = Codec(_pack_pairs, _unpack_pairs)
