"""Compact text sketches for pruning most dissimilar pairs without a full comparison."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from samefirm.functions.runs import code_points
from samefirm.functions.text import ColumnOrName


def letter_parity(text: ColumnOrName) -> Column:
    """Compute the ``parity_bits`` sketch of a non-null text column."""

    @F.arrow_udf(LongType())
    def sketch(texts: pa.Array) -> pa.Array:
        lengths = pc.utf8_length(texts).to_numpy()
        return pa.array(parity_bits(code_points(texts), lengths).view(np.int64))

    return sketch(text)


def parity_bits(chars: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit sketch for each text in a flat array, flipping one bit per character.

    The bit depends on the character and its occurrence count, not its position. The Hamming
    distance between two sketches is therefore a lower bound on the texts' indel distance.
    """
    n_bins, max_count = 96, 255
    text_idx = np.repeat(np.arange(len(lengths)), lengths)
    counts = np.bincount(
        text_idx * n_bins + chars % n_bins, None, len(lengths) * n_bins
    )
    bits = (
        _splitmix64(np.arange(n_bins * (max_count + 1), dtype=np.uint64)).reshape(
            n_bins, -1
        )
        % 64
    )
    prefix_xor = np.bitwise_xor.accumulate(1 << bits, axis=1)
    bin_parity = prefix_xor[
        np.arange(n_bins), np.minimum(counts.reshape(-1, n_bins), max_count)
    ]
    return np.bitwise_xor.reduce(bin_parity, axis=1)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer (Steele et al., 2014)."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)
