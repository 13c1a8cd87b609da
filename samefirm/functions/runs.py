"""NumPy helpers for ragged arrays: variable-length segments stored in one flat array."""

import numpy as np
import pyarrow as pa


def offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment."""
    return np.cumsum(counts) - counts


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    return np.arange(counts.sum()) + np.repeat(starts - offsets(counts), counts)


def split_by_weight(
    items: np.ndarray, weights: np.ndarray, target_weight: int
) -> list[np.ndarray]:
    """Split items into contiguous, non-empty chunks of roughly ``target_weight`` each."""
    if not len(items):
        return []
    return np.split(
        items, np.flatnonzero(np.diff(offsets(weights) // target_weight)) + 1
    )


def code_points(strings: pa.Array) -> np.ndarray:
    """Return the Unicode code points of all strings as a flat array, one segment per string."""
    joined = "".join(strings.to_numpy(zero_copy_only=False))
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32)
