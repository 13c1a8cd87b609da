"""Executor side of ``Blocks.map_cells``: a cogroup that processes many small groups per batch."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from samefirm.functions.runs import offsets, concat_ranges, split_by_weight

IS_LEFT_COL = "_is_left"
# Optional salt on both sides, used only to distribute rows across cells. Deduplication ignores it.
SALT_COL = "_spread"

_PAIRS_PER_STEP = 262_144


@dataclass(frozen=True)
class Cells:
    """The records of consecutive cells, with per-cell row counts for each side."""

    left: pa.RecordBatch
    right: pa.RecordBatch
    n_left: np.ndarray
    n_right: np.ndarray

    def pair_positions(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of all pairs, in bounded batches that never split a left record."""
        right_starts = np.repeat(offsets(self.n_right), self.n_left)
        n_pairs = np.repeat(self.n_right, self.n_left)
        left_indices = np.flatnonzero(n_pairs)
        for idx in split_by_weight(
            left_indices, n_pairs[left_indices], _PAIRS_PER_STEP
        ):
            yield np.repeat(idx, n_pairs[idx]), concat_ranges(
                right_starts[idx], n_pairs[idx]
            )

    def one_by_one(self) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
        """Yield the left and right records of each cell, skipping cells with an empty side."""
        spans = (zip(offsets(sizes), sizes) for sizes in (self.n_left, self.n_right))
        for left_span, right_span in zip(*spans):
            if left_span[1] and right_span[1]:
                yield self.left.slice(*left_span), self.right.slice(*right_span)

    def without_repeats(self) -> "Cells":
        """Drop ``SALT_COL`` and deduplicate the records within each cell."""
        left, n_left = _deduplicate_rows(self.left.drop_columns(SALT_COL), self.n_left)
        right, n_right = _deduplicate_rows(
            self.right.drop_columns(SALT_COL), self.n_right
        )
        return Cells(left, right, n_left, n_right)


def _deduplicate_rows(
    batch: pa.RecordBatch, sizes: np.ndarray
) -> tuple[pa.RecordBatch, np.ndarray]:
    cell_ids = np.repeat(np.arange(len(sizes)), sizes)
    table = pa.table(batch).append_column("_cell", [cell_ids])
    indexed = table.append_column("_at", [np.arange(len(batch))])
    first_rows = indexed.group_by(table.column_names, use_threads=False).aggregate(
        [("_at", "min")]
    )
    unique_indices = np.sort(first_rows["_at_min"].to_numpy())
    return batch.take(unique_indices), np.bincount(
        cell_ids[unique_indices], minlength=len(sizes)
    )


def iter_complete_cells(
    batches: Iterator[pa.RecordBatch],
    keys: Sequence[str],
    left_columns: Sequence[str],
    right_columns: Sequence[str],
) -> Iterator[Cells]:
    """Regroup batches sorted by the cell ``keys`` so that no cell is split across batches."""

    def build_cells(chunks: list[pa.RecordBatch]) -> Cells:
        rows = pa.concat_batches(chunks)
        starts = cell_starts(rows, keys)
        is_left = rows[IS_LEFT_COL].to_numpy(zero_copy_only=False)
        return Cells(
            rows.select(left_columns).filter(is_left),
            rows.select(right_columns).filter(~is_left),
            *(
                np.add.reduceat(mask, starts, dtype=np.int64)
                for mask in (is_left, ~is_left)
            ),
        )

    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        if last_start := cell_starts(batch, keys)[-1]:
            yield build_cells([*buffer, batch[:last_start]])
            buffer = []
        buffer.append(batch[last_start:])
    if buffer:
        yield build_cells(buffer)


def cell_starts(rows: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return each cell's start index: row 0 and every row where one of the ``keys`` changes."""
    changes = [
        pc.not_equal(rows[c][1:], rows[c][:-1]).to_numpy(zero_copy_only=False)
        for c in keys
    ]
    return np.flatnonzero(np.append(True, np.any(changes, axis=0)))
