"""Pair a small table with a large one by blocking key, without shuffling the large one."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from samefirm.functions.runs import concat_ranges
from samefirm.operators.cells import Cells, cell_starts

# Push down up to this many values of the first key, so the scan can skip non-matching pages.
_MAX_PUSHED_KEYS = 200


class BroadcastBlocks:
    """A broadcast alternative to ``Blocks``. The caller must check that ``left`` is small.

    The left records are broadcast to the tasks that read the right side. A cell consists of a
    block's left records and those of its right records that are in the same Arrow batch.
    """

    def __init__(self, left: DataFrame, right: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.schemas = (left.schema, right.schema)
        self._left = left.dropna(subset=self.keys)
        self._right = right

    def map_cells(
        self, func: Callable[[Cells], Iterator[pa.RecordBatch]], schema: StructType
    ) -> DataFrame:
        """Apply ``func`` to batches of cells. It is responsible for pairing their records."""
        spark = self._right.sparkSession
        right = self._right
        right_columns = self._right.columns
        collected = self._left.toArrow().sort_by(
            [(key, "ascending") for key in self.keys]
        )
        if not len(collected):
            return spark.createDataFrame([], schema).limit(0)
        left = pa.concat_batches(collected.to_batches())

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                batch = batch.sort_by("_first")
                starts = cell_starts(batch, ["_first"])
                left_starts, n_left = (
                    batch[name].to_numpy()[starts] for name in ("_first", "_n_left")
                )
                left_rows = left.take(concat_ranges(left_starts, n_left))
                n_right = np.diff(starts, append=len(batch))
                yield from func(
                    Cells(left_rows, batch.select(right_columns), n_left, n_right)
                )

        block_starts = cell_starts(left, self.keys)
        spans = {
            "_first": block_starts,
            "_n_left": np.diff(block_starts, append=len(left)),
        }
        blocks = pa.table(
            {key: left[key].take(block_starts) for key in self.keys} | spans
        )
        if len(key_values := blocks[self.keys[0]].unique()) <= _MAX_PUSHED_KEYS:
            right = right.filter(F.col(self.keys[0]).isin(key_values.to_pylist()))
        right_with_spans = right.join(
            F.broadcast(spark.createDataFrame(blocks)), self.keys
        )
        return right_with_spans.mapInArrow(map_partition, schema)
