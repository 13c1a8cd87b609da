"""Pair the records of two tables that share a blocking key, however skewed the keys are.

The cost of a block is the product of its left and right row counts, which Spark cannot infer from
input sizes. Blocks are therefore counted first, and each large one is salted into a grid of cells: a
record is hashed to one bucket (lane) on its own side and replicated across the other side's buckets.
Every pair occurs in exactly one cell, and no cell holds more than a small fraction of the total work.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from samefirm.operators.cells import IS_LEFT_COL, Cells, iter_complete_cells
from samefirm.operators.skew import skewed_join
from samefirm.sources.checks import require_same_columns
from samefirm.sources.workspace import Lookup, stage

# Smaller buckets would add too much replication overhead; larger ones would strain task memory.
MIN_LANE_RECORDS = 128
MAX_LANE_RECORDS = 10_000

# Cells are hash-partitioned across tasks, so each task needs several to balance the load.
_CELLS_PER_TASK = 16
_WIDE_CELLS_PER_TASK = 2
_PAIRS_PER_TASK = 20_000_000
_RECORDS_PER_TASK = 1_000_000
_MAX_TASKS = 100_000
_PLACEMENT = ("_block", "_left_lane", "_right_lane")


class Blocks:
    """The blocks shared by two tables. Records with a null key are excluded.

    ``n_pairs`` is the total number of pairs across all blocks, and ``most_partners`` is the maximum
    number of right records paired with any left record.

    Rows should be distinct (a record ID ensures this), as exact duplicates hash to the same bucket.
    Both tables are read more than once, so stage them if they are expensive to compute.

    ``wide_bucket_size`` is for callers that search each cell instead of enumerating its pairs. Each
    bucket then holds up to that many records, and each task gets only a few cells.
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame,
        keys: Sequence[str],
        wide_bucket_size: int | None = None,
    ):
        if not keys:
            raise ValueError("At least one blocking column is needed")
        require_same_columns(left, right, keys)
        self.keys = keys
        self.schemas = left.schema, right.schema
        self._cell = [*_PLACEMENT, *keys]
        # Blocks are counted by key hash. A collision only makes two blocks share one grid.
        self._left, self._right = (
            side.dropna(subset=list(keys)).withColumns(
                {"_block": F.xxhash64(*keys), IS_LEFT_COL: F.lit(is_left)}
            )
            for side, is_left in ((left, True), (right, False))
        )
        self._both = self._left.unionByName(self._right, allowMissingColumns=True)
        count_exprs = (
            f"count_if({IS_LEFT_COL}) AS _left_size",
            f"count_if(NOT {IS_LEFT_COL}) AS _right_size",
        )
        sizes = self._both.groupBy("_block").agg(*map(F.expr, count_exprs))
        self._sizes = Lookup(sizes.filter("_left_size > 0 AND _right_size > 0"))
        self.n_pairs, n_records, self.most_partners = self._sizes.rows.selectExpr(
            "coalesce(sum(double(_left_size) * _right_size), 0)",
            "coalesce(sum(_left_size + _right_size), 0)",
            "coalesce(max(_right_size), 0)",
        ).first()

        max_bucket_size = MAX_LANE_RECORDS
        cells_per_task = _CELLS_PER_TASK
        pairs_per_task = _PAIRS_PER_TASK
        if wide_bucket_size:
            max_bucket_size = wide_bucket_size
            cells_per_task = _WIDE_CELLS_PER_TASK
            pairs_per_task = cells_per_task * max_bucket_size**2
        required_tasks = max(
            self.n_pairs / pairs_per_task, n_records / _RECORDS_PER_TASK, 1
        )
        parallelism = left.sparkSession.sparkContext.defaultParallelism
        self._tasks = parallelism * math.ceil(
            min(required_tasks, _MAX_TASKS) / parallelism
        )
        target_bucket_size = math.isqrt(
            int(self.n_pairs / self._tasks / cells_per_task)
        )
        self._lane_records = min(
            max(target_bucket_size, MIN_LANE_RECORDS), max_bucket_size
        )

    def pairs(self) -> DataFrame:
        """Inner join both sides on the blocking keys, distributing the work evenly across tasks."""
        left, right = (
            side.drop(IS_LEFT_COL) for side in self._placed(self._left, self._right)
        )
        return left.join(right.hint("merge"), self._cell).drop(*_PLACEMENT)

    def map_cells(
        self,
        func: Callable[[Cells], Iterator[pa.RecordBatch]],
        schema: StructType,
        cut_right: bool = True,
    ) -> DataFrame:
        """Apply ``func`` to batches of cells. The function is responsible for pairing the records.

        If ``cut_right`` is false, each cell holds the entire right side of its block, so a left
        record is processed with all its candidates at once. The left records per cell are then
        limited to one task's workload.
        """
        cell_keys = self._cell
        side_columns = [schema.names for schema in self.schemas]

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for cells in iter_complete_cells(batches, cell_keys, *side_columns):
                yield from func(cells)

        (partitioned_df,) = self._placed(self._both, cut_right=cut_right)
        return partitioned_df.sortWithinPartitions(*cell_keys).mapInArrow(
            map_partition, schema
        )

    def split(self, limit: int) -> tuple[list[DataFrame], list[DataFrame]]:
        """Return both sides of the blocks with at most ``limit`` right records, then of the rest."""
        oversized = Lookup(
            self._sizes.rows.filter(f"_right_size > {limit}").select("_block")
        )

        def filter_sides(how: str) -> list[DataFrame]:
            joined = (
                oversized.join_to(side, "_block", how)
                for side in (self._left, self._right)
            )
            return [side.drop("_block", IS_LEFT_COL) for side in joined]

        return filter_sides("left_anti"), filter_sides("left_semi")

    def _placed(self, *dfs: DataFrame, cut_right: bool = True) -> list[DataFrame]:
        # Broadcasting all block sizes drops records with no candidates before the shuffle. If there
        # are too many blocks to broadcast, look up only those that need splitting.
        sizes, how = self._sizes, "inner"
        if not sizes.is_small:
            large_blocks = sizes.rows.filter(
                f"greatest(_left_size, _right_size) > {self._lane_records}"
            )
            sizes, how = Lookup(large_blocks), "left"
        n_buckets_template = f"coalesce(ceil({{}} / {self._lane_records}), 1)"
        left_buckets, right_buckets = n_buckets_template.format(
            "_left_size"
        ), n_buckets_template.format("_right_size")
        if not cut_right:
            min_left_buckets = (
                f"ceil(_left_size * least(_right_size / {_PAIRS_PER_TASK}, 1))"
            )
            left_buckets, right_buckets = (
                f"greatest({left_buckets}, {min_left_buckets})",
                "1",
            )

        def partition_by_cell(records: DataFrame) -> DataFrame:
            replica_ids = (
                f"sequence(0, IF({IS_LEFT_COL}, {right_buckets}, {left_buckets}) - 1)"
            )
            return (
                sizes.join_to(records, "_block", how)
                .withColumn("_hash", F.xxhash64(*records.columns))
                .withColumn("_copy", F.expr(f"explode({replica_ids})"))
                .select(
                    *records.columns,
                    F.expr(
                        f"IF({IS_LEFT_COL}, pmod(_hash, {left_buckets}), _copy) AS _left_lane"
                    ),
                    F.expr(
                        f"IF({IS_LEFT_COL}, _copy, pmod(_hash, {right_buckets})) AS _right_lane"
                    ),
                )
                .repartition(self._tasks, *self._cell)
            )

        return [partition_by_cell(df) for df in dfs]


def block_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys``, keeping partitions balanced even when both sides are skewed."""
    return Blocks(left, right, keys).pairs()


def expand_to_copies(
    pairs: DataFrame, left: DataFrame, left_key: str, right: DataFrame, right_key: str
) -> DataFrame:
    """Expand key pairs into all record pairs with those keys, then drop the key columns."""
    with_left = stage(skewed_join(left, Lookup(pairs), [left_key]).drop(left_key))
    return block_join(with_left, right, [right_key]).drop(right_key)


def block_sizes(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_left``, ``n_right`` and ``n_pairs`` for each block on either side, without a join."""
    combined_df = left.select(*keys, F.lit(True).alias("on_left")).union(
        right.select(*keys, F.lit(False))
    )
    return (
        combined_df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            F.expr("count_if(on_left) AS n_left"),
            F.expr("count_if(NOT on_left) AS n_right"),
        )
        .selectExpr("*", "n_left * n_right AS n_pairs")
    )
