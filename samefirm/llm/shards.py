"""Corpus-wide aggregation for keys that are too numerous to broadcast and too skewed to join on.

Documents are hash-partitioned into shards of a few megabytes. Each shard emits one partial
aggregate per key, the partials are merged by key, and the totals are sent back to the originating
shards. Even a hot key found in a third of all documents is shuffled only once per shard, and no
single task receives all of its occurrences.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from samefirm.llm.number_codes import HASH_CODEC, Codec
from samefirm.llm.words import run_starts, hash_uint64

# A task processes its groups sequentially, so capping the task count does not increase memory use.
_MAX_TASKS = 100_000


class PartialAggregate(NamedTuple):
    """A shard's distinct 64-bit keys, their values, and a callback that builds rows from totals."""

    keys: np.ndarray
    values: np.ndarray
    finish: Callable[[np.ndarray], pa.Table]


class Reducer(NamedTuple):
    """A per-key reduce function and the codecs used to shuffle its keys, values and totals.

    ``function`` takes values sorted by key and each key's start offset, and returns per-key totals.
    """

    function: Callable[[np.ndarray, np.ndarray], np.ndarray]
    keys: Codec = HASH_CODEC
    values: Codec = HASH_CODEC
    totals: Codec = HASH_CODEC


def repartition_and_group(
    df: DataFrame, n_groups: int, *keys: str, per_task: int = 4
) -> GroupedData:
    """Group for an expensive Python UDF, scaling the partition count with the number of groups."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(min(n_groups, n_cores), min(n_groups // per_task, _MAX_TASKS), 1)
    return df.repartition(n_tasks, *keys).groupBy(*keys)


def map_with_totals(
    df: DataFrame,
    row_hash: Column,
    n_shards: int,
    aggregate_shard: Callable[[pa.Table], PartialAggregate],
    reducer: Reducer,
    schema: str,
) -> DataFrame:
    """Map each shard to output rows using the corpus-wide totals of its keys.

    ``aggregate_shard`` is called twice per shard and must return the same keys in the same order
    each time. Both calls reuse the same shuffle of ``df``.
    """
    n_shards = max(n_shards, 2 * df.sparkSession.sparkContext.defaultParallelism)

    def sort_by_bucket(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        buckets = (hash_uint64(keys) % n_shards).astype(np.min_scalar_type(n_shards))
        order = np.argsort(buckets, kind="stable")
        return order, buckets[order]

    def emit_partials(shard: pa.Table) -> pa.Table:
        keys, values, _ = aggregate_shard(shard)
        order, buckets = sort_by_bucket(keys)
        starts = run_starts(buckets)
        counts = np.diff(starts, append=len(keys))
        return pa.table(
            {
                "shard": pa.repeat(shard["shard"][0], len(starts)),
                "bucket": buckets[starts].astype(np.int64),
                "keys": reducer.keys.pack(keys[order], counts),
                "values": reducer.values.pack(values.take(order, axis=0), counts),
            }
        )

    def reduce_bucket(bucket: pa.Table) -> pa.Table:
        keys, counts = reducer.keys.unpack(bucket["keys"])
        order = np.argsort(keys)
        starts = run_starts(keys[order])
        values, _ = reducer.values.unpack(bucket["values"])
        totals = reducer.function(values.take(order, axis=0), starts)
        key_indices = np.empty_like(order)
        key_indices[order] = np.repeat(
            np.arange(len(starts)), np.diff(starts, append=len(keys))
        )
        packed_totals = reducer.totals.pack(totals.take(key_indices, axis=0), counts)
        return bucket.select(["shard", "bucket"]).append_column("totals", packed_totals)

    def finalize_shard(shard: pa.Table, shard_totals: pa.Table) -> pa.Table:
        keys, _, build_rows = aggregate_shard(shard)
        totals, _ = reducer.totals.unpack(shard_totals.sort_by("bucket")["totals"])
        inverse_order = np.empty(len(keys), np.int64)
        inverse_order[sort_by_bucket(keys)[0]] = np.arange(len(keys))
        return build_rows(totals.take(inverse_order, axis=0))

    shards = repartition_and_group(
        df.withColumn("shard", F.pmod(row_hash, F.lit(n_shards))), n_shards, "shard"
    )
    partials = shards.applyInArrow(
        emit_partials, "shard long, bucket long, keys binary, values binary"
    )
    buckets = repartition_and_group(partials, n_shards, "bucket")
    reduced = buckets.applyInArrow(
        reduce_bucket, "shard long, bucket long, totals binary"
    )
    return shards.cogroup(
        repartition_and_group(reduced, n_shards, "shard")
    ).applyInArrow(finalize_shard, schema)
