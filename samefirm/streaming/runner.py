"""Shared streaming helpers: micro-batch execution, deduplication and UTC date conversion."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from samefirm.sources.workspace import stage, temporary_stages

_SECONDS_PER_DAY = 86_400

# Deduplication state outgrows the heap, so keep it in RocksDB with changelog checkpointing.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = threading.Lock()


def process_available(
    stream: DataFrame,
    table_location: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` with each new micro-batch and its ID until the stream has caught up.

    Spark replays the last batch after a failure, so ``process_batch`` must be idempotent. Each
    batch is staged first, so its stateful operators run exactly once however often it is read. It
    is read back in the caller's session, because the stream's session disables adaptive execution.
    """
    spark = stream.sparkSession

    def stage_and_process(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_stages():
            process_batch(stage(batch_df, read_with=spark), batch_id)

    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with _query_start_lock, _use_default_settings(
        spark, _ROCKSDB_STATE_SETTINGS | shuffle_settings
    ):
        query = (
            stream.writeStream.foreachBatch(stage_and_process)
            .outputMode(output_mode)
            .option("checkpointLocation", f"{table_location}/_checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Drop exact duplicates, identified by ``key``. There is no watermark, so state never expires.

    Spark shuffles every duplicate to its key's state store. Deduplicating within each Arrow batch
    first prevents a burst of redeliveries from overloading one task.
    """

    @F.pandas_udf(BooleanType())
    def is_duplicate(keys: pd.Series) -> pd.Series:
        return keys.duplicated()

    return stream.where(~is_duplicate.asNondeterministic()(key)).dropDuplicates([key])


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
