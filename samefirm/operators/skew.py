"""Join per-key values to a skewed table, where one key, or null, may hold a large share of rows.

Small lookups are broadcast. Otherwise the table's hot keys are salted: their rows are distributed
across many tasks and their lookup values are replicated to each. This does not rely on adaptive
query execution, which will not split a skewed partition if a later step reuses the partitioning.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from samefirm.sources.checks import require_same_columns
from samefirm.sources.workspace import Lookup, stage

ROWS_PER_SALT = 32_768
# This many key hashes take under 1 MiB, and any other key has under 1/65,536 of the rows.
_MAX_HOT_KEYS = 65_536


def skewed_join(
    df: DataFrame, values: Lookup, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a skew-aware inner, left, semi or anti join with ``df`` on the left."""
    return HotKeys(df, keys).join(df, values, how)


def with_group_totals(df: DataFrame, key: str, **totals: Column) -> DataFrame:
    """Append per-key aggregates with a single shuffle of the rows. Null keys form one group.

    The input is read more than once, so stage it if it is expensive to compute.
    """
    return HotKeys(df, [key]).with_totals(totals)


class HotKeys:
    """The most frequent keys of a table. Counts are computed lazily and cached."""

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self._table, self._keys = df, list(keys)

    def join(self, df: DataFrame, values: Lookup, how: str = "inner") -> DataFrame:
        """Run ``skewed_join`` on any ``df`` whose key distribution is similar to the table's."""
        if values.is_small or self._salt_counts is None:
            return values.join_to(df, self._keys, how)
        require_same_columns(df, values.rows, self._keys)
        n_salts = F.coalesce("_n_salts", F.lit(1))
        # Salting by partition ID also spreads exact duplicates, and is stable across task retries.
        salted = self._salted(df, F.spark_partition_id() % n_salts)
        replicated = self._salted(
            values.rows, F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return salted.join(replicated, [*self._keys, "_salt"], how).drop("_salt")

    def with_totals(self, totals: Mapping[str, Column]) -> DataFrame:
        """Append per-key aggregates, pre-aggregating hot keys and using a window for the rest."""
        if self._salt_counts is None:
            window = Window.partitionBy(*self._keys)
            return self._table.withColumns(
                {name: totals[name].over(window) for name in totals}
            )
        key = F.struct(*self._keys)
        is_hot = F.xxhash64(*self._keys) == F.col("_hot_key")
        hot_totals = stage(
            self._table.join(F.broadcast(self._salt_counts), is_hot, "left_semi")
            .groupBy(key.alias("_group"))
            .agg(
                F.struct(*(total.alias(name) for name, total in totals.items())).alias(
                    "_totals"
                )
            )
        )
        is_preaggregated, window = F.isnotnull("_totals"), Window.partitionBy(
            *self._keys, "_salt"
        )
        total_columns = {
            name: F.when(is_preaggregated, F.col("_totals")[name]).otherwise(
                total.over(window)
            )
            for name, total in totals.items()
        }
        return (
            self._table.join(F.broadcast(hot_totals), key == F.col("_group"), "left")
            .withColumn("_salt", F.when(is_preaggregated, F.spark_partition_id()))
            .withColumns(total_columns)
            .drop("_group", "_totals", "_salt")
        )

    @cached_property
    def _salt_counts(self) -> DataFrame | None:
        counts = self._table.groupBy(F.xxhash64(*self._keys).alias("_hot_key")).count()
        hot_keys = counts.filter(F.col("count") > ROWS_PER_SALT).orderBy(
            F.desc("count")
        )
        n_salts = F.ceil(F.col("count") / ROWS_PER_SALT).cast("int").alias("_n_salts")
        salt_counts = stage(hot_keys.limit(_MAX_HOT_KEYS).select("_hot_key", n_salts))
        return None if salt_counts.isEmpty() else salt_counts

    def _salted(self, side: DataFrame, salt: Column) -> DataFrame:
        is_hot = F.xxhash64(*self._keys) == F.col("_hot_key")
        with_salt_counts = side.join(F.broadcast(self._salt_counts), is_hot, "left")
        return with_salt_counts.withColumn("_salt", salt).drop("_hot_key", "_n_salts")
