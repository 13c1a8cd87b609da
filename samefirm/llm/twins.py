"""Handle skew from rows with identical keys, which hash partitioning cannot spread across tasks.

A failed export can leave a third of a corpus with a null ID and the same error page as its text.
These hot keys are detected by a count that shuffles no text, and only their rows take the more
expensive skew-handling path.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from samefirm.operators.ranking import add_row_positions
from samefirm.operators.skew import HotKeys
from samefirm.sources.workspace import Lookup, stage

# Keys with at most this many rows can be processed in a single task.
MAX_DUPLICATES_PER_KEY = 16


def resample_by_plan(
    df: DataFrame, plan: DataFrame, key: list[str], target_count: Column
) -> DataFrame:
    """Drop or replicate rows until each key has ``target_count``, and flatten the ``row`` struct.

    ``plan`` has one row per input row, and ``target_count`` is an aggregate over each key's plan
    rows. That count is split evenly among the key's rows. Only keys whose count changes are looked
    up, so the input is shuffled at most once, and not at all if those keys can be broadcast.
    """
    counts = stage(
        plan.groupBy(key).agg(F.count("*").alias("n"), target_count.alias("wanted"))
    )
    repeat_counts = Lookup(
        counts.selectExpr(*key, "int(wanted div n) AS share").filter("share != 1")
    )
    remainders = Lookup(
        counts.selectExpr(*key, "wanted % n AS leftover").filter("leftover > 0")
    )
    hot_keys = HotKeys(plan, key)
    repeat_expr = F.explode(F.array_repeat(F.lit(0), F.coalesce("share", F.lit(1))))
    resampled_df = (
        hot_keys.join(df, repeat_counts, "left")
        .select("row", repeat_expr)
        .select("row.*")
    )
    if remainders.rows.isEmpty():
        return resampled_df
    candidates = stage(hot_keys.join(df, remainders))
    return resampled_df.union(
        HotDuplicateKeys(candidates, key)
        .numbered(candidates)
        .filter("twin < leftover")
        .select("row.*")
    )


class HotDuplicateKeys:
    """Keys with more than ``MAX_DUPLICATES_PER_KEY`` rows. The ``key`` columns must be non-null."""

    def __init__(self, df: DataFrame, key: list[str]):
        counts = df.groupBy(key).count()
        self._key = key
        self._crowded = Lookup(
            counts.filter(F.col("count") > MAX_DUPLICATES_PER_KEY).select(key)
        )
        self._are_few = self._crowded.rows.isEmpty()
        self._hot = HotKeys(df, key)

    def thinned(self, df: DataFrame) -> DataFrame:
        """Drop exact duplicate rows for hot keys only."""
        if self._are_few:
            return df
        regular_df, hot_df = self._split(df)
        return regular_df.unionByName(stage(hot_df.distinct()))

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add ``twin``, a zero-based row number within each key, in arbitrary order."""
        row_number = F.row_number().over(
            Window.partitionBy(self._key).orderBy(self._key)
        )
        duplicate_index = row_number.cast("long") - 1
        if self._are_few:
            return df.withColumn("twin", duplicate_index)
        regular_df, hot_df = self._split(df)
        indexed_df = stage(hot_df.withColumn("_place", F.monotonically_increasing_id()))
        hot_df = add_row_positions(indexed_df, self._key, ["_place"]).withColumnRenamed(
            "position", "twin"
        )
        return regular_df.withColumn("twin", duplicate_index).unionByName(
            hot_df.drop("_place")
        )

    def _split(self, df: DataFrame) -> list[DataFrame]:
        return [
            self._hot.join(df, self._crowded, how) for how in ("left_anti", "left_semi")
        ]
