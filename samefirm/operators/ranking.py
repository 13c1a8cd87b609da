"""Row numbering within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from samefirm.functions.text import ColumnOrName
from samefirm.sources.workspace import Lookup, stage


def first_rows(
    rows: DataFrame, group: Sequence[str], order: Sequence[ColumnOrName], count: int
) -> DataFrame:
    """Return the top ``count`` rows per group. Spark applies limits up to 1,000 pre-shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return (
        rows.withColumn("_number", row_number)
        .filter(f"_number <= {count}")
        .drop("_number")
    )


def add_row_positions(
    rows: DataFrame, group: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Append ``position``, the zero-based row number within each group.

    A window would sort a whole group in one task. Here groups may span many range partitions:
    each partition numbers its own rows, then adds the group's row count from earlier partitions.
    The numbered rows are staged so that a retry cannot sample different partition bounds.
    """
    numbered_df = stage(
        rows.repartitionByRange(*group, *order)
        .sortWithinPartitions(*group, *order)
        .withColumns(
            {"_piece": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    stats_df = numbered_df.groupBy(*group, "_piece").agg(
        F.min("_row").alias("first"), F.count("*").alias("size")
    )
    n_prior = F.sum("size").over(Window.partitionBy(*group).orderBy("_piece")) - F.col(
        "size"
    )
    offsets = Lookup(
        stats_df.select(*group, "_piece", (n_prior - F.col("first")).alias("_shift"))
    )
    position = (F.col("_row") + F.col("_shift")).alias("position")
    return offsets.join_to(numbered_df, [*group, "_piece"]).select(
        *rows.columns, position
    )
