"""Deduplicate change feeds and diff table snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(
    changes_df: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``. Hot keys are reduced before the shuffle."""
    value_columns = [column for column in changes_df.columns if column != key]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order)).alias("newest")
    return changes_df.groupBy(key).agg(latest).select(key, "newest.*")


def get_changed_rows(
    stored_df: DataFrame, incoming_df: DataFrame, key: str
) -> DataFrame:
    """Return new or modified incoming rows, with ``change`` set to ``inserted`` or ``updated``."""
    values = F.struct(*(column for column in incoming_df.columns if column != key))
    change_type = F.when(F.isnull("_stored"), "inserted").otherwise("updated")
    return (
        incoming_df.join(stored_df.select(key, values.alias("_stored")), key, "left")
        .filter(~F.equal_null(values, "_stored"))
        .select(*incoming_df.columns, change_type.alias("change"))
    )


def diff_links(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], score: str
) -> DataFrame:
    """Return the ``added``, ``removed`` and ``rescored`` links with their old and new scores."""
    old_col, new_col = f"old_{score}", f"new_{score}"
    change_type = (
        F.when(F.isnull(old_col), "added")
        .when(F.isnull(new_col), "removed")
        .otherwise("rescored")
    )
    return (
        old_df.select(*keys, F.col(score).alias(old_col))
        .join(new_df.select(*keys, F.col(score).alias(new_col)), list(keys), "full")
        .filter(~F.equal_null(old_col, new_col))
        .select(*keys, change_type.alias("change"), old_col, new_col)
    )
