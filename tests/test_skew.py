from collections import Counter

import pytest
from pyspark.sql import functions as F

from samefirm.operators import skew
from samefirm.operators.skew import skewed_join, with_group_totals
from samefirm.session import setting
from samefirm.sources.workspace import Lookup
from tests.support import physical_plan, rows
from tests.test_lost_executors import losing_shuffle_output


@pytest.fixture
def table(spark):
    """Return a skewed DataFrame whose keys are one-third 0, one-third null and one-third unique."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    return spark.range(0, 6000, 1, 24).selectExpr("id % 2 AS payload", key_expr)


def make_even_key_lookup(spark) -> Lookup:
    return Lookup(spark.range(0, 6000, 2).selectExpr("id AS key", "-id AS value"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, table, without_broadcasts, how):
    lookup = make_even_key_lookup(spark)
    salted = skewed_join(table, lookup, ["key"], how)
    unsalted = table.join(lookup.rows, "key", how)
    assert "_salt" in physical_plan(salted)
    assert salted.columns == unsalted.columns and rows(salted) == rows(unsalted)


def test_hot_and_null_keys_are_spread_across_partitions(
    spark, table, without_broadcasts
):
    joined_df = skewed_join(table, make_even_key_lookup(spark), ["key"], "left")
    with (
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.shuffle.partitions", "24"),
    ):
        row_counts = rows(joined_df.select(F.spark_partition_id(), "value"))
    partition_sizes = [
        sum(n for (pid, _), n in row_counts.items() if pid == i) for i in range(24)
    ]
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 1000


@pytest.mark.parametrize("rows_per_salt", [100, 10_000])
def test_group_totals_are_added_to_every_row_without_partition_skew(
    spark, table, monkeypatch, many_partitions, rows_per_salt
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", rows_per_salt)
    totals_df = with_group_totals(table, "key", n=F.count("*"), lowest=F.min("payload"))
    expected_df = table.selectExpr(
        "*", "IF(key > 0, 1, 2000)", "IF(key > 0, payload, 0)"
    )
    assert rows(totals_df) == rows(expected_df)
    with setting(spark, "spark.sql.shuffle.partitions", "24"):
        partition_rows = totals_df.select(F.spark_partition_id(), "n").collect()
    assert max(Counter(pid for pid, _ in partition_rows).values()) < 10 * rows_per_salt


def test_salted_join_recovers_from_lost_shuffle_output(
    spark, table, without_broadcasts
):
    lookup = make_even_key_lookup(spark)
    with losing_shuffle_output(spark):
        actual = rows(skewed_join(table.repartition(5, "key"), lookup, ["key"], "left"))
    assert actual == rows(table.join(lookup.rows, "key", "left"))


def test_small_lookup_is_broadcast_without_scanning_input(spark):
    unreadable_df = spark.range(1).select(
        F.raise_error("was read").cast("long").alias("key")
    )
    joined_df = skewed_join(unreadable_df, make_even_key_lookup(spark), ["key"])
    assert "BroadcastHashJoin" in physical_plan(joined_df)
