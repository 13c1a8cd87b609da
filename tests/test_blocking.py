import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from samefirm.operators.blocking import Blocks, block_join
from samefirm.operators.ranking import add_row_positions
from samefirm.plans.candidates import block_candidates
from samefirm.plans.companies_sql import WITH_VALID_RECORDS
from samefirm.session import setting
from samefirm.sources.checks import SchemaError
from tests.support import assert_equals_sql, physical_plan, rows


def make_skewed_df(spark, id_col: str, n_rows: int):
    """Build a DataFrame where a third of the rows share one join key and some keys are null."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN '' WHEN id % 50 != 1 THEN string(id % 400) END"
    )
    return spark.range(n_rows).selectExpr(f"id AS {id_col}", f"{key_expr} AS key")


def checksum(pairs_df):
    return pairs_df.selectExpr("count(*)", "bit_xor(xxhash64(a, b))").first()


def test_block_join_emits_each_pair_once_and_balances_skew(spark):
    left_df = make_skewed_df(spark, "a", 6000)
    right_df = make_skewed_df(spark, "b", 4000)
    pairs_df = block_join(left_df, right_df, ["key"])
    assert checksum(pairs_df) == checksum(left_df.join(right_df, "key"))
    partition_sizes = [
        row["count"]
        for row in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == spark.sparkContext.defaultParallelism
    assert max(partition_sizes) < 1.5 * sum(partition_sizes) / len(partition_sizes)
    plan = physical_plan(pairs_df)
    assert "CartesianProduct" not in plan
    assert "NestedLoop" not in plan


def test_block_join_matches_inner_join_without_broadcasts(spark, without_broadcasts):
    left_df = make_skewed_df(spark, "a", 900)
    right_df = make_skewed_df(spark, "b", 300)
    pairs_df = block_join(left_df, right_df, ["key"])
    assert checksum(pairs_df) == checksum(left_df.join(right_df, "key"))
    assert "Broadcast" not in physical_plan(pairs_df)


def test_map_cells_covers_all_pairs_with_one_shuffle_and_bounded_cell_size(spark):
    def generate_pairs(cells):
        max_side_rows = int(max(*cells.n_left, *cells.n_right))
        for i, j in cells.pair_positions():
            id_columns = {"a": cells.left["a"].take(i), "b": cells.right["b"].take(j)}
            yield pa.record_batch(
                id_columns | {"largest": pa.repeat(max_side_rows, len(i))}
            )

    left_df = make_skewed_df(spark, "a", 6000)
    right_df = make_skewed_df(spark, "b", 4000)
    pairs_df = Blocks(left_df, right_df, ["key"]).map_cells(
        generate_pairs, "a long, b long, largest long"
    )
    assert physical_plan(pairs_df).count("Exchange hashpartitioning") == 1
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "100"):
        assert checksum(pairs_df) == checksum(left_df.join(right_df, "key"))
    assert pairs_df.selectExpr("max(largest)").first()[0] < 300


def test_blocking_keys_are_configurable(spark, odd_dir):
    keys = "city_clean, postal_clean"
    sql = f"{WITH_VALID_RECORDS} SELECT account_id, client_key, {keys} FROM accounts JOIN clients"
    pairs_df = block_candidates(spark, odd_dir, keys.split(", "))
    assert_equals_sql(pairs_df, f"{sql} USING ({keys})", odd_dir)


def test_invalid_blocking_keys_are_rejected(spark):
    df = spark.range(3)
    with pytest.raises(ValueError, match="At least one"):
        block_join(df, df, [])
    with pytest.raises(SchemaError, match="Missing column key"):
        block_join(df, df, ["key"])
    with pytest.raises(SchemaError, match="bigint on the left, int on the right"):
        block_join(df, df.selectExpr("int(id) AS id"), ["id"])


def test_row_positions_match_row_number_across_partitions(spark, many_partitions):
    df = spark.range(600).selectExpr("id", "least(id % 10, 2) AS team")
    actual_df = add_row_positions(df, ["team"], [F.desc("id")])
    expected_df = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY team ORDER BY id DESC) - 1"
    )
    assert rows(actual_df) == rows(expected_df)
