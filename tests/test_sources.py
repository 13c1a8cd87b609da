from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from samefirm.operators.cleaning import CompanyColumns
from samefirm.plans import companies, matching
from samefirm.session import setting
from samefirm.sources import rules, schemas, tables, workspace
from samefirm.sources.checks import SchemaError
from samefirm.sources.outputs import AppendTable, KeyedTable, SnapshotTable
from tests import made_up
from tests.support import physical_plan, rows


def make_failing_df(df):
    """Return a DataFrame with the same schema that raises an error when evaluated."""
    return df.filter("assert_true(rand() > 1, 'made-up failure') IS NULL")


def test_read_accepts_extra_columns_and_narrower_key_types(spark, tmp_path):
    input_df = spark.sql("SELECT 'x' AS extra, 7 AS number")
    input_df.write.parquet(f"{tmp_path}/numbers.parquet")
    source = tables.SourceTable("numbers", StructType.fromDDL("number bigint"))
    assert rows(source.read(spark, str(tmp_path))) == {(7,): 1}


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_dir):
    with setting(spark, "spark.sql.maxMetadataStringLength", "2000"):
        account_plan, client_plan = map(
            physical_plan, companies.read_valid_records(spark, odd_dir)
        )
    assert "(billing_country_code,US)" in account_plan.partition("PushedFilters")[2]
    assert "modified_at" not in account_plan
    assert "StringContains(data_source_code,DimClient)" in client_plan


def test_invalid_column_mapping_raises_schema_error(spark, odd_dir):
    prospects, clients = (
        t.read(spark, odd_dir) for t in (tables.PROSPECTS, tables.CLIENTS)
    )
    columns = CompanyColumns(
        "firm", "street", "city", "state_code", "phone_number", "zip"
    )
    with pytest.raises(SchemaError, match="Missing column firm, zip"):
        matching.match_company_list(prospects, "prospect_id", columns, clients)


def apply_rules_to_values(spark, values: list, rule_rows: list[dict]) -> list:
    input_df = spark.createDataFrame(enumerate(values), "place int, value string")
    rules_df = spark.createDataFrame(rule_rows, schemas.CLEANING_RULES)
    cleaned_df = rules.apply_text_rules(input_df, "value", rules_df, "name")
    return [value for _, value in sorted(cleaned_df.collect())]


def test_invalid_pattern_error_includes_rule_id(spark):
    rule_rows = [
        made_up.make_rule(1, "name", "replace", "ok"),
        made_up.make_rule(2, "name", "replace", "(a"),
    ]
    with pytest.raises(rules.RuleError, match=r"Rule 2 has an invalid pattern: '\(a'"):
        apply_rules_to_values(spark, ["a"], rule_rows)


def test_large_rule_set_is_applied_in_order(spark):
    rule_rows = [
        made_up.make_rule(n, "name", "replace", f"^w{n}$", f"w{n + 1}")
        for n in range(1500)
    ]
    rule_rows += [
        made_up.make_rule(-n, "name", "remove", f"r{n}") for n in range(1, 12_000)
    ]
    values = ["w0", "x", None, "r7 x  r11999 x r0 r7", "r1", "r1"]
    assert apply_rules_to_values(spark, values, rule_rows[::-1]) == [
        "w1500",
        "x",
        None,
        "x  x r0",
        "",
        "",
    ]


def test_current_version_is_self_contained_parquet(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id")
    table.merge(spark.range(3))
    table.merge(spark.range(3, 4), deleted_keys=spark.range(1))
    current_path = table.current_location()
    superseded_paths = table.superseded_locations()
    assert set(rows(spark.read.parquet(current_path))) == {(1,), (2,), (3,)}
    assert len(superseded_paths) == 2 and current_path not in superseded_paths


def test_stage_with_cleanup_keeps_only_result_until_released(spark):
    temp_dfs = []

    def build():
        temp_dfs.append(workspace.stage(spark.range(3)))
        return temp_dfs[0]

    result = workspace.stage_with_cleanup(spark, build)
    temp_file, result_file = (
        Path(urlparse(df.inputFiles()[0]).path) for df in (temp_dfs[0], result)
    )
    assert result.count() == 3 and not temp_file.exists()
    workspace.release_staged(result)
    assert not result_file.exists()


def test_failed_replace_preserves_previous_version(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(make_failing_df(spark.range(9)))
    assert rows(SnapshotTable(spark, str(tmp_path)).read()) == rows(spark.range(2))
    assert rows(table.replace(spark.range(5, 6))) == {(5,): 1}


def test_append_is_idempotent_and_read_skips_uncommitted_parts(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    writer = spark.range(9).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(f"{tmp_path}/0000000001-part-unfinished")
    for batch_id in (0, 1, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert rows(table.read()) == rows(spark.range(2))


def test_merge_upserts_and_deletes_by_key_then_compacts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(KeyedTable, "MAX_PENDING_MERGES", 3)

    def make_df(*records):
        return spark.createDataFrame(list(records), "key string, value int")

    table = KeyedTable(spark, str(tmp_path), "key")
    table.replace(make_df(("a", 1), ("a", 2), ("b", 1), ("c", 1)))
    table.merge(make_df(("a", 3), ("d", 1)), deleted_keys=make_df(("b", 0), ("z", 0)))
    with pytest.raises(PySparkException):
        table.merge(make_failing_df(make_df(("c", 9))))
    merged_df = table.merge(make_df(("b", 5), ("b", 6)), deleted_keys=make_df(("d", 0)))
    assert sorted(rows(merged_df).elements()) == [
        ("a", 3),
        ("b", 5),
        ("b", 6),
        ("c", 1),
    ]
    assert rows(KeyedTable(spark, str(tmp_path), "key").read()) == rows(merged_df)
    compacted_df = table.merge(make_df())
    assert rows(compacted_df) == rows(merged_df)
    assert "Join" not in physical_plan(compacted_df)


def test_lookup_is_broadcast_only_below_size_limit(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", 50_000)
    for n_rows, is_broadcast in ((100, True), (10_000, False)):
        joined_df = workspace.Lookup(spark.range(n_rows)).join_to(spark.range(5), "id")
        assert ("BroadcastHashJoin" in physical_plan(joined_df)) == is_broadcast


def test_temporary_stages_removes_only_tables_staged_in_context(spark):
    def get_staging_dir(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path).parent

    retained_df = workspace.stage(spark.range(3))
    with workspace.temporary_stages():
        temp_dfs = workspace.stage_all(spark.range(3), spark.range(4))
    assert get_staging_dir(retained_df).is_relative_to(
        urlparse(workspace.shared_folder(spark)).path
    )
    assert get_staging_dir(retained_df).exists()
    assert not any(get_staging_dir(df).exists() for df in temp_dfs)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
