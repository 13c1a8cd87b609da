"""Incrementally update the stored sources from the CRM change feed and warehouse export files.

Each run needs only the new batches of a feed. Batches may arrive out of order or more than once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samefirm.operators.changes import get_changed_rows
from samefirm.sources import schemas, tables
from samefirm.sources.extracts import parse_lines
from samefirm.sources.outputs import KeyedTable
from samefirm.sources.versions import VersionStore
from samefirm.sources.workspace import Lookup, run_concurrently, output_folder, stage

_IS_VALID = "status = 'ok'"


def read_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each export line, adding a ``status`` and, if it is ``ok``, typed client columns."""
    return parse_lines(tables.EXTRACT_LINES.read(spark, data_dir), schemas.CLIENTS)


def _quarantine_invalid_lines(lines: DataFrame, folder: str) -> DataFrame:
    invalid_lines = lines.filter(f"NOT {_IS_VALID}").withColumnRenamed(
        "status", "reason"
    )
    quarantine = KeyedTable(
        lines.sparkSession, f"{folder}/quarantine/extract_lines", "line_id"
    )
    return quarantine.merge(
        invalid_lines.select(*schemas.EXTRACT_LINES.names, "reason")
    )


def ingest_client_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the export lines as typed client rows, and quarantine headers and malformed lines.

    Both tables retain lines from earlier runs. Returns every line in both, with its status.
    """
    lines = read_extract(spark, data_dir)
    folder = output_folder(spark, output_dir, "ingest_client_extract")
    target = KeyedTable(spark, f"{folder}/extracted_clients", "line_id")
    valid_lines, invalid_lines = run_concurrently(
        spark,
        lambda: target.merge(lines.filter(_IS_VALID).drop("raw_line", "status")),
        lambda: _quarantine_invalid_lines(lines, folder),
    )
    return (
        valid_lines.withColumn("status", F.lit("ok"))
        .unionByName(
            invalid_lines.withColumnRenamed("reason", "status"),
            allowMissingColumns=True,
        )
        .select("line_id", "status", *schemas.CLIENTS.names)
    )


def get_export_version_store(spark: SparkSession, folder: str) -> VersionStore:
    """Return the store that tracks each client's latest export line.

    Versions are ordered by export time, so a late-arriving file cannot overwrite newer data.
    """
    return VersionStore(
        spark, f"{folder}/last_exports", "client_key", ["exported_at", "line_id"]
    )


def get_update_version_store(spark: SparkSession, folder: str) -> VersionStore:
    """Return the store that tracks each account's latest update.

    This prevents a stale update from reverting a newer change, including a delete.
    """
    return VersionStore(
        spark, f"{folder}/last_changes", "account_id", ["changed_at", "update_id"]
    )


def get_exported_clients(lines: DataFrame) -> DataFrame:
    """Return the valid lines as client rows with their version columns."""
    return lines.filter(_IS_VALID).select(
        "exported_at", "line_id", *schemas.CLIENTS.names
    )


def merge_client_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the export files into a stored copy of the clients, which the first run creates.

    Returns the merged table, with each row marked ``inserted``, ``updated`` or ``unchanged``.
    """
    lines = read_extract(spark, data_dir)
    folder = output_folder(spark, output_dir, "merge_client_extract")
    target = KeyedTable(spark, f"{folder}/clients", "client_key", schemas.CLIENTS)
    version_store = get_export_version_store(spark, folder)
    existing_clients, updates, _ = run_concurrently(
        spark,
        lambda: target.read_or_create(lambda: tables.CLIENTS.read(spark, data_dir)),
        lambda: version_store.news(get_exported_clients(lines)),
        lambda: _quarantine_invalid_lines(lines, folder),
    )
    affected_clients = Lookup(updates.select("client_key")).join_to(
        existing_clients, "client_key", "left_semi"
    )
    changes = stage(
        get_changed_rows(
            affected_clients, updates.select(*schemas.CLIENTS.names), "client_key"
        )
    )
    merged = target.merge(changes.drop("change"))
    version_store.record(updates)
    change_types = Lookup(changes.select("client_key", "change"))
    return change_types.join_to(merged, "client_key", "left").fillna(
        {"change": "unchanged"}
    )


def drop_stale_updates(accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """Drop updates older than the account's last modification. Expects one update per account.

    The result has the account table's schema, plus ``is_deleted``.
    """
    affected_accounts = Lookup(updates.select("account_id")).join_to(
        accounts, "account_id", "left_semi"
    )
    last_modified = affected_accounts.groupBy("account_id").agg(
        F.max("modified_at").alias("edited_at")
    )
    return stage(
        updates.join(last_modified, "account_id", "left")
        .filter("edited_at IS NULL OR changed_at >= edited_at")
        .withColumnRenamed("changed_at", "modified_at")
        .select(*schemas.ACCOUNTS.names, "is_deleted")
    )


def merge_account_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the change feed to a stored copy of the accounts, which the first run creates.

    Stale, duplicate and replayed updates have no effect. Returns the merged table.
    """
    folder = output_folder(spark, output_dir, "merge_account_updates")
    target = KeyedTable(spark, f"{folder}/accounts", "account_id", schemas.ACCOUNTS)
    existing_accounts = target.read_or_create(
        lambda: tables.ACCOUNTS.read(spark, data_dir).distinct()
    )
    version_store = get_update_version_store(spark, folder)
    updates = version_store.news(tables.ACCOUNT_UPDATES.read(spark, data_dir))
    changes = drop_stale_updates(existing_accounts, updates)
    merged = target.merge(
        changes.filter("NOT is_deleted").drop("is_deleted"),
        deleted_keys=changes.filter("is_deleted"),
    )
    version_store.record(updates)
    return merged
