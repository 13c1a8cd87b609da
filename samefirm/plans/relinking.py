"""Incrementally update the stored table of best links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samefirm.operators.changes import diff_links
from samefirm.operators.scoring import POINTS_PER_FIELD
from samefirm.operators.search import keep_top_k
from samefirm.plans import companies, feeds
from samefirm.plans.companies import PAIR_KEY
from samefirm.sources import tables
from samefirm.sources.outputs import KeyedTable
from samefirm.sources.workspace import (
    Lookup,
    run_concurrently,
    output_folder,
    stage,
    stage_all,
)


def _merge_link_changes(
    links_table: KeyedTable, old_links: DataFrame, new_links: DataFrame
) -> DataFrame:
    """Replace the stored links of accounts whose links changed, and return the diff."""
    changes = stage(diff_links(old_links, new_links, PAIR_KEY, "scores_sum"))
    changed_accounts = changes.select("account_id").distinct()
    links_table.merge(
        new_links.join(changed_accounts, "account_id"), deleted_keys=changed_accounts
    )
    return changes


def relink_changed_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rematch only the accounts modified by the change feed, and report the changed links.

    The first run bootstraps the links from the base tables. The feed may then arrive in any batches
    and order: the stored links equal a full rebuild, and a replay is a no-op with an empty report.
    """
    folder = output_folder(spark, output_dir, "relink_changed_accounts")
    links_table = KeyedTable(spark, f"{folder}/links", "account_id")
    update_versions = feeds.get_update_version_store(spark, folder)
    accounts, raw_clients = companies.read_sources(spark, data_dir)
    clients, updates = run_concurrently(
        spark,
        lambda: stage(companies.get_valid_clients(raw_clients)),
        lambda: update_versions.news(tables.ACCOUNT_UPDATES.read(spark, data_dir)),
    )
    latest_updates = feeds.drop_stale_updates(accounts, updates)

    def match_accounts(raw_accounts: DataFrame) -> DataFrame:
        return companies.find_best_links(
            stage(companies.get_valid_accounts(raw_accounts)), clients
        )

    stored_links, new_links, changed_keys = run_concurrently(
        spark,
        lambda: links_table.read_or_create(lambda: match_accounts(accounts)),
        lambda: stage(match_accounts(latest_updates.filter("NOT is_deleted"))),
        lambda: Lookup(latest_updates.select("account_id")),
    )
    changes = _merge_link_changes(
        links_table,
        changed_keys.join_to(stored_links, "account_id", "left_semi"),
        new_links,
    )
    update_versions.record(updates)
    return changes


def relink_changed_clients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply new and changed clients from the export files, and report the changed links.

    The output folder also stores the cleaned clients used to build the links. Only a newer export
    with different cleaned fields counts as a change, so files may arrive in any order.
    """
    folder = output_folder(spark, output_dir, "relink_changed_clients")
    links_table = KeyedTable(spark, f"{folder}/links", "account_id")
    clients_table = KeyedTable(spark, f"{folder}/linked_clients", "client_key")
    export_versions = feeds.get_export_version_store(spark, folder)
    raw_accounts, raw_clients = companies.read_sources(spark, data_dir)

    def clean_clients(clients: DataFrame) -> DataFrame:
        return companies.get_valid_clients(clients).drop("client_id")

    accounts, stored_clients, exports = run_concurrently(
        spark,
        lambda: stage(companies.get_valid_accounts(raw_accounts)),
        lambda: clients_table.read_or_create(lambda: clean_clients(raw_clients)),
        lambda: export_versions.news(
            feeds.get_exported_clients(feeds.read_extract(spark, data_dir))
        ),
    )
    existing = Lookup(exports.select("client_key")).join_to(
        stored_clients, "client_key", "left_semi"
    )
    existing, incoming = stage_all(existing, clean_clients(exports))
    stored_links, (stale_clients, client_upserts) = run_concurrently(
        spark,
        lambda: links_table.read_or_create(
            lambda: companies.find_best_links(accounts, stored_clients)
        ),
        lambda: stage_all(existing.exceptAll(incoming), incoming.exceptAll(existing)),
    )
    changed_keys, affected_states = (
        Lookup(stale_clients.union(client_upserts).select(column).distinct())
        for column in ("client_key", "state_clean")
    )
    current_clients = changed_keys.join_to(
        stored_clients, "client_key", "left_anti"
    ).unionByName(client_upserts)
    candidate_accounts = affected_states.join_to(accounts, "state_clean", "left_semi")
    changes = _merge_link_changes(
        links_table,
        *_relink_affected_accounts(
            candidate_accounts,
            stored_links,
            changed_keys,
            client_upserts,
            current_clients,
        ),
    )
    # Commit the links first. If the writes below fail, the next run just repeats the same work.
    clients_table.merge(client_upserts, deleted_keys=changed_keys.rows)
    export_versions.record(exports)
    return changes


def _relink_affected_accounts(
    accounts: DataFrame,
    stored_links: DataFrame,
    changed_keys: Lookup,
    client_upserts: DataFrame,
    all_clients: DataFrame,
) -> list[DataFrame]:
    """Return the old and new links of accounts that lose a link or gain an equal or better one.

    An account that retains a link is compared only with ``client_upserts``, since no other client
    can outscore that link. Only accounts with no remaining link search all clients in their state.
    """
    stored_links = stage(
        Lookup(accounts.select("account_id")).join_to(
            stored_links, "account_id", "left_semi"
        )
    )
    valid_links, stale_links = (
        changed_keys.join_to(stored_links, "client_key", how)
        for how in ("anti", "semi")
    )
    current_scores = Lookup(
        valid_links.selectExpr("account_id", "scores_sum AS held_sum").distinct()
    )
    linked_accounts, unlinked_accounts = (
        current_scores.join_to(accounts, "account_id", how) for how in ("inner", "anti")
    )
    min_points = F.round(F.col("held_sum") * POINTS_PER_FIELD)
    competing_links, replacement_links = run_concurrently(
        accounts.sparkSession,
        lambda: stage(
            companies.find_best_links(
                linked_accounts, client_upserts, min_points=min_points
            )
        ),
        lambda: stage(companies.find_best_links(unlinked_accounts, all_clients)),
    )
    candidate_links = competing_links.unionByName(replacement_links)
    affected_accounts = Lookup(
        candidate_links.unionByName(stale_links).select("account_id").distinct()
    )
    old_links, retained_links = (
        affected_accounts.join_to(links, "account_id", "left_semi")
        for links in (stored_links, valid_links)
    )
    return [
        old_links,
        stage(
            keep_top_k(
                candidate_links.unionByName(retained_links),
                "account_id",
                score="scores_sum",
            )
        ),
    ]
