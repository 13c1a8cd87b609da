"""Incrementally update stored entity clusters as accounts and clients change.

The output folder contains ``records`` (cleaned records), ``clusters`` (record keys and their
cluster assignments) and ``matches`` (profile pairs that meet the score cutoff). Cleaned values are
stored separately so they are only shuffled for scoring. A profile is a hash of those values, so a
stored match never becomes invalid. It is just ignored while either profile has no current record.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from samefirm.operators.skew import HotKeys, skewed_join
from samefirm.plans import companies, entities, feeds
from samefirm.plans.companies import DEFAULT_CUTOFF
from samefirm.sources import tables
from samefirm.sources.outputs import AppendTable, KeyedTable
from samefirm.sources.workspace import (
    Lookup,
    run_concurrently,
    output_folder,
    stage_compact,
)

_RECORD_ID_COLUMNS = ["record_type", "record_id"]
_LINKAGE_COLUMNS = ["client_key", "business_id", "profile"]
_KEY_COLUMNS = [*_RECORD_ID_COLUMNS, *_LINKAGE_COLUMNS]


def maintain_entity_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the account and client feeds to the stored clusters and report changes per record.

    ``change`` is added, removed, moved or unchanged. ``is_split`` indicates that the record's old
    cluster was split, and ``is_merged`` that its new cluster combines several old ones. The first
    run builds the initial clusters from the source tables before any updates are applied. Feed
    data may then arrive in any batches and in any order.
    """
    output_path = output_folder(spark, output_dir, "maintain_entity_clusters")
    records = KeyedTable(spark, f"{output_path}/records", "record", compression="zstd")
    clusters = KeyedTable(
        spark, f"{output_path}/clusters", "record", compression="zstd"
    )
    matches = AppendTable(spark, f"{output_path}/matches")
    update_versions = feeds.get_update_version_store(spark, output_path)
    export_versions = feeds.get_export_version_store(spark, output_path)
    accounts, clients = companies.read_sources(spark, data_dir)

    def initialize_clusters() -> DataFrame:
        stored = records.replace(_build_keyed_records(accounts, clients))
        matches.append(entities.match_profiles(stored, stored, DEFAULT_CUTOFF), 0)
        return entities.assign_clusters(stored, matches.read(), _KEY_COLUMNS).select(
            _record_key(), "*"
        )

    existing_clusters, updates, exports = run_concurrently(
        spark,
        lambda: clusters.read_or_create(initialize_clusters),
        lambda: update_versions.news(tables.ACCOUNT_UPDATES.read(spark, data_dir)),
        lambda: export_versions.news(
            feeds.get_exported_clients(feeds.read_extract(spark, data_dir))
        ),
    )
    latest_updates = feeds.drop_stale_updates(accounts, updates)
    changed_keys = Lookup(
        companies.union_records(latest_updates, exports).select(_record_key())
    )
    upserts = stage_compact(
        _build_keyed_records(latest_updates.filter("NOT is_deleted"), exports)
    )
    # Output folders without a ``records`` table store the cleaned values in ``clusters``.
    existing_records = records.read_or_create(
        lambda: entities.numbered(existing_clusters.drop("cluster_key", "cluster_size"))
    )
    new_matches = stage_compact(_find_new_matches(upserts, existing_records))
    matches.append(new_matches, matches.committed()[-1] + 1)

    flagged = stage_compact(
        _mark_affected(existing_clusters, changed_keys, upserts, new_matches)
    )
    affected = flagged.filter("is_affected")
    retained = changed_keys.join_to(
        affected, _record_key() == F.col("record"), "left_anti"
    )
    members = stage_compact(
        entities.numbered(
            retained.select(_KEY_COLUMNS).union(upserts.select(_KEY_COLUMNS))
        )
    )
    reclustered = stage_compact(
        entities.assign_clusters(
            members, _filter_matches_to_records(matches.read(), members), _KEY_COLUMNS
        )
    )
    records.merge(upserts, deleted_keys=changed_keys.rows)
    clusters.merge(
        reclustered.select(_record_key(), "*"), deleted_keys=changed_keys.rows
    )
    update_versions.record(updates)
    export_versions.record(exports)
    return _build_change_report(
        affected, reclustered, flagged.filter("is_affected IS NULL")
    )


def _record_key() -> Column:
    return F.concat_ws(":", "record_type", "record_id").alias("record")


def _build_keyed_records(accounts: DataFrame, clients: DataFrame) -> DataFrame:
    valid_sources = companies.get_valid_accounts(accounts), companies.get_valid_clients(
        clients
    )
    return entities.build_profiled_records(*valid_sources).select(_record_key(), "*")


def _find_new_matches(upserts: DataFrame, existing_records: DataFrame) -> DataFrame:
    """Find matches, scoring only pairs that include a new or updated account or client."""
    account_matches, client_matches = run_concurrently(
        upserts.sparkSession,
        lambda: entities.match_profiles(
            upserts, existing_records.unionByName(upserts), DEFAULT_CUTOFF
        ),
        lambda: entities.match_profiles(existing_records, upserts, DEFAULT_CUTOFF),
    )
    return account_matches.union(client_matches)


def _mark_affected(
    existing_clusters: DataFrame,
    changed_keys: Lookup,
    upserts: DataFrame,
    new_matches: DataFrame,
) -> DataFrame:
    """Set ``is_affected`` on all rows of clusters with a changed record or a link to an upsert."""
    matched_profiles = new_matches.selectExpr(
        "explode(array(source, target)) AS profile"
    )
    linkage_lookups = {
        "profile": Lookup(matched_profiles.distinct()),
        "business_id": Lookup(upserts.select("business_id").distinct()),
    }
    by_key = changed_keys.join_to(existing_clusters, "record", "left_semi").select(
        _entity_key()
    )
    by_profile, by_business_id = (
        skewed_join(
            existing_clusters.select(column, _entity_key()),
            lookup,
            [column],
            "left_semi",
        )
        for column, lookup in linkage_lookups.items()
    )
    affected_entities = (
        by_key.union(by_profile.select("firm"))
        .union(by_business_id.select("firm"))
        .distinct()
    )
    affected_lookup = Lookup(affected_entities.withColumn("is_affected", F.lit(True)))
    assignments = existing_clusters.select(*_KEY_COLUMNS, "cluster_key", _entity_key())
    # Unaffected records are only needed for the report, so null out their linkage columns.
    linkage_columns = (
        F.when(F.col("is_affected"), F.col(name)).alias(name)
        for name in _LINKAGE_COLUMNS
    )
    flagged = skewed_join(assignments, affected_lookup, ["firm"], "left")
    return flagged.select(
        *_RECORD_ID_COLUMNS, "cluster_key", "is_affected", *linkage_columns
    )


def _entity_key() -> Column:
    """Return the cluster key, falling back to the record key for an unlinked account."""
    return F.coalesce(F.col("cluster_key").cast("string"), "record").alias("firm")


def _filter_matches_to_records(matches: DataFrame, records: DataFrame) -> DataFrame:
    for join_key, record_type in (("source", "account"), ("target", "client")):
        profiles = records.filter(F.col("record_type") == record_type).selectExpr(
            f"profile AS {join_key}"
        )
        matches = Lookup(profiles.distinct()).join_to(matches, join_key, "left_semi")
    return matches


def _build_change_report(
    old: DataFrame, new: DataFrame, others: DataFrame
) -> DataFrame:
    """Compare old and new cluster assignments. Report ``others`` as unchanged without a join."""
    id_columns = _RECORD_ID_COLUMNS
    cluster_keys = ["old_cluster_key", "new_cluster_key"]
    old_cluster_key, new_cluster_key = (
        F.col("cluster_key").alias(key) for key in cluster_keys
    )
    old_assignments = old.select(
        *id_columns, old_cluster_key, F.lit(True).alias("is_old")
    )
    new_assignments = new.select(
        *id_columns, new_cluster_key, F.lit(True).alias("is_new")
    )
    comparison = stage_compact(
        old_assignments.join(new_assignments, id_columns, "full")
    )
    flagged = comparison
    for flag, (group_key, other_key) in {
        "is_split": cluster_keys,
        "is_merged": cluster_keys[::-1],
    }.items():
        cluster_flags = comparison.groupBy(group_key).agg(
            (F.min(other_key) < F.max(other_key)).alias(flag)
        )
        flagged = HotKeys(comparison, [group_key]).join(
            flagged, Lookup(cluster_flags.filter(flag)), "left"
        )
    change_type = (
        F.when(F.isnull("is_old"), "added")
        .when(F.isnull("is_new"), "removed")
        .when(~F.equal_null(*cluster_keys), "moved")
    )
    return (
        flagged.select(
            *id_columns,
            *cluster_keys,
            change_type.alias("change"),
            "is_split",
            "is_merged",
        )
        .unionByName(
            others.select(*id_columns, old_cluster_key, new_cluster_key),
            allowMissingColumns=True,
        )
        .fillna({"change": "unchanged", "is_split": False, "is_merged": False})
    )
