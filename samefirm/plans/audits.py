"""Data quality audits: incorrect business IDs, duplicate records and unmatched clients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samefirm.operators.block_scores import score_blocks
from samefirm.operators.cleaning import CLEAN_COLUMNS
from samefirm.operators.ranking import first_rows
from samefirm.operators.search import best_pairs, find_pairs_within
from samefirm.operators.skew import skewed_join
from samefirm.operators.spec import points_needed, scores_sum
from samefirm.plans import companies
from samefirm.plans.companies import COMPANY_MATCH, DEFAULT_CUTOFF, PAIR_KEY
from samefirm.sources import tables
from samefirm.sources.workspace import Lookup, stage, stage_all


def audit_known_links(
    spark: SparkSession, data_dir: str, cutoff: float = DEFAULT_CUTOFF
) -> DataFrame:
    """Find manually entered business IDs whose link scores below the cutoff or below a rival.

    A rival is a client in the account's state with a different or null business ID.
    """
    accounts, clients = companies.stage_valid_records(spark, data_dir)
    # Among identical clients, only the lowest keys of two distinct IDs can be selected as a rival.
    per_id = clients.groupBy("client_id", *CLEAN_COLUMNS).agg(
        F.expr("min(client_key) client_key")
    )
    candidates = first_rows(per_id, CLEAN_COLUMNS, ["client_key"], 2)
    links, candidates = stage_all(_score_known_links(accounts, clients), candidates)

    min_link_points = Lookup(
        links.groupBy("account_id").agg(F.min("points").alias("weakest_link"))
    )
    rivals = (
        best_pairs(
            min_link_points.join_to(accounts, "account_id"),
            candidates,
            COMPANY_MATCH,
            "account_id",
            min_points=F.col("weakest_link") + 1,
            unless_equal=("client_ref", "client_id"),
        )
        .groupBy(F.col("account_id").alias("rival_of"))
        .agg(
            F.min("client_key").alias("rival_key"),
            F.max("points").alias("rival_points"),
        )
    )
    rival_sum = scores_sum("rival_points", "rival_scores_sum")
    return (
        links.join(
            rivals, F.expr("account_id = rival_of AND rival_points > points"), "left"
        )
        .filter(f"points < {points_needed(cutoff)} OR rival_key IS NOT NULL")
        .select(*PAIR_KEY, scores_sum(), "same_state", "rival_key", rival_sum)
    )


def _score_known_links(accounts: DataFrame, clients: DataFrame) -> DataFrame:
    links = score_blocks(
        accounts.withColumnsRenamed(
            {"client_ref": "business_id", "state_clean": "account_state"}
        ),
        clients.withColumnsRenamed(
            {"client_id": "business_id", "state_clean": "client_state"}
        ),
        COMPANY_MATCH.blocked_on("business_id"),
    )
    return links.selectExpr(
        *PAIR_KEY, "points", "account_state = client_state AS same_state"
    )


def duplicate_clients(
    spark: SparkSession, data_dir: str, cutoff: float = DEFAULT_CUTOFF
) -> DataFrame:
    """Match the clients table against itself to find duplicate companies."""
    clients = stage(
        companies.get_valid_clients(tables.CLIENTS.read(spark, data_dir, spread=True))
    )
    keys = "client_key_1", "client_key_2"
    return find_pairs_within(
        clients, COMPANY_MATCH, "client_key", points_needed(cutoff)
    ).select(
        F.least(*keys).alias("client_key_1"),
        F.greatest(*keys).alias("client_key_2"),
        scores_sum(),
        F.expr("(client_id_1 = client_id_2) IS TRUE AS same_client_id"),
    )


def duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts with the same cleaned name and address, and select a surviving record.

    The survivor is the most recently modified account, with ties broken by the lowest ID.
    """
    dedup_keys = [
        "name_clean",
        "street_clean",
        "city_clean",
        "state_clean",
        "postal_clean",
    ]
    valid_accounts = companies.get_valid_accounts(
        tables.ACCOUNTS.read(spark, data_dir), "modified_at"
    )
    accounts = stage(valid_accounts.select("account_id", "modified_at", *dedup_keys))
    sort_key = F.struct(-F.unix_micros("modified_at"), "account_id")
    groups = Lookup(
        accounts.filter("name_clean != '' AND street_clean != ''")
        .groupBy(*dedup_keys)
        .agg(
            F.min_by("account_id", sort_key).alias("survivor_id"),
            F.count("*").alias("group_size"),
        )
        .filter("group_size > 1")
    )
    return skewed_join(accounts, groups, dedup_keys).select(
        "account_id", "survivor_id", "group_size"
    )


def unmatched_clients(
    spark: SparkSession, data_dir: str, cutoff: float = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the clients that no CRM account references by ID or matches by score."""
    accounts, clients = companies.read_sources(spark, data_dir)
    client_refs = Lookup(accounts.selectExpr("client_ref AS client_id").distinct())
    orphans, profiles = stage_all(
        companies.get_valid_clients(
            skewed_join(clients, client_refs, ["client_id"], "left_anti")
        ),
        companies.get_valid_accounts(accounts).groupBy(*CLEAN_COLUMNS).count(),
    )
    state_counts = Lookup(
        profiles.groupBy("state_clean").agg(F.sum("count").alias("n_candidates"))
    )
    best_scores = (
        best_pairs(orphans.drop("client_id"), profiles, COMPANY_MATCH, "client_key")
        .groupBy("client_key")
        .agg(scores_sum("max(points)", "best_scores_sum"))
    )
    return (
        state_counts.join_to(
            orphans.join(best_scores, "client_key", "left"), "state_clean", "left"
        )
        .filter(F.isnull("best_scores_sum") | (F.col("best_scores_sum") < cutoff))
        .fillna({"n_candidates": 0})
        .select(
            "client_key", "client_id", "state_clean", "n_candidates", "best_scores_sum"
        )
    )
