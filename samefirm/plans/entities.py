"""Resolve accounts and clients into firms, and consolidate each firm into a golden record."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samefirm.functions.hashing import fingerprint
from samefirm.operators.cells import SALT_COL
from samefirm.operators.cleaning import CLEAN_COLUMNS
from samefirm.operators.components import (
    connected_components,
    sparsify_edges,
    sparsify_bipartite_edges,
)
from samefirm.operators.search import find_pairs_by_threshold
from samefirm.operators.skew import skewed_join, with_group_totals
from samefirm.operators.spec import points_needed
from samefirm.plans import companies
from samefirm.plans.companies import COMPANY_MATCH, DEFAULT_CUTOFF
from samefirm.sources.workspace import Lookup, release_staged, stage, stage_compact

# Cluster size threshold that selects the vote aggregation strategy. Both strategies are exact.
HUGE_FIRM = 10_000

_IS_ACCOUNT = "record_type = 'account'"
_IS_CLIENT = "record_type = 'client'"


def cluster_records(
    accounts: DataFrame,
    clients: DataFrame,
    cutoff: float,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the valid records with ``cluster_key``, ``cluster_size`` and ``extra_columns``.

    An account and a client are connected by a known link or by a score sum of at least ``cutoff``.
    """
    records = stage_compact(build_profiled_records(accounts, clients))
    matches = match_profiles(records, records, cutoff)
    return assign_clusters(
        records, matches, ["record_type", "record_id", "client_key", *extra_columns]
    )


def build_profiled_records(accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Union valid accounts and clients, adding ``row``, ``business_id`` and a ``profile`` hash."""
    return numbered(
        companies.union_records(accounts, clients)
        .withColumn("business_id", F.coalesce("client_ref", "client_id"))
        .withColumn("profile", fingerprint("record_type", *CLEAN_COLUMNS))
        .drop("account_id", "client_ref", "client_id")
    )


def numbered(records: DataFrame) -> DataFrame:
    """Add a unique ``row`` ID to each record. The IDs are only stable once materialized."""
    return records.withColumn("row", F.monotonically_increasing_id())


def match_profiles(left: DataFrame, right: DataFrame, cutoff: float) -> DataFrame:
    """Match left account profiles (``source``) to right client profiles (``target``).

    The result may contain duplicate pairs.
    """
    match_columns = F.col("row").alias(SALT_COL), *CLEAN_COLUMNS
    accounts = left.filter(_IS_ACCOUNT).select(
        F.col("profile").alias("source"), *match_columns
    )
    clients = right.filter(_IS_CLIENT).select(
        F.col("profile").alias("target"), *match_columns
    )
    pairs = find_pairs_by_threshold(
        accounts, clients, COMPANY_MATCH, points_needed(cutoff)
    )
    return pairs.select("source", "target")


def assign_clusters(
    records: DataFrame, matches: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the selected ``columns`` of each record with ``cluster_key`` and ``cluster_size``.

    Graph nodes are representative client keys rather than individual records. A business ID found
    in both sources maps to its minimum client key, and a matched profile to the minimum key of its
    own or its matched clients. Edges are only added where these representatives differ, so a
    single-client firm needs none, and chain locations or duplicate records never cause quadratic
    edge growth. The ``columns`` are left out of the graph steps and joined back once at the end.

    ``records`` must be the materialized output of ``build_profiled_records`` and contain both
    profiles of every match.
    """
    record_keys, match_edges = _build_match_graph(records, matches)
    has_shared_id = F.isnotnull("business_id") & F.col("has_account")
    node_by_id = F.when(has_shared_id, F.col("lowest"))
    record_nodes = stage_compact(
        with_group_totals(
            record_keys,
            "business_id",
            lowest=F.min("client_key"),
            has_account=F.max(F.isnull("client_key")),
        ).select(
            "row",
            "by_match",
            F.coalesce(node_by_id, "by_match", "client_key").alias("node"),
        )
    )
    id_edges = record_nodes.filter("node != by_match").select("node", "by_match")
    components = connected_components(sparsify_edges(match_edges.union(id_edges)))
    joined = skewed_join(record_nodes, components, ["node"], "left")
    component = F.coalesce("component", "node").alias("component")
    record_components = stage_compact(joined.select("row", "node", component))
    release_staged(record_nodes, components.rows)

    with_totals = with_group_totals(
        record_components, "component", cluster_key=F.min("node"), n=F.count("node")
    )
    clusters = with_totals.select(
        "row", "cluster_key", F.greatest("n", F.lit(1)).alias("cluster_size")
    )
    return (
        records.select("row", *columns).join(clusters.hint("merge"), "row").drop("row")
    )


def _build_match_graph(
    records: DataFrame, matches: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return record keys with a representative client (``by_match``), and client-to-client edges."""
    keys = ["row", "business_id", "client_key"]
    sparse_matches = stage_compact(sparsify_bipartite_edges(matches))

    def union_with_links(type_filter: str, links: DataFrame) -> DataFrame:
        filtered = records.filter(type_filter).select("profile", *keys)
        return filtered.unionByName(links, allowMissingColumns=True)

    clients = stage_compact(
        with_group_totals(
            union_with_links(
                _IS_CLIENT, sparse_matches.withColumnRenamed("target", "profile")
            ),
            "profile",
            lowest=F.min("client_key"),
            n_matches=F.count("source"),
        ).selectExpr(*keys, "source", "IF(n_matches > 0, lowest, NULL) AS by_match")
    )
    release_staged(sparse_matches)
    account_links = clients.filter("row IS NULL").selectExpr(
        "source AS profile", "by_match AS partner"
    )
    accounts = stage_compact(
        with_group_totals(
            union_with_links(_IS_ACCOUNT, account_links),
            "profile",
            by_match=F.min("partner"),
        )
        .filter("row IS NOT NULL OR partner != by_match")
        .drop("profile")
    )
    record_keys = clients.select(*keys, "by_match").union(
        accounts.select(*keys, "by_match")
    )
    edges = accounts.filter("row IS NULL").selectExpr(
        "partner AS source", "by_match AS target"
    )
    return record_keys.filter("row IS NOT NULL"), edges


def _build_shared_id_lookup(records: DataFrame) -> Lookup:
    return Lookup(
        records.groupBy("business_id")
        .agg(*companies.count_by_type())
        .filter("n_accounts > 0 AND n_clients > 0")
        .select("business_id", fingerprint("business_id").alias("id_node"))
    )


def entity_clusters(
    spark: SparkSession, data_dir: str, cutoff: float = DEFAULT_CUTOFF
) -> DataFrame:
    """Cluster records into firms using the connected components of known links and matches.

    A firm's ``cluster_key`` is its minimum client key, so it is null for an unconnected account.
    """
    clustered = cluster_records(*companies.read_valid_records(spark, data_dir), cutoff)
    return clustered.select("record_type", "record_id", "cluster_key", "cluster_size")


def golden_records(
    spark: SparkSession, data_dir: str, cutoff: float = DEFAULT_CUTOFF
) -> DataFrame:
    """Build one record per firm from each field's most frequent non-empty value, or null if none.

    Ties go to the lowest value. Regular clusters are shuffled once and aggregated within a task.
    Clusters larger than ``HUGE_FIRM`` are partially aggregated before the shuffle to avoid skew.
    """
    clustered = cluster_records(
        *companies.read_valid_records(spark, data_dir), cutoff, CLEAN_COLUMNS
    )
    members = clustered.dropna(subset="cluster_key")
    is_large = F.col("cluster_size") > HUGE_FIRM
    regular_members = members.filter(~is_large).repartition("cluster_key")
    return _aggregate_by_majority_vote(regular_members).union(
        _aggregate_by_majority_vote(members.filter(is_large))
    )


def _aggregate_by_majority_vote(members: DataFrame) -> DataFrame:
    # Unlike ``unpivot``, a generator preserves the partitioning of its input.
    field_values = F.posexplode(F.array(*CLEAN_COLUMNS)).alias("field", "value")
    value_counts = (
        members.select("cluster_key", "record_type", field_values)
        .groupBy("cluster_key", "field", "value")
        .agg(*companies.count_by_type())
    )
    # Each record is counted once per field, so divide by the number of fields.
    count_exprs = [
        f"sum({n}) div {len(CLEAN_COLUMNS)} AS {n}" for n in ("n_accounts", "n_clients")
    ]
    sort_key = "struct(-(n_accounts + n_clients), value)"
    mode_exprs = [
        f"min(IF(field = {field_index} AND value != '', {sort_key}, NULL)).value AS {column}"
        for field_index, column in enumerate(CLEAN_COLUMNS)
    ]
    return value_counts.groupBy("cluster_key").agg(
        *map(F.expr, count_exprs + mode_exprs)
    )


def cluster_quality(
    spark: SparkSession, data_dir: str, cutoff: float = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute precision and recall per business ID for clusters built from match scores alone.

    Only records with a known link are evaluated, though any record can connect them transitively.
    ``precision`` drops when they share a cluster with other IDs, and ``recall`` drops when they
    are split across clusters.
    """
    accounts, clients = companies.read_valid_records(spark, data_dir)
    records = stage(
        build_profiled_records(accounts, clients).withColumnRenamed(
            "business_id", "true_id"
        )
    )
    without_ids = records.withColumn("business_id", F.lit(None).cast("string"))
    matches = match_profiles(records, records, cutoff)
    clustered = assign_clusters(
        without_ids, matches, ["record_id", "client_key", "true_id"]
    )

    singleton_id = F.when(F.isnull("cluster_key"), F.col("record_id")).alias("alone")
    linked_ids = _build_shared_id_lookup(
        records.withColumnRenamed("true_id", "business_id")
    )
    overlap_counts = stage(
        skewed_join(
            clustered, linked_ids.renamed("business_id", "true_id"), ["true_id"]
        )
        .withColumnRenamed("true_id", "business_id")
        .groupBy("business_id", F.struct("cluster_key", singleton_id).alias("cluster"))
        .agg(F.count("*").alias("n"))
    )
    cluster_sizes = Lookup(
        overlap_counts.groupBy("cluster").agg(F.sum("n").alias("n_in_cluster"))
    )
    return (
        skewed_join(overlap_counts, cluster_sizes, ["cluster"])
        .groupBy("business_id")
        .agg(
            F.sum("n").alias("n_records"),
            F.count("*").alias("n_clusters"),
            F.expr("sum(n / n_in_cluster * n) / sum(n) AS precision"),
            F.expr("sum(pow(n, 2)) / pow(sum(n), 2) AS recall"),
        )
    )
