"""Production jobs that match records to clients, with or without a business ID."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from samefirm.operators.assignment import assign_one_to_one
from samefirm.operators.cleaning import (
    CLEAN_COLUMNS,
    CompanyColumns,
    drop_incomplete,
    with_clean_fields,
)
from samefirm.operators.ranking import first_rows
from samefirm.operators.scoring import POINTS_PER_FIELD
from samefirm.operators.search import best_pairs
from samefirm.operators.skew import skewed_join
from samefirm.operators.spec import points_needed, scores_sum
from samefirm.plans import companies, labeled
from samefirm.plans.companies import COMPANY_MATCH, DEFAULT_CUTOFF, PAIR_KEY
from samefirm.sources import tables
from samefirm.sources.checks import require_columns
from samefirm.sources.outputs import SnapshotTable
from samefirm.sources.workspace import Lookup, output_folder, stage, stage_all

PROSPECT_COLUMNS = CompanyColumns(
    name="company_name",
    street="street",
    city="city",
    state="state_code",
    phone="phone_number",
    postal="postal_number",
)


def match_best_candidate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each valid account's best-matching clients in the same state, including ties."""
    links = companies.find_best_links(*companies.stage_valid_records(spark, data_dir))
    folder = output_folder(spark, output_dir, "match_best_candidate")
    return SnapshotTable(spark, f"{folder}/links").replace(links)


def label_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each best match by its business IDs: 1 if equal, 0 if different, null if unknown."""
    best = best_pairs(
        *companies.stage_valid_records(spark, data_dir), COMPANY_MATCH, "account_id"
    )
    labeled_pairs = labeled.with_label(COMPANY_MATCH.with_scores(best))
    return labeled_pairs.select(
        *PAIR_KEY, "client_ref", "client_id", "scores_sum", "label"
    )


def top_candidates(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Build a review queue of the top ``count`` clients per account, with per-field scores."""
    accounts, clients = companies.read_valid_records(spark, data_dir)
    # Ties are broken by lowest key, so only the first ``count`` duplicates of a client can appear.
    candidate_clients = first_rows(
        clients.drop("client_id"), CLEAN_COLUMNS, ["client_key"], count
    )
    inputs = stage_all(accounts.drop("client_ref"), candidate_clients)
    best = best_pairs(*inputs, COMPANY_MATCH, "account_id", depth=count)
    rank_window = Window.partitionBy("account_id").orderBy(
        F.desc("points"), "client_key"
    )
    gap = (F.first("points").over(rank_window) - F.col("points")) / POINTS_PER_FIELD
    return (
        COMPANY_MATCH.with_scores(best)
        .select(
            "account_id",
            F.row_number().over(rank_window).alias("candidate_rank"),
            "client_key",
            *COMPANY_MATCH.score_columns,
            "scores_sum",
            gap.alias("gap_to_best"),
        )
        .filter(f"candidate_rank <= {count}")
    )


def one_to_one_links(
    spark: SparkSession, data_dir: str, cutoff: float = DEFAULT_CUTOFF
) -> DataFrame:
    """Greedily match accounts and clients one-to-one, in descending order of total score."""
    inputs = companies.stage_valid_records(spark, data_dir)
    links = assign_one_to_one(*inputs, COMPANY_MATCH, *PAIR_KEY, points_needed(cutoff))
    return links.select(*PAIR_KEY, scores_sum())


def build_crosswalk(
    accounts: DataFrame, clients: DataFrame, cutoff: float
) -> DataFrame:
    """Return one match result per distinct raw account. See ``publish_crosswalk``."""
    accounts = companies.deduplicate_accounts(accounts)
    exclusion = companies.account_exclusion_reason()
    accounts, profiles = stage_all(
        with_clean_fields(accounts, companies.ACCOUNT_COLUMNS).select(
            "account_id", *CLEAN_COLUMNS, exclusion.alias("exclusion")
        ),
        companies.build_client_profiles(companies.get_valid_clients(clients)),
    )
    best = companies.find_best_client(
        accounts.filter("exclusion IS NULL"), "account_id", profiles
    )
    match_status = (
        F.when(F.isnull("scores_sum") | (F.col("scores_sum") < cutoff), "unmatched")
        .when(F.col("n_best") > 1, "ambiguous")
        .otherwise("matched")
    )
    return (
        accounts.join(best, "account_id", "left")
        .withColumn("status", F.coalesce("exclusion", match_status))
        .withColumn(
            "client_key", F.when(F.col("status") == "matched", F.col("client_key"))
        )
        .select("account_id", "status", "client_key", "scores_sum")
    )


def check_one_row_per_account(crosswalk: DataFrame, accounts: DataFrame) -> None:
    """Raise ``ValueError`` if the crosswalk has a missing, duplicate or unknown account."""
    violation = (
        crosswalk.selectExpr("account_id", "true AS is_verdict")
        .union(accounts.selectExpr("account_id", "false"))
        .groupBy("account_id")
        .agg(
            F.expr("count_if(is_verdict) AS n_rows"),
            F.expr("every(is_verdict) AS is_unknown"),
        )
        .filter("n_rows != 1 OR is_unknown")
        .first()
    )
    if violation:
        reason = (
            "is not in the source"
            if violation.is_unknown
            else f"has {violation.n_rows} rows"
        )
        raise ValueError(
            f"Crosswalk not published: account {violation.account_id} {reason}"
        )


def publish_crosswalk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: float = DEFAULT_CUTOFF,
) -> DataFrame:
    """Write the account-to-client lookup table and return the published snapshot.

    ``status`` is, in order of precedence, ``out_of_scope``, ``incomplete``, ``unmatched`` (below
    the cutoff), ``ambiguous`` (tied best clients) or ``matched``. Only ``matched`` rows have a
    ``client_key``.
    """
    accounts, clients = companies.read_sources(spark, data_dir)
    crosswalk = stage(build_crosswalk(accounts, clients, cutoff))
    check_one_row_per_account(crosswalk, accounts)
    folder = output_folder(spark, output_dir, "publish_crosswalk")
    return SnapshotTable(spark, f"{folder}/crosswalk").replace(crosswalk)


def backfill_client_refs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: float = DEFAULT_CUTOFF,
) -> DataFrame:
    """Backfill missing or orphaned business IDs where an account's best matches share one ID.

    Writes a repaired copy of the accounts and an audit table of the changes, and returns the audit.
    """
    accounts, clients = companies.read_sources(spark, data_dir)
    known_ids = Lookup(
        clients.selectExpr("client_id AS client_ref", "true AS is_known").distinct()
    )
    flagged_accounts = skewed_join(accounts, known_ids, ["client_ref"], "left")
    orphaned_accounts = companies.get_valid_accounts(
        flagged_accounts.filter("is_known IS NULL")
    )
    profiles = (
        companies.get_valid_clients(clients)
        .groupBy(*CLEAN_COLUMNS)
        .agg(
            F.min("client_id").alias("lowest_id"),
            F.max("client_id").alias("highest_id"),
        )
    )
    inputs = stage_all(orphaned_accounts, profiles)
    updates = (
        best_pairs(
            *inputs, COMPANY_MATCH, "account_id", min_points=points_needed(cutoff)
        )
        .groupBy("account_id", F.col("client_ref").alias("old_client_ref"), "points")
        .agg(
            F.min("lowest_id").alias("new_client_ref"),
            F.max("highest_id").alias("highest_id"),
        )
        .filter("new_client_ref = highest_id")
        .select("account_id", "old_client_ref", "new_client_ref", scores_sum())
    )

    folder = output_folder(spark, output_dir, "backfill_client_refs")
    audit = SnapshotTable(spark, f"{folder}/client_ref_audit").replace(updates)
    SnapshotTable(spark, f"{folder}/repaired_accounts").replace(
        companies.deduplicate_accounts(accounts, "modified_at")
        .join(audit, "account_id", "left")
        .withColumn("client_ref", F.coalesce("new_client_ref", "client_ref"))
        .select(*accounts.columns)
    )
    return audit


def link_prospects(
    spark: SparkSession,
    data_dir: str,
    cutoff: float = DEFAULT_CUTOFF,
    block_on: Sequence[str] = COMPANY_MATCH.block,
) -> DataFrame:
    """Match prospects against the client table to identify existing clients."""
    prospects = tables.PROSPECTS.read(spark, data_dir, spread=True)
    clients = companies.filter_eligible_clients(
        tables.CLIENTS.read(spark, data_dir, spread=True)
    )
    return match_company_list(
        prospects, "prospect_id", PROSPECT_COLUMNS, clients, block_on, cutoff
    )


def match_company_list(
    records: DataFrame,
    record_id: str,
    columns: CompanyColumns,
    clients: DataFrame,
    block_on: Sequence[str] = COMPANY_MATCH.block,
    cutoff: float = DEFAULT_CUTOFF,
    client_columns: CompanyColumns = companies.CLIENT_COLUMNS,
) -> DataFrame:
    """Return each raw company record with its best-matching client and an ``is_client`` flag.

    ``columns`` and ``client_columns`` map the fields to each input's column names. Incomplete
    clients are dropped. Incomplete rows in ``records`` are kept and score 0 on missing fields.
    """
    require_columns(records, [record_id])
    spec = COMPANY_MATCH.blocked_on(*block_on)
    clients = drop_incomplete(with_clean_fields(clients, client_columns))
    records, profiles = stage_all(
        with_clean_fields(records, columns).select(record_id, *spec.columns),
        companies.build_client_profiles(clients, spec),
    )
    best = companies.find_best_client(records, record_id, profiles, spec)
    is_client = (F.col("scores_sum") >= cutoff).eqNullSafe(True).alias("is_client")
    joined = records.join(best, record_id, "left")
    return joined.select(record_id, "client_key", "scores_sum", is_client)
