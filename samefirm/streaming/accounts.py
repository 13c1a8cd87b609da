"""Clean streaming CRM changes and match them against a static client table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from samefirm.operators.cleaning import CLEAN_COLUMNS, missing_fields, with_clean_fields
from samefirm.operators.search import SearchIndex
from samefirm.operators.spec import points_needed
from samefirm.plans import companies, feeds
from samefirm.plans.companies import ACCOUNT_COLUMNS, COMPANY_MATCH, DEFAULT_CUTOFF
from samefirm.sources import schemas, tables
from samefirm.sources.outputs import AppendTable, KeyedTable, SnapshotTable
from samefirm.sources.workspace import run_concurrently, output_folder, stage
from samefirm.streaming.runner import deduplicate_stream, process_available, utc_date

_IS_READY = "status = 'ready'"

_MATCHES_SCHEMA = "update_id bigint, account_id string, client_key bigint, scores_sum double, n_best bigint"
_CURRENT_LINKS_SCHEMA = (
    "account_id string, update_id bigint, client_key bigint, scores_sum double"
)
_DAILY_RATES_SCHEMA = (
    "change_date date, n_updates bigint, n_late bigint, n_ready bigint, n_matched bigint,"
    " match_rate double"
)


def _read_update_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    source = tables.ACCOUNT_UPDATES
    return source.stream_at(spark, source.location(data_dir), files_per_batch)


def classify_updates(updates: DataFrame) -> DataFrame:
    """Add the cleaned fields and ``status``: deleted, out_of_scope, incomplete or ready."""
    deleted_status = F.when(F.col("is_deleted"), "deleted")
    status = F.coalesce(
        deleted_status, companies.account_exclusion_reason(), F.lit("ready")
    )
    return with_clean_fields(updates, ACCOUNT_COLUMNS).withColumn("status", status)


def _build_client_matcher(
    spark: SparkSession, data_dir: str, cutoff: float = 0.0
) -> Callable[[DataFrame], DataFrame]:
    """Index the clients once and return a transform that adds each ready update's best match."""
    clients = companies.get_valid_clients(
        tables.CLIENTS.read(spark, data_dir, spread=True)
    )
    client_index = SearchIndex(companies.build_client_profiles(clients), COMPANY_MATCH)

    def with_best_client(updates: DataFrame) -> DataFrame:
        ready_updates = updates.filter(_IS_READY).select(
            "update_id", *COMPANY_MATCH.columns
        )
        best_pairs = client_index.best_pairs(
            ready_updates, "update_id", points_needed(cutoff)
        )
        return updates.join(
            companies.summarize_best_matches(best_pairs, "update_id"),
            "update_id",
            "left",
        )

    return with_best_client


def stream_clean_accounts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate, clean and validate changes, quarantining incomplete ones with raw values."""
    folder = output_folder(spark, output_dir, "stream_clean_accounts")
    updates = classify_updates(
        deduplicate_stream(
            _read_update_stream(spark, data_dir, files_per_batch), "update_id"
        )
    )
    columns = ["update_id", "account_id", "status", *CLEAN_COLUMNS]
    cleaned = AppendTable(
        spark, f"{folder}/cleaned_updates", updates.select(columns).schema
    )
    quarantine = AppendTable(spark, f"{folder}/quarantine/updates")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejected = batch_df.filter("status = 'incomplete'").select(
            *schemas.ACCOUNT_UPDATES.names, missing_fields().alias("missing_fields")
        )
        run_concurrently(
            spark,
            lambda: cleaned.append(batch_df.select(columns), batch_id),
            lambda: quarantine.append(rejected, batch_id),
        )

    process_available(updates, cleaned.location, write_batch)
    return cleaned.read()


def stream_match_accounts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Find the best-matching client for each ready account update, including late arrivals."""
    folder = output_folder(spark, output_dir, "stream_match_accounts")
    matches = AppendTable(
        spark, f"{folder}/update_matches", StructType.fromDDL(_MATCHES_SCHEMA)
    )
    with_best_client = _build_client_matcher(spark, data_dir)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        matched = with_best_client(batch_df.filter(_IS_READY)).fillna({"n_best": 0})
        matches.append(matched.select(matches.schema.names), batch_id)

    updates = classify_updates(
        deduplicate_stream(
            _read_update_stream(spark, data_dir, files_per_batch), "update_id"
        )
    )
    process_available(updates, matches.location, write_batch)
    return matches.read()


def stream_current_links(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    cutoff: float = DEFAULT_CUTOFF,
) -> DataFrame:
    """Upsert the current account-to-client links, ignoring stale out-of-order changes.

    An account is removed when it is deleted or no longer ready. A version store tracks each
    account's latest change, so that an older update cannot reinsert it.
    """
    folder = output_folder(spark, output_dir, "stream_current_links")
    schema = StructType.fromDDL(_CURRENT_LINKS_SCHEMA)
    links = KeyedTable(spark, f"{folder}/current_links", "account_id", schema)
    version_store = feeds.get_update_version_store(spark, folder)
    with_best_client = _build_client_matcher(spark, data_dir, cutoff)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        new_updates = stage(classify_updates(version_store.news(batch_df)))
        matched = with_best_client(new_updates.filter(_IS_READY)).select(
            links.schema.names
        )
        # Merge links first: until the versions are recorded, a retried batch reapplies the changes.
        links.merge(matched, deleted_keys=new_updates.filter(f"NOT {_IS_READY}"))
        version_store.record(new_updates)

    process_available(
        _read_update_stream(spark, data_dir, files_per_batch),
        links.location,
        upsert_batch,
    )
    return links.read()


def stream_daily_match_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    cutoff: float = DEFAULT_CUTOFF,
) -> DataFrame:
    """Track the match rate and total, late, ready and matched update counts per UTC change date."""
    folder = output_folder(spark, output_dir, "stream_daily_match_rate")
    daily_rates = SnapshotTable(
        spark, f"{folder}/daily_match_rate", StructType.fromDDL(_DAILY_RATES_SCHEMA)
    )
    with_best_client = _build_client_matcher(spark, data_dir, cutoff)
    conditions = {
        "n_updates": "true",
        "n_late": "published_at > changed_at + INTERVAL 1 HOUR",
        "n_ready": _IS_READY,
        "n_matched": "client_key IS NOT NULL",
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Each snapshot is versioned by the ID of the last batch it includes, so skip replays.
        if batch_id in daily_rates.committed():
            return
        increments = with_best_client(batch_df).select(
            utc_date("changed_at").alias("change_date"),
            *(
                F.expr(f"bigint({condition}) AS {name}")
                for name, condition in conditions.items()
            ),
        )
        totals = (
            increments.unionByName(daily_rates.read().drop("match_rate"))
            .groupBy("change_date")
            .agg(*(F.sum(name).alias(name) for name in conditions))
        )
        daily_rates.replace(
            totals.withColumn("match_rate", F.try_divide("n_matched", "n_ready")),
            batch_id,
        )

    updates = classify_updates(
        deduplicate_stream(
            _read_update_stream(spark, data_dir, files_per_batch), "update_id"
        )
    )
    process_available(updates, daily_rates.location, write_batch)
    return daily_rates.read()
