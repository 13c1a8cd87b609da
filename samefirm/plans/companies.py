"""Record eligibility, cleaning and matching logic shared by all jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from samefirm.operators.cleaning import (
    CLEAN_COLUMNS,
    CompanyColumns,
    drop_incomplete,
    is_complete,
    with_clean_fields,
)
from samefirm.operators.search import best_pairs
from samefirm.operators.spec import MatchSpec, scores_sum
from samefirm.sources import schemas, tables
from samefirm.sources.workspace import run_concurrently, stage

ACCOUNT_COLUMNS = CompanyColumns(
    name="account_name",
    street="billing_street",
    city="billing_city",
    state="billing_state_code",
    phone="phone",
    postal="billing_postal_code",
)

CLIENT_COLUMNS = CompanyColumns(
    name="client_name",
    street="address_line1",
    street_line_2="address_line2",
    city="city_name",
    state="state_code",
    phone="business_phone",
    postal="postal_code",
)

COMPANY_MATCH = MatchSpec(
    block=("state_clean",),
    fuzzy={"name": "name_clean", "street": "street_clean"},
    exact={"city": "city_clean", "phone": "phone_clean", "postalcode": "postal_clean"},
)

PAIR_KEY = ["account_id", "client_key"]

# Minimum sum of the five scores (out of 5) to accept a pair when no tuned cutoff is used.
DEFAULT_CUTOFF = 3.0


def is_us_account() -> Column:
    return F.col("billing_country_code").eqNullSafe("US")


def is_us_client() -> Column:
    return F.col("country_name").eqNullSafe("United States")


def is_master_client() -> Column:
    source = F.col("data_source_code")
    return source.isNotNull() & source.contains("DimClient")


def account_exclusion_reason() -> Column:
    """Return why a cleaned account is excluded: ``out_of_scope``, ``incomplete``, or null if valid."""
    return F.when(~is_us_account(), "out_of_scope").when(~is_complete(), "incomplete")


def deduplicate_accounts(accounts: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per account. Overlapping CRM exports produce exact duplicates."""
    return accounts.select(
        "account_id", *schemas.ACCOUNT_FIELDS, *extra_columns
    ).distinct()


def filter_eligible_accounts(accounts: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the deduplicated US accounts."""
    return deduplicate_accounts(accounts.filter(is_us_account()), *extra_columns)


def filter_eligible_clients(clients: DataFrame) -> DataFrame:
    """Return the US clients that come from the master system."""
    return clients.filter(is_us_client() & is_master_client())


def get_valid_accounts(
    accounts: DataFrame, *extra_columns: str, rules: DataFrame | None = None
) -> DataFrame:
    """Return eligible, complete accounts with their IDs and cleaned fields."""
    cleaned = with_clean_fields(
        filter_eligible_accounts(accounts, *extra_columns), ACCOUNT_COLUMNS, rules
    )
    return drop_incomplete(cleaned).select(
        "account_id", "client_ref", *CLEAN_COLUMNS, *extra_columns
    )


def get_valid_clients(clients: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """Return eligible, complete clients with their IDs and cleaned fields."""
    cleaned = with_clean_fields(filter_eligible_clients(clients), CLIENT_COLUMNS, rules)
    return drop_incomplete(cleaned).select("client_key", "client_id", *CLEAN_COLUMNS)


def read_sources(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the raw accounts and clients."""
    return run_concurrently(
        spark,
        lambda: tables.ACCOUNTS.read(spark, data_dir),
        lambda: tables.CLIENTS.read(spark, data_dir, spread=True),
    )


def read_valid_records(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the valid accounts and clients, for jobs that scan each only once."""
    accounts, clients = read_sources(spark, data_dir)
    return [get_valid_accounts(accounts), get_valid_clients(clients)]


def stage_valid_records(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Stage the valid accounts and clients, so jobs that reuse them only clean them once."""
    return run_concurrently(
        spark,
        lambda: stage(get_valid_accounts(tables.ACCOUNTS.read(spark, data_dir))),
        lambda: stage(
            get_valid_clients(tables.CLIENTS.read(spark, data_dir, spread=True))
        ),
    )


def clean_and_stage_records(
    accounts: DataFrame, clients: DataFrame, rules: DataFrame | None = None
) -> list[DataFrame]:
    """Clean raw accounts and clients, also applying any custom ``rules``, and stage valid rows."""
    return run_concurrently(
        accounts.sparkSession,
        lambda: stage(get_valid_accounts(accounts, rules=rules)),
        lambda: stage(get_valid_clients(clients, rules)),
    )


def union_records(accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Union accounts and clients, identifying each row by ``record_type`` and ``record_id``."""
    return accounts.selectExpr(
        "'account' AS record_type", "account_id AS record_id", "*"
    ).unionByName(
        clients.selectExpr(
            "'client' AS record_type", "string(client_key) AS record_id", "*"
        ),
        allowMissingColumns=True,
    )


def count_by_type() -> list[Column]:
    """Return the ``n_accounts`` and ``n_clients`` aggregates for ``union_records`` output."""
    return [
        F.expr(f"count_if(record_type = '{t}') AS n_{t}s")
        for t in ("account", "client")
    ]


def with_prefixed_fields(
    records: DataFrame, prefix: str, columns: Sequence[str] = CLEAN_COLUMNS
) -> DataFrame:
    """Add ``<prefix>_<field>_clean`` columns, so a joined row can hold both sides' fields."""
    return records.selectExpr(
        "*", *(f"{column} AS {prefix}_{column}" for column in columns)
    )


def build_client_profiles(
    clients: DataFrame, spec: MatchSpec = COMPANY_MATCH
) -> DataFrame:
    """Group clients with identical match columns, returning each group's minimum key and count."""
    return clients.groupBy(*spec.columns).agg(
        F.min("client_key").alias("client_key"), F.count("*").alias("n_clients")
    )


def find_best_client(
    records: DataFrame,
    id_column: str,
    profiles: DataFrame,
    spec: MatchSpec = COMPANY_MATCH,
    min_points: int = 0,
) -> DataFrame:
    """Return the best client for each record that has a candidate.

    Each row has the top ``scores_sum``, the number of clients with that score (``n_best``) and
    their minimum ``client_key``.
    """
    records = records.select(id_column, *spec.columns)
    best_matches = best_pairs(records, profiles, spec, id_column, min_points=min_points)
    return summarize_best_matches(best_matches, id_column)


def summarize_best_matches(best_matches: DataFrame, id_column: str) -> DataFrame:
    """Aggregate each record's best client profile matches into the ``find_best_client`` output."""
    return best_matches.groupBy(id_column).agg(
        F.min("client_key").alias("client_key"),
        scores_sum("max(points)"),
        F.sum("n_clients").alias("n_best"),
    )


def find_best_links(
    accounts: DataFrame,
    clients: DataFrame,
    *extra_columns: str,
    min_points: int | Column = 0,
) -> DataFrame:
    """Pair each account with its top-scoring clients in the same state, including ties."""
    best_matches = best_pairs(
        accounts.drop("client_ref"),
        clients.drop("client_id"),
        COMPANY_MATCH,
        "account_id",
        min_points=min_points,
    )
    return COMPANY_MATCH.with_scores(best_matches).select(
        *PAIR_KEY, *extra_columns, "scores_sum"
    )
