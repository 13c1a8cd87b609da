"""Shared DuckDB SQL for preparing records and scoring candidate pairs."""

from samefirm.functions import expressions_sql as sql

IS_ELIGIBLE_ACCOUNT = "billing_country_code = 'US'"
IS_ELIGIBLE_CLIENT = (
    "country_name = 'United States' AND contains(data_source_code, 'DimClient')"
)
IS_COMPLETE = """
    name_clean || street_clean || city_clean || state_clean || phone_clean || postal_clean
    IS NOT NULL
"""
CLEAN_FIELDS = (
    "name_clean, street_clean, city_clean, state_clean, phone_clean, postal_clean"
)
SCORES = (
    "name_score, street_score, city_score, phone_score, postalcode_score, scores_sum"
)


def clean_fields(
    name: str, street: str, city: str, state: str, phone: str, postal: str
) -> str:
    return f"""
        {sql.company_name(name)} AS name_clean,
        {sql.street(street)} AS street_clean,
        {sql.normalize(city)} AS city_clean,
        {sql.normalize(state)} AS state_clean,
        {sql.phone(phone)} AS phone_clean,
        {sql.postal_code(postal)} AS postal_clean
    """


def select_cleaned_accounts(source: str = "crm_accounts") -> str:
    fields = clean_fields(
        name="account_name",
        street="billing_street",
        city="billing_city",
        state="billing_state_code",
        phone="phone",
        postal="billing_postal_code",
    )
    return f"(SELECT *, {fields} FROM (SELECT DISTINCT * FROM {source}))"


def select_cleaned_clients(source: str = "client_master") -> str:
    fields = clean_fields(
        name="client_name",
        street=sql.address("address_line1", "address_line2"),
        city="city_name",
        state="state_code",
        phone="business_phone",
        postal="postal_code",
    )
    return f"(SELECT *, {fields} FROM {source})"


def select_valid_accounts(source: str = "crm_accounts") -> str:
    return f"(FROM {select_cleaned_accounts(source)} WHERE {IS_ELIGIBLE_ACCOUNT} AND {IS_COMPLETE})"


def select_valid_clients(source: str = "client_master") -> str:
    return f"(FROM {select_cleaned_clients(source)} WHERE {IS_ELIGIBLE_CLIENT} AND {IS_COMPLETE})"


def scored(
    left: str = "accounts",
    right: str = "clients",
    columns: str = "account_id, client_key, client_ref, client_id, l.state_clean",
    on: str = "l.state_clean = r.state_clean",
) -> str:
    """Return SQL joining ``left`` as ``l`` to ``right`` as ``r``, with ``SCORES`` and ``points``."""
    sorted_fields = f"""
        {sql.sort_tokens("name_clean")} AS name_sorted,
        {sql.sort_tokens("street_clean")} AS street_sorted
    """
    return f"""(
        SELECT *, name_points / 100 AS name_score, street_points / 100 AS street_score,
            name_points + street_points + 100 * (city_score + phone_score + postalcode_score)::INT
                AS points,
            points / 100 AS scores_sum
        FROM (
            SELECT {columns},
                {sql.ratio("l.name_sorted", "r.name_sorted")} AS name_points,
                {sql.ratio("l.street_sorted", "r.street_sorted")} AS street_points,
                {sql.exact("l.city_clean", "r.city_clean")}::DOUBLE AS city_score,
                {sql.exact("l.phone_clean", "r.phone_clean")}::DOUBLE AS phone_score,
                {sql.exact("l.postal_clean", "r.postal_clean")}::DOUBLE AS postalcode_score
            FROM (SELECT *, {sorted_fields} FROM {left}) l
            JOIN (SELECT *, {sorted_fields} FROM {right}) r ON {on}
        )
    )"""


def select_best_pairs(pairs: str, partition_key: str = "account_id") -> str:
    return f"(FROM {pairs} QUALIFY points = max(points) OVER (PARTITION BY {partition_key}))"


WITH_VALID_RECORDS = f"""
WITH accounts AS MATERIALIZED {select_valid_accounts()}, clients AS MATERIALIZED {select_valid_clients()}
"""

WITH_CANDIDATES = f"{WITH_VALID_RECORDS}, candidates AS MATERIALIZED {scored()}"
