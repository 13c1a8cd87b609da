"""DuckDB SQL equivalents of the preparation jobs."""

from samefirm.operators.cleaning import CLEAN_COLUMNS, FIELDS
from samefirm.plans.companies_sql import (
    CLEAN_FIELDS,
    IS_ELIGIBLE_ACCOUNT,
    IS_ELIGIBLE_CLIENT,
    WITH_VALID_RECORDS,
    select_cleaned_accounts,
    select_cleaned_clients,
)

_MISSING = ", ".join(f"IF({field}_clean IS NULL, '{field}', NULL)" for field in FIELDS)


def _prefix_clean_columns(record_type: str) -> str:
    return ", ".join(
        f"{record_type}s.{column} AS {record_type}_{column}" for column in CLEAN_COLUMNS
    )


READ_SOURCE = "SELECT * FROM crm_accounts"

FILTER_SOURCES = f"""
SELECT DISTINCT 'account' AS record_type, account_id AS record_id
FROM crm_accounts WHERE {IS_ELIGIBLE_ACCOUNT}
UNION ALL SELECT 'client', client_key::VARCHAR FROM client_master WHERE {IS_ELIGIBLE_CLIENT}
"""

PREPARE_ACCOUNTS = (
    f"{WITH_VALID_RECORDS} SELECT account_id, client_ref, {CLEAN_FIELDS} FROM accounts"
)

PREPARE_CLIENTS = (
    f"{WITH_VALID_RECORDS} SELECT client_key, client_id, {CLEAN_FIELDS} FROM clients"
)

REJECTED_RECORDS = f"""
WITH records AS (
    SELECT 'account' AS record_type, account_id AS record_id,
        IF({IS_ELIGIBLE_ACCOUNT}, NULL, 'country') AS scope, concat_ws(',', {_MISSING}) AS missing
    FROM {select_cleaned_accounts()}
    UNION ALL
    SELECT 'client', client_key::VARCHAR,
        IF({IS_ELIGIBLE_CLIENT}, NULL, IF(country_name = 'United States', 'source', 'country')),
        concat_ws(',', {_MISSING})
    FROM {select_cleaned_clients()}
)
SELECT record_type, record_id, coalesce(scope, 'incomplete') AS reason,
    IF(scope IS NULL, missing, NULL) AS missing_fields
FROM records WHERE scope IS NOT NULL OR missing != ''
"""

JOIN_KNOWN_LINKS = """
SELECT DISTINCT account_id, client_key, client_id
FROM crm_accounts JOIN client_master ON client_ref = client_id
"""

LOAD_KNOWN_LINKS = f"""
SELECT DISTINCT * EXCLUDE (billing_country_code, modified_at, country_name, data_source_code)
FROM crm_accounts JOIN client_master ON client_ref = client_id
WHERE {IS_ELIGIBLE_ACCOUNT} AND {IS_ELIGIBLE_CLIENT}
"""

PREPARE_KNOWN_LINKS = f"""
{WITH_VALID_RECORDS}
SELECT account_id, client_ref, {_prefix_clean_columns("account")}, client_key, client_id, {_prefix_clean_columns("client")}
FROM accounts JOIN clients ON client_ref = client_id
"""
