"""DuckDB SQL equivalents of the exact data profiling jobs."""

from samefirm.functions.expressions_sql import share
from samefirm.operators.cleaning import FIELDS
from samefirm.plans.companies import ACCOUNT_COLUMNS, CLIENT_COLUMNS
from samefirm.plans.companies_sql import (
    WITH_VALID_RECORDS,
    select_cleaned_accounts,
    select_cleaned_clients,
)
from samefirm.plans.profiling import BLOCKING_KEYS

_WITH_RECORDS = (
    f"{WITH_VALID_RECORDS}, records AS (FROM accounts UNION ALL BY NAME FROM clients)"
)
_COUNTS = (
    "count(DISTINCT account_id) AS n_accounts, count(DISTINCT client_key) AS n_clients"
)

_BLOCKING_KEYS = " UNION ALL ".join(f"""
    SELECT '{name}' AS blocking_key, coalesce(sum(pairs), 0)::BIGINT AS n_pairs,
        coalesce(max(pairs), 0) AS largest_block_pairs, coalesce(sum(links), 0)::BIGINT links_kept
    FROM (
        SELECT count(*) AS pairs, count(*) FILTER (client_ref = client_id) AS links
        FROM accounts JOIN clients USING ({", ".join(columns)}) GROUP BY {", ".join(columns)}
    )
    """ for name, columns in BLOCKING_KEYS.items())

_FIELD_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{record_type}' AS record_type, '{field}' AS field, count(*) AS n_records,
        count(*) FILTER (raw IS NULL) AS n_raw_null,
        count(*) FILTER (raw IS NOT NULL AND clean IS NULL) AS n_nulled,
        count(*) FILTER (clean = '') AS n_empty, count(*) FILTER (clean != '') AS n_usable
    FROM (SELECT {getattr(columns, field)} AS raw, {field}_clean AS clean FROM {record_type}s)
    """
    for record_type, columns in (
        ("account", ACCOUNT_COLUMNS),
        ("client", CLIENT_COLUMNS),
    )
    for field in FIELDS
)

BLOCK_SIZE_PROFILE = f"""
{_WITH_RECORDS},
sizes AS (SELECT state_clean, {_COUNTS}, n_accounts * n_clients AS n_pairs FROM records GROUP BY 1)
SELECT *, {share("n_pairs", "sum(n_pairs) OVER ()")} AS pair_share FROM sizes
"""

COMPARE_BLOCKING_KEYS = f"""
{WITH_VALID_RECORDS}, known AS (FROM accounts JOIN clients ON client_ref = client_id)
SELECT *, {share("links_kept", "(SELECT count(*) FROM known)")} AS link_recall
FROM ({_BLOCKING_KEYS})
"""

FIELD_QUALITY_PROFILE = f"""
WITH accounts AS MATERIALIZED {select_cleaned_accounts()}, clients AS MATERIALIZED {select_cleaned_clients()}
{_FIELD_COUNTS}
"""

FREQUENT_NAME_TOKENS = f"""
{_WITH_RECORDS},
tokens AS (
    SELECT token, {_COUNTS}
    FROM (SELECT *, unnest(string_split(name_clean, ' ')) AS token FROM records)
    WHERE token != '' GROUP BY token
)
SELECT *, (row_number() OVER (ORDER BY n_accounts + n_clients DESC, token))::INT AS token_rank
FROM tokens QUALIFY token_rank <= 100
"""

SHARED_PHONES = f"""
{_WITH_RECORDS}
SELECT phone_clean, count(DISTINCT name_clean) AS n_names, count(DISTINCT state_clean) AS n_states,
    {_COUNTS},
    phone_clean IN (
        SELECT term FROM cleaning_rules WHERE target_field = 'phone' AND rule_kind = 'deny'
    ) AS already_denied
FROM records WHERE phone_clean != '' GROUP BY phone_clean HAVING n_names >= 5
"""
