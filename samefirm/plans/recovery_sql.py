"""DuckDB SQL equivalents of the exact second-pass matching jobs."""

from samefirm.plans.companies_sql import (
    IS_ELIGIBLE_ACCOUNT,
    WITH_VALID_RECORDS,
    select_best_pairs,
    select_cleaned_accounts,
    scored,
)

_PHONE_MATCH_CONDITION = (
    "(l.phone_clean = r.phone_clean AND r.phone_clean != '' AND phone_holders <= 50)"
)
_NAME_MATCH_CONDITION = (
    "(l.name_clean = r.name_clean AND r.name_clean != '' AND name_holders <= 50)"
)
_CROSS_STATE_CANDIDATES = scored(
    right="counted",
    columns=f"account_id, client_key, {_PHONE_MATCH_CONDITION} AS by_phone, {_NAME_MATCH_CONDITION} AS by_name",
    on=f"l.state_clean != r.state_clean AND ({_PHONE_MATCH_CONDITION} OR {_NAME_MATCH_CONDITION})",
)

MATCH_ACROSS_STATES = f"""
{WITH_VALID_RECORDS},
counted AS (
    SELECT *, count(*) OVER (PARTITION BY phone_clean) AS phone_holders,
        count(*) OVER (PARTITION BY name_clean) AS name_holders
    FROM clients
)
SELECT account_id, client_key, by_phone, by_name, scores_sum FROM {_CROSS_STATE_CANDIDATES}
"""

MATCH_INCOMPLETE_ACCOUNTS = f"""
{WITH_VALID_RECORDS},
incomplete AS MATERIALIZED (
    SELECT *,
        list_count([name_clean, street_clean, city_clean, phone_clean, postal_clean])::INT
            AS n_fields
    FROM {select_cleaned_accounts()} WHERE {IS_ELIGIBLE_ACCOUNT} AND n_fields BETWEEN 1 AND 4
),
candidates AS MATERIALIZED {scored("incomplete", columns="account_id, client_key, n_fields")}
SELECT account_id, client_key, n_fields, points / (100 * n_fields) AS score_normalized
FROM {select_best_pairs("candidates")} WHERE points >= 60 * n_fields
"""
