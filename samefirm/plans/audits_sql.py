"""DuckDB reference queries for the audit jobs."""

from samefirm.plans.companies_sql import WITH_CANDIDATES, WITH_VALID_RECORDS, scored

_KNOWN_LINKS = scored(
    columns="account_id, client_key, l.state_clean = r.state_clean AS same_state",
    on="client_ref = client_id",
)
_CLIENT_PAIRS = scored(
    left="clients",
    columns="""
        l.client_key AS client_key_1, r.client_key AS client_key_2,
        coalesce(l.client_id = r.client_id, false) AS same_client_id
    """,
    on="l.state_clean = r.state_clean AND l.client_key < r.client_key",
)

AUDIT_KNOWN_LINKS = f"""
{WITH_CANDIDATES}, links AS MATERIALIZED {_KNOWN_LINKS}
SELECT link.account_id, link.client_key, link.scores_sum, same_state,
    rival.client_key AS rival_key, rival.scores_sum AS rival_scores_sum
FROM links link
LEFT JOIN (FROM candidates WHERE client_id IS DISTINCT FROM client_ref) rival
    ON rival.account_id = link.account_id AND rival.points > link.points
WHERE link.points < 300 OR rival.client_key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY link.account_id, link.client_key ORDER BY rival.points DESC, rival.client_key
) = 1
"""

DUPLICATE_CLIENTS = f"""
{WITH_VALID_RECORDS}, pairs AS MATERIALIZED {_CLIENT_PAIRS}
SELECT client_key_1, client_key_2, scores_sum, same_client_id FROM pairs WHERE points >= 300
"""

DUPLICATE_ACCOUNTS = f"""
{WITH_VALID_RECORDS}
SELECT account_id, first(account_id) OVER (firm ORDER BY modified_at DESC, account_id) survivor_id,
    count(*) OVER firm AS group_size
FROM accounts WHERE name_clean != '' AND street_clean != ''
WINDOW firm AS (PARTITION BY name_clean, street_clean, city_clean, state_clean, postal_clean)
QUALIFY group_size > 1
"""

UNMATCHED_CLIENTS = f"""
{WITH_CANDIDATES}
SELECT client_key, c.client_id, c.state_clean, count(account_id) AS n_candidates,
    max(scores_sum) AS best_scores_sum
FROM clients c LEFT JOIN candidates USING (client_key)
WHERE NOT EXISTS (FROM crm_accounts a WHERE a.client_ref = c.client_id)
GROUP BY ALL HAVING coalesce(max(points), 0) < 300
"""
