"""DuckDB SQL equivalents of the matching jobs."""

from samefirm.plans.cleaning_sql import number_as_text
from samefirm.plans.companies_sql import (
    SCORES,
    WITH_CANDIDATES,
    WITH_VALID_RECORDS,
    select_best_pairs,
    clean_fields,
    scored,
)

_WITH_BEST = f"{WITH_CANDIDATES}, best AS {select_best_pairs('candidates')}"

MATCH_BEST_CANDIDATE = (
    f"{_WITH_BEST} SELECT account_id, client_key, scores_sum FROM best"
)

LABEL_PAIRS = f"""
{_WITH_BEST}
SELECT account_id, client_key, client_ref, client_id, scores_sum,
    (client_ref = client_id)::INT AS label
FROM best
"""

TOP_CANDIDATES = f"""
{WITH_CANDIDATES}
SELECT account_id, (row_number() OVER preference)::INT AS candidate_rank, client_key, {SCORES},
    (first(points) OVER preference - points) / 100 AS gap_to_best
FROM candidates
WINDOW preference AS (PARTITION BY account_id ORDER BY points DESC, client_key)
QUALIFY candidate_rank <= 3
"""

PUBLISH_CROSSWALK = f"""
{_WITH_BEST},
verdicts AS (
    SELECT account_id, min(client_key) AS client_key, max(scores_sum) AS scores_sum,
        CASE
            WHEN billing_country_code IS DISTINCT FROM 'US' THEN 'out_of_scope'
            WHEN account_id NOT IN (SELECT account_id FROM accounts) THEN 'incomplete'
            WHEN coalesce(max(points), 0) < 300 THEN 'unmatched'
            WHEN count(DISTINCT client_key) > 1 THEN 'ambiguous'
            ELSE 'matched'
        END AS status
    FROM crm_accounts LEFT JOIN best USING (account_id)
    GROUP BY account_id, billing_country_code
)
SELECT account_id, status, IF(status = 'matched', client_key, NULL) AS client_key, scores_sum
FROM verdicts
"""

BACKFILL_CLIENT_REFS = f"""
{_WITH_BEST}
SELECT account_id, client_ref AS old_client_ref, min(client_id) AS new_client_ref, scores_sum
FROM best
WHERE points >= 300 AND NOT EXISTS (FROM client_master m WHERE m.client_id = best.client_ref)
GROUP BY ALL HAVING count(DISTINCT client_id) = 1
"""

LINK_PROSPECTS = f"""
{WITH_VALID_RECORDS},
listed AS MATERIALIZED (
    SELECT prospect_id,
        {clean_fields("company_name", "street", "city", "state_code", "phone", "postal")}
    FROM (
        SELECT *, {number_as_text("phone_number")} AS phone,
            {number_as_text("postal_number")} AS postal
        FROM prospects
    )
),
candidates AS MATERIALIZED {scored("listed", columns="prospect_id, client_key")}
SELECT prospect_id, min(client_key) AS client_key, scores_sum,
    coalesce(points >= 300, false) AS is_client
FROM prospects LEFT JOIN {select_best_pairs("candidates", "prospect_id")} USING (prospect_id)
GROUP BY ALL
"""
