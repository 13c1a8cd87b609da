"""DuckDB reference queries for the candidate pair jobs."""

from samefirm.plans.companies_sql import SCORES, WITH_CANDIDATES, WITH_VALID_RECORDS

BLOCK_CANDIDATES = f"""
{WITH_VALID_RECORDS}
SELECT account_id, client_key, state_clean FROM accounts JOIN clients USING (state_clean)
"""

SCORE_CANDIDATES = (
    f"{WITH_CANDIDATES} SELECT account_id, client_key, {SCORES} FROM candidates"
)

SCORE_CANDIDATE_GROUPS = f"""
{WITH_CANDIDATES}
SELECT account_id, client_key, scores_sum, max(scores_sum) OVER account AS max_scores_sum,
    count(*) OVER account AS n_candidates
FROM candidates WINDOW account AS (PARTITION BY account_id)
"""

SCORE_GROUPED = f"""
{WITH_CANDIDATES}
SELECT account_id, client_key, scores_sum,
    scores_sum - avg(scores_sum) OVER (PARTITION BY account_id) AS lead_over_mean
FROM candidates
"""
