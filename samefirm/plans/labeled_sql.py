"""DuckDB SQL for the labeled pairs and their evaluation reports."""

from samefirm.functions.expressions_sql import share
from samefirm.operators import evaluation_sql
from samefirm.plans.companies_sql import (
    CLEAN_FIELDS,
    SCORES,
    WITH_VALID_RECORDS,
    scored,
)

_WITH_LINKED_RECORDS = f"""
{WITH_VALID_RECORDS},
linked_accounts AS (FROM accounts SEMI JOIN clients ON client_ref = client_id),
linked_clients AS (FROM clients SEMI JOIN accounts ON client_ref = client_id)
"""

_WITH_LABELED = f"""
{_WITH_LINKED_RECORDS},
labeled AS MATERIALIZED (
    SELECT *, (client_ref = client_id)::INT AS label
    FROM {scored("linked_accounts", "linked_clients")}
),
ranked AS (SELECT *, max(scores_sum) OVER (PARTITION BY client_ref) AS max_scores_sum FROM labeled)
"""

PROJECT_SIDES = f"""
{_WITH_LINKED_RECORDS}
SELECT 'account' AS record_type, account_id AS record_id, client_ref AS business_id, {CLEAN_FIELDS}
FROM linked_accounts
UNION ALL SELECT 'client', client_key::VARCHAR, client_id, {CLEAN_FIELDS} FROM linked_clients
"""

BUILD_LABELED_PAIRS = f"""
{_WITH_LABELED} SELECT account_id, client_key, client_ref, client_id, {SCORES}, label FROM labeled
"""

GROUP_MAX_SCORE = f"""
{_WITH_LABELED} SELECT account_id, client_key, client_ref, scores_sum, max_scores_sum FROM ranked
"""

THRESHOLD_SWEEP = (
    f"{_WITH_LABELED} SELECT * FROM {evaluation_sql.threshold_sweep('labeled')}"
)

MATCH_THRESHOLD = f"""
{_WITH_LABELED}, candidates AS MATERIALIZED {scored()}
SELECT account_id, client_key, points / 500 AS score_normalized, cutoff_percent / 100 AS cutoff
FROM candidates JOIN {evaluation_sql.threshold_sweep("labeled")} ON points >= 5 * cutoff_percent
WHERE is_best
"""

NONMATCH_SCORE_HISTOGRAM = f"""
{_WITH_LABELED} SELECT * FROM {evaluation_sql.nonmatch_histogram("labeled")}
"""

BEST_CANDIDATE_REPORT = f"""
{_WITH_LABELED}
SELECT * FROM {evaluation_sql.classification_report("ranked", "scores_sum = max_scores_sum")}
"""

MATCH_QUALITY_BY_STATE = f"""
{_WITH_LABELED},
lost AS (
    SELECT l.state_clean, count(*) FILTER (l.state_clean != r.state_clean) AS blocked_out
    FROM accounts l JOIN clients r ON client_ref = client_id GROUP BY ALL
),
counts AS (
    SELECT state_clean, blocked_out, {evaluation_sql.confusion_counts("label", "points >= 300")}
    FROM lost LEFT JOIN labeled USING (state_clean) GROUP BY ALL
)
SELECT state_clean, tp, fp, fn, blocked_out, {share("tp", "tp + fp")} AS "precision",
    {share("tp", "tp + fn + blocked_out")} AS recall
FROM counts
"""
