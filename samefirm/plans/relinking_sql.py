"""DuckDB SQL queries that compute link changes by diffing two full rebuilds."""

from samefirm.plans.companies_sql import (
    WITH_CANDIDATES,
    select_best_pairs,
    scored,
    select_valid_accounts,
    select_valid_clients,
)
from samefirm.plans.feeds_sql import MERGE_ACCOUNT_UPDATES, MERGE_CLIENT_EXTRACT


def _build_link_changes_query(merged_sql: str, new_candidates_sql: str) -> str:
    return f"""
        {WITH_CANDIDATES}, merged AS MATERIALIZED {merged_sql},
        new_candidates AS MATERIALIZED {new_candidates_sql}
        SELECT account_id, client_key,
            CASE
                WHEN earlier.points IS NULL THEN 'added'
                WHEN later.points IS NULL THEN 'removed'
                ELSE 'rescored'
            END AS change,
            earlier.scores_sum AS old_scores_sum, later.scores_sum AS new_scores_sum
        FROM {select_best_pairs("candidates")} earlier
        FULL JOIN {select_best_pairs("new_candidates")} later USING (account_id, client_key)
        WHERE earlier.points IS DISTINCT FROM later.points
    """


RELINK_CHANGED_ACCOUNTS = _build_link_changes_query(
    select_valid_accounts(f"({MERGE_ACCOUNT_UPDATES})"), scored(left="merged")
)

RELINK_CHANGED_CLIENTS = _build_link_changes_query(
    select_valid_clients(f"({MERGE_CLIENT_EXTRACT})"), scored(right="merged")
)
