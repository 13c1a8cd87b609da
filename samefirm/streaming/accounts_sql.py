"""DuckDB batch queries that compute the final results of the change-feed streams."""

from samefirm.plans.companies_sql import (
    CLEAN_FIELDS,
    IS_COMPLETE,
    select_best_pairs,
    select_cleaned_accounts,
    scored,
    select_valid_clients,
)

_WITH_UPDATES = f"""
WITH updates AS MATERIALIZED (
    SELECT *,
        CASE
            WHEN is_deleted THEN 'deleted'
            WHEN billing_country_code IS DISTINCT FROM 'US' THEN 'out_of_scope'
            WHEN {IS_COMPLETE} THEN 'ready'
            ELSE 'incomplete'
        END AS status
    FROM {select_cleaned_accounts("account_updates")}
)
"""

_WITH_MATCHED = f"""
{_WITH_UPDATES}, clients AS MATERIALIZED {select_valid_clients()},
ready AS (FROM updates WHERE status = 'ready'),
candidates AS MATERIALIZED {scored("ready", columns="update_id, client_key")},
matched AS (
    FROM updates LEFT JOIN (
        SELECT update_id, min(client_key) AS client_key, scores_sum, count(*) AS n_best
        FROM {select_best_pairs("candidates", "update_id")} GROUP BY ALL
    ) USING (update_id)
)
"""

STREAM_CLEAN_ACCOUNTS = f"""
{_WITH_UPDATES} SELECT update_id, account_id, status, {CLEAN_FIELDS} FROM updates
"""

STREAM_MATCH_ACCOUNTS = f"""
{_WITH_MATCHED}
SELECT update_id, account_id, client_key, scores_sum, coalesce(n_best, 0) AS n_best
FROM matched WHERE status = 'ready'
"""

STREAM_CURRENT_LINKS = f"""
{_WITH_MATCHED}
SELECT account_id, update_id, IF(scores_sum >= 3, client_key, NULL) AS client_key,
    IF(scores_sum >= 3, scores_sum, NULL) AS scores_sum
FROM matched
QUALIFY status = 'ready'
    AND row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, update_id DESC) = 1
"""

STREAM_DAILY_MATCH_RATE = f"""
{_WITH_MATCHED}
SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_date, count(*) AS n_updates,
    count(*) FILTER (epoch_us(published_at) - epoch_us(changed_at) > 3600000000) AS n_late,
    count(*) FILTER (status = 'ready') AS n_ready, count(*) FILTER (scores_sum >= 3) AS n_matched,
    n_matched / nullif(n_ready, 0) AS match_rate
FROM matched GROUP BY change_date
"""
