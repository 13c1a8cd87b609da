"""DuckDB SQL equivalents of the entity resolution jobs."""

from samefirm.operators.cleaning import CLEAN_COLUMNS
from samefirm.plans.companies_sql import CLEAN_FIELDS, WITH_VALID_RECORDS, scored

_SCORE_EDGES = f"SELECT account_id, client_key FROM {scored()} WHERE points >= 300"
_ID_EDGES = (
    "SELECT account_id, client_key FROM accounts JOIN clients ON client_ref = client_id"
)


def _with_clustered(edges_query: str) -> str:
    return f"""
    {WITH_VALID_RECORDS},
    records AS (
        SELECT 'account' AS record_type, account_id AS record_id, {CLEAN_FIELDS} FROM accounts
        UNION ALL SELECT 'client', client_key::VARCHAR, {CLEAN_FIELDS} FROM clients
    ),
    connections AS MATERIALIZED (
        SELECT 'account' || account_id AS account, 'client' || client_key AS client
        FROM ({edges_query})
    ),
    edges(here, there) AS (FROM connections UNION ALL SELECT client, account FROM connections),
    lowest AS (
        WITH RECURSIVE reached(node, client_key) AS (
            SELECT 'client' || client_key, client_key FROM clients
            UNION SELECT there, client_key FROM reached JOIN edges ON here = node
        )
        SELECT node, min(client_key) AS cluster_key FROM reached GROUP BY node
    ),
    clustered AS (FROM records LEFT JOIN lowest ON node = record_type || record_id)
    """


_WITH_CLUSTERED = _with_clustered(f"{_SCORE_EDGES} UNION {_ID_EDGES}")

_VALUE_COUNTS = ", ".join(
    f"count(*) OVER (PARTITION BY cluster_key, {c}) AS {c}_votes" for c in CLEAN_COLUMNS
)
_MOST_FREQUENT_VALUES = ", ".join(
    f"first({c} ORDER BY {c}_votes DESC, {c}) FILTER ({c} != '') AS {c}"
    for c in CLEAN_COLUMNS
)

ENTITY_CLUSTERS = f"""
{_WITH_CLUSTERED}
SELECT record_type, record_id, cluster_key,
    IF(cluster_key IS NULL, 1, count(*) OVER (PARTITION BY cluster_key)) AS cluster_size
FROM clustered
"""

GOLDEN_RECORDS = f"""
{_WITH_CLUSTERED}
SELECT cluster_key, count(*) FILTER (record_type = 'account') AS n_accounts,
    count(*) FILTER (record_type = 'client') AS n_clients, {_MOST_FREQUENT_VALUES}
FROM (SELECT *, {_VALUE_COUNTS} FROM clustered WHERE cluster_key IS NOT NULL)
GROUP BY cluster_key
"""

CLUSTER_QUALITY = f"""
{_with_clustered(_SCORE_EDGES)},
linked(record_type, record_id, business_id) AS (
    SELECT 'account', account_id, client_ref
    FROM accounts SEMI JOIN clients ON client_ref = client_id
    UNION ALL
    SELECT 'client', client_key::VARCHAR, client_id
    FROM clients SEMI JOIN accounts ON client_ref = client_id
),
judged AS (
    SELECT business_id, coalesce(cluster_key::VARCHAR, record_type || record_id) AS cluster,
        count(*) OVER (PARTITION BY cluster, business_id) AS alike,
        count(*) OVER (PARTITION BY cluster) AS in_cluster
    FROM linked JOIN clustered USING (record_type, record_id)
)
SELECT business_id, count(*) AS n_records, count(DISTINCT cluster) AS n_clusters,
    avg(alike / in_cluster) AS "precision", avg(alike) / count(*) AS recall
FROM judged GROUP BY business_id
"""
