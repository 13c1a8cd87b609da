"""DuckDB SQL equivalents of the extract ingestion and feed merge jobs."""

from samefirm.sources.schemas import ACCOUNT_FIELDS, CLIENT_FIELDS

_CLIENT_COLUMNS = ", ".join(("client_key", *CLIENT_FIELDS))
_PARSED_FIELDS = ", ".join(
    f"IF(status = 'ok', nullif(fields[{field_index}], ''), NULL) AS {name}"
    for field_index, name in enumerate(CLIENT_FIELDS, start=2)
)

INGEST_CLIENT_EXTRACT = f"""
SELECT line_id,
    CASE
        WHEN fields[1] = 'client_key' THEN 'header'
        WHEN len(fields) != 11 THEN 'bad_field_count'
        WHEN NOT regexp_full_match(fields[1], '[0-9]{{1,18}}') THEN 'bad_key'
        ELSE 'ok'
    END AS status,
    IF(status = 'ok', fields[1], NULL)::BIGINT AS client_key, {_PARSED_FIELDS}
FROM (SELECT line_id, string_split(raw_line, '|') AS fields FROM client_extract_lines)
"""

MERGE_CLIENT_EXTRACT = f"""
WITH winners AS (
    SELECT {_CLIENT_COLUMNS}
    FROM ({INGEST_CLIENT_EXTRACT}) JOIN client_extract_lines USING (line_id)
    WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY client_key ORDER BY exported_at DESC, line_id DESC) = 1
),
changed AS (FROM winners EXCEPT SELECT {_CLIENT_COLUMNS} FROM client_master)
SELECT *, IF(client_key IN (SELECT client_key FROM client_master), 'updated', 'inserted') AS change
FROM changed
UNION ALL
SELECT {_CLIENT_COLUMNS}, 'unchanged' FROM client_master ANTI JOIN changed USING (client_key)
"""

MERGE_ACCOUNT_UPDATES = f"""
SELECT account_id, {", ".join(ACCOUNT_FIELDS)}, modified_at
FROM (
    SELECT *, false AS is_deleted FROM crm_accounts
    UNION ALL BY NAME SELECT *, changed_at AS modified_at FROM account_updates
)
QUALIFY NOT is_deleted AND row_number() OVER (
    PARTITION BY account_id ORDER BY modified_at DESC, update_id DESC NULLS LAST
) = 1
"""
