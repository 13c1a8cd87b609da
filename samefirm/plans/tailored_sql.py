"""DuckDB SQL equivalent of the job that suggests replacement rules."""

from samefirm.plans.companies_sql import WITH_VALID_RECORDS

SUGGEST_REPLACEMENT_RULES = f"""
{WITH_VALID_RECORDS},
fields AS (
    SELECT client_id, unnest(['name', 'street']) AS field,
        string_split(unnest([l.name_clean, l.street_clean]), ' ') AS ours,
        string_split(unnest([r.name_clean, r.street_clean]), ' ') AS theirs
    FROM accounts l JOIN clients r ON client_ref = client_id
),
compared AS (
    SELECT client_id, field,
        list_distinct([w FOR w IN ours IF w != '' AND NOT list_contains(theirs, w)]) AS only_ours,
        list_distinct([w FOR w IN theirs IF w != '' AND NOT list_contains(ours, w)]) AS only_theirs,
        [w FOR w IN ours IF w != '' AND list_contains(theirs, w)] AS in_both
    FROM fields
),
swaps AS (
    SELECT client_id, field, only_ours[1] AS a, only_theirs[1] AS b,
        (length(a), a) > (length(b), b) AS a_is_term
    FROM compared WHERE len(only_ours) = 1 AND len(only_theirs) = 1 AND len(in_both) > 0
)
SELECT field, IF(a_is_term, a, b) AS term, IF(a_is_term, b, a) AS replacement,
    count(*) AS n_links, count(DISTINCT client_id) AS n_firms
FROM swaps GROUP BY ALL HAVING n_firms >= 2
"""
