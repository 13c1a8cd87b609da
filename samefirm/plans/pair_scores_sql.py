"""DuckDB SQL equivalents of the review queue scoring jobs."""

from collections.abc import Callable

from samefirm.functions import expressions_sql as sql

_CLEANERS = {
    "name": sql.company_name,
    "street": sql.street,
    "city": sql.normalize,
    "phone": sql.phone,
    "postal": sql.postal_code,
}
_CLEAN_PAIR_FIELDS = ", ".join(
    f"{clean(f'{field}_{side}')} AS {field}_{side}_clean"
    for field, clean in _CLEANERS.items()
    for side in (1, 2)
)

WITH_CLEANED = (
    f"WITH cleaned AS MATERIALIZED (SELECT *, {_CLEAN_PAIR_FIELDS} FROM review_pairs)"
)

WITH_SCORED = f"""
{WITH_CLEANED},
compared AS MATERIALIZED (
    SELECT pair_id, is_match AS label, queued_at,
        {sql.token_sort_ratio("name_1_clean", "name_2_clean")} AS name_score,
        {sql.token_sort_ratio("street_1_clean", "street_2_clean")} AS street_score,
        {sql.exact("city_1_clean", "city_2_clean")} AS city_score,
        {sql.exact("phone_1_clean", "phone_2_clean")} AS phone_score,
        {sql.exact("postal_1_clean", "postal_2_clean")} AS postalcode_score
    FROM cleaned
),
scored AS (
    SELECT *,
        name_score + street_score + 100 * (city_score + phone_score + postalcode_score) AS points,
        points / 100 AS scores_sum, points / 500 AS score_normalized
    FROM compared
)
"""


def _score_raw_text(scorer: Callable[[str, str], str]) -> str:
    return f"""
        SELECT pair_id, {scorer("name_1", "name_2")} AS name_score,
            {scorer("street_1", "street_2")} AS street_score
        FROM review_pairs
    """


def _trigram_overlap(left: str, right: str) -> str:
    left_trigrams, right_trigrams = (
        f"list_transform(range(1, length({text}) - 1), lambda start: substr({text}, start, 3))"
        for text in (f"lower({left})", f"lower({right})")
    )
    return sql.share(
        f"len(list_intersect({left_trigrams}, {right_trigrams}))",
        f"list_unique({left_trigrams} || {right_trigrams})",
    )


DROP_INCOMPLETE = f"""
{WITH_CLEANED} SELECT pair_id, COLUMNS('_clean$') FROM cleaned WHERE COLUMNS('_clean$') IS NOT NULL
"""

SCORE_PAIRS = f"{WITH_SCORED} SELECT * EXCLUDE (label, queued_at, points) FROM scored"

SCORE_EXACT = f"{WITH_SCORED} SELECT pair_id, city_score, phone_score, postalcode_score FROM scored"

RESCALE_SCORES = f"""
{WITH_SCORED}
SELECT pair_id, name_score / 100 AS name_score, street_score / 100 AS street_score,
    COLUMNS('^(city|phone|postalcode)_score$')::DOUBLE
FROM scored
"""

SUM_SCORES = f"{WITH_SCORED} SELECT pair_id, scores_sum FROM scored"
NORMALIZE_SCORE_SUM = f"{WITH_SCORED} SELECT pair_id, score_normalized FROM scored"

SCORE_RATIO = _score_raw_text(sql.ratio)
SCORE_PARTIAL_RATIO = _score_raw_text(sql.partial_ratio)
SCORE_TOKEN_SORT = _score_raw_text(sql.token_sort_ratio)
SCORE_TOKEN_SET = _score_raw_text(sql.token_set_ratio)
SCORE_CUSTOM = _score_raw_text(_trigram_overlap)
