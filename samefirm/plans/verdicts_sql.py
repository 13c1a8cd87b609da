"""DuckDB SQL equivalents of the evaluation reports on labeled review pairs."""

from samefirm.functions import expressions_sql as sql
from samefirm.operators import evaluation_sql
from samefirm.plans.pair_scores_sql import WITH_CLEANED, WITH_SCORED

_SCORERS = {
    "ratio": sql.ratio,
    "partial_ratio": sql.partial_ratio,
    "token_sort": sql.token_sort_ratio,
    "token_set": sql.token_set_ratio,
}
_SCORES_BY_SCORER = " UNION ALL ".join(f"""
    SELECT '{field}' AS field, '{name}' AS scorer,
        list(score) FILTER (is_match = 1) AS matches, list(score) FILTER (is_match = 0) AS others
    FROM (SELECT is_match, {scorer(f"{field}_1_clean", f"{field}_2_clean")} AS score FROM cleaned)
    """ for field in ("name", "street") for name, scorer in _SCORERS.items())

TUNE_THRESHOLD = f"""
{WITH_SCORED}
SELECT cutoff_percent / 100 AS cutoff, * EXCLUDE (cutoff_percent, is_best)
FROM {evaluation_sql.threshold_sweep("scored")} WHERE is_best
"""

CLASSIFICATION_REPORT = f"""
{WITH_SCORED} SELECT * FROM {evaluation_sql.classification_report("scored", "points >= 300")}
"""

SCORE_HISTOGRAM = (
    f"{WITH_SCORED} SELECT * FROM {evaluation_sql.nonmatch_histogram('scored')}"
)

COMPARE_SCORERS = f"""
{WITH_CLEANED}
SELECT field, scorer, list_avg(matches) AS mean_match, list_avg(others) AS mean_nonmatch,
    list_avg(flatten(list_transform(
        matches, lambda high: list_transform(others, lambda low: (sign(high - low) + 1) / 2)
    ))) AS auc
FROM ({_SCORES_BY_SCORER})
"""
