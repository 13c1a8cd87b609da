"""DuckDB batch query that computes the final result of the review-queue stream."""

from samefirm.functions.expressions_sql import share
from samefirm.operators.evaluation_sql import confusion_counts
from samefirm.plans.pair_scores_sql import WITH_SCORED

STREAM_REVIEW_QUALITY = f"""
{WITH_SCORED}
SELECT make_timestamp(epoch_us(queued_at))::DATE AS queue_date, count(*) AS n_pairs,
    {confusion_counts("label", "points >= 300")}, {share("2 * tp", "2 * tp + fp + fn")} AS f1
FROM scored GROUP BY queue_date
"""
