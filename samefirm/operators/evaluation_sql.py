"""DuckDB SQL evaluation queries over a table with ``label`` and ``points`` (0 to 500)."""

from samefirm.functions.expressions_sql import share


def confusion_counts(label: str, prediction: str) -> str:
    return f"""
        count(*) FILTER ({label} = 1 AND {prediction}) AS tp,
        count(*) FILTER ({label} = 0 AND {prediction}) AS fp,
        count(*) FILTER ({label} = 1 AND NOT {prediction}) AS fn,
        count(*) FILTER ({label} = 0 AND NOT {prediction}) AS tn
    """


def classification_report(pairs: str, prediction: str) -> str:
    metrics = ("precision", "recall", "f1")
    accuracy = share("sum(hits)", "sum(support)")
    weighted = ", ".join(
        share(f'sum("{metric}" * support)', "sum(support)") for metric in metrics
    )
    return f"""(
        WITH counts AS (SELECT {confusion_counts("label", prediction)} FROM {pairs}),
        classes AS (
            SELECT *, {share("hits", "predicted")} AS "precision",
                {share("hits", "support")} AS recall,
                {share("2 * hits", "predicted + support")} AS f1
            FROM (
                SELECT '0' AS report_row, tn AS hits, tn + fn AS predicted, tn + fp AS support
                FROM counts
                UNION ALL SELECT '1', tp, tp + fp, tp + fn FROM counts
            )
        )
        SELECT report_row, "precision", recall, f1, support FROM classes
        UNION ALL SELECT 'accuracy', {accuracy}, {accuracy}, {accuracy}, sum(support)::BIGINT
            FROM classes
        UNION ALL SELECT 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
            FROM classes
        UNION ALL SELECT 'weighted avg', {weighted}, sum(support)::BIGINT FROM classes
    )"""


def threshold_sweep(pairs: str) -> str:
    return f"""(
        SELECT *, row_number() OVER (ORDER BY f1 DESC, cutoff_percent) = 1 AS is_best
        FROM (
            SELECT *, {share("tp", "tp + fp")} AS "precision", {share("tp", "tp + fn")} AS recall,
                {share("2 * tp", "2 * tp + fp + fn")} AS f1
            FROM (
                SELECT step::INT AS cutoff_percent,
                    {confusion_counts("label", "points >= 5 * step")}
                FROM range(101) steps(step) LEFT JOIN {pairs} ON true
                GROUP BY step
            )
        )
    )"""


def nonmatch_histogram(pairs: str) -> str:
    return f"""(
        WITH totals AS (SELECT points FROM {pairs} WHERE label = 0),
        bins AS (
            SELECT bin::INT AS bin, IF(low = high, low - 250, low) AS origin,
                IF(low = high, 500, high - low) AS width
            FROM (SELECT min(points) AS low, max(points) AS high FROM totals), range(1, 11) t(bin)
        )
        SELECT bin, (10 * origin + (bin - 1) * width) / 5000 AS lower_edge,
            (10 * origin + bin * width) / 5000 AS upper_edge,
            count(*) FILTER (
                10 * (points - origin) >= (bin - 1) * width
                AND (10 * (points - origin) < bin * width OR bin = 10)
            ) AS n_pairs
        FROM bins, totals
        GROUP BY bin, origin, width
    )"""
