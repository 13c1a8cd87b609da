import pytest

from samefirm.operators import evaluation
from tests.support import rows


def test_best_cutoff_returns_lowest_cutoff_on_ties(spark):
    # In floating point, 0.29 * 100 is just below 29, but a score of 0.29 must meet the 0.29 cutoff.
    pairs_df = spark.createDataFrame(
        [(0.2, 0), (0.29, 0), (0.7, 1), (0.9, 1)], ["score", "label"]
    )
    assert evaluation.best_cutoff(pairs_df, "score", "label") == 0.3
    assert evaluation.best_cutoff(pairs_df, "score", "label", steps=4) == 0.5


def test_classification_report_applies_row_weights(spark):
    outcomes = [(1, 1, 2), (0, 1, 1), (1, 0, 1), (0, 0, 4), (None, 1, 9)]
    pairs_df = spark.createDataFrame(outcomes, "label int, guess int, n int")
    report = evaluation.classification_report(
        pairs_df, "label", "guess", weight="n"
    ).collect()
    assert {row.report_row: (row.f1, row.support) for row in report} == {
        "0": (0.8, 5),
        "1": (pytest.approx(2 / 3), 3),
        "accuracy": (0.75, 8),
        "macro avg": (pytest.approx(11 / 15), 8),
        "weighted avg": (0.75, 8),
    }


def collect_histogram(spark, scores: list[float]) -> list:
    df = spark.createDataFrame([(score,) for score in scores], "score double")
    return evaluation.score_histogram(df, "score").orderBy("bin").collect()


def test_histogram_assigns_boundary_scores_to_upper_bin(spark):
    bins = collect_histogram(spark, [0.1, 0.17, 0.31, 0.8, 0.8])
    assert [row.n_pairs for row in bins] == [1, 1, 0, 1, 0, 0, 0, 0, 0, 2]


def test_histogram_uses_unit_width_range_for_constant_scores(spark):
    bins = collect_histogram(spark, [0.3, 0.3])
    assert (bins[0].lower_edge, bins[-1].upper_edge, bins[5].n_pairs) == (-0.2, 0.8, 2)
