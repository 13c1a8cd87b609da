import re
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from samefirm.llm import jobs
from samefirm.llm.quality_rules import apply_quality_rules
from samefirm.llm.robust_covariance import (
    RobustCovariance,
    chi_square_cdf,
    chi_square_quantile,
)
from samefirm.llm.text_statistics import text_statistics
from samefirm.llm.text_statistics_sql import TEXT_STATISTICS
from samefirm.sources.workspace import stage
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import physical_plan, rows


def reference_statistics(text: str | None) -> tuple:
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    covered = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_words_in_repeated_trigrams_are_counted_once(spark):
    texts = ["a b c x a b c", "a a a a", "a a a", "a b\na b\n \n \na b "]
    stats = documents(spark, list(enumerate(texts))).select(
        text_statistics().alias("counts")
    )
    actual = stats.select("counts.n_repeat_words", "counts.n_dup_lines").collect()
    assert list(map(tuple, actual)) == [(6, 0), (4, 0), (0, 0), (6, 1)]


def test_job_statistics_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(TEXT_STATISTICS).to_arrow_table()
    result = jobs.check_quality_rules(spark, sample_dir)
    assert rows(result, *expected.column_names) == Counter(
        zip(*expected.to_pydict().values())
    )
    assert not re.search("Python|Pandas|Arrow", physical_plan(result))


def test_computes_statistics_and_flags_for_edge_case_rows(odd_documents):
    result = apply_quality_rules(odd_documents).collect()
    expected = Counter(
        (row[0], *reference_statistics(row[1])) for row in make_edge_case_rows()
    )
    assert Counter(row[:6] for row in result) == expected
    assert {row.doc_id for row in result if not row.kept} == {0, 1, 2, 3, 4, 2**62}
    assert all(row.kept != row.base_failed for row in result)


def test_empty_input_returns_empty_result(no_documents):
    assert apply_quality_rules(no_documents).isEmpty()


def test_outliers_are_detected_per_source(spark):
    def make_tabular_text(seed: int) -> str:
        return " | ".join(generate_text(seed, 100).split())

    is_table = [i % 3 == 0 for i in range(30)] + [i % 3 != 0 for i in range(30)]
    corpus = [
        (
            i,
            make_tabular_text(i) if tabular else generate_text(i, 100),
            "en",
            "essays" if i < 30 else "tables",
        )
        for i, tabular in enumerate(is_table)
    ]
    rejected = apply_quality_rules(documents(spark, corpus)).where("NOT kept")
    assert sorted(row.doc_id for row in rejected.collect()) == list(range(0, 60, 3))


def test_distances_match_brute_force_minimum_covariance_determinant(spark):
    def fit_and_score(
        points: np.ndarray, subset: np.ndarray, support_fraction: float
    ) -> tuple[float, np.ndarray]:
        consistency_factor = support_fraction / chi_square_cdf(
            chi_square_quantile(support_fraction, 2), 4
        )
        scatter = consistency_factor * np.cov(subset.T, bias=True) + np.eye(2)
        centred = points - subset.mean(axis=0)
        return np.linalg.det(scatter), (centred @ np.linalg.inv(scatter) * centred).sum(
            axis=1
        )

    rng, records, expected = np.random.default_rng(0), [], []
    for group in range(4):
        correlated = rng.normal(size=(9, 2)) @ [[4, 3], [0, 1]]
        points = (
            np.round(np.vstack([correlated, rng.normal(size=(4, 2)) + (30, -30)]) * 32)
            / 32
        )
        subsets = (np.array(subset) for subset in combinations(points, 7))
        _, raw_distances = min(
            (fit_and_score(points, subset, 0.5) for subset in subsets),
            key=lambda fit: fit[0],
        )
        inliers = points[raw_distances <= chi_square_quantile(0.975, 2)]
        expected += fit_and_score(points, inliers, 0.975)[1].tolist()
        records += [(group, *point) for point in points.tolist()]

    indexed_records = [(i, *row) for i, row in enumerate(records)]
    points = stage(
        spark.createDataFrame(indexed_records, "i int, g int, u double, v double")
    )
    actual = (
        RobustCovariance(points, "g", ["u", "v"])
        .with_distance(points)
        .orderBy(F.col("i"))
    )
    assert [row.distance for row in actual.collect()] == pytest.approx(expected)


def test_chi_square_quantiles_match_known_values():
    assert chi_square_quantile(0.975, 2) == pytest.approx(7.3778, abs=1e-4)
    assert chi_square_quantile(0.999, 4) == pytest.approx(18.4668, abs=1e-4)
