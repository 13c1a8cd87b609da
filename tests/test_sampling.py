import math
from collections import Counter

import pytest
from samefirm.plans import labeled, verdicts
from samefirm.plans.labeled_sql import BUILD_LABELED_PAIRS
from tests.support import assert_equals_sql, rows, run_sql


@pytest.fixture
def examples(spark):
    label_expr = "CASE WHEN id = 1 THEN 7 WHEN id < 4 THEN NULL ELSE int(id % 97 = 0) END AS label"
    return spark.range(30_003).selectExpr("id", label_expr)


def assert_test_shares(split_df, test_fraction: float) -> None:
    counts = rows(split_df, "label", "split")
    for label, n_rows in rows(split_df, "label").items():
        assert counts[(*label, "test")] == math.floor(n_rows * test_fraction + 0.5)


def test_sampled_pairs_are_subset_of_labeled_pairs(spark, odd_dir):
    all_pairs_df = labeled.sample_pairs(spark, odd_dir, fraction=1.0)
    sql = f"SELECT * EXCLUDE (client_ref, client_id) FROM ({BUILD_LABELED_PAIRS})"
    assert_equals_sql(all_pairs_df, sql, odd_dir)
    population = rows(all_pairs_df)
    sample = rows(labeled.sample_pairs(spark, odd_dir, fraction=0.3))
    assert sample <= population
    expected_size = 0.3 * len(population)
    assert len(sample) == pytest.approx(expected_size, abs=4 * math.sqrt(expected_size))


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_split_jobs_preserve_all_pairs(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    population_sql_by_job = {
        labeled.split_pairs: f"SELECT account_id, client_key, label FROM ({BUILD_LABELED_PAIRS})",
        verdicts.stratified_split: "SELECT pair_id, is_match FROM review_pairs WHERE is_match < 2",
    }
    for job, sql in population_sql_by_job.items():
        split_df = job(spark, data_dir)
        population = Counter(
            tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()
        )
        assert rows(split_df.drop("split")) == population
        assert_test_shares(split_df, 0.2)
