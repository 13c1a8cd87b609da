import random
from collections import Counter

import pytest

from samefirm.operators import assignment
from samefirm.operators.assignment import assign_one_to_one
from samefirm.operators.spec import MatchSpec
from samefirm.plans.candidates_sql import SCORE_CANDIDATES
from samefirm.plans.matching import one_to_one_links
from tests import brute_force
from tests.support import rows, run_sql

SPEC = MatchSpec(("state",), {}, {"city": "city", "phone": "phone", "postal": "postal"})


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir", "empty_dir"])
def test_links_match_brute_force_greedy_assignment(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"SELECT account_id, client_key, scores_sum FROM ({SCORE_CANDIDATES})"
    pairs = [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]
    expected = brute_force.greedy_assignment([pair for pair in pairs if pair[2] >= 3])
    assert rows(one_to_one_links(spark, data_dir)) == Counter(expected)


@pytest.mark.parametrize("seed", [1, 2])
def test_parallel_assignment_matches_sequential_greedy(spark, monkeypatch, seed):
    monkeypatch.setattr(assignment, "MAX_SWEPT_PAIRS", 12)
    monkeypatch.setattr(assignment, "LEADING_RECORDS", 4)
    rng = random.Random(seed)

    def make_records(id_col: str) -> list[dict]:
        return [
            {id_col: i, "state": i % 30, **{c: rng.randrange(2) for c in SPEC.exact}}
            for i in range(270)
        ]

    left, right = make_records("a"), make_records("b")
    scored = brute_force.score_blocked_pairs(left, right, SPEC)
    pairs = [
        (row_a["a"], row_b["b"], points)
        for row_a, row_b, points in scored
        if points >= 100
    ]
    input_dfs = spark.createDataFrame(left), spark.createDataFrame(right)
    links_df = assign_one_to_one(*input_dfs, SPEC, "a", "b", min_points=100)
    assert rows(links_df) == Counter(brute_force.greedy_assignment(pairs))


def test_large_duplicate_groups_are_assigned_in_id_order(spark):
    def make_duplicates(id_col: str, n_rows: int):
        return spark.range(n_rows).selectExpr(
            f"id AS {id_col}", *(f"1 AS {c}" for c in SPEC.columns)
        )

    links_df = assign_one_to_one(
        make_duplicates("a", 80_000), make_duplicates("b", 50_000), SPEC, "a", "b", 300
    )
    assert links_df.selectExpr("count(*)", "every(a = b)").first() == (50_000, True)
