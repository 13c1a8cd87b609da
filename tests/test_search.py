"""Verify that pruned searches return exactly the same results as brute-force scoring."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from samefirm.operators import blocking, search
from samefirm.operators.block_scores import count_scores, score_blocks
from samefirm.operators.cells import SALT_COL
from samefirm.operators.groups import apply_to_candidates
from samefirm.operators.search import (
    SearchIndex,
    best_pairs,
    find_pairs_by_threshold,
    find_pairs_within,
)
from samefirm.operators.spec import MatchSpec
from samefirm.sources import workspace
from samefirm.sources.checks import SchemaError
from tests import brute_force
from tests.support import physical_plan, rows

SPEC = MatchSpec(
    block=("state",),
    fuzzy={"name": "name", "street": "street"},
    exact={"city": "city", "phone": "phone", "postal": "postal"},
)
SCHEMA_DDL = ", ".join(f"{column} string" for column in SPEC.columns)
RESULT_COLUMNS = ("a", "b", "points")


def generate_records(key: str, count: int, seed: int) -> list[dict]:
    rng = random.Random(seed)
    words = ["velm", "velmo tools", "tools velmo", "oak", "oak st", "brask", "", None]
    return [
        {
            key: record_id,
            f"{key}_owner": rng.choice(["x", "y", None]),
            "state": rng.choice(["big"] * 6 + ["small", None]),
            **{column: rng.choice(words) for column in SPEC.fuzzy},
            **{column: rng.choice([*"123456", None]) for column in SPEC.exact},
        }
        for record_id in range(count)
    ]


def table(spark, key: str, records: list[dict]):
    return spark.createDataFrame(
        records, f"{key} int, {key}_owner string, {SCHEMA_DDL}"
    )


LEFT, RIGHT = generate_records("a", 70, seed=1), generate_records("b", 50, seed=2)
LEFT += [{**LEFT[0], "a": 100 + i} for i in range(3)]
RIGHT += [{**RIGHT[0], "b": 100 + i} for i in range(3)]
# These names differ, but are long enough that their similarity ratio rounds up to 100.
LEFT.append(
    {**LEFT[0], "a": 200, "state": "big", "name": "q" * 100, "street": "z", "city": "9"}
)
RIGHT.append(
    {
        **LEFT[-1],
        "b": 200,
        "b_owner": None,
        "name": "q" * 101,
        "phone": "",
        "postal": "",
    }
)
ALL_PAIRS = brute_force.score_blocked_pairs(LEFT, RIGHT, SPEC)


def get_expected_matches(pairs: list[tuple], depth: int | None = None) -> Counter:
    def is_top_ranked(record: dict, points: int) -> bool:
        return (
            not depth
            or sum(a is record and score > points for a, _, score in pairs) < depth
        )

    return Counter(
        (a["a"], b["b"], points) for a, b, points in pairs if is_top_ranked(a, points)
    )


@pytest.fixture
def sides(spark, monkeypatch):
    monkeypatch.setattr(blocking, "MIN_LANE_RECORDS", 16)
    return table(spark, "a", LEFT), table(spark, "b", RIGHT)


@pytest.fixture(params=["scanned", "crowded"])
def strategy(request, monkeypatch):
    if request.param == "crowded":
        monkeypatch.setattr(search, "SCAN_PARTNERS", 15)
        monkeypatch.setattr(search, "SMALL_JOB_PAIRS_PER_CORE", 0)


def test_score_blocks_matches_brute_force(sides):
    assert rows(score_blocks(*sides, SPEC), *RESULT_COLUMNS) == get_expected_matches(
        ALL_PAIRS
    )


def test_count_scores_applies_weights(sides):
    left = sides[0].withColumn("m", F.lit(2**31))
    right = sides[1].withColumn("n", F.col("b"))
    actual, expected = Counter(), Counter()
    for row in count_scores(
        left, right, SPEC, ("a_owner", "b_owner"), ("m", "n")
    ).collect():
        actual[row.points, row.label] += row.n_pairs
    for left_row, right_row, points in ALL_PAIRS:
        label = (
            left_row["a_owner"] is not None
            and left_row["a_owner"] == right_row["b_owner"]
        )
        expected[points, label] += 2**31 * right_row["b"]
    assert actual == expected


def test_score_blocks_rejects_ambiguous_columns(sides):
    with pytest.raises(SchemaError, match="Both sides carry a, a_owner"):
        score_blocks(sides[0], sides[0], SPEC)


@pytest.mark.parametrize("min_points", [0, 200, 300, 501])
def test_threshold_search_matches_brute_force(sides, strategy, min_points):
    actual = rows(find_pairs_by_threshold(*sides, SPEC, min_points), *RESULT_COLUMNS)
    assert actual == get_expected_matches(
        [pair for pair in ALL_PAIRS if pair[2] >= min_points]
    )
    assert ((200, 200, 300) in actual) == (min_points <= 300)


def test_salted_duplicates_keep_all_pairs_without_row_explosion(spark, sides, strategy):
    left, right = (df.crossJoin(spark.range(30).toDF(SALT_COL)) for df in sides)
    actual = rows(find_pairs_by_threshold(left, right, SPEC, 300), *RESULT_COLUMNS)
    assert set(actual) == set(
        get_expected_matches([pair for pair in ALL_PAIRS if pair[2] >= 300])
    )
    assert max(actual.values()) < 100


@pytest.mark.parametrize("depth", [1, 3])
def test_best_pairs_includes_all_ties(sides, strategy, depth):
    assert rows(
        best_pairs(*sides, SPEC, "a", depth), *RESULT_COLUMNS
    ) == get_expected_matches(ALL_PAIRS, depth)


def test_best_pairs_applies_per_record_thresholds_and_exclusions(sides, strategy):
    result_df = best_pairs(
        *sides,
        SPEC,
        "a",
        min_points=F.col("a") * 4,
        unless_equal=("a_owner", "b_owner"),
    )
    eligible_pairs = [
        (left, right, points)
        for left, right, points in ALL_PAIRS
        if points >= left["a"] * 4
        and (not left["a_owner"] or left["a_owner"] != right["b_owner"])
    ]
    assert rows(result_df, *RESULT_COLUMNS) == get_expected_matches(
        eligible_pairs, depth=1
    )


@pytest.mark.parametrize(
    "spec",
    [
        MatchSpec(("state",), {"name": "name"}, {}),
        MatchSpec(
            ("state",), {}, {"city": "city", "phone": "phone", "same_state": "state"}
        ),
        SPEC.scored_by(name="token_set", street="partial_ratio"),
        SPEC.scored_by(name="ratio"),
    ],
    ids=["fuzzy only", "exact only", "scorers of parts", "plain ratio"],
)
def test_best_pairs_supports_custom_specs(sides, strategy, spec):
    left, right = (df.select(key, *spec.columns) for df, key in zip(sides, "ab"))
    expected = get_expected_matches(
        brute_force.score_blocked_pairs(LEFT, RIGHT, spec), depth=1
    )
    assert rows(best_pairs(left, right, spec, "a"), *RESULT_COLUMNS) == expected


def test_find_pairs_within_returns_each_pair_once(sides, strategy):
    matches = (
        find_pairs_within(sides[0], SPEC, "a", 200)
        .select("a_1", "a_2", "points")
        .collect()
    )
    pairs = brute_force.score_blocked_pairs(LEFT, LEFT, SPEC)
    expected = [
        (left["a"], right["a"], n) for left, right, n in pairs if left["a"] < right["a"]
    ]
    actual = Counter((*sorted(ids), points) for *ids, points in matches)
    assert actual == Counter(pair for pair in expected if pair[2] >= 200)


def test_small_batches_do_not_shuffle_or_rewrite_indexed_records(
    sides, strategy, monkeypatch
):
    index, plans, original_store = SearchIndex(sides[1], SPEC), [], workspace._store

    def capture_plan_and_store(df, *args):
        plans.append(physical_plan(df))
        return original_store(df, *args)

    monkeypatch.setattr(workspace, "_store", capture_plan_and_store)
    batches = [index.best_pairs(sides[0].filter(f"a % 2 = {n}"), "a") for n in range(3)]
    assert sum(
        (rows(batch, *RESULT_COLUMNS) for batch in batches), Counter()
    ) == get_expected_matches(ALL_PAIRS, 1)
    # Every plan that reads the index should have only a broadcast join between scan and scoring.
    scan_re = r"FileScan parquet \[b#\d+,b_owner#\d+,state"
    plans = [
        plan
        for plan in plans + list(map(physical_plan, batches))
        if re.search(scan_re, plan)
    ]
    plan_fragments = [
        fragment for plan in plans for fragment in re.split(scan_re, plan)[:-1]
    ]
    assert plan_fragments and all(
        "MapInArrow" in fragment for fragment in plan_fragments
    )
    assert not any(
        "Exchange" in fragment.rpartition("MapInArrow")[2]
        for fragment in plan_fragments
    )


def test_index_search_matches_brute_force_without_broadcast(sides, without_broadcasts):
    result_df = SearchIndex(sides[1], SPEC).best_pairs(sides[0], "a")
    assert rows(result_df, *RESULT_COLUMNS) == get_expected_matches(ALL_PAIRS, depth=1)


def test_large_block_search_avoids_cartesian_product(spark):
    def make_companies_df(key: str):
        return spark.range(60_000).selectExpr(
            f"id AS {key}",
            "'one' AS state",
            *(f"hex(xxhash64(id, '{column}')) AS {column}" for column in SPEC.fields),
        )

    best_df = best_pairs(make_companies_df("a"), make_companies_df("b"), SPEC, "a")
    assert best_df.selectExpr("count(*)", "every(a = b AND points = 500)").first() == (
        60_000,
        True,
    )


def test_apply_to_candidates_passes_all_candidates_per_record(sides):
    def add_group_stats(group):
        group["place"] = group["points"].rank(method="min", ascending=False)
        left_ids = str(sorted(set(group["a"])))
        return group.assign(size=len(group), owners=left_ids, gap=None).sort_values(
            "points"
        )

    extra_schema = "points int, place int, size int, owners string, gap double"
    result = apply_to_candidates(
        *sides, SPEC, "a", "b", add_group_stats, extra_schema
    ).collect()
    group_sizes = Counter(left["a"] for left, _, _ in ALL_PAIRS)
    assert Counter(row.a for row in result) == group_sizes
    assert all(
        (r.size, r.owners, r.gap) == (group_sizes[r.a], f"[{r.a}]", None)
        for r in result
    )
    best_matches = Counter(
        (row.a, row.b, row.points) for row in result if row.place == 1
    )
    assert best_matches == get_expected_matches(ALL_PAIRS, depth=1)
