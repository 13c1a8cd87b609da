import operator

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from samefirm.functions import similarity
from samefirm.functions.subsequence import TextPairs
from samefirm.operators import scoring
from samefirm.plans import pair_scores
from tests import brute_force
from tests.support import evaluate, physical_plan, rows

# Expected scores, in order: ratio, partial ratio, token sort and token set.
KNOWN_SCORES = {
    ("vlm", "vlm company"): [43, 100, 43, 100],
    ("acme tools", "tools acme"): [50, 57, 100, 100],
    ("acme tools", "acme tools west"): [80, 100, 80, 100],
    ("kitten", "sitting"): [62, 67, 62, 62],
    ("tide", "diet"): [50, 57, 50, 50],
    ("abcdefgh", "aijklmno"): [12, 12, 12, 12],
    ("a" * 23 + "b" * 17, "a" * 23 + "c" * 17): [57, 57, 57, 57],
    ("𠮷a", "𠮷b"): [50, 50, 50, 50],
    ("Café", "CAF!"): [25, 25, 100, 100],
    ("", ""): [100, 100, 100, 0],
    ("!", "?"): [0, 0, 100, 0],
    ("", "x"): [0, 0, 0, 0],
    (None, "x"): [0, 0, 0, 0],
    ("", None): [0, 0, 0, 0],
    (None, None): [0, 0, 0, 0],
}


def texts(alphabet: str, lengths: list[int]):
    strings = st.sampled_from(lengths).flatmap(
        lambda n: st.text(alphabet, min_size=n, max_size=n)
    )
    return st.lists(
        st.tuples(st.none() | strings, st.none() | strings), min_size=1, max_size=8
    )


def make_text_pairs(pairs: list[tuple]) -> tuple[TextPairs, np.ndarray]:
    left, right = (pa.array(values, pa.string()) for values in zip(*pairs))
    return TextPairs(left, right), np.arange(len(pairs))


def test_scorers_return_known_scores(spark):
    scores = F.array(
        *(scorer("a", "b") for scorer in similarity.FUZZY_SCORERS.values())
    )
    actual = evaluate(spark, scores, list(KNOWN_SCORES), "a string, b string")
    assert dict(zip(KNOWN_SCORES, actual)) == KNOWN_SCORES


@given(texts("ab 𠮷", [0, 1, 7, 31, 32, 33, 62, 63, 64, 126, 127, 200]))
def test_ratio_is_exact_across_machine_word_boundaries(pairs):
    text_pairs, indices = make_text_pairs(pairs)
    scores = text_pairs.ratio(indices, indices)
    assert scores.tolist() == [brute_force.ratio(*pair) for pair in pairs]
    assert (text_pairs.ratio_ceiling(indices, indices) >= scores).all()


@given(texts("abc", [0, 1, 2, 3, 8, 25]))
def test_partial_ratio_checks_every_window(pairs):
    text_pairs, indices = make_text_pairs(pairs)
    expected = [brute_force.partial_ratio(*pair) for pair in pairs]
    assert text_pairs.partial_ratio(indices, indices).tolist() == expected


def test_ratio_is_exact_for_long_strings_with_large_alphabet():
    rng = np.random.default_rng(0)
    sizes = [(1500, 900), (40, 1200), (60, 60)]
    pairs = [
        tuple("".join(map(chr, rng.integers(0x4E00, 0x5100, n))) for n in s)
        for s in sizes
    ]
    text_pairs, indices = make_text_pairs(pairs)
    assert text_pairs.ratio(indices, indices).tolist() == [
        brute_force.ratio(*p) for p in pairs
    ]


@settings(max_examples=5)
@given(
    st.lists(
        st.tuples(*[st.text("aAb_1 -éЖ𠮷Ａ", max_size=14)] * 2),
        min_size=60,
        max_size=60,
    )
)
def test_token_scorers_match_brute_force(spark, pairs):
    scores = F.array(
        similarity.token_sort_ratio("a", "b"), similarity.token_set_ratio("a", "b")
    )
    expected = [
        [brute_force.token_sort(*pair), brute_force.token_set(*pair)] for pair in pairs
    ]
    assert evaluate(spark, scores, pairs, "a string, b string") == expected


@pytest.fixture
def pair(spark):
    schema = (
        "name_1 string, name_2 string, phone_1 string, phone_2 string, nothing string"
    )
    return spark.createDataFrame(
        [("vlm", "vlm company", "123456", "123456", None)], schema
    )


def test_score_columns_are_added_without_shuffle(pair):
    fuzzy = {"name": ("name_1", "name_2", similarity.token_sort_ratio)}
    exact = {"phone": ("phone_1", "phone_2"), "nulls": ("nothing", "nothing")}
    scored_df = scoring.add_score_sum(
        scoring.add_scores(pair, fuzzy, exact), fuzzy, exact
    )
    assert scored_df.drop(*pair.columns).first().asDict() == {
        "name_score": 43,
        "phone_score": 1,
        "nulls_score": 0,
        "points": 143,
        "scores_sum": 1.43,
        "score_normalized": 143 / 300,
    }
    assert "Exchange" not in physical_plan(scored_df)


def test_add_scores_defaults_to_noop_and_prefers_exact_on_name_collision(pair):
    assert scoring.add_scores(pair).collect() == pair.collect()
    columns = ("name_1", "name_2")
    scored_df = scoring.add_scores(
        pair, {"name": (*columns, similarity.ratio)}, {"name": columns}
    )
    assert scored_df.first().name_score == 0


def test_scoring_jobs_accept_custom_comparisons(spark, odd_dir):
    fuzzy = {"title": ("name_1", "name_2", similarity.exact_match)}
    spec_df = pair_scores.score_pairs(spark, odd_dir, fuzzy, exact={})
    assert spec_df.columns == [
        "pair_id",
        "title_score",
        "scores_sum",
        "score_normalized",
    ]
    udf_df = pair_scores.score_custom(spark, odd_dir, operator.eq)
    assert rows(spec_df, "pair_id", "title_score") == rows(
        udf_df, "pair_id", "name_score"
    )


def test_python_scorer_is_not_called_with_nulls(pair):
    scorer = similarity.python_scorer(lambda left, right: len(left) / len(right))
    fuzzy = {
        "length": ("name_1", "phone_1", scorer),
        "absent": ("name_1", "nothing", scorer),
    }
    assert scoring.add_scores(pair, fuzzy).first()[-2:] == (0.5, 0.0)
