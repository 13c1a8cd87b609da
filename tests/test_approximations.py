import random
import string
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from samefirm.functions import expressions_sql as sql
from samefirm.functions.sketches import letter_parity
from samefirm.operators.cleaning import FIELDS
from samefirm.plans import companies_sql
from samefirm.plans.profiling import approx_field_cardinality
from tests import brute_force
from tests.support import evaluate, rows, run_sql

SORTED_TOKENS_SQL = sql.sort_tokens(
    "nullif(name_clean, '') || ' ' || nullif(street_clean, '')"
)
ALL_SIMILAR_PAIRS_SQL = f"""
WITH a AS MATERIALIZED (
    SELECT account_id, {SORTED_TOKENS_SQL} AS text FROM {companies_sql.select_cleaned_accounts()}
    WHERE {companies_sql.IS_ELIGIBLE_ACCOUNT}
), c AS MATERIALIZED (
    SELECT client_key, {SORTED_TOKENS_SQL} AS text FROM {companies_sql.select_cleaned_clients()}
    WHERE {companies_sql.IS_ELIGIBLE_CLIENT}
)
SELECT account_id, client_key, {sql.ratio("a.text", "c.text")} AS score FROM a, c
WHERE length(a.text) BETWEEN 0.8 * length(c.text) AND length(c.text) / 0.8
"""


def test_letter_parity_gives_lower_bound_on_indel_distance(spark):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices("ab 1Ж𠮷", k=rng.choice([0, 1, 5, 30, 300])))
        for _ in range(120)
    ]
    pairs = [*pairwise(texts), *((text, text[1:] + "a") for text in texts)]
    hamming_expr = F.bit_count(letter_parity("a").bitwiseXOR(letter_parity("b")))
    for (a, b), distance in zip(
        pairs, evaluate(spark, hamming_expr, pairs, "a string, b string")
    ):
        assert distance <= len(a) + len(b) - 2 * brute_force.lcs_length(a, b)


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir", "empty_dir"])
def test_cardinality_estimates_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    estimates = {
        row.field: row[1:]
        for row in approx_field_cardinality(spark, data_dir).collect()
    }
    assert sorted(estimates) == sorted(FIELDS)
    for field, (n_values, *approx_distinct) in estimates.items():
        counts_sql = f"""
            {companies_sql.WITH_VALID_RECORDS}
            SELECT count(*), count(DISTINCT {field}_clean) FILTER (client_key IS NULL),
                count(DISTINCT {field}_clean) FILTER (account_id IS NULL),
                count(DISTINCT {field}_clean)
            FROM (FROM accounts UNION ALL BY NAME FROM clients) WHERE {field}_clean != ''
        """
        exact_count, *exact_distinct = (
            run_sql(counts_sql, data_dir).to_pylist()[0].values()
        )
        assert n_values == exact_count
        assert approx_distinct == pytest.approx(exact_distinct, rel=0.02)
