from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from samefirm.llm import jobs, mixing
from samefirm.llm.cube_method import fly, run_landing_phase
from samefirm.llm.mixing import apply_mixture, plan_mixture
from samefirm.llm.tables import read_documents
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import rows

UNITS = st.lists(
    st.tuples(st.sampled_from([0, 1, 5, 5, 40, 9000]), st.integers(0, 20)), min_size=1
)


def summarize_by_source(plan, source_col: str = "origin.source") -> dict:
    agg_exprs = "max(target) target, sum(taken) taken, sum(size) size, max(size) largest, count(*) n"
    summary = plan.groupBy(source_col).agg(
        *map(F.expr, [*agg_exprs.split(", "), "sum(copies) copies"])
    )
    return {row[0]: row for row in summary.collect()}


@given(UNITS, st.integers(0, 100))
def test_flight_phase_preserves_totals_and_leaves_at_most_two_fractional_units(
    units, seed
):
    sizes, scaled_probs = np.array(units).T
    probs = fly(sizes, scaled_probs / 20, np.random.default_rng(seed))
    assert probs.sum() == pytest.approx(scaled_probs.sum() / 20)
    assert probs @ sizes == pytest.approx(scaled_probs @ sizes / 20, abs=1e-3)
    assert ((0 <= probs) & (probs <= 1)).all() and np.count_nonzero(probs % 1) <= 2
    selected = run_landing_phase(sizes, probs)
    assert (
        set(selected) <= {0, 1}
        and abs((selected - probs) @ sizes) <= sizes.max() / 2 + 1e-6
    )


def test_flight_phase_preserves_inclusion_probabilities():
    sizes = np.array([1, 2, 2, 7, 20, 50, 300])
    probs = np.linspace(0.1, 0.9, 7)
    trials = [fly(sizes, probs, np.random.default_rng(seed)) for seed in range(3000)]
    assert np.mean(trials, axis=0) == pytest.approx(probs, abs=0.03)


def test_sample_stays_balanced_with_size_outlier():
    sizes = np.append(20_000, np.random.default_rng(0).lognormal(5.5, 1, 500)).astype(
        int
    )
    for seed in range(10):
        probs = fly(sizes, np.full(len(sizes), 0.35), np.random.default_rng(seed))
        assert run_landing_phase(sizes, probs) @ sizes == pytest.approx(
            0.35 * sizes.sum(), rel=0.005
        )


def test_excess_from_capped_sources_is_redistributed_iteratively(spark):
    word_counts = {"Z": 10, "a": 100, "é": 800, None: 90}
    corpus = [
        (None, "w " * 10, "en", name)
        for name, n in word_counts.items()
        for _ in range(n // 10)
    ]
    summary = summarize_by_source(plan_mixture(documents(spark, corpus), [5, 2, 1]))
    targets = {"Z": 30, "a": 300, "é": 400, None: 270}
    assert {source: row.target for source, row in summary.items()} == pytest.approx(
        targets
    )
    assert {source: row.taken for source, row in summary.items()} == targets


def test_source_split_across_batches_is_balanced_regardless_of_partitioning(
    spark, without_broadcasts
):
    sources = ["hot", "hot", "hot", "cold", "unwanted"]
    corpus = documents(
        spark, [(i, "w " * (i * i % 97), "en", sources[i % 5]) for i in range(500)]
    )

    def build_plan(df):
        return plan_mixture(df, {"hot": 1, "cold": 1}, share=0.7, units_per_flight=16)

    baseline = build_plan(corpus)
    for source, row in summarize_by_source(baseline).items():
        assert abs(row.taken - row.target) <= row.largest / 2
        assert abs(row.copies - row.n * row.target / row.size) < 2
        assert (row.target == 0) == (source == "unwanted")
    assert rows(build_plan(corpus.repartition(7))) == rows(baseline)


def test_heavily_duplicated_rows_are_split_across_batches(spark, monkeypatch):
    def fly_with_size_limit(sizes, probs, rng):
        if len(sizes) > 100:
            raise MemoryError(f"{len(sizes)} units in one flight")
        return fly(sizes, probs, rng)

    monkeypatch.setattr(mixing, "fly", fly_with_size_limit)
    duplicates = [(None, "page not found", "en", "web")] * 400
    corpus = documents(
        spark, duplicates + [(i, "w w w", "en", "books") for i in range(200)]
    )
    plan, repartitioned_plan = (
        plan_mixture(df, [1], units_per_flight=32)
        for df in (corpus, corpus.repartition(5))
    )
    assert rows(plan) == rows(repartitioned_plan)
    assert rows(apply_mixture(corpus, plan), "source") == {
        ("web",): 300,
        ("books",): 300,
    }


def test_edge_case_rows_are_resampled_unchanged_with_planned_counts(odd_documents):
    plan = plan_mixture(odd_documents, [5, 2, 1], share=0.05)
    mixed = rows(apply_mixture(odd_documents, plan))
    plan_rows = plan.collect()
    assert len(plan_rows) == len(make_edge_case_rows()) and set(mixed) <= set(
        rows(odd_documents)
    )
    actual = Counter(
        (r[0], len((r[1] or "").encode().split()), r[3]) for r in mixed.elements()
    )
    copies = [row for row in plan_rows for _ in range(row.copies)]
    assert actual == Counter(
        (row.doc_id, row.size, row.origin.source) for row in copies
    )


def test_empty_input_returns_empty_mixture(no_documents):
    assert apply_mixture(no_documents, plan_mixture(no_documents, [1])).isEmpty()


def test_job_allocates_full_word_budget(spark, sample_dir):
    plan = jobs.mix_sources(spark, sample_dir)
    summaries = summarize_by_source(
        plan.join(read_documents(spark, sample_dir), "doc_id"), "source"
    ).values()
    assert sum(row.target for row in summaries) == pytest.approx(
        sum(row.size for row in summaries)
    )
    assert all(abs(row.taken - row.target) <= row.largest / 2 for row in summaries)
    assert plan.filter("taken > 3 * size OR target > 3 * source_size").isEmpty()
