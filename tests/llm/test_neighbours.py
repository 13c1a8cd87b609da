import numpy as np
import pytest

from samefirm.llm import jobs
from samefirm.llm.neighbours import OneBitIndex
from samefirm.llm.one_bit_codes import (
    IndexBlock,
    encode,
    estimate_cosines,
    random_rotation,
    l2_normalize,
)
from samefirm.llm.tables import EMBEDDINGS
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<float>"


def reference_neighbours(
    ids: np.ndarray, vectors: np.ndarray, query_stride: int, k: int
) -> dict:
    unit_vectors = l2_normalize(vectors)
    neighbours = {}
    for query in np.flatnonzero(ids % query_stride == 0):
        scores = (unit_vectors * unit_vectors[query]).sum(axis=1)
        nearest = [i for i in np.lexsort((ids, -scores)) if i != query][:k]
        neighbours |= {(ids[query], ids[i]): scores[i] for i in nearest}
    return neighbours


def assert_recall(actual, expected: dict) -> None:
    scores = {(row.query_id, row.vec_id): row.score for row in actual.collect()}
    hits = scores.keys() & expected.keys()
    assert len(scores) == len(expected) and len(hits) >= 0.98 * len(expected)
    assert all(
        scores[pair] == pytest.approx(expected[pair], abs=1e-12) for pair in hits
    )


def test_cosine_estimates_are_unbiased_with_calibrated_error_bounds():
    vectors = np.random.default_rng(0).normal(size=(600, 48)) + 0.5
    centroid = l2_normalize(vectors).mean(axis=0)
    rotation = random_rotation(48, 128, seed=1)
    codes = encode(vectors[100:], centroid, rotation)
    cosines, errors = estimate_cosines(vectors[:100], codes, centroid, rotation)
    z_scores = (
        cosines - l2_normalize(vectors[:100]) @ l2_normalize(vectors[100:]).T
    ) / errors
    assert codes.bits.shape == (500, 16)
    assert abs(z_scores.mean()) < 0.05 and 0.9 < z_scores.std() < 1.05


def test_error_bounds_prune_most_candidates_before_reranking():
    rerank_counts = []

    class CountingBlock(IndexBlock):
        def _rerank(self, top_k, queries, candidate_mask, offset, k):
            rerank_counts.append(candidate_mask.sum())
            return super()._rerank(top_k, queries, candidate_mask, offset, k)

    ids = np.arange(10_000)
    vectors = np.random.default_rng(0).normal(size=(10_000, 64))
    centroid = np.zeros(64)
    rotation = random_rotation(64, 256, seed=0)
    block = CountingBlock(
        ids, vectors, encode(vectors, centroid, rotation), centroid, rotation
    )
    actual = block.search(ids[::25], vectors[::25], k=5, error_margin=3.0)
    expected = reference_neighbours(ids, vectors, 25, 5)
    hits = set(zip(25 * actual.query, actual.candidate)) & expected.keys()
    assert len(hits) >= 0.99 * len(expected)
    assert sum(rerank_counts) < 0.05 * 400 * 10_000


def test_job_meets_recall_threshold(spark, sample_dir):
    pdf = EMBEDDINGS.read(spark, sample_dir).toPandas()
    expected = reference_neighbours(
        pdf.vec_id.values, np.stack(pdf.embedding).astype(float), 50, 5
    )
    assert_recall(jobs.find_neighbours(spark, sample_dir), expected)


def test_recall_holds_with_multiple_blocks_and_duplicate_vectors(spark):
    vectors = (
        np.random.default_rng(1).normal(size=(300, 16)).astype(np.float32).astype(float)
    )
    vectors[::3] = vectors[0]
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    actual = OneBitIndex(df).search(
        df.where("vec_id % 2 = 0"), k=3, block_components=1600
    )
    assert_recall(actual, reference_neighbours(np.arange(300), vectors, 2, 3))


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 0.0]),
        (3, [2.0, 0.0]),
        (1, [4.0, 0.0]),
        (2, [0.0, 3e38]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, -float("inf")],
    ]
    invalid_rows = [
        (None, [1.0, 0.0]),
        (4, [1.0, 0.0, 0.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(valid_rows + invalid_rows, SCHEMA)
    )
    actual = OneBitIndex(df).search(df.where("vec_id NOT IN (1, 2, 3)"), k=5)
    assert sorted(map(tuple, actual.collect())) == [
        (0, 1, 1, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 2, 0.0),
    ]


def test_returns_no_neighbours_without_candidates(spark):
    empty_df, single_row_df = (
        spark.createDataFrame(data, SCHEMA) for data in ([], [(0, [1.0])])
    )
    assert OneBitIndex(empty_df).search(single_row_df, k=5).isEmpty()
    assert OneBitIndex(single_row_df).search(single_row_df, k=5).isEmpty()
