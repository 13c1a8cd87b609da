import shutil
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from samefirm.llm import byte_network, jobs, toxicity
from samefirm.llm.quality_classifier import fit_quality, quality_score
from samefirm.llm.tables import LABELS
from samefirm.llm.training import SampleLimit, fit_on_sample
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import rows

LABEL_SCHEMA = "doc_id long, label int"
CLASSIFIERS = {
    "toxicity": (toxicity.fit_toxicity, toxicity.toxicity_score),
    "quality": (lambda *dfs: fit_quality(*dfs, steps=20), quality_score),
}


def make_text_with_phrases(seed: int, *phrases: str) -> str:
    return " ".join(
        f"{generate_text(100 * seed + i, 15)} {phrase}"
        for i, phrase in enumerate(phrases)
    )


def test_ftrl_learns_skip_gram_with_sparse_weights():
    # Synthetic pattern: "zorp" and "blat" are toxic only with exactly one word between them.
    def make_example(i: int) -> str:
        return (
            make_text_with_phrases(i, f"zorp w{i} blat", "end")
            if i % 2
            else make_text_with_phrases(i, "blat", "zorp", "end")
        )

    texts = pa.array(map(make_example, range(700)))
    labels = np.arange(700) % 2
    model = toxicity.train(toxicity.Ftrl(), texts[:600], labels[:600])
    assert ((toxicity.predict(model, texts[600:]) >= 0.5) == labels[600:]).all()
    assert (
        len(model["features"]) < len(set(toxicity.hash_features(texts).feature)) / 100
    )


def test_examples_sorted_by_label_do_not_bias_the_scores():
    texts = pa.array(generate_text(i, 30) for i in range(1200))
    model = toxicity.train(toxicity.Ftrl(), texts[:800], np.arange(800) // 400)
    assert toxicity.predict(model, texts[800:]).mean() == pytest.approx(0.5, abs=0.15)


def test_proximal_step_applies_l1_threshold_and_per_coordinate_learning_rate():
    learner = toxicity.Ftrl(alpha=2, beta=1, l1=1, l2=0.5)
    weights = learner.weights(
        z=np.array([-0.9, -3.0, -3.0, 3.0]), n=np.array([4, 4, 36, 4])
    )
    assert weights.tolist() == [0, 1, 0.5, 0]


def test_ngrams_do_not_cross_document_boundaries():
    batched, single = (
        toxicity.hash_features(pa.array(t)) for t in (["a b", "c d"], ["a b"])
    )
    assert batched.feature[batched.text == 0].tolist() == single.feature.tolist()


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    shapes = {
        name: layer.shape for name, layer in byte_network.init_weights(rng).items()
    }
    weights = {name: rng.normal(0, 0.3, shape) for name, shape in shapes.items()}
    byte_ids = rng.integers(32, 127, (4, byte_network.CHUNK_BYTES))
    labels = np.array([0, 1, 1, 0])
    texts = pa.array([bytes(row.tolist()).decode() for row in byte_ids])

    def loss(overrides: dict) -> float:
        return -np.log(
            np.abs(1 - labels - byte_network.predict(weights | overrides, texts))
        ).mean()

    gradients = byte_network.compute_gradients(
        weights, byte_ids, np.full(4, byte_ids.shape[1]), labels
    )
    for name, layer in weights.items():
        perturbation = rng.normal(0, 1e-7, layer.shape)
        finite_diff = (
            loss({name: layer + perturbation}) - loss({name: layer - perturbation})
        ) / 2
        assert (gradients[name] * perturbation).sum() == pytest.approx(
            finite_diff, rel=1e-4
        )


def test_network_scores_full_text_independently_of_batch():
    def corrupt(text: str) -> str:
        return text.upper().replace(" ", "!! ")

    examples = [
        generate_text(i, 80) if i % 2 else corrupt(generate_text(i, 80))
        for i in range(60)
    ]
    model = byte_network.train(pa.array(examples), np.arange(60) % 2, steps=60, seed=0)
    prefix = generate_text(100, 300)
    body = generate_text(101, 5000)
    texts = pa.array([prefix + corrupt(body), "", corrupt(prefix) + body])
    scores = byte_network.predict(model, texts)
    assert scores[0] < 0.1 and scores[2] > 0.9
    unbatched_scores = [
        byte_network.predict(model, texts[i : i + 1])[0] for i in range(3)
    ]
    assert unbatched_scores == pytest.approx(scores)


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_edge_case_rows_and_labels_yield_valid_probabilities(
    spark, odd_documents, name
):
    fit, score = CLASSIFIERS[name]
    labels = [(0, 0), (1, 1), (5, 0), (5, 1), (7, 0), (-8, 1)]
    labels += [(3, None), (4, 7), (None, 1), (99, 0)]
    model = fit(odd_documents, spark.createDataFrame(labels, LABEL_SCHEMA))
    scored = odd_documents.select("text", score(spark, model).alias("p")).collect()
    assert len(scored) == len(make_edge_case_rows()) and all(
        0 <= row.p <= 1 for row in scored
    )
    text_score_pairs = {(row.text or "", round(row.p, 9)) for row in scored}
    assert len(text_score_pairs) == len({row.text or "" for row in scored})


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_scores_default_to_one_half_without_labels(
    spark, odd_documents, no_documents, name
):
    fit, score = CLASSIFIERS[name]
    default_score = score(
        spark, fit(no_documents, spark.createDataFrame([], LABEL_SCHEMA))
    )
    assert rows(odd_documents.select(default_score)) == Counter(
        {(0.5,): len(make_edge_case_rows())}
    )
    assert no_documents.select(default_score).collect() == []


def test_sample_respects_limits_regardless_of_partitioning(spark):
    corpus = documents(spark, [(i, f"{i:010d}" * (1 + i % 2)) for i in range(200)])
    labels = corpus.selectExpr("doc_id", "doc_id % 2 AS label")

    def collect_sample(df) -> dict:
        limit = SampleLimit(documents=40, text_bytes=600)
        return fit_on_sample(
            df, labels, limit, lambda texts, _: {"texts": texts.to_pylist()}
        )

    baseline = collect_sample(corpus)
    assert Counter(map(len, baseline["texts"])) == {10: 20, 20: 15}
    assert collect_sample(corpus.repartition(5)) == baseline


@pytest.mark.parametrize(
    ("job", "label", "fold", "n_folds", "least_accuracy"),
    [
        (jobs.score_toxicity, "toxic", 0, 5, 0.92),
        (jobs.score_quality, "quality", 2, 4, 0.96),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, labelled_dir, tmp_path, job, label, fold, n_folds, least_accuracy
):
    scored = job(spark, labelled_dir)
    held_out = (
        scored.filter("held_out")
        .join(LABELS.read(spark, labelled_dir), "doc_id")
        .collect()
    )
    assert np.mean([row.predicted == row[label] for row in held_out]) >= least_accuracy

    labels = pq.read_table(f"{labelled_dir}/labels.parquet")
    train_mask = [
        zlib.crc32(b"%d" % i) % n_folds != fold for i in labels["doc_id"].to_pylist()
    ]
    pq.write_table(labels.filter(train_mask), tmp_path / "labels.parquet")
    shutil.copy(f"{labelled_dir}/documents.parquet", tmp_path)
    assert len(held_out) == train_mask.count(False)
    assert rows(job(spark, str(tmp_path))) == rows(scored)
