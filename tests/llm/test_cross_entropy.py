import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from samefirm.llm import jobs
from samefirm.llm.cross_entropy import cross_entropy_difference
from samefirm.llm.tables import LABELS
from samefirm.llm.vocabulary import MAX_COMMON_WORDS, UNKNOWN, Vocabulary
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def reference_losses(
    texts: list[str], in_target: list[bool], order: int, prior: float
) -> list[tuple]:
    tokenized = [re.findall(r"\w+", text.lower()) for text in texts]
    word_counts = Counter(
        word
        for words, selected in zip(tokenized, in_target)
        if selected
        for word in words
    )
    vocabulary = {word for word, count in word_counts.items() if count >= 2}
    sequences = [
        ("|", *(w if w in vocabulary else "?" for w in words), "|")
        for words in tokenized
    ]

    def ngrams_ending_at(tokens: tuple, end: int) -> list[tuple]:
        return [tokens[end - n : end] for n in range(1, min(order, end) + 1)]

    def compute_losses(train_mask: list[bool]) -> list[float]:
        counts = Counter()
        for tokens in (
            tokens for tokens, selected in zip(sequences, train_mask) if selected
        ):
            for end in range(2, len(tokens) + 1):
                counts.update(ngrams_ending_at(tokens, end))
        total = sum(count for ngram, count in counts.items() if len(ngram) == 1)

        def token_loss(tokens: tuple, end: int, in_train: bool) -> float:
            unigram, *higher_order = ngrams_ending_at(tokens, end)
            prob = (counts[unigram] - in_train + 1) / (
                total - in_train + len(vocabulary) + 2
            )
            for ngram in higher_order:
                prob = (counts[ngram] - in_train + prior * prob) / (
                    counts[ngram[:-1]] - in_train + prior
                )
            return -math.log2(prob)

        return [
            sum(token_loss(tokens, end, in_train) for end in range(2, len(tokens) + 1))
            / (len(tokens) - 1)
            for tokens, in_train in zip(sequences, train_mask)
        ]

    return list(zip(compute_losses(in_target), compute_losses([True] * len(texts))))


@pytest.mark.parametrize(
    ("order", "broadcast_words"),
    [(2, MAX_COMMON_WORDS), (3, MAX_COMMON_WORDS), (2, 0), (3, 100)],
)
def test_losses_match_reference_ngram_models(spark, order, broadcast_words):
    texts = ["", "an", *(generate_text(i % 45, 5 * (i % 45)) for i in range(60)), ""]
    corpus = documents(spark, list(enumerate(texts)))
    in_target = F.col("doc_id") % 3 == 0
    scored = cross_entropy_difference(
        corpus, in_target, order, prior_strength=5, broadcast_words=broadcast_words
    ).orderBy("doc_id")
    expected = reference_losses(
        texts, [i % 3 == 0 for i in range(len(texts))], order, prior=5
    )
    for row, (target, background) in zip(scored.collect(), expected, strict=True):
        assert row[-3:] == pytest.approx((target, background, target - background))


def test_vocabulary_can_exceed_broadcast_limit(spark):
    text = "often " * 600 + " ".join(f"w{i} w{i} once{i}" for i in range(300))
    texts = documents(spark, [(1, text)]).withColumn("in_target", F.lit(True))
    vocabulary = Vocabulary(texts, min_count=2, max_common=10)
    assert (vocabulary.size, vocabulary.n_tokens) == (301 + 2, 1500 + 1)
    assert vocabulary.token_counts.value[UNKNOWN + 1 :].tolist() == [[600, 600]]


def test_duplicate_rows_get_distinct_row_hashes(spark):
    texts = documents(spark, [(None, "the same again")] * 50).withColumn(
        "in_target", F.lit(True)
    )
    encoded = Vocabulary(texts, min_count=2).encoded_texts()
    assert len({row.row_hash for row in encoded.collect()}) == 50


def test_word_order_alone_identifies_unseen_in_domain_documents(spark):
    def make_text(i: int) -> str:
        cycle = [f"w{(i + step) % 12}" for step in range(30)]
        return " ".join(cycle if i % 2 else reversed(cycle))

    corpus = documents(spark, [(i, make_text(i)) for i in range(80)])
    scored = cross_entropy_difference(
        corpus, F.expr("doc_id % 4 = 1"), prior_strength=5
    )
    assert all((row.score < 0) == (row.doc_id % 2 == 1) for row in scored.collect())


@pytest.mark.parametrize(("target", "size"), [("source = 'web'", 3), ("false", 1000)])
def test_edge_case_rows_get_finite_scores(odd_documents, target, size):
    scored = cross_entropy_difference(
        odd_documents, F.expr(target), broadcast_words=size
    ).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        row[0] for row in make_edge_case_rows()
    )
    assert all(math.isfinite(row.score) for row in scored)
    n_tokens = {row.doc_id: row.n_tokens for row in scored}
    assert [n_tokens[i] for i in (0, 1, 2, 3, -8)] == [1, 1, 1, 2, 25_001]


def test_empty_input_returns_no_scores(no_documents):
    assert cross_entropy_difference(no_documents, F.lit(True)).isEmpty()


def test_job_gives_high_quality_documents_lower_scores(spark, labelled_dir):
    scored = jobs.score_cross_entropy(spark, labelled_dir)
    means = (
        scored.join(LABELS.read(spark, labelled_dir), "doc_id")
        .groupBy("quality")
        .avg("score")
    )
    mean_by_label = dict(means.collect())
    assert mean_by_label[1] < mean_by_label[0]
