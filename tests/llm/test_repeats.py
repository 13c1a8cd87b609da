import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from samefirm.llm import jobs, passages
from samefirm.llm.repeats import (
    MAX_BUCKET_BYTES,
    cut_repeated_spans,
    remove_repeats,
    find_repeat_groups,
)
from samefirm.llm.suffix_array import EnhancedSuffixArray
from samefirm.llm.tables import read_documents
from samefirm.llm.words import unpack
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import rows


def reference_span_removals(corpus: list[tuple], min_bytes: int) -> Counter:
    """Compute each row's ID, length, removed spans and retained bytes by tracking all seen windows."""
    texts = [(row[0], (row[1] or "").encode()) for row in corpus]
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(texts), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        is_removed = np.zeros(len(text) + 1, bool)
        for start in range(len(text) - min_bytes + 1):
            is_removed[start : start + min_bytes] |= (
                text[start : start + min_bytes] in seen
            )
            seen.add(text[start : start + min_bytes])
        boundaries = np.flatnonzero(np.diff(is_removed, prepend=False)).tolist()
        retained = np.frombuffer(text, np.uint8)[~is_removed[:-1]].tobytes()
        results[doc_id, text] = (
            doc_id,
            len(text),
            tuple(zip(boundaries[::2], boundaries[1::2])),
            retained,
        )
    return Counter(results[row] for row in texts)


def collect_span_removals(removals) -> Counter:
    return Counter(
        (*r[:2], tuple(map(tuple, r.spans)), bytes(r.kept)) for r in removals.collect()
    )


@given(
    st.lists(st.text("ab", min_size=1, max_size=14), min_size=1, max_size=4),
    st.integers(1, 4),
)
def test_maximal_repeats_and_occurrences_match_brute_force(texts, min_length):
    occurrences_by_substring = defaultdict(list)
    for text_id, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                context = (
                    text[start - 1 : start] or text_id,
                    text[end : end + 1] or text_id,
                )
                occurrences_by_substring[text[start:end]].append(
                    ((text_id, start), *context)
                )
    expected = []
    for substring, occurrences in occurrences_by_substring.items():
        starts, left_contexts, right_contexts = zip(*occurrences)
        if len(set(left_contexts)) > 1 and len(set(right_contexts)) > 1:
            expected.append((len(substring), list(starts)))

    index = EnhancedSuffixArray(*unpack(pa.array(texts)), np.zeros(len(texts), bool))
    repeats = [
        (repeat.length, sorted(zip(*index.locate(index.suffixes[repeat.ranks]))))
        for repeat in index.maximal_repeats(min_length)
    ]
    assert sorted(repeats) == sorted(expected)


def test_job_span_removals_match_brute_force(spark, sample_dir):
    corpus = read_documents(spark, sample_dir).collect()
    expected = Counter(
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in reference_span_removals(corpus, 100)
    )
    assert rows(jobs.cut_repeated_passages(spark, sample_dir).drop("spans")) == expected


@pytest.mark.parametrize(
    ("size", "max_home_bytes"), [(12, MAX_BUCKET_BYTES), (30, 200)]
)
def test_removals_match_reference_for_near_duplicate_and_periodic_texts(
    spark, size, max_home_bytes
):
    rng = random.Random(size)
    texts = [generate_text(0, 60), "a" * 140_000, "xy" * 16, "z" * (size + 1)]
    for _ in range(150):
        base = rng.choice([texts[0], *texts[4:]])
        pos = rng.randrange(len(base))
        texts.append(
            base[:pos] + rng.choice(["", "é", "aba" * 12, "a" * 40]) + base[pos + 1 :]
        )
    texts += ["".join(rng.choices("ab", k=200)) for _ in range(20)]
    corpus = list(zip(rng.sample(range(1000), len(texts)), texts))
    removals = cut_repeated_spans(documents(spark, corpus), size, max_home_bytes)
    assert collect_span_removals(removals) == reference_span_removals(corpus, size)


def test_removals_match_reference_for_edge_case_rows(odd_documents, without_broadcasts):
    assert collect_span_removals(
        cut_repeated_spans(odd_documents)
    ) == reference_span_removals(make_edge_case_rows(), 100)


def test_duplicate_rows_are_scanned_once_and_removals_apply_to_all_copies(
    spark, monkeypatch
):
    report_anchors = passages._report_anchors

    def report_anchors_with_size_limit(shard, **kwargs):
        if len(shard) > 20:
            raise MemoryError(f"{len(shard)} texts in one shard")
        return report_anchors(shard, **kwargs)

    monkeypatch.setattr(passages, "_report_anchors", report_anchors_with_size_limit)
    corpus = [
        (1, generate_text(1, 60)),
        *[(None, generate_text(2, 40) + generate_text(1, 60))] * 200,
    ]
    assert collect_span_removals(
        cut_repeated_spans(documents(spark, corpus))
    ) == reference_span_removals(corpus, 100)


def test_group_lists_all_occurrences_of_maximal_repeat(spark):
    passage = generate_text(1, 60)
    duplicate = generate_text(2, 50)
    texts = [
        f"A{passage}B",
        f"CC{passage}D{passage}",
        passage,
        duplicate,
        duplicate,
        generate_text(3, 50),
        None,
    ]
    groups = defaultdict(set)
    for row in find_repeat_groups(documents(spark, list(enumerate(texts)))).collect():
        groups[row.repeat_id, row.length].add((row.doc_id, row.start))
    size = len(passage.encode())
    assert {length: occurrences for (_, length), occurrences in groups.items()} == {
        size: {(0, 1), (1, 2), (1, size + 3), (2, 0)},
        len(duplicate.encode()): {(3, 0), (4, 0)},
    }


def test_drops_multibyte_character_split_by_span_boundary(spark):
    corpus = documents(
        spark, [(1, "one shared phrase é"), (2, "a shared phrase è!"), (3, None)]
    )
    cleaned = remove_repeats(corpus, min_bytes=10)
    assert cleaned.columns == corpus.columns
    assert [row.text for row in sorted(cleaned.collect())] == [
        "one shared phrase é",
        "a!",
        None,
    ]


def test_empty_input_returns_no_repeats(no_documents):
    assert (
        cut_repeated_spans(no_documents).isEmpty()
        and find_repeat_groups(no_documents).isEmpty()
    )
