import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from samefirm.llm import jobs
from samefirm.llm.simhash import (
    drop_near_duplicates,
    fingerprints,
    find_near_duplicate_groups,
)
from samefirm.llm.tables import read_documents
from samefirm.llm.trie_join import hamming_self_join
from samefirm.sources.workspace import stage
from tests.llm.corpus import make_edge_case_rows
from tests.support import rows


def reference_fingerprint(text: str | None, shingle_size: int = 3) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + shingle_size]), 42) for i in starts
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_groups(corpus: list[tuple], max_bits: int) -> Counter:
    doc_hashes = [(row[0], reference_fingerprint(row[1])) for row in corpus]
    groups = {simhash: {simhash} for _, simhash in doc_hashes}
    for a, b in combinations(list(groups), 2):
        if (a ^ b).bit_count() <= max_bits:
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)

    def get_min_doc_id(simhash: int) -> int | None:
        return min(
            {i for i, other in doc_hashes if other in groups[simhash]} - {None},
            default=None,
        )

    return Counter(
        (doc_id, simhash, get_min_doc_id(simhash)) for doc_id, simhash in doc_hashes
    )


def collect_unsigned_groups(groups) -> Counter:
    return Counter(
        (doc_id, simhash % 2**64, group_id)
        for doc_id, simhash, group_id in groups.collect()
    )


@given(
    st.lists(st.text("aAbÉ \t\n ", max_size=40), min_size=1, max_size=4),
    st.integers(1, 4),
)
def test_fingerprints_match_reference_majority_vote(texts, shingle_size):
    actual = [
        simhash % 2**64
        for simhash in fingerprints(pa.array(texts), shingle_size).to_pylist()
    ]
    assert actual == [reference_fingerprint(text, shingle_size) for text in texts]


@pytest.mark.parametrize(
    ("max_bits", "max_leaves"), [(0, 1000), (2, 1000), (5, 1000), (2, 12)]
)
def test_trie_join_returns_each_pair_within_hamming_distance_once(
    spark, max_bits, max_leaves
):
    rng = random.Random(max_bits)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))]
    for _ in range(400):
        values.append(rng.choice(values) ^ 1 << rng.randrange(64))
    values = sorted({value - 2**63 for value in values} | set(range(16)))
    df = stage(spark.createDataFrame([(value,) for value in values], "bits long"))
    actual = [
        tuple(sorted(pair))
        for pair in hamming_self_join(df, max_bits, max_leaves).collect()
    ]
    expected = [
        p
        for p in combinations(values, 2)
        if ((p[0] ^ p[1]) % 2**64).bit_count() <= max_bits
    ]
    assert sorted(actual) == expected


def test_job_groups_match_brute_force(spark, sample_dir):
    expected = reference_groups(read_documents(spark, sample_dir).collect(), max_bits=2)
    actual = rows(jobs.group_near_duplicates(spark, sample_dir))
    assert actual == Counter(
        (doc_id, f"{simhash:016x}", group_id) for doc_id, simhash, group_id in expected
    )


def test_groups_include_transitive_matches(spark, sample_dir, without_broadcasts):
    corpus = read_documents(spark, sample_dir)
    actual = collect_unsigned_groups(find_near_duplicate_groups(corpus, max_bits=21))
    assert actual == reference_groups(corpus.collect(), max_bits=21)


def test_groups_match_reference_for_edge_case_rows(odd_documents):
    assert collect_unsigned_groups(
        find_near_duplicate_groups(odd_documents)
    ) == reference_groups(make_edge_case_rows(), 2)


def test_deduplication_keeps_one_original_row_per_group(odd_documents):
    retained_rows = rows(drop_near_duplicates(odd_documents))
    assert retained_rows <= rows(odd_documents)
    retained_ids = Counter(row[0] for row in retained_rows.elements())
    assert retained_ids == Counter([0, 3, 4, 5, 7, 7, None, -8, 2**62])


def test_empty_input_returns_no_groups(no_documents):
    assert find_near_duplicate_groups(no_documents).isEmpty()
