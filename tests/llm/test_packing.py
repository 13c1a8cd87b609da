import random
import zlib
from collections import Counter, defaultdict
from itertools import chain, combinations, permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from samefirm.llm import jobs
from samefirm.llm.bin_search import best_fit_decreasing, improve_by_swaps
from samefirm.llm.packing import assemble_sequences, pack_pieces
from samefirm.llm.tables import read_documents
from samefirm.llm.tokenizing import TOKEN_DTYPE, Encoder, tokenize_into_pieces
from tests.llm.corpus import make_edge_case_rows
from tests.support import rows


def reference_segments(corpus: list[tuple], tokenizer_file, max_length: int) -> Counter:
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    segments = Counter()
    for doc_id, text, *_ in corpus:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2],
            TOKEN_DTYPE,
        )
        ends = range(len(ids) % max_length or max_length, len(ids) + 1, max_length)
        for segment_index, (start, end) in enumerate(zip([0, *ends], ends)):
            segments[
                doc_id, segment_index, start, end - start, ids[start:end].tobytes()
            ] += 1
    return segments


def get_validated_sequence_lengths(packed) -> list[int]:
    lengths = defaultdict(int)
    placements = packed.select("sequence_id", "offset", "length").collect()
    for sequence_id, offset, length in sorted(placements):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return list(lengths.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(tokenizer_dir, name):
    tokenizer_json = (tokenizer_dir / name).read_text(encoding="utf-8")
    rng = random.Random(0)
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    parts = [*"    \n\n\t\r.,'s1é×漢😀  　\x85\x1c\x00", "the", "'ll", "<|endoftext|>"]
    for _ in range(5):
        texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(2000)]
        encoded = encoder.encode(pa.array(texts)).to_pylist()
        actual = [np.frombuffer(ids, TOKEN_DTYPE).tolist() for ids in encoded]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
    assert encoder.encode(pa.array([""])).to_pylist() == [b""]


def test_swaps_use_fewer_bins_than_best_fit():
    initial_bins = best_fit_decreasing([4, 4, 3, 3, 3, 3], 10)
    assert initial_bins == [[4, 4], [3, 3, 3], [3]]
    assert [sorted(contents) for contents in improve_by_swaps(initial_bins, 10)] == [
        [3, 3, 4]
    ] * 2


def test_swaps_halve_gap_to_lower_bound_for_items_near_one_third_capacity():
    rng = random.Random(0)
    sizes = [rng.randint(250, 450) for _ in range(900)]
    initial_bins = best_fit_decreasing(sizes, 1024)
    lower_bound = sum(sizes) / 1024
    gap = len(initial_bins) - lower_bound
    assert len(improve_by_swaps(initial_bins, 1024)) - lower_bound < gap / 2


@given(st.lists(st.integers(1, 30), max_size=25))
def test_search_reaches_local_maximum_of_squared_bin_loads(sizes):
    bins = improve_by_swaps([[size] for size in sizes], 30)
    assert sorted(chain(*bins)) == sorted(sizes) and all(
        sum(contents) <= 30 for contents in bins
    )

    def subset_sums(contents: list[int]) -> set[int]:
        return {sum(subset) for n in (0, 1, 2) for subset in combinations(contents, n)}

    for receiver, donor in permutations(bins, 2):
        gains = {
            added - removed
            for added in subset_sums(donor)
            for removed in subset_sums(receiver)
        }
        assert not any(
            gain > 0 and sum(donor) < sum(receiver) + gain <= 30 for gain in gains
        )


def test_edge_case_rows_round_trip_through_packed_sequences(
    odd_documents, tokenizer_dir
):
    tokenizer_file = tokenizer_dir / jobs.TOKENIZER_FILE
    packed = pack_pieces(
        tokenize_into_pieces(odd_documents, tokenizer_file, 256, 2), 256, 5
    )
    assert max(get_validated_sequence_lengths(packed)) == 256
    sequences = {
        row.sequence_id: bytes(row.ids) for row in assemble_sequences(packed).collect()
    }
    actual = Counter(
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed.collect()
    )
    assert actual == reference_segments(make_edge_case_rows(), tokenizer_file, 256)


def test_packing_preserves_extra_columns_and_rejects_oversized_segments(spark):
    segments = spark.range(4).selectExpr(
        "5 AS length", "id AS row", "id AS number", "id AS offset"
    )
    packed = pack_pieces(segments, 10)
    assert packed.columns == ["length", "row", "number", "sequence_id", "offset"]
    assert get_validated_sequence_lengths(packed) == [10, 10]
    with pytest.raises(ValueError, match="4 pieces"):
        pack_pieces(segments, 4)


def test_empty_input_returns_no_sequences(no_documents):
    assert pack_pieces(jobs.tokenize_documents(no_documents), 1024).isEmpty()


def test_job_uses_no_more_sequences_than_best_fit(spark, sample_dir, tokenizer_dir):
    corpus = read_documents(spark, sample_dir).collect()
    segments = reference_segments(corpus, tokenizer_dir / jobs.TOKENIZER_FILE, 1024)
    packed = jobs.pack_sequences(spark, sample_dir)
    assert rows(packed, *packed.columns[:5]) == Counter(
        (*s[:4], zlib.crc32(s[4])) for s in segments
    )
    lengths = get_validated_sequence_lengths(packed)
    assert max(lengths) <= 1024
    assert len(lengths) <= len(
        best_fit_decreasing([segment[3] for segment in segments], 1024)
    )
