import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from samefirm.llm.words import (
    iter_text_batches,
    normalized_words,
    pack,
    split_on_whitespace,
    unpack,
)

TEXTS = st.lists(st.text("ab é漢\t\n\x0b .", max_size=30), min_size=1, max_size=5)


def as_lists(words) -> list[list[bytes]]:
    word_iter = iter(
        words.data[i:j].tobytes() for i, j in zip(words.starts, words.ends)
    )
    return [[next(word_iter) for _ in range(count)] for count in words.counts]


@given(TEXTS)
def test_splits_on_ascii_whitespace_and_text_boundaries(texts):
    assert as_lists(split_on_whitespace(pa.array(texts))) == [
        text.encode().split() for text in texts
    ]


def test_normalization_lowercases_and_strips_unicode_punctuation():
    words = normalized_words(pa.array(["“ÉTÉ”—v2.0 «Да»、漢字。", "?!"]))
    assert as_lists(words) == ["été v2 0 да 漢字".encode().split(), []]


@given(st.lists(st.text("ab", min_size=1, max_size=26), min_size=1, max_size=40))
def test_hashes_are_equal_iff_words_are_equal(words):
    hashes = split_on_whitespace(pa.array([" ".join(words)])).hashes().tolist()
    assert len(set(hashes)) == len(set(words)) == len(set(zip(words, hashes)))


def test_unpack_handles_sliced_array():
    packed = pack(np.arange(6, dtype=np.uint32), np.array([2, 0, 4]))
    items, counts = unpack(packed[1:], np.uint32)
    assert (items.tolist(), counts.tolist()) == ([2, 3, 4, 5], [0, 4])


@given(TEXTS)
def test_batches_cover_all_texts_in_order(texts):
    assert (
        pa.concat_arrays(list(iter_text_batches(pa.array(texts), 100))).to_pylist()
        == texts
    )
