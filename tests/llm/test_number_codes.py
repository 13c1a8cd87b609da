import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from samefirm.llm.number_codes import (
    HASH_CODEC,
    DELTA_CODEC,
    VARINT_CODEC,
    VARINT_PAIR_CODEC,
)

NUMBERS = st.integers(0, 64).flatmap(
    lambda bits: st.integers(2**bits // 2, 2**bits - 1)
)
RUNS = st.lists(st.lists(st.tuples(NUMBERS, NUMBERS), max_size=6), max_size=5)


@pytest.mark.parametrize(
    "code", [HASH_CODEC, DELTA_CODEC, VARINT_CODEC, VARINT_PAIR_CODEC]
)
@given(RUNS)
def test_pack_unpack_round_trip(code, runs):
    pairs = np.array([pair for run in runs for pair in run], np.uint64).reshape(-1, 2)
    pairs = pairs if code in (HASH_CODEC, DELTA_CODEC) else pairs.view(np.int64)
    items = pairs if code is VARINT_PAIR_CODEC else pairs[:, 0]
    counts = np.array([len(run) for run in runs], np.int64)
    # Each packed value must decode independently, since a shuffle separates adjacent rows.
    for offset in range(len(runs) + 1):
        decoded, decoded_counts = code.unpack(code.pack(items, counts)[offset:])
        assert decoded.dtype == items.dtype
        assert decoded.tolist() == items[counts[:offset].sum() :].tolist()
        assert decoded_counts.tolist() == counts[offset:].tolist()


def test_small_values_and_deltas_encode_to_one_byte():
    packed = VARINT_CODEC.pack(np.array([0, 127, 128, 300]), np.array([2, 0, 2]))
    assert packed.to_pylist() == [b"\x00\x7f", b"", b"\x80\x01\xac\x02"]
    keys = 2**40 + np.arange(100, dtype=np.uint64)
    assert len(DELTA_CODEC.pack(keys, np.array([100]))[0].as_py()) == 6 + 99
