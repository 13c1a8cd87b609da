"""Longest-common-subsequence (LCS) similarity within one Arrow batch.

Spark has no LCS function and ``levenshtein`` is not a substitute, so this is the only comparison
that runs in Python. The algorithm is bit-parallel (Crochemore et al., 2001): one string is encoded
as a bit vector and the other is read one character per step, vectorized over thousands of pairs.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from samefirm.functions.runs import code_points, offsets, concat_ranges, split_by_weight
from samefirm.functions.sketches import parity_bits

# Reserve one bit of each 64-bit word for the carry into the next word.
_WORD_BITS = 63
_FULL_WORD = np.uint64(2**_WORD_BITS - 1)
# Chunk size in machine words, small enough to fit in the CPU cache.
_STRIP_SIZE = 32_768
# Each left string is compared with 16 adjacent right strings using one table lookup per step.
_NEIGHBOUR_BITS = 4
_NEIGHBOURS = 2**_NEIGHBOUR_BITS


class TextPairs:
    """Scores pairs from two string arrays by index, comparing ``left[i]`` with ``right[j]``.

    Scores range from 0 to 100. A null scores 0, and two empty strings score 100.
    """

    def __init__(self, left: pa.Array, right: pa.Array):
        strings = pa.concat_arrays([right, left])
        self._n_right = len(right)
        self._is_present = strings.is_valid().to_numpy(zero_copy_only=False)
        strings = strings.fill_null("")
        self._length = pc.utf8_length(strings).to_numpy().astype(np.int64)
        self._start = offsets(self._length)
        # Map characters to dense IDs and match them byte by byte to keep the lookup tables small.
        chars = code_points(strings)
        symbol_ids = np.cumsum(np.bincount(chars, minlength=1) > 0, dtype=np.int32)
        alphabet_size = int(symbol_ids[-1]) + 1
        self._symbols = symbol_ids[chars]
        self._table_width = min(alphabet_size, 256)
        shifts = range(0, alphabet_size.bit_length(), 8)
        self._bytes = [(self._symbols >> shift).astype(np.uint8) for shift in shifts]
        self._parity: np.ndarray | None = None

    def ratio(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Return 2 * LCS / total length, in percent. Fastest if ``j`` ascends for each ``i``."""
        i = i + self._n_right
        left = self._length.take(i)
        right = self._length.take(j)
        lcs_len = self._common_short(i, j)
        long_idx = np.flatnonzero(np.maximum(left, right) > _WORD_BITS)
        lcs_len[long_idx] = self._in_strips(
            self._common_long, i[long_idx], j[long_idx], _WORD_BITS
        )
        return self._with_blanks(
            _percent(lcs_len, left + right), i, j, left + right == 0
        )

    def ratio_ceiling(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Return an upper bound on ``ratio`` using only lengths and character counts."""
        if self._parity is None:
            self._parity = parity_bits(self._symbols, self._length)
        length = self._length.astype(np.float32) + np.float32(0.001)
        left = length[self._n_right :].take(i)
        right = length.take(j)
        hamming = np.bitwise_count(
            self._parity[self._n_right :].take(i) ^ self._parity.take(j)
        )
        return 101 - 100 * np.maximum(np.abs(left - right), hamming) / (left + right)

    def partial_ratio(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Return the best ``ratio`` of the shorter string against any window of the longer."""
        i = i + self._n_right
        scores = self._in_strips(self._best_windows, i, j, 1)
        return self._with_blanks(scores, i, j, self._length[i] + self._length[j] == 0)

    def _with_blanks(
        self, scores: np.ndarray, i: np.ndarray, j: np.ndarray, both_empty: np.ndarray
    ) -> np.ndarray:
        empty_idx = np.flatnonzero(both_empty)
        scores[empty_idx] = 100 * (
            self._is_present[i[empty_idx]] & self._is_present[j[empty_idx]]
        )
        return scores

    def _common_short(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Compute LCS lengths for pairs in which each string fits in one machine word."""
        group = j >> _NEIGHBOUR_BITS
        lane = j & (_NEIGHBOURS - 1)
        starts = np.flatnonzero(np.diff(i * self._n_right + group, prepend=-1))
        text_idx, group = i[starts], group[starts]
        steps = self._length[text_idx] * (self._length[text_idx] <= _WORD_BITS)
        lcs_len = np.empty((len(starts), _NEIGHBOURS), np.int32)
        for offset in range(0, len(starts), _STRIP_SIZE // _NEIGHBOURS):
            rows = offset + np.argsort(
                -steps[offset : offset + _STRIP_SIZE // _NEIGHBOURS]
            )
            groups, table_row = np.unique(group[rows], return_inverse=True)
            right_idx = concat_ranges(
                groups * _NEIGHBOURS, np.full(len(groups), _NEIGHBOURS)
            )
            start, length = (
                a.take(right_idx, mode="clip") for a in (self._start, self._length)
            )
            tables = self._masks(start, length * (length <= _WORD_BITS), _NEIGHBOURS)
            cursor = self._start[text_idx[rows]]
            table_row = table_row * self._table_width
            state = np.full((len(rows), _NEIGHBOURS), _FULL_WORD)
            for step, n in enumerate(_active_counts(steps[rows])):
                bits = state[:n]
                matched = self._matches(tables, table_row[:n], cursor[:n] + step, bits)
                unmatched = bits ^ matched
                bits += matched
                bits |= unmatched
            lcs_len[rows] = np.bitwise_count(~state & _FULL_WORD)
        row = np.repeat(
            np.arange(len(starts)) * _NEIGHBOURS, np.diff(starts, append=len(i))
        )
        return lcs_len.ravel().take(row + lane)

    def _in_strips(
        self, compare: Callable, i: np.ndarray, j: np.ndarray, chars_per_slot: int
    ) -> np.ndarray:
        """Call ``compare(shorter, longer)`` in chunks, skipping pairs with an empty string."""
        is_shorter = self._length[i] <= self._length[j]
        shorter = np.where(is_shorter, i, j)
        longer = np.where(is_shorter, j, i)
        pairs = np.argsort(-self._length[shorter])[
            : np.count_nonzero(self._length[shorter])
        ]
        slots = self._length[longer[pairs]] // chars_per_slot + 1
        results = np.zeros(len(i), np.int32)
        for chunk in split_by_weight(pairs, slots, _STRIP_SIZE):
            results[chunk] = compare(shorter[chunk], longer[chunk])
        return results

    def _common_long(self, shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
        """Compute multi-word LCS lengths. Word w lags by w steps so the carry can propagate."""
        distinct, inverse = np.unique(longer, return_inverse=True)
        n_words = -(-self._length[distinct] // _WORD_BITS)
        parent_idx = np.repeat(distinct, n_words)
        offset = concat_ranges(0, n_words) * _WORD_BITS
        length = np.minimum(self._length[parent_idx] - offset, _WORD_BITS)
        tables = self._masks(self._start[parent_idx] + offset, length, 1)
        table_row = (
            concat_ranges(offsets(n_words)[inverse], n_words[inverse])
            * self._table_width
        )

        word = concat_ranges(0, n_words[inverse])
        text_idx = np.repeat(shorter, n_words[inverse])
        cursor = self._start[text_idx] - word
        end_step = self._length[text_idx] + word
        state = np.full((len(word), 1), _FULL_WORD)
        carry = np.zeros((len(word), 1), np.uint64)
        for step, n in enumerate(
            _active_counts(np.maximum.accumulate(end_step[::-1])[::-1])
        ):
            bits = state[:n]
            matched = self._matches(tables, table_row[:n], cursor[:n] + step, bits)
            matched[:, 0] *= (word[:n] <= step) & (step < end_step[:n])
            total = bits + matched + carry[:n]
            carry[1:n, 0] = (total[:-1, 0] >> np.uint64(_WORD_BITS)) * (word[1:n] > 0)
            state[:n] = (total & _FULL_WORD) | (bits ^ matched)
        lcs_per_word = np.bitwise_count(~state[:, 0] & _FULL_WORD)
        return np.add.reduceat(lcs_per_word, offsets(n_words[inverse]), dtype=np.int64)

    def _masks(
        self, start: np.ndarray, length: np.ndarray, n_lanes: int
    ) -> list[np.ndarray]:
        """Build bitmask tables of character positions for segments of up to one machine word."""
        bit, (row, lane) = concat_ranges(0, length), np.divmod(
            np.arange(len(start)), n_lanes
        )
        slot = np.repeat(row * self._table_width * n_lanes + lane, length)
        char_idx = np.repeat(start, length) + bit
        tables = []
        for symbols in self._bytes:
            table = np.zeros(len(start) * self._table_width, np.int64)
            np.add.at(table, slot + symbols[char_idx] * np.int64(n_lanes), 1 << bit)
            tables.append(table.view(np.uint64).reshape(-1, n_lanes))
        return tables

    def _matches(
        self,
        tables: list[np.ndarray],
        table_row: np.ndarray,
        cursor: np.ndarray,
        bits: np.ndarray,
    ) -> np.ndarray:
        """Mask ``bits`` to the positions that match the character at ``cursor``."""
        for table, symbols in zip(tables, self._bytes):
            masks = table.take(table_row + symbols.take(cursor, mode="clip"), axis=0)
            bits = np.bitwise_and(masks, bits, out=masks)
        return bits

    def _best_windows(self, shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
        """Find the best window score in one pass using all-substrings LCS (Alves et al., 2008).

        Position ``p`` of the longer string adds one to the LCS of each window that contains it
        and starts after ``origin[p]``.
        """
        short_len = self._length[shorter]
        long_len = self._length[longer]
        text = self._symbols[concat_ranges(self._start[longer], long_len)]
        cursor = np.repeat(self._start[shorter], long_len)
        width = np.repeat(short_len, long_len)
        position = concat_ranges(1, long_len)
        origin = position.copy()
        is_first = position == 1
        stride = long_len.max() + 1
        for step, n in enumerate(_active_counts(width)):
            match = text[:n] == self._symbols[cursor[:n] + step]
            # Segmented running minimum that resets at each match and each string boundary.
            shift = np.cumsum(match | is_first[:n]) * stride
            seeds = np.where(is_first[:n] & ~match, 0, origin[:n])
            prev_min = (
                np.roll(np.minimum.accumulate(seeds - shift) + shift, 1) * ~is_first[:n]
            )
            origin[:n] = np.where(match, prev_min, np.maximum(prev_min, origin[:n]))
        index = np.arange(len(position))
        first_window = index + 1 - np.minimum(position - origin, width)
        lcs_len = (
            np.cumsum(np.bincount(first_window, minlength=len(index) + 1))[:-1] - index
        )
        clipped_width = np.minimum(width, np.repeat(long_len, long_len) - position + 1)
        return np.maximum.reduceat(
            _percent(lcs_len, width + clipped_width), offsets(long_len)
        )


def _percent(common: np.ndarray, total_len: np.ndarray) -> np.ndarray:
    """Convert LCS lengths to scores. Keep the order of operations: it affects rounding near .5."""
    return np.rint(100 * (2 * common / np.maximum(total_len, 1))).astype(np.int32)


def _active_counts(steps: np.ndarray) -> np.ndarray:
    """Count the entries still active at each step. ``steps`` must be in descending order."""
    return np.searchsorted(-steps, -np.arange(steps[0]))
