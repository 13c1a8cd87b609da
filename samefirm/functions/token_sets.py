"""Token-set ratio within one Arrow batch, for pairs given as indices rather than as rows."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from samefirm.functions.subsequence import TextPairs


class TokenSetPairs:
    """Scores pairs of strings, each holding sorted distinct tokens, or null if there are none."""

    def __init__(self, left: pa.Array, right: pa.Array):
        self._texts = TextPairs(left, right)
        self._n_left = len(left)
        tokens = pc.split_pattern(pa.concat_arrays([left, right]), " ")
        self._tokens = tokens.to_pylist()
        # Each token sets one bit in a 256-bit mask, which quickly identifies most disjoint pairs.
        token_ids = (
            tokens.flatten().dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        parent_idx = tokens.value_parent_indices().to_numpy()
        self._bits = np.zeros((len(tokens), 4), np.int64)
        np.bitwise_or.at(
            self._bits, (parent_idx, token_ids >> 6 & 3), 1 << (token_ids & 63)
        )

    def ratio(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Compute ``similarity.token_set_ratio``, which is the plain ratio for disjoint sets."""
        scores = self._texts.ratio(i, j)
        j = j + self._n_left
        candidates = np.flatnonzero((self._bits[i] & self._bits[j]).any(axis=1))
        if len(candidates):
            reordered = map(
                self._shared_first, i[candidates].tolist(), j[candidates].tolist()
            )
            shared, left, right = (
                pa.array(texts, pa.string()) for texts in zip(*reordered)
            )
            rows = np.arange(len(candidates))
            pairs = (shared, left), (shared, right), (left, right)
            scores[candidates] = np.max(
                [TextPairs(*p).ratio(rows, rows) for p in pairs], axis=0
            )
        return scores

    def _shared_first(self, i: int, j: int) -> list[str]:
        sides = self._tokens[i], self._tokens[j]
        shared = set(sides[0]).intersection(sides[1])
        diffs = [], *(
            [token for token in side if token not in shared] for side in sides
        )
        return [" ".join(sorted(shared) + diff) for diff in diffs]
