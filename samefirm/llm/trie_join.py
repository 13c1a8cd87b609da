"""Find all pairs of 64-bit fingerprints within a Hamming distance using a binary trie self-join.

Two nodes at the same depth are traversed together. Descending into children with different bits adds
one to the pair's distance, and a pair that exceeds the threshold is pruned with its descendants.

The traversal is parallelized in two ways. First, by the pigeonhole principle, two fingerprints within
distance d match on one of d + 1 bit segments. The trie is therefore built d + 1 times, rotated to
start at each segment, and the subtrees below its top levels are joined independently. Second, Spark
keeps expanding any node pair that is too large for one task until its parts are small enough.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samefirm.llm.shards import repartition_and_group
from samefirm.operators.skew import HotKeys
from samefirm.sources.workspace import Lookup, stage

_LEAVES_PER_SUBTREE = 1024
_LEVELS_PER_SHUFFLE = 8
_NODE_PAIRS_PER_STEP = 32_768
# Identifies a node pair: the trie's rotation, the lower node's prefix, and the XOR mask between them.
_NODE_PAIR_KEY = ["turn", "node", "flips"]


def hamming_self_join(
    fingerprints: DataFrame, max_bits: int, max_leaves: int = 65_536
) -> DataFrame:
    """Return one ``source``, ``target`` row per fingerprint pair within Hamming distance ``max_bits``.

    ``fingerprints`` has one column of distinct, non-null longs. It is read several times, so stage
    it first. No task traverses a node pair with more than ``max_leaves`` fingerprints.
    """
    if not 0 <= max_bits < 64 or max_leaves < 2:
        raise ValueError("max_bits must be from 0 to 63, and max_leaves at least 2")
    segment_bits = 64 // (max_bits + 1)
    rotations = [segment_bits * i for i in range(max_bits + 1)]
    n_subtrees = fingerprints.count() // _LEAVES_PER_SUBTREE + 1
    prefix_bits = depth = min(segment_bits, n_subtrees.bit_length())
    leaves = fingerprints.toDF("bits").withColumn("turn", F.explode(F.lit(rotations)))
    leaves = leaves.select(
        "turn", _rotate_left("bits", "turn").alias("path"), F.expr("0L AS flips")
    )

    match_dfs = []
    while True:
        path = F.col("path")
        paired_path = F.col("path").bitwiseXOR(F.col("flips"))
        keyed_df = leaves.withColumn(
            "node", F.least(_path_prefix(path, depth), _path_prefix(paired_path, depth))
        )
        sizes = keyed_df.groupBy(_NODE_PAIR_KEY).count()
        oversized = Lookup(sizes.filter(F.col("count") > max_leaves))
        hot_keys = HotKeys(keyed_df, _NODE_PAIR_KEY)
        small_df, large_df = (
            hot_keys.join(keyed_df, oversized, how)
            for how in ("left_anti", "left_semi")
        )
        match_dfs.append(
            _walk_in_tasks(small_df, n_subtrees * len(rotations), depth, max_bits)
        )
        if oversized.rows.isEmpty():
            break
        levels = min(_LEVELS_PER_SHUFFLE, 64 - depth)
        depth += levels
        leaves = stage(_expand_to_node_pairs(large_df, depth, levels, max_bits))

    unrotated_cols = (
        _rotate_left(name, "-turn").alias(name) for name in ("source", "target")
    )
    matches = reduce(DataFrame.union, match_dfs).select("turn", *unrotated_cols)
    # A pair appears in every rotation where its prefixes match. Deduplicate by keeping the first.
    matching_rotations = (
        F.when(
            _path_prefix(_rotate_left("source ^ target", str(r)), prefix_bits) == 0, r
        )
        for r in rotations
    )
    return matches.filter(F.col("turn") == F.coalesce(*matching_rotations)).drop("turn")


def _rotate_left(bits: str, shift: str) -> Column:
    return F.expr(
        f"shiftleft({bits}, {shift}) | shiftrightunsigned({bits}, 64 - ({shift}))"
    )


def _path_prefix(path: Column, depth: int) -> Column:
    return F.shiftrightunsigned(path, 64 - depth)


def _expand_to_node_pairs(
    leaves: DataFrame, depth: int, levels: int, max_bits: int
) -> DataFrame:
    """Replicate each leaf to every node pair at ``depth`` that contains it and is within ``max_bits``."""
    xor_masks = [mask for mask in range(1 << levels) if mask.bit_count() <= max_bits]
    return (
        leaves.withColumn("step", F.explode(F.lit(xor_masks)))
        .selectExpr(
            "turn", "path", f"flips | shiftleft(bigint(step), {64 - depth}) AS flips"
        )
        .filter(F.bit_count("flips") <= max_bits)
    )


def _walk_in_tasks(
    leaves: DataFrame, n_pairs: int, depth: int, max_bits: int
) -> DataFrame:
    def find_matches(node_pair: pa.Table) -> pa.Table:
        paths = np.sort(node_pair["path"].to_numpy().view(np.uint64))
        match_indices = walk_node_pair(
            paths, depth, node_pair["flips"][0].as_py() % 2**64, max_bits
        )
        source, target = paths.view(np.int64)[
            np.hstack([np.zeros((2, 0), int), *match_indices])
        ]
        rotation = pa.repeat(node_pair["turn"][0], len(source))
        return pa.table({"turn": rotation, "source": source, "target": target})

    node_pairs = repartition_and_group(leaves, n_pairs, *_NODE_PAIR_KEY, per_task=256)
    return node_pairs.applyInArrow(find_matches, "turn int, source long, target long")


def walk_node_pair(
    paths: np.ndarray, depth: int, xor_mask: int, max_bits: int
) -> Iterator[np.ndarray]:
    """Yield index pairs of matching leaves under two nodes at ``depth`` that differ by ``xor_mask``.

    The sorted paths form an implicit trie: a node is an index range, and its children are the
    subranges whose next bit is 0 and 1. If ``xor_mask`` is 0, the node is paired with itself.
    """
    n = len(paths)
    n_lower = np.count_nonzero(paths >> 64 - depth == paths[0] >> 64 - depth)
    root_ranges = (0, n_lower, n_lower, n) if xor_mask else (0, n, 0, n)
    stack = (
        [(depth, np.array([*root_ranges, xor_mask.bit_count()])[:, None])]
        if root_ranges[2] < n
        else []
    )
    while stack:
        level, pairs = stack.pop()
        a_start, a_end, b_start, b_end, _ = pairs
        # Two single-leaf nodes cannot branch further, so compare their paths directly.
        is_leaf_pair = (a_end - a_start == 1) & (b_end - b_start == 1)
        a, b = leaf_indices = pairs[[0, 2]].compress(is_leaf_pair, axis=1)
        yield leaf_indices[
            :, (a != b) & (np.bitwise_count(paths[a] ^ paths[b]) <= max_bits)
        ]
        if not is_leaf_pair.all():
            children = _child_pairs(
                pairs.compress(~is_leaf_pair, axis=1), paths >> 63 - level & 1, max_bits
            )
            for offset in range(0, children.shape[1], _NODE_PAIRS_PER_STEP):
                stack.append(
                    (level + 1, children[:, offset : offset + _NODE_PAIRS_PER_STEP])
                )


def _child_pairs(pairs: np.ndarray, next_bit: np.ndarray, max_bits: int) -> np.ndarray:
    cumulative_zeros = np.append(0, np.cumsum(next_bit == 0))
    a_start, a_end, b_start, b_end, distances = pairs
    a_split = a_start + cumulative_zeros[a_end] - cumulative_zeros[a_start]
    b_split = b_start + cumulative_zeros[b_end] - cumulative_zeros[b_start]
    children = np.hstack(
        [
            (a_start, a_split, b_start, b_split, distances),
            (a_split, a_end, b_split, b_end, distances),
            (a_start, a_split, b_split, b_end, distances + 1),
            (a_split, a_end, b_start, b_split, distances + 1),
        ]
    )
    a_start, a_end, b_start, b_end, distances = children
    is_valid_pair = (a_start < a_end) & (b_start < b_end) & (a_start <= b_start)
    return children.compress(is_valid_pair & (distances <= max_bits), axis=1)
