"""Co-locate equal substrings so that many small suffix arrays can replace one global array.

A window is a substring of the minimum repeat length. Its anchor is its minimizer, the substring
with the lowest hash (Schleimer et al., 2003), so equal windows have equal anchors. Windows whose
anchor occurs only once are pruned, which eliminates most of the corpus. Every other anchor is
assigned a bucket (the ``home`` column), identified by a segment of one text that contains it.
Adjacent windows usually share a bucket and are shuffled together as one passage.

Hashes only affect partitioning. A collision shuffles an extra passage but never changes results.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samefirm.functions.runs import offsets, concat_ranges
from samefirm.llm.shards import Reducer, PartialAggregate, map_with_totals
from samefirm.llm.tables import DOCUMENT_KEY
from samefirm.llm.words import run_starts, hash_uint64, unpack
from samefirm.operators.skew import HotKeys
from samefirm.sources.workspace import Lookup, stage

PLACE = [*DOCUMENT_KEY, "start"]

# Bytes per text segment whose anchors share a bucket, for the first pass and the finer second pass.
_STRETCH, _FINE_STRETCH = 32_768, 128
_MAX_WINDOWS_PER_PASSAGE = 2 * _STRETCH
_ANCHORS_PER_SHARD = 250_000
_WINDOWS_PER_STEP = 32_768
_POSITION = np.uint64((1 << 24) - 1)
_MULTIPLIERS = hash_uint64(np.arange(1, 32, dtype=np.uint64)) | 1
_HOMELESS = 0


def partition_passages(
    texts: DataFrame, window: int, max_bucket_bytes: int
) -> DataFrame:
    """Return ``home``, ``PLACE`` and ``bytes`` of passages covering each repeated window once.

    All occurrences of a window share a bucket. ``texts`` must have ``PLACE`` and ``bytes``.

    Variants of a heavily duplicated text, or the context around a common line, can skew a bucket.
    If its distinct passages exceed ``max_bucket_bytes``, they are repartitioned using whole
    windows as anchors. Each bucket then holds only the windows of one short segment, regardless of
    how often they occur.
    """
    passages = stage(_assign_buckets(texts, window, max(2 * window // 5, 1), _STRETCH))
    size = F.length("bytes").alias("size")
    distinct = passages.select("home", F.xxhash64("bytes"), size).distinct()
    bucket_sizes = distinct.groupBy("home").agg(F.sum("size").alias("load"))
    oversized = Lookup(bucket_sizes.filter(F.col("load") > max_bucket_bytes))
    if oversized.rows.isEmpty():
        return passages
    hot_keys = HotKeys(passages, ["home"])
    balanced, skewed = (
        hot_keys.join(passages, oversized, how) for how in ("left_anti", "left_semi")
    )
    return balanced.unionByName(
        stage(_assign_buckets(skewed, window, window, _FINE_STRETCH))
    )


def _assign_buckets(
    texts: DataFrame, window: int, anchor: int, stretch: int
) -> DataFrame:
    texts = texts.select(
        *PLACE, "bytes", F.xxhash64(*PLACE, F.lit(anchor)).alias("name")
    )
    texts = texts.filter(F.length("bytes") >= window)
    n_bytes = texts.agg(F.sum(F.length("bytes"))).first()[0] or 0
    n_shards = 2 * n_bytes // (window - anchor + 2) // _ANCHORS_PER_SHARD
    mapper = partial(_report_anchors, window=window, anchor=anchor, stretch=stretch)
    schema = "home long, id_order long, text_hash long, start long, bytes binary"
    return map_with_totals(
        texts, F.col("name"), n_shards, mapper, Reducer(_choose_buckets), schema
    )


def _report_anchors(
    shard: pa.Table, window: int, anchor: int, stretch: int
) -> PartialAggregate:
    """Emit each anchor's lowest candidate bucket, with the low bit set if it recurs in the shard."""
    shard = shard.sort_by([(column, "ascending") for column in PLACE])
    shard = shard.take(run_starts(*(shard[column].to_numpy() for column in PLACE)))
    data, sizes = unpack(shard["bytes"])
    run_begin, run_end, keys, recurs = _anchor_runs(data, sizes, window, anchor)
    text_idx = np.searchsorted(np.cumsum(sizes), run_begin, side="right")
    segment_idx = (run_begin - offsets(sizes)[text_idx]) // stretch
    candidates = (
        (shard["name"].to_numpy()[text_idx] << 20) + 2 * (segment_idx + 1)
    ).view(np.uint64)

    unique_keys, key_idx, counts = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    values = np.full(len(unique_keys), np.iinfo(np.uint64).max)
    np.minimum.at(values, key_idx, candidates)
    counts[key_idx[recurs]] += 1

    def extract_passages(anchor_buckets: np.ndarray) -> pa.Table:
        buckets = anchor_buckets[key_idx]
        first_run = run_starts(buckets, text_idx)
        last_run = np.append(first_run, len(buckets))[1:] - 1
        has_bucket = buckets[first_run] != _HOMELESS
        first_run = first_run[has_bucket]
        last_run = last_run[has_bucket]
        n_parts = -(
            (run_begin[first_run] - run_end[last_run]) // _MAX_WINDOWS_PER_PASSAGE
        )
        first_run = first_run.repeat(n_parts)
        last_run = last_run.repeat(n_parts)
        begins = (
            run_begin[first_run] + concat_ranges(0, n_parts) * _MAX_WINDOWS_PER_PASSAGE
        )
        ends = (
            np.minimum(begins + _MAX_WINDOWS_PER_PASSAGE, run_end[last_run])
            + window
            - 1
        )
        locations = shard.select(PLACE).take(text_idx[first_run])
        return pa.table(
            {
                "home": buckets[first_run].view(np.int64),
                **{column: locations[column] for column in DOCUMENT_KEY},
                "start": locations["start"].to_numpy()
                + begins
                - offsets(sizes)[text_idx[first_run]],
                "bytes": pa.array(
                    [data[i:j].tobytes() for i, j in zip(begins, ends)], pa.binary()
                ),
            }
        )

    return PartialAggregate(unique_keys, values | (counts > 1), extract_passages)


def _choose_buckets(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    is_repeated = np.add.reduceat(1 + (values & 1), starts) > 1
    return np.where(is_repeated, np.minimum.reduceat(values >> 1, starts), _HOMELESS)


def _anchor_runs(
    data: np.ndarray, sizes: np.ndarray, window: int, anchor: int
) -> list[np.ndarray]:
    """Return start, end, anchor hash and recurrence flag for each run of same-anchor windows.

    An anchor recurs within its run when the text repeats at a short distance.
    """
    lengths = np.column_stack(
        [sizes - window + 1, np.full(len(sizes), window - 1)]
    ).ravel()
    within_text = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)[
        : len(data) - window + 1
    ]
    results = []
    for begin in range(0, len(within_text), _WINDOWS_PER_STEP):
        is_window = within_text[begin : begin + _WINDOWS_PER_STEP]
        hashes = _rolling_hashes(
            data[begin : begin + len(is_window) + window - 1], anchor
        )
        anchor_pos = _rolling_argmin(hashes, window - anchor + 1)
        pos_changes = run_starts(anchor_pos, is_window)
        keys = hashes[anchor_pos[pos_changes]]
        key_changes = run_starts(keys, is_window[pos_changes])
        starts, recurs = (
            pos_changes[key_changes],
            np.diff(key_changes, append=len(pos_changes)) > 1,
        )
        runs = (
            begin + starts,
            begin + np.append(starts[1:], len(is_window)),
            keys[key_changes],
            recurs,
        )
        results.append([column[is_window[starts]] for column in runs])
    return [np.concatenate(column) for column in zip(*results)]


def _doubling_steps(width: int) -> list[int]:
    """Return the increments that grow a span from 1 to ``width``, at most doubling each time."""
    return [min(1 << i, width - (1 << i)) for i in range((width - 1).bit_length())]


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    hashes = data * _MULTIPLIERS[-1]
    for step, multiplier in zip(_doubling_steps(width), _MULTIPLIERS):
        hashes = hashes[:-step] * multiplier + hashes[step:]
    return hashes


def _rolling_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of every ``width`` consecutive hashes, comparing high bits only."""
    minima = hashes & ~_POSITION | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(width):
        minima = np.minimum(minima[:-step], minima[step:])
    return (minima & _POSITION).view(np.int64)
