"""Greedy one-to-one assignment: match the highest-scoring pairs first, each record at most once.

Pairs are ordered by points descending, then left ID, then right ID, and a pair is selected unless
one of its records is already matched. Blocks are independent, so a block of bounded size is scanned
in that order by a single task. Larger blocks are first reduced by parallel passes that select pairs
the greedy scan is guaranteed to select. Identical records share a profile, and edges link profiles
rather than records, so duplicates never cause a join explosion.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from samefirm.functions.hashing import fingerprint
from samefirm.operators.ranking import first_rows, add_row_positions
from samefirm.operators.search import find_pairs_by_threshold
from samefirm.operators.spec import MatchSpec
from samefirm.sources.workspace import (
    Lookup,
    release_staged,
    stage,
    stage_all,
    stage_with_cleanup,
)

# These limits bound the work per task. Any excess is handled in later passes.
MAX_SWEPT_PAIRS = 1_000_000
LEADING_RECORDS = 1_000

_SIDES = ("left", "right")


def assign_one_to_one(
    left: DataFrame,
    right: DataFrame,
    spec: MatchSpec,
    left_id: str,
    right_id: str,
    min_points: int,
) -> DataFrame:
    """Return both IDs and ``points`` for each one-to-one match scoring at least ``min_points``."""
    unmatched, profiles = {}, []
    for side, records, id_col in zip(_SIDES, (left, right), (left_id, right_id)):
        profile = fingerprint(*spec.columns).alias(f"{side}_profile")
        records = records.select(F.col(id_col).alias(f"{side}_id"), *spec.columns)
        unmatched[side] = records.select(profile, f"{side}_id")
        profile_counts = records.groupBy(*spec.columns).agg(
            F.count("*").alias(f"{side}_copies")
        )
        profiles.append(profile_counts.select("*", profile))
    profiles[0] = profiles[0].withColumn("block", F.xxhash64(*spec.block))
    edges = find_pairs_by_threshold(*stage_all(*profiles), spec, min_points).drop(
        *spec.point_columns
    )

    graph = _Market(stage(edges), unmatched)
    match_dfs = []
    passes = (
        partial(_match_by_queue, hub="right"),
        partial(_match_by_queue, hub="left"),
        _match_leading_pairs,
    )
    for run_pass in cycle(passes):
        small_blocks, large_blocks = graph.split()
        greedy_matches = _match_greedily(small_blocks.record_pairs())
        if large_blocks is None:
            match_dfs.append(greedy_matches)
            break
        pass_matches = stage_with_cleanup(
            left.sparkSession, partial(run_pass, large_blocks)
        )
        match_dfs.append(
            stage(
                greedy_matches.unionByName(pass_matches.select(greedy_matches.columns))
            )
        )
        previous_graph = graph
        graph = large_blocks.without(pass_matches)
        release_staged(previous_graph.edges, pass_matches)
    return reduce(DataFrame.unionByName, match_dfs).toDF(left_id, right_id, "points")


@dataclass(frozen=True)
class _Market:
    """The remaining bipartite graph: scored profile pairs and each side's unmatched records."""

    edges: DataFrame
    free: dict[str, DataFrame]

    def split(self) -> tuple["_Market", "_Market | None"]:
        """Split into blocks that fit in one task and oversized blocks (``None`` if there are none)."""
        oversized = Lookup(
            self.edges.groupBy("block")
            .agg(F.expr("sum(double(left_copies) * right_copies) AS n_pairs"))
            .where(f"n_pairs > {MAX_SWEPT_PAIRS}")
        )
        if oversized.rows.isEmpty():
            return self, None
        small_df, large_df = (
            oversized.join_to(self.edges, "block", how) for how in ("anti", "semi")
        )
        return replace(self, edges=small_df), replace(self, edges=large_df)

    def edges_with_first_ids(self) -> DataFrame:
        """Return the edges with each profile's lowest unmatched ID as ``left_first`` and ``right_first``."""
        edges = self.edges
        for side in _SIDES:
            profile_col = f"{side}_profile"
            min_id = F.min(f"{side}_id").alias(f"{side}_first")
            edges = Lookup(self.free[side].groupBy(profile_col).agg(min_id)).join_to(
                edges, profile_col
            )
        return edges

    def record_pairs(self) -> DataFrame:
        """Expand the profile edges into pairs of unmatched records."""
        left = self.free["left"]
        right = self.free["right"]
        return self.edges.join(left, "left_profile").join(right, "right_profile")

    def without(self, matches: DataFrame) -> "_Market":
        """Return the graph that remains after removing the records in ``matches``."""
        edges, unmatched = self.edges, {}
        for side in _SIDES:
            profile_col = f"{side}_profile"
            count_col = f"{side}_copies"
            remaining_df = self.free[side].join(matches, f"{side}_id", "left_anti")
            unmatched[side] = stage(
                Lookup(edges.select(profile_col).distinct()).join_to(
                    remaining_df, profile_col
                )
            )
            counts = Lookup(
                unmatched[side].groupBy(profile_col).agg(F.count("*").alias(count_col))
            )
            edges = counts.join_to(edges.drop(count_col), profile_col)
        return _Market(stage(edges), unmatched)


def _match_greedily(pairs: DataFrame) -> DataFrame:
    """Scan each block's pairs in order, selecting those whose records are both still unmatched."""

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_block = None
        matched_left = set()
        matched_right = set()
        for batch in batches:
            match_indices = []
            columns = (
                batch[name].to_pandas() for name in ("block", "left_id", "right_id")
            )
            for row_index, (block, left_id, right_id) in enumerate(zip(*columns)):
                if block != current_block:
                    current_block = block
                    matched_left = set()
                    matched_right = set()
                if left_id not in matched_left and right_id not in matched_right:
                    matched_left.add(left_id)
                    matched_right.add(right_id)
                    match_indices.append(row_index)
            yield batch.take(pa.array(match_indices, pa.int32()))

    sorted_pairs = (
        pairs.select("block", "left_id", "right_id", "points")
        .repartition("block")
        .sortWithinPartitions("block", F.desc("points"), "left_id", "right_id")
    )
    return sorted_pairs.mapInArrow(match_partition, sorted_pairs.schema).drop("block")


def _best_edges(edges: DataFrame, proposer: str, hub: str) -> DataFrame:
    """Return the top-ranked edge for each profile on the ``proposer`` side.

    If the next edge ties on points, the top edge wins only for hub records with an ID below ``id_limit``.
    """
    partition_cols = [f"{proposer}_profile"]
    sort_keys = (F.desc("points"), f"{hub}_first")
    window = Window.partitionBy(partition_cols).orderBy(*sort_keys)
    next_points, next_id = (
        F.lead(column).over(window) for column in ("points", f"{hub}_first")
    )
    return (
        first_rows(edges, partition_cols, sort_keys, 2)
        .withColumn("id_limit", F.when(next_points == F.col("points"), next_id))
        .transform(first_rows, partition_cols, sort_keys, 1)
        .select("left_profile", "right_profile", "points", "id_limit")
    )


def _match_by_queue(market: _Market, hub: str) -> DataFrame:
    """Assign the records of each ``hub``-side profile to the records queued for that profile.

    Records on the other side, the proposers, are queued in greedy scan order. Each queue is matched
    from the front and stops at the first proposer that prefers another candidate, since it may still
    fall back to this profile. The top pair of each block is always matched.
    """
    proposer = "left" if hub == "right" else "right"
    hub_profile = f"{hub}_profile"
    proposer_profile = f"{proposer}_profile"
    edges = stage(market.edges_with_first_ids())
    best_edges = Lookup(_best_edges(edges, proposer, hub))

    def build_sort_key(id_col: str) -> Column:
        return F.struct((-F.col("points")).alias("rank"), F.col(id_col).alias("id"))

    fallback_edges = best_edges.join_to(
        edges, [proposer_profile, hub_profile], "left_anti"
    )
    queue_cutoff = F.min(build_sort_key(f"{proposer}_first")).alias("doubt")
    queued_df = (
        Lookup(fallback_edges.groupBy(hub_profile).agg(queue_cutoff))
        .join_to(
            best_edges.join_to(market.free[proposer], proposer_profile),
            hub_profile,
            "left",
        )
        .where(F.isnull("doubt") | (build_sort_key(f"{proposer}_id") < F.col("doubt")))
    )
    ranked_proposers = add_row_positions(
        queued_df, [hub_profile], [F.desc("points"), f"{proposer}_id"]
    )
    ranked_hub_records = add_row_positions(
        market.free[hub], [hub_profile], [f"{hub}_id"]
    )
    tentative_matches = stage(
        ranked_proposers.join(ranked_hub_records, [hub_profile, "position"])
    )
    rejections = tentative_matches.where(f"{hub}_id > id_limit").groupBy(hub_profile)
    return (
        Lookup(rejections.agg(F.min("position").alias("first_refusal")))
        .join_to(tentative_matches, hub_profile, "left")
        .where("first_refusal IS NULL OR position < first_refusal")
    )


def _match_leading_pairs(market: _Market) -> DataFrame:
    """Greedily match each block's top-ranked pairs, to make progress when many scores tie.

    The first n left records can match at most n right records, so n candidates each are enough.
    """
    left, right = (
        first_rows(
            market.free[side], [f"{side}_profile"], [f"{side}_id"], LEADING_RECORDS
        )
        for side in _SIDES
    )
    join_keys = ["block", "left_profile", "points"]
    left_scores = market.edges.select(join_keys).distinct().join(left, "left_profile")
    top_scores = first_rows(
        left_scores, ["block"], [F.desc("points"), "left_id"], LEADING_RECORDS
    )
    pairs = Lookup(right).join_to(
        Lookup(top_scores).join_to(market.edges, join_keys), "right_profile"
    )
    return _match_greedily(
        first_rows(pairs, ["left_id", "points"], ["right_id"], LEADING_RECORDS)
    )
