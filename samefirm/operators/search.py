"""Find all high-scoring pairs between two tables exactly, without enumerating the other pairs.

Records with few candidates are compared with all of them, at a bounded cost. In large blocks,
identical records are first deduplicated into profiles, which are joined on keys built from their
exact fields. A pair that matches on few fields cannot score high, so the strictest keys resolve
most records. The rest fall back to looser keys, and only the last few need a full block scan.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from samefirm.functions.hashing import fingerprint
from samefirm.operators.block_scores import prepare_sides, prepare_side, score_cells
from samefirm.operators.blocking import Blocks, expand_to_copies
from samefirm.operators.cell_scorer import (
    MIN_POINTS_COL,
    ORDER,
    SELECTOR_COLUMNS,
    value_column,
)
from samefirm.operators.cells import SALT_COL
from samefirm.operators.scoring import POINTS_PER_FIELD
from samefirm.operators.small_blocks import BroadcastBlocks
from samefirm.operators.spec import MatchSpec
from samefirm.sources.workspace import (
    Lookup,
    run_concurrently,
    release_staged,
    stage,
    stage_all,
)

# These thresholds select between two exact strategies. They never affect the result.
# Up to about this many candidates per record, a scan is cheaper than shuffling by join keys.
SCAN_PARTNERS = 1_000
# Below this job size, a full scan is faster than setting up additional passes.
SMALL_JOB_PAIRS_PER_CORE = 20_000_000
_SMALL_JOB_PARTNERS = 100_000

# Unequal strings can be rounded up to a full score only if both are at least this long.
_LONG_TEXT = 100
# These scorers compare whole strings. The others also give partial matches a full score.
_WHOLE_TEXT_SCORERS = ("ratio", "token_sort")

_LEFT, _RIGHT = "_left_profile", "_right_profile"


def find_pairs_by_threshold(
    left: DataFrame, right: DataFrame, spec: MatchSpec, min_points: int | Column
) -> DataFrame:
    """Return the ``score_blocks`` rows with at least ``min_points``, which may be a left column.

    Inputs with a ``SALT_COL`` column may contain duplicates, which avoids a deduplication shuffle.
    Each pair is then returned at least once, and at most once per cell.
    """
    return _Search(spec).run(
        *prepare_sides(_with_min_points(left, min_points), right, spec)
    )


def find_pairs_within(
    records: DataFrame, spec: MatchSpec, record_id: str, min_points: int
) -> DataFrame:
    """Self-join a table and return each unordered pair with at least ``min_points`` once.

    Self-pairs are excluded, and passthrough columns get the suffixes ``_1`` and ``_2``. Pairs are
    scored in one direction only, ordered by a hash of the compared values so that identical
    records can still be deduplicated.
    """
    records = records.withColumns(
        dict.fromkeys([ORDER, "_hash"], F.xxhash64(*spec.columns))
    )
    passthrough = records.drop(ORDER, *spec.columns).columns
    sides = (
        records.withColumnsRenamed({c: f"{c}_{n}" for c in passthrough}) for n in (1, 2)
    )
    pairs = find_pairs_by_threshold(*sides, spec, min_points)
    is_canonical_order = f"_hash_1 < _hash_2 OR `{record_id}_1` < `{record_id}_2`"
    return pairs.filter(is_canonical_order).drop("_hash_1", "_hash_2")


def get_best_points(
    left: DataFrame, right: DataFrame, spec: MatchSpec, group_col: str
) -> DataFrame:
    """Return the top pair score, as ``best_points``, per value of the left column ``group_col``."""
    left = left.select(group_col, *spec.columns, F.hash(*left.columns).alias(SALT_COL))
    right = right.select(*spec.columns, F.hash(*right.columns).alias(SALT_COL))
    blocks = Blocks(*prepare_sides(_with_min_points(left, 0), right, spec), spec.block)
    best_per_cell = score_cells(blocks, spec, depth=1)
    return best_per_cell.groupBy(group_col).agg(F.max("points").alias("best_points"))


def best_pairs(
    left: DataFrame,
    right: DataFrame,
    spec: MatchSpec,
    left_id: str,
    depth: int = 1,
    min_points: int | Column = 0,
    unless_equal: tuple[str, str] | None = None,
) -> DataFrame:
    """Return the top ``depth`` rows of ``score_blocks`` for each left record, including ties.

    Pairs below ``min_points`` or excluded by ``unless_equal`` are dropped before ranking.
    """
    if depth < 1:
        raise ValueError(f"depth must be at least 1, got {depth}")
    sides = prepare_sides(_with_min_points(left, min_points), right, spec, unless_equal)
    return _Search(spec, depth, left_id).run(*sides)


class SearchIndex:
    """A right-side index reused across batches. It is tokenized and staged once, sorted by block.

    A batch small enough to broadcast reads only the matching blocks, without shuffling the index.
    Records should be distinct on the compared values, and must be distinct on a passthrough column.
    """

    def __init__(self, records: DataFrame, spec: MatchSpec):
        n_cores = records.sparkSession.sparkContext.defaultParallelism
        unsorted = stage(prepare_side(records, spec))
        n_files = max(len(unsorted.inputFiles()), n_cores)
        partitioned = unsorted.repartitionByRange(
            n_files, *spec.block, F.xxhash64(*unsorted.columns)
        )
        max_block_size = (
            unsorted.groupBy(*spec.block).count().selectExpr("coalesce(max(count), 0)")
        )
        self._spec, self._n_cores = spec, n_cores
        self._rows, (self._most_partners,) = run_concurrently(
            records.sparkSession,
            lambda: stage(partitioned.sortWithinPartitions(*spec.block)),
            max_block_size.first,
        )
        release_staged(unsorted)

    def best_pairs(
        self, left: DataFrame, left_id: str, min_points: int = 0
    ) -> DataFrame:
        """Return the result of ``best_pairs`` with the indexed records as the right side."""
        batch = Lookup(prepare_side(_with_min_points(left, min_points), self._spec))
        if not batch.is_small:
            return _Search(self._spec, 1, left_id).run(batch.rows, self._rows)
        search = _Search(self._spec, 1, left_id, pairing=BroadcastBlocks)
        max_pairs = batch.rows.count() * self._most_partners
        if self._most_partners <= _scan_limit(max_pairs / self._n_cores):
            return search.scan(
                BroadcastBlocks(batch.rows, self._rows, self._spec.block)
            )
        return search.widen(
            batch.rows.withColumn(_LEFT, F.col(left_id)), self._rows
        ).drop(_LEFT)


def keep_top_k(
    pairs: DataFrame, key: str, depth: int = 1, score: str = "points"
) -> DataFrame:
    """Keep the top ``depth`` rows per key, including ties. Rows are pruned before the shuffle."""
    rank = F.rank().over(Window.partitionBy(key).orderBy(F.desc(score)))
    return pairs.withColumn("_rank", rank).filter(f"_rank <= {depth}").drop("_rank")


def _with_min_points(left: DataFrame, min_points: int | Column) -> DataFrame:
    return left.withColumn(
        MIN_POINTS_COL, F.greatest(F.lit(min_points), F.lit(0)).cast("int")
    )


def _scan_limit(pairs_per_core: float) -> int:
    return (
        _SMALL_JOB_PARTNERS
        if pairs_per_core < SMALL_JOB_PAIRS_PER_CORE
        else SCAN_PARTNERS
    )


@dataclass(frozen=True)
class _Search:
    spec: MatchSpec
    depth: int | None = None
    left_id: str | None = None
    pairing: type[Blocks | BroadcastBlocks] = Blocks

    def run(self, left: DataFrame, right: DataFrame) -> DataFrame:
        blocks = Blocks(left, right, self.spec.block)
        spark = left.sparkSession
        limit = _scan_limit(blocks.n_pairs / spark.sparkContext.defaultParallelism)
        if blocks.most_partners <= limit:
            return self.scan(blocks)
        sparse, dense = blocks.split(limit)
        scanned, probed = run_concurrently(
            spark,
            lambda: self.scan(Blocks(*sparse, blocks.keys)),
            lambda: self._probe(*dense),
        )
        return scanned.unionByName(probed)

    def scan(self, blocks: Blocks | BroadcastBlocks) -> DataFrame:
        """Score each record against every candidate in its block."""
        pairs = score_cells(blocks, self.spec, self.depth)
        return keep_top_k(pairs, self.left_id, self.depth) if self.depth else pairs

    def widen(self, unresolved: DataFrame, right: DataFrame) -> DataFrame:
        """Join profiles on progressively looser keys until every left profile is resolved."""
        results = []
        for min_exact_matches in range(max(len(self.spec.exact) - 1, 1), -1, -1):
            pairs, unresolved = self._settle(unresolved, right, min_exact_matches)
            results.append(pairs)
            if unresolved.isEmpty():
                break
        return reduce(DataFrame.unionByName, results)

    def _probe(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Match distinct profiles, then expand the matches back to the original records."""
        left_mapping, right_mapping, *profiles = self._merge_copies(left, right)
        profile_pairs = self.widen(*profiles)
        pairs = expand_to_copies(
            profile_pairs, left_mapping, _LEFT, right_mapping, _RIGHT
        )
        # When depth > 1, duplicates of a higher-scoring candidate can push a pair out of the top k.
        needs_rerank = self.depth and self.depth > 1
        return keep_top_k(pairs, self.left_id, self.depth) if needs_rerank else pairs

    def _merge_copies(self, left: DataFrame, right: DataFrame) -> list[DataFrame]:
        """Return both sides' record-to-profile mappings, followed by their distinct profiles."""
        match_columns = (
            *self.spec.block,
            *map(value_column, self.spec.fields),
            *SELECTOR_COLUMNS,
        )
        mappings, profiles = [], []
        for records, profile_col in ((left, _LEFT), (right, _RIGHT)):
            columns = [column for column in match_columns if column in records.columns]
            digest = fingerprint(*columns)
            keyed = records.withColumn(profile_col, digest).drop(*columns)
            mappings.append(
                keyed.drop(SALT_COL).distinct() if SALT_COL in keyed.columns else keyed
            )
            profiles.append(
                records.select(*columns).distinct().withColumn(profile_col, digest)
            )
        return stage_all(*mappings, *profiles)

    def _settle(
        self, left: DataFrame, right: DataFrame, min_exact_matches: int
    ) -> tuple[DataFrame, DataFrame]:
        """Run one pass and return the final pairs it found and the unresolved left profiles."""
        is_resolved = F.col(MIN_POINTS_COL) > self._most_points_missed(
            min_exact_matches
        )
        probe_side = left if self.depth else left.filter(is_resolved)
        keyed = (
            side.withColumn("_key", self._keys(min_exact_matches))
            for side in (probe_side, right)
        )
        blocks = self.pairing(*keyed, [*self.spec.block, "_key"])
        pairs = score_cells(blocks, self.spec, self.depth).distinct()
        if self.depth:
            pairs = keep_top_k(pairs, _LEFT, self.depth)
        if self.depth and min_exact_matches:
            # A record's k-th best score so far becomes the threshold for its remaining candidates.
            pairs = stage(pairs)
            kth_best = F.when(F.count("*") >= self.depth, F.min("points")).alias(
                "_reached"
            )
            left = Lookup(pairs.groupBy(_LEFT).agg(kth_best)).join_to(
                left, _LEFT, "left"
            )
            left = stage(
                left.withColumn(
                    MIN_POINTS_COL, F.greatest(MIN_POINTS_COL, "_reached")
                ).drop("_reached")
            )
            pairs = pairs.join(left.filter(is_resolved), _LEFT, "left_semi")
        return pairs, left.filter(~is_resolved)

    def _keys(self, min_exact_matches: int) -> Column:
        """Build join keys for pairs that match on this many exact fields or on all fuzzy fields."""
        exact = [F.col(value_column(name)) for name in self.spec.exact]
        keys = list(combinations(exact, min_exact_matches))
        if min_exact_matches and self.spec.fuzzy:
            fuzzy = [F.col(value_column(name)) for name in self.spec.fuzzy]
            keys.append(
                [F.when(F.length(v) >= _LONG_TEXT, "*").otherwise(v) for v in fuzzy]
            )

        def hash_key(key_index: int, values: list[Column]) -> Column:
            all_non_null = reduce(
                lambda acc, v: acc & v.isNotNull(), values, F.lit(True)
            )
            return F.when(all_non_null, F.xxhash64(F.lit(key_index), *values))

        return F.explode(F.array(*(hash_key(*key) for key in enumerate(keys))))

    def _most_points_missed(self, min_exact_matches: int) -> Column:
        """Return an upper bound on a left record's points with candidates sharing no join key."""
        if not min_exact_matches:
            return F.lit(-1)
        exact_points = F.lit(POINTS_PER_FIELD * (min_exact_matches - 1))
        if not self.spec.fuzzy:
            return exact_points
        n_non_null = F.size(
            F.array_compact(F.array(*map(value_column, self.spec.fuzzy)))
        )
        all_whole_text = all(
            self.spec.scorer(f) in _WHOLE_TEXT_SCORERS for f in self.spec.fuzzy
        )
        max_fuzzy_points = F.lit(
            POINTS_PER_FIELD * len(self.spec.fuzzy) - all_whole_text
        )
        return exact_points + F.least(POINTS_PER_FIELD * n_non_null, max_fuzzy_points)
