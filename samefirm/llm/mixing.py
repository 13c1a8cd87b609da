"""Mix sources to target weights using balanced sampling of whole documents.

A source's sampling rate is its target divided by its size. The integer part is the number of copies
of each document, and the fractional part is the probability of one extra copy. The cube method
samples the extra copies so that the source's word and document counts match their expected values.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samefirm.llm.cube_method import fly, run_landing_phase
from samefirm.llm.shards import repartition_and_group
from samefirm.llm.tables import DOCUMENT_KEY, document_key_columns, to_keyed_rows
from samefirm.llm.text_statistics import word_count
from samefirm.llm.twins import HotDuplicateKeys, resample_by_plan
from samefirm.operators.ranking import add_row_positions
from samefirm.operators.skew import HotKeys
from samefirm.sources.workspace import Lookup, stage

SourceWeights = Mapping[str | None, float] | Sequence[float]

_UNIT_KEY = [*DOCUMENT_KEY, "origin"]


def plan_mixture(
    documents: DataFrame,
    weights: SourceWeights,
    share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
    units_per_flight: int = 2048,
) -> DataFrame:
    """Return a sampling plan with the number of ``copies`` of each input row in the mixture.

    ``size`` is the row's word count (0 for null text), and ``taken`` is the total over its copies.
    ``source_size`` and ``target`` are per source, with null treated as its own source.
    ``DOCUMENT_KEY`` and ``origin`` are appended for use by ``apply_mixture``.

    ``weights`` is either a mapping from source to weight (0 if omitted) or a sequence assigned
    round-robin to the sources in code point order, nulls last. ``share`` of the total word count is
    allocated to the targets by weight. Each target is capped at ``max_epochs`` times its source's
    size, and the excess is redistributed to the others. A source misses its target by at most half
    of one document. Sources with no words are not sampled.

    Each row is one sampling unit regardless of length, even with a null or duplicate ID. The same
    rows and seed give the same result under any partitioning. Other columns are ignored, and empty
    input produces empty output.
    """
    if units_per_flight < 8 or share < 0 or max_epochs <= 0:
        raise ValueError("Need units_per_flight >= 8, share >= 0 and max_epochs > 0")
    source_key = F.struct("source").alias("origin")
    units = stage(
        documents.select(
            "doc_id", word_count().alias("size"), *document_key_columns(), source_key
        )
    )
    totals = F.sum("size").alias("source_size"), F.count("*").alias("n_units")
    sources = _with_weights(stage(units.groupBy("origin").agg(*totals)), weights)
    targets = Lookup(_with_targets(sources, share, max_epochs))

    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    sample_hash = F.xxhash64(*DOCUMENT_KEY, "twin", F.lit(seed))
    numbered = HotDuplicateKeys(units, _UNIT_KEY).numbered(units)
    units = (
        HotKeys(units, ["origin"])
        .join(numbered, targets)
        .withColumns(
            {
                "copies": F.floor(rate),
                "chance": rate - F.floor(rate),
                "draw": sample_hash,
            }
        )
    )
    n_units, max_source_units = targets.rows.agg(
        F.sum("n_units"), F.max("n_units")
    ).first()
    sampled = _balanced_sample(
        units, n_units or 0, max_source_units or 0, units_per_flight
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return sampled.withColumn(
        "copies", F.col("copies") + F.col("chance").cast("long")
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "copies",
        *DOCUMENT_KEY,
        "origin"
    )


def apply_mixture(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Resample the documents by the copy counts from ``plan_mixture``, keeping all columns."""
    keyed_rows = to_keyed_rows(documents).withColumn("origin", F.struct("row.source"))
    return resample_by_plan(keyed_rows, plan, _UNIT_KEY, F.sum("copies"))


def _with_weights(sources: DataFrame, weights: SourceWeights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("There must be weights, and none may be negative")
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("origin.source").eqNullSafe(s), w) for s, w in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    ordered = add_row_positions(sources, [], [F.col("origin.source").asc_nulls_last()])
    weight = F.lit(list(map(float, values)))[F.col("position") % len(values)]
    return ordered.withColumn("weight", weight).drop("position")


def _with_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Allocate target word counts by weight, redistributing the excess from capped sources."""
    cap = F.col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    prev_n_capped = -1
    while True:
        is_capped = cap <= F.col("weight") * words_per_weight
        n_capped, remaining_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * share - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            target = F.least(cap, F.col("weight") * words_per_weight)
            return sources.withColumn("target", target).drop("weight")
        words_per_weight = remaining_words / uncapped_weight
        prev_n_capped = n_capped


def _balanced_sample(
    units: DataFrame, n_units: int, largest: int, units_per_flight: int
) -> DataFrame:
    """Round every inclusion probability (``chance``) to 0 or 1 with the cube method.

    Each source is split into groups of bounded size. The flight phase leaves at most two units per
    group undecided. These are merged into fewer groups each round, until the source has a single
    group, which also runs the landing phase.
    """
    decided, units_covered = [], units_per_flight
    while True:
        n_groups = F.ceil(F.col("n_units") / units_covered)
        sample_hash = F.xxhash64("draw")
        assigned = units.withColumns(
            {
                "draw": sample_hash,
                "flight": F.pmod(sample_hash, n_groups),
                "lands": n_groups == 1,
            }
        )
        groups = repartition_and_group(
            assigned, n_units // units_covered + 8, "origin", "flight", per_task=16
        )
        updated = stage(groups.applyInArrow(_run_flight_phase, assigned.schema))
        decided.append(updated.filter("chance IN (0, 1)"))
        if units_covered >= largest:
            return reduce(DataFrame.union, decided)
        units = updated.filter("chance NOT IN (0, 1)")
        units_covered = units_covered * (units_per_flight // 2)


def _run_flight_phase(units: pa.Table) -> pa.Table:
    units = units.sort_by([("draw", "ascending"), ("chance", "ascending")])
    rng = np.random.default_rng(units["draw"][0].as_py() % 2**64)
    sizes = units["size"].to_numpy()
    probs = fly(sizes, units["chance"].to_numpy(), rng)
    if units["lands"][0].as_py():
        probs = run_landing_phase(sizes, probs)
    return units.set_column(units.column_names.index("chance"), "chance", [probs])
