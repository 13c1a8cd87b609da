"""Score the candidate pairs within blocks, cell by cell.

Each task receives a cell's records rather than the much larger set of pairs they form. Pairs exist
only as indices within the task, and only those the caller requests are materialized as rows.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from samefirm.functions.similarity import distinct_tokens, sort_tokens
from samefirm.operators.blocking import Blocks
from samefirm.operators.cell_scorer import (
    EXCLUDE_COL,
    SELECTOR_COLUMNS,
    CellScorer,
    build_equality_check,
    value_column,
)
from samefirm.operators.cells import SALT_COL, Cells
from samefirm.operators.small_blocks import BroadcastBlocks
from samefirm.operators.spec import MatchSpec
from samefirm.sources.checks import SchemaError, require_same_columns

_PREPROCESSORS = {"token_sort": sort_tokens, "token_set": distinct_tokens}


def score_blocks(
    left: DataFrame,
    right: DataFrame,
    spec: MatchSpec,
    exclude_if_equal: tuple[str, str] | None = None,
) -> DataFrame:
    """Return every record pair in the same block, with ``<name>_points`` and their total ``points``.

    Columns not in ``spec``, such as record IDs, are passed through and must be named differently on
    the two sides. A pair is excluded if the left and right columns named by ``exclude_if_equal``
    have the same value. To get only high-scoring pairs, use ``operators.search``.
    """
    return score_cells(
        Blocks(*prepare_sides(left, right, spec, exclude_if_equal), spec.block), spec
    )


def count_scores(
    left: DataFrame,
    right: DataFrame,
    spec: MatchSpec,
    labeled_by: tuple[str, str],
    weighted_by: tuple[str, str],
) -> DataFrame:
    """Compute ``n_pairs`` per combination of points and ``label`` without emitting a row per pair.

    ``label`` is 1 if the left and right columns named by ``labeled_by`` are equal, otherwise 0.
    ``weighted_by`` names the columns holding the number of records each row represents. The counts
    are partial aggregates: a combination can appear in several rows, which the caller must sum.
    """
    scorer = CellScorer(spec)
    group_cols = [*spec.point_columns, "points", "label"]

    def count_pairs(cells: Cells) -> Iterator[pa.RecordBatch]:
        is_match = build_equality_check(
            cells.left[labeled_by[0]], cells.right[labeled_by[1]]
        )
        left_weight = cells.left[weighted_by[0]]
        right_weight = cells.right[weighted_by[1]]
        for i, j, points in scorer.score(cells):
            weight = left_weight.to_numpy().take(i) * right_weight.to_numpy().take(j)
            pairs = pa.table(
                points | {"label": is_match(i, j).astype("int32"), "n": weight}
            )
            partial_counts = pairs.group_by(group_cols, use_threads=False).aggregate(
                [("n", "sum")]
            )
            yield from partial_counts.rename_columns({"n_sum": "n_pairs"}).to_batches()

    schema = StructType([StructField(name, IntegerType()) for name in group_cols])
    blocks = Blocks(*prepare_sides(left, right, spec), spec.block)
    return blocks.map_cells(count_pairs, schema.add("n_pairs", LongType()))


def prepare_sides(
    left: DataFrame,
    right: DataFrame,
    spec: MatchSpec,
    exclude_if_equal: tuple[str, str] | None = None,
) -> list[DataFrame]:
    """Convert both sides to the input format of ``CellScorer``."""
    require_same_columns(left, right, spec.columns)
    if exclude_if_equal:
        left, right = (
            df.withColumn(EXCLUDE_COL, F.col(c))
            for df, c in zip((left, right), exclude_if_equal)
        )
    return [prepare_side(left, spec), prepare_side(right, spec)]


def prepare_side(records: DataFrame, spec: MatchSpec) -> DataFrame:
    """Convert one side to the input format of ``CellScorer``, sorting tokens once per record."""
    values = {name: F.col(column) for name, column in spec.fields.items()}
    for name in spec.fuzzy:
        values[name] = _PREPROCESSORS.get(spec.scorer(name), F.make_valid_utf8)(
            values[name]
        )
    passthrough_cols = [
        column for column in records.columns if column not in spec.columns
    ]
    value_cols = (value.alias(value_column(name)) for name, value in values.items())
    return records.select(*passthrough_cols, *spec.block, *value_cols)


def score_cells(
    blocks: Blocks | BroadcastBlocks, spec: MatchSpec, depth: int | None = None
) -> DataFrame:
    """Score ``prepare_sides`` records and return the selected pairs with their passthrough columns."""
    scorer = CellScorer(spec, depth)
    left_schema, right_schema = get_passthrough_columns(blocks, spec)
    score_fields = [
        StructField(name, IntegerType()) for name in (*spec.point_columns, "points")
    ]

    def score_pairs(cells: Cells) -> Iterator[pa.RecordBatch]:
        if SALT_COL in cells.left.schema.names:
            cells = cells.without_repeats()
        for i, j, points in scorer.score(cells):
            columns = {name: cells.left[name].take(i) for name in left_schema.names}
            columns |= {name: cells.right[name].take(j) for name in right_schema.names}
            yield pa.record_batch(columns | points)

    return blocks.map_cells(
        score_pairs, StructType([*left_schema, *right_schema, *score_fields])
    )


def get_passthrough_columns(
    blocks: Blocks | BroadcastBlocks, spec: MatchSpec
) -> list[StructType]:
    """Return each side's schema of columns that are not used for pairing or scoring."""
    used_cols = (
        *blocks.keys,
        *map(value_column, spec.fields),
        *SELECTOR_COLUMNS,
        SALT_COL,
    )
    left_schema, right_schema = (
        StructType(
            [StructField(f.name, f.dataType) for f in schema if f.name not in used_cols]
        )
        for schema in blocks.schemas
    )
    if duplicate_cols := sorted(set(left_schema.names) & set(right_schema.names)):
        raise SchemaError(
            f"Both sides carry {', '.join(duplicate_cols)}; rename or drop it on one"
        )
    return [left_schema, right_schema]
