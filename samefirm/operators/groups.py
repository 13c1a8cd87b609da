"""Apply a user-defined function to each record's group of candidate pairs."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from samefirm.operators.block_scores import get_passthrough_columns, prepare_sides
from samefirm.operators.blocking import Blocks
from samefirm.operators.cell_scorer import CellScorer
from samefirm.operators.cells import Cells
from samefirm.operators.spec import MatchSpec

GroupRoutine = Callable[[pd.DataFrame], pd.DataFrame | Mapping[str, Any]]


def apply_to_candidates(
    left_df: DataFrame,
    right_df: DataFrame,
    spec: MatchSpec,
    left_id: str,
    right_id: str,
    func: GroupRoutine,
    added_columns: str,
) -> DataFrame:
    """Return both IDs of every pair, plus the columns that ``func`` computes per left record.

    ``func`` receives a pandas DataFrame of one left record's ``score_blocks`` rows. It returns a
    DataFrame or dict with, for each of the ``added_columns`` (a DDL string), one value per row or a
    scalar for all rows. DataFrames and Series may be reordered; they are aligned by index.

    Groups are built from the records within each task, so the pairs are never shuffled, and a
    block's left side is distributed across tasks. Its right side must fit in one task, because
    ``func`` needs all of a record's candidates at once.
    """
    blocks = Blocks(*prepare_sides(left_df, right_df, spec), spec.block)
    scorer = CellScorer(spec)
    left_schema, right_schema = get_passthrough_columns(blocks, spec)
    added_schema = StructType.fromDDL(added_columns)
    schema = StructType([left_schema[left_id], right_schema[right_id], *added_schema])
    arrow_schema = to_arrow_schema(schema)

    def process_cells(cells: Cells) -> Iterator[pa.RecordBatch]:
        left_pdf = cells.left.select(left_schema.names).to_pandas()
        right_pdf = cells.right.select(right_schema.names).to_pandas()
        for i, j, points in scorer.score(cells):
            pairs_pdf = pd.DataFrame(
                _take_rows(left_pdf, i) | _take_rows(right_pdf, j) | points
            )
            spans = list(
                pairwise(np.flatnonzero(np.diff(i, prepend=-1, append=-1)).tolist())
            )
            results = [
                func(pairs_pdf[start:end].copy(deep=False)) for start, end in spans
            ]
            columns = [cells.left[left_id].take(i), cells.right[right_id].take(j)]
            for name in added_schema.names:
                values = [
                    _expand_to_rows(result[name], *span)
                    for result, span in zip(results, spans)
                ]
                columns.append(pa.array(np.concatenate(values), from_pandas=True))
            yield pa.record_batch(columns, schema=arrow_schema)

    return blocks.map_cells(process_cells, schema, cut_right=False)


def _take_rows(pdf: pd.DataFrame, indices: np.ndarray) -> dict[str, np.ndarray]:
    return {name: column.to_numpy().take(indices) for name, column in pdf.items()}


def _expand_to_rows(values: Any, start: int, end: int) -> np.ndarray:
    if isinstance(values, pd.Series):
        return values.reindex(range(start, end)).to_numpy()
    return np.full(end - start, values)
