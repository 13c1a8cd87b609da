"""Approximate nearest neighbour search by cosine similarity over a one-bit quantized index.

A search pairs every query block with every index block, scans the quantized codes, and computes
exact cosines only for candidates that the error bound cannot prune. Rows are hash-partitioned into
blocks by ID, so duplicate vectors do not cause skew.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from samefirm.llm.one_bit_codes import (
    IndexBlock,
    QuantizedVectors,
    encode,
    random_rotation,
    l2_normalize,
)
from samefirm.llm.shards import repartition_and_group
from samefirm.llm.words import pack, unpack
from samefirm.sources.workspace import stage

_CELL_KEY = ["size", "query_block", "index_block"]


class OneBitIndex:
    """One-bit quantized index over the valid rows of a ``vec_id``, ``embedding`` DataFrame.

    Rows are dropped if the ID is null, or the vector is null, zero or has a null or non-finite
    component. Duplicate IDs are deduplicated by keeping the greatest vector. Only vectors of the
    same dimension are compared. Codes use one bit per dimension, with a minimum of ``min_bits``;
    more bits leave fewer candidates to rerank. Other columns are ignored, and an empty index
    returns no results.
    """

    def __init__(self, vectors: DataFrame, min_bits: int = 256, seed: int = 0):
        valid_vectors = stage(_filter_valid_vectors(vectors))
        self._min_bits, self._seed = min_bits, seed
        self._centres = centres = _centres(valid_vectors)

        def add_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for dim, rows in _split_by_dimension(batches):
                codes = encode(
                    _to_scaled_matrix(rows),
                    centres[dim],
                    random_rotation(dim, min_bits, seed),
                )
                codes = codes._replace(bits=pack(codes.bits, np.ones(len(rows), int)))
                yield pa.record_batch(
                    [*rows.columns, *codes],
                    [*rows.column_names, *QuantizedVectors._fields],
                )

        code_schema = "bits binary, scale float, error float, along_centre float"
        self.rows = stage(
            valid_vectors.mapInArrow(
                add_codes, f"{valid_vectors.schema.toDDL()}, {code_schema}"
            )
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        error_margin: float = 3.0,
        block_components: int = 1 << 21,
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and exact ``score`` of each query's top ``k``.

        Queries are validated like indexed rows and never match their own ID. Ties go to the smaller
        ID. A candidate is reranked if its estimate plus ``error_margin`` standard errors reaches
        the current k-th best cosine. Each block holds about ``block_components`` vector components.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        centres = self._centres
        min_bits = self._min_bits
        seed = self._seed

        def search_cell(query_rows: pa.Table, index_rows: pa.Table) -> pa.Table:
            if not (len(query_rows) and len(index_rows)):
                return pa.schema(
                    {"query_id": "i8", "vec_id": "i8", "score": "f8"}
                ).empty_table()
            index_rows, dim = (
                index_rows.sort_by("vec_id"),
                index_rows["size"][0].as_py(),
            )
            ids = index_rows["vec_id"].to_numpy()
            query_ids = query_rows["vec_id"].to_numpy()
            bits = unpack(index_rows["bits"])[0].reshape(len(ids), -1)
            codes = QuantizedVectors(
                bits,
                *(index_rows[name].to_numpy() for name in QuantizedVectors._fields[1:]),
            )
            rotation = random_rotation(dim, min_bits, seed)
            block = IndexBlock(
                ids, _to_scaled_matrix(index_rows), codes, centres[dim], rotation
            )
            query_idx, match_idx, scores = block.search(
                query_ids, _to_scaled_matrix(query_rows), k, error_margin
            )
            return pa.table(
                {
                    "query_id": query_ids[query_idx],
                    "vec_id": ids[match_idx],
                    "score": scores,
                }
            )

        queries = stage(_filter_valid_vectors(queries))
        n_query_blocks, n_index_blocks = (
            _block_counts(df, block_components) for df in (queries, self.rows)
        )
        n_cells = sum(
            count * n_index_blocks.get(dim, 0) for dim, count in n_query_blocks.items()
        )
        query_cells = _replicate_to_cells(
            queries, "query_block", n_query_blocks, "index_block", n_index_blocks
        )
        index_cells = _replicate_to_cells(
            self.rows, "index_block", n_index_blocks, "query_block", n_query_blocks
        )
        query_cells, index_cells = (
            repartition_and_group(df, n_cells, *_CELL_KEY, per_task=1)
            for df in (query_cells, index_cells)
        )
        schema = "query_id long, vec_id long, score double"
        candidates = query_cells.cogroup(index_cells).applyInArrow(search_cell, schema)
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(rank_window).alias("rank")
        return candidates.select("query_id", rank, "vec_id", "score").filter(
            F.col("rank") <= k
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    return (
        vectors.select(F.col("vec_id").cast("long"), "embedding")
        .filter(
            F.col("vec_id").isNotNull()
            & is_finite
            & F.exists("embedding", lambda x: x != 0)
        )
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
        .withColumn("size", F.size("embedding"))
    )


def _split_by_dimension(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for dim in batch["size"].unique().to_pylist():
            yield dim, batch.filter(pc.equal(batch["size"], dim))


def _to_scaled_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the vectors as float64, scaled by powers of two to avoid overflow when squared."""
    vectors = (
        pc.list_flatten(rows["embedding"])
        .to_numpy()
        .astype(float)
        .reshape(len(rows), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _centres(valid_vectors: DataFrame) -> dict[int, np.ndarray]:
    """Average the unit vectors of each dimension, rounding away summation-order differences."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for dim, rows in _split_by_dimension(batches):
            sums = {
                "total": l2_normalize(_to_scaled_matrix(rows)).sum(axis=0),
                "n": [len(rows)] * dim,
            }
            yield pa.record_batch({"size": [dim] * dim, "axis": range(dim), **sums})

    sums = valid_vectors.mapInArrow(
        compute_partial_sums, "size long, axis long, total double, n long"
    )
    means = sums.groupBy("size", "axis").agg(F.round(F.sum("total") / F.sum("n"), 4))
    centres: dict[int, np.ndarray] = {}
    for dim, axis, mean in means.collect():
        centres.setdefault(dim, np.zeros(dim))[axis] = mean
    return centres


def _block_counts(vectors: DataFrame, block_components: int) -> dict[int, int]:
    counts = vectors.groupBy("size").count().collect()
    return {dim: dim * count // block_components + 1 for dim, count in counts}


def _replicate_to_cells(
    df: DataFrame,
    block_col: str,
    n_blocks: Mapping[int, int],
    other_col: str,
    n_other_blocks: Mapping[int, int],
) -> DataFrame:
    """Hash each row to one block on its own side and replicate it across the other side's blocks."""

    def lookup_block_count(counts: Mapping[int, int]) -> Column:
        cases = (F.when(F.col("size") == dim, count) for dim, count in counts.items())
        return F.coalesce(*cases, F.lit(1)).cast("long")

    other_blocks = F.sequence(F.lit(0), lookup_block_count(n_other_blocks) - 1)
    assigned = df.withColumn(
        block_col, F.pmod(F.xxhash64("vec_id"), lookup_block_count(n_blocks))
    )
    return assigned.withColumn(other_col, F.explode(other_blocks))
