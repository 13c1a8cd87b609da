"""Bin-pack document pieces into as few training sequences as possible."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samefirm.llm.bin_search import assign_bins
from samefirm.llm.shards import repartition_and_group
from samefirm.sources.workspace import stage


def pack_pieces(
    pieces: DataFrame, max_tokens: int, pieces_per_task: int = 65_536
) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset``, replacing any columns with those names.

    Every row must have a ``length`` from 1 to ``max_tokens``. Duplicates are packed independently.
    A full-length piece forms its own sequence. The rest are hash-partitioned into buckets of about
    ``pieces_per_task``, regardless of source or length, and each bucket is packed using best fit
    and swaps. Packing tasks receive lengths, not payloads. Sequence IDs are unique but not
    consecutive, and pieces of equal length are placed in input order. Other columns pass through
    unchanged, and empty input produces empty output.
    """
    # Materialize the row IDs so that task retries cannot change them.
    with_ids = stage(
        pieces.drop("sequence_id", "offset").select(
            F.monotonically_increasing_id().alias("number"),
            F.col("length").cast("long"),
            F.struct("*").alias("row"),
        )
    )
    is_partial = F.col("length") < max_tokens
    has_valid_length = F.col("length").between(1, max_tokens)
    counts = F.count_if(is_partial), F.count("*") - F.count_if(has_valid_length)
    n_partial, n_invalid = with_ids.agg(*counts).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have no length from 1 to {max_tokens}")

    def pack_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("number")
        row_ids = bucket["number"].to_numpy()
        bins, offsets = assign_bins(bucket["length"].to_numpy(), max_tokens)
        sequence_ids = np.empty_like(row_ids)
        sequence_ids[bins[offsets == 0]] = row_ids[offsets == 0]
        return pa.table(
            {"number": row_ids, "sequence_id": sequence_ids[bins], "offset": offsets}
        )

    n_buckets = n_partial // pieces_per_task + 1
    bucket_id = F.pmod(F.xxhash64("number"), F.lit(n_buckets)).alias("pool")
    partial = with_ids.filter(is_partial)
    buckets = repartition_and_group(
        partial.select("number", "length", bucket_id), n_buckets, "pool", per_task=1
    )
    assignments = buckets.applyInArrow(
        pack_bucket, "number long, sequence_id long, offset long"
    )
    packed = partial.join(assignments, "number").select(
        "row.*", "sequence_id", "offset"
    )
    return packed.union(
        with_ids.filter(~is_partial).selectExpr("row.*", "number", "0L")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated ``ids``, per-piece ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
