"""Exact substring deduplication: find maximal repeats and keep only their first occurrences.

Texts are compared as UTF-8 bytes, and repeats never span documents. Null text is treated as empty.
Documents are ordered by ID, nulls last. Rows with the same ID and text count as one document.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_hexdigest

from samefirm.llm.passages import PLACE, partition_passages
from samefirm.llm.shards import repartition_and_group
from samefirm.llm.suffix_array import EnhancedSuffixArray
from samefirm.llm.tables import (
    DOCUMENT_KEY,
    document_key_columns,
    text_or_empty,
    to_keyed_rows,
)
from samefirm.llm.twins import HotDuplicateKeys
from samefirm.llm.words import unpack
from samefirm.operators.skew import skewed_join
from samefirm.session import setting
from samefirm.sources.workspace import Lookup, stage, stage_with_cleanup

MAX_BUCKET_BYTES = 512 * 1024

# Small buckets share a suffix array of about this size, small enough to sort in CPU cache.
_BYTES_PER_SUFFIX_ARRAY = 128 * 1024
_OCCURRENCES_PER_BATCH = 65_536
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"

_Reader = Callable[[pa.Table, EnhancedSuffixArray], Iterator[pa.Table]]


def find_repeat_groups(
    documents: DataFrame, min_bytes: int = 100, max_bucket_bytes: int = MAX_BUCKET_BYTES
) -> DataFrame:
    """Return ``repeat_id``, ``length``, ``doc_id`` and ``start`` for every repeat occurrence.

    A repeat has at least ``min_bytes`` and is maximal within its bucket (see ``passages``). Repeats
    spanning several buckets are returned in parts that overlap by ``min_bytes - 1``. A phrase
    repeated n times yields about n * n / 2 occurrences; ``cut_repeated_spans`` never lists them.
    """

    def emit_occurrences(
        passages: pa.Table, index: EnhancedSuffixArray
    ) -> Iterator[pa.Table]:
        def to_table(buffer: list[tuple]) -> pa.Table:
            repeat_ids, lengths, positions = zip(*buffer)
            repeat_idx = np.repeat(np.arange(len(buffer)), list(map(len, positions)))
            passage_idx, offset = index.locate(np.concatenate(positions))
            table = pa.table({"repeat_id": repeat_ids, "length": lengths}).take(
                repeat_idx
            )
            table = table.append_column("digest", passages["digest"].take(passage_idx))
            return table.append_column("offset", [offset])

        buffer, n_rows = [], 0
        for repeat in index.maximal_repeats(min_bytes):
            positions = np.unique(index.suffixes[repeat.ranks])
            content = index.symbols[positions[0] :][: repeat.length].astype(np.uint8)
            buffer.append((xxh3_128_hexdigest(content), repeat.length, positions))
            if (n_rows := n_rows + len(positions)) >= _OCCURRENCES_PER_BATCH:
                yield to_table(buffer)
                buffer, n_rows = [], 0
        if buffer:
            yield to_table(buffer)

    passages = _build_passages(documents, min_bytes, max_bucket_bytes)
    passages = passages.withColumn("digest", F.unhex(F.sha2("bytes", 256)))
    schema = "repeat_id string, length long, digest binary, offset long"
    return (
        skewed_join(
            passages,
            Lookup(_scan_buckets(passages, emit_occurrences, schema)),
            ["digest"],
        )
        .join(
            documents.select("doc_id", *document_key_columns()).distinct(), DOCUMENT_KEY
        )
        .selectExpr("repeat_id", "length", "doc_id", "start + offset AS start")
    )


def cut_repeated_spans(
    documents: DataFrame, min_bytes: int = 100, max_bucket_bytes: int = MAX_BUCKET_BYTES
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that also starts earlier in the corpus.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (start, end) and the ``kept``
    bytes for each input row. Occurrences may overlap and are detected on the original text.

    Null text is treated as empty, null IDs sort last, and duplicate rows get identical results.
    Texts may be any length, other columns are ignored, and empty input produces empty output.
    """
    with_spans = _with_removal_spans(
        documents.select("doc_id", "text"), min_bytes, max_bucket_bytes
    )
    text = F.coalesce("row.text", F.lit("")).cast("binary")
    return with_spans.select(
        "row.doc_id",
        F.length(text).cast("long").alias("n_bytes"),
        "spans",
        _strip_spans(text, whole_characters=False).alias("kept"),
    )


def remove_repeats(
    documents: DataFrame, min_bytes: int = 100, max_bucket_bytes: int = MAX_BUCKET_BYTES
) -> DataFrame:
    """Return the documents with the spans found by ``cut_repeated_spans`` removed from ``text``.

    Characters split by a span boundary are dropped entirely, so texts remain valid UTF-8. Null text
    stays null. All rows are preserved, and other columns pass through unchanged.
    """
    text = _strip_spans(F.col("row.text").cast("binary"), whole_characters=True).cast(
        "string"
    )
    with_spans = _with_removal_spans(documents, min_bytes, max_bucket_bytes)
    return with_spans.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _build_passages(
    documents: DataFrame, min_bytes: int, max_bucket_bytes: int
) -> DataFrame:
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    text = text_or_empty().cast("binary").alias("bytes")
    texts = documents.select(*document_key_columns(), F.expr("0L AS start"), text)
    return partition_passages(
        HotDuplicateKeys(texts, DOCUMENT_KEY).thinned(texts),
        min_bytes,
        max_bucket_bytes,
    )


def _scan_buckets(passages: DataFrame, reader: _Reader, schema: str) -> DataFrame:
    """Index each bucket's distinct passages in order of first occurrence and apply ``reader``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).sort_by(
            [(name, "ascending") for name in PLACE]
        )
        index = EnhancedSuffixArray(
            *unpack(rows["bytes"]), rows["n_copies"].to_numpy() > 1
        )
        for table in reader(rows, index):
            yield from table.to_batches()

    distinct = stage(
        passages.groupBy(passages.drop(*PLACE).columns)
        .agg(F.min(F.struct(*PLACE)).alias("first"), F.count("*").alias("n_copies"))
        .select("*", "first.*")
        .drop("first")
    )
    n_bytes = distinct.agg(F.sum(F.length("bytes"))).first()[0] or 0
    n_arrays = n_bytes // _BYTES_PER_SUFFIX_ARRAY + 1
    assigned = distinct.withColumn("array", F.pmod(F.xxhash64("home"), F.lit(n_arrays)))
    return repartition_and_group(assigned, n_arrays, "array", per_task=16).applyInArrow(
        scan, schema
    )


def _with_removal_spans(
    documents: DataFrame, min_bytes: int, max_bucket_bytes: int
) -> DataFrame:
    """Return each input row as a ``row`` struct with the sorted, disjoint ``spans`` to remove."""
    spark = documents.sparkSession
    # The search and the join each shuffle the corpus. Clean up in between to limit disk usage.
    with setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        spans = stage_with_cleanup(
            spark, lambda: _find_duplicate_spans(documents, min_bytes, max_bucket_bytes)
        )
    joined = skewed_join(to_keyed_rows(documents), Lookup(spans), DOCUMENT_KEY, "left")
    return joined.select(
        "row", F.coalesce("spans", F.array().cast(_SPANS_SCHEMA)).alias("spans")
    )


def _find_duplicate_spans(
    documents: DataFrame, min_bytes: int, max_bucket_bytes: int
) -> DataFrame:
    """Return each document's ``spans`` covered by any occurrence of a repeat after its first."""

    def emit_duplicate_spans(
        passages: pa.Table, index: EnhancedSuffixArray
    ) -> Iterator[pa.Table]:
        span_ends = [0] * len(index.symbols)
        for length, _, first_positions in index.maximal_repeats(min_bytes):
            for position in sorted(set(first_positions))[1:]:
                span_ends[position] = position + length
        is_duplicate = np.maximum.accumulate(span_ends) > np.arange(len(span_ends))
        passage_idx, offset = index.locate(
            np.flatnonzero(np.diff(is_duplicate, prepend=False))
        )
        endpoints = passages["start"].to_numpy()[passage_idx] + offset
        spans = pa.StructArray.from_arrays(
            [endpoints[::2], endpoints[1::2]], ["start", "end"]
        )
        bounds = np.searchsorted(passage_idx[::2], np.arange(len(passages) + 1))
        yield passages.select(PLACE).append_column(
            "spans", pa.ListArray.from_arrays(bounds, spans)
        )

    passages = _build_passages(documents, min_bytes, max_bucket_bytes)
    schema = f"id_order long, text_hash long, start long, spans {_SPANS_SCHEMA}"
    # Only the first copy of each passage is scanned. Later copies are removed in full.
    full_span = F.array(
        F.struct("start", (F.col("start") + F.length("bytes")).alias("end"))
    )
    duplicate_spans = (
        passages.select(*PLACE, full_span.alias("whole"))
        .join(_scan_buckets(passages, emit_duplicate_spans, schema), PLACE, "left")
        .select(*DOCUMENT_KEY, F.inline(F.coalesce("spans", "whole")))
    )
    return _merge_spans(duplicate_spans)


def _merge_spans(spans: DataFrame) -> DataFrame:
    span_window = Window.partitionBy(DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("is_apart", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("is_apart").over(span_window))
        .groupBy(*DOCUMENT_KEY, "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def _strip_spans(text: Column, whole_characters: bool) -> Column:
    def strip_row(content: bytes | None, spans: list[dict]) -> bytes | None:
        if not spans:
            return content
        endpoints = [
            0,
            *(span[field] for span in spans for field in ("start", "end")),
            len(content),
        ]
        parts = [
            content[begin:end] for begin, end in zip(endpoints[::2], endpoints[1::2])
        ]
        if whole_characters:
            parts = [part.decode(errors="ignore").encode() for part in parts]
        return b"".join(parts)

    def strip_batch(contents: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(strip_row, contents.to_pylist(), spans.to_pylist()), pa.binary()
        )

    return F.arrow_udf(strip_batch, "binary")(text, "spans")
