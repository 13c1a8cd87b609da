"""Near-duplicate document detection with SimHash fingerprints (Charikar, 2002)."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from samefirm.functions.runs import offsets, concat_ranges
from samefirm.llm.tables import DOCUMENT_KEY, document_key_columns, to_keyed_rows
from samefirm.llm.trie_join import hamming_self_join
from samefirm.llm.twins import resample_by_plan
from samefirm.llm.words import is_not_space, apply_text_udf, split_on_whitespace
from samefirm.operators.components import connected_components
from samefirm.operators.skew import skewed_join
from samefirm.sources.workspace import Lookup, stage

HASH_SEED = 42

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a long) and ``component_id`` for each input row.

    Documents are linked if their fingerprints are within Hamming distance ``max_bits``. Each group
    is a connected component, labelled with its smallest ID, or null if all its IDs are null. Texts
    without words, including nulls, have fingerprint 0 and so form one group. Duplicate rows get
    identical results, long texts are not truncated, other columns are ignored, and empty input
    produces empty output.
    """
    members = _assign_groups(documents, shingle_words, max_bits)
    return members.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Keep the row with the smallest ID in each group from ``find_near_duplicate_groups``.

    Ties between rows with the same ID and text are broken arbitrarily. All columns are preserved.
    """
    members = _assign_groups(documents, shingle_words, max_bits)
    n_copies = F.expr(
        "max(int(id_order = first.id_order AND text_hash = first.text_hash))"
    )
    return resample_by_plan(to_keyed_rows(documents), members, DOCUMENT_KEY, n_copies)


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute each text's SimHash: the bitwise majority of its XXH64 shingle hashes, 0 on ties.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by single spaces.
    A shorter text forms a single shingle.
    """
    words = split_on_whitespace(pc.ascii_lower(texts))
    keep_mask = is_not_space(words.data)
    keep_mask[words.ends] = True
    joined = words.data[keep_mask]
    word_starts = np.append(0, np.cumsum(words.ends - words.starts + 1))
    joined[word_starts[1:] - 1] = ord(" ")

    width = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(words.counts, words.counts - width + 1, 0)
    first_word = concat_ranges(offsets(words.counts), n_shingles)
    starts = word_starts[first_word]
    ends = word_starts[first_word + width.repeat(n_shingles)] - 1
    buffer = joined.tobytes()
    hashes = [
        xxh64_intdigest(buffer[i:j], HASH_SEED)
        for i, j in zip(starts.tolist(), ends.tolist())
    ]

    bin_offsets = np.repeat(np.arange(len(texts)) * 256, n_shingles)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def _assign_groups(
    documents: DataFrame, shingle_words: int, max_bits: int
) -> DataFrame:
    """Return each row's key and fingerprint, plus its group representative's key as ``first``.

    Exact duplicates share a fingerprint, so only distinct fingerprints are linked.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    fingerprint = apply_text_udf(
        partial(fingerprints, shingle_words=shingle_words), "long"
    )
    members = stage(
        documents.select(
            "doc_id", *document_key_columns(), fingerprint.alias("fingerprint")
        )
    )
    row_key = F.struct(*DOCUMENT_KEY, "doc_id")
    distinct_fingerprints = stage(
        members.groupBy("fingerprint").agg(
            F.min(row_key).alias("first"), F.count("*").alias("n")
        )
    )
    components = connected_components(
        hamming_self_join(distinct_fingerprints.select("fingerprint"), max_bits)
    )
    duplicates = stage(
        components.join_to(
            distinct_fingerprints, F.col("fingerprint") == F.col("node"), "left"
        )
        .filter("n > 1 OR node IS NOT NULL")
        .select(
            "fingerprint",
            "first",
            F.coalesce("component", "fingerprint").alias("component"),
        )
    )
    representatives = Lookup(
        duplicates.groupBy("component").agg(F.min("first").alias("first"))
    )
    by_fingerprint = skewed_join(
        duplicates.drop("first"), representatives, ["component"]
    ).drop("component")
    joined = skewed_join(members, Lookup(by_fingerprint), ["fingerprint"], "left")
    return joined.withColumn("first", F.coalesce("first", row_key))
