"""Jobs that run each corpus operator on a directory of tables with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from samefirm.llm.cross_entropy import cross_entropy_difference
from samefirm.llm.licenses import find_licenses
from samefirm.llm.mixing import plan_mixture
from samefirm.llm.neighbours import OneBitIndex
from samefirm.llm.packing import pack_pieces
from samefirm.llm.quality_classifier import fit_quality, quality_score
from samefirm.llm.quality_rules import apply_quality_rules
from samefirm.llm.repeats import cut_repeated_spans
from samefirm.llm.simhash import find_near_duplicate_groups
from samefirm.llm.tables import EMBEDDINGS, DOCUMENT_KEY, LABELS, read_documents
from samefirm.llm.tokenizing import tokenize_into_pieces
from samefirm.llm.toxicity import fit_toxicity, toxicity_score
from samefirm.operators.skew import skewed_join
from samefirm.sources.workspace import Lookup

MIN_TOXICITY = 0.5
MIN_QUALITY = 0.7
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (5, 2, 1)


def check_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word, symbol and repetition counts per text, and reject per-source outliers."""
    return apply_quality_rules(read_documents(spark, data_dir))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. A fifth of the labels is ``held_out`` from training."""
    documents = read_documents(spark, data_dir)
    held_out = _in_fold(0, 5)
    model = fit_toxicity(
        documents, _read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _predict_held_out(
        documents, held_out, toxicity_score(spark, model), MIN_TOXICITY
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the first ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license notices in each document."""
    return find_licenses(read_documents(spark, data_dir))


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences, with a checksum of each piece's token IDs."""
    pieces = tokenize_documents(read_documents(spark, data_dir), tokenizer_dir)
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def find_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest embeddings for every row whose ID is a multiple of 50."""
    vectors = EMBEDDINGS.read(spark, data_dir)
    return OneBitIndex(vectors).search(vectors.filter("vec_id % 50 = 0"), k=5)


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate spans of 100 bytes or more, and report what is removed and kept per document."""
    return cut_repeated_spans(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "spans",
    )


def score_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to those labelled high quality, relative to the corpus."""
    positives = _read_labels(spark, data_dir, "quality").filter("label = 1").distinct()
    documents = skewed_join(
        read_documents(spark, data_dir), Lookup(positives), ["doc_id"], "left"
    )
    return cross_entropy_difference(documents, in_target=F.col("label") == 1)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality. A quarter of the labels is ``held_out`` from training."""
    score = build_quality_score(spark, data_dir)
    return _predict_held_out(
        read_documents(spark, data_dir), _in_fold(2, 4), score, MIN_QUALITY
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document, with source weights 5, 2, 1 assigned round-robin."""
    return plan_mixture(read_documents(spark, data_dir), SOURCE_WEIGHTS).drop(
        *DOCUMENT_KEY, "origin"
    )


def build_quality_score(spark: SparkSession, data_dir: str) -> Column:
    """Fit the quality classifier on the training split and return a column scoring ``text``."""
    labels = _read_labels(spark, data_dir, "quality").filter(~_in_fold(2, 4))
    return quality_score(spark, fit_quality(read_documents(spark, data_dir), labels))


def tokenize_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize into pieces with ``ids_crc32``. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(
        documents, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def _in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _read_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return LABELS.read(spark, data_dir).select("doc_id", F.col(name).alias("label"))


def _predict_held_out(
    documents: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
