"""Corpus table definitions and the composite key that identifies a document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StructType

from samefirm.sources import files
from samefirm.sources.tables import SourceTable

DOCUMENTS = SourceTable(
    "documents",
    StructType()
    .add("doc_id", "long")
    .add("text", "string")
    .add("lang", "string")
    .add("source", "string")
    .add("n_chars", "long"),
)
LABELS = SourceTable(
    "labels",
    StructType()
    .add("doc_id", "long")
    .add("quality", "integer")
    .add("toxic", "integer"),
)
EMBEDDINGS = SourceTable(
    "embeddings",
    StructType().add("vec_id", "long").add("embedding", ArrayType(FloatType())),
)

DOCUMENT_KEY = ["id_order", "text_hash"]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning a single small file to avoid running in one task."""
    is_single_file = files.is_file(spark, DOCUMENTS.location(data_dir))
    return DOCUMENTS.read(spark, data_dir, spread=is_single_file)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def document_key_columns() -> list[Column]:
    """Build the ``DOCUMENT_KEY`` columns, a join and sort key that handles null or duplicate IDs.

    Null IDs sort last, and different texts with the same ID are ordered by hash. Rows share a key
    only if both ID and text are equal.
    """
    id_order = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    return [id_order.alias("id_order"), F.xxhash64(text_or_empty()).alias("text_hash")]


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Add ``DOCUMENT_KEY`` and nest the input in a ``row`` struct to avoid column name clashes."""
    return documents.select(*document_key_columns(), F.struct("*").alias("row"))
