"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes a SparkSession, the previous stage's output and the source table directory. All
stages except the last preserve the input columns, including extra columns of any name. Texts are
processed in full regardless of length. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samefirm.llm import jobs
from samefirm.llm.mixing import apply_mixture, plan_mixture
from samefirm.llm.packing import pack_pieces
from samefirm.llm.repeats import remove_repeats
from samefirm.llm.simhash import drop_near_duplicates
from samefirm.llm.tables import read_documents
from samefirm.sources.outputs import SnapshotTable
from samefirm.sources.workspace import output_folder, temporary_stages


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out rows rejected by the quality classifier. Null text is scored as empty text.

    The classifier is trained on the labelled documents in ``sf_dir`` and rejects all rows if there
    are no labels. The score depends only on the text, so nulls in other columns have no effect and
    duplicate rows get the same result. The threshold is inclusive.
    """
    return docs.filter(jobs.build_quality_score(spark, sf_dir) >= jobs.MIN_QUALITY)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicates, keeping one row with the smallest ID per group.

    Null IDs sort last, and ties on ID are broken by text hash. Null, empty and blank texts form a
    single group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of at least 100 bytes and recompute ``n_chars``.

    All rows are kept, even if the text is null, empty or fully removed. The first occurrence of a
    passage is kept, ordered by ID (nulls last) and then position. Rows with the same ID and text
    get the same result.
    """
    deduped_df = remove_repeats(docs, min_bytes=100)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample or upsample rows to each source's target weight. Copies keep the original ID.

    A null source is treated as its own source, and null or empty text counts as zero words. Each
    row is sampled independently, even if its ID is null or duplicated.
    """
    return apply_mixture(docs, plan_mixture(docs, jobs.SOURCE_WEIGHTS))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a sequence and its token ``ids``.

    Null or empty text yields a single end-of-document token. Null IDs are kept, duplicate rows are
    packed once per occurrence, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    packed_df = pack_pieces(jobs.tokenize_documents(docs), jobs.SEQUENCE_TOKENS)
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", remove_repeated_passages),
    ("mix_sources", mix_to_target_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result under its stage name."""
    output_path = output_folder(spark, output_dir, "corpus_pipeline")
    df = read_documents(spark, sf_dir)
    for stage_name, apply_stage in STAGES:
        stage_table = SnapshotTable(spark, f"{output_path}/{stage_name}")
        with temporary_stages():
            df = stage_table.replace(apply_stage(spark, df, sf_dir))
    return df
