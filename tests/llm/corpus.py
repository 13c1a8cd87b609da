"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row id_order text_hash origin size score label draw fingerprint first spans bytes start shard"
    " twin copies length number offset distance findings in_target col _number"
).split()

_SYLLABLES = "an be ció do el fa gü hi jo ka lu me ni or pa qui ro st th ux".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, some common and most rare."""
    rng = random.Random(seed)

    def generate_word() -> str:
        separator = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) + separator

    return "".join(generate_word() for _ in range(n_words)).strip()


def documents(spark, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from (ID, text) or (ID, text, language, source) tuples."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in padded_rows
    ]
    return spark.createDataFrame(rows_with_length, SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty and very long texts, and duplicate texts, rows and IDs."""
    shared_text = generate_text(1, 60)
    return [
        (0, None, None, None),
        (1, "", "en", "web"),
        (2, " \t\r\n\x0b\x0c", None, "web"),
        (3, "One", "en", None),
        (4, "Ünï code 😀 漢字 A\x00B İ x\n\nÜnï code <b>#1</b>", "de", "Zeitung"),
        (5, shared_text, "en", "web"),
        (5, shared_text, "en", "web"),
        (6, shared_text, "en", "books"),
        (7, generate_text(2, 70), "en", "web"),
        (7, generate_text(3, 80) + shared_text, "en", "web"),
        (None, generate_text(4, 90), "fr", "books"),
        (None, shared_text, None, None),
        (-8, generate_text(5, 25_000), "en", "éditions"),
        (2**62, "é" * 700 + " la" * 300, "en", "web"),
    ]
