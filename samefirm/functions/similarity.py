"""Column expressions that score the similarity of two values. A null on either side scores 0.

The four fuzzy scorers return integers from 0 to 100 and measure length in Unicode code points.
Tokenization uses built-in functions; only the subsequence search runs in Python.
"""

import string
from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from samefirm.functions.subsequence import TextPairs
from samefirm.functions.text import NON_WORD, ColumnOrName

Scorer = Callable[[Column, Column], Column]

_NOT_PLAIN = f"[^{string.ascii_lowercase}{string.digits} ]"


def _score_row_by_row(
    score_fn: Callable, left: ColumnOrName, right: ColumnOrName
) -> Column:
    @F.arrow_udf(IntegerType())
    def subsequence_score(left_values: pa.Array, right_values: pa.Array) -> pa.Array:
        rows = np.arange(len(left_values))
        return pa.array(
            score_fn(TextPairs(left_values, right_values), rows, rows), pa.int32()
        )

    return subsequence_score(F.make_valid_utf8(left), F.make_valid_utf8(right))


def ratio(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return twice the longest common subsequence length as a percentage of the total length.

    Equal values score 100.
    """
    return _score_row_by_row(TextPairs.ratio, left, right)


def partial_ratio(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the best ``ratio`` of the shorter value against same-length windows of the longer.

    Windows are clipped at the end. If lengths are equal, the left value is treated as the shorter.
    """
    return _score_row_by_row(TextPairs.partial_ratio, left, right)


def tokens(text: ColumnOrName) -> Column:
    """Return sorted lowercase tokens, after removing Latin-1 accented characters and symbols."""
    without_latin_1 = F.regexp_replace(text, r"[\x80-\xff]", "")
    normalized = F.lower(F.regexp_replace(without_latin_1, NON_WORD, " "))
    # Cleaned text rarely needs normalizing, and one regex check is cheaper than three transforms.
    words = F.coalesce(F.when(F.rlike(text, F.lit(_NOT_PLAIN)), normalized), text)
    return F.sort_array(F.array_remove(F.split(words, " "), ""))


def sort_tokens(text: ColumnOrName) -> Column:
    """Return the sorted tokens joined by spaces."""
    return F.array_join(tokens(text), " ")


def distinct_tokens(text: ColumnOrName) -> Column:
    """Return the sorted, deduplicated tokens joined by spaces, or null if there are none."""
    return F.nullif(F.array_join(F.array_distinct(tokens(text)), " "), F.lit(""))


def token_sort_ratio(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute ``ratio`` ignoring token order, case and punctuation."""
    return ratio(sort_tokens(left), sort_tokens(right))


def token_set_ratio(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute ``ratio`` on token sets, ignoring duplicate tokens and extra tokens on one side.

    Each side is rebuilt as the shared tokens followed by its remaining tokens. The score is the
    highest pairwise ratio among both sides and the shared tokens. A side with no tokens scores 0.
    """
    left_words = tokens(left)
    right_words = tokens(right)
    shared = F.array_intersect(left_words, right_words)
    shared_text = F.array_join(shared, " ")
    left_text, right_text = (
        F.nullif(F.array_join(F.array_union(shared, words), " "), F.lit(""))
        for words in (left_words, right_words)
    )
    return F.greatest(
        ratio(shared_text, left_text),
        ratio(shared_text, right_text),
        ratio(left_text, right_text),
    )


def exact_match(left: Column, right: Column) -> Column:
    """Return 1 if the values are equal, otherwise 0. Two nulls do not match."""
    return F.when(left == right, 1).otherwise(0)


def python_scorer(score_fn: Callable[[Any, Any], float]) -> Scorer:
    """Wrap a two-argument Python function as an Arrow UDF scorer.

    The function is never called with a null, and its result is returned as a double.
    """

    @F.arrow_udf(DoubleType())
    def custom_score(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.to_pylist(), right.to_pylist())
        scores = [
            0.0 if a is None or b is None else float(score_fn(a, b)) for a, b in pairs
        ]
        return pa.array(scores, pa.float64())

    return custom_score


FUZZY_SCORERS: dict[str, Scorer] = {
    "ratio": ratio,
    "partial_ratio": partial_ratio,
    "token_sort": token_sort_ratio,
    "token_set": token_set_ratio,
}
