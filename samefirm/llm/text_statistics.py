"""Word, symbol and repetition counts for a text, in pure Spark SQL.

A word is a sequence of characters other than ASCII whitespace.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from samefirm.llm.tables import text_or_empty

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 3


def word_count() -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long")


def text_statistics() -> Column:
    """Return a struct of counts over the full ``text``, all 0 if it is null or empty.

    - ``n_words`` and ``word_chars``: words and their total length in code points.
    - ``n_symbols``: characters typical of markup.
    - ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once.
    """
    text = text_or_empty()

    def build_counts(words: Column, lines: Column) -> Column:
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return _let(
        all_words,
        lambda words: _let(all_lines, lambda lines: build_counts(words, lines)),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` and its lambdas reference it."""
    return F.transform(F.array(value), body)[0]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram.

    Sorting makes duplicate n-grams adjacent, which keeps the cost near linear for long texts.
    """
    n_ngrams = F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))

    def build_ngram(_: Column, start: Column) -> Column:
        phrase = F.concat_ws(" ", *(words[start + i] for i in range(REPEAT_WINDOW)))
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    def find_repeat_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_phrase, next_phrase = (
                F.get(ngrams, i + offset)["phrase"] for offset in (-1, 1)
            )
            return (ngram["phrase"] == prev_phrase) | (ngram["phrase"] == next_phrase)

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(F.lit(REPEAT_WINDOW), start - F.get(starts, i - 1))

        return F.aggregate(
            F.transform(starts, count_new_words), F.lit(0), lambda acc, x: acc + x
        )

    sorted_ngrams = F.sort_array(F.transform(F.slice(words, 1, n_ngrams), build_ngram))
    return _let(_let(sorted_ngrams, find_repeat_starts), count_covered_words)
