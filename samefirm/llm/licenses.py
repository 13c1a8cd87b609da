"""Detect license notices by Dice similarity to templates, using word bigrams.

Text is normalized to lowercase words. A passage is any run of whole sentences or lines, from one up
to the entire document. Its Dice coefficient with a template is twice the number of shared bigrams
divided by their combined bigram count, including duplicates. To reach a threshold t, the smaller of
the two needs at least t / (2 - t) times as many bigrams as the larger. This length filter prunes
most templates before any comparison.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samefirm.llm.license_templates import TEMPLATES
from samefirm.llm.words import (
    WordSpans,
    normalized_words,
    apply_text_udf,
    run_starts,
    hash_uint64,
)

# British spellings are normalized to their American equivalents.
SPELLINGS = {"licence": "license", "licenced": "licensed", "sublicence": "sublicense"}

_FINDINGS_SCHEMA = (
    "array<struct<license: string, dice: double, first_word: long, n_words: long>>"
)
_ENDS_SENTENCE = np.isin(np.arange(256), list(b"\n\r.!?"))


class Finding(NamedTuple):
    """A passage that matches a template. Word positions are zero-based."""

    license: str
    dice: float
    first_word: int
    n_words: int


class _TemplateIndex(NamedTuple):
    """Template licenses and sizes, distinct bigrams, and a bigram-by-template count matrix."""

    licenses: list[str]
    sizes: np.ndarray
    bigrams: pd.Index
    counts: np.ndarray


def find_licenses(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, the best ``license`` and ``dice``, and all ``findings`` for each row.

    ``templates`` maps each license to its texts. Findings score at least ``min_dice`` and never
    overlap. They are ranked by highest coefficient, then longest passage, earliest position and
    license name.

    Texts without a notice, including null or empty ones, have no findings and a null license. Each
    row is scanned independently and in full, with no shuffle. Other columns are ignored, and empty
    input produces empty output.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    scan = partial(_match_templates, index=_build_index(templates), min_dice=min_dice)
    best = F.get("findings", 0)
    return documents.select(
        "doc_id", apply_text_udf(scan, _FINDINGS_SCHEMA).alias("findings")
    ).select(
        "doc_id",
        best["license"].alias("license"),
        best["dice"].alias("dice"),
        "findings",
    )


def _hash_bigrams(words: WordSpans) -> np.ndarray:
    """Return the hash of the bigram starting at each word, or 0 for the last word of a text."""
    hashes = words.hashes()
    variants = normalized_words(
        pa.array([f"{a} {b}" for a, b in SPELLINGS.items()])
    ).hashes()
    for british, american in variants.reshape(-1, 2):
        hashes[hashes == british] = american
    bigrams = hash_uint64(hashes) + np.roll(hashes, -1)
    bigrams[np.cumsum(words.counts[words.counts > 0]) - 1] = 0
    return bigrams


def _build_index(templates: Mapping[str, Sequence[str]]) -> _TemplateIndex:
    licenses = [name for name, texts in templates.items() for _ in texts]
    texts = [text for texts in templates.values() for text in texts]
    words = normalized_words(pa.array(texts, pa.string()))
    if not texts or words.counts.min() < 2:
        raise ValueError("There must be a template, and each needs at least two words")
    bigrams = _hash_bigrams(words)
    unique_bigrams, bigram_ids = np.unique(bigrams[bigrams != 0], return_inverse=True)
    counts = np.zeros((len(unique_bigrams), len(texts)), np.int16)
    np.add.at(counts, (bigram_ids, words.text_numbers()[bigrams != 0]), 1)
    return _TemplateIndex(licenses, words.counts - 1, pd.Index(unique_bigrams), counts)


def _match_templates(
    texts: pa.Array, index: _TemplateIndex, min_dice: float
) -> pa.Array:
    words = normalized_words(texts)
    bigram_ids = index.bigrams.get_indexer(_hash_bigrams(words))
    bounds = np.append(0, np.cumsum(words.counts))
    findings = [[] for _ in range(len(texts))]
    for text_idx in np.unique(words.text_numbers()[bigram_ids >= 0]):
        span = slice(bounds[text_idx], bounds[text_idx + 1])
        starts = words.starts[span]
        sentence_ends = (
            np.flatnonzero(_ENDS_SENTENCE[words.data[starts[0] : starts[-1]]])
            + starts[0]
        )
        sentence_starts = run_starts(np.searchsorted(sentence_ends, starts))
        findings[text_idx] = _drop_overlaps(
            _matches(bigram_ids[span], sentence_starts, index, min_dice)
        )
    fields = zip(Finding._fields, (pa.string(), pa.float64(), pa.int64(), pa.int64()))
    return pa.array(findings, pa.list_(pa.struct(fields)))


def _matches(
    bigram_ids: np.ndarray,
    sentence_starts: np.ndarray,
    index: _TemplateIndex,
    min_dice: float,
) -> Iterator[Finding]:
    """Yield a text's passages that reach ``min_dice``. ``sentence_starts`` holds word positions."""
    min_ratio = min_dice / (2 - min_dice) - 1e-12
    last_words = np.append(sentence_starts[1:], len(bigram_ids)) - 1
    unique_ids, counts = np.unique(bigram_ids[bigram_ids >= 0], return_counts=True)
    max_overlap = np.minimum(index.counts[unique_ids], counts[:, None]).sum(axis=0)
    for template_idx in np.flatnonzero(max_overlap >= min_ratio * index.sizes):
        size = index.sizes[template_idx]
        template_counts = np.append(index.counts[:, template_idx], 0)
        cumulative_hits = np.append(0, np.cumsum(template_counts[bigram_ids] > 0))
        max_ends = np.minimum(
            sentence_starts + int(size / min_ratio), len(bigram_ids) - 1
        )
        is_candidate = (
            cumulative_hits[max_ends] - cumulative_hits[sentence_starts]
            >= min_ratio * size
        )
        for start, max_end in zip(
            sentence_starts[is_candidate], max_ends[is_candidate]
        ):
            valid_ends = slice(
                *np.searchsorted(last_words, [start + min_ratio * size, max_end + 1])
            )
            passage_sizes = last_words[valid_ends] - start
            window = bigram_ids[start:max_end]
            overlap = np.cumsum(_cumulative_counts(window) < template_counts[window])[
                passage_sizes - 1
            ]
            for passage_size, dice in zip(
                passage_sizes, 2 * overlap / (passage_sizes + size)
            ):
                if dice >= min_dice:
                    yield Finding(
                        index.licenses[template_idx], dice, start, passage_size + 1
                    )


def _cumulative_counts(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values, kind="stable")
    counts = np.empty_like(order)
    counts[order] = np.arange(len(values)) - np.searchsorted(
        values[order], values[order]
    )
    return counts


def _drop_overlaps(matches: Iterator[Finding]) -> list[Finding]:
    selected, covered_positions = [], set()
    for match in sorted(
        matches, key=lambda m: (-m.dice, -m.n_words, m.first_word, m.license)
    ):
        span = range(match.first_word, match.first_word + match.n_words)
        if covered_positions.isdisjoint(span):
            covered_positions.update(span)
            selected.append(match)
    return selected
