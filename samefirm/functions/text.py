"""Text cleaning using built-in Spark expressions, with no UDFs or shuffles."""

import re
import string
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from samefirm.functions import vocabularies

ColumnOrName = Column | str
Replacements = Mapping[str, str] | Sequence[tuple[str, str]]

# Java's \w and \s cover ASCII only, so the Unicode classes are listed explicitly.
_WORD = r"\p{L}\p{N}_"
_SPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"

# Java checks listed ASCII characters with one table lookup. Excluding them first gives the same
# result and skips the much slower Unicode checks for nearly every character.
_COMMON = string.ascii_letters + string.digits
NON_WORD = f"[[^{_COMMON}]&&[^{_WORD}]]"
_PUNCTUATION = f"[[^{_COMMON} ]&&[^{_WORD}{_SPACE}]]"
_WHITESPACE = f"[[^{_COMMON}]&&[{_SPACE}]]"

_REGEX_SYNTAX = re.compile(r"[\\^$.|?*+()\[\]{}]")
_MAX_NESTED_RULES = 50


def has_content(text: ColumnOrName) -> Column:
    """Check if ``strip_punctuation`` leaves anything, even whitespace. Null input returns null."""
    return F.rlike(text, F.lit(f"[{_WORD}{_SPACE}]"))


def strip_punctuation(text: ColumnOrName) -> Column:
    """Remove everything except letters, numbers, underscores and whitespace."""
    return F.regexp_replace(text, _PUNCTUATION, "")


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Trim the text and collapse consecutive whitespace into a single space."""
    return F.trim(F.regexp_replace(text, f"{_WHITESPACE}+", " "))


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase the text, strip punctuation and collapse whitespace.

    Empty or punctuation-only text becomes null. If only whitespace remains, the result is ``''``.
    """
    return F.when(
        has_content(text), collapse_whitespace(strip_punctuation(F.lower(text)))
    )


def replace_terms(text: Column, replacements: Replacements) -> Column:
    """Apply (pattern, replacement) rules sequentially, including to matches inside words.

    Rules use Java regex syntax, with ``$1`` for a group. Literal rules bypass the regex engine.
    """
    rules = list(
        replacements.items() if isinstance(replacements, Mapping) else replacements
    )
    if len(rules) > _MAX_NESTED_RULES:
        return _replace_in_groups(text, rules)
    for pattern, replacement in rules:
        if pattern and not _REGEX_SYNTAX.search(pattern + replacement):
            text = F.replace(text, F.lit(pattern), F.lit(replacement))
        else:
            text = F.regexp_replace(text, pattern, replacement)
    return text


def _replace_in_groups(text: Column, rules: list[tuple[str, str]]) -> Column:
    """Fold over groups of rules to avoid a stack overflow from one deeply nested expression."""
    starts = range(0, len(rules), _MAX_NESTED_RULES)

    def apply_group(acc: Column, group_number: Column) -> Column:
        groups = (
            replace_terms(acc, rules[start : start + _MAX_NESTED_RULES])
            for start in starts
        )
        return F.elt(group_number, *groups)

    return F.aggregate(F.sequence(F.lit(1), F.lit(len(starts))), text, apply_group)


def replace_tokens(text: ColumnOrName, replacements: Replacements) -> Column:
    """Replace space-separated tokens that exactly match a key in ``replacements``."""
    lookup = F.create_map(
        *(F.lit(word) for rule in dict(replacements).items() for word in rule)
    )
    tokens = F.transform(
        F.split(text, " "),
        lambda token: F.coalesce(F.try_element_at(lookup, token), token),
    )
    return F.array_join(tokens, " ")


def remove_tokens(text: ColumnOrName, words: Collection[str]) -> Column:
    """Remove the listed space-separated tokens, preserving order and duplicates in the rest."""
    filtered = F.filter(F.split(text, " "), lambda token: ~token.isin(list(words)))
    return F.array_join(filtered, " ")


def clean_text(
    text: ColumnOrName,
    replacements: Replacements = (),
    remove: Collection[str] = (),
    whole_words: bool = False,
) -> Column:
    """Normalize, then apply ``replacements``, then drop the tokens in ``remove``.

    If ``whole_words`` is set, patterns are literals that must match an entire token.
    """
    cleaned = normalize_text(text)
    if replacements:
        replace = replace_tokens if whole_words else replace_terms
        cleaned = replace(cleaned, replacements)
    return remove_tokens(cleaned, remove) if remove else cleaned


def clean_company_name(name: ColumnOrName) -> Column:
    """Normalize a company name and remove legal suffixes and stop words."""
    return remove_name_noise(abbreviate_company_name(name))


def abbreviate_company_name(name: ColumnOrName) -> Column:
    """Normalize a company name and abbreviate its legal forms."""
    return clean_text(name, vocabularies.LEGAL_FORM_ABBREVIATIONS)


def remove_name_noise(name: ColumnOrName) -> Column:
    """Remove legal suffixes and stop words from an already abbreviated name."""
    return remove_tokens(name, vocabularies.COMPANY_SUFFIXES + vocabularies.STOP_WORDS)


def clean_street(street: ColumnOrName, whole_words: bool = False) -> Column:
    """Normalize a street address and abbreviate its street type and directional.

    By default substrings are also replaced, so "Broadway" becomes "brdwy".
    """
    return clean_text(
        street, vocabularies.STREET_ABBREVIATIONS, whole_words=whole_words
    )


def null_placeholder(text: ColumnOrName, placeholder: str = ",") -> Column:
    """Null out values that exactly match a source system's missing-value placeholder."""
    return F.nullif(text, F.lit(placeholder))


def combine_address_lines(line_1: ColumnOrName, line_2: ColumnOrName) -> Column:
    """Join both lines with a space. Line 1 is required, since a unit alone is not an address."""
    unit = null_placeholder(null_placeholder(line_2), "")
    return F.when(F.octet_length(line_1) > 0, F.concat_ws(" ", line_1, unit))
