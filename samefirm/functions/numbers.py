"""Cleaning of number-like identifiers, such as phone numbers and postal codes.

Results are strings, which preserves leading zeros and letters.
"""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType

from samefirm.functions.text import NON_WORD, ColumnOrName, has_content

PHONE_LENGTH = 10
POSTAL_LENGTH = 5

_CUTS = {"first": F.left, "last": F.right}


def identifier_text(value: Column, data_type: DataType) -> Column:
    """Cast an identifier to string. Spreadsheet placeholders (0, NaN, infinity) become null."""
    if not isinstance(data_type, NumericType):
        return value.cast("string")
    if isinstance(data_type, FloatType):
        return _double_digits(value.cast("string").cast("double"))
    if isinstance(data_type, DoubleType):
        return _double_digits(value)
    return F.when(
        value != 0, F.regexp_replace(value.cast("string"), r"(\.\d*?)0+$", "$1")
    )


def _double_digits(value: Column) -> Column:
    """Return the digits of a double's shortest decimal form, without sign, point or exponent."""
    abs_val = F.abs(value)
    return (
        F.when(abs_val.isNull() | abs_val.isin(0.0, float("nan"), float("inf")), None)
        .when(
            (abs_val < 2.0**53) & (abs_val == F.rint(abs_val)),
            abs_val.cast("bigint").cast("string"),
        )
        .otherwise(_expand_exponent(_shortest_repr(abs_val)))
    )


def _shortest_repr(value: Column) -> Column:
    """Return the shortest string that round-trips to the same double.

    Java only formats doubles this way from version 19, so use Spark's bundled Jackson instead.
    """
    formatter_class = F.lit("com.fasterxml.jackson.core.io.NumberOutput")
    return F.java_method(formatter_class, F.lit("toString"), value, F.lit(True))


def _expand_exponent(number: Column) -> Column:
    digits = F.regexp_replace(number, r"\.|0*E.*", "")
    exponent = F.coalesce(
        F.split_part(number, F.lit("E"), F.lit(2)).try_cast("int"), F.lit(0)
    )
    zero = F.lit("0")
    trailing_zeros = exponent + 1 - F.length(digits)
    return F.concat(F.repeat(zero, -exponent), digits, F.repeat(zero, trailing_zeros))


def strip_formatting(text: ColumnOrName) -> Column:
    """Remove punctuation and whitespace. Empty or punctuation-only text becomes null."""
    return F.when(has_content(text), F.regexp_replace(text, NON_WORD, ""))


def truncate_to_length(
    text: Column, length_limit: int | None, keep: str = "last"
) -> Column:
    """Keep up to ``length_limit`` of the ``first`` or ``last`` characters, if a limit is set."""
    if keep not in _CUTS:
        raise ValueError(f"keep must be 'first' or 'last', not {keep!r}")
    if length_limit is not None and length_limit < 0:
        raise ValueError(f"length_limit must not be negative, got {length_limit}")
    return _CUTS[keep](text, F.lit(length_limit)) if length_limit else text


def null_denylisted(text: Column, deny: Collection[object]) -> Column:
    """Replace denylisted values with null."""
    return F.when(~text.isin([str(value) for value in deny]), text)


def null_repeated(text: Column) -> Column:
    """Null out values with exactly one distinct character, such as ``00000`` or ``7``."""
    # Regex extraction evaluates the ``text`` expression only once, unlike a conditional.
    return F.get(F.regexp_extract_all(text, F.lit(r"(?s)\A(?!(.)\1*+\z).*"), 0), 0)


def clean_number(
    text: ColumnOrName,
    length_limit: int | None = None,
    keep: str = "last",
    deny: Collection[object] = (),
    drop_repeated: bool = False,
) -> Column:
    """Strip formatting, truncate, then optionally null out denylisted or repeated-digit values."""
    cleaned = truncate_to_length(strip_formatting(text), length_limit, keep)
    if deny:
        cleaned = null_denylisted(cleaned, deny)
    return null_repeated(cleaned) if drop_repeated else cleaned


def clean_phone(text: ColumnOrName) -> Column:
    """Normalize a phone number to its last ten characters, dropping any country code."""
    return clean_number(text, PHONE_LENGTH, "last", drop_repeated=True)


def clean_postal_code(text: ColumnOrName) -> Column:
    """Normalize a postal code to its first five characters, dropping any ZIP+4 suffix."""
    return clean_number(text, POSTAL_LENGTH, "first", drop_repeated=True)
