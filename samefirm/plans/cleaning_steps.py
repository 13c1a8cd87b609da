"""Preview individual cleaning steps: each client's raw value alongside the step's ``result``.

Use these to check a step's effect on the data before enabling or disabling it for a new source.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from samefirm.functions import numbers, text, vocabularies
from samefirm.sources import tables

# Common placeholders for a missing phone number, in cleaned form.
DUMMY_PHONES = ("0123456789", "1234567890", "NA")


def _preview_step(
    spark: SparkSession, data_dir: str, result: Column, *raw_columns: str
) -> DataFrame:
    return tables.CLIENTS.read(spark, data_dir).select(
        "client_key", *raw_columns, result.alias("result")
    )


def null_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the single-comma sentinel for a missing second address line with null."""
    return _preview_step(
        spark, data_dir, text.null_placeholder("address_line2"), "address_line2"
    )


def combine_address_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the two address lines; the result is null if the first is missing."""
    address_columns = ("address_line1", "address_line2")
    return _preview_step(
        spark, data_dir, text.combine_address_lines(*address_columns), *address_columns
    )


def text_lowercase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase the name using Unicode rules."""
    return _preview_step(spark, data_dir, F.lower("client_name"), "client_name")


def text_strip_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove punctuation and symbols from the name."""
    return _preview_step(
        spark, data_dir, text.strip_punctuation("client_name"), "client_name"
    )


def text_collapse_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the name and collapse its whitespace; an empty name becomes null."""
    collapsed = text.collapse_whitespace(text.null_placeholder("client_name", ""))
    return _preview_step(spark, data_dir, collapsed, "client_name")


def text_replace_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abbreviate the legal forms in the normalized name."""
    replaced = text.clean_text("client_name", vocabularies.LEGAL_FORM_ABBREVIATIONS)
    return _preview_step(spark, data_dir, replaced, "client_name")


def text_remove_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove company suffixes from the normalized name."""
    without_suffixes = text.clean_text(
        "client_name", remove=vocabularies.COMPANY_SUFFIXES
    )
    return _preview_step(spark, data_dir, without_suffixes, "client_name")


def number_strip_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove punctuation and whitespace from the phone number."""
    return _preview_step(
        spark, data_dir, numbers.strip_formatting("business_phone"), "business_phone"
    )


def number_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the last ten characters of the stripped phone number."""
    truncated = numbers.clean_number("business_phone", numbers.PHONE_LENGTH, "last")
    return _preview_step(spark, data_dir, truncated, "business_phone")


def number_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first five characters of the stripped postal code."""
    truncated = numbers.clean_number("postal_code", numbers.POSTAL_LENGTH, "first")
    return _preview_step(spark, data_dir, truncated, "postal_code")


def number_null_listed(
    spark: SparkSession, data_dir: str, deny: Collection[str] = DUMMY_PHONES
) -> DataFrame:
    """Null out the truncated phone number if it is on the deny list."""
    cleaned_phone = numbers.clean_number(
        "business_phone", numbers.PHONE_LENGTH, deny=deny
    )
    return _preview_step(spark, data_dir, cleaned_phone, "business_phone")


def number_null_repeated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null out the stripped postal code if it consists of a single repeated character."""
    cleaned_postal = numbers.clean_number("postal_code", drop_repeated=True)
    return _preview_step(spark, data_dir, cleaned_postal, "postal_code")
