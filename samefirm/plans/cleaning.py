"""Jobs that clean names, streets, cities, phone numbers and postal codes in individual sources."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samefirm.functions import numbers, text, vocabularies
from samefirm.operators.cleaning import clean_number_columns, clean_text_columns
from samefirm.sources import rules, tables

_ACCOUNT_TEXT = ("account_name", "billing_street", "billing_city", "billing_state_code")


def _read_distinct_account_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read ``account_id`` and the given raw columns, dropping duplicate rows."""
    return (
        tables.ACCOUNTS.read(spark, data_dir).select("account_id", *columns).distinct()
    )


def clean_text(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = _ACCOUNT_TEXT
) -> DataFrame:
    """Normalize text columns of every account row: lower case, no punctuation, single spaces."""
    cleaned = clean_text_columns(tables.ACCOUNTS.read(spark, data_dir), columns)
    return cleaned.select("account_id", *(f"{column}_clean" for column in columns))


def clean_city_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each client's city and state code. The state code is the blocking key."""
    cleaned = clean_text_columns(
        tables.CLIENTS.read(spark, data_dir), ["city_name", "state_code"]
    )
    return cleaned.selectExpr(
        "client_key", "city_name_clean AS city_clean", "state_code_clean AS state_clean"
    )


def clean_text_custom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean account names and streets with user-defined replacement and removal rules."""
    cleaning_rules = tables.CLEANING_RULES.read(spark, data_dir)
    accounts = _read_distinct_account_columns(
        spark, data_dir, "account_name", "billing_street"
    ).select(
        "account_id",
        text.normalize_text("account_name").alias("name_clean"),
        text.normalize_text("billing_street").alias("street_clean"),
    )
    for field in ("name", "street"):
        accounts = rules.apply_text_rules(
            accounts, f"{field}_clean", cleaning_rules, field
        )
    return accounts


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize client names and remove English stop words."""
    name = text.clean_text("client_name", remove=vocabularies.STOP_WORDS)
    return tables.CLIENTS.read(spark, data_dir).select(
        "client_key", name.alias("name_clean")
    )


def clean_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize account names and remove legal suffixes and stop words."""
    name = text.clean_company_name("account_name").alias("name_clean")
    return _read_distinct_account_columns(spark, data_dir, "account_name").select(
        "account_id", name
    )


def clean_street_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each client's two address lines, and abbreviate street types and directions."""
    address = text.combine_address_lines("address_line1", "address_line2")
    return (
        tables.CLIENTS.read(spark, data_dir)
        .select("client_key", address.alias("address_line"))
        .withColumn("street_clean", text.clean_street("address_line"))
    )


def clean_streets_whole_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abbreviate whole street words only. ``differs`` flags changes from the default cleaning."""
    return (
        _read_distinct_account_columns(spark, data_dir, "billing_street")
        .withColumn(
            "street_clean", text.clean_street("billing_street", whole_words=True)
        )
        .withColumn(
            "differs",
            ~F.equal_null("street_clean", text.clean_street("billing_street")),
        )
        .drop("billing_street")
    )


def clean_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip formatting, country code, ZIP+4 and placeholders from client phones and ZIP codes."""
    clients = tables.CLIENTS.read(spark, data_dir)
    return _clean_phone_and_postal(
        clients, "client_key", "business_phone", "postal_code"
    )


def clean_numeric_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert prospects' numeric phones and postal codes to normalized strings for comparison."""
    prospects = tables.PROSPECTS.read(spark, data_dir)
    return _clean_phone_and_postal(
        prospects, "prospect_id", "phone_number", "postal_number"
    )


def _clean_phone_and_postal(
    df: DataFrame, key: str, phone_col: str, postal_col: str
) -> DataFrame:
    return (
        df.transform(
            clean_number_columns,
            [phone_col],
            numbers.PHONE_LENGTH,
            "last",
            drop_repeated=True,
        )
        .transform(
            clean_number_columns,
            [postal_col],
            numbers.POSTAL_LENGTH,
            "first",
            drop_repeated=True,
        )
        .selectExpr(
            key,
            f"{phone_col}_clean AS phone_clean",
            f"{postal_col}_clean AS postal_clean",
        )
    )


def clean_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's raw and cleaned phone number."""
    accounts = _read_distinct_account_columns(spark, data_dir, "phone")
    return accounts.withColumn("phone_clean", numbers.clean_phone("phone"))


def clean_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's raw and cleaned postal code."""
    accounts = _read_distinct_account_columns(spark, data_dir, "billing_postal_code")
    return accounts.withColumn(
        "postal_clean", numbers.clean_postal_code("billing_postal_code")
    )


def clean_numbers_deny_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean account phones and postal codes, and null out and flag those on the user's deny list.

    The deny list is joined rather than inlined in the query plan, so it can be any size.
    """
    cleaning_rules = tables.CLEANING_RULES.read(spark, data_dir)
    accounts = _read_distinct_account_columns(
        spark, data_dir, "phone", "billing_postal_code"
    ).select(
        "account_id",
        numbers.clean_number("phone", numbers.PHONE_LENGTH, "last").alias("phone"),
        numbers.clean_number(
            "billing_postal_code", numbers.POSTAL_LENGTH, "first"
        ).alias("postal"),
    )
    for field in ("phone", "postal"):
        accounts = rules.flag_denied(
            accounts, field, cleaning_rules, field, f"{field}_denied"
        )
        valid_value = F.when(
            ~F.col(f"{field}_denied"), numbers.null_repeated(F.col(field))
        )
        accounts = accounts.withColumn(f"{field}_clean", valid_value)
    return accounts.select(
        "account_id", "phone_clean", "postal_clean", "phone_denied", "postal_denied"
    )
