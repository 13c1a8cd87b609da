"""Schemas of the source tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _string_fields(*names: str) -> dict[str, DataType]:
    return dict.fromkeys(names, StringType())


ACCOUNT_FIELDS = (
    "client_ref",
    "account_name",
    "billing_street",
    "billing_city",
    "billing_state_code",
    "billing_postal_code",
    "phone",
    "billing_country_code",
)

CLIENT_FIELDS = (
    "client_id",
    "client_name",
    "address_line1",
    "address_line2",
    "city_name",
    "state_code",
    "postal_code",
    "business_phone",
    "country_name",
    "data_source_code",
)

ACCOUNTS = _build_schema(
    account_id=StringType(),
    **_string_fields(*ACCOUNT_FIELDS),
    modified_at=TimestampType(),
)

CLIENTS = _build_schema(client_key=LongType(), **_string_fields(*CLIENT_FIELDS))

ACCOUNT_UPDATES = _build_schema(
    update_id=LongType(),
    account_id=StringType(),
    is_deleted=BooleanType(),
    **_string_fields(*ACCOUNT_FIELDS),
    changed_at=TimestampType(),
    published_at=TimestampType(),
)

EXTRACT_LINES = _build_schema(
    line_id=LongType(),
    file_name=StringType(),
    exported_at=TimestampType(),
    raw_line=StringType(),
)

REVIEW_PAIRS = _build_schema(
    pair_id=LongType(),
    **_string_fields("name_1", "name_2", "street_1", "street_2", "city_1", "city_2"),
    **_string_fields("phone_1", "phone_2", "postal_1", "postal_2"),
    is_match=IntegerType(),
    queued_at=TimestampType(),
)

PROSPECTS = _build_schema(
    prospect_id=LongType(),
    **_string_fields("company_name", "street", "city", "state_code"),
    postal_number=LongType(),
    phone_number=DoubleType(),
)

CLEANING_RULES = _build_schema(
    rule_id=LongType(),
    **_string_fields("target_field", "rule_kind", "term", "replacement"),
)
