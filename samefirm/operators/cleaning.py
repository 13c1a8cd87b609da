"""Column cleaning. Without a rule table, each step is one projection and supports streaming."""

from collections.abc import Collection, Sequence
from dataclasses import astuple, dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from samefirm.functions import numbers, text
from samefirm.sources.checks import require_columns
from samefirm.sources.rules import apply_text_rules, flag_denied

FIELDS = ("name", "street", "city", "state", "phone", "postal")
CLEAN_COLUMNS = tuple(f"{field}_clean" for field in FIELDS)


def clean_text_columns(
    table: DataFrame,
    columns: Sequence[str],
    replacements: text.Replacements = (),
    remove: Collection[str] = (),
    whole_words: bool = False,
) -> DataFrame:
    """Append ``<column>_clean`` for each text column; see ``functions.text.clean_text``."""
    require_columns(table, columns)
    cleaned = {
        f"{c}_clean": text.clean_text(c, replacements, remove, whole_words)
        for c in columns
    }
    return table.withColumns(cleaned)


def clean_number_columns(
    table: DataFrame,
    columns: Sequence[str],
    length_limit: int | None = None,
    keep: str = "last",
    deny: Collection[object] = (),
    drop_repeated: bool = False,
) -> DataFrame:
    """Append ``<column>_clean`` for each identifier; see ``functions.numbers.clean_number``.

    The input columns may be string or numeric.
    """
    require_columns(table, columns)

    def clean_column(column: str) -> Column:
        as_text = numbers.identifier_text(F.col(column), table.schema[column].dataType)
        return numbers.clean_number(as_text, length_limit, keep, deny, drop_repeated)

    return table.withColumns(
        {f"{column}_clean": clean_column(column) for column in columns}
    )


@dataclass(frozen=True)
class CompanyColumns:
    """Maps the six fields of a company record to source column names."""

    name: str
    street: str
    city: str
    state: str
    phone: str
    postal: str
    street_line_2: str | None = None


def with_clean_fields(
    df: DataFrame, columns: CompanyColumns, rules_df: DataFrame | None = None
) -> DataFrame:
    """Append the six standard ``CLEAN_COLUMNS``, regardless of the source column names.

    Replacements from ``rules_df`` run after the built-in ones and before token removal.
    """
    require_columns(df, [column for column in astuple(columns) if column])
    number_types = (
        df.schema[column].dataType for column in (columns.phone, columns.postal)
    )
    cleaned_df = df.withColumns(_cleaned_fields(columns, *number_types))
    if rules_df is None:
        return cleaned_df
    cleaned_df = cleaned_df.withColumn(
        "name_clean", text.abbreviate_company_name(columns.name)
    )
    for field in ("name", "street"):
        cleaned_df = apply_text_rules(cleaned_df, f"{field}_clean", rules_df, field)
    for field in ("phone", "postal"):
        flagged_df = flag_denied(
            cleaned_df, f"{field}_clean", rules_df, field, "_is_denied"
        )
        allowed_value = F.when(~F.col("_is_denied"), F.col(f"{field}_clean"))
        cleaned_df = flagged_df.withColumn(f"{field}_clean", allowed_value).drop(
            "_is_denied"
        )
    return cleaned_df.withColumn("name_clean", text.remove_name_noise("name_clean"))


@lru_cache
def _cleaned_fields(
    columns: CompanyColumns, phone_type: DataType, postal_type: DataType
) -> dict[str, Column]:
    street = columns.street
    if columns.street_line_2:
        street = text.combine_address_lines(columns.street, columns.street_line_2)
    phone = numbers.identifier_text(F.col(columns.phone), phone_type)
    postal = numbers.identifier_text(F.col(columns.postal), postal_type)
    return {
        "name_clean": text.clean_company_name(columns.name),
        "street_clean": text.clean_street(street),
        "city_clean": text.normalize_text(columns.city),
        "state_clean": text.normalize_text(columns.state),
        "phone_clean": numbers.clean_phone(phone),
        "postal_clean": numbers.clean_postal_code(postal),
    }


def missing_fields() -> Column:
    """Return the comma-separated names of fields that are null after cleaning; ``''`` if none."""
    null_checks = ", ".join(
        f"IF({field}_clean IS NULL, '{field}', NULL)" for field in FIELDS
    )
    return F.expr(f"concat_ws(',', {null_checks})")


def is_complete(columns: Collection[str] = CLEAN_COLUMNS) -> Column:
    """Return whether all ``columns`` are non-null. An empty string counts as present."""
    return F.expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def drop_incomplete(
    df: DataFrame, columns: Collection[str] = CLEAN_COLUMNS
) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return filter_cleaned(df, is_complete(columns))


def filter_cleaned(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns without triggering predicate pushdown.

    Catalyst pushes down a plain filter by inlining the column expressions, which would clean
    every value twice. Exploding to zero or one rows keeps the filter above the projection.
    """
    return df.withColumn("_kept", F.explode(F.when(condition, F.lit([True])))).drop(
        "_kept"
    )
