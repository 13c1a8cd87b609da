"""Schema validation that fails fast and names the offending columns."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Source types that can be upcast to the declared type without loss.
_COMPATIBLE_SOURCE_TYPES = {
    "bigint": {"int", "smallint", "tinyint"},
    "int": {"smallint", "tinyint"},
    "timestamp": {"timestamp_ntz"},
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def check_schema(actual: StructType, expected: StructType, source: str) -> None:
    """Raise a ``SchemaError`` listing any missing or mistyped columns. Extra ones are allowed."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    errors = []
    for field in expected:
        expected_type = field.dataType.simpleString()
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            errors.append(f"column {field.name} is missing")
        elif (
            actual_type != expected_type
            and actual_type not in _COMPATIBLE_SOURCE_TYPES.get(expected_type, ())
        ):
            errors.append(
                f"column {field.name} is {actual_type}, expected {expected_type}"
            )
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")


def require_columns(df: DataFrame, columns: Collection[str]) -> None:
    """Raise a ``SchemaError`` listing any of ``columns`` that are missing from the DataFrame."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise SchemaError(
            f"Missing column {', '.join(missing)}; found {', '.join(df.columns)}"
        )


def require_same_columns(
    left: DataFrame, right: DataFrame, columns: Collection[str]
) -> None:
    """Raise a ``SchemaError`` unless both DataFrames have ``columns`` with matching types."""
    require_columns(left, columns)
    require_columns(right, columns)
    for column in columns:
        left_type, right_type = (
            df.schema[column].dataType.simpleString() for df in (left, right)
        )
        if left_type != right_type:
            raise SchemaError(
                f"Column {column} is {left_type} on the left, {right_type} on the right"
            )
