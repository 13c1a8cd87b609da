"""Parse lines of delimited export files against a declared schema."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Keys of up to 18 digits always fit in a 64-bit integer.
_KEY_PATTERN = r"\A[0-9]{1,18}\z"


def parse_lines(
    lines: DataFrame, schema: StructType, delimiter: str = "|"
) -> DataFrame:
    """Parse the ``raw_line`` column, adding ``status`` and the typed columns of ``schema``.

    The schema's first column is the numeric key. Quoting is not supported, and empty fields become
    null. ``status`` is ``header``, ``bad_field_count``, ``bad_key`` or ``ok``. Only ``ok`` lines
    are populated, and malformed lines never raise an error.
    """
    fields = F.col("_fields")
    key_field = F.get(fields, 0)
    status = (
        F.when(key_field == schema.names[0], "header")
        .when(~F.size(fields).eqNullSafe(len(schema)), "bad_field_count")
        .when(~key_field.rlike(_KEY_PATTERN), "bad_key")
        .otherwise("ok")
    )
    is_ok = F.col("status") == "ok"
    parsed_columns = {
        column.name: F.when(is_ok, F.nullif(F.get(fields, index), F.lit(""))).try_cast(
            column.dataType
        )
        for index, column in enumerate(schema)
    }
    return (
        lines.withColumn("_fields", F.split("raw_line", re.escape(delimiter), -1))
        .withColumn("status", status)
        .withColumns(parsed_columns)
        .drop("_fields")
    )
