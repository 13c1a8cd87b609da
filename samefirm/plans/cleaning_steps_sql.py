"""DuckDB SQL equivalents of the cleaning step previews."""

from samefirm.functions import expressions_sql as sql
from samefirm.functions import vocabularies

_NAME = sql.normalize("client_name")
_PHONE = sql.strip_formatting("business_phone")
_POSTAL = sql.strip_formatting("postal_code")


def _build_preview_query(raw_columns: str, result: str) -> str:
    return f"SELECT client_key, {raw_columns}, {result} AS result FROM client_master"


NULL_SENTINELS = _build_preview_query("address_line2", "nullif(address_line2, ',')")
COMBINE_ADDRESS_LINES = _build_preview_query(
    "address_line1, address_line2", sql.address("address_line1", "address_line2")
)
TEXT_LOWERCASE = _build_preview_query("client_name", "lower(client_name)")
TEXT_STRIP_PUNCTUATION = _build_preview_query(
    "client_name", sql.strip_punctuation("client_name")
)
TEXT_COLLAPSE_WHITESPACE = _build_preview_query(
    "client_name", sql.collapse_whitespace("client_name")
)
TEXT_REPLACE_TERMS = _build_preview_query(
    "client_name", sql.replace_terms(_NAME, vocabularies.LEGAL_FORM_ABBREVIATIONS)
)
TEXT_REMOVE_TOKENS = _build_preview_query(
    "client_name", sql.remove_tokens(_NAME, vocabularies.COMPANY_SUFFIXES)
)
NUMBER_STRIP_FORMATTING = _build_preview_query("business_phone", _PHONE)
NUMBER_KEEP_LAST = _build_preview_query("business_phone", f"right({_PHONE}, 10)")
NUMBER_KEEP_FIRST = _build_preview_query("postal_code", f"left({_POSTAL}, 5)")
NUMBER_NULL_LISTED = _build_preview_query(
    "business_phone",
    f"IF(right({_PHONE}, 10) IN ('0123456789', '1234567890', 'NA'), NULL, right({_PHONE}, 10))",
)
NUMBER_NULL_REPEATED = _build_preview_query("postal_code", sql.null_repeated(_POSTAL))
