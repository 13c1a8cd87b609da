"""DuckDB SQL equivalents of the cleaning jobs."""

from samefirm.functions import expressions_sql as sql
from samefirm.functions import vocabularies


def number_as_text(column: str) -> str:
    """Return SQL for a number's plain decimal digits; DuckDB formats extremes like ``1e+22``."""
    formatted = f"regexp_replace({column}::VARCHAR, '^-|\\.0$', '', 'g')"
    digits = f"replace(split_part({formatted}, 'e', 1), '.', '')"
    exponent = f"coalesce(try_cast(split_part({formatted}, 'e', 2) AS INT), 0)"
    return f"""IF(
        isfinite({column}::DOUBLE) AND {column} != 0,
        repeat('0', -{exponent}) || {digits} || repeat('0', {exponent} + 1 - length({digits})),
        NULL
    )"""


def _apply_custom_rules(column: str, field: str) -> str:
    field_rules = f"FROM cleaning_rules WHERE target_field = '{field}'"
    replacements = f"""(
        SELECT list([term, replace(coalesce(replacement, ''), '\\', '\\\\')] ORDER BY rule_id)
        {field_rules} AND rule_kind = 'replace'
    )"""
    replaced = f"""list_reduce(
        list_prepend([{sql.normalize(column)}], replacements),
        lambda text, step: [regexp_replace(text[1], step[1], step[2], 'g')]
    )[1]"""
    return f"""(
        SELECT DISTINCT account_id, array_to_string(
            list_filter(string_split({replaced}, ' '), lambda word: word NOT IN removed), ' '
        ) AS {field}_clean
        FROM crm_accounts, (
            SELECT {replacements} AS replacements, coalesce(list(term), []) AS removed
            {field_rules} AND rule_kind = 'remove'
        )
    )"""


CLEAN_TEXT = f"""
SELECT account_id,
    {sql.normalize("account_name")} AS account_name_clean,
    {sql.normalize("billing_street")} AS billing_street_clean,
    {sql.normalize("billing_city")} AS billing_city_clean,
    {sql.normalize("billing_state_code")} AS billing_state_code_clean
FROM crm_accounts
"""

CLEAN_CITY_STATE = f"""
SELECT client_key, {sql.normalize("city_name")} AS city_clean,
    {sql.normalize("state_code")} AS state_clean
FROM client_master
"""

CLEAN_TEXT_CUSTOM_RULES = f"""
SELECT * FROM {_apply_custom_rules("account_name", "name")}
JOIN {_apply_custom_rules("billing_street", "street")} USING (account_id)
"""

REMOVE_STOP_WORDS = f"""
SELECT client_key,
    {sql.remove_tokens(sql.normalize("client_name"), vocabularies.STOP_WORDS)} AS name_clean
FROM client_master
"""

CLEAN_COMPANY_NAMES = f"""
SELECT DISTINCT account_id, {sql.company_name("account_name")} AS name_clean FROM crm_accounts
"""

CLEAN_STREET_ADDRESSES = f"""
SELECT client_key, {sql.address("address_line1", "address_line2")} AS address_line,
    {sql.street("address_line")} AS street_clean
FROM client_master
"""

CLEAN_STREETS_WHOLE_WORDS = f"""
SELECT DISTINCT account_id, street_clean,
    street_clean IS DISTINCT FROM {sql.street("billing_street")} AS differs
FROM (
    SELECT *, array_to_string(list_transform(
        string_split({sql.normalize("billing_street")}, ' '),
        lambda word: coalesce(MAP {dict(vocabularies.STREET_ABBREVIATIONS)}[word], word)
    ), ' ') AS street_clean
    FROM crm_accounts
)
"""

CLEAN_NUMBERS = f"""
SELECT client_key, {sql.phone("business_phone")} AS phone_clean,
    {sql.postal_code("postal_code")} AS postal_clean
FROM client_master
"""

CLEAN_NUMERIC_IDENTIFIERS = f"""
SELECT prospect_id, {sql.phone("phone")} AS phone_clean, {sql.postal_code("postal")} AS postal_clean
FROM (
    SELECT prospect_id, {number_as_text("phone_number")} AS phone,
        {number_as_text("postal_number")} AS postal
    FROM prospects
)
"""

CLEAN_PHONES = f"""
SELECT DISTINCT account_id, phone, {sql.phone("phone")} AS phone_clean FROM crm_accounts
"""

CLEAN_POSTAL_CODES = f"""
SELECT DISTINCT account_id, billing_postal_code,
    {sql.postal_code("billing_postal_code")} AS postal_clean
FROM crm_accounts
"""

CLEAN_NUMBERS_DENY_LIST = f"""
WITH cut AS (
    SELECT DISTINCT account_id, right({sql.strip_formatting("phone")}, 10) AS phone,
        left({sql.strip_formatting("billing_postal_code")}, 5) AS postal
    FROM crm_accounts
),
denied AS (FROM cleaning_rules WHERE rule_kind = 'deny'),
flagged AS (
    SELECT *, EXISTS (FROM denied WHERE target_field = 'phone' AND term = phone) AS phone_denied,
        EXISTS (FROM denied WHERE target_field = 'postal' AND term = postal) AS postal_denied
    FROM cut
)
SELECT account_id, IF(phone_denied, NULL, {sql.null_repeated("phone")}) AS phone_clean,
    IF(postal_denied, NULL, {sql.null_repeated("postal")}) AS postal_clean,
    phone_denied, postal_denied
FROM flagged
"""
