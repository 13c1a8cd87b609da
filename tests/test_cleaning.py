import re
import random
import sys
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from samefirm.functions import numbers, text, vocabularies
from samefirm.operators.cleaning import (
    clean_number_columns,
    clean_text_columns,
    with_clean_fields,
)
from samefirm.plans.companies import CLIENT_COLUMNS, get_valid_clients
from samefirm.sources import tables
from samefirm.sources.checks import SchemaError
from tests.support import evaluate, physical_plan


def assert_cleaned_values(spark, clean_fn, cases: dict) -> None:
    cleaned = evaluate(
        spark, clean_fn("value"), [(raw,) for raw in cases], "value string"
    )
    assert dict(zip(cases, cleaned)) == cases


def clean_number_values(spark, values: list, data_type: str, **options) -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [
        row.value_clean
        for row in clean_number_columns(df, ["value"], **options).collect()
    ]


def test_normalize_text_distinguishes_null_from_blank(spark):
    cases = {None: None, "": None, "!!!": None, "  ": "", "! !": "", " ": ""}
    assert_cleaned_values(spark, text.normalize_text, cases)


def test_normalize_text_handles_unicode(spark):
    cases = {
        "Café_1!": "café_1",
        "Café": "cafe",
        "A-B - c": "ab c",
        " ЗАВОД\t\n𠮷野\x1c ½ 🙂 ": "завод 𠮷野 ½",
    }
    assert_cleaned_values(spark, text.normalize_text, cases)


def test_character_classes_match_python_regex_on_common_scripts(spark):
    characters = [
        chr(code) for code in (*range(1, 0x530), *range(0x2000, 0x2070), 0x3000, 0x4E00)
    ]
    cases = {
        f"a{c}b": " ".join(re.findall(r"\S+", re.sub(r"[^\w\s]", "", f"a{c}b".lower())))
        for c in characters
    }
    assert_cleaned_values(spark, text.normalize_text, cases)


def test_clean_company_name(spark):
    cases = {
        "The Velm Velm Company, L.L.C.": "velm velm",
        "The Company": "",
        "Accompany Corporation": "acco",
        None: None,
    }
    assert_cleaned_values(spark, text.clean_company_name, cases)
    assert len(set(vocabularies.STOP_WORDS)) == 127


def test_clean_street_abbreviates_substrings_unless_whole_words_is_set(spark):
    street = "12 Northwest Broadway Parkway"
    assert_cleaned_values(
        spark,
        text.clean_street,
        {street: "12 nw brdwy pkwy", "5 Westminster": "5 wminster"},
    )
    whole_word_cases = {street: "12 nw broadway pkwy", " ": "", None: None}
    assert_cleaned_values(
        spark,
        lambda column: text.clean_street(column, whole_words=True),
        whole_word_cases,
    )


def test_combine_address_lines(spark):
    cases = {
        ("1 Oak St", ","): "1 Oak St",
        ("1 Oak St", ""): "1 Oak St",
        (" ", " ,"): "   ,",
        ("", "Suite 2"): None,
        (None, "Suite 2"): None,
    }
    combined = text.combine_address_lines("one", "two")
    assert evaluate(spark, combined, list(cases), "one string, two string") == list(
        cases.values()
    )


def test_custom_replacements_apply_in_order_before_removals(spark):
    df = spark.createDataFrame(
        [("Red  Pear-Tree Farm", "PLUM 12")], ["first", "second"]
    )
    replacements = {"pear": "plum", "plumtree": "orchard", r"(\d)(\d)": "$2$1"}
    cleaned_df = clean_text_columns(
        df, ["first", "second"], replacements, remove=["farm"]
    )
    assert cleaned_df.columns == ["first", "second", "first_clean", "second_clean"]
    assert cleaned_df.first()[2:] == ("red orchard", "plum 21")


def test_clean_phone_and_postal_code(spark):
    phones = {
        "+1 (312) 555-0100": "3125550100",
        "312-555-0100 x12": "5550100x12",
        "555-0100": "5550100",
        "+1 000-000-0000": None,
        "N/A": "NA",
    }
    assert_cleaned_values(spark, numbers.clean_phone, phones)
    postal_codes = {
        "02134-1234": "02134",
        "7": None,
        "𠮷𠮷": None,
        "--": None,
        " ": "",
        None: None,
    }
    assert_cleaned_values(spark, numbers.clean_postal_code, postal_codes)


def test_deny_list_and_repeated_digit_checks_run_after_truncation(spark):
    values = ["+12345", "123456", "954321", "188888", "0"]
    cleaned = clean_number_values(
        spark, values, "string", length_limit=5, deny=[54321], drop_repeated=True
    )
    assert cleaned == ["12345", "23456", None, None, None]
    assert clean_number_values(spark, values, "string", length_limit=0) == [
        "12345",
        *values[1:],
    ]


def test_clean_number_columns_handles_numeric_types(spark):
    doubles = [3125550100.0, -12.5, 0.0, float("nan"), float("-inf"), None]
    assert clean_number_values(spark, doubles, "double") == [
        "3125550100",
        "125",
        *[None] * 4,
    ]
    assert clean_number_values(spark, [0, 4810, -(2**63)], "bigint") == [
        None,
        "4810",
        str(2**63),
    ]
    assert clean_number_values(spark, [0.1], "float") == ["01"]
    assert clean_number_values(spark, [Decimal("4810.00")], "decimal(9, 2)") == ["4810"]


@settings(max_examples=5)
@given(st.lists(st.floats(1e-300, sys.float_info.max), min_size=100, max_size=100))
def test_doubles_use_shortest_round_trip_representation(spark, values):
    rng = random.Random(values[-1])
    values = [
        *values,
        6.131150544098195e18,
        2e23,
        *(2.0**power for power in range(-99, 200)),
    ]
    values += [10 ** rng.uniform(-5, 28) for _ in range(2000)]
    for value, digits in zip(values, clean_number_values(spark, values, "double")):
        assert digits == format(Decimal(repr(value)).normalize(), "f").replace(".", "")


def test_invalid_arguments_are_rejected(spark):
    with pytest.raises(ValueError, match="'first' or 'last'"):
        clean_number_values(spark, ["1"], "string", keep="middle")
    with pytest.raises(ValueError, match="negative"):
        clean_number_values(spark, ["1"], "string", length_limit=-1)
    with pytest.raises(SchemaError, match="Missing column title"):
        clean_text_columns(spark.range(1), ["title"])


def test_completeness_filter_does_not_duplicate_cleaning_expressions(spark, odd_dir):
    assert (
        physical_plan(get_valid_clients(tables.CLIENTS.read(spark, odd_dir))).count(
            "avenue"
        )
        == 1
    )


def test_cleaning_plan_has_no_python_udf_or_shuffle(spark, odd_dir):
    plan = physical_plan(
        with_clean_fields(tables.CLIENTS.read(spark, odd_dir), CLIENT_COLUMNS)
    )
    assert "Python" not in plan
    assert "Exchange" not in plan
