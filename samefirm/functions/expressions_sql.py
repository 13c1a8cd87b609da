"""DuckDB SQL versions of the cleaning and similarity expressions, used to build the jobs' SQL.

Each function takes and returns SQL strings. Readability takes priority over performance.
"""

from collections.abc import Iterable

from samefirm.functions import vocabularies

_WORD = r"\p{L}\p{N}_"
_SPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"


def strip_punctuation(text: str) -> str:
    return f"regexp_replace({text}, '[^{_WORD}{_SPACE}]', '', 'g')"


def collapse_whitespace(text: str) -> str:
    return f"trim(regexp_replace(nullif({text}, ''), '[{_SPACE}]+', ' ', 'g'), ' ')"


def normalize(text: str) -> str:
    return collapse_whitespace(strip_punctuation(f"lower({text})"))


def replace_terms(text: str, replacements: Iterable[tuple[str, str]]) -> str:
    for term, replacement in replacements:
        text = f"replace({text}, '{term}', '{replacement}')"
    return text


def remove_tokens(text: str, words: Iterable[str]) -> str:
    filtered = f"list_filter(string_split({text}, ' '), lambda word: word NOT IN {list(words)})"
    return f"array_to_string({filtered}, ' ')"


def company_name(text: str) -> str:
    abbreviated = replace_terms(normalize(text), vocabularies.LEGAL_FORM_ABBREVIATIONS)
    return remove_tokens(
        abbreviated, vocabularies.COMPANY_SUFFIXES + vocabularies.STOP_WORDS
    )


def street(text: str) -> str:
    return replace_terms(normalize(text), vocabularies.STREET_ABBREVIATIONS)


def address(line_1: str, line_2: str) -> str:
    unit = f"CASE WHEN {line_2} NOT IN ('', ',') THEN ' ' || {line_2} ELSE '' END"
    return f"(nullif({line_1}, '') || {unit})"


def strip_formatting(text: str) -> str:
    return (
        f"regexp_replace(nullif({strip_punctuation(text)}, ''), '[{_SPACE}]', '', 'g')"
    )


def null_repeated(text: str) -> str:
    return (
        f"IF({text} != '' AND list_unique(string_split({text}, '')) = 1, NULL, {text})"
    )


def phone(text: str) -> str:
    return null_repeated(f"right({strip_formatting(text)}, 10)")


def postal_code(text: str) -> str:
    return null_repeated(f"left({strip_formatting(text)}, 5)")


def ratio(left: str, right: str) -> str:
    """Build the SQL for the longest common subsequence (LCS) ratio.

    ``ends[k + 1]`` is the length of the shortest prefix of ``left`` with an LCS of length k.
    """
    ends = f"""list_reduce(
        list_transform(string_split({right}, ''), lambda letter: [unicode(letter)::BIGINT]),
        lambda ends, code: [0] || list_filter(
            list_transform(ends, lambda reached, k: least(
                ends[k + 1],
                reached + nullif(strpos(substr({left}, reached + 1), chr(code[1]::INT)), 0)
            )),
            lambda reached: reached IS NOT NULL
        ),
        [0::BIGINT]
    )"""
    return f"""CASE
        WHEN {left} = {right} THEN 100
        WHEN {left} != '' AND {right} != '' THEN round_even(
            100 * (2 * (len({ends}) - 1) / (length({left}) + length({right}))), 0
        )::INT
        ELSE 0
    END"""


def partial_ratio(left: str, right: str) -> str:
    shorter = f"IF(length({left}) <= length({right}), {left}, {right})"
    longer = f"IF(length({left}) <= length({right}), {right}, {left})"
    windows = f"""list_transform(
        range(length({longer})), lambda start: substr({longer}, start + 1, length({shorter}))
    )"""
    return f"""CASE
        WHEN {left} = {right} THEN 100
        WHEN {left} != '' AND {right} != ''
            THEN list_max(list_transform({windows}, lambda piece: {ratio(shorter, "piece")}))
        ELSE 0
    END"""


def tokens(text: str) -> str:
    without_latin_1 = rf"regexp_replace({text}, '[\x80-\xff]', '', 'g')"
    words = f"lower(regexp_replace({without_latin_1}, '[^{_WORD}]', ' ', 'g'))"
    return f"list_sort(regexp_extract_all({words}, '[^ ]+'))"


def sort_tokens(text: str) -> str:
    return f"array_to_string({tokens(text)}, ' ')"


def _let(name: str, value: str, body: str) -> str:
    """Evaluate ``body`` with ``name`` bound to ``value``, so that the value is computed once."""
    return f"list_transform([{value}], lambda {name}: {body})[1]"


def token_sort_ratio(left: str, right: str) -> str:
    sorted_texts = f"[{sort_tokens(left)}, {sort_tokens(right)}]"
    return _let("sides", sorted_texts, ratio("sides[1]", "sides[2]"))


def token_set_ratio(left: str, right: str) -> str:
    shared = "list_sort(list_intersect(sets[1], sets[2]))"
    diff = "list_sort(list_filter(sets[{}], lambda word: word NOT IN sets[{}]))"
    word_lists = [
        shared,
        f"{shared} || {diff.format(1, 2)}",
        f"{shared} || {diff.format(2, 1)}",
    ]
    texts = ", ".join(f"array_to_string({words}, ' ')" for words in word_lists)
    ratios = ", ".join(
        ratio(f"texts[{a}]", f"texts[{b}]") for a, b in ((1, 2), (1, 3), (2, 3))
    )
    max_ratio = _let("texts", f"[{texts}]", f"greatest({ratios})")
    token_sets = f"[list_distinct({tokens(left)}), list_distinct({tokens(right)})]"
    return _let(
        "sets", token_sets, f"IF(len(sets[1]) > 0 AND len(sets[2]) > 0, {max_ratio}, 0)"
    )


def exact(left: str, right: str) -> str:
    return f"IF({left} = {right}, 1, 0)"


def share(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"
