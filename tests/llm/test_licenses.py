import random
import runpy
from collections import Counter
from itertools import accumulate, combinations, pairwise

import pytest

from samefirm.llm import jobs
from samefirm.llm.license_templates import TEMPLATES
from samefirm.llm.licenses import find_licenses
from samefirm.llm.tables import read_documents
from samefirm.sources.outputs import SnapshotTable
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import physical_plan, rows


def reference_license_matches(
    text: str, templates: dict, min_dice: float
) -> list[tuple]:
    words = text.replace(".", " ").split()
    boundaries = sorted(
        {0, *accumulate(len(sentence.split()) for sentence in text.split("."))}
    )
    matches = []
    for name, (template,) in templates.items():
        template_bigrams = Counter(pairwise(template.split()))
        for start, end in combinations(boundaries, 2):
            span_bigrams = Counter(pairwise(words[start:end]))
            dice = (
                2
                * (span_bigrams & template_bigrams).total()
                / (span_bigrams.total() + template_bigrams.total())
            )
            if dice >= min_dice:
                matches.append((name, dice, start, end - start))
    selected = []
    for match in sorted(matches, key=lambda m: (-m[1], -m[3], m[2], m[0])):
        if all(
            match[2] + match[3] <= s[2] or s[2] + s[3] <= match[2] for s in selected
        ):
            selected.append(match)
    return selected


@pytest.mark.parametrize("min_dice", [0.5, 0.8, 1.0])
def test_pruned_search_matches_brute_force(spark, min_dice):
    rng = random.Random(0)
    templates = {
        "two": ["a b"],
        "loop": ["a b a b a c"],
        "long": ["c a a b c c b a c b b a"],
    }
    parts = ["a ", "b ", "c ", "a. ", "b. ", "c. ", "x "]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(300)]
    result = find_licenses(
        documents(spark, list(enumerate(texts))), templates, min_dice
    )
    for doc_id, *_, findings in result.collect():
        assert list(map(tuple, findings)) == reference_license_matches(
            texts[doc_id], templates, min_dice
        )


def test_identifies_each_template_embedded_in_prose(spark):
    cases = [(name, text) for name, texts in TEMPLATES.items() for text in texts]
    texts = [
        f"{generate_text(i, 40)}\n{text}\n{generate_text(-i, 40)}"
        for i, (_, text) in enumerate(cases)
    ]
    result = find_licenses(documents(spark, list(enumerate(texts))))
    assert "Exchange" not in physical_plan(result)
    summary = result.selectExpr("doc_id", "license", "dice", "size(findings)")
    assert rows(summary) == Counter(
        (i, name, 1.0, 1) for i, (name, _) in enumerate(cases)
    )


def test_detection_is_robust_to_wording_layout_and_position(spark):
    reworded = (
        TEMPLATES["MIT"][0].replace("person", "party").replace("\n", "\n * ").upper()
    )
    expected_by_text = {
        reworded: ["MIT"],
        "Licenced under the “Apache Licence”, version 2.0": ["Apache-2.0"],
        f"{generate_text(0, 30_000)}. Released under the ISC License.": ["ISC"],
        "Licensed under CC BY 4.0. Released under the MIT License.": [
            "CC-BY-4.0",
            "MIT",
        ],
        "We compared the MIT License with the Apache License at length.": [],
    }
    result = find_licenses(documents(spark, list(enumerate(expected_by_text)))).select(
        "findings.license"
    )
    assert [row.license for row in result.collect()] == list(expected_by_text.values())


def test_edge_case_rows_and_empty_input_have_no_findings(odd_documents, no_documents):
    result = find_licenses(odd_documents).selectExpr(
        "doc_id", "license", "dice", "size(findings)"
    )
    assert rows(result) == Counter(
        (row[0], None, None, 0) for row in make_edge_case_rows()
    )
    assert find_licenses(no_documents).collect() == []


def test_rejects_template_without_bigrams(no_documents):
    with pytest.raises(ValueError, match="two words"):
        find_licenses(no_documents, {"Short": ["MIT"]})


def test_job_flags_exactly_the_documents_with_notices(spark, sample_dir):
    has_notice = "text RLIKE '(?i)license|rights reserved'"
    expected = read_documents(spark, sample_dir).filter(has_notice)
    actual = jobs.scan_licenses(spark, sample_dir).filter("license IS NOT NULL")
    assert rows(actual, "doc_id") == rows(expected, "doc_id")


def test_job_runs_from_cli(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "sys.argv", ["", "scan_licenses", sample_dir, f"--output-dir={tmp_path}"]
    )
    runpy.run_module("samefirm.llm", run_name="__main__")
    stored = SnapshotTable(spark, f"{tmp_path}/scan_licenses").read()
    assert rows(stored, "doc_id") == rows(read_documents(spark, sample_dir), "doc_id")
