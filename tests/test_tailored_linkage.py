"""Tests for record linkage with custom cleaning rules and scorers."""

import re
from collections import Counter

import pytest

from samefirm.plans import companies, labeled, matching, tailored
from samefirm.plans.companies import COMPANY_MATCH, PAIR_KEY
from samefirm.sources import schemas
from samefirm.sources.outputs import SnapshotTable
from tests import brute_force, made_up
from tests.made_up import account, client, make_rule
from tests.support import rows


def test_custom_rules_run_between_builtin_replacements_and_removals(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path,
        crm_accounts=[
            account("A", "C1", name="Velm Company Group", street="1 Oak Avenue Rear"),
            account("denied", "C1", phone="296-555-0199"),
        ],
        client_master=[
            client(1, "C1", name="Velmco Limited", street="1 Oak Av"),
            client(2, "C2"),
        ],
        cleaning_rules=[
            make_rule(1, "name", "replace", " co\\b", "co"),
            make_rule(2, "name", "replace", "limited", "ltd"),
            make_rule(3, "name", "remove", "group"),
            make_rule(4, "street", "replace", "ave", "av"),
            make_rule(5, "street", "remove", "rear"),
            make_rule(6, "phone", "deny", "2965550199"),
        ],
    )
    links = tailored.link_with_custom_rules(spark, data_dir, f"{tmp_path}/output")
    assert list(rows(links)) == [("A", 1, 1.0, 1.0, 1.0, 1.0, 1.0, 5.0, 0.0, True)]
    assert list(rows(SnapshotTable(spark, f"{tmp_path}/output/settings").read())) == [
        (0.0,)
    ]


def test_empty_rules_produce_default_links_and_cutoff(spark, odd_dir, tmp_path):
    empty_rules_df = spark.createDataFrame([], schemas.CLEANING_RULES)
    sources = companies.read_sources(spark, odd_dir)
    links = tailored.link_with_rules(*sources, empty_rules_df, str(tmp_path))
    best_matches = rows(
        matching.match_best_candidate(spark, odd_dir), *PAIR_KEY, "scores_sum"
    )
    assert rows(links, *PAIR_KEY, "scores_sum") == best_matches
    accepted = rows(labeled.match_threshold(spark, odd_dir), *PAIR_KEY, "cutoff")
    all_links = rows(links, *PAIR_KEY, "cutoff")
    assert (
        rows(links.filter("accepted"), *PAIR_KEY, "cutoff")
        == accepted & all_links
        != all_links
    )


def test_choose_scorers_selects_highest_auc_and_breaks_ties_by_preference(spark):
    aucs = {"name": (0.8, 0.9, 0.9, 0.7), "street": (None,) * 4}
    trials = [
        (f, *trial) for f in aucs for trial in zip(tailored.SCORER_PREFERENCE, aucs[f])
    ]
    comparison_df = spark.createDataFrame(
        trials[::-1], "field string, scorer string, auc double"
    )
    assert tailored.choose_scorers(comparison_df) == {
        "name": "token_set",
        "street": "token_sort",
    }


def test_link_with_chosen_scorers_matches_brute_force(spark, sample_dir):
    links = tailored.link_with_chosen_scorers(spark, sample_dir)
    ((name_scorer, street_scorer, cutoff),) = rows(
        links, "name_scorer", "street_scorer", "cutoff"
    )
    sides = (df.collect() for df in companies.read_valid_records(spark, sample_dir))
    # Exclude long values such as pasted notes, which are too slow to score by brute force.
    filtered = [
        [r for r in side if len(r["name_clean"] + r["street_clean"]) < 80]
        for side in sides
    ]
    pairs = brute_force.score_blocked_pairs(
        *filtered, COMPANY_MATCH.scored_by(name=name_scorer, street=street_scorer)
    )
    scores = {
        (left["account_id"], right["client_key"]): points
        for left, right, points in pairs
    }
    actual = {
        row[:2]: round(100 * row.scores_sum)
        for row in links.collect()
        if row[:2] in scores
    }
    assert actual == {
        pair: points for pair, points in scores.items() if points >= round(500 * cutoff)
    }


def test_unknown_scorer_raises_value_error():
    with pytest.raises(ValueError, match="Cannot score 'name' by 'soundex'"):
        COMPANY_MATCH.scored_by(name="soundex")


def test_replacement_rule_is_suggested_when_supported_by_two_companies(spark, tmp_path):
    names = [
        ("C1", "Velm Mfg", "Manufacturing Velm"),
        ("C2", "Orrix Manufacturing", "Orrix Mfg Mfg"),
        ("C3", "Mfg", "Manufacturing"),
        ("C4", "Brask Intl", "Brask International"),
    ]
    data_dir = made_up.write_tables(
        tmp_path,
        crm_accounts=[
            account(f"{ref}{n}", ref, name=name) for ref, name, _ in names for n in "ab"
        ],
        client_master=[
            client(key, ref, name=name) for key, (ref, _, name) in enumerate(names)
        ],
    )
    suggested_rules = rows(tailored.suggest_replacement_rules(spark, data_dir))
    assert suggested_rules == Counter([("name", "manufacturing", "mfg", 4, 2)])


@pytest.mark.parametrize(
    "job", [tailored.link_with_custom_rules, tailored.link_with_chosen_scorers]
)
def test_empty_sources_produce_no_links(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
