"""Check threshold boundaries and tie-breaking against hand-computed results."""

import hashlib
from collections import Counter
from datetime import timedelta

import pytest

from samefirm.functions.vocabularies import STOP_WORDS
from samefirm.plans import audits, cleaning, entities, labeled, profiling, verdicts
from tests.made_up import NOON, account, client, make_rule, write_tables
from tests.support import rows

# Field values that score zero against the default synthetic company.
MISMATCHED_VALUES = {
    "name": "qq",
    "street": "xx",
    "city": "Kell",
    "phone": "296-555-0199",
    "postal": "90817",
}


def get_mismatched_values(*fields: str) -> dict:
    return {field: MISMATCHED_VALUES[field] for field in fields}


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, accounts=(), clients=(), **extra_tables) -> Counter:
        tables = {
            "crm_accounts": list(accounts),
            "client_master": list(clients),
            **extra_tables,
        }
        return rows(job(spark, write_tables(tmp_path, **tables)))

    return run_job


def test_shared_phones_requires_five_distinct_names_and_counts_empty_name(run):
    accounts = [
        account(name, name=name) for name in ("Velm", "Orrix", "Brask", "The Company")
    ]
    clients = [
        client(n, name=name, **get_mismatched_values("phone"))
        for n, name in enumerate("bcdee")
    ]
    clients += [client(9, name="Kell", state="BB")]
    deny_rules = [make_rule(1, "phone", "deny", "2965550100")]
    actual = run(
        profiling.shared_phones, accounts * 2, clients, cleaning_rules=deny_rules
    )
    assert actual == Counter([("2965550100", 5, 2, 4, 1, True)])


def test_alternative_match_must_outscore_known_link_and_ties_break_by_lowest_key(run):
    accounts = [
        account(name, name, state=name) for name in ("beaten", "equalled", "weak")
    ]
    clients = [
        client(1, "beaten", state="beaten", **get_mismatched_values("city")),
        client(3, "other", state="beaten"),
        client(2, None, state="beaten"),
        client(
            4, "equalled", state="equalled", **get_mismatched_values("city", "phone")
        ),
        client(5, "other", state="equalled", **get_mismatched_values("city", "postal")),
        client(
            6,
            "weak",
            state="elsewhere",
            **get_mismatched_values("city", "phone", "postal"),
        ),
    ]
    assert run(audits.audit_known_links, accounts, clients) == Counter(
        [("beaten", 1, 4.0, True, 2, 5.0), ("weak", 6, 2.0, False, None, None)]
    )


def test_duplicate_accounts_keeps_latest_and_breaks_ties_by_lowest_id(run):
    later = {"modified_at": NOON + timedelta(microseconds=1)}
    accounts = [
        account("A"),
        account("a") | later,
        account("B", **get_mismatched_values("phone")) | later,
    ]
    accounts += [account("twice", city="Kell")] * 2 + [
        account(i, name="The Company") for i in "xy"
    ]
    assert run(audits.duplicate_accounts, accounts) == Counter(
        (i, "B", 3) for i in "AaB"
    )


def test_duplicate_clients_score_threshold_of_three_is_inclusive(run):
    clients = [
        client(3, "C1"),
        client(1, "C1"),
        client(2, **get_mismatched_values("city", "phone")),
    ]
    clients += [
        client(4, **get_mismatched_values("name", "street", "postal")),
        client(5, state="BB"),
    ]
    assert run(audits.duplicate_clients, clients=clients) == Counter(
        [(1, 3, 5.0, True), (1, 2, 3.0, False), (2, 3, 3.0, False)]
    )


def test_unmatched_clients_are_unreferenced_and_score_below_three(run):
    accounts = [account("A"), account("A"), account("abroad", "C1", country="DE")]
    clients = [
        client(1, "C1", **MISMATCHED_VALUES),
        client(2, **get_mismatched_values("city", "phone")),
    ]
    clients += [
        client(3, "C3", **get_mismatched_values("city", "phone", "postal")),
        client(4, state="BB"),
    ]
    assert run(audits.unmatched_clients, accounts, clients) == Counter(
        [(3, "C3", "aa", 1, 2.0), (4, None, "bb", 0, None)]
    )


def test_golden_records_use_most_frequent_non_empty_value_and_break_ties_by_code_point(
    run,
):
    accounts = [account("A", "C1", name="The Company", street=" ", city="Kell")] * 2
    clients = [
        client(7, "C1", name="Zed", street=" "),
        client(8, "C1", name="Ébb", street=" "),
    ]
    assert run(entities.golden_records, accounts, clients) == Counter(
        [(7, 1, 2, "zed", None, "orvan", "aa", "2965550100", "04817")]
    )


def make_ambiguous_linked_firms() -> tuple[list, list]:
    """Build identical companies C1 and C2, plus a mismatched and an out-of-state client for C1."""
    clients = [
        client(1, "C1"),
        client(2, "C1", **MISMATCHED_VALUES),
        client(3, "C1", state="BB"),
    ]
    return [account("A", "C1"), account("B", "C2")], [*clients, client(4, "C2")]


def test_links_missed_by_blocking_reduce_recall(run):
    actual = run(labeled.match_quality_by_state, *make_ambiguous_linked_firms())
    assert actual == Counter([("aa", 2, 2, 1, 1, 0.5, 0.5)])


def test_compare_blocking_keys_reports_pair_counts_and_link_recall(run):
    actual = run(profiling.compare_blocking_keys, *make_ambiguous_linked_firms())
    single_key_rows = [
        (key, 6, 6, 3, 0.75) for key in ("state", "postal", "phone", "name")
    ]
    assert actual == Counter([*single_key_rows, ("state_city", 4, 4, 2, 0.5)])


def test_merged_entities_reduce_precision_and_split_entities_reduce_recall(run):
    actual = run(entities.cluster_quality, *make_ambiguous_linked_firms())
    assert actual == Counter([("C1", 4, 3, 0.75, 0.375), ("C2", 2, 1, 0.5, 1.0)])


def test_auc_gives_half_credit_for_tied_scores(run):
    labeled_names = [("bc", 1), (None, 1), ("xy", 0), ("bc", None)]
    pairs = [
        {
            "pair_id": n,
            "name_1": "bc",
            "name_2": name,
            "is_match": is_match,
            "queued_at": NOON,
        }
        for n, (name, is_match) in enumerate(labeled_names)
    ]
    scorer_rows = run(verdicts.compare_scorers, review_pairs=pairs)
    actual = {(field, *metrics) for field, _, *metrics in scorer_rows}
    assert actual == {("name", 50.0, 0.0, 0.75), ("street", 0.0, 0.0, 0.5)}


def test_removes_exactly_the_127_stop_words(run):
    stop_words_text = " ".join(STOP_WORDS)
    assert len(set(STOP_WORDS)) == 127
    assert (
        hashlib.sha256(stop_words_text.encode())
        .hexdigest()
        .startswith("cc397ed4bad42720")
    )
    actual = run(
        cleaning.remove_stop_words,
        clients=[client(1, name=f"Would {stop_words_text} could us")],
    )
    assert actual == Counter([(1, "would could us")])
