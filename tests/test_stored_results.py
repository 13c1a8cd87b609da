"""Tests for persisted job outputs, including after reruns and failures."""

import random

import pytest

from samefirm.plans import batches, feeds, feeds_sql, matching, reclustering, relinking
from samefirm.plans.batches_sql import RESUME_LINKAGE
from samefirm.plans.companies_sql import (
    select_best_pairs,
    scored,
    select_valid_accounts,
    select_valid_clients,
)
from samefirm.plans.entities_sql import ENTITY_CLUSTERS
from samefirm.sources import schemas, tables
from samefirm.sources.outputs import KeyedTable, SnapshotTable
from samefirm.sources.workspace import run_concurrently
from tests import made_up
from tests.support import assert_equals_sql, rows, run_sql


def read_snapshot(spark, path):
    return SnapshotTable(spark, str(path)).read()


def test_invalid_lines_are_quarantined_with_file_name_text_and_reason(
    spark, odd_dir, tmp_path
):
    feeds.ingest_client_extract(spark, odd_dir, str(tmp_path))
    quarantined = read_snapshot(spark, tmp_path / "quarantine/extract_lines").collect()
    reasons = {line.raw_line: line.reason for line in quarantined}
    assert [reasons[text] for text in ("client_key", "", "|" * 10)] == [
        "header",
        "bad_field_count",
        "bad_key",
    ]
    assert all(line.file_name for line in quarantined)


def test_feed_replay_is_idempotent(spark, odd_dir, tmp_path):
    accounts, replayed = (
        feeds.merge_account_updates(spark, odd_dir, str(tmp_path)) for _ in "12"
    )
    assert rows(replayed) == rows(accounts)
    clients, replayed = (
        feeds.merge_client_extract(spark, odd_dir, str(tmp_path)) for _ in "12"
    )
    assert rows(replayed.drop("change")) == rows(clients.drop("change"))
    assert set(rows(replayed, "change")) == {("unchanged",)}


def build_expected_links_sql(accounts_sql: str, clients_sql: str) -> str:
    pairs_sql = scored(
        select_valid_accounts(f"({accounts_sql})"),
        select_valid_clients(f"({clients_sql})"),
    )
    return (
        f"SELECT account_id, client_key, scores_sum FROM {select_best_pairs(pairs_sql)}"
    )


PARAMETRIZE_RELINKING_JOBS = pytest.mark.parametrize(
    ("job", "accounts", "clients"),
    [
        (
            relinking.relink_changed_accounts,
            feeds_sql.MERGE_ACCOUNT_UPDATES,
            "FROM client_master",
        ),
        (
            relinking.relink_changed_clients,
            "FROM crm_accounts",
            feeds_sql.MERGE_CLIENT_EXTRACT,
        ),
    ],
    ids=["accounts", "clients"],
)


@PARAMETRIZE_RELINKING_JOBS
def test_relinking_matches_full_rebuild(
    spark, odd_dir, tmp_path, job, accounts, clients
):
    expected_sql = build_expected_links_sql(accounts, clients)
    links = KeyedTable(spark, f"{tmp_path}/links", "account_id")
    assert not job(spark, odd_dir, str(tmp_path)).isEmpty()
    assert_equals_sql(links.read(), expected_sql, odd_dir)
    assert job(spark, odd_dir, str(tmp_path)).isEmpty()
    assert_equals_sql(links.read(), expected_sql, odd_dir)


@pytest.fixture(scope="module")
def sliced_runs(spark, tmp_path_factory):
    """Map each job to its last result and output directory after two random batches and a replay."""
    base_dir = tmp_path_factory.mktemp("sliced")
    data = made_up.make_edge_case_tables()
    feed_names = ("account_updates", "client_extract_lines")
    for name in feed_names:
        random.Random(3).shuffle(data[name])
    batch_dirs = [
        made_up.write_tables(
            base_dir / str(n), **data | {f: data[f][n::2] for f in feed_names}
        )
        for n in (0, 1)
    ]

    def run(job):
        output_dir = f"{base_dir}/{job.__name__}"
        for data_dir in batch_dirs:
            job(spark, data_dir, output_dir)
        return job(spark, batch_dirs[0], output_dir), output_dir

    jobs = [feeds.merge_account_updates, feeds.merge_client_extract]
    jobs += [relinking.relink_changed_accounts, relinking.relink_changed_clients]
    jobs += [reclustering.maintain_entity_clusters]
    return dict(
        zip(jobs, run_concurrently(spark, *(lambda job=job: run(job) for job in jobs)))
    )


@pytest.fixture(scope="module")
def merged_dir(odd_dir, tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("merged"),
        crm_accounts=run_sql(feeds_sql.MERGE_ACCOUNT_UPDATES, odd_dir).to_pylist(),
        client_master=run_sql(feeds_sql.MERGE_CLIENT_EXTRACT, odd_dir).to_pylist(),
    )


def test_incremental_merge_matches_single_run(spark, odd_dir, sliced_runs):
    accounts, _ = sliced_runs[feeds.merge_account_updates]
    assert_equals_sql(accounts, feeds_sql.MERGE_ACCOUNT_UPDATES, odd_dir)
    clients, output_dir = sliced_runs[feeds.merge_client_extract]
    replay_sql = f"SELECT * REPLACE ('unchanged' AS change) FROM ({feeds_sql.MERGE_CLIENT_EXTRACT})"
    assert_equals_sql(clients, replay_sql, odd_dir)
    quarantined = KeyedTable(
        spark, f"{output_dir}/quarantine/extract_lines", "line_id"
    ).read()
    invalid_lines = feeds.read_extract(spark, odd_dir).filter("status != 'ok'")
    assert rows(quarantined, "line_id") == rows(invalid_lines, "line_id")


@PARAMETRIZE_RELINKING_JOBS
def test_incremental_relinking_matches_full_rebuild(
    spark, odd_dir, sliced_runs, job, accounts, clients
):
    changes_on_replay, output_dir = sliced_runs[job]
    assert changes_on_replay.isEmpty()
    links = KeyedTable(spark, f"{output_dir}/links", "account_id").read()
    assert_equals_sql(links, build_expected_links_sql(accounts, clients), odd_dir)


def test_incremental_clustering_matches_full_rebuild(spark, merged_dir, sliced_runs):
    replay_df, output_dir = sliced_runs[reclustering.maintain_entity_clusters]
    assert set(rows(replay_df, "change", "is_split", "is_merged")) == {
        ("unchanged", False, False)
    }
    clusters = KeyedTable(spark, f"{output_dir}/clusters", "record").read()
    actual_df = clusters.select(
        "record_type", "record_id", "cluster_key", "cluster_size"
    )
    assert_equals_sql(actual_df, ENTITY_CLUSTERS, merged_dir)


def test_bridge_record_splits_cluster_on_delete_and_merges_clusters_on_insert(
    spark, tmp_path
):
    data_dir = made_up.write_tables(
        tmp_path,
        crm_accounts=[
            made_up.account("old", "C2", state="S1"),
            made_up.account("lone", state="S9"),
        ],
        client_master=[made_up.client(n, f"C{n}", state=f"S{n}") for n in range(1, 6)],
        account_updates=[
            made_up.update(1, "old", hour=1, is_deleted=True),
            made_up.update(2, "new", hour=1, client_ref="C4", state="S3"),
        ],
        client_extract_lines=[
            made_up.make_extract_line(1, made_up.client(9, state="S9"))
        ],
    )
    assert set(rows(reclustering.maintain_entity_clusters(spark, data_dir))) == {
        ("account", "old", 1, None, "removed", True, False),
        ("client", "1", 1, 1, "unchanged", True, False),
        ("client", "2", 1, 2, "moved", True, False),
        ("account", "new", None, 3, "added", False, True),
        ("client", "3", 3, 3, "unchanged", False, True),
        ("client", "4", 4, 3, "moved", False, True),
        ("client", "5", 5, 5, "unchanged", False, False),
        ("account", "lone", None, 9, "moved", False, False),
        ("client", "9", None, 9, "added", False, False),
    }


def test_cluster_splits_when_shared_client_relocates(spark, tmp_path):
    west = {"city": "Kell", "phone": "2965550111"}
    east = {"postal": "90210", "name": "Qq"}
    data_dir = made_up.write_tables(
        tmp_path,
        crm_accounts=[made_up.account("west", **west), made_up.account("east", **east)],
        client_master=[
            made_up.client(1),
            made_up.client(2, **west),
            made_up.client(3, **east),
        ],
        client_extract_lines=[
            made_up.make_extract_line(1, made_up.client(1, state="S9"))
        ],
    )
    report = reclustering.maintain_entity_clusters(spark, data_dir)
    assert set(rows(report, "old_cluster_key", "is_split")) == {(1, True)}
    new_keys = dict(list(rows(report, "record_id", "new_cluster_key")))
    assert new_keys == {"1": 1, "2": 2, "west": 2, "3": 3, "east": 3}


def test_links_update_when_client_address_changes_and_reverts(spark, tmp_path):
    sources = {
        "crm_accounts": [made_up.account("A")],
        "client_master": [made_up.client(1), made_up.client(2, city="Kell")],
    }
    exports = [
        (made_up.client(1, state="BB"), {(1, "removed"), (2, "added")}),
        (made_up.client(2, city="KELL!"), set()),
        (made_up.client(1), {(1, "added"), (2, "removed")}),
    ]
    lines = []
    for day, (client_record, expected) in enumerate(exports):
        lines.append(made_up.make_extract_line(day, client_record, day))
        data_dir = made_up.write_tables(
            tmp_path / str(day), **sources, client_extract_lines=lines
        )
        changes = relinking.relink_changed_clients(
            spark, data_dir, f"{tmp_path}/output"
        )
        assert set(rows(changes, "client_key", "change")) == expected


def test_restart_resumes_uncommitted_batches(spark, odd_dir, empty_dir, tmp_path):
    assert batches.BatchedLinkage(spark, str(tmp_path)).run(
        odd_dir, 3, stop_after=2
    ) == [0, 1]
    # Simulate a crash after the second batch's files were written but before its _SUCCESS marker.
    next(tmp_path.glob("links/0000000001-*/_SUCCESS")).unlink()
    restarted_job = batches.BatchedLinkage(spark, str(tmp_path))
    assert restarted_job.run(empty_dir, n_batches=5) == [1, 2]
    assert restarted_job.run(odd_dir, 3) == []
    assert_equals_sql(restarted_job.links.read(), RESUME_LINKAGE, odd_dir)


def test_backfill_updates_only_audited_client_refs(spark, sample_dir, tmp_path):
    audit_df = matching.backfill_client_refs(spark, sample_dir, str(tmp_path))
    original_df = tables.ACCOUNTS.read(spark, sample_dir).distinct()
    repaired_df = read_snapshot(spark, tmp_path / "repaired_accounts")
    assert rows(repaired_df.drop("client_ref")) == rows(original_df.drop("client_ref"))
    changed_rows = rows(repaired_df.exceptAll(original_df), "account_id", "client_ref")
    assert changed_rows
    assert changed_rows == rows(audit_df, "account_id", "new_client_ref")


def test_invalid_crosswalk_is_not_published(spark, odd_dir, tmp_path, monkeypatch):
    published = matching.publish_crosswalk(spark, odd_dir, str(tmp_path), cutoff=5)
    assert set(
        rows(published.filter("status IN ('matched', 'ambiguous')"), "scores_sum")
    ) == {(5,)}
    error_cases = {
        "has 2 rows": published.union(published),
        "has 0 rows": published.limit(3),
    }
    for message, invalid_df in error_cases.items():
        monkeypatch.setattr(
            matching, "build_crosswalk", lambda *_, result=invalid_df: result
        )
        with pytest.raises(ValueError, match=message):
            matching.publish_crosswalk(spark, odd_dir, str(tmp_path))
    assert rows(read_snapshot(spark, tmp_path / "crosswalk")) == rows(published)
