"""Verify that streams match batch results regardless of ordering, batching, restarts or replays."""

import random
from pathlib import Path

import pytest

from samefirm.session import setting
from samefirm.sources import schemas, tables
from samefirm.sources.outputs import AppendTable
from samefirm.streaming import accounts, accounts_sql, reviews, reviews_sql
from tests import made_up
from tests.support import assert_equals_sql, rows

UPDATES = tables.ACCOUNT_UPDATES
STREAMING_JOBS = {
    accounts.stream_clean_accounts: (UPDATES, accounts_sql.STREAM_CLEAN_ACCOUNTS),
    accounts.stream_match_accounts: (UPDATES, accounts_sql.STREAM_MATCH_ACCOUNTS),
    accounts.stream_current_links: (UPDATES, accounts_sql.STREAM_CURRENT_LINKS),
    accounts.stream_daily_match_rate: (UPDATES, accounts_sql.STREAM_DAILY_MATCH_RATE),
    reviews.stream_review_quality: (
        tables.REVIEW_PAIRS,
        reviews_sql.STREAM_REVIEW_QUALITY,
    ),
}


def write_input_batch(
    data_dir: Path, source: tables.SourceTable, records: list[dict]
) -> None:
    input_dir = Path(source.location(data_dir))
    input_dir.mkdir(parents=True, exist_ok=True)
    made_up.write_table(
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet", source, records
    )


@pytest.mark.parametrize("job", STREAMING_JOBS, ids=lambda job: job.__name__)
def test_restart_after_crash_preserves_exactly_once_output(spark, tmp_path, job):
    (source, expected_sql), data = STREAMING_JOBS[job], made_up.make_edge_case_tables()
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    feed = data[source.name]
    random.Random(5).shuffle(feed)
    write_input_batch(data_dir, tables.CLIENTS, data[tables.CLIENTS.name])
    write_input_batch(data_dir, source, feed[0::3])
    write_input_batch(data_dir, source, feed[1::3])
    job(spark, str(data_dir), str(output_dir), files_per_batch=1)

    # Simulate a crash after the second micro-batch was written but before its checkpoint commit.
    (commits_dir,) = output_dir.glob("*/_checkpoint/commits")
    (commits_dir / "1").unlink()
    (commits_dir / ".1.crc").unlink(missing_ok=True)
    write_input_batch(data_dir, source, feed[2::3])
    result_df = job(spark, str(data_dir), str(output_dir), files_per_batch=1)
    assert (commits_dir / "2").exists()
    assert_equals_sql(result_df, expected_sql, str(data_dir))


def test_late_update_does_not_restore_deleted_account(spark, tmp_path):
    write_input_batch(tmp_path, tables.CLIENTS, [made_up.client(1)])
    steps = [
        (made_up.update(1, "A", hour=1), [("A", 1, 1, 5.0)]),
        (made_up.update(3, "A", hour=3, is_deleted=True), []),
        (made_up.update(2, "A", hour=2), []),
    ]
    for update, expected_links in steps:
        write_input_batch(tmp_path, UPDATES, [update])
        current_links = accounts.stream_current_links(
            spark, str(tmp_path), f"{tmp_path}/output"
        )
        assert list(rows(current_links)) == expected_links


def test_redelivered_updates_are_deduplicated(spark, tmp_path):
    first = made_up.update(2**60, "A", hour=0)
    second = made_up.update(2**60 + 1, "A", hour=1)
    write_input_batch(tmp_path, UPDATES, [first] * 25_000 + [second, first])
    cleaned_df = accounts.stream_clean_accounts(spark, str(tmp_path))
    assert rows(cleaned_df, "update_id") == {(2**60,): 1, (2**60 + 1,): 1}


def test_incomplete_updates_are_quarantined_with_raw_values(spark, odd_dir, tmp_path):
    cleaned_df = accounts.stream_clean_accounts(spark, odd_dir, str(tmp_path))
    incomplete_df = cleaned_df.filter("status = 'incomplete'")
    raw_df = (
        UPDATES.read(spark, odd_dir)
        .distinct()
        .join(incomplete_df, "update_id", "left_semi")
    )
    quarantined_df = AppendTable(spark, f"{tmp_path}/quarantine/updates").read()
    assert rows(raw_df)
    assert rows(quarantined_df, *schemas.ACCOUNT_UPDATES.names) == rows(raw_df)


def test_stream_starts_with_empty_source_and_persists_state_to_disk(spark, tmp_path):
    Path(UPDATES.location(tmp_path)).mkdir()
    assert accounts.stream_clean_accounts(
        spark, str(tmp_path), f"{tmp_path}/output"
    ).isEmpty()
    write_input_batch(tmp_path, UPDATES, [made_up.update(1, "A", hour=0)])
    assert (
        accounts.stream_clean_accounts(
            spark, str(tmp_path), f"{tmp_path}/output"
        ).count()
        == 1
    )
    assert list(tmp_path.glob("output/*/_checkpoint/state/**/*.changelog"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_daily_metrics_use_utc_regardless_of_session_time_zone(spark, odd_dir):
    with setting(spark, "spark.sql.session.timeZone", "Pacific/Auckland"):
        metrics_df = reviews.stream_review_quality(spark, odd_dir)
    assert_equals_sql(metrics_df, reviews_sql.STREAM_REVIEW_QUALITY, odd_dir)
