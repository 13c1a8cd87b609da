"""Check the shuffle and write amplification of jobs when broadcast joins are disabled."""

import pytest

from samefirm.plans import companies, entities, labeled, reclustering
from samefirm.plans.entities_sql import GOLDEN_RECORDS
from tests import made_up
from tests.support import assert_equals_sql, measure_io_bytes, physical_plan

N_FIRMS, N_WORDS = 300, 100
NAME_BYTES = 2 * N_FIRMS * N_WORDS * 13


@pytest.fixture(scope="module")
def long_names_dir(tmp_path_factory):
    tables = made_up.make_linked_company_tables(N_FIRMS, N_WORDS)
    return made_up.write_tables(tmp_path_factory.mktemp("long_names"), **tables)


@pytest.fixture
def times_moved(spark, long_names_dir, without_broadcasts):
    return (
        lambda job: measure_io_bytes(spark, lambda: job(spark, long_names_dir))
        / NAME_BYTES
    )


def test_cluster_maintenance_io_amplification_is_bounded(times_moved):
    assert times_moved(reclustering.maintain_entity_clusters) < 6


def test_golden_records_io_amplification_is_bounded(times_moved):
    assert times_moved(entities.golden_records) < 6


def test_golden_records_for_large_clusters_match_reference_sql(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(entities, "HUGE_FIRM", 2)
    assert_equals_sql(entities.golden_records(spark, odd_dir), GOLDEN_RECORDS, odd_dir)


def test_staged_linked_records_are_read_without_recomputing_join(
    spark, odd_dir, without_broadcasts
):
    for staged_df in labeled.stage_linked_records(
        *companies.stage_valid_records(spark, odd_dir)
    ):
        assert "Exchange" not in physical_plan(staged_df) and not staged_df.isEmpty()


def test_clustering_io_amplification_is_bounded(times_moved):
    assert times_moved(entities.entity_clusters) < 3.75
