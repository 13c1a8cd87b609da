import random
from collections import defaultdict

from samefirm.operators import components
from samefirm.operators.components import (
    connected_components,
    sparsify_edges,
    sparsify_bipartite_edges,
)
from samefirm.plans.entities import entity_clusters
from tests import made_up
from tests.support import rows


def test_labels_chains_stars_and_loops_with_few_edges_per_task(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 10)
    chain = [(i, i + 1) for i in range(2000)]
    star = [(5000, i) for i in range(5001, 6000)]
    edges = chain + star + [(7000, 7000), (8000, 8001), (8001, 8000)]
    random.Random(0).shuffle(edges)
    nodes_by_component = defaultdict(set)
    labeled = connected_components(
        spark.createDataFrame(edges, "source int, target int")
    )
    for node, component in labeled.rows.collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(range(2001)),
        set(range(5000, 6000)),
        {7000},
        {8000, 8001},
    ]


def test_sparsify_edges_reduces_dense_component_to_star(spark):
    dense_edges_df = spark.range(0, 90_000, 1, 1).selectExpr(
        "id % 300 AS source", "300 + id div 300 target"
    )
    star_edges = sparsify_edges(dense_edges_df).collect()
    assert len(star_edges) == 599
    assert {node for edge in star_edges for node in edge} == set(range(600))


def test_clustering_is_transitive_across_alternating_links_and_matches(spark, tmp_path):
    accounts = [
        made_up.account(f"A{n}", f"C{n + 1}", state=f"S{n}") for n in range(300)
    ]
    clients = [made_up.client(1000 - n, f"C{n}", state=f"S{n}") for n in range(300)]
    data_dir = made_up.write_tables(
        tmp_path, crm_accounts=accounts, client_master=clients
    )
    clusters_df = entity_clusters(spark, data_dir)
    assert rows(clusters_df, "cluster_key", "cluster_size") == {(701, 600): 600}


def test_duplicates_on_both_sides_do_not_cause_join_explosion(spark, tmp_path):
    accounts = [made_up.account(f"A{n}", "C1") for n in range(30_000)]
    clients = [made_up.client(n, "C1") for n in range(30_000)]
    data_dir = made_up.write_tables(
        tmp_path, crm_accounts=accounts, client_master=clients
    )
    clusters_df = (
        entity_clusters(spark, data_dir).groupBy("cluster_key", "cluster_size").count()
    )
    assert list(rows(clusters_df)) == [(0, 60_000, 60_000)]


def test_sparsify_bipartite_edges_preserves_sides_and_components(spark):
    dense = [(source, -target) for source in range(1, 30) for target in range(1, 20)]
    chain = [(n + step, -n) for n in range(100, 140) for step in (0, 1)]
    edges_df = spark.createDataFrame(
        dense + chain + dense, "source int, target int"
    ).coalesce(1)
    sparse_df = sparsify_bipartite_edges(edges_df)
    assert rows(sparse_df.selectExpr("source > 0", "target < 0")) == {
        (True, True): 47 + 80
    }
    assert sorted(rows(connected_components(sparse_df).rows, "component").values()) == [
        48,
        81,
    ]
