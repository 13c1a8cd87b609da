"""Connected components by iterative graph contraction.

Each task computes the local components of its partition. Every node then takes one of its
candidate labels, and the graph is contracted by replacing nodes with their labels. Labels are
chosen by a reseeded hash in each iteration, so even a long chain shrinks by a constant factor each
time (Bögeholz et al., 2020), and a high-degree node's edges never need to share a task.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samefirm.operators.skew import skewed_join
from samefirm.sources.workspace import Lookup, release_staged, stage

# More edges per task means fewer iterations.
EDGES_PER_TASK = 250_000
# With Spark's default Arrow batch size, a task holds at most a million edges at a time.
_BATCHES_AT_ONCE = 100


def connected_components(edges: DataFrame) -> Lookup:
    """Map each ``node`` in the undirected ``source``/``target`` edges to its ``component``.

    A component's ID is the ID of an arbitrary member node.
    """
    edges = stage(edges.select("source", "target"))
    levels: list[Lookup] = []
    while (n_edges := edges.count()) or not levels:
        coalesced_df = edges.coalesce(n_edges // EDGES_PER_TASK + 1)
        labels = Lookup(_choose_labels(coalesced_df, seed=len(levels)))
        contracted_df = _relabel(_relabel(edges, "source", labels), "target", labels)
        remaining_df = stage(
            contracted_df.filter("source != target")
            .selectExpr(
                "least(source, target) AS source", "greatest(source, target) AS target"
            )
            .distinct()
        )
        release_staged(edges)
        edges = remaining_df
        levels.append(labels)
    release_staged(edges)

    components = levels.pop()
    for level in reversed(levels):
        resolved_df = _relabel(level.rows.toDF("start", "end"), "end", components)
        previous = components
        components = Lookup(resolved_df.toDF("node", "component"))
        release_staged(previous.rows, level.rows)
    return components


def sparsify_edges(edges: DataFrame) -> DataFrame:
    """Reduce dense subgraphs to stars without a shuffle, preserving connectivity."""
    return _offers(edges, seed=0).filter("node != component").toDF("source", "target")


def sparsify_bipartite_edges(edges: DataFrame) -> DataFrame:
    """Like ``sparsify_edges``, but keep sources and targets as separate bipartite node sets."""
    endpoints_df = edges.select("source", "target")
    return endpoints_df.mapInArrow(_reduce_to_double_stars, endpoints_df.schema)


def _reduce_to_double_stars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep one edge per component and connect all other nodes to its opposite-side endpoint."""
    while chunk := list(islice(batches, _BATCHES_AT_ONCE)):
        encoded = [
            c.combine_chunks().dictionary_encode() for c in pa.Table.from_batches(chunk)
        ]
        source, target = (column.indices.to_numpy() for column in encoded)
        sources, targets = (column.dictionary for column in encoded)
        roots = _find_component_roots(
            len(sources) + len(targets), source, target + len(sources)
        )
        # Sources have the lowest indices, so every root is a source node.
        source_root, target_root = np.split(roots, [len(sources)])
        hub = np.empty(len(sources), np.int64)
        hub[source_root[source]] = target
        leaves = np.flatnonzero(hub[target_root] != np.arange(len(targets)))
        yield pa.record_batch(
            {
                "source": sources.take(
                    np.append(np.arange(len(sources)), target_root[leaves])
                ),
                "target": targets.take(np.append(hub[source_root], leaves)),
            }
        )


def _relabel(df: DataFrame, column: str, labels: Lookup) -> DataFrame:
    joined_df = skewed_join(df, labels.renamed("node", column), [column], "left")
    return joined_df.withColumn(column, F.coalesce("component", column)).select(
        *df.columns
    )


def _choose_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the lowest-hash node across its task-local components."""
    min_label = F.min_by("component", F.xxhash64(F.lit(seed), "component"))
    return _offers(edges, seed).groupBy("node").agg(min_label.alias("component"))


def _offers(edges: DataFrame, seed: int) -> DataFrame:
    df = edges.select("source", "target")
    ranks = [
        F.xxhash64(F.lit(seed), column).alias(f"{column}_rank") for column in df.columns
    ]
    return df.select("*", *ranks).mapInArrow(
        _propose_labels, df.toDF("node", "component").schema
    )


def _propose_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_AT_ONCE)):
        source, target, source_rank, target_rank = pa.Table.from_batches(chunk).columns
        endpoints = pa.concat_arrays(source.chunks + target.chunks).dictionary_encode()
        node_indices = endpoints.indices.to_numpy()
        rank = np.empty(len(endpoints.dictionary), np.int64)
        rank[node_indices] = np.concatenate(
            [source_rank.to_numpy(), target_rank.to_numpy()]
        )
        by_rank = np.argsort(rank)
        nodes = endpoints.dictionary.take(by_rank)
        roots = _find_component_roots(
            len(nodes), *np.split(np.argsort(by_rank)[node_indices], 2)
        )
        yield pa.RecordBatch.from_pydict(
            {"node": nodes, "component": nodes.take(roots)}
        )


def _find_component_roots(
    n_nodes: int, source: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Return the lowest index in each node's component, using union-find with pointer jumping."""
    parent = np.arange(n_nodes)
    while len(source):
        np.minimum.at(parent, np.maximum(source, target), np.minimum(source, target))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        source, target = parent[source], parent[target]
        source, target = source[source != target], target[source != target]
    return parent
