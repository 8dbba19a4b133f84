"""Distributed connected components, computed without collecting edges to the driver."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightrate.llm.joins import compute_salt, salted_left_join
from nightrate.session import records_to_df
from nightrate.storage.scratch import (
    MaterializedResult,
    materialize,
    materialize_with_stats,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the component `label` of each `node` linked to another by an edge (`a`, `b`; long).

    Each iteration contracts the graph: every node maps to the minimum of itself and its neighbours
    under some ordering, and nodes with the same target are merged. With random orderings the graph
    shrinks by a constant fraction each time, so the iteration count is logarithmic in its size.
    Edges are salted to handle skew from high-degree nodes. Every iteration is materialized to
    shared storage, so losing an executor requires recomputing at most one iteration.
    """
    graph = materialize_with_stats(_normalise_edges(edges))
    contractions: list[MaterializedResult] = []
    while graph.n_rows:
        salted_edges = graph.rows.withColumn("salt", compute_salt("a", "b"))
        contraction = materialize_with_stats(
            _compute_contraction_targets(salted_edges, len(contractions))
        )
        for endpoint in "ab":
            targets = contraction.rows.select(
                F.col("node").alias(endpoint), "salt", "label"
            )
            salted_edges = (
                salted_edges.join(targets, [endpoint, "salt"])
                .drop(endpoint)
                .withColumnRenamed("label", endpoint)
            )
        previous_graph = graph
        graph = materialize_with_stats(_normalise_edges(salted_edges))
        previous_graph.discard()
        contractions.append(contraction)
    graph.discard()
    if not contractions:
        return records_to_df(edges.sparkSession, [], "node long, label long")

    mappings = [
        result.rows.filter("is_first").select("node", "label")
        for result in contractions
    ]
    labels, *earlier_mappings = reversed(mappings)
    for mapping in earlier_mappings:
        final_labels = labels.toDF("label", "final")
        joined_df = salted_left_join(
            mapping, final_labels, "label", compute_salt("node")
        )
        labels = joined_df.select("node", F.coalesce("final", "label").alias("label"))
    labels = materialize(labels)
    for contraction in contractions:
        contraction.discard()
    return labels


def compute_star_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce one task's edges to stars that link each node to its component's minimum node."""
    nodes, endpoints = np.unique(np.concatenate((a, b)), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = nodes != nodes[parent]
    return nodes[parent][is_leaf], nodes[is_leaf]


def _normalise_edges(edges: DataFrame) -> DataFrame:
    """Return deduplicated, undirected edges with self-loops removed."""
    undirected_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return undirected_edges.filter("a <> b").distinct()


def _compute_contraction_targets(salted_edges: DataFrame, iteration: int) -> DataFrame:
    """Return each node's contraction target, with one row per distinct salt among its edges."""

    def sort_key(col_name: str) -> Column:
        # Each ordering lasts two iterations, as the second collapses the stars left by the first.
        # The initial ordering is by node id, which suits the output of `compute_star_edges`.
        return (
            F.xxhash64(col_name, F.lit(iteration // 2))
            if iteration >= 2
            else F.col(col_name)
        )

    min_endpoint = F.when(sort_key("a") <= sort_key("b"), F.col("a")).otherwise(
        F.col("b")
    )
    min_label = F.min_by("label", sort_key("label"))
    node_window = Window.partitionBy("node")
    return (
        salted_edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            "salt",
            min_endpoint.alias("label"),
        )
        .groupBy("node", "salt")
        .agg(min_label.alias("label"))
        .withColumns(
            {
                "label": min_label.over(node_window),
                "is_first": F.col("salt") == F.min("salt").over(node_window),
            }
        )
    )
