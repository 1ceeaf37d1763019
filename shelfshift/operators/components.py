"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from shelfshift.operators.joins import lookup_join
from shelfshift.session import checkpoint, measured, scratch_table

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Assign a ``component`` label to every ``node`` linked to another by the edges ``(a, b)``.

    The label is one of the component's nodes. Each pass merges every node into its neighbour with
    the lowest hash, which shrinks any graph, including long chains, by a constant factor. Once at
    most ``edges_per_task`` edges remain, a single task labels the rest.
    """
    edges, edge_count = measured(checkpoint, _normalize_edges(edges), count("*"))
    merges = []
    while edge_count > edges_per_task:
        # Reuse each seed for two passes, which is enough to collapse a star graph of any size.
        merges.append(checkpoint(_find_min_neighbours(edges, seed=len(merges) // 2)))
        contracted = _relabel(_relabel(edges, "a", merges[-1]), "b", merges[-1])
        edges, edge_count = measured(
            scratch_table, _normalize_edges(contracted), count("*")
        )

    labels = _label_remaining_components(edges)
    for merge in reversed(merges):
        labels = scratch_table(_relabel(merge, "component", labels))
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    undirected = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return undirected.distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        return xxhash64(lit(seed), column)

    min_endpoint = when(hash_node("a") <= hash_node("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("component")
    )
    return candidates.groupBy("node").agg(
        min_by("component", hash_node("component")).alias("component")
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its label, leaving unlabelled nodes unchanged."""
    joined = lookup_join(df, labels.toDF("node", "_label"), {column: "node"})
    return joined.withColumn(column, coalesce("_label", column)).drop("_label")


def _label_remaining_components(edges: DataFrame) -> DataFrame:
    def label_components(block: pd.DataFrame) -> pd.DataFrame:
        nodes, endpoints = np.unique(
            block[["a", "b"]].to_numpy().ravel(), return_inverse=True
        )
        a, b = endpoints[0::2], endpoints[1::2]
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        return pd.DataFrame({"node": nodes, "component": nodes[root]})

    single_group = edges.withColumn("block", lit(0)).groupBy("block")
    return single_group.applyInPandas(label_components, "node bigint, component bigint")
