"""Connected components of the near-duplicate graph.

Edges are ``(high, low)`` pairs of node ids. They are contracted by alternating small-star
and large-star steps (Kiveris et al., 2014). The small-star step also merges any other connected
edges that are co-located in a task, which eliminates most iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.arrays import rebatch_by_key
from milepost.sources.scratch import materialize

EDGE_SCHEMA = "high long, low long"

_EDGES_PER_BATCH = 1_000_000


def with_component_id(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each node's component. Expects one row per ``node``.

    The right side of both joins is materialized so that Spark can split a skewed component across tasks.
    """
    roots = _contract_to_stars(edges).select(F.col("high").alias("node"), "low")
    nodes_with_root = nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("low", "node")
    )
    component_ids = materialize(
        nodes_with_root.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    return nodes_with_root.join(component_ids, "root").select(
        *nodes.columns, "component_id"
    )


def build_spanning_forest(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest with one edge from each non-root node to the minimum node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    parent = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    is_child = parent != np.arange(len(nodes))
    return nodes[is_child], nodes[parent[is_child]]


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    while True:
        edges = materialize(
            edges.repartition("high")
            .sortWithinPartitions("high")
            .mapInArrow(_contract_partition, EDGE_SCHEMA)
        )
        endpoints = edges.select(
            F.posexplode(F.array("low", "high")).alias("is_high", "node")
        )
        node_stats = endpoints.groupBy("node").agg(
            F.max("is_high").alias("is_high"), F.count("*").alias("links")
        )
        if node_stats.where("is_high = 1 AND links > 1").isEmpty():
            return edges
        min_neighbours = materialize(
            edges.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("least"))
        )
        edges = edges.join(min_neighbours, "low", "left").select(
            "high", F.coalesce("least", "low").alias("low")
        )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in rebatch_by_key(batches, "high", _EDGES_PER_BATCH):
        high, low = build_spanning_forest(
            edges["high"].to_numpy(), edges["low"].to_numpy()
        )
        yield pa.record_batch({"high": high, "low": low})
