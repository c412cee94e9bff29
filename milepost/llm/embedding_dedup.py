"""Near-duplicate embedding detection: join vectors on shared spherical-cap filters, then verify cosine similarity.

Identical vectors are deduplicated first, and a vector is shuffled only to filters it shares with another.
A skewed filter is split into blocks, and each pair of blocks forms a tile. Pairs are never materialized
as rows: each tile returns per-vector link counts and a spanning forest. To avoid double counting, a pair
is counted only in the first filter that both vectors pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.arrays import changes, rebatch_by_key
from milepost.llm.components import build_spanning_forest, with_component_id
from milepost.llm.product_codes import (
    WIDTH_STEP,
    CodeShape,
    ProductCodes,
    normalize_rows,
)
from milepost.session import get_shuffle_partitions
from milepost.sources.scratch import materialize

MIN_COSINE = 0.98
RECALL = 0.995
BLOCK_VECTORS = 512

_VECTORS_PER_BATCH = 1024
_MEMBERS_PER_BATCH = 8192
_FILTER_KEYS = ["label", "dimensions", "filter"]


def group_similar_embeddings(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
    seed: int = 0,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Cluster near-duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    The input needs ``vec_id``, ``embedding`` and ``label``. Vectors with the same label and dimension are
    linked if their double-precision cosine similarity is at least ``min_cosine``. ``recall`` is the
    approximate fraction of pairs found at that threshold; it is higher for more similar pairs.
    ``component_id`` is the minimum id in the connected component, and that vector is marked ``kept``.

    Rows with a null label are never linked, nor are vectors that are null, empty, all zero or contain a
    null or non-finite value. Duplicate rows count as separate vectors. A null id becomes the component id
    only if the component has no other id. Empty input yields empty output, and other columns are ignored.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError(
            "the cosine must be above 0 and at most 1, and the recall between 0 and 1"
        )
    is_usable = """label IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> abs(double(x)) < double('Infinity'))"""
    flagged = vectors.selectExpr(
        "vec_id", "label", "embedding", f"nvl({is_usable}, false) AS usable"
    )
    deduplicated = flagged.where("usable").groupBy("label", "embedding")
    deduplicated = deduplicated.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    deduplicated = deduplicated.withColumn("dimensions", F.size("embedding"))
    nodes = materialize(
        deduplicated.withColumn("node", F.monotonically_increasing_id())
    )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _verify_tiles(batch, min_cosine)
            for batch in rebatch_by_key(batches, "tile", _MEMBERS_PER_BATCH)
        )

    tiles = _build_tiles(
        nodes, _assign_filters(nodes, min_cosine, recall, seed), block_vectors
    )
    matches = materialize(
        tiles.mapInArrow(verify_batches, "node long, links long, leader long")
    )
    edges = (
        matches.where("node != leader")
        .selectExpr("node AS high", "leader AS low")
        .distinct()
    )
    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    components = materialize(
        with_component_id(nodes, edges).join(degrees, "node", "left")
    )
    clustered = flagged.where("usable").join(components, ["label", "embedding"])
    clustered = clustered.selectExpr(
        "vec_id", "nvl(links, 0) + copies - 1 AS n_links", "component_id"
    )
    unusable = flagged.where("NOT usable").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return clustered.union(unusable).withColumn(
        "kept", F.expr("vec_id <=> component_id")
    )


def _assign_filters(
    nodes: DataFrame, min_cosine: float, recall: float, seed: int
) -> Column:
    """Return an array column with the ids of the filters that each ``embedding`` passes."""
    width = (F.ceil(F.col("dimensions") / WIDTH_STEP) * WIDTH_STEP).alias("width")
    shapes = [
        CodeShape.for_vectors(count, size, seed)
        for size, count in nodes.groupBy(width).count().collect()
    ]
    thresholds = [
        ProductCodes(shape).threshold_for(min_cosine, recall) for shape in shapes
    ]

    @F.arrow_udf("array<long>")
    def decode_filters(embeddings: pa.Array) -> pa.Array:
        lengths = embeddings.value_lengths().to_numpy()
        filter_lists = [None] * len(embeddings)
        for shape, threshold in zip(shapes, thresholds):
            shape_lengths = np.unique(
                lengths[(lengths > shape.width - WIDTH_STEP) & (lengths <= shape.width)]
            )
            codes = ProductCodes(shape) if len(shape_lengths) else None
            for indices in (
                np.flatnonzero(lengths == length) for length in shape_lengths
            ):
                for batch in np.split(
                    indices, range(_VECTORS_PER_BATCH, len(indices), _VECTORS_PER_BATCH)
                ):
                    rows, filters = codes.list_decode(
                        _to_normalized_matrix(embeddings.take(batch)), threshold
                    )
                    for index, row_filters in zip(
                        batch,
                        np.split(filters, np.searchsorted(rows, range(1, len(batch)))),
                    ):
                        filter_lists[index] = row_filters
        return pa.array(filter_lists, pa.list_(pa.int64()))

    return decode_filters("embedding")


def _build_tiles(nodes: DataFrame, filters: Column, block_vectors: int) -> DataFrame:
    """Assign nodes to tiles, partitioned and sorted by ``tile``.

    ``side`` is 0 when a block is compared with itself; otherwise -1 or 1 identifies the node's block.
    """
    assignments = materialize(
        nodes.select(
            "node", "label", "dimensions", F.explode_outer(filters).alias("filter")
        )
    )
    shared_filters = (
        assignments.dropna().groupBy(*_FILTER_KEYS).count().where("count > 1")
    )
    shared_filters = materialize(
        shared_filters.select(
            *_FILTER_KEYS, F.ceil(F.col("count") / block_vectors).alias("blocks")
        )
    )
    node_filters = F.sort_array(F.collect_list(F.struct("filter", "blocks"))).alias(
        "meetings"
    )
    members = nodes.join(
        assignments.join(shared_filters, _FILTER_KEYS)
        .groupBy("node")
        .agg(node_filters),
        "node",
    )
    members = members.selectExpr(
        "*", "posexplode(meetings) AS (earlier, meeting)"
    ).selectExpr("*", "meeting.filter", "pmod(xxhash64(node), meeting.blocks) AS own")
    members = members.selectExpr(
        "*", "explode(sequence(0, meeting.blocks - 1)) AS other"
    ).selectExpr(
        f"xxhash64({', '.join(_FILTER_KEYS)}, least(own, other), greatest(own, other)) AS tile",
        "filter",
        "int(signum(own - other)) AS side",
        "node",
        "copies",
        "embedding",
        "slice(meetings.filter, 1, earlier) AS earlier_filters",
    )
    # Dense tiles are small but CPU-heavy, so set the partition count explicitly rather than by data size.
    return members.repartition(
        get_shuffle_partitions(nodes.sparkSession), "tile"
    ).sortWithinPartitions("tile", "filter")


def _verify_tiles(members: pa.RecordBatch, min_cosine: float) -> pa.RecordBatch:
    """Return the link count and minimum reachable node id for each node with links in these tiles."""
    nodes, node_idx = np.unique(members["node"].to_numpy(), return_inverse=True)
    side = members["side"].to_numpy()
    copies = members["copies"].to_numpy()
    degrees = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    starts = np.flatnonzero(
        changes(members["tile"].to_numpy(), members["filter"].to_numpy())
    )
    for start, end in zip(starts, [*starts[1:], len(members)]):
        left, right = start + _find_similar_pairs(
            members[start:end], side[start:end], min_cosine
        )
        if len(left):
            np.add.at(degrees, node_idx[left], copies[right])
            np.add.at(degrees, node_idx[right], copies[left])
            high, low = build_spanning_forest(
                roots[node_idx[left]], roots[node_idx[right]]
            )
            roots[high] = low
            roots = roots[roots]
    return pa.record_batch(
        {"node": nodes, "links": degrees, "leader": nodes[roots]}
    ).filter(degrees > 0)


def _find_similar_pairs(
    tile: pa.RecordBatch, side: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Return the row indices of pairs in a tile that meet ``min_cosine`` and share no earlier filter."""
    left = np.flatnonzero(side <= 0)
    right = np.flatnonzero(side >= 0)
    vectors = _to_normalized_matrix(tile["embedding"])
    is_match = vectors[left] @ vectors[right].T >= min_cosine
    if not side[0]:
        is_match = np.triu(is_match, 1)
    if is_match.any():
        earlier_filters = tile["earlier_filters"]
        filters, filter_idx = np.unique(
            earlier_filters.flatten().to_numpy(), return_inverse=True
        )
        membership = np.zeros((len(tile), len(filters)), np.float32)
        membership[
            np.repeat(np.arange(len(tile)), earlier_filters.value_lengths().to_numpy()),
            filter_idx,
        ] = 1
        is_match &= membership[left] @ membership[right].T == 0
    left_idx, right_idx = np.nonzero(is_match)
    return np.stack([left[left_idx], right[right_idx]])


def _to_normalized_matrix(embeddings: pa.ListArray) -> np.ndarray:
    return normalize_rows(
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
