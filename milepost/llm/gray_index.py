"""Hamming-distance self-join of 64-bit fingerprints using a hierarchical index in Gray code order.

Adjacent fingerprints in Gray order share most of their leading bits. The sorted fingerprints are
grouped level by level, and each node stores the bits common to all its descendants as a mask and a
pattern (Tang et al., 2015). A node pair is expanded only if the distance over those common bits is
within bounds; otherwise the whole pair of subtrees is pruned.

The index is built for ``max_distance + 1`` bit rotations, with the bits split into that many blocks.
A matching pair has fewer differing bits than blocks, so in some rotation its first ``n`` blocks differ
in fewer than ``n`` bits, for every ``n``. This bound prunes near the root with no false negatives.

Levels down to pages of 256 fingerprints are joined as Spark tables. Lower levels are traversed within tasks.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.components import EDGE_SCHEMA, build_spanning_forest
from milepost.llm.frames import with_row_index
from milepost.session import get_shuffle_partitions
from milepost.sources.scratch import materialize

FINGERPRINT_BITS = 64

_TABLE_FANOUT = 64
_PAGE_FANOUT = 4
_PAGE_DEPTH = 4
_PAGE_SIZE = _PAGE_FANOUT**_PAGE_DEPTH
_PAGE_PAIRS_PER_BATCH = 1024
_NODE_PAIRS_PER_BATCH = 2**15


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges that connect distinct ``fingerprint`` values into their near-duplicate components.

    Two values are connected if and only if a chain of pairs within ``max_distance`` joins them.
    Each task returns only a spanning forest of the pairs it finds.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"the distance must be from 0 to {FINGERPRINT_BITS - 1}")
    boundaries = [
        FINGERPRINT_BITS * block // (max_distance + 1)
        for block in range(max_distance + 2)
    ]
    # Prefix masks as signed integers: mask i covers the leading bits that may differ in at most i positions.
    leading = [-1 << (FINGERPRINT_BITS - boundary) for boundary in boundaries[1:]]
    num_fingerprints = fingerprints.count()
    pages = materialize(_build_pages(fingerprints, boundaries[:-1], num_fingerprints))
    pairs = _find_candidate_node_pairs(
        pages, -(-num_fingerprints // _PAGE_SIZE), leading
    )
    pairs = _join_pair_nodes(pairs, pages, "members")
    # Dense clusters are small but CPU-heavy, so set the partition count explicitly rather than by data size.
    pairs = pairs.repartition(
        get_shuffle_partitions(fingerprints.sparkSession), "rotation", "left", "right"
    )
    return pairs.mapInArrow(
        functools.partial(_search_pages, leading=leading), EDGE_SCHEMA
    ).distinct()


def _build_pages(
    fingerprints: DataFrame, rotations: list[int], num_fingerprints: int
) -> DataFrame:
    rotated = fingerprints.withColumn(
        "rotation", F.explode(F.lit(rotations))
    ).selectExpr(
        "rotation",
        f"shiftleft(fingerprint, rotation) | shiftrightunsigned(fingerprint, {FINGERPRINT_BITS} - rotation) AS pattern",
    )
    # Each bit of the Gray rank is the prefix XOR of the pattern, starting from the most significant bit.
    ranked = rotated.withColumn("rank", F.col("pattern"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", shift))
        )
    ranked = ranked.withColumn(
        "rank", F.col("rank").bitwiseXOR(-(2 ** (FINGERPRINT_BITS - 1)))
    )
    ordered = ranked.repartitionByRange("rotation", "rank").sortWithinPartitions(
        "rotation", "rank"
    )
    leaves = with_row_index(ordered.drop("rank"), "place").withColumn(
        "mask", F.lit(-1).cast("long")
    )
    page_id = F.expr(f"place % {max(num_fingerprints, 1)} div {_PAGE_SIZE}").alias(
        "node"
    )
    members = F.sort_array(F.collect_list(F.struct("place", "pattern")))["pattern"]
    return leaves.groupBy("rotation", page_id).agg(
        *_aggregate_shared_bits(), members.alias("members")
    )


def _aggregate_shared_bits() -> list[Column]:
    return [
        F.expr("bit_and(mask) & ~(bit_and(pattern) ^ bit_or(pattern))").alias("mask"),
        F.bit_and("pattern").alias("pattern"),
    ]


def _find_candidate_node_pairs(
    nodes: DataFrame, num_nodes: int, leading: list[int]
) -> DataFrame:
    """Return the pairs ``left <= right`` that survive pruning at a level with ``num_nodes`` nodes per rotation."""
    if num_nodes <= 1:
        return nodes.selectExpr("rotation", "node AS left", "node AS right")
    children = F.collect_list(F.struct("node", "mask", "pattern")).alias("children")
    parents = nodes.groupBy(
        "rotation", F.expr(f"node div {_TABLE_FANOUT}").alias("parent")
    )
    parents = parents.agg(*_aggregate_shared_bits(), children).withColumnRenamed(
        "parent", "node"
    )
    parent_pairs = _join_pair_nodes(
        _find_candidate_node_pairs(parents, -(-num_nodes // _TABLE_FANOUT), leading),
        parents,
        "children",
    )
    pairs = parent_pairs.withColumn("a", F.explode("left_children")).withColumn(
        "b", F.explode("right_children")
    )
    diff_bits = F.expr("(a.pattern ^ b.pattern) & a.mask & b.mask")
    prefix_checks = (
        F.bit_count(diff_bits.bitwiseAND(mask)) <= max_diffs
        for max_diffs, mask in enumerate(leading)
    )
    pairs = pairs.where("a.node <= b.node").where(
        functools.reduce(operator.and_, prefix_checks)
    )
    return pairs.selectExpr("rotation", "a.node AS left", "b.node AS right")


def _join_pair_nodes(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    for side in ("left", "right"):
        renamed = nodes.selectExpr(
            "rotation", f"node AS {side}", f"{column} AS {side}_{column}"
        )
        pairs = pairs.join(renamed, ["rotation", side])
    return pairs


def _search_pages(
    batches: Iterator[pa.RecordBatch], leading: list[int]
) -> Iterator[pa.RecordBatch]:
    prefix_masks = np.array(leading, np.int64).view(np.uint64)
    for batch in batches:
        for start in range(0, len(batch), _PAGE_PAIRS_PER_BATCH):
            pairs = batch[start : start + _PAGE_PAIRS_PER_BATCH]
            leaves = np.concatenate(
                [_pad_pages(pairs["left_members"]), _pad_pages(pairs["right_members"])]
            )
            left = np.arange(len(pairs))
            right = np.where(
                pairs["left"].to_numpy() == pairs["right"].to_numpy(),
                left,
                left + len(pairs),
            )
            rotations = np.tile(
                pairs["rotation"].to_numpy().astype(np.uint64), 2
            ).repeat(_PAGE_SIZE)
            fingerprints = (
                leaves >> rotations
                | leaves << (FINGERPRINT_BITS - rotations) % FINGERPRINT_BITS
            ).view(np.int64)
            for left_idx, right_idx in _descend(
                _build_level_masks(leaves), left, right, prefix_masks
            ):
                high, low = build_spanning_forest(
                    fingerprints[left_idx], fingerprints[right_idx]
                )
                yield pa.record_batch({"high": high, "low": low})


def _pad_pages(members: pa.ListArray) -> np.ndarray:
    """Concatenate the pages, padding short ones by repeating their last fingerprint."""
    offsets = members.offsets.to_numpy()
    index = np.minimum(
        offsets[:-1, None] + np.arange(_PAGE_SIZE), offsets[1:, None] - 1
    )
    return members.values.to_numpy()[index.ravel()].view(np.uint64)


def _build_level_masks(leaves: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return masks of each node's common one bits and common zero bits, per level from leaves to page children."""
    levels = [(leaves, ~leaves)]
    while len(levels) < _PAGE_DEPTH:
        levels.append(
            tuple(
                np.bitwise_and.reduce(bits.reshape(-1, _PAGE_FANOUT), 1)
                for bits in levels[-1]
            )
        )
    return levels


def _descend(
    levels: list, left: np.ndarray, right: np.ndarray, prefix_masks: np.ndarray
) -> Iterator[tuple]:
    """Yield the matching leaf pairs under the given node pairs, traversing depth-first to limit memory use."""
    if not levels:
        yield left[left != right], right[left != right]
        return
    ones, zeros = levels[-1]
    left_child, right_child = np.divmod(np.arange(_PAGE_FANOUT**2), _PAGE_FANOUT)
    for start in range(0, len(left), _NODE_PAIRS_PER_BATCH):
        batch = slice(start, start + _NODE_PAIRS_PER_BATCH)
        left_idx = (left[batch, None] * _PAGE_FANOUT + left_child).ravel()
        right_idx = (right[batch, None] * _PAGE_FANOUT + right_child).ravel()
        diff_bits = (
            ones[left_idx] & zeros[right_idx] | zeros[left_idx] & ones[right_idx]
        )
        is_candidate = left_idx <= right_idx
        for max_diffs, mask in enumerate(prefix_masks):
            is_candidate &= np.bitwise_count(diff_bits & mask) <= max_diffs
        yield from _descend(
            levels[:-1], left_idx[is_candidate], right_idx[is_candidate], prefix_masks
        )
