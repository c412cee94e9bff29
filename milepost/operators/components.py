"""Connected-component labelling of grid cells, for components of any size and shape.

Each grid tile is first labelled independently, leaving only the edges between labels of neighbouring
tiles. These are resolved by alternating large-star and small-star steps (Kiveris et al., 2014), so the
number of iterations grows with the logarithm of a component's size rather than with its diameter.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.operators.lookup import join_lookup
from milepost.sources.scratch import materialize

TILE_SIDE = 64


def label_connected_cells(
    cells: DataFrame, axes: Sequence[str], tile_side: int = TILE_SIDE
) -> DataFrame:
    """Add a ``group`` struct with the coordinates of the minimum cell in each cell's connected component.

    Cells must be distinct. Two cells are adjacent if they differ by at most 1 on every axis.
    """
    labelled = materialize(_label_tiles(cells, axes, tile_side))
    border_labels = (
        labelled.where("_on_border")
        .groupBy(*axes)
        .agg(F.collect_set("group").alias("labels"))
    )
    edges = border_labels.select(
        F.explode("labels").alias("high"), F.array_min("labels").alias("low")
    )
    roots = build_star_forest(edges).select(
        F.col("high").alias("group"), F.col("low").alias("_root")
    )
    return join_lookup(labelled.where("_at_home"), roots, ["group"], "left").select(
        *cells.columns, F.coalesce("_root", "group").alias("group")
    )


def build_star_forest(edges: DataFrame) -> DataFrame:
    """Reduce edges with ``high >= low`` to one edge from each non-root node to its component's minimum node."""
    high, low = F.col("high"), F.col("low")
    edges = materialize(edges.where(high > low).distinct())
    while not _is_star_forest(edges):
        # Large-star: connect each node's larger neighbours to the minimum of the node and its neighbours.
        min_neighbours = edges.groupBy(high.alias("low")).agg(F.min(low).alias("least"))
        large_star = join_lookup(edges, min_neighbours, ["low"], "left").select(
            high, F.coalesce("least", low).alias("low")
        )
        large_star = materialize(large_star.distinct())
        # Small-star: connect each node and its smaller neighbours to the minimum among them.
        joined = join_lookup(
            large_star,
            large_star.groupBy(high).agg(F.min(low).alias("least")),
            ["high"],
        )
        new_high = F.when(low == F.col("least"), high).otherwise(low)
        edges = materialize(
            joined.select(
                new_high.alias("high"), F.col("least").alias("low")
            ).distinct()
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        ((F.max("is_high") == 1) & (F.count("*") > 1)).alias("unsettled")
    )
    return nodes.where("unsettled").isEmpty()


def _label_tiles(cells: DataFrame, axes: Sequence[str], tile_side: int) -> DataFrame:
    """Label the components within each tile. Tiles overlap by one cell, so adjacent cells always share a tile."""
    axes = list(axes)
    tile_cols = [f"_tile_{axis}" for axis in axes]
    root_cols = [f"_leader_{axis}" for axis in axes]
    tiled = cells
    for axis, tile_col in zip(axes, tile_cols):
        coord = F.col(axis)
        tiled = tiled.withColumn(
            tile_col,
            F.explode(
                F.sequence(F.floor((coord - 1) / tile_side), F.floor(coord / tile_side))
            ),
        )

    def label_tile(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values(axes, ignore_index=True)
        offsets = (
            tile[axes].to_numpy(np.int64)
            - tile[tile_cols].to_numpy(np.int64) * tile_side
        )
        root_idx = _find_component_roots(offsets, tile_side)
        return tile.drop(columns=tile_cols).assign(
            **{
                name: tile[axis].to_numpy()[root_idx]
                for name, axis in zip(root_cols, axes)
            },
            _at_home=(offsets < tile_side).all(axis=1),
            _on_border=(offsets % tile_side == 0).any(axis=1),
        )

    flags = {"_at_home": F.lit(True), "_on_border": F.lit(True)}
    schema = cells.withColumns(
        {**{name: F.col(axis) for name, axis in zip(root_cols, axes)}, **flags}
    ).schema
    group = F.struct(*(F.col(name).alias(axis) for name, axis in zip(root_cols, axes)))
    return (
        tiled.groupBy(tile_cols)
        .applyInPandas(label_tile, schema)
        .withColumn("group", group)
        .drop(*root_cols)
    )


def _find_component_roots(offsets: np.ndarray, tile_side: int) -> np.ndarray:
    """Return the index of the first cell in each cell's component. The tile's cells must be sorted."""
    n_cells, n_dims = offsets.shape
    strides = (tile_side + 2) ** np.arange(n_dims)[::-1]
    cell_keys = offsets @ strides
    deltas = np.array(list(itertools.product((-1, 0, 1), repeat=n_dims))) @ strides
    neighbour_keys = cell_keys[:, None] + deltas[deltas > 0]
    neighbour_idx = np.searchsorted(cell_keys, neighbour_keys).clip(max=n_cells - 1)
    has_neighbour = cell_keys[neighbour_idx] == neighbour_keys
    src = np.nonzero(has_neighbour)[0]
    dst = neighbour_idx[has_neighbour]

    parent = np.arange(n_cells)
    while (parent[src] != parent[dst]).any():
        np.minimum.at(
            parent,
            np.maximum(parent[src], parent[dst]),
            np.minimum(parent[src], parent[dst]),
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent
