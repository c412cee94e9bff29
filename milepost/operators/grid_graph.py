"""PageRank and shortest paths on graphs whose edges connect adjacent grid cells.

Both are fixed points of an update rule over a cell's eight neighbours. Running one Spark job per
iteration would take hundreds of jobs. Instead, each grid tile is loaded with a wide halo of
surrounding cells and solved in memory, so one shuffle propagates updates by at least the halo
width. A task never holds more cells than fit in a tile and its halo.

Edges have ``from_y``, ``from_x``, ``to_y``, ``to_x`` and a positive ``weight``, one row per pair.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.sources.scratch import materialize

TILE_SIDE = 64

_NEIGHBOUR_OFFSETS = [
    (dy, dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1) if (dy, dx) != (0, 0)
]
_WEIGHT_COLUMNS = [f"weight_{i}" for i in range(len(_NEIGHBOUR_OFFSETS))]
_CELL_KEYS = ["cell_y", "cell_x"]

# Maps (current values, neighbour values, edge weights) to new values. Missing neighbours and edges are NaN.
UpdateRule = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def page_rank(
    edges: DataFrame, damping: float, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Return the PageRank ``score`` of each cell in the graph. Dangling nodes teleport to any cell.

    Teleportation is uniform, so scores are proportional to the solution of x = 1 + damping * P'x.
    Solving this needs no global aggregate per iteration, only a final normalisation.
    """
    transition_prob = F.col("weight") / F.sum("weight").over(
        Window.partitionBy("from_y", "from_x")
    )
    cells = _cells(
        edges.withColumn("weight", transition_prob), owner="to", neighbour="from"
    )

    def update_scores(
        _: np.ndarray, neighbour_scores: np.ndarray, transition_probs: np.ndarray
    ) -> np.ndarray:
        return 1 + damping * np.nansum(neighbour_scores * transition_probs, axis=1)

    converged = _iterate_until_converged(
        cells.withColumn("value", F.lit(1.0)), update_scores, 1e-11, tile_side
    )
    return converged.select(
        *_CELL_KEYS,
        (F.col("value") / converged.agg(F.sum("value")).scalar()).alias("score"),
    )


def compute_shortest_path_costs(
    edges: DataFrame, is_goal: Column, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Return the shortest-path ``cost`` from each cell in the graph to any goal cell, or null if none is reachable."""
    cells = _cells(edges, owner="from", neighbour="to")

    def relax_edges(
        current_costs: np.ndarray, neighbour_costs: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        return np.fmin(current_costs, np.fmin.reduce(neighbour_costs + weights, axis=1))

    converged = _iterate_until_converged(
        cells.withColumn("value", F.when(is_goal, 0.0).otherwise(np.inf)),
        relax_edges,
        0,
        tile_side,
    )
    return converged.select(*_CELL_KEYS, F.nullif("value", F.lit(np.inf)).alias("cost"))


def _cells(edges: DataFrame, owner: str, neighbour: str) -> DataFrame:
    """Return one row per endpoint cell, with edge weights pivoted by direction onto the ``owner`` endpoint."""
    y, x, neighbour_y, neighbour_x = (
        F.col(f"{endpoint}_{axis}") for endpoint in (owner, neighbour) for axis in "yx"
    )
    endpoints = edges.select(
        (neighbour_y - y).alias("dy"),
        (neighbour_x - x).alias("dx"),
        F.stack(
            F.lit(2), y, x, F.col("weight"), neighbour_y, neighbour_x, F.lit(None)
        ).alias(*_CELL_KEYS, "owned"),
    )
    return endpoints.groupBy(_CELL_KEYS).agg(
        *(
            F.max(F.when((F.col("dy") == dy) & (F.col("dx") == dx), F.col("owned")))
            .cast("double")
            .alias(name)
            for name, (dy, dx) in zip(_WEIGHT_COLUMNS, _NEIGHBOUR_OFFSETS)
        )
    )


def _iterate_until_converged(
    cells: DataFrame, update_rule: UpdateRule, tolerance: float, tile_side: int
) -> DataFrame:
    """Apply a monotone update rule to ``value`` until no cell changes by more than the relative tolerance."""
    halo = max(tile_side // 2, 1)
    schema = cells.withColumn("changed", F.lit(True)).schema
    columns = cells.columns

    def solve_tile(key: tuple, tile: pd.DataFrame) -> pd.DataFrame:
        coords = tile[_CELL_KEYS].to_numpy(np.int64) - np.array(key) * tile_side + halo
        old_values = tile["value"].to_numpy()
        new_values = _solve_tile_fixed_point(
            coords,
            tile_side + 2 * halo,
            old_values,
            tile[_WEIGHT_COLUMNS].to_numpy(float),
            update_rule,
        )
        changed = ~np.isclose(new_values, old_values, rtol=tolerance, atol=0)
        in_tile = ((coords >= halo) & (coords < halo + tile_side)).all(axis=1)
        return tile[columns].assign(value=new_values, changed=changed)[in_tile]

    while True:
        for axis in _CELL_KEYS:
            tile_indices = F.sequence(
                F.floor((F.col(axis) - halo) / tile_side),
                F.floor((F.col(axis) + halo) / tile_side),
            )
            cells = cells.withColumn(f"tile_{axis}", F.explode(tile_indices))
        cells = materialize(
            cells.groupBy("tile_cell_y", "tile_cell_x").applyInPandas(
                solve_tile, schema
            )
        )
        if cells.where("changed").isEmpty():
            return cells


def _solve_tile_fixed_point(
    coords: np.ndarray,
    width: int,
    values: np.ndarray,
    weights: np.ndarray,
    update_rule: UpdateRule,
) -> np.ndarray:
    """Iterate a square tile to convergence. Boundary cells lack neighbours, so their values stay fixed."""
    index = np.full((width, width), -1)
    index[tuple(coords.T)] = np.arange(len(coords))
    interior = np.flatnonzero(((coords > 0) & (coords < width - 1)).all(axis=1))
    neighbour_coords = coords[interior, None, :] + np.array(_NEIGHBOUR_OFFSETS)
    neighbours = index[neighbour_coords[..., 0], neighbour_coords[..., 1]]
    weights = weights[interior]
    values = np.append(values, np.nan)
    while True:
        updated = update_rule(values[interior], values[neighbours], weights)
        if np.allclose(updated, values[interior], rtol=1e-14, atol=0):
            return values[:-1]
        values[interior] = updated
