"""Road graph inferred from telemetry: grid cells of about a kilometre, linked by observed vehicle movements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.clock import HOUR, MINUTE, period_index, seconds_between
from milepost.functions.columns import present
from milepost.functions.geo import (
    cell_centre,
    grid_cell_columns,
    distance_km,
    filter_valid_positions,
)
from milepost.functions.road import (
    DESTINATION,
    SPEED,
    Destination,
    Range,
    has_valid_speeds,
    is_heavy_traffic,
)
from milepost.operators.components import label_connected_cells
from milepost.operators.grid_graph import compute_shortest_path_costs, page_rank
from milepost.plans.inputs import build_located_timelines
from milepost.sources.scratch import materialize
from milepost.sources.tables import read_table

CELLS_PER_DEGREE = 64
MAX_MOVE_S = 120
DAMPING = 0.85
DRIVING_SPEED_RANGE = Range(1, SPEED.high)
JAM_PERIOD_S = 15 * MINUTE

_CELL_KEYS = ["cell_y", "cell_x"]


def build_road_links(gps: DataFrame) -> DataFrame:
    """Build directed edges from device movements between adjacent cells, with ``moves`` and ``mean_speed``."""
    transitions = (
        build_located_timelines(
            gps, "coordinates", *grid_cell_columns(CELLS_PER_DEGREE), "speed"
        )
        .with_neighbours(*_CELL_KEYS)
        .rows
    )
    cell_distance = F.greatest(
        *(F.abs(F.col(axis) - F.col(f"previous.{axis}")) for axis in _CELL_KEYS)
    )
    return (
        transitions.where(
            (cell_distance == 1)
            & (seconds_between("previous.event_ts", "event_ts") <= MAX_MOVE_S)
        )
        .groupBy(
            F.col("previous.cell_y").alias("from_y"),
            F.col("previous.cell_x").alias("from_x"),
            F.col("cell_y").alias("to_y"),
            F.col("cell_x").alias("to_x"),
        )
        .agg(F.count("*").alias("moves"), F.avg("speed").alias("mean_speed"))
    )


def compute_flow_ranks(gps: DataFrame) -> DataFrame:
    """Compute each road cell's inbound and outbound move counts and its PageRank, weighted by move count."""
    links = materialize(build_road_links(gps).drop("mean_speed"))
    endpoints = links.selectExpr(
        "stack(2, to_y, to_x, moves, 0L, from_y, from_x, 0L, moves)"
    ).toDF(*_CELL_KEYS, "in", "out")
    move_counts = endpoints.groupBy(_CELL_KEYS).agg(
        F.sum("in").alias("moves_in"), F.sum("out").alias("moves_out")
    )
    return move_counts.join(
        page_rank(links.withColumnRenamed("moves", "weight"), DAMPING), _CELL_KEYS
    )


def road_cell_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank road cells by their PageRank in the graph of observed vehicle flow."""
    return compute_flow_ranks(read_table(spark, data_dir, "gps_records"))


def compute_driving_times(
    gps: DataFrame, destination: Destination = DESTINATION
) -> DataFrame:
    """Compute the shortest travel time in seconds from each road cell to the destination, using mean link speeds."""
    link_km = distance_km(
        *(
            cell_centre(CELLS_PER_DEGREE, f"{endpoint}_y", f"{endpoint}_x")
            for endpoint in ("from", "to")
        )
    )
    links = build_road_links(gps.where(DRIVING_SPEED_RANGE.holds("speed"))).withColumn(
        "weight", link_km / F.col("mean_speed") * HOUR
    )
    return compute_shortest_path_costs(
        links, destination.holds(cell_centre(CELLS_PER_DEGREE))
    ).withColumnRenamed("cost", "travel_s")


def fastest_time_to_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time from every road cell to the destination, using only observed links."""
    return compute_driving_times(read_table(spark, data_dir, "gps_records"))


def find_jam_regions(traffic: DataFrame) -> DataFrame:
    """Return one row per connected component of jammed blocks that are adjacent in space and time.

    A block is one grid cell during one 15-minute period.
    """
    axes = ["period", *_CELL_KEYS]
    readings = filter_valid_positions(
        traffic.where(present("event_ts") & has_valid_speeds()), "location"
    ).select(
        "record_id",
        period_index("event_ts", JAM_PERIOD_S).alias("period"),
        *grid_cell_columns(CELLS_PER_DEGREE),
        is_heavy_traffic().alias("heavy"),
    )
    blocks = (
        readings.distinct()
        .groupBy(axes)
        .agg(F.count("*").alias("readings"), F.count_if("heavy").alias("heavy"))
    )
    jammed_blocks = blocks.where(F.col("heavy") * 2 > F.col("readings")).drop("heavy")
    return (
        label_connected_cells(jammed_blocks, axes)
        .groupBy(
            F.timestamp_seconds(F.col("group.period") * JAM_PERIOD_S).alias("start_ts"),
            F.col("group.cell_y").alias("first_y"),
            F.col("group.cell_x").alias("first_x"),
        )
        .agg(
            F.timestamp_seconds((F.max("period") + 1) * JAM_PERIOD_S).alias("end_ts"),
            F.count("*").alias("blocks"),
            F.count_distinct(*_CELL_KEYS).alias("cells"),
            F.sum("readings").alias("readings"),
        )
    )


def congestion_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster congestion across space and time, and report each cluster as one event."""
    return find_jam_regions(read_table(spark, data_dir, "traffic_records"))
