"""Mine frequent routes: contiguous camera sequences shared by many trips.

Each camera passing is a row that stores the route starting there. Routes double in length while
they remain frequent, so the number of iterations is logarithmic in the length of the longest
frequent route, and there is no need to collect a whole trip into one row.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.clock import seconds_between
from milepost.functions.columns import present
from milepost.operators.folds import count_of
from milepost.operators.lookup import join_lookup
from milepost.plans.fleet.trips import TRIP_PAUSE_S
from milepost.plans.inputs import build_device_timelines, union_all
from milepost.sources.scratch import materialize
from milepost.sources.tables import read_table

MIN_CAMERAS = 3
# Minimum support: a frequent route occurs in at least MIN_TRIPS trips and 1 / MIN_SUPPORT_DIVISOR of all trips.
MIN_TRIPS = 2
MIN_SUPPORT_DIVISOR = 500

_PASSING_KEYS = ["device_id", "trip_no", "step"]


def extract_camera_passings(traffic: DataFrame) -> DataFrame:
    """Return each device's trip starts and camera changes, numbered by ``trip_no`` and ``step``."""
    readings = build_device_timelines(
        traffic.where(present("camera_id")), "camera_id"
    ).with_neighbours("camera_id")
    is_trip_start = F.coalesce(
        seconds_between("previous.event_ts", "event_ts") > TRIP_PAUSE_S, F.lit(True)
    )
    passings = readings.transform(
        lambda df: df.where(is_trip_start | F.expr("camera_id != previous.camera_id"))
    )
    numbered = passings.with_totals(
        so_far={"trip_no": count_of(is_trip_start), "step": count_of()}
    )
    return numbered.rows.select(*_PASSING_KEYS, "camera_id")


def mine_closed_routes(passings: DataFrame) -> DataFrame:
    """Return closed frequent routes: those not contained in a longer route with the same support (trip count)."""
    candidates = materialize(
        passings.select(*_PASSING_KEYS, F.array("camera_id").alias("route"))
    )
    min_support = max(
        MIN_TRIPS,
        math.ceil(
            candidates.select("device_id", "trip_no").distinct().count()
            / MIN_SUPPORT_DIVISOR
        ),
    )
    route_length = F.size("route")
    mined_length = 0
    frequent_dfs = []
    while True:
        expanded = candidates.where(route_length > mined_length).withColumn(
            "n", F.explode(F.sequence(F.lit(mined_length + 1), route_length))
        )
        by_prefix_and_device = expanded.groupBy(
            F.slice("route", 1, F.col("n")).alias("route"), "device_id"
        )
        routes = by_prefix_and_device.agg(
            F.count_distinct("trip_no").alias("trips")
        ).groupBy("route")
        routes = routes.agg(
            F.sum("trips").alias("trips"), F.count("*").alias("devices")
        )
        frequent_dfs.append(materialize(routes.where(F.col("trips") >= min_support)))
        mined_length = max(2 * mined_length, 1)
        extendable_routes = (
            frequent_dfs[-1]
            .where(route_length == mined_length)
            .select("route", F.lit(True).alias("grows"))
        )
        if extendable_routes.isEmpty():
            break
        suffixes = candidates.select(
            "device_id", "trip_no", F.col("step") - mined_length, "route"
        ).toDF(*_PASSING_KEYS, "onward")
        # Force a sort-merge join: routes compress so well in Parquet that Spark would underestimate
        # the table's size and broadcast all passings.
        joined = join_lookup(candidates, extendable_routes, ["route"], "left").join(
            suffixes.hint("merge"), _PASSING_KEYS, "left"
        )
        extended_route = F.coalesce(
            F.when(F.col("grows"), F.concat("route", "onward")), "route"
        )
        candidates = materialize(
            joined.select(*_PASSING_KEYS, extended_route.alias("route"))
        )

    frequent_routes = union_all(frequent_dfs).where(route_length >= MIN_CAMERAS)
    prefix_and_suffix = F.array(
        F.slice("route", 1, route_length - 1), F.slice("route", 2, route_length)
    )
    subroutes = frequent_routes.select(
        F.explode(prefix_and_suffix).alias("route"), "trips"
    )
    closed_routes = frequent_routes.join(
        subroutes.hint("merge"), ["route", "trips"], "anti"
    )
    return closed_routes.select(
        F.array_join("route", ">").alias("route"),
        route_length.alias("cameras"),
        "trips",
        "devices",
    )


def frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find camera sequences shared by many trips, omitting subroutes with the same trip count."""
    return mine_closed_routes(
        extract_camera_passings(read_table(spark, data_dir, "traffic_records"))
    )
