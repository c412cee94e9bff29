"""Fleet speed and fuel consumption metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.columns import normalize_text, coalesce_unknown, present
from milepost.functions.geo import (
    grid_cell_columns,
    filter_valid_positions,
    with_position,
)
from milepost.functions.road import (
    PERCENT,
    SPEED,
    Range,
    zone,
    zone_min_speed,
    zone_max_speed,
)
from milepost.plans.inputs import build_device_timelines
from milepost.sources.tables import TICK_KEYS, read_table

LEG_KM = Range(0, 50)
REFILL_THRESHOLD_PERCENT = 5

SPEED_PERCENTILES = (50, 85, 99)
# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def classify_zone_speeds(vehicles: DataFrame) -> DataFrame:
    """Assign each record a road zone and classify its speed against the zone's expected range."""
    speed = F.col("speed")
    min_speed = zone_min_speed()
    max_speed = zone_max_speed()
    readings = (
        with_position(vehicles, "location")
        .select("record_id", *TICK_KEYS, "speed", "latitude")
        .distinct()
    )
    return readings.select(
        "record_id",
        *TICK_KEYS,
        "speed",
        zone().alias("zone"),
        F.when(speed < min_speed, "below")
        .when(speed > max_speed, "above")
        .when(speed <= max_speed, "within")
        .alias("verdict"),
        F.when(
            present(speed, min_speed),
            F.greatest(min_speed - speed, speed - max_speed, F.lit(0.0)),
        ).alias("off_by"),
    )


def zone_speed_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each vehicle reading's speed is within the expected range for its road zone."""
    return classify_zone_speeds(read_table(spark, data_dir, "vehicle_records"))


def compute_fuel_use(vehicles: DataFrame) -> DataFrame:
    """Aggregate refills, distance and fuel use per model over the legs between consecutive vehicle readings."""
    valid_records = vehicles.where(
        present("make", "model", "fuel_type", "odometer") & PERCENT.holds("fuel_level")
    )
    vehicle = F.struct(
        normalize_text("make").alias("make"), "model", "fuel_type"
    ).alias("vehicle")
    timelines = build_device_timelines(valid_records, vehicle, "odometer", "fuel_level")
    legs = timelines.with_neighbours("vehicle", "odometer", "fuel_level").rows

    distance_km = F.col("odometer").cast("long") - F.col("previous.odometer")
    fuel_delta = F.col("fuel_level") - F.col("previous.fuel_level")
    is_refill = fuel_delta > REFILL_THRESHOLD_PERCENT
    return (
        legs.where(
            (F.col("vehicle") == F.col("previous.vehicle")) & LEG_KM.holds(distance_km)
        )
        .groupBy("vehicle.make", "vehicle.model", "vehicle.fuel_type")
        .agg(
            F.count_if(is_refill).alias("refills"),
            F.count_if(~is_refill).alias("driving_legs"),
            F.sum(F.when(is_refill, 0).otherwise(distance_km)).alias("km"),
            F.sum(F.when(is_refill, 0.0).otherwise(-fuel_delta)).alias("fuel_used"),
        )
        .withColumn("per_100_km", F.try_divide(F.col("fuel_used") * 100, "km"))
    )


def fuel_use_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fuel use and refills across vehicle models, using odometer and fuel level readings."""
    return compute_fuel_use(read_table(spark, data_dir, "vehicle_records"))


def compute_fleet_totals(vehicles: DataFrame) -> DataFrame:
    """Roll up readings by fuel type, make and model; ``depth`` is the number of dimensions a row is grouped by."""
    dimensions = ["fuel_type", "make", "model"]
    readings = vehicles.withColumn("make", normalize_text("make")).select(
        "record_id",
        "device_id",
        *(coalesce_unknown(dimension).alias(dimension) for dimension in dimensions),
        (F.col("engine_status") == "Idle").alias("idle"),
        SPEED.only("speed").alias("speed"),
    )
    # Pre-aggregate per device, because the rollup expands each input row into four grouping sets.
    per_device = (
        readings.distinct()
        .groupBy(*dimensions, "device_id")
        .agg(
            F.count("*").alias("readings"),
            F.count_if("idle").alias("idle_readings"),
            F.count("speed").alias("speeds"),
            F.sum("speed").alias("speed_sum"),
        )
    )
    totals = per_device.rollup(*dimensions).agg(
        (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("readings").alias("readings"),
        F.count_distinct("device_id").alias("devices"),
        F.sum("idle_readings").alias("idle_readings"),
        F.try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("mean_speed"),
    )
    return totals.fillna("all", dimensions).select(
        "depth", *totals.drop("depth").columns
    )


def fleet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the fleet by fuel type, make and model, with subtotals and a grand total."""
    return compute_fleet_totals(read_table(spark, data_dir, "vehicle_records"))


def estimate_speed_percentiles(vehicles: DataFrame) -> DataFrame:
    """Estimate speed percentiles of moving vehicles per grid cell, using mergeable sketches."""
    moving_readings = filter_valid_positions(
        vehicles.where((F.col("speed") > 0) & SPEED.holds("speed")), "location"
    )
    percentiles = F.percentile_approx(
        "speed", [p / 100 for p in SPEED_PERCENTILES], _QUANTILE_ACCURACY
    )
    return (
        moving_readings.select("record_id", *grid_cell_columns(8), "speed")
        .distinct()
        .groupBy("cell_y", "cell_x")
        .agg(
            F.count("*").alias("readings"),
            *(
                percentiles[i].alias(f"p{p}_speed")
                for i, p in enumerate(SPEED_PERCENTILES)
            ),
        )
    )


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 85th and 99th percentile speed per area, as used to set speed limits."""
    return estimate_speed_percentiles(read_table(spark, data_dir, "vehicle_records"))
