"""Reports on historical incidents: resolution times, traffic impact, incident rates and hotspots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.clock import MINUTE, seconds_between, add_seconds
from milepost.functions.columns import label, coalesce_unknown, present
from milepost.functions.geo import (
    DEFAULT_POINT,
    Point,
    grid_cell_columns,
    filter_valid_positions,
)
from milepost.functions.road import SPEED
from milepost.operators.components import label_connected_cells
from milepost.operators.lookup import join_lookup
from milepost.operators.proximity import TimeBand, join_within_radius
from milepost.operators.quantiles import quantile, with_quantile_ranks
from milepost.plans.inputs import (
    combine_first_sent_records,
    first_non_null,
    get_incident_onsets,
    get_incident_reports,
    select_tick_columns,
)
from milepost.sources.scratch import materialize
from milepost.sources.tables import read_table

IMPACT_RADIUS_KM = 1
IMPACT_WINDOW_S = 15 * MINUTE
HOTSPOT_CELLS_PER_DEGREE = 64
MIN_HOTSPOT_INCIDENTS = 2


def compute_resolution_times(emergency: DataFrame) -> DataFrame:
    """Compute resolved incident counts and resolution times by incident type and severity."""
    keys = ["incident_type", "severity"]
    resolved_ts = F.min(
        F.when(F.col("incident_status") == "Resolved", F.col("event_ts"))
    )
    incidents = (
        get_incident_reports(emergency)
        .groupBy("incident_id")
        .agg(
            *(coalesce_unknown(first_non_null(key)).alias(key) for key in keys),
            first_non_null("response_time").alias("response_time"),
            seconds_between(F.min("event_ts"), resolved_ts).alias("resolve_s"),
        )
    )
    return (
        with_quantile_ranks(materialize(incidents), keys, "resolve_s", "incident_id")
        .groupBy(keys)
        .agg(
            F.count("*").alias("incidents"),
            F.count("resolve_s").alias("resolved"),
            F.avg("response_time").alias("mean_response_min"),
            quantile("resolve_s", 0.5).alias("median_resolve_s"),
            quantile("resolve_s", 0.9).alias("p90_resolve_s"),
        )
    )


def incident_response_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report response and resolution statistics by incident type and severity."""
    return compute_resolution_times(read_table(spark, data_dir, "emergency_records"))


def compute_traffic_impact(emergency: DataFrame, traffic: DataFrame) -> DataFrame:
    """Compute mean traffic speed within one kilometre of each incident for the 15 minutes before and after onset."""
    incident_point = Point("scene_latitude", "scene_longitude")
    onsets = materialize(
        get_incident_onsets(
            filter_valid_positions(get_incident_reports(emergency), "location")
        )
    )
    onsets = onsets.toDF("incident_id", "onset_ts", *incident_point)
    readings = filter_valid_positions(
        traffic.where(present("event_ts") & SPEED.holds("current_speed")), "location"
    )
    nearby_readings = join_within_radius(
        readings.select(
            "record_id", "event_ts", *DEFAULT_POINT, "current_speed"
        ).distinct(),
        onsets,
        incident_point,
        IMPACT_RADIUS_KM,
        TimeBand("event_ts", "onset_ts", -IMPACT_WINDOW_S, IMPACT_WINDOW_S),
    ).where(F.col("event_ts") < add_seconds("onset_ts", IMPACT_WINDOW_S))

    # Add a placeholder row per onset so that incidents with no nearby readings are still reported.
    rows = nearby_readings.unionByName(onsets, allowMissingColumns=True)
    speed_before = F.when(F.col("event_ts") < F.col("onset_ts"), F.col("current_speed"))
    speed_after = F.when(F.col("event_ts") >= F.col("onset_ts"), F.col("current_speed"))
    return rows.groupBy("incident_id", "onset_ts").agg(
        F.count(speed_before).alias("readings_before"),
        F.avg(speed_before).alias("speed_before"),
        F.count(speed_after).alias("readings_after"),
        F.avg(speed_after).alias("speed_after"),
    )


def incident_traffic_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare traffic speed around each incident in the 15 minutes before and after it began."""
    emergency, traffic = (
        read_table(spark, data_dir, name)
        for name in ("emergency_records", "traffic_records")
    )
    return compute_traffic_impact(emergency, traffic)


def compute_incident_rates(
    emergency: DataFrame, traffic: DataFrame, weather: DataFrame
) -> DataFrame:
    """Compute the share of ticks with an incident, grouped by each tick's congestion level and weather."""
    ticks = combine_first_sent_records(
        emergency=select_tick_columns(emergency),
        incident=select_tick_columns(emergency.where("has_incident")),
        traffic=select_tick_columns(traffic, "traffic_level"),
        weather=select_tick_columns(weather, "weather_condition"),
    )
    counts = materialize(
        ticks.where(present("emergency"))
        .groupBy(
            coalesce_unknown(label("traffic.traffic_level")).alias("traffic_level"),
            coalesce_unknown(label("weather.weather_condition")).alias(
                "weather_condition"
            ),
        )
        .agg(F.count("*").alias("ticks"), F.count("incident").alias("incident_ticks"))
    )
    rate = F.col("incident_ticks") * 1000 / F.col("ticks")
    overall_rate = counts.agg(F.sum("incident_ticks") * 1000 / F.sum("ticks")).scalar()
    return counts.withColumns(
        {"per_1000": rate, "relative_risk": F.try_divide(rate, overall_rate)}
    )


def incident_rate_by_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the incident rate for each combination of congestion level and weather."""
    tables = ("emergency_records", "traffic_records", "weather_records")
    return compute_incident_rates(
        *(read_table(spark, data_dir, table) for table in tables)
    )


def find_hotspots(emergency: DataFrame) -> DataFrame:
    """Return grid cells with a high density of incident onsets, each with its connected component's totals."""
    cell_keys = ["cell_y", "cell_x"]
    incident_count = F.col("incidents")
    onsets = get_incident_onsets(
        filter_valid_positions(get_incident_reports(emergency), "location")
    )
    cells = materialize(
        onsets.groupBy(grid_cell_columns(HOTSPOT_CELLS_PER_DEGREE)).agg(
            F.count("*").alias("incidents")
        )
    )
    dense_cells = cells.where(
        (incident_count >= MIN_HOTSPOT_INCIDENTS)
        & (incident_count >= cells.agg(F.avg(incident_count)).scalar())
    )
    labelled_cells = label_connected_cells(dense_cells, cell_keys)
    hotspot_totals = labelled_cells.groupBy("group").agg(
        F.count("*").alias("spot_cells"), F.sum(incident_count).alias("spot_incidents")
    )
    return join_lookup(labelled_cells, hotspot_totals, ["group"]).select(
        *cell_keys,
        incident_count,
        F.col("group.cell_y").alias("spot_y"),
        F.col("group.cell_x").alias("spot_x"),
        "spot_cells",
        "spot_incidents",
    )


def incident_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent grid cells with high incident counts into hotspots of arbitrary shape."""
    return find_hotspots(read_table(spark, data_dir, "emergency_records"))
