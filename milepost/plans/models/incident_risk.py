"""Prediction of the probability of an incident report from a tick's traffic, weather and driving features."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.clock import timestamp_literal, utc_hour
from milepost.functions.columns import label, present
from milepost.functions.road import PRECIPITATION, SPEED, slowdown
from milepost.operators.learning import fit_logistic
from milepost.operators.lookup import salted_join, estimate_tasks_per_key
from milepost.plans.inputs import aggregate_max_per_tick
from milepost.sources.scratch import materialize
from milepost.sources.tables import TICK_KEYS, read_table

TRAIN_BEFORE = datetime(2024, 3, 4)

_PRIOR_RISK = 0.05
_SLIPPERY_CONDITIONS = ("rain", "drizzle", "snow", "thunderstorm")


def predict_incident_risk(
    emergency: DataFrame,
    traffic: DataFrame,
    weather: DataFrame,
    vehicles: DataFrame,
    train_before: datetime = TRAIN_BEFORE,
) -> DataFrame:
    """Train on emergency records before ``train_before`` and predict ``risk`` for those at or after it."""
    conditions = aggregate_max_per_tick(
        traffic.select(*TICK_KEYS, slowdown().alias("slowdown"), "road_closure"),
        weather.select(
            *TICK_KEYS,
            F.sqrt(PRECIPITATION.only("precipitation")).alias("wetness"),
            label("weather_condition").isin(*_SLIPPERY_CONDITIONS).alias("slippery"),
        ),
        vehicles.select(*TICK_KEYS, SPEED.only("speed").alias("speed")),
    )
    labelled_df = (
        emergency.where(present(*TICK_KEYS, "has_incident"))
        .select("record_id", *TICK_KEYS, "has_incident")
        .distinct()
    )
    examples = materialize(
        salted_join(
            labelled_df,
            conditions,
            estimate_tasks_per_key(emergency, TICK_KEYS),
            "left",
        )
    )

    congestion = F.greatest("slowdown", F.lit(0.0))
    hour_angle = utc_hour("event_ts") * (math.pi / 12)
    features = [
        congestion,
        congestion**2,
        *map(F.col, ("road_closure", "wetness", "slippery", "speed")),
        # Missing-value indicators stand in for a stream's features when it has no record for the tick.
        *map(F.isnull, ("slowdown", "wetness", "speed")),
        F.sin(hour_angle),
        F.cos(hour_angle),
    ]
    is_training = F.col("event_ts") < timestamp_literal(train_before)
    risk = fit_logistic(
        examples.where(is_training), features, "has_incident", _PRIOR_RISK
    )
    return examples.where(~is_training).select(
        "record_id", "has_incident", risk.alias("risk")
    )


def incident_risk_model(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Fit a logistic regression on traffic, weather and driving features to predict incident report probability."""
    tables = (
        "emergency_records",
        "traffic_records",
        "weather_records",
        "vehicle_records",
    )
    return predict_incident_risk(
        *(read_table(spark, data_dir, table) for table in tables), train_before
    )
