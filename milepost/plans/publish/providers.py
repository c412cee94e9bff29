"""Parse the logged responses from the weather, traffic and places providers.

Validation is all-or-nothing: a response is used only if its status is 200 and every required
field is present with the correct type.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.clock import HOUR, period_start
from milepost.functions.columns import any_of, coalesce_unknown, present
from milepost.functions.numbers import round_half_even
from milepost.functions.road import (
    PERCENT,
    SPEED,
    TEMPERATURE,
    WIND_SPEED,
    congestion_level,
)
from milepost.functions.wire import json_type, with_parsed_json
from milepost.sources.tables import read_table

HTTP_OK = 200
DEFAULT_VISIBILITY_M = 10_000


@dataclass(frozen=True)
class Provider:
    """An external data provider. ``read`` maps a parsed response body to record fields, or null if unusable."""

    name: str
    body_fields: str
    read: Callable[[Column], Column]


def _parse_weather(body: Column) -> Column:
    main = body["main"]
    wind_speed = body["wind"]["speed"]
    condition = F.try_variant_get(body["weather"], "$[0].main", "variant")
    return F.when(
        present(main["temp"], main["humidity"], main["pressure"], wind_speed)
        & (json_type(condition) == "string"),
        F.struct(
            round_half_even(main["temp"], 1).alias("temperature"),
            condition.cast("string").alias("weather_condition"),
            round_half_even(wind_speed, 1).alias("wind_speed"),
            main["humidity"].alias("humidity"),
            main["pressure"].alias("pressure"),
            F.coalesce(body["visibility"], F.lit(DEFAULT_VISIBILITY_M)).alias(
                "visibility"
            ),
        ),
    )


def _parse_traffic(body: Column) -> Column:
    flow = body["flowSegmentData"]
    current_speed = flow["currentSpeed"]
    free_flow_speed = flow["freeFlowSpeed"]
    return F.when(
        present(current_speed, free_flow_speed, flow["confidence"]),
        F.struct(
            congestion_level(current_speed, free_flow_speed).alias("traffic_level"),
            current_speed.alias("current_speed"),
            free_flow_speed.alias("free_flow_speed"),
            flow["confidence"].alias("confidence"),
            F.coalesce(flow["roadClosure"], F.lit(False)).alias("road_closure"),
        ),
    )


def _places(body: Column) -> Column:
    nodes = body["elements"]
    amenities = F.transform(
        nodes,
        lambda node: coalesce_unknown(
            F.try_variant_get(node, "$.tags.amenity", "string")
        ),
    )
    return F.when(
        F.array_size(nodes) > 0,
        F.struct(
            F.array_size(nodes).alias("nearby_services"),
            F.sort_array(F.array_distinct(amenities)).alias("service_types"),
        ),
    )


# Each schema covers only the fields that are read from the provider's JSON body.
WEATHER_PROVIDER = Provider(
    "weather",
    "main struct<temp double, humidity int, pressure int>, wind struct<speed double>, weather variant, visibility int",
    _parse_weather,
)
TRAFFIC_PROVIDER = Provider(
    "traffic",
    "flowSegmentData struct<currentSpeed double, freeFlowSpeed double, confidence double, roadClosure boolean>",
    _parse_traffic,
)
PLACES_PROVIDER = Provider("places", "elements array<variant>", _places)
PROVIDERS = (WEATHER_PROVIDER, TRAFFIC_PROVIDER, PLACES_PROVIDER)

# Measures reported by both a provider and the device, with their valid ranges.
_SHARED_MEASURES = {
    "current_speed": (TRAFFIC_PROVIDER, SPEED),
    "free_flow_speed": (TRAFFIC_PROVIDER, SPEED),
    "temperature": (WEATHER_PROVIDER, TEMPERATURE),
    "wind_speed": (WEATHER_PROVIDER, WIND_SPEED),
    "humidity": (WEATHER_PROVIDER, PERCENT),
}


def read_ticks_and_responses(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "device_ticks"), read_table(
        spark, data_dir, "provider_responses"
    )


def with_parsed_response(
    responses: DataFrame, providers: Sequence[Provider]
) -> DataFrame:
    """Filter responses to the given providers and parse the body of each successful one into ``answer``."""
    filtered = responses.where(
        F.col("provider").isin([provider.name for provider in providers])
    )
    fields_ddl = ", ".join(provider.body_fields for provider in providers)
    return with_parsed_json(
        filtered,
        "answer",
        F.when(F.col("http_status") == HTTP_OK, F.col("body")),
        f"struct<{fields_ddl}>",
    )


def with_live_fields(
    ticks: DataFrame, responses: DataFrame, providers: Sequence[Provider]
) -> DataFrame:
    """Add a struct column named after each provider, holding its fields for the tick or null.

    Fields are extracted from the response bodies before any shuffle, and all providers share a single join.
    """
    names = [provider.name for provider in providers]
    parsed = with_parsed_response(
        responses.where(F.col("http_status") == HTTP_OK), providers
    )
    extracted = parsed.select("tick_id", *map(_extract_provider_fields, providers))
    per_tick = extracted.groupBy("tick_id").agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in names)
    )
    return ticks.join(per_tick, "tick_id", "left")


def _extract_provider_fields(provider: Provider) -> Column:
    return F.when(
        F.col("provider") == provider.name, provider.read(F.col("answer"))
    ).alias(provider.name)


def compute_fallback_rates(ticks: DataFrame, responses: DataFrame) -> DataFrame:
    """Count call outcomes and compute the fallback rate per provider and hour of tick event time."""
    status = F.col("http_status")
    outcome = (
        F.when(status.isNull(), "timed_out")
        .when(status != HTTP_OK, "http_error")
        .when(
            any_of(
                *(present(_extract_provider_fields(provider)) for provider in PROVIDERS)
            ),
            "live",
        )
        .otherwise("unusable")
    )
    calls = with_parsed_response(responses, PROVIDERS).select(
        "tick_id", "provider", "elapsed_ms", outcome.alias("outcome")
    )
    expected_calls = ticks.select(
        "tick_id",
        period_start("event_ts", HOUR).alias("hour_start"),
        F.explode(F.lit([provider.name for provider in PROVIDERS])).alias("provider"),
    )
    call_outcomes = expected_calls.join(
        calls.distinct(), ["tick_id", "provider"], "left"
    ).fillna({"outcome": "no_call"})
    return call_outcomes.groupBy("provider", "hour_start").agg(
        F.count("*").alias("ticks"),
        *(
            F.count_if(F.col("outcome") == name).alias(name)
            for name in ("no_call", "timed_out", "http_error", "unusable", "live")
        ),
        (F.count_if(F.col("outcome") != "live") / F.count("*")).alias("fallback_share"),
        F.avg("elapsed_ms").alias("mean_elapsed_ms"),
    )


def provider_fallback_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and why ticks fell back to device values, per provider and hour."""
    return compute_fallback_rates(*read_ticks_and_responses(spark, data_dir))


def compute_fallback_errors(ticks: DataFrame, responses: DataFrame) -> DataFrame:
    """Summarize the error (device estimate minus provider value) per measure, over ticks that have both."""
    errors = [
        (
            valid_range.only(f"{provider.name}_fallback.{name}")
            - valid_range.only(f"{provider.name}.{name}")
        ).alias(name)
        for name, (provider, valid_range) in _SHARED_MEASURES.items()
    ]
    return (
        with_live_fields(ticks, responses, [TRAFFIC_PROVIDER, WEATHER_PROVIDER])
        .select(errors)
        .unpivot([], list(_SHARED_MEASURES), "measure", "error")
        .where(present("error"))
        .groupBy("measure")
        .agg(
            F.count("*").alias("ticks"),
            F.avg("error").alias("bias"),
            F.avg(F.abs("error")).alias("mean_error"),
            F.max(F.abs("error")).alias("worst_error"),
        )
    )


def provider_fallback_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare device estimates with provider values to quantify the accuracy lost during an outage."""
    return compute_fallback_errors(*read_ticks_and_responses(spark, data_dir))
