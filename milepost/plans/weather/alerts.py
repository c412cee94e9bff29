"""Air quality alerts with hysteresis: separate raise and clear thresholds prevent flapping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.clock import HOUR, period_index
from milepost.functions.columns import present
from milepost.functions.geo import grid_cell_columns
from milepost.operators.folds import count_of, max_of, sum_of
from milepost.operators.runs import collapse_runs
from milepost.operators.sequences import Sequences
from milepost.plans.inputs import air_readings
from milepost.sources.tables import EVENT_ORDER
from milepost.sources.versioned import GroupedTable
from milepost.streaming.run import StreamRun
from milepost.streaming.state import deduplicate_stream, recompute_affected_groups

ALERT_RAISE_THRESHOLD = 100
ALERT_CLEAR_THRESHOLD = 80

_CELL_KEYS = ["cell_y", "cell_x"]
_CELL_HOUR_KEYS = [*_CELL_KEYS, "hour"]


def stretches(readings: DataFrame) -> DataFrame:
    """Collapse deduplicated readings per cell and hour into runs with the same ``effect`` (raise, hold or clear)."""
    aqi = F.col("air_quality_index")
    effect = (
        F.when(aqi >= ALERT_RAISE_THRESHOLD, "raise")
        .when(aqi < ALERT_CLEAR_THRESHOLD, "clear")
        .otherwise("hold")
    )
    runs = collapse_runs(
        Sequences.of(
            readings.withColumn("effect", effect), _CELL_HOUR_KEYS, EVENT_ORDER
        ),
        lambda a, b: a["effect"] == b["effect"],
        ["effect"],
        totals={"peak_index": max_of(aqi)},
    )
    return runs.select(
        *_CELL_HOUR_KEYS, "first.*", F.col("rows").alias("readings"), "peak_index"
    )


def build_alert_periods(cell_runs: DataFrame) -> DataFrame:
    """Build alert periods per cell, each from a "raise" run while no alert is active to the next "clear" run."""
    is_clear = F.col("effect") == "clear"
    is_raise = F.col("effect") == "raise"
    runs_with_totals = Sequences.of(cell_runs, _CELL_KEYS, EVENT_ORDER).with_totals(
        from_here={
            "clearings_left": count_of(is_clear),
            "readings_left": sum_of("readings"),
        }
    )
    readings_after_alert = F.zeroifnull(F.max(F.when(is_clear, F.col("readings_left"))))
    return (
        runs_with_totals.rows.groupBy(*_CELL_KEYS, "clearings_left")
        .agg(
            F.min(F.when(is_raise, F.struct(*EVENT_ORDER))).alias("raising"),
            F.min(F.when(is_clear, F.col("event_ts"))).alias("cleared_ts"),
            (
                F.max(F.when(is_raise, F.col("readings_left"))) - readings_after_alert
            ).alias("readings"),
            F.max("peak_index").alias("peak_index"),
        )
        .where(present("raising"))
        .withColumn("raised_ts", F.col("raising.event_ts"))
        .select(
            "raising.record_id",
            *_CELL_KEYS,
            "raised_ts",
            "cleared_ts",
            "readings",
            "peak_index",
        )
    )


def air_quality_alert_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Raise an alert when a grid cell's air quality index reaches 100, and clear it below 80.

    A late reading can split or extend any alert, so each micro-batch recomputes the runs for the
    affected (cell, hour) groups, and alerts are derived from the stored runs.
    """
    run = run or StreamRun.fresh(spark)
    readings = air_readings(
        run.stream_table(spark, data_dir, "weather_records")
    ).select(
        *grid_cell_columns(16),
        period_index("event_ts", HOUR).alias("hour"),
        *EVENT_ORDER,
        "sent_ts",
        "air_quality_index",
    )
    cell_runs = recompute_affected_groups(
        deduplicate_stream(readings, run).drop("sent_ts"),
        run,
        "air_readings",
        groups=_CELL_HOUR_KEYS,
        period="hour",
        period_s=HOUR,
        compute=stretches,
        results=GroupedTable(spark, run.data("air_stretches"), _CELL_HOUR_KEYS),
    )
    return build_alert_periods(cell_runs)
