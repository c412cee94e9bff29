"""Reconcile vehicle-reported speed with GPS speed for each tick (device and event time)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.columns import present
from milepost.sources.tables import TICK_KEYS
from milepost.streaming.run import StreamRun
from milepost.streaming.sinks import run_to_keyed_table
from milepost.streaming.state import with_optional_watermark


def tick_join_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Left join the vehicle stream to the GPS stream on device and event time.

    A stream-stream outer join must eventually stop waiting for a match. Instead, the streams are unioned and
    aggregated into sets of distinct records per join key, then exploded into pairs on read. With ``mass_copies``,
    each key's vehicle records are salted across ``salts`` rows and its GPS records are replicated to every salt.
    """
    run = run or StreamRun.fresh(spark)
    num_salts = run.salts if run.mass_copies else 1

    def read_speed_stream(source: str, salt: Column) -> DataFrame:
        records_df = run.stream_table(spark, data_dir, f"{source}_records").where(
            present(*TICK_KEYS)
        )
        return with_optional_watermark(records_df, run).select(
            *TICK_KEYS, F.struct("record_id", "speed").alias(source), salt.alias("salt")
        )

    vehicles_df = read_speed_stream(
        "vehicle", F.pmod(F.hash("record_id"), F.lit(num_salts))
    )
    gps_df = read_speed_stream("gps", F.explode(F.lit(list(range(num_salts)))))
    ticks = vehicles_df.unionByName(gps_df, allowMissingColumns=True).groupBy(
        *TICK_KEYS, "salt"
    )
    ticks = ticks.agg(
        *(F.collect_set(source).alias(source) for source in ("vehicle", "gps"))
    )
    stored_df = run_to_keyed_table(ticks, run, "tick_speeds", [*TICK_KEYS, "salt"])
    pairs_df = stored_df.withColumn("vehicle", F.explode("vehicle")).withColumn(
        "gps", F.explode_outer("gps")
    )
    return pairs_df.select(
        F.col("vehicle.record_id").alias("vehicle_record_id"),
        F.col("gps.record_id").alias("gps_record_id"),
        *TICK_KEYS,
        F.col("vehicle.speed").alias("vehicle_speed"),
        F.col("gps.speed").alias("gps_speed"),
        (F.col("gps.speed") - F.col("vehicle.speed")).alias("speed_gap"),
    )
