"""Inactivity alerts for devices that stop reporting while moving.

Records are bucketed by ``sent_ts`` into slots (tumbling windows) as long as the silence threshold, so a
longer gap can only occur between slots. The stream therefore keeps only the first timestamp and last
record per device and slot, regardless of volume. The stream clock is the maximum ``sent_ts`` of all records.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from milepost.functions.clock import MINUTE, period_index, add_seconds
from milepost.functions.columns import present
from milepost.functions.road import SPEED
from milepost.sources.files import StoragePath
from milepost.sources.versioned import KeyedTable
from milepost.streaming.run import StreamRun, run_concurrently
from milepost.streaming.sinks import foreach_batch_sink
from milepost.streaming.state import with_optional_watermark

SILENCE_THRESHOLD_S = 5 * MINUTE

_SLOT_KEYS = ["device_id", "slot"]


def sending_slots(vehicles_df: DataFrame) -> DataFrame:
    """Return the first ``sent_ts`` and the last record per device and slot. Duplicates do not affect the result."""
    return (
        vehicles_df.groupBy(
            "device_id", F.window("sent_ts", f"{SILENCE_THRESHOLD_S} seconds")
        )
        .agg(
            period_index("window.start", SILENCE_THRESHOLD_S).alias("slot"),
            F.min("sent_ts").alias("first_sent_ts"),
            F.max(F.struct("sent_ts", "record_id", "speed", "location")).alias("last"),
        )
        .drop("window")
    )


def with_silence_flags(slots_df: DataFrame) -> DataFrame:
    """Flag slots after which a moving device timed out (``raised``) or in which reporting may have resumed (``comeback``).

    Both flags depend only on the stream clock and the adjacent slots.
    """
    deadline = add_seconds("last.sent_ts", SILENCE_THRESHOLD_S)
    speed = F.col("last.speed")
    max_sent_ts = slots_df.agg(F.max("last.sent_ts")).scalar()
    is_timed_out = (
        F.coalesce(F.lead("first_sent_ts").over(_device_slot_window()), "_clock")
        > deadline
    )
    flags = {
        "raised": F.coalesce(
            (speed > 0) & SPEED.holds(speed) & is_timed_out, F.lit(False)
        ),
        "comeback": F.coalesce(
            F.col("first_sent_ts") > F.lag(deadline).over(_device_slot_window()),
            F.lit(True),
        ),
    }
    return (
        slots_df.where(present("device_id"))
        .withColumn("_clock", max_sent_ts)
        .withColumns(flags)
        .drop("_clock")
    )


def _device_slot_window() -> WindowSpec:
    """Return a per-device window ordered by slot. With at most one row per slot, the time range bounds partition size."""
    return Window.partitionBy("device_id").orderBy("slot")


def device_silence_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Raise an alert when a device that was last seen moving sends nothing for five minutes.

    Each micro-batch upserts alerts and recoveries into ``<root>/data/silence_watch``. It reads only the slots
    from just before the earlier of its oldest record and the previous stream clock, so older gaps are not
    reprocessed. A late record can retract an alert.
    """
    run = run or StreamRun.fresh(spark)
    slot_updates_df = sending_slots(
        with_optional_watermark(
            run.stream_table(spark, data_dir, "vehicle_records"), run, "sent_ts"
        )
    )
    slots_table, alerts_table = (
        KeyedTable(spark, run.data(name), _SLOT_KEYS, ["slot"])
        for name in ("sending_slots", "silence_watch")
    )
    slots_table.declare(slot_updates_df.schema)
    alerts_table.declare(with_silence_flags(slots_table.read()).schema)

    def get_clock_path(batch_id: int) -> StoragePath:
        return StoragePath(spark, f"{run.data('silence_clock')}/{batch_id}.json")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        slots_table.write(batch_id, batch_df)
        prev_max_slot = (
            json.loads(get_clock_path(batch_id - 1).read_text()) if batch_id else None
        )
        batch_slot_range = (
            slots_table.changes(batch_id).agg(F.min("slot"), F.max("slot")).first()
        )
        if slot_bounds := [
            slot for slot in (*batch_slot_range, prev_max_slot) if slot is not None
        ]:
            is_affected = F.col("slot") >= min(slot_bounds) - 1
            recomputed_df = with_silence_flags(
                slots_table.read().where(F.col("slot") >= min(slot_bounds) - 2)
            ).where(is_affected)
            # Stored slots that are no longer flagged are overwritten with nulls (tombstones).
            stored_keys_df = alerts_table.read().where(is_affected).select(_SLOT_KEYS)
            alerts_table.write(
                batch_id,
                recomputed_df.where("raised OR comeback").join(
                    stored_keys_df, _SLOT_KEYS, "full"
                ),
            )
        get_clock_path(batch_id).write_once(json.dumps(max(slot_bounds, default=None)))

    run_concurrently(
        foreach_batch_sink(
            slot_updates_df, run, "sending_slots", process_batch, "update"
        )
    )
    flagged_df = alerts_table.read().where(present("raised"))
    alerts_df = flagged_df.withColumn(
        "resumed_ts", F.lead("first_sent_ts").over(_device_slot_window())
    ).where("raised")
    return alerts_df.select(
        "last.record_id",
        "device_id",
        F.col("last.sent_ts").alias("last_sent_ts"),
        F.col("last.speed").alias("last_speed"),
        F.col("last.location").alias("last_location"),
        add_seconds("last.sent_ts", SILENCE_THRESHOLD_S).alias("alert_ts"),
        "resumed_ts",
    )
