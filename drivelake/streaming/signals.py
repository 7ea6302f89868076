"""Stateful aggregations and joins over the CAN stream, backed by Spark's state store.

The minute statistics and the brake join use only rows that arrive within an hour. If the feed is ordered by
``loaded_at``, such a row is never more than an hour behind the latest one, so the watermark drops no further rows.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    explode,
    expr,
    floor,
    lit,
    sequence,
    stddev_samp,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from drivelake.functions.geo import has_position
from drivelake.functions.telemetry import finite_value, has_key, is_valid_reading
from drivelake.functions.time import (
    epoch_micros,
    epoch_second,
    event_time,
    from_event_time,
)
from drivelake.operators.multiset import collapse_repeats, expand_repeats
from drivelake.sources.store import Store
from drivelake.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    Feed,
    Trigger,
    start,
    start_stateful,
    process_backlog,
)

MAX_DELAY_S = 3600
HARD_BRAKE_THRESHOLD = 0.3

# Each clock feed row is a heartbeat: all rows loaded up to this timestamp have been delivered.
CLOCK_SCHEMA = "delivered_through TIMESTAMP_NTZ"

_WATERMARK = f"{MAX_DELAY_S + 2} seconds"
_JOIN_BUCKET_S = 10


def _is_on_time() -> Column:
    return expr(f"loaded_at BETWEEN ts AND ts + INTERVAL {MAX_DELAY_S} SECONDS")


def latest_signals(
    store: Store, can: Feed, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Upsert the latest value per vehicle and signal into ``latest_signals``. Older rows only add to the count."""
    keys = ["vehicle_id", "signal"]
    latest_df = (
        can.stream()
        .filter(is_valid_reading())
        .groupBy(*keys)
        .agg(
            F.max(struct("ts", "loaded_at", "value")).alias("newest"),
            count("*").alias("readings"),
        )
        .select(*keys, "newest.*", "readings")
    )
    return [start_stateful(store, "latest_signals", latest_df, trigger, keys)]


def _start_statistics(
    store: Store, can: Feed, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    reject_reason = (
        when(is_valid_reading() & _is_on_time(), None)
        .when(is_valid_reading(), "not_on_time")
        .otherwise("invalid")
    )
    readings_df = can.stream(in_order=True).withColumn("reason", reject_reason)
    stats_df = (
        readings_df.filter("reason IS NULL")
        .withColumn("instant", event_time(epoch_second() * 1_000_000))
        .withWatermark("instant", _WATERMARK)
        .groupBy("vehicle_id", "signal", window("instant", "1 minute"))
        .agg(
            count("*").alias("readings"),
            avg("value").alias("value_mean"),
            stddev_samp("value").alias("value_std"),
            F.max("value").alias("value_max"),
            F.min("value").alias("value_min"),
        )
        .withColumn("window", from_event_time("window.start"))
        .withColumnRenamed("window", "minute_start")
    )

    def quarantine_batch(batch: MicroBatch) -> None:
        batch.append(store.quarantine("minute_signal_stats"), batch.rows)

    return [
        start_stateful(
            store,
            "minute_signal_stats",
            stats_df,
            trigger,
            ["vehicle_id", "signal", "minute_start"],
        ),
        start(
            store,
            "unused_readings",
            readings_df.filter("reason IS NOT NULL"),
            quarantine_batch,
            trigger,
        ),
    ]


def minute_statistics(
    store: Store, can: Feed, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Upsert per-minute statistics, including open windows, into ``minute_signal_stats``.

    Readings that are invalid or did not arrive on time are quarantined.
    """
    process_backlog(
        store,
        "minute_signal_stats",
        [can],
        lambda backlog_feed: _start_statistics(store, backlog_feed),
    )
    return _start_statistics(store, can, trigger)


def _start_join(
    store: Store, gps: Feed, can: Feed, clock: Feed, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    # Heartbeats advance the watermark on both sides. With a sentinel slot, they match only each other and are dropped.
    heartbeats_df = clock.stream().select(
        lit("").alias("vehicle_id"),
        lit(1 << 62).alias("slot"),
        event_time(epoch_micros("delivered_through")).alias("instant"),
    )

    def build_join_input(
        feed: Feed, condition: Column, time_bucket: Column, *value_columns: str
    ) -> DataFrame:
        df = feed.stream(in_order=True).filter(has_key() & condition & _is_on_time())
        df = collapse_repeats(df.select("vehicle_id", "ts", *value_columns))
        bucketed_df = df.withColumn("instant", event_time(epoch_micros())).withColumn(
            "slot", time_bucket
        )
        return bucketed_df.unionByName(
            heartbeats_df, allowMissingColumns=True
        ).withWatermark("instant", _WATERMARK)

    # Only a fix in the last second of its time bucket can also match a reading in the next bucket.
    current_bucket, last_bucket = (
        floor((epoch_second() + offset_s) / _JOIN_BUCKET_S) for offset_s in (0, 1)
    )
    brakes_df = build_join_input(
        can, finite_value("brake") >= HARD_BRAKE_THRESHOLD, current_bucket, "value"
    )
    fixes_df = build_join_input(
        gps,
        has_position(),
        explode(sequence(current_bucket, last_bucket)),
        "lat",
        "lon",
        "speed",
    )
    join_condition = expr(
        "brake.vehicle_id = fix.vehicle_id AND brake.slot = fix.slot"
        " AND fix.instant > brake.instant - INTERVAL 1 SECOND AND fix.instant <= brake.instant"
    )
    joined_df = brakes_df.alias("brake").join(
        fixes_df.alias("fix"), join_condition, "left"
    )
    positions_df = joined_df.selectExpr(
        *(
            "brake.vehicle_id",
            "brake.ts",
            "brake.value AS brake",
            "fix.ts AS fix_ts",
            "lat",
            "lon",
            "speed",
        ),
        "brake.copies * coalesce(fix.copies, 1) AS copies",
    )

    def finalize_output(df: DataFrame) -> DataFrame:
        return expand_repeats(df.filter("ts IS NOT NULL"))

    return [
        start_stateful(
            store, "brake_positions", positions_df, trigger, finish=finalize_output
        )
    ]


def brake_positions(
    store: Store, gps: Feed, can: Feed, clock: Feed, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Left-join each hard brake reading to the fixes in the preceding second and append to ``brake_positions``.

    An unmatched reading is emitted once the watermark rules out a matching fix. Incoming rows advance the
    watermark; when a feed is idle or has ended, the ``clock`` feed (``CLOCK_SCHEMA``) flushes the remaining state.
    The join key includes a time bucket of a few seconds, which avoids scanning all the state of a busy vehicle.
    Duplicate rows are collapsed into a count for the join and expanded again on write.
    """
    # Heartbeats cover all deliveries, so disable the clock feed while part of the backlog is still withheld.
    empty_clock = replace(clock, only=())
    process_backlog(
        store,
        "brake_positions",
        [gps, can],
        lambda *backlog_feeds: _start_join(store, *backlog_feeds, empty_clock),
    )
    return _start_join(store, gps, can, clock, trigger)


def end_feeds(clock: Feed) -> None:
    """Signal end of input so that the next run of :func:`brake_positions` flushes all pending rows."""
    clock.deliver(
        clock.spark.sql(
            "SELECT TIMESTAMP_NTZ '9999-12-31 23:59:59' AS delivered_through"
        )
    )
