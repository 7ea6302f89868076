"""Driving behaviour: daily usage, load profiles, harsh braking and pedal response."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, greatest, lag, lead, when

from drivelake.analytics.seconds import filter_signals, aggregate_per_second
from drivelake.chunks.grid import ChunkGrid
from drivelake.functions.telemetry import finite_value, plausible_speed, plausible_value
from drivelake.functions.time import date_of_second, epoch_second, from_epoch_second
from drivelake.operators.regression import fit_least_squares
from drivelake.operators.timeline import (
    at_end,
    at_start,
    find_runs,
    with_bounded_window,
    with_previous,
)

# A deceleration of 0.3 g, in km/h per second.
HARSH_BRAKING_SPEED_DROP = 10.5912


def compute_daily_summary(gps: DataFrame, can: DataFrame) -> DataFrame:
    """Return recorded, moving and braking seconds, distance and top speed per vehicle and date."""
    group_cols = ["vehicle_id", date_of_second("sec").alias("log_date")]
    gps_daily = (
        aggregate_per_second(
            gps, speed=avg(plausible_speed()), top_speed=F.max(plausible_speed())
        )
        .groupBy(*group_cols)
        .agg(
            expr("count(*) AS gps_seconds"),
            expr("count_if(top_speed >= 1) AS moving_seconds"),
            expr("sum(speed) / 3600 AS distance_km"),
            expr("max(top_speed) AS top_speed"),
        )
    )
    can_daily = (
        aggregate_per_second(can, brake=F.max(finite_value("brake")))
        .groupBy(*group_cols)
        .agg(
            expr("count(*) AS can_seconds"),
            expr("count_if(brake > 0) AS braking_seconds"),
        )
    )
    total_cols = [
        "gps_seconds",
        "can_seconds",
        "moving_seconds",
        "braking_seconds",
        "distance_km",
    ]
    daily = gps_daily.join(can_daily, ["vehicle_id", "log_date"], "full")
    return daily.fillna(0, total_cols).select(
        "vehicle_id", "log_date", *total_cols, "top_speed"
    )


def compute_load_profile(can: DataFrame) -> DataFrame:
    """Return each vehicle's seconds and share of time per speed (10 km/h) and throttle (0.1) bin."""
    max_aggs = {
        signal: F.max(plausible_value(signal)) for signal in ("speed", "throttle")
    }
    bins = (
        aggregate_per_second(filter_signals(can, *max_aggs), **max_aggs)
        .dropna()
        .groupBy(
            "vehicle_id",
            expr("int(floor(speed / 10)) AS speed_bin"),
            expr("int(least(floor(throttle * 10), 9)) AS throttle_bin"),
        )
        .agg(count("*").alias("seconds"))
    )
    return bins.withColumn(
        "share",
        col("seconds") / F.sum("seconds").over(Window.partitionBy("vehicle_id")),
    )


def detect_harsh_braking(
    can: DataFrame, gps: DataFrame, min_drop: float = HARSH_BRAKING_SPEED_DROP
) -> DataFrame:
    """Find runs of seconds that each have a speed drop above ``min_drop``, with the chunk each run starts in."""
    per_second = aggregate_per_second(
        filter_signals(can, "speed", "brake"),
        speed=F.min(plausible_value("speed")),
        brake=F.max(finite_value("brake")),
    )
    lagged = with_previous(
        per_second, ["vehicle_id"], ["sec", "speed", "brake"], within_s=1
    )
    harsh_seconds = lagged.filter(
        f"last_sec = sec - 1 AND last_speed - speed > {min_drop}D"
    )
    measures = {
        "speed_before": (col("last_speed"), at_start),
        "speed_after": (col("speed"), at_end),
        "peak_drop": (expr("last_speed - speed"), F.max),
        "brake_max": (greatest("last_brake", "brake"), F.max),
    }
    events = find_runs(
        harsh_seconds.withColumn("ts", from_epoch_second("sec")),
        ["vehicle_id"],
        1,
        measures,
    )
    grid = ChunkGrid.of(gps)
    return (
        grid.place(events.withColumn("sec", epoch_second("start_ts")), "left")
        .join(grid.chunks(gps), grid.window_key, "left")
        .withColumns({"start_sec": col("sec"), "end_sec": epoch_second("end_ts")})
        .select("vehicle_id", "start_sec", "end_sec", *measures, "chunk_id")
    )


def pedal_response(can: DataFrame, min_samples: int = 30) -> DataFrame:
    """Fit a least squares regression of acceleration (km/h per second) on throttle, brake and speed per vehicle."""
    predictors = ("throttle", "brake", "speed")
    per_second = aggregate_per_second(
        filter_signals(can, *predictors),
        **{name: avg(plausible_value(name)) for name in predictors},
    )

    def central_difference(window: WindowSpec) -> dict[str, Column]:
        is_consecutive = lead("sec").over(window) - lag("sec").over(window) == 2
        return {
            "acceleration": when(
                is_consecutive,
                (lead("speed").over(window) - lag("speed").over(window)) / 2,
            )
        }

    samples = with_bounded_window(
        per_second,
        ["vehicle_id"],
        central_difference,
        look_back_s=1,
        look_ahead_s=1,
        time="sec",
    )
    return fit_least_squares(
        samples.filter("speed > 0"),
        ["vehicle_id"],
        predictors,
        "acceleration",
        min_samples,
    )
