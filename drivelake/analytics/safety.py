"""Harsh driving scores and hotspots. A second is harsh if CAN acceleration or deceleration exceeds 0.3 g."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_divide

from drivelake.analytics.driving import HARSH_BRAKING_SPEED_DROP
from drivelake.analytics.seconds import (
    SECOND_KEY,
    filter_signals,
    aggregate_per_second,
    get_positions_per_second,
)
from drivelake.analytics.sensors import compare_speed_sources
from drivelake.functions.geo import grid_cell
from drivelake.functions.telemetry import plausible_value
from drivelake.operators.lookup import Lookup
from drivelake.operators.timeline import with_previous
from drivelake.session import checkpointed, run_with_metrics


def _compute_speed_changes(can: DataFrame, gps: DataFrame) -> DataFrame:
    """Return the minimum plausible ``speed`` per second and its ``change`` from the previous second, if available.

    Speeds are rescaled to match GPS, so sensors that report miles per hour are comparable with the rest.
    ``speed_gain`` is estimated from the ``gain_seconds`` seconds that have both speeds. A gain outside [0.5, 2]
    indicates a faulty sensor rather than a different unit. In that case, or without GPS, ``speed_gain`` defaults
    to 1 and ``gain_seconds`` to 0.
    """
    gains = compare_speed_sources(gps, can).filter("gain BETWEEN 0.5 AND 2")
    gains = gains.selectExpr(
        "vehicle_id", "gain AS speed_gain", "seconds AS gain_seconds"
    )
    per_second = aggregate_per_second(
        filter_signals(can, "speed"), speed=F.min(plausible_value("speed"))
    ).dropna()
    lagged = with_previous(per_second, ["vehicle_id"], ["sec", "speed"], within_s=1)
    with_gains = (
        Lookup(gains, ["vehicle_id"])
        .join(lagged, "left")
        .fillna({"speed_gain": 1, "gain_seconds": 0})
    )
    change_sql = "IF(last_sec = sec - 1, speed / speed_gain - last_speed / speed_gain, NULL) AS change"
    return with_gains.selectExpr(
        *SECOND_KEY,
        "speed_gain",
        "gain_seconds",
        "speed / speed_gain AS speed",
        change_sql,
    )


def score_driving_style(
    can: DataFrame, gps: DataFrame, prior_km: float = 20
) -> DataFrame:
    """Return each vehicle's distance, share of time stationary, harsh seconds and fleet-relative ``harshness``.

    A harshness of 2 means twice the fleet's harsh seconds per kilometre. Scores are smoothed with a prior of
    ``prior_km`` of average driving, so one hard stop on a short drive does not rank a vehicle first. ``speed_gain``
    is the divisor applied to the vehicle's CAN speeds, and ``gain_seconds`` is the sample size of that estimate.
    """
    vehicle_stats = (
        _compute_speed_changes(can, gps)
        .groupBy("vehicle_id", "speed_gain", "gain_seconds")
        .agg(
            expr("count(*) AS seconds"),
            expr("sum(speed) / 3600 AS distance_km"),
            expr("count_if(speed < 1) / count(*) AS standing_share"),
            expr(f"count_if(-change > {HARSH_BRAKING_SPEED_DROP}D) AS braking_seconds"),
            expr(
                f"count_if(change > {HARSH_BRAKING_SPEED_DROP}D) AS accelerating_seconds"
            ),
        )
    )
    harsh_seconds = col("braking_seconds") + col("accelerating_seconds")
    vehicle_stats, fleet_metrics = run_with_metrics(
        checkpointed,
        vehicle_stats,
        per_km=try_divide(F.sum(harsh_seconds), F.sum("distance_km")),
    )
    fleet_rate = lit(fleet_metrics["per_km"]).cast("double")
    expected_seconds = fleet_rate * (col("distance_km") + prior_km)
    return vehicle_stats.withColumn(
        "harshness", try_divide(harsh_seconds + fleet_rate * prior_km, expected_seconds)
    )


def find_braking_hotspots(
    can: DataFrame, gps: DataFrame, cells_per_degree: int = 1000
) -> DataFrame:
    """Find grid cells with harsh braking, counting the vehicles seen in each and those that braked harshly."""
    braking = _compute_speed_changes(can, gps).filter(
        f"-change > {HARSH_BRAKING_SPEED_DROP}D"
    )
    cell_cols = {
        "cell_lat": grid_cell("lat", cells_per_degree),
        "cell_lon": grid_cell("lon", cells_per_degree),
    }
    visits = (
        get_positions_per_second(gps)
        .join(braking, SECOND_KEY, "left")
        .withColumns(cell_cols)
        .groupBy(*cell_cols, "vehicle_id")
        .agg(
            expr("count(change) AS braking_seconds"), expr("max(-change) AS peak_drop")
        )
    )
    return (
        visits.groupBy(*cell_cols)
        .agg(
            expr("count(*) AS vehicles"),
            expr("count(peak_drop) AS braking_vehicles"),
            expr("sum(braking_seconds) AS braking_seconds"),
            expr("max(peak_drop) AS peak_drop"),
        )
        .filter("braking_vehicles > 0")
    )
