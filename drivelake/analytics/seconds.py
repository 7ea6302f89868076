"""Resample the GPS and CAN logs to whole seconds, so recorders are weighted equally regardless of sample rate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from drivelake.chunks.grid import with_epoch_second
from drivelake.functions.geo import has_position
from drivelake.functions.telemetry import finite_value, plausible_speed, plausible_value
from drivelake.schemas import CORE_SIGNALS

SECOND_KEY = ["vehicle_id", "sec"]


def aggregate_per_second(log: DataFrame, **aggregates: Column) -> DataFrame:
    """Group the log by vehicle and epoch second ``sec``, and compute the named aggregates."""
    return (
        with_epoch_second(log)
        .groupBy(*SECOND_KEY)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )


def filter_signals(can: DataFrame, *signals: str) -> DataFrame:
    """Filter CAN rows to the given signals, using a predicate that is pushed down to the Parquet scan."""
    return can.filter(col("signal").isin(*signals))


def get_positions_per_second(gps: DataFrame) -> DataFrame:
    """Return the ``lat`` and ``lon`` of the last valid fix per vehicle and second."""
    last_fix = F.max(F.expr("struct(ts, loaded_at, lat, lon)"))
    return aggregate_per_second(gps.filter(has_position()), fix=last_fix).select(
        *SECOND_KEY, "fix.lat", "fix.lon"
    )


def get_speeds_per_second(gps: DataFrame, can: DataFrame) -> DataFrame:
    """Return the mean plausible ``gps_speed`` and ``can_speed`` for every second that has either."""
    null_speed = lit(None).cast("double")
    gps_speeds = gps.select(
        "ts",
        "vehicle_id",
        plausible_speed().alias("gps_speed"),
        null_speed.alias("can_speed"),
    )
    can_speeds = filter_signals(can, "speed").select(
        "ts", "vehicle_id", null_speed, plausible_value("speed")
    )
    return aggregate_per_second(
        gps_speeds.union(can_speeds),
        gps_speed=avg("gps_speed"),
        can_speed=avg("can_speed"),
    )


def merged_timeseries(
    gps: DataFrame, can: DataFrame, signals: Sequence[str] = CORE_SIGNALS
) -> DataFrame:
    """Merge both logs into one wide row per vehicle and recorded second: last fix, signal means and row counts."""
    last_fix = F.max(F.expr("struct(ts, loaded_at, lat, lon, speed, heading)"))
    fixes = aggregate_per_second(gps, gps_rows=count("*"), fix=last_fix)
    means = {f"can_{signal}": avg(finite_value(signal)) for signal in signals}
    return fixes.join(
        aggregate_per_second(can, can_rows=count("*"), **means), SECOND_KEY, "full"
    ).selectExpr(
        *SECOND_KEY,
        "coalesce(gps_rows, 0) AS gps_rows",
        "coalesce(can_rows, 0) AS can_rows",
        "fix.lat",
        "fix.lon",
        "fix.speed AS gps_speed",
        "fix.heading",
        *(f"`{name}`" for name in means),
    )
