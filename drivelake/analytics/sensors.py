"""Sensor health: dropouts, stuck values, scale errors and clock offsets."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    lag,
    lit,
    sequence,
    try_divide,
)

from drivelake.analytics.seconds import get_speeds_per_second
from drivelake.functions.numeric import pearson
from drivelake.functions.telemetry import has_key, is_valid_reading, plausible_value
from drivelake.functions.time import epoch_second, seconds_between
from drivelake.logs.versions import get_latest_readings
from drivelake.operators.lookup import Lookup
from drivelake.operators.ordering import top_n_per_group
from drivelake.operators.timeline import find_runs, with_bounded_window

MIN_TRUSTED_CORRELATION = 0.9

_SERIES_KEY = ["vehicle_id", "signal"]


def find_signal_gaps(
    can: DataFrame, gps: DataFrame, min_gap_s: int = 5, max_gap_s: int = 300
) -> DataFrame:
    """Find gaps longer than ``min_gap_s`` in each signal, with the number of distinct GPS timestamps in each gap.

    Gaps longer than ``max_gap_s`` are treated as parking and excluded. No gap fits inside a time bucket of
    ``min_gap_s`` seconds, so only the first and last reading of each bucket are shuffled.
    """
    buckets = (
        can.filter(is_valid_reading())
        .groupBy(*_SERIES_KEY, floor(epoch_second() / min_gap_s).alias("slot"))
        .agg(F.min("ts").alias("gap_end"), F.max("ts").alias("last_ts"))
    )

    def previous_reading(window: WindowSpec) -> dict[str, Column]:
        return {"gap_start": lag("last_ts").over(window)}

    def to_period(time_col: str) -> Column:
        return floor(epoch_second(time_col) / max_gap_s)

    gaps = (
        with_bounded_window(
            buckets,
            _SERIES_KEY,
            previous_reading,
            look_back_s=max_gap_s + min_gap_s,
            time="gap_end",
        )
        .withColumn("gap_s", seconds_between("gap_start", "gap_end"))
        .filter(f"gap_s > {min_gap_s} AND gap_s <= {max_gap_s}")
    )
    gps_times = (
        gps.filter(has_key())
        .select(col("vehicle_id").alias("gps_vehicle"), "ts")
        .distinct()
    )
    join_condition = expr(
        "vehicle_id = gps_vehicle AND period = gps_period AND ts > gap_start AND ts < gap_end"
    )
    return (
        gaps.withColumn(
            "period", explode(sequence(to_period("gap_start"), to_period("gap_end")))
        )
        .join(
            gps_times.withColumn("gps_period", to_period("ts")), join_condition, "left"
        )
        .groupBy(*_SERIES_KEY, "gap_start", "gap_end", "gap_s")
        .agg(count("ts").alias("gps_times"))
    )


def find_stuck_signals(
    can: DataFrame,
    signals: tuple[str, ...] = ("steering", "speed"),
    min_duration_s: int = 30,
    max_gap_s: int = 5,
) -> DataFrame:
    """Find runs in which a sensor repeats the same non-zero value, which a working sensor never does for long."""
    measures = {"readings": (lit(1), F.sum)}
    runs = find_runs(
        get_latest_readings(can, signals),
        _SERIES_KEY,
        max_gap_s,
        measures,
        "value",
        min_duration_s,
    )
    return runs.filter("value != 0").select(
        *_SERIES_KEY, "start_ts", "end_ts", "value", "readings"
    )


def compare_speed_sources(gps: DataFrame, can: DataFrame) -> DataFrame:
    """Compare CAN speed with GPS speed per vehicle. A ``gain`` near 0.62 indicates a sensor in miles per hour."""
    return (
        get_speeds_per_second(gps, can)
        .dropna()
        .groupBy("vehicle_id")
        .agg(
            expr("count(*) AS seconds"),
            expr("avg(can_speed - gps_speed) AS bias"),
            expr("sqrt(avg(pow(can_speed - gps_speed, 2))) AS rmse"),
            expr(
                "try_divide(sum(can_speed * gps_speed), sum(gps_speed * gps_speed)) AS gain"
            ),
        )
    )


def estimate_clock_offsets(
    gps: DataFrame, can: DataFrame, max_lag_s: int = 5, min_pairs: int = 30
) -> DataFrame:
    """Find the ``lag_s`` that maximizes the cross-correlation of CAN and GPS speed for each vehicle.

    ``pairs``, ``correlation`` and ``gain`` (CAN speed per unit of GPS speed) are reported at that lag.
    """

    def collect_nearby_readings(window: WindowSpec) -> dict[str, Column]:
        readings = collect_list(
            expr(
                "IF(can_speed IS NULL, NULL, struct(sec AS can_sec, can_speed AS lagged))"
            )
        )
        return {"around": readings.over(window.rangeBetween(-max_lag_s, max_lag_s))}

    lag_stats = (
        with_bounded_window(
            get_speeds_per_second(gps, can),
            ["vehicle_id"],
            collect_nearby_readings,
            max_lag_s,
            max_lag_s,
            time="sec",
        )
        .filter("gps_speed IS NOT NULL")
        .selectExpr("vehicle_id", "sec", "gps_speed", "inline(around)")
        .groupBy("vehicle_id", expr("int(can_sec - sec) AS lag_s"))
        .agg(
            count("*").alias("pairs"),
            pearson("gps_speed", "lagged", 0.001).alias("correlation"),
            expr(
                "try_divide(sum(lagged * gps_speed), sum(gps_speed * gps_speed)) AS gain"
            ),
        )
        .filter(f"pairs >= {min_pairs} AND correlation IS NOT NULL")
    )
    return top_n_per_group(
        lag_stats,
        ["vehicle_id"],
        [F.round("correlation", 9).desc(), F.abs("lag_s"), "lag_s"],
        1,
    ).drop("rank")


def calibrate(
    can: DataFrame, offsets: DataFrame, min_correlation: float = MIN_TRUSTED_CORRELATION
) -> DataFrame:
    """Align CAN timestamps with each vehicle's GPS clock and rescale plausible speeds to match GPS.

    Only offsets from :func:`estimate_clock_offsets` with at least ``min_correlation`` are applied. ``lag_s`` and
    ``gain`` record the corrections applied to a vehicle's rows, and are null for uncorrected vehicles.
    """
    trusted_offsets = offsets.filter(col("correlation") >= min_correlation).select(
        "vehicle_id", "lag_s", "gain"
    )
    corrected_cols = {
        "ts": expr("timestampadd(SECOND, -coalesce(lag_s, 0), ts)"),
        "value": coalesce(
            try_divide(plausible_value("speed"), col("gain")), col("value")
        ),
    }
    with_offsets = Lookup(trusted_offsets, ["vehicle_id"]).join(can, "left")
    return with_offsets.withColumns(corrected_cols).select(
        *can.columns, "lag_s", "gain"
    )
