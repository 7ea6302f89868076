"""Vehicle tracks: resampling, smoothing, and segmentation into trips and stops."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, floor, least, lit, sequence, when

from drivelake.functions.geo import great_circle_m, longitude_step, wrap_longitude
from drivelake.functions.numeric import is_finite
from drivelake.functions.time import (
    epoch_micros,
    epoch_second,
    from_epoch_micros,
    seconds_between,
)
from drivelake.logs.versions import build_track
from drivelake.operators import kalman
from drivelake.operators.lookup import Lookup
from drivelake.operators.ordering import number_rows
from drivelake.operators.timeline import (
    BLOCK_COLUMN,
    OWN_BLOCK_COLUMN,
    at_end,
    at_start,
    find_runs,
    explode_overlapping_blocks,
    with_next,
    with_previous,
)
from drivelake.schemas import CAN_COLUMNS
from drivelake.session import checkpointed

TRIP_GAP_S = 300
STRETCH_GAP_S = 10
MAX_SPEED_M_S = 100

# Kalman smoother parameters, in degrees and seconds.
_ACCELERATION_NOISE = 1e-10
_POSITION_VARIANCE = 9e-10
_START_VELOCITY_VARIANCE = 9e-8

_VEHICLE_KEY = ["vehicle_id"]


def geotag(can: DataFrame, gps: DataFrame, max_age_s: int = 5) -> DataFrame:
    """Add the vehicle's last known position to each CAN row, if it is at most ``max_age_s`` old.

    A track point is valid until the next point or until it expires. Exploding it to one row per valid second turns
    the as-of join into an equi-join on vehicle and second, so no single task gets all of a vehicle's readings.
    """
    points = with_next(build_track(gps), _VEHICLE_KEY, ["ts"], max_age_s)
    last_valid_second = least(
        epoch_second() + max_age_s, epoch_second("next_ts - INTERVAL 1 MICROSECOND")
    )
    positions = points.select(
        "vehicle_id",
        explode(sequence(epoch_second(), last_valid_second)).alias("sec"),
        col("ts").alias("fix_ts"),
        expr(
            f"least(ts + INTERVAL {max_age_s} SECONDS, next_ts - INTERVAL 1 MICROSECOND) AS until"
        ),
        "lat",
        "lon",
    )
    readings = can.withColumn("sec", epoch_second())
    geotagged = Lookup(positions, ["vehicle_id", "sec"]).join(
        readings, "left", expr("ts BETWEEN fix_ts AND until")
    )
    return geotagged.select(*CAN_COLUMNS, "fix_ts", "lat", "lon")


def interpolate(
    gps: DataFrame, period_us: int = 100_000, max_gap_s: int = STRETCH_GAP_S
) -> DataFrame:
    """Resample tracks at multiples of ``period_us``, interpolating linearly across gaps of up to ``max_gap_s``."""
    points = with_next(
        build_track(gps).withColumn("at", epoch_micros()),
        _VEHICLE_KEY,
        ["ts", "at", "lat", "lon"],
        max_gap_s,
    )
    interval_end_sql = f"IF(next_at - at <= {max_gap_s * 1_000_000}, next_at - 1, at)"
    return (
        points.withColumns(
            {
                "first_tick": expr(f"at + pmod(-at, {period_us})"),
                "reach": expr(interval_end_sql),
            }
        )
        .filter("first_tick <= reach")
        .withColumn("tick", expr(f"explode(sequence(first_tick, reach, {period_us}L))"))
        .withColumn("share", expr("try_divide(tick - at, next_at - at)"))
        .withColumn(
            "between", col("lon") + longitude_step("lon", "next_lon") * col("share")
        )
        .select(
            "vehicle_id",
            from_epoch_micros("tick").alias("ts"),
            expr("IF(tick = at, lat, lat + (next_lat - lat) * share) AS lat"),
            when(expr("tick = at"), col("lon"))
            .otherwise(wrap_longitude("between"))
            .alias("lon"),
            expr("tick = at AS measured"),
        )
    )


def _smooth_block(block: pa.Table) -> pa.Table:
    """Smooth one vehicle's points in one time block, resetting the state at the start of each track segment."""
    block = block.sort_by("ts")
    micros = block["ts"].cast(pa.int64()).to_numpy()
    dt = np.diff(micros, prepend=micros[0]) / 1e6
    is_segment_start = (dt > STRETCH_GAP_S) | (dt == 0)
    raw_coords = np.column_stack([block["lat"].to_numpy(), block["lon"].to_numpy()])
    measurements = np.column_stack(
        [raw_coords[:, 0], np.unwrap(raw_coords[:, 1], period=360)]
    )

    transition = np.eye(2) + dt[:, None, None] * np.eye(2, k=1)
    process_noise = _ACCELERATION_NOISE * np.column_stack(
        [dt**3 / 3, dt**2 / 2, dt**2 / 2, dt]
    ).reshape(-1, 2, 2)
    drift = np.zeros_like(process_noise)
    transition[is_segment_start] = 0
    process_noise[is_segment_start] = np.diag(
        [_POSITION_VARIANCE, _START_VELOCITY_VARIANCE]
    )
    drift[is_segment_start, 0] = measurements[is_segment_start]
    smoothed = kalman.smooth(
        transition,
        drift,
        process_noise,
        measurements,
        np.where(is_segment_start, np.inf, _POSITION_VARIANCE),
    )

    lat, lon = (raw_coords + (smoothed - measurements)).T
    return pa.table(
        {"vehicle_id": block["vehicle_id"], "ts": block["ts"], "lat": lat, "lon": lon}
    ).filter(block[OWN_BLOCK_COLUMN])


def smooth(gps: DataFrame, block_s: int = 4 * 3600) -> DataFrame:
    """Smooth track points with a constant-velocity Kalman smoother.

    Gaps over ten seconds split a track into independent segments. Segments of any length are smoothed
    in blocks that overlap by ten minutes. The overlap holds at least sixty points, over which a measurement's
    influence decays to less than 1e-25, so the result matches smoothing the whole segment at once.
    """
    blocks = explode_overlapping_blocks(
        build_track(gps).drop("loaded_at"), epoch_second(), 600, 600, block_s
    )
    smoothed = blocks.groupBy(BLOCK_COLUMN, "vehicle_id").applyInArrow(
        _smooth_block, "vehicle_id STRING, ts TIMESTAMP_NTZ, lat DOUBLE, lon DOUBLE"
    )
    return smoothed.withColumn("lon", wrap_longitude("lon"))


def trips(gps: DataFrame, max_gap_s: int = TRIP_GAP_S) -> DataFrame:
    """Return one row per trip with its endpoints, duration and distance. Steps above ``MAX_SPEED_M_S`` add no distance."""
    steps = (
        with_previous(build_track(gps), _VEHICLE_KEY, ["ts", "lat", "lon"], max_gap_s)
        .withColumn("step_s", seconds_between("last_ts", "ts"))
        .withColumn("step_m", great_circle_m("last_lat", "last_lon", "lat", "lon"))
    )
    measures = {
        "start_lat": (col("lat"), at_start),
        "start_lon": (col("lon"), at_start),
        "end_lat": (col("lat"), at_end),
        "end_lon": (col("lon"), at_end),
        "points": (lit(1), F.sum),
        "distance_m": (
            expr(
                f"IF(step_s <= {max_gap_s} AND step_m <= {MAX_SPEED_M_S} * step_s, step_m, 0)"
            ),
            F.sum,
        ),
    }
    runs = checkpointed(find_runs(steps, _VEHICLE_KEY, max_gap_s, measures))
    month = floor(epoch_second("start_ts") / (30 * 86400))
    return number_rows(runs, _VEHICLE_KEY, "start_ts", month, "trip_no").select(
        "vehicle_id",
        "trip_no",
        "start_ts",
        "end_ts",
        *list(measures)[:-1],
        seconds_between("start_ts", "end_ts").alias("duration_s"),
        "distance_m",
    )


def stops(gps: DataFrame, max_speed: float = 1, min_duration_s: int = 15) -> DataFrame:
    """Return the location and duration of each stop: a period below ``max_speed`` km/h with continuous GPS data."""
    points = build_track(gps.filter(is_finite("speed") & (col("speed") >= 0)), "speed")
    measures = {
        "points": (lit(1), F.sum),
        "lat": (col("lat"), at_start),
        "lon": (col("lon"), at_start),
    }
    flagged_points = points.withColumn("standing", col("speed") < max_speed)
    runs = find_runs(
        flagged_points,
        _VEHICLE_KEY,
        STRETCH_GAP_S,
        measures,
        "standing",
        min_duration_s,
    )
    duration = seconds_between("start_ts", "end_ts").alias("duration_s")
    return runs.filter("standing").select(
        "vehicle_id", "start_ts", "end_ts", duration, *measures
    )
