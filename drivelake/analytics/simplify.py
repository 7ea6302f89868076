"""Trip simplification for maps, using Douglas-Peucker with time-synchronous distances (Meratnia and de By, EDBT 2004).

A dropped point's error is its distance from the simplified track's position at the same timestamp, not from
the nearest point on that track. This preserves stops and speed changes as well as the route.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, floor, sequence

from drivelake.analytics.tracks import trips
from drivelake.functions.geo import EARTH_RADIUS_M
from drivelake.functions.time import epoch_second
from drivelake.logs.versions import build_track
from drivelake.operators.timeline import BLOCK_S

_SIMPLIFIED_SCHEMA = "vehicle_id STRING, trip_no INT, ts TIMESTAMP_NTZ, lat DOUBLE, lon DOUBLE, dropped BIGINT"


def _interpolation_errors_m(
    points: np.ndarray,
    point_idx: np.ndarray,
    start_idx: np.ndarray,
    end_idx: np.ndarray,
) -> np.ndarray:
    """Return each indexed (time, lat, lon) point's distance in metres from its linearly interpolated position."""
    delta = points[end_idx] - points[start_idx]
    delta[:, 2] -= 360 * np.sign(delta[:, 2]) * (np.abs(delta[:, 2]) > 180)
    interpolated = (
        points[start_idx]
        + delta * ((points[point_idx, 0] - points[start_idx, 0]) / delta[:, 0])[:, None]
    )
    (lat_a, lon_a), (lat_b, lon_b) = (
        np.radians(interpolated[:, 1:]).T,
        np.radians(points[point_idx, 1:]).T,
    )
    haversine = (
        np.sin((lat_b - lat_a) / 2) ** 2
        + np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(haversine.clip(0, 1)))


def _douglas_peucker_indices(points: np.ndarray, tolerance_m: float) -> np.ndarray:
    """Return the indices of the points to retain.

    Each iteration splits every segment that exceeds ``tolerance_m`` at its point of maximum error.
    """
    retained_idx = np.unique([0, len(points) - 1])
    candidate_idx = np.arange(1, len(points) - 1)
    while len(candidate_idx):
        segment_ids = np.searchsorted(retained_idx, candidate_idx)
        errors = _interpolation_errors_m(
            points,
            candidate_idx,
            retained_idx[segment_ids - 1],
            retained_idx[segment_ids],
        )
        max_errors = np.zeros(len(retained_idx))
        np.maximum.at(max_errors, segment_ids, errors)
        is_unresolved = max_errors[segment_ids] > tolerance_m
        peaks = np.flatnonzero(is_unresolved & (errors == max_errors[segment_ids]))
        splits = peaks[np.diff(segment_ids[peaks], prepend=-1) != 0]
        is_unresolved[splits] = False
        retained_idx = np.union1d(retained_idx, candidate_idx[splits])
        candidate_idx = candidate_idx[is_unresolved]
    return retained_idx


def simplify_trips(
    gps: DataFrame, tolerance_m: float = 10, part_s: int = 86400
) -> DataFrame:
    """Simplify each trip to within ``tolerance_m``. ``dropped`` counts the points removed before each retained one.

    Trip endpoints are always retained. To bound task memory, trips longer than ``part_s`` seconds are
    simplified in parts, which retains at most two extra points per part.
    """

    def simplify_part(part: pa.Table) -> pa.Table:
        part = part.sort_by("ts").select(["vehicle_id", "trip_no", "ts", "lat", "lon"])
        micros = part["ts"].cast(pa.int64()).to_numpy()
        retained_idx = _douglas_peucker_indices(
            np.column_stack([micros - micros[0], part["lat"], part["lon"]]), tolerance_m
        )
        return part.take(retained_idx).append_column(
            "dropped", pa.array(np.diff(retained_idx, prepend=-1) - 1)
        )

    start_hour, end_hour, point_hour = (
        floor(epoch_second(ts_col) / BLOCK_S) for ts_col in ("start_ts", "end_ts", "ts")
    )
    trip_hours = trips(gps).select(
        "vehicle_id",
        "trip_no",
        "start_ts",
        "end_ts",
        explode(sequence(start_hour, end_hour)),
    )
    return (
        build_track(gps)
        .withColumn("hour", point_hour)
        .join(trip_hours.withColumnRenamed("col", "hour"), ["vehicle_id", "hour"])
        .filter("ts BETWEEN start_ts AND end_ts")
        .withColumn("part", floor((epoch_second() - epoch_second("start_ts")) / part_s))
        .select("vehicle_id", "trip_no", "part", "ts", "lat", "lon")
        .groupBy("vehicle_id", "trip_no", "part")
        .applyInArrow(simplify_part, _SIMPLIFIED_SCHEMA)
    )
