"""Query by example: find chunks with a similarly shaped speed profile, using dynamic time warping (DTW)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, inline_outer, size
from pyspark.sql.types import ArrayType, StructType

from drivelake.chunks.grid import ChunkGrid
from drivelake.functions.telemetry import plausible_speed
from drivelake.operators.ordering import top_n_per_group
from drivelake.session import checkpointed

MIN_PROFILE_SECONDS = 50

_PROBE_KEY = ["probe_vehicle_id", "probe_chunk_id"]
_MATCH_SCHEMA = "probe_vehicle_id STRING, probe_chunk_id INT, distance DOUBLE"


def build_speed_profiles(gps: DataFrame) -> DataFrame:
    """Build each chunk's ``profile`` (maximum speed per second), dropping chunks missing more than ten seconds."""
    grid = ChunkGrid.of(gps)
    profile_expr = "sort_array(collect_list(IF(speed IS NULL, NULL, struct(sec, speed)))).speed AS profile"
    windows = (
        grid.in_windows(gps)
        .groupBy(*grid.window_key, "sec")
        .agg(F.max(plausible_speed()).alias("speed"))
        .groupBy(*grid.window_key)
        .agg(expr(profile_expr))
    )
    return (
        grid.number(windows)
        .filter(size("profile") >= MIN_PROFILE_SECONDS)
        .drop("window_start")
    )


def _dtw_distances(probe: np.ndarray, profiles: pa.Array) -> np.ndarray:
    """Compute the DTW distance from ``probe`` to each profile, one row of the cost matrix at a time."""
    lengths = profiles.value_lengths().to_numpy()
    padded = np.zeros((len(lengths), lengths.max()))
    padded[np.arange(lengths.max()) < lengths[:, None]] = profiles.flatten().to_numpy()
    min_cost = np.abs(padded - probe[0]).cumsum(axis=1)
    for value in probe[1:]:
        cost = np.abs(padded - value)
        cumulative_cost = cost.cumsum(axis=1)
        min_cost[:, 1:] = np.minimum(min_cost[:, 1:], min_cost[:, :-1])
        min_cost = cumulative_cost + np.minimum.accumulate(
            min_cost + cost - cumulative_cost, axis=1
        )
    return min_cost[np.arange(len(lengths)), lengths - 1]


def find_similar_profiles(
    gps: DataFrame, num_probes: int = 5, num_matches: int = 10
) -> DataFrame:
    """For the chunks with the widest speed range, find the nearest profiles from other vehicles by DTW distance."""
    profiles = checkpointed(build_speed_profiles(gps))
    speed_range_desc = expr("round(array_max(profile) - array_min(profile), 6)").desc()
    probes = (
        profiles.orderBy(speed_range_desc, "vehicle_id", "chunk_id")
        .limit(num_probes)
        .toArrow()
    )

    @arrow_udf(ArrayType(StructType.fromDDL(_MATCH_SCHEMA)))
    def compute_distances(batch: pa.Array) -> pa.Array:
        distances = np.array(
            [_dtw_distances(probe, batch) for probe in probes["profile"].to_numpy()]
        )
        probe_indices = np.tile(np.arange(probes.num_rows), len(batch))
        fields = [
            probes[name].take(probe_indices).combine_chunks()
            for name in ("vehicle_id", "chunk_id")
        ]
        pairs = pa.StructArray.from_arrays(
            [*fields, distances.T.ravel()], [*_PROBE_KEY, "distance"]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1, dtype=np.int32) * probes.num_rows, pairs
        )

    scored = profiles.select(
        "vehicle_id", "chunk_id", inline_outer(compute_distances("profile"))
    )
    order_by = [F.round("distance", 6), "vehicle_id", "chunk_id"]
    matches = top_n_per_group(
        scored.filter("vehicle_id != probe_vehicle_id"),
        _PROBE_KEY,
        order_by,
        num_matches,
    )
    return matches.select(*_PROBE_KEY, "rank", "vehicle_id", "chunk_id", "distance")
