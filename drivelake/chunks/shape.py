"""Chunk features beyond summary statistics: heading, geographic extent and frequency spectrum."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, expr, struct, when

from drivelake.chunks.grid import CHUNK_SECONDS, ChunkGrid
from drivelake.functions.geo import great_circle_m, has_position
from drivelake.functions.numeric import is_finite

# The first and last Fourier coefficient of each band, in cycles per minute.
FREQUENCY_BANDS = {"power_low": (1, 3), "power_mid": (4, 12), "power_high": (13, 30)}
MIN_SPECTRUM_SECONDS = 30

_EPSILON = 1e-9
_PEAK_POWER_RATIO = 0.999999


def compute_chunk_motion(
    gps: DataFrame, chunk_seconds: int = CHUNK_SECONDS
) -> DataFrame:
    """Compute the mean heading, straightness, longitude span and displacement of each chunk.

    Handles wraparound at north and at the antimeridian. Headings are averaged as unit vectors (circular
    mean); ``straightness`` is the mean resultant length, from 0 for a full circle to 1 for a straight line.
    """
    grid = ChunkGrid.of(gps, chunk_seconds)
    fixes = grid.in_windows(gps).withColumns(
        {
            "angle": expr("IF(heading BETWEEN 0 AND 360, radians(heading), NULL)"),
            "point": when(has_position(), struct("ts", "lat", "lon")),
        }
    )
    lon_360 = "IF(point.lon < 0, point.lon + 360, point.lon)"
    windows = fixes.groupBy(*grid.window_key).agg(
        expr("hypot(avg(sin(angle)), avg(cos(angle))) AS strength"),
        expr("degrees(atan2(avg(sin(angle)), avg(cos(angle)))) AS direction"),
        expr(
            f"least(max(point.lon) - min(point.lon), max({lon_360}) - min({lon_360})) AS lon_span"
        ),
        F.min("point").alias("origin"),
        F.max("point").alias("goal"),
    )
    heading = f"""CASE WHEN strength < {_EPSILON} THEN NULL WHEN abs(direction) <= {_EPSILON} THEN 0D
                       ELSE pmod(direction, 360) END"""
    return grid.number(windows).select(
        "vehicle_id",
        "chunk_id",
        expr(heading).alias("heading_mean"),
        expr(f"IF(strength < {_EPSILON}, 0D, strength) AS straightness"),
        "lon_span",
        great_circle_m("origin.lat", "origin.lon", "goal.lat", "goal.lon").alias(
            "displacement_m"
        ),
    )


def _compute_band_powers(series: pa.Array) -> pa.Array:
    """Compute band powers and peak frequency per list of (offset, level), imputing missing seconds with the mean."""
    row_idx = series.value_parent_indices().to_numpy()
    samples = series.flatten()
    levels = samples.field("level").to_numpy()
    centred = np.zeros((len(series), CHUNK_SECONDS))
    centred[row_idx, samples.field("offset").to_numpy()] = (
        levels - (np.bincount(row_idx, levels) / np.bincount(row_idx))[row_idx]
    )
    power = np.abs(np.fft.rfft(centred)[:, 1:]) ** 2 / CHUNK_SECONDS
    power[power < _EPSILON] = 0
    max_power = power.max(axis=1)
    peak_hz = (
        np.argmax(power >= _PEAK_POWER_RATIO * max_power[:, None], axis=1) + 1
    ) / CHUNK_SECONDS
    bands = [
        power[:, first - 1 : last].sum(axis=1)
        for first, last in FREQUENCY_BANDS.values()
    ]
    return pa.StructArray.from_arrays(
        [*bands, pa.array(peak_hz, mask=max_power == 0)], [*FREQUENCY_BANDS, "peak_hz"]
    )


def compute_chunk_spectrum(gps: DataFrame, can: DataFrame) -> DataFrame:
    """Compute the power in three frequency bands and the peak frequency, per one-minute chunk and signal.

    Signals are first downsampled to one mean per second, so a task holds only 60 values per spectrum.
    """
    grid = ChunkGrid.of(gps)
    series = (
        grid.in_windows(can.filter(col("signal").isNotNull() & is_finite("value")))
        .groupBy(*grid.window_key, "signal", expr("sec - window_start AS offset"))
        .agg(avg("value").alias("level"))
        .groupBy(*grid.window_key, "signal")
        .agg(
            expr("int(count(*)) AS seconds"),
            expr("collect_list(struct(offset, level)) AS series"),
        )
        .filter(col("seconds") >= MIN_SPECTRUM_SECONDS)
    )
    spectrum_udf = arrow_udf(
        _compute_band_powers,
        ", ".join(f"{name} DOUBLE" for name in [*FREQUENCY_BANDS, "peak_hz"]),
    )
    return (
        series.join(grid.chunks(gps), grid.window_key)
        .withColumn("spectrum", spectrum_udf("series"))
        .select("vehicle_id", "chunk_id", "signal", "seconds", "spectrum.*")
    )
