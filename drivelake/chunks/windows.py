"""Sliding-window and multiscale features."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, isnan, when

from drivelake.chunks.features import GPS_FEATURES, summarise_fixes
from drivelake.chunks.grid import ChunkGrid
from drivelake.operators.ordering import number_rows
from drivelake.schemas import CORE_SIGNALS

_WINDOW_KEY = ["length_s", "vehicle_id", "window_start"]


class WindowShape(NamedTuple):
    """Windows of ``length`` seconds that start every ``step`` seconds."""

    length: int
    step: int


def compute_window_features(
    gps: DataFrame,
    can: DataFrame,
    shapes: Sequence[WindowShape],
    signals: Sequence[str] = CORE_SIGNALS,
) -> DataFrame:
    """Compute GPS features and signal means for every complete window with a fix. Shape lengths must be unique.

    The CAN log is scanned once and pre-aggregated into panes, sized to the GCD of all lengths and steps.
    Windows are then aggregated from panes, so adding shapes does not multiply the work on raw readings.
    """
    if len({shape.length for shape in shapes}) < len(shapes):
        raise ValueError("Each window length may be given once")
    grid = ChunkGrid.of(
        gps, math.gcd(*(seconds for shape in shapes for seconds in shape))
    )
    window_starts = ", ".join(
        f"({length}, pane - pmod(pane - first_sec, {step}) - {offset})"
        for length, step in shapes
        for offset in range(0, length, step)
    )

    def explode_windows(panes: DataFrame) -> DataFrame:
        return (
            panes.withColumnRenamed("window_start", "pane")
            .selectExpr(
                "*", f"inline(array({window_starts})) AS (length_s, window_start)"
            )
            .filter(
                "window_start >= first_sec AND window_start + length_s BETWEEN pane + 1 AND last_sec"
            )
        )

    readings = grid.in_windows(
        can.filter(col("signal").isin(*signals) & ~isnan("value"))
    )
    signal_values = [when(col("signal") == signal, col("value")) for signal in signals]
    panes = readings.groupBy(*grid.window_key, "first_sec", "last_sec").agg(
        *(F.sum(value).alias(f"sum{i}") for i, value in enumerate(signal_values)),
        *(count(value).alias(f"count{i}") for i, value in enumerate(signal_values)),
    )
    means = [
        expr(f"try_divide(sum(sum{i}), sum(count{i}))").alias(f"can_{signal}_mean")
        for i, signal in enumerate(signals)
    ]
    gps_features = summarise_fixes(
        explode_windows(grid.in_windows(gps)), _WINDOW_KEY
    ).select(*_WINDOW_KEY, "num_rows", *GPS_FEATURES)
    return gps_features.join(
        explode_windows(panes).groupBy(*_WINDOW_KEY).agg(*means), _WINDOW_KEY, "left"
    )


def compute_multiscale_features(
    gps: DataFrame, can: DataFrame, lengths: Sequence[int] = (10, 60, 300)
) -> DataFrame:
    """Compute chunk features at several lengths, numbered separately per length, to compare time resolutions."""
    windows = compute_window_features(
        gps, can, [WindowShape(length, length) for length in lengths]
    )
    day = floor(col("window_start") / 86400)
    numbered = number_rows(
        windows, ["length_s", "vehicle_id"], "window_start", day, "chunk_id"
    )
    return numbered.select("length_s", "vehicle_id", "chunk_id", *windows.columns[2:])


def compute_sliding_features(
    gps: DataFrame, can: DataFrame, length: int = 60, step: int = 15
) -> DataFrame:
    """Compute features over sliding windows, so that a manoeuvre spanning a chunk boundary is captured in full."""
    return compute_window_features(gps, can, [WindowShape(length, step)]).drop(
        "length_s"
    )
