"""Geospatial fleet analytics: speed grids, coverage, vehicle encounters, stop clusters and trip flows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    explode,
    expr,
    hll_sketch_agg,
    hll_union_agg,
)

from drivelake.analytics.seconds import get_positions_per_second
from drivelake.chunks.grid import with_epoch_second
from drivelake.functions.geo import cartesian_m, great_circle_m, grid_cell, has_position
from drivelake.functions.telemetry import plausible_speed
from drivelake.functions.time import calendar_date, date_of_second
from drivelake.operators.components import label_touching_cells
from drivelake.operators.lookup import Lookup, total_bytes
from drivelake.operators.ordering import exact_percentiles
from drivelake.session import as_scratch_table, checkpointed, run_with_metrics

# 2**14 registers give a standard error below 1%.
_SKETCH_BITS = 14


def compute_speed_grid(gps: DataFrame, cells_per_degree: int = 1000) -> DataFrame:
    """Return the mean, median and 85th percentile speed per grid cell. A vehicle counts once per second and cell."""
    cell_cols = {
        "cell_lat": grid_cell("lat", cells_per_degree),
        "cell_lon": grid_cell("lon", cells_per_degree),
    }
    observations = (
        with_epoch_second(gps.filter(has_position() & plausible_speed().isNotNull()))
        .withColumns(cell_cols)
        .groupBy(*cell_cols, "vehicle_id", "sec")
        .agg(avg("speed").alias("speed"))
    )
    observations = as_scratch_table(observations)
    totals = observations.groupBy(*cell_cols).agg(
        count("*").alias("observations"),
        count_distinct("vehicle_id").alias("vehicles"),
        avg("speed").alias("speed_mean"),
    )
    quantiles = {"speed_p50": 0.5, "speed_p85": 0.85}
    percentiles = exact_percentiles(
        observations, list(cell_cols), "speed", quantiles, bin_width=1
    )
    return totals.join(percentiles, list(cell_cols))


def estimate_covered_cells(gps: DataFrame, cells_per_degree: int = 10_000) -> DataFrame:
    """Estimate the daily and cumulative number of distinct grid cells visited.

    The log is reduced to one HyperLogLog sketch per date. Only the sketches go through the single-partition
    window: 16 kB per date, regardless of fleet size.
    """
    cell_id = grid_cell("lat", cells_per_degree).cast("long") * (1 << 32) + grid_cell(
        "lon", cells_per_degree
    )
    daily_sketches = (
        gps.filter(col("ts").isNotNull() & has_position())
        .groupBy(calendar_date().alias("log_date"))
        .agg(
            count("*").alias("fixes"),
            hll_sketch_agg(cell_id, _SKETCH_BITS).alias("cells"),
        )
    )
    # Union each sketch with itself so the estimate uses only its registers and does not depend on row order.
    estimates = [
        f"hll_sketch_estimate(hll_union({name}, {name})) AS {name}"
        for name in ("cells", "cells_to_date")
    ]
    cumulative_sketch = hll_union_agg("cells").over(Window.orderBy("log_date"))
    return daily_sketches.withColumn("cells_to_date", cumulative_sketch).selectExpr(
        "log_date", "fixes", *estimates
    )


def find_encounters(gps: DataFrame, radius_m: float = 50) -> DataFrame:
    """Find pairs of vehicles within ``radius_m`` of each other in the same second, aggregated per date.

    This is a spatial self-join on a 3D grid. The build side assigns each position to one cell, and the probe
    side replicates it to every cell within the radius, so only vehicles close in both space and time are
    compared. The probe rows of a skewed cell are spread across many tasks.
    """
    cell_size_m = 4 * radius_m
    positions = get_positions_per_second(gps).withColumns(cartesian_m())
    positions, metrics = run_with_metrics(
        checkpointed, positions, size=total_bytes(positions)
    )
    probe_side = positions
    for axis in "xyz":
        cell_range = f"sequence(floor(({axis} - {radius_m}) / {cell_size_m}), floor(({axis} + {radius_m}) / {cell_size_m}))"
        probe_side = probe_side.withColumn(axis, explode(expr(cell_range)))
    build_side = positions.selectExpr(
        "sec",
        "vehicle_id AS vehicle_b",
        "lat AS lat_b",
        "lon AS lon_b",
        *(f"floor({axis} / {cell_size_m}) AS {axis}" for axis in "xyz"),
    )
    return (
        Lookup(build_side, ["sec", "x", "y", "z"], metrics["size"])
        .join(probe_side.withColumnRenamed("vehicle_id", "vehicle_a"))
        .filter("vehicle_a < vehicle_b")
        .withColumn("distance", great_circle_m("lat", "lon", "lat_b", "lon_b"))
        .filter(col("distance") <= radius_m)
        .groupBy("vehicle_a", "vehicle_b", date_of_second("sec").alias("log_date"))
        .agg(
            count("*").alias("seconds"),
            F.min("sec").alias("first_sec"),
            F.max("sec").alias("last_sec"),
            F.min("distance").alias("min_distance_m"),
        )
    )


def cluster_stops(stops: DataFrame, cells_per_degree: int = 2000) -> DataFrame:
    """Cluster stops into places such as depots and junctions.

    A cluster is a connected component of adjacent grid cells with stops, identified by its lowest cell id.
    """
    row_offset = 90 * cells_per_degree
    column_offset = 180 * cells_per_degree
    grid_width = 360 * cells_per_degree
    row = grid_cell("lat", cells_per_degree) + row_offset
    column = (grid_cell("lon", cells_per_degree) + column_offset) % grid_width
    visits = checkpointed(
        stops.groupBy(
            (row.cast("long") * grid_width + column).alias("cell"), "vehicle_id"
        ).agg(count("*").alias("stops"), F.sum("duration_s").alias("dwell_s"))
    )
    return (
        visits.join(
            label_touching_cells(visits.select("cell").distinct(), grid_width), "cell"
        )
        .groupBy(
            expr(f"int(label div {grid_width} - {row_offset}) AS cell_lat"),
            expr(f"int(label % {grid_width} - {column_offset}) AS cell_lon"),
        )
        .agg(
            count_distinct("cell").alias("cells"),
            F.sum("stops").alias("stops"),
            count_distinct("vehicle_id").alias("vehicles"),
            F.sum("dwell_s").alias("dwell_s"),
        )
    )


def compute_trip_flows(trips: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Return trip counts, distance and duration statistics per origin-destination pair of grid cells."""
    endpoint_cols = {
        f"{endpoint}_cell_{axis}": f"{endpoint}_{axis}"
        for endpoint in ("start", "end")
        for axis in ("lat", "lon")
    }
    cell_cols = {
        name: grid_cell(coord_col, cells_per_degree)
        for name, coord_col in endpoint_cols.items()
    }
    moving_trips = trips.filter("distance_m > 0").withColumns(cell_cols)
    return moving_trips.groupBy(*cell_cols).agg(
        count("*").alias("trips"),
        count_distinct("vehicle_id").alias("vehicles"),
        avg("distance_m").alias("distance_mean_m"),
        avg("duration_s").alias("duration_mean_s"),
        F.min("duration_s").alias("duration_min_s"),
    )
