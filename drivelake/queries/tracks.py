"""Geospatial queries over vehicle GPS tracks."""

from pyspark.sql import DataFrame, SparkSession

from drivelake.analytics import fusion, places, simplify, tracks
from drivelake.sources.dataset import read_logs, read_optional_table, read_table


def geotag_can_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geotag CAN readings with an as-of join to the GPS log.

    Returns one row per CAN row, with ``fix_ts``, ``lat`` and ``lon`` from the vehicle's most recent valid fix.
    These columns are null if that fix is more than five seconds old.
    """
    gps_df, can_df = read_logs(spark, data_dir)
    return tracks.geotag(can_df, gps_df)


def interpolate_gps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample GPS tracks to the CAN sampling rate so that each reading can be assigned its own position.

    Returns one row per vehicle and 100 ms step, linearly interpolated between fixes at most ten seconds apart.
    ``measured`` is true where a fix exists at that exact timestamp.
    """
    return tracks.interpolate(read_table(spark, data_dir, "gps_log"))


def kalman_smooth_gps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denoise GPS tracks with a constant-velocity Kalman smoother.

    Returns one row per track point, with its position estimated from the entire contiguous segment containing it.
    """
    return tracks.smooth(read_table(spark, data_dir, "gps_log"))


def fuse_imu_gnss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuse GPS with wheel speed, acceleration and yaw rate to estimate a trajectory through outages such as tunnels.

    Returns one row per vehicle and whole second of a trip, with position, speed, heading, ``source`` (gps or bridged)
    and ``fix_gap_s``, the time since the latest track point. ``test_lat`` and ``test_lon`` give the position under a
    simulated outage in the first 30 seconds of every three minutes. ``imu_log`` is used if present in the dataset.
    """
    return fusion.fuse_trips(
        *read_logs(spark, data_dir), read_optional_table(spark, data_dir, "imu_log")
    )


def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each vehicle's track into trips at gaps of more than five minutes.

    Returns one row per vehicle and ``trip_no``, with start and end times and positions, point count, duration and
    distance.
    """
    return tracks.trips(read_table(spark, data_dir, "gps_log"))


def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each trip to the points needed to render and replay it on a map within a ten-metre tolerance.

    Returns one row per retained point, with its ``trip_no`` and the number of points ``dropped`` since the
    previous retained point.
    """
    return simplify.simplify_trips(read_table(spark, data_dir, "gps_log"))


def trip_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip counts and travel times by origin and destination.

    Returns one row per pair of start and end grid cells, each about a kilometre wide. Zero-distance trips are
    excluded.
    """
    return places.compute_trip_flows(vehicle_trips(spark, data_dir))


def vehicle_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect where and for how long vehicles were stationary while recording.

    Returns one row per interval of at least 15 seconds below 1 km/h, with the position of its first point.
    """
    return tracks.stops(read_table(spark, data_dir, "gps_log"))


def stop_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster nearby stops across all vehicles into places, such as depots and junctions.

    Returns one row per connected component of adjacent 50-metre grid cells containing stops, identified by its
    minimum cell, with ``stops`` and ``vehicles`` counts and total ``dwell_s``.
    """
    return places.cluster_stops(vehicle_stops(spark, data_dir))


def speed_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fleet speeds by grid cell.

    Returns one row per cell of about 100 metres, with the mean, median and 85th percentile speed. Each vehicle
    contributes one observation per second, regardless of its logging rate.
    """
    return places.compute_speed_grid(read_table(spark, data_dir, "gps_log"))


def covered_cells_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fleet's geographic coverage, to show whether additional driving still increases it.

    Returns one row per date, with the number of ``fixes``, the approximate distinct count of ``cells`` (about ten
    metres wide) and the cumulative ``cells_to_date``. The estimates have a standard error of about 1%.
    """
    return places.estimate_covered_cells(read_table(spark, data_dir, "gps_log"))


def vehicle_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles that were within 50 metres of each other in the same second, such as convoys.

    Returns one row per vehicle pair and date, with the number of ``seconds`` in proximity, the first and last
    such second, and the minimum distance.
    """
    return places.find_encounters(read_table(spark, data_dir, "gps_log"))
