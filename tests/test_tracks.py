import itertools

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import percentile

from drivelake.analytics import fusion, simplify, tracks
from drivelake.functions.geo import great_circle_m
from drivelake.functions.time import epoch_second
from drivelake.logs.versions import build_track
from drivelake.queries import tracks as queries
from drivelake.queries.shared_sql import TRACK_POINTS
from drivelake.sources.dataset import read_logs
from tests.support import (
    assert_same_rows,
    at,
    connect_duckdb,
    fix,
    make_df,
    reading,
    collect_tuples,
)

METRES_PER_DEGREE = 111_194.93


def smooth_segment(seconds: list[float], positions: np.ndarray) -> list[float]:
    """Smooth positions with a sequential reference Kalman filter and Rauch-Tung-Striebel smoother."""
    means = [np.array([positions[0], 0])]
    covariances = [np.diag([9e-10, 9e-8])]
    steps = []
    for dt, position in zip(np.diff(seconds), positions[1:]):
        transition = np.array([[1, dt], [0, 1]])
        mean = transition @ means[-1]
        covariance = transition @ covariances[-1] @ transition.T + 1e-10 * np.array(
            [[dt**3 / 3, dt**2 / 2], [dt**2 / 2, dt]]
        )
        kalman_gain = covariance[:, 0] / (covariance[0, 0] + 9e-10)
        steps.append((covariances[-1] @ transition.T @ np.linalg.inv(covariance), mean))
        means.append(mean + kalman_gain * (position - mean[0]))
        covariances.append(covariance - np.outer(kalman_gain, covariance[0]))
    for n, (smoother_gain, predicted_mean) in reversed(list(enumerate(steps))):
        means[n] = means[n] + smoother_gain @ (means[n + 1] - predicted_mean)
    return [mean[0] for mean in means]


def smooth_points(points: list[tuple]) -> pa.Table:
    segments, smoothed = [], []
    for previous, point in zip([None, *points], points):
        if (
            previous is None
            or point[0] != previous[0]
            or (point[1] - previous[1]).total_seconds() > 10
        ):
            segments.append([])
        segments[-1].append(point)
    for segment in segments:
        vehicles, times, lats, lons = zip(*segment)
        seconds = [(ts - times[0]).total_seconds() for ts in times]
        lons = (
            np.array(smooth_segment(seconds, np.unwrap(lons, period=360))) + 180
        ) % 360 - 180
        smoothed += zip(vehicles, times, smooth_segment(seconds, lats), lons)
    return pa.table(
        list(map(list, zip(*smoothed))), names=["vehicle_id", "ts", "lat", "lon"]
    )


def test_smoothing_matches_reference_implementation(spark, awkward_dir):
    points = (
        connect_duckdb(awkward_dir)
        .sql(f"SELECT vehicle_id, ts, lat, lon FROM {TRACK_POINTS} ORDER BY ALL")
        .fetchall()
    )
    assert_same_rows(
        queries.kalman_smooth_gps(spark, awkward_dir), smooth_points(points)
    )


@pytest.mark.parametrize("gaps", [[10], [0.000001, 0.1, 1, 7]])
def test_smoothing_across_blocks_matches_unpartitioned_result(spark, gaps):
    rng = np.random.default_rng(0)
    seconds = np.cumsum(rng.choice(gaps, 3000)).astype(float)
    lats = 35 + rng.normal(0, 1e-4, 3000) + 20 * (rng.random(3000) < 0.05)
    fixes = [
        fix(second, lat=lat, lon=(359.9 + second * 1e-4) % 360 - 180)
        for second, lat in zip(seconds, lats)
    ]
    expected = smooth_points([(row[1], row[0], row[2], row[3]) for row in fixes])
    assert_same_rows(
        tracks.smooth(make_df(spark, "gps_log", fixes), block_s=500), expected
    )


def test_smoothing_preserves_position_of_single_point(spark):
    assert collect_tuples(
        tracks.smooth(make_df(spark, "gps_log", [fix(0, lat=1.5, lon=180.0)]))
    ) == [("car", at(0), 1.5, -180.0)]


def test_gap_of_exactly_five_minutes_does_not_split_trip(spark):
    trips_df = tracks.trips(
        make_df(spark, "gps_log", map(fix, [3400, 3700, 4000.000001]))
    )
    assert collect_tuples(
        trips_df, "trip_no", "points", "duration_s", "distance_m"
    ) == [(0, 2, 300.0, 0.0), (1, 1, 0.0, 0.0)]


def test_fusion_tracks_turn_during_gps_outage(spark):
    # Synthetic drive across the antimeridian: a 90-degree turn without GPS, wheel speed in mph and one outlier fix.
    rng = np.random.default_rng(0)
    seconds = np.arange(200)
    turn_rate = np.where((seconds >= 85) & (seconds < 115), 3.0, 0.0)
    heading = 60 + np.cumsum(turn_rate) - turn_rate / 2
    course = np.radians((heading[:-1] + heading[1:]) / 2)
    north, east = (
        np.cumsum(np.r_[0, 20 * trig_fn(course)]) / METRES_PER_DEGREE
        for trig_fn in (np.cos, np.sin)
    )
    lats = 0.01 + north
    lons = (359.985 + east) % 360 - 180
    noise = rng.normal(0, 2 / METRES_PER_DEGREE, 200) + (seconds == 30)
    fixes = [
        fix(n, "car", lats[n] + noise[n], lons[n], 72.0, heading[n])
        for n in range(200)
        if not 70 <= n < 130
    ]
    sensor_samples = [
        (n, name, value)
        for n in range(200)
        for name, value in (
            ("speed", 44.74),
            ("yaw_rate", -turn_rate[n]),
            ("accel_x", 0.0),
        )
    ]
    readings = [
        *itertools.starmap(reading, sensor_samples),
        reading(5000),
        reading(0, vehicle="no gps"),
    ]

    gps_df = make_df(spark, "gps_log", fixes)
    can_df = make_df(spark, "can_log", readings)
    fused = fusion.fuse_sensors(gps_df, can_df, block_s=100).toArrow().sort_by("ts")
    dead_reckoning_indices = [
        n
        for n, source in enumerate(fused["source"].to_pylist())
        if source == "dead_reckoning"
    ]
    assert fused.num_rows == 200 and dead_reckoning_indices == [30, *range(70, 130)]
    lon_errors = (fused["lon"].to_numpy() - lons + 180) % 360 - 180
    errors_m = np.hypot(fused["lat"].to_numpy() - lats, lon_errors) * METRES_PER_DEGREE
    assert errors_m.max() < 5
    assert fused["speed"].to_numpy() == pytest.approx(72, abs=0.5)
    assert max(fused["fix_gap_s"].to_pylist()) == 30


@pytest.mark.parametrize(("tunnel_s", "block_s"), [(900, 14_400), (2500, 300)])
def test_fusion_covers_every_second_of_long_gps_outage(spark, tunnel_s, block_s):
    seconds = range(tunnel_s + 200)
    lats = 35 + np.array(seconds) * 20 / METRES_PER_DEGREE
    fixes = [
        fix(n, lat=lats[n], speed=72.0, heading=0.0)
        for n in seconds
        if not 100 <= n < 100 + tunnel_s
    ]
    can_df = make_df(spark, "can_log", [reading(n, value=72.0) for n in seconds])
    fused = (
        fusion.fuse_sensors(make_df(spark, "gps_log", fixes), can_df, block_s=block_s)
        .toArrow()
        .sort_by("ts")
    )
    assert fused["fix_gap_s"].to_pylist() == [
        max(min(n - 99, 100 + tunnel_s - n), 0) for n in seconds
    ]
    assert np.abs(fused["lat"].to_numpy() - lats).max() * METRES_PER_DEGREE < 1


def test_fusion_uses_all_subsecond_fixes_and_external_imu(spark):
    # Ten parked vehicles each have one fix offset by a metre, at a different tenth of a second per vehicle.
    vehicle_ticks = itertools.product(range(10), range(30))
    fixes = [
        fix(n / 10, str(vehicle), lat=35 + 1e-5 * (n == 10 + vehicle), speed=0.0)
        for vehicle, n in vehicle_ticks
    ]
    imu_samples = [
        (at(n), "car", 327.67 if n == 5.5 else -3.0, 0.0, at(n))
        for n in (*range(31), 5.5)
    ]
    logs = (
        make_df(spark, "gps_log", [*fixes, fix(0)]),
        make_df(spark, "can_log", []),
        make_df(spark, "imu_log", imu_samples),
    )
    fused = fusion.fuse_sensors(*logs).toPandas()
    assert (fused.query("vehicle_id != 'car'").lat > 35 + 1e-7).sum() == 30
    assert fused.query("vehicle_id == 'car'").heading.max() == pytest.approx(
        180, abs=0.1
    )


def test_fusion_outperforms_linear_interpolation_on_held_out_fixes(spark, sample_dir):
    gps_df, can_df = read_logs(spark, sample_dir)
    is_held_out = (epoch_second() % 120).between(40, 69)
    truth_df = build_track(gps_df.where(is_held_out)).selectExpr(
        "vehicle_id", "ts", "lat AS true_lat", "lon AS true_lon"
    )
    error_m = great_circle_m("lat", "lon", "true_lat", "true_lon")
    fusion_errors, interpolation_errors = (
        estimate_df.join(truth_df, ["vehicle_id", "ts"])
        .select(percentile(error_m, [0.5, 0.9]))
        .first()[0]
        for estimate_df in (
            fusion.fuse_sensors(gps_df.where(~is_held_out), can_df),
            tracks.interpolate(gps_df.where(~is_held_out), max_gap_s=60),
        )
    )
    assert (
        fusion_errors[0] < interpolation_errors[0] / 3
        and fusion_errors[1] < interpolation_errors[1] / 2
    )


def test_fusion_returns_valid_values_for_malformed_rows(spark, awkward_dir):
    fused = queries.fuse_imu_gnss(spark, awkward_dir).toPandas()
    assert len(fused) > 2500 and not fused.duplicated(["vehicle_id", "ts"]).any()
    assert fused.eval(
        "-90 <= lat <= 90 and -180 <= lon < 180 and 0 <= heading < 360 and 0 <= speed <= 300"
    ).all()


def synchronized_euclidean_distance(start, point, end) -> float:
    """Return the distance in metres from a (time, lat, lon) point to the position interpolated at the same time."""
    fraction = (point[0] - start[0]) / (end[0] - start[0])
    lat = start[1] + fraction * (end[1] - start[1])
    lon = start[2] + fraction * ((end[2] - start[2] + 180) % 360 - 180)
    lat1, lat2, dlon = np.radians([lat, point[1], lon - point[2]])
    return (
        2
        * 6_371_000
        * np.arcsin(
            np.sqrt(
                np.sin((lat2 - lat1) / 2) ** 2
                + np.cos(lat1) * np.cos(lat2) * np.sin(dlon / 2) ** 2
            )
        )
    )


def count_required_points(points: list) -> int:
    required_count = min(len(points), 2)
    segments = [points]
    while segments:
        segment = segments.pop()
        errors_m = [
            0,
            *(
                synchronized_euclidean_distance(segment[0], point, segment[-1])
                for point in segment[1:-1]
            ),
        ]
        if max(errors_m) > 10:
            required_count = required_count + 1
            split_index = np.argmax(errors_m)
            segments += [segment[: split_index + 1], segment[split_index:]]
    return required_count


@pytest.mark.parametrize("data", ["awkward_dir", "tiny_dir"])
def test_simplified_trips_stay_within_ten_metres_with_few_points(spark, request, data):
    data_dir = request.getfixturevalue(data)
    required_count = 0
    points = collect_tuples(
        build_track(read_logs(spark, data_dir)[0]), "vehicle_id", "ts", "lat", "lon"
    )
    simplified_rows = collect_tuples(queries.simplify_tracks(spark, data_dir))
    for vehicle, trip_no, start, end, *_ in collect_tuples(
        queries.vehicle_trips(spark, data_dir)
    ):
        trip = [
            point[1:]
            for point in points
            if point[0] == vehicle and start <= point[1] <= end
        ]
        simplified_trip = [
            row for row in simplified_rows if row[:2] == (vehicle, trip_no)
        ]
        indices = np.cumsum([row[5] + 1 for row in simplified_trip]) - 1
        assert [row[2:5] for row in simplified_trip] == [
            trip[index] for index in indices
        ]
        assert indices[[0, -1]].tolist() == [0, len(trip) - 1]
        for first, last in itertools.pairwise(indices):
            assert all(
                synchronized_euclidean_distance(trip[first], point, trip[last])
                <= 10.001
                for point in trip[first + 1 : last]
            )
        required_count += count_required_points(trip)
    assert len(simplified_rows) <= 1.05 * required_count


def test_simplification_splits_long_trip_and_preserves_stop(spark):
    fixes = [fix(n, lon=(359.99 + 1e-4 * min(n, 150)) % 360 - 180) for n in range(300)]
    simplified_rows = collect_tuples(
        simplify.simplify_trips(make_df(spark, "gps_log", fixes * 2), part_s=200),
        "ts",
        "dropped",
    )
    assert simplified_rows == [
        (at(0), 0),
        (at(150), 149),
        (at(199), 48),
        (at(200), 0),
        (at(299), 98),
    ]
