"""Test the per-second coverage of fused trips and their accuracy against GPS fixes, including held-out ones."""

from drivelake.analytics.fusion import fuse_trips
from drivelake.queries import tracks
from drivelake.queries.shared_sql import EPOCH_SECOND, TRACK_POINTS, haversine_sql
from tests.support import assert_same_rows, connect_duckdb, fix, make_df, collect_tuples

POINTS = f"""
    SELECT *, {EPOCH_SECOND} AS sec, epoch_us(ts) / 1e6 AS time, (sec % 180 + 180) % 180 < 30 AS withheld,
        count(*) FILTER (opens) OVER (PARTITION BY vehicle_id ORDER BY ts) AS trip
    FROM (SELECT *, ts > lag(ts) OVER (PARTITION BY vehicle_id ORDER BY ts) + INTERVAL 300 SECOND AS opens
          FROM {TRACK_POINTS})"""
SECONDS = f"""
    WITH point AS ({POINTS}), second AS (
        SELECT vehicle_id, min(ts) AS start, min(ts) FILTER (NOT withheld) AS a, max(ts) FILTER (NOT withheld) AS b,
            make_timestamp(1000000 * unnest(generate_series(min(sec), max(sec)))) AS tick
        FROM point GROUP BY vehicle_id, trip)
    SELECT second.vehicle_id, tick AS ts, (epoch_us(tick) - epoch_us(point.ts)) / 1e6 AS fix_gap_s,
        IF(fix_gap_s < 1, 'gps', 'bridged') AS source, (tick BETWEEN a AND b) IS TRUE AS is_tested
    FROM second ASOF JOIN point ON second.vehicle_id = point.vehicle_id AND tick >= point.ts WHERE tick >= start"""


def turn(start: str, end: str) -> str:
    return f"((({end}) - ({start}) + 900) % 360 - 180)"


def position_error_sql(start_prefix: str, end_prefix: str, fraction: str) -> str:
    """Return SQL for the distance in metres from point `p` to a linearly interpolated position.

    The two interpolation endpoints are identified by the prefixes of their lat/lon columns.
    """
    lat, lon = (
        f"({start_prefix}{name} + {fraction} * {turn(start_prefix + name, end_prefix + name)})"
        for name in ("lat", "lon")
    )
    return haversine_sql("p.lat", "p.lon", lat, lon)


ERRORS = f"""
    WITH point AS ({POINTS}), remaining AS (FROM point WHERE NOT withheld), error AS (
        SELECT {position_error_sql("a.", "b.", "(p.time - p.sec)")} AS position,
            IF(isfinite(p.speed), abs(a.speed + (p.time - p.sec) * (b.speed - a.speed) - p.speed), NULL) AS pace,
            a.heading + (p.time - p.sec) * {turn("a.heading", "b.heading")} AS course,
            IF(isfinite(p.heading), abs({turn("p.heading", "course")}), NULL) AS direction,
            IF(p.withheld, {position_error_sql("a.test_", "b.test_", "(p.time - p.sec)")}, NULL) AS bridged,
            IF(p.withheld, {position_error_sql("x.", "y.", "(p.time - x.time) / (y.time - x.time)")}, NULL) AS straight,
            EXISTS (FROM imu_log WHERE vehicle_id = p.vehicle_id AND {EPOCH_SECOND} = p.sec) AS has_unit
        FROM point p
        JOIN fused a ON a.vehicle_id = p.vehicle_id AND epoch(a.ts) = p.sec
        JOIN fused b ON b.vehicle_id = p.vehicle_id AND epoch(b.ts) = p.sec + 1
        ASOF JOIN remaining x ON x.vehicle_id = p.vehicle_id AND x.trip = p.trip AND x.ts <= p.ts
        ASOF JOIN remaining y ON y.vehicle_id = p.vehicle_id AND y.trip = p.trip AND y.ts >= p.ts)
    SELECT quantile_cont(position, 0.8), quantile_cont(pace, 0.8), quantile_cont(direction, 0.8),
        quantile_cont(bridged, 0.8) FILTER (has_unit),
        quantile_cont(bridged, 0.8) FILTER (NOT has_unit) / quantile_cont(straight, 0.8) FILTER (NOT has_unit)
    FROM error"""


def test_emits_one_row_per_whole_second_of_each_trip(spark, awkward_dir):
    columns = (
        "vehicle_id",
        "ts",
        "fix_gap_s",
        "source",
        "test_lat + test_lon IS NOT NULL AS is_tested",
    )
    expected = connect_duckdb(awkward_dir).sql(SECONDS).to_arrow_table()
    assert_same_rows(
        tracks.fuse_imu_gnss(spark, awkward_dir).selectExpr(*columns), expected
    )


def test_p80_errors_are_within_tolerance_including_held_out_fixes(spark, sample_dir):
    conn = connect_duckdb(sample_dir)
    conn.register("fused", tracks.fuse_imu_gnss(spark, sample_dir).toArrow())
    (
        position_error_m,
        speed_error,
        heading_error,
        holdout_error_m,
        error_ratio_vs_linear,
    ) = conn.sql(ERRORS).fetchall()[0]
    assert position_error_m <= 5 and speed_error <= 3 and heading_error <= 10
    assert holdout_error_m <= 8 and error_ratio_vs_linear <= 0.9


def test_held_out_fixes_do_not_leak_into_test_positions(spark):
    def make_fixes(vehicle: str, holdout_offset: float) -> list[tuple]:
        offsets = [holdout_offset * (second % 180 < 30) for second in range(400)]
        return [
            fix(
                n,
                vehicle,
                35 + n / 1e4 + offsets[n],
                speed=40 + offsets[n],
                heading=offsets[n],
            )
            for n in range(400)
        ]

    gps = make_df(spark, "gps_log", make_fixes("car", 0.0) + make_fixes("van", 9.0))
    fused = fuse_trips(gps, make_df(spark, "can_log", []), block_s=100)
    actual = collect_tuples(fused, "vehicle_id", "ts", "test_lat", "test_lon")
    assert len(actual) == 800 and [row[1:] for row in actual[:400]] == [
        row[1:] for row in actual[400:]
    ]
