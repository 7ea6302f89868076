"""Check each query against hand-computed results on synthetic boundary-case inputs."""

import math
from datetime import date, datetime

import pytest
from pytest import approx

from drivelake.queries import chunking, ingestion, requests, searching, signals, tracks
from tests.awkward_data import write_dataset
from tests.support import START_SEC, at, fix, reading, collect_tuples

SECONDS_PER_DAY = 86400
FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 2)
METRES_PER_DEGREE = 111_194.926_645
EAST = [1.0] + [0.0] * 383
NORTH = [0.0, 1.0] + [0.0] * 382


@pytest.fixture
def answer(spark, tmp_path):
    return lambda query, *columns, **tables: collect_tuples(
        query(spark, write_dataset(tmp_path, tables)), *columns
    )


def test_chunk_coverage_assigns_each_row_to_first_matching_category(answer):
    can = [
        *map(reading, (9.9, 10, 69.9, 70, 129.9, 130)),
        reading(20, vehicle="van"),
        (None, "van"),
    ]
    assert answer(
        chunking.chunk_coverage,
        gps_log=[fix(10.5), fix(130), fix(0, None)],
        can_log=can,
    ) == [
        ("can_log", "car", 6, 0, 0, 1, 1, 2, 2),
        ("can_log", "van", 2, 1, 1, 0, 0, 0, 0),
        ("gps_log", "car", 2, 0, 0, 0, 1, 0, 1),
        ("gps_log", None, 1, 1, 0, 0, 0, 0, 0),
    ]


def test_multiscale_features_assign_ids_and_drop_last_window_per_length(answer):
    gps = [fix(3, speed=10.0), fix(12.9, speed=20.0), fix(33, speed=60.0), fix(302.9)]
    columns = ("length_s", "chunk_id", "window_start", "speed_mean", "can_speed_mean")
    assert answer(
        chunking.chunk_features_multiscale,
        *columns,
        gps_log=gps,
        can_log=[reading(13, value=7.0)],
    ) == [
        (10, 0, START_SEC + 3, 15, None),
        (10, 1, START_SEC + 33, 60, None),
        (60, 0, START_SEC + 3, 30, 7),
    ]


def test_header_layouts_use_first_listed_alias_and_are_whitespace_sensitive(answer):
    header = 'Latitude,"lat", lon,spd'
    files = [
        ("a", "gps.csv", f"﻿{header}\r\n1"),
        (None, "gps.csv", f"\n{header}"),
        ("b", "GPS.csv", "lat"),
    ]
    uploads = [
        (n, vehicle, name, at(0), at(0), content)
        for n, (vehicle, name, content) in enumerate(files)
    ]
    assert answer(ingestion.gps_header_layouts, csv_uploads=uploads) == [
        (header, 2, 1, "lat", None, "spd", None)
    ]


def test_decode_obd_replies_assigns_first_matching_status(answer):
    payloads = [
        (5, "04410c1af8"),
        (4, "04410c1a"),
        (3, "02410d"),
        (3, "027f0c"),
        (2, "0241"),
        (8, "04410c1af8"),
    ]
    frames = [
        (at(n), "car", 0x7E8, size, bytes.fromhex(payload))
        for n, (size, payload) in enumerate(payloads)
    ]
    tables = {
        "can_frames": frames,
        "signal_defs": [("rpm", 0x7E8, 12, 24, 16, True, False, 0.25, 0.0, "rpm")],
    }
    assert [row[2:] for row in answer(ingestion.decode_obd_replies, **tables)] == [
        ("ok", 12, "rpm", 1726),
        ("short", 12, "rpm", None),
        ("unknown_pid", 13, None, None),
        ("refused", None, None, None),
        *[("malformed", None, None, None)] * 2,
    ]


def test_validate_requests_reports_first_validation_error(answer):
    log_requests = [
        (1, "x", None, "?", None, 10_001),
        (2, "GPS_LOG", None, "?", None, 1),
        (3, None, None, "", "?", None),
    ]
    log_requests += [
        (4, "can_log", "nobody", "2024-03-05+09:00", "2024-03-04T10:00:00 JST", 10_000)
    ]
    search_requests = [
        (1, None, 0, None),
        (2, "", 51, None),
        (3, "", 50, [0.0] * 384),
        (4, "", None, EAST),
    ]
    tables = {
        "log_requests": log_requests,
        "search_requests": search_requests,
        "chunk_requests": [(1, "car", 0), (2, "car", 1)],
    }
    assert [
        row[2]
        for row in answer(
            requests.validate_requests, gps_log=[fix(0), fix(120)], **tables
        )
    ] == [
        *("ok", "not_found"),
        *("bad_limit", "unknown_log", "bad_time", "ok"),
        *("missing_text", "bad_top_k", "bad_vector", "ok"),
    ]


def test_filtered_search_applies_inclusive_bounds_before_top_k(answer):
    cutoff = datetime(2023, 9, 1)
    before_cutoff = datetime(2023, 8, 31, 23, 59, 59)
    cases = [
        (19.9, 30, cutoff),
        (20.0, 29, cutoff),
        (20.0, 30, before_cutoff),
        (math.inf, 30, cutoff),
        (20.0, 30, cutoff),
    ]
    chunks = [
        (n, "", "", EAST if n < 4 else NORTH, speed, 0, 0, 0, *rest)
        for n, (speed, *rest) in enumerate(cases)
    ]
    result = answer(
        searching.search_filtered,
        chunk_vectors=chunks,
        search_requests=[(9, "", 1, EAST)],
    )
    assert result == [(9, 1, 4, None, 20, cutoff, 0)]


def test_chunk_matched_by_two_searches_returns_its_readings_once(answer):
    can = [
        reading(59.9, "brake"),
        reading(60, "wiper"),
        reading(60, "wiper"),
        reading(119.9, None),
        reading(120),
    ]
    search_requests = [
        (1, "wiper", 1, None),
        (2, "wiper wiper", 1, None),
        (3, "brake", 0, None),
    ]
    tables = {
        "gps_log": [fix(0), fix(60), fix(120)],
        "can_log": can,
        "search_requests": search_requests,
    }
    result = answer(
        searching.search_hit_readings,
        "ts",
        "chunk_id",
        "requests",
        "best_rank",
        **tables,
    )
    assert result == [(at(second), 1, 2, 1) for second in (60, 60, 119.9)]


def test_geotag_forward_fills_five_seconds_and_uses_latest_fix_version(answer):
    gps = [fix(10, lat=36.0), fix(10, lat=34.0, loaded=99), fix(12, lat=0.0, lon=0.0)]
    result = answer(
        tracks.geotag_can_readings,
        "ts",
        "lat",
        gps_log=gps,
        can_log=map(reading, (9.9, 10, 15, 15.001)),
    )
    assert [lat for _, lat in result] == [None, 34, 34, None]


def test_stop_requires_fifteen_seconds_with_gaps_of_at_most_ten(answer):
    speeds = {
        0: 0.9,
        5: -1.0,
        10: 0.0,
        15: 0.0,
        16: 1.0,
        20: 0.0,
        30.5: 0.0,
        40: 0.0,
        45: 0.0,
    }
    result = answer(
        tracks.vehicle_stops,
        gps_log=[fix(second, speed=speed) for second, speed in speeds.items()],
    )
    assert result == [("car", at(0), at(15), 15, 3, 35, 139)]


def test_trip_flows_exclude_stationary_trips(answer):
    trips = [("car", 0, 100), ("car", 1000, 200), ("van", 0, 300)]
    gps = [
        fix(start + end * duration, vehicle, lat=0.005 + end * 0.01)
        for vehicle, start, duration in trips
        for end in (0, 1)
    ]
    result = answer(tracks.trip_flows, gps_log=[*gps, fix(5000), fix(5001)])
    assert result == [
        (0, 13900, 1, 13900, 3, 2, approx(METRES_PER_DEGREE / 100), 200, 100)
    ]


def test_speed_grid_weights_seconds_equally_and_floors_coordinates(answer):
    speeds = [
        (0, "car", 0.0),
        (0.5, "car", 20.0),
        (1, "car", 300.0),
        (0, "van", 50.0),
        (2, "van", 300.5),
    ]
    result = answer(
        tracks.speed_grid,
        gps_log=[
            fix(second, vehicle, -0.0005, 0.0005, v) for second, vehicle, v in speeds
        ],
    )
    assert result == [(-1, 0, 3, 2, 120, 50, approx(225))]


def test_encounters_match_within_fifty_metres_across_antimeridian(answer):
    def lon_past_antimeridian(metres: float) -> float:
        return -180 + metres / METRES_PER_DEGREE

    gps = [fix(second, "a", 0.0, 180.0) for second in (0, 1, 2)]
    gps += [
        fix(second, "B", 0.0, lon_past_antimeridian(metres))
        for second, metres in ((0.9, 49.9), (1, 10), (1.5, 50.1), (3, 0))
    ]
    result = answer(tracks.vehicle_encounters, gps_log=gps)
    assert result == [("B", "a", FIRST, 1, START_SEC, START_SEC, approx(49.9))]


def test_merged_timeseries_takes_all_fields_from_last_fix_per_second(answer):
    can = [
        reading(0, value=1.0),
        reading(0.9, value=3.0),
        reading(0, value=math.nan),
        reading(2, "Speed"),
    ]
    assert answer(
        signals.merged_timeseries,
        gps_log=[fix(0, loaded=9), fix(0.5, lat=None)],
        can_log=can,
    ) == [
        ("car", START_SEC, 2, 3, None, 139, 30, 90, None, 2, None, None),
        ("car", START_SEC + 2, 0, 1, *[None] * 8),
    ]


def test_forward_fill_is_limited_to_two_seconds(answer):
    can = [
        reading(0, "brake", 0.5),
        reading(1, "brake", None),
        reading(2, value=9.0),
        reading(2.001, value=8.0),
    ]
    assert answer(
        signals.can_wide_filled, "ts", "brake", "speed", "filled", can_log=can
    ) == [
        (at(0), 0.5, None, 0),
        (at(2), 0.5, 9, 1),
        (at(2.001), None, 8, 0),
    ]


def test_rollup_distinguishes_null_vehicle_from_total(answer):
    can = [
        reading(0, value=1.0),
        reading(SECONDS_PER_DAY, value=3.0),
        reading(SECONDS_PER_DAY, value=5.0),
        (None, None, "speed", 11.0),
    ]
    assert [
        row[:1] + row[2:]
        for row in answer(
            signals.signal_rollup, can_log=[*can, reading(0, value=math.inf)]
        )
    ] == [
        ("day", "car", FIRST, 1, 1, None, 1, 1),
        ("day", "car", SECOND, 2, 4, approx(math.sqrt(2)), 3, 5),
        ("day", None, None, 1, 11, None, 11, 11),
        ("fleet", None, None, 4, 5, approx(math.sqrt(56 / 3)), 1, 11),
        ("vehicle", "car", None, 3, 3, approx(2), 1, 5),
        ("vehicle", None, None, 1, 11, None, 11, 11),
    ]


def test_correlation_requires_three_seconds_and_nonzero_variance(answer):
    series = {
        "B": [1.0, 2.0, 3.0],
        "a": [1.0, 3.0, 2.0],
        "flat": [0.1] * 3,
        "short": [1.0, 2.0],
    }
    can = [
        reading(n, signal, value)
        for signal, values in series.items()
        for n, value in enumerate(values)
    ]
    result = answer(
        signals.signal_correlations,
        can_log=[*can, reading(0.5, "B", 0.0), reading(0.7, "B", 2.0)],
    )
    assert [row[2:] for row in result if row[1] == "B"] == [
        ("a", 3, approx(0.5)),
        ("flat", 3, None),
        ("short", 2, None),
    ]


def test_daily_summary_counts_distinct_seconds_and_splits_at_midnight(answer):
    gps = [
        fix(0, speed=30.0),
        fix(0.5, speed=40.0),
        fix(1, speed=1.0),
        fix(2, speed=0.0),
        fix(SECONDS_PER_DAY - 0.1, speed=-1.0),
    ]
    can = [
        reading(0, "brake", 0.0),
        reading(SECONDS_PER_DAY, "brake", 0.1),
        reading(SECONDS_PER_DAY + 0.5, "brake", 0.2),
    ]
    assert answer(signals.vehicle_daily_summary, gps_log=gps, can_log=can) == [
        ("car", FIRST, 4, 1, 2, 0, approx(0.01), 40),
        ("car", SECOND, 0, 1, 0, 1, 0, None),
    ]


def test_histogram_puts_full_throttle_in_last_bin(answer):
    samples = [
        (0, 9.9, 0.1),
        (0.5, 10.0, 0.0),
        (1, 19.9, 0.19),
        (2, 300.0, 1.0),
        (3, 300.1, 0.5),
        (4, 5.0, 1.1),
    ]
    can = [
        row
        for n, speed, throttle in samples
        for row in (reading(n, value=speed), reading(n, "throttle", throttle))
    ]
    result = answer(signals.speed_throttle_histogram, can_log=can)
    assert result == [("car", 1, 1, 2, approx(2 / 3)), ("car", 30, 9, 1, approx(1 / 3))]


def test_consecutive_harsh_braking_seconds_form_one_event_and_one_hotspot(answer):
    speeds = {0: 100.0, 1: 89.5, 2: 78.75, 3: 58.75, 5: 10.0}
    can = [
        *(reading(n, value=speed) for n, speed in speeds.items()),
        reading(0.9, "brake"),
        reading(1, "brake", 0.6),
    ]
    gps = [fix(0), fix(2), fix(3), fix(60), fix(0, "van"), fix(1, "van", lat=36.0)]
    result = answer(signals.harsh_braking_events, gps_log=gps, can_log=can)
    assert result == [("car", START_SEC + 2, START_SEC + 3, 89.5, 58.75, 20, 0.6, 0)]
    assert answer(signals.braking_hotspots, gps_log=gps, can_log=can) == [
        (35_000, 139_000, 2, 1, 2, 20)
    ]


def test_signal_gap_is_over_five_and_at_most_three_hundred_seconds(answer):
    can = [*map(reading, (0, 5, 305, 605.5)), reading(100, value=None)]
    result = answer(
        signals.signal_gaps,
        can_log=can,
        gps_log=[*map(fix, (5, 6, 6, 305)), fix(7, lat=None)],
    )
    assert result == [("car", "speed", at(5), at(305), 300, 2)]


def test_signal_is_stuck_after_thirty_seconds_at_constant_nonzero_value(answer):
    runs = [("car", 7.0, 5), ("van", 0.0, 5), ("bus", 7.0, 4.9), ("cab", 7.0, 5.1)]
    can = [
        reading(n * step, value=value, vehicle=vehicle)
        for vehicle, value, step in runs
        for n in range(7)
    ]
    result = answer(
        signals.stuck_signals,
        can_log=[*can, reading(12, value=math.nan), reading(5, value=9.0, loaded=0)],
    )
    assert result == [("car", "speed", at(0), at(30), 7, 7)]


def test_sensor_agreement_weights_seconds_equally_and_has_null_gain_when_stationary(
    answer,
):
    gps = [fix(0, speed=10.0), fix(1, speed=20.0), fix(2), fix(0, "van", speed=0.0)]
    can = [
        reading(n, value=value)
        for n, value in ((0, 8.0), (0.5, 14.0), (1, 13.0), (2, 655.35))
    ]
    result = answer(
        signals.speed_sensor_agreement,
        gps_log=gps,
        can_log=[*can, reading(0, vehicle="van")],
    )
    assert result == [("car", 2, -3, 5, approx(0.74)), ("van", 1, 1, 1, None)]


def test_arrival_delays_ignore_order_within_batch_and_exactly_one_hour_is_not_late(
    answer,
):
    gps = [
        fix(100, loaded=90),
        fix(80, loaded=90),
        fix(100, loaded=3700),
        fix(99, loaded=3700),
        fix(0, None),
    ]
    assert answer(signals.arrival_delays, gps_log=gps) == [
        ("gps_log", FIRST, 4, 1, 1, 1805, approx(3600.97), 3601)
    ]
