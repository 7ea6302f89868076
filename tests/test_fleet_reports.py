"""Test fleet reports on synthetic data with known sensor faults and driving behaviour."""

import math

import pytest

from drivelake.analytics import safety, sensors
from drivelake.queries import learning
from drivelake.search.encoders import PhraseEncoder
from drivelake.search.hits import merge_hits_into_episodes
from tests.awkward_data import write_dataset
from tests.support import at, fix, make_df, reading, collect_tuples

SECONDS_PER_DAY = 86400


def test_calibration_corrects_clock_offset_and_mph_speeds(spark):
    speeds = [60 + 30 * math.sin(second / 4) for second in range(90)]
    gps = [
        fix(second, vehicle, speed=speed)
        for vehicle in ("car", "noisy")
        for second, speed in enumerate(speeds)
    ]
    can = [
        reading(second + 3, value=speed / 1.609) for second, speed in enumerate(speeds)
    ]
    noisy_rows = [
        reading(second, value=float(second * 37 % 11), vehicle="noisy")
        for second in range(90)
    ]
    can = make_df(
        spark,
        "can_log",
        [*can, *noisy_rows, reading(503, value=655.35), reading(503, "brake", 0.5)],
    )
    calibrated = sensors.calibrate(
        can, sensors.estimate_clock_offsets(make_df(spark, "gps_log", gps), can)
    )
    expected = [
        (at(second), pytest.approx(speed)) for second, speed in enumerate(speeds)
    ]
    assert collect_tuples(calibrated.filter("lag_s = 3"), "ts", "value") == [
        *expected,
        (at(500), 0.5),
        (at(500), 655.35),
    ]
    assert collect_tuples(calibrated.filter("gain IS NULL"), *can.columns) == noisy_rows


def test_single_hard_brake_on_short_drive_does_not_rank_harshest(spark):
    def make_readings(vehicle: str, seconds: int, brake_interval_s: int) -> list[tuple]:
        return [
            reading(n, value=100.0 - 20 * (n % brake_interval_s == 1), vehicle=vehicle)
            for n in range(seconds)
        ]

    can = make_df(
        spark,
        "can_log",
        [
            *make_readings("calm", 3000, 3000),
            *make_readings("wild", 3000, 30),
            *make_readings("brief", 3, 3),
        ],
    )
    styles = safety.score_driving_style(can, make_df(spark, "gps_log", []))
    ranked = collect_tuples(styles, "harshness", "vehicle_id", "braking_seconds")
    assert [row[1:] for row in ranked] == [("calm", 1), ("brief", 1), ("wild", 100)]


def test_braking_metrics_are_independent_of_speed_unit(spark):
    speeds = [100.0 - 12 * (second % 20 == 5) for second in range(60)]
    gps = make_df(
        spark,
        "gps_log",
        [fix(second, speed=speed) for second, speed in enumerate(speeds)],
    )
    for km_per_unit in (1, 1.609344):
        can = make_df(
            spark,
            "can_log",
            [
                reading(second, value=speed / km_per_unit)
                for second, speed in enumerate(speeds)
            ],
        )
        style = collect_tuples(
            safety.score_driving_style(can, gps), "distance_km", "braking_seconds"
        )
        assert style == [(pytest.approx(sum(speeds) / 3600), 3)]
        assert collect_tuples(
            safety.find_braking_hotspots(can, gps), "braking_seconds", "peak_drop"
        ) == [(3, pytest.approx(12))]


def test_speed_gain_is_estimated_from_few_samples_and_reported(spark):
    gps = make_df(spark, "gps_log", [fix(second, speed=80.0) for second in range(5)])
    can = make_df(
        spark,
        "can_log",
        [
            reading(n, value=50.0, vehicle=name)
            for n in range(5)
            for name in ("car", "van")
        ],
    )
    styles = collect_tuples(
        safety.score_driving_style(can, gps),
        "vehicle_id",
        "speed_gain",
        "gain_seconds",
        "distance_km",
    )
    assert styles == [
        ("car", 0.625, 5, pytest.approx(400 / 3600)),
        ("van", 1, 0, pytest.approx(250 / 3600)),
    ]


def test_merges_adjacent_hits_of_same_vehicle_into_one_episode(spark):
    schema = "request_id BIGINT, rank INT, vehicle_id STRING, start_ts TIMESTAMP_NTZ, end_ts TIMESTAMP_NTZ"
    starts = [
        ("car", 179),
        ("car", 0),
        ("van", 60),
        ("car", 358.5),
        (None, 0),
        (None, 0),
    ]
    hits = [
        (1, rank, vehicle, at(start), at(start + 59))
        for rank, (vehicle, start) in enumerate(starts, 1)
    ]
    hits = make_df(spark, schema, [*hits, (1, 7, "car", None, None)]).selectExpr(
        "*", "1 / rank AS similarity"
    )
    assert collect_tuples(merge_hits_into_episodes(hits), "best_rank", "chunks") == [
        (1, 2),
        *((rank, 1) for rank in range(3, 8)),
    ]


def test_encoders_are_evaluated_only_on_chunks_after_cutoff(spark, tmp_path):
    # The last chunk is deliberately mislabelled, and no chunk before the cutoff is labelled congested.
    examples = [
        (0.0, "idle"),
        (120.0, "highway"),
        (0.0, "idle"),
        (120.0, "highway"),
        (9.0, "congested"),
        (120.0, "idle"),
    ]
    tables = {
        "gps_log": [
            *(fix(60 * n, speed=speed) for n, (speed, _) in enumerate(examples)),
            fix(360),
        ],
        "scene_labels": [
            (n, "car", at(60 * n), at(60 * n + 60), scene)
            for n, (_, scene) in enumerate(examples)
        ],
    }
    report = learning.compare_encoders(
        spark, write_dataset(tmp_path, tables), [PhraseEncoder()], str(at(120))
    )
    assert collect_tuples(report, "scene", "chunks", "correct") == [
        ("congested", 1, 0),
        ("highway", 1, 1),
        ("idle", 2, 1),
    ]


def test_distilled_encoder_outperforms_token_count_and_phrase_hash(spark, large_dir):
    totals = (
        learning.compare_encoders(spark, large_dir)
        .groupBy("encoder")
        .sum("correct", "chunks")
    )
    accuracy = {
        name.partition(":")[0]: correct / chunks
        for name, correct, chunks in collect_tuples(totals)
    }
    assert accuracy["distilled"] > max(
        accuracy["token-count"], accuracy["phrase-hash"], 0.7
    )
