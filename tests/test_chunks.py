import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from drivelake.chunks.features import (
    chunk_features,
    build_chunk_summaries,
    collect_signal_names,
)
from drivelake.chunks.grid import ChunkGrid
from drivelake.chunks.shape import compute_chunk_motion, compute_chunk_spectrum
from drivelake.chunks.text import describe_chunks
from drivelake.chunks.windows import compute_sliding_features
from drivelake.operators.lookup import BROADCAST_SETTING
from drivelake.plans import indexing, serving
from drivelake.queries import chunking
from tests.support import (
    START_SEC,
    assert_same_rows,
    fix,
    make_df,
    reading,
    collect_tuples,
)


def logs(spark, fixes, readings=()):
    return make_df(spark, "gps_log", fixes), make_df(spark, "can_log", readings)


def features(spark, fixes, readings=(), **grid_options):
    gps_df, can_df = logs(spark, fixes, readings)
    return chunk_features(ChunkGrid.of(gps_df, **grid_options), gps_df, can_df)


def collect_descriptions(spark, fixes, readings=(), length=60) -> list[str]:
    gps_df, can_df = logs(spark, fixes, readings)
    return [
        text
        for (text,) in collect_tuples(
            describe_chunks(
                build_chunk_summaries(ChunkGrid.of(gps_df, length), gps_df, can_df)
            ),
            "text_repr",
        )
    ]


def test_window_containing_last_fix_is_dropped(spark):
    fixes = [
        fix(second, str(length))
        for length in (30, 60, 61, 120, 121, 180, 600)
        for second in range(length)
    ]
    counts = dict(collect_tuples(features(spark, fixes).groupBy("vehicle_id").count()))
    assert counts == {"61": 1, "120": 1, "121": 2, "180": 2, "600": 9}
    assert features(spark, []).count() == 0


def test_windows_start_at_first_fix_and_exclude_earlier_readings(spark):
    readings = [
        reading(second, value=value)
        for second, value in ((6.9, 100.0), (7, 1.0), (66.9, 3.0), (67, 5.0))
    ]
    result_df = features(
        spark, [fix(second + 0.5) for second in range(7, 128)], readings
    )
    assert collect_tuples(result_df, "window_start", "can_speed_mean") == [
        (START_SEC + 7, 2.0),
        (START_SEC + 67, 5.0),
    ]


def test_chunk_ids_stay_consecutive_across_empty_windows(spark):
    result_df = features(spark, map(fix, [0, 1, 130, 9_000_000, 9_000_100]))
    expected = [
        (0, START_SEC, 2),
        (1, START_SEC + 120, 1),
        (2, START_SEC + 9_000_000, 1),
    ]
    assert collect_tuples(result_df, "chunk_id", "window_start", "num_rows") == expected


def test_grid_is_per_vehicle_unless_grouping_keys_are_empty(spark):
    fixes = [fix(second, "a") for second in range(61)] + [
        fix(second, "b") for second in range(30, 91)
    ]
    assert collect_tuples(
        features(spark, fixes), "vehicle_id", "chunk_id", "num_rows"
    ) == [("a", 0, 60), ("b", 0, 60)]
    assert collect_tuples(features(spark, fixes, by=()), "chunk_id", "num_rows") == [
        (0, 90)
    ]


def test_nan_is_excluded_from_statistics_but_included_in_row_count(spark):
    result_df = features(
        spark,
        [
            fix(0, speed=1.0),
            fix(1, speed=math.nan),
            fix(2, speed=3.0),
            fix(60),
            fix(120),
        ],
    )
    assert collect_tuples(result_df, "speed_mean", "speed_std", "num_rows") == [
        (2.0, math.sqrt(2), 3),
        (30.0, None, 1),
    ]


def test_feature_columns_support_arbitrary_signal_names(spark):
    names = ["speed", "Speed", "tyre.front left", None]
    gps_df, can_df = logs(
        spark,
        [fix(0), fix(60)],
        [reading(1, name, float(n)) for n, name in enumerate(names)],
    )
    row = (
        chunk_features(
            ChunkGrid.of(gps_df), gps_df, can_df, collect_signal_names(can_df)
        )
        .first()
        .asDict()
    )
    assert [row[f"can_{name}_max"] for name in names[:3]] == [0, 1, 2] and len(
        row
    ) == 10 + 12


def test_description_matches_exact_text(spark):
    fixes = [
        fix(
            n,
            lat=35.68 + 0.001 * n,
            lon=139.76 + 0.001 * n,
            speed=30.0 + n,
            heading=18.0 * n,
        )
        for n in range(20)
    ]
    readings = [
        reading(n, signal, float(n))
        for n in range(20)
        for signal in ("throttle", "engine_rpm", "brake")
    ]
    assert collect_descriptions(spark, fixes, readings, length=10) == [
        "Vehicle driving segment from file chunk_0.parquet. Speed: mean=34.50, std=3.03, max=39.00, min=30.00. "
        "GPS range: lat=[35.680000, 35.689000], lon=[139.760000, 139.769000]. CAN brake: mean=4.50. "
        "CAN engine_rpm: mean=4.50. CAN throttle: mean=4.50. Heading: mean=81.0. Segment contains 10 data points."
    ]


def test_description_of_single_fix_without_readings(spark):
    (text,) = collect_descriptions(spark, [fix(0, heading=None), fix(60)])
    assert (
        "std=nan, max=30.00" in text
        and "139.000000]. Heading: mean=nan. Segment contains 1 data" in text
    )


def test_motion_handles_heading_and_longitude_wraparound(spark):
    gps_df, _ = logs(
        spark,
        [
            fix(0, lat=0.0, lon=179.999, heading=350.0),
            fix(1, lat=0.0, lon=-179.999, heading=10.0),
            fix(60),
        ],
    )
    assert collect_tuples(compute_chunk_motion(gps_df))[0][2:] == pytest.approx(
        (0, math.cos(math.radians(10)), 0.002, 222.38985)
    )


def test_spectrum_finds_peak_frequency_regardless_of_dc_offset(spark):
    sine_readings = [
        reading(n, "steering", 500 + math.sin(2 * math.pi * n / 10)) for n in range(60)
    ]
    constant_readings = [reading(n, "speed", 0.1) for n in range(60)]
    spectra = collect_tuples(
        compute_chunk_spectrum(
            *logs(spark, [fix(0), fix(60)], sine_readings + constant_readings)
        ),
        "signal",
        "power_low",
        "power_mid",
        "peak_hz",
    )
    assert spectra == [("speed", 0, 0, None), ("steering", 0, pytest.approx(15), 0.1)]


def test_sliding_windows_with_length_not_divisible_by_step(spark):
    features_df = compute_sliding_features(
        *logs(
            spark, map(fix, range(22)), [reading(n, value=float(n)) for n in range(22)]
        ),
        length=10,
        step=4,
    )
    result = collect_tuples(features_df, "window_start", "num_rows", "can_speed_mean")
    assert result == [(START_SEC + s, 10, s + 4.5) for s in (0, 4, 8)]


def test_chunk_features_are_unchanged_with_broadcast_disabled(
    spark, awkward_dir, setting
):
    expected = chunking.chunk_features(spark, awkward_dir).toArrow()
    setting(BROADCAST_SETTING, 0)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.files.maxPartitionBytes", 50_000)
    assert_same_rows(chunking.chunk_features(spark, awkward_dir), expected)


def test_stored_chunks_are_sorted_by_time_and_rebuild_removes_stale_chunks(
    spark, store
):
    assert (
        indexing.build_chunks(
            store, *logs(spark, map(fix, range(180, -1, -1)), [reading(0, "yaw_rate")])
        )
        == 3
    )
    (file,) = Path(store["chunks/rows"].path).glob("*/bucket=*/*.parquet")
    assert pq.ParquetFile(file).read()["sec"].to_pylist() == list(
        range(START_SEC, START_SEC + 180)
    )
    result = collect_tuples(
        store["chunks/summaries"].read().selectExpr("inline(signals)"), "signal", "max"
    )
    assert result == [("yaw_rate", 1.0)]
    assert (
        indexing.build_chunks(store, *logs(spark, map(fix, range(31))), length=30) == 1
    )
    assert collect_tuples(serving.list_chunks(store), "chunk_file") == [
        ("chunk_0.parquet",)
    ]
    assert store["chunks/rows"].read().count() == 30
