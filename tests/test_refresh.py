"""Tests for the incremental refresh of chunk features, which reads only vehicles whose stored logs changed."""

import math
import random

from pyspark.sql.functions import expr

from drivelake.chunks.features import build_chunk_summaries, compute_signal_statistics
from drivelake.chunks.grid import ChunkGrid
from drivelake.chunks.moments import merge_signal_statistics, compute_moments_per_second
from drivelake.plans.refresh import refresh_stored_features
from drivelake.sources.layout import BUCKETS_SETTING
from tests.support import (
    assert_same_rows,
    crashing_before_publish,
    fix,
    make_df,
    reading,
)

SECONDS_PER_DAY = 86400


def test_merged_moments_match_statistics_of_raw_readings(spark):
    rng = random.Random(0)
    generators = {
        "noisy": lambda: rng.choice([None, math.nan, *[rng.gauss(50, 20)] * 8]),
        "frozen": lambda: 3000.1,
        "offset": lambda: 1e5 + rng.random(),
        "infinite": lambda: rng.choice([1.0, math.inf]),
        "silent": lambda: None,
        None: lambda: 1.0,
    }
    rows = [
        reading(rng.uniform(0, 200), signal, generate())
        for signal, generate in generators.items()
        for _ in range(700)
    ]
    rows = rng.sample(rows, len(rows)) + [reading(30, "single")]
    moment_dfs = [
        compute_moments_per_second(make_df(spark, "can_log", batch))
        for batch in (rows[:1000], rows[1000:])
    ]
    grid = ChunkGrid.of(make_df(spark, "gps_log", [fix(7.5), fix(195)]))
    expected_df = compute_signal_statistics(grid, make_df(spark, "can_log", rows))
    assert_same_rows(
        merge_signal_statistics(grid, moment_dfs[0].union(moment_dfs[1])), expected_df
    )


def populate_store(spark, store, setting) -> None:
    """Append drives for the car (days 1 and 3) and the van (days 3 and 4), then refresh the features."""
    setting(BUCKETS_SETTING, 256)
    drives = [
        ("car", 7),
        ("car", 2 * SECONDS_PER_DAY),
        ("van", 2 * SECONDS_PER_DAY),
        ("van", 3 * SECONDS_PER_DAY),
    ]
    samples = [
        (start + second, vehicle)
        for vehicle, start in drives
        for second in range(0, 200, 10)
    ]
    store["gps_log"].append(
        make_df(spark, "gps_log", [fix(*sample) for sample in samples])
    )
    store["can_log"].append(
        make_df(
            spark,
            "can_log",
            [reading(sec, "speed", sec % 7, vehicle) for sec, vehicle in samples],
        )
    )
    refresh_stored_features(store)


def assert_matches_full_rebuild(store) -> None:
    gps_df, can_df = store.read_logs()
    assert_same_rows(
        store["chunk_features"].read(),
        build_chunk_summaries(ChunkGrid.of(gps_df), gps_df, can_df),
    )


def test_refresh_applies_upserts_and_deletes_after_crash(spark, store, setting):
    populate_store(spark, store, setting)
    store["can_log"].upsert(
        make_df(spark, "can_log", [reading(17, value=99.0)]), ["vehicle_id", "ts"]
    )
    store["can_log"].delete(expr("log_date = '2024-01-04'"))
    store["gps_log"].delete(
        expr("vehicle_id = 'car' AND ts > TIMESTAMP_NTZ '2024-01-03 00:01:30'")
    )
    with crashing_before_publish("chunk_features_ledger"):
        refresh_stored_features(store)
    refresh_stored_features(store)
    assert_matches_full_rebuild(store)
    store["gps_log"].delete(expr("vehicle_id = 'van'"))
    refresh_stored_features(store)
    assert_matches_full_rebuild(store)
