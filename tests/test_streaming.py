"""Tests for streaming jobs, covering late data, crashes between writes and recovery on restart."""

import pytest

from drivelake.chunks.features import build_chunk_summaries
from drivelake.chunks.grid import ChunkGrid
from drivelake.schemas import SCHEMAS
from drivelake.sources.layout import BUCKETS_SETTING, vehicle_bucket
from drivelake.streaming import chunks, ingest, runner, search, sessions, signals
from drivelake.streaming.runner import Feed, await_queries
from tests.encoders import make_char_count_encoder
from tests.support import (
    assert_same_rows,
    at,
    crashing_before_publish,
    fix,
    make_df,
    only_readable,
    reading,
    collect_tuples,
    write_folder,
)

SECONDS_PER_DAY = 86400


@pytest.fixture
def gps(spark, tmp_path) -> Feed:
    return Feed(spark, f"{tmp_path}/gps", SCHEMAS["gps_log"])


@pytest.fixture
def can(spark, tmp_path) -> Feed:
    return Feed(spark, f"{tmp_path}/can", SCHEMAS["can_log"])


def send_rows(feed: Feed, *rows: tuple) -> None:
    feed.deliver(make_df(feed.spark, feed.schema, rows).coalesce(1))


def run_with_crash(start_job, table_name: str) -> None:
    with crashing_before_publish(table_name):
        await_queries(start_job())
    await_queries(start_job())


def run_and_count_state_rows(start_job) -> int:
    """Run the job and return the number of rows remaining in the state store."""
    queries = start_job()
    await_queries(queries)
    return queries[0].lastProgress.stateOperators[0].numRowsTotal


def test_ingest_appends_files_exactly_once_and_quarantines_corrupt_files(
    store, tmp_path
):
    # Synthetic files: the second is deliberately corrupt, and the third is large enough to be read in splits.
    folder = write_folder(
        tmp_path / "in",
        {"upload_id=1~can.csv": "speed\n1\n", "upload_id=2~can.csv": "speed\nERR\n"},
    )
    run_with_crash(
        lambda: ingest.ingest_files(store, folder, max_whole_bytes=50), "can_log"
    )
    write_folder(
        tmp_path / "in",
        {
            "upload_id=3~can.csv": "speed\n" + "2\n" * 100,
            "upload_id=4/gps.csv": "lat\n1\n",
        },
    )
    await_queries(ingest.ingest_files(store, folder, max_whole_bytes=50))
    assert collect_tuples(store["can_log"].read().groupBy("upload_id").count()) == [
        (1, 1),
        (3, 100),
    ]
    assert collect_tuples(store["gps_log"].read(), "upload_id") == [(4,)]
    assert collect_tuples(store.quarantine("can_log_files").read(), "upload_id") == [
        (2,)
    ]


def test_dedupe_drops_arbitrarily_late_duplicates_and_keeps_corrections(store, gps):
    malformed_fix = fix(1, lat=None, lon=float("nan"))
    send_rows(gps, fix(0), fix(0), malformed_fix, fix(0, vehicle=None), fix(9_000_000))
    run_with_crash(lambda: ingest.dedupe_fixes(store, gps), "gps_log")
    send_rows(gps, fix(0, loaded=9_000_001), malformed_fix, fix(0, speed=31.0))
    await_queries(ingest.dedupe_fixes(store, gps))
    assert collect_tuples(store["gps_log"].read(), "ts", "speed") == [
        (at(0), 30.0),
        (at(0), 31.0),
        (at(1), 30.0),
        (at(9_000_000), 30.0),
    ]
    assert store.quarantine("gps_log").read().count() == 1


def test_features_are_recomputed_when_late_fix_shifts_chunk_grid(
    spark, store, gps, can
):
    def start_job():
        return chunks.maintain_features(store, gps, can)

    send_rows(
        can, *(reading(second, value=float(second)) for second in range(-30, 200, 7))
    )
    await_queries(start_job())
    send_rows(gps, *map(fix, range(0, 200, 9)))
    await_queries(start_job())
    send_rows(gps, fix(-86_417))
    run_with_crash(start_job, "chunk_features_spans")
    gps_df, can_df = (spark.read.parquet(f"{feed.folder}/*") for feed in (gps, can))
    assert_same_rows(
        store["chunk_features"].read(),
        build_chunk_summaries(ChunkGrid.of(gps_df), gps_df, can_df),
    )


def run_and_assert_partition_pruning(
    store, start_job, vehicle: str, *dates: str
) -> None:
    """Run the job and assert that it reads and writes only the given dates of the vehicle's bucket in any table."""
    bucket = store.spark.sql(
        f"SELECT {vehicle_bucket(vehicle='?')}", [vehicle]
    ).first()[0]

    def is_allowed(path: str) -> bool:
        return "log_date=" not in path or any(
            f"log_date={date}/bucket={bucket}/" in f"{path}/" for date in dates
        )

    def get_snapshot_folders() -> set[str]:
        return {
            folder
            for name in store.table_names()
            for folder in store[name].snapshot().folders
        }

    folders_before = get_snapshot_folders()
    with only_readable(store.root, is_allowed):
        await_queries(start_job())
    changed_folders = folders_before ^ get_snapshot_folders()
    assert changed_folders and all(map(is_allowed, changed_folders))


def test_gps_epoch_timestamp_touches_only_its_vehicle_partitions(
    spark, store, gps, can, setting
):
    def start_job():
        return chunks.maintain_features(store, gps, can)

    setting(BUCKETS_SETTING, 256)
    drives = [
        ("car", 0),
        ("van", 0),
        ("van", 5 * SECONDS_PER_DAY),
        ("van", 9 * SECONDS_PER_DAY - 30),
    ]
    send_rows(
        gps,
        *(
            fix(start + second, vehicle)
            for vehicle, start in drives
            for second in (0, 60, 120)
        ),
    )
    send_rows(can, reading(9 * SECONDS_PER_DAY + 10, vehicle="van"))
    await_queries(start_job())
    send_rows(gps, fix(-16_066 * SECONDS_PER_DAY + 7, loaded=0))
    run_and_assert_partition_pruning(
        store, start_job, "car", "1980-01-06", "2024-01-01"
    )
    send_rows(gps, fix(7 * SECONDS_PER_DAY, "van"))
    await_queries(start_job())
    gps_df, can_df = store.read_logs()
    assert_same_rows(
        store["chunk_features"].read(),
        build_chunk_summaries(ChunkGrid.of(gps_df), gps_df, can_df),
    )


def test_only_new_and_renumbered_chunks_are_encoded(store, gps, can, tmp_path):
    encoder_log = tmp_path / "encoded.txt"

    def start_job():
        return chunks.maintain_vectors(
            store, gps, can, make_char_count_encoder(journal=encoder_log)
        )

    send_rows(gps, fix(0, speed=1.0), fix(120, speed=3.0), fix(180))
    await_queries(start_job())
    send_rows(gps, fix(60, speed=2.0))
    run_with_crash(start_job, "chunk_embeddings_spans")
    assert collect_tuples(
        store["chunk_embeddings"].read(), "chunk_id", "speed_mean"
    ) == [(0, 1.0), (1, 2.0), (2, 3.0)]
    assert (
        encoder_log.read_text().count("chunk_0") == 1
        and len(encoder_log.read_text().splitlines()) == 4
    )


def test_late_fix_merges_two_sessions(store, gps):
    send_rows(gps, fix(-300, speed=10.0), fix(300, speed=float("inf")), fix(600.5))
    await_queries(sessions.maintain_sessions(store, gps))
    assert sessions.read_sessions(store).count() == 3
    send_rows(gps, fix(0, speed=40.0), fix(0, speed=40.0))
    run_with_crash(lambda: sessions.maintain_sessions(store, gps), "sessions")
    expected = [
        ("car", at(-300), at(300), 4, 30.0, 40.0),
        ("car", at(600.5), at(600.5), 1, 30.0, 30.0),
    ]
    assert collect_tuples(sessions.read_sessions(store)) == expected


def test_batch_extends_multi_day_session_and_prunes_unrelated_partitions(
    store, gps, setting
):
    setting(BUCKETS_SETTING, 256)
    send_rows(
        gps,
        *map(fix, range(9 * SECONDS_PER_DAY, 11 * SECONDS_PER_DAY + 1000, 300)),
        fix(0),
        fix(11 * SECONDS_PER_DAY, "van"),
    )
    await_queries(sessions.maintain_sessions(store, gps))
    send_rows(gps, fix(11 * SECONDS_PER_DAY + 1200))
    run_and_assert_partition_pruning(
        store, lambda: sessions.maintain_sessions(store, gps), "car", "2024-01-10"
    )
    assert collect_tuples(sessions.read_sessions(store), "fixes") == [
        (1,),
        (1,),
        (581,),
    ]


def test_out_of_order_reading_is_counted_but_does_not_overwrite_latest_value(
    store, can
):
    send_rows(can, reading(10, value=1.0), reading(10, "brake"))
    await_queries(signals.latest_signals(store, can))
    send_rows(can, reading(5, value=2.0, loaded=99))
    run_with_crash(lambda: signals.latest_signals(store, can), "latest_signals")
    result = collect_tuples(
        store["latest_signals"].read(), "signal", "value", "readings"
    )
    assert result == [("brake", 1.0, 1), ("speed", 1.0, 2)]


def test_minute_window_accepts_late_data_for_exactly_one_hour(store, can):
    def start_job():
        return signals.minute_statistics(store, can)

    send_rows(can, reading(0, value=1.0), reading(3659.5))
    assert run_and_count_state_rows(start_job) == 2
    send_rows(
        can,
        reading(59.5, value=3.0, loaded=3659.5),
        reading(59, loaded=3659.5),
        reading(9000, value=None),
        reading(9000),
    )
    assert run_and_count_state_rows(start_job) == 1
    minute_stats = collect_tuples(
        store["minute_signal_stats"].read(), "minute_start", "readings", "value_mean"
    )
    assert minute_stats == [(at(0), 2, 2.0), (at(3600), 1, 1.0), (at(9000), 1, 1.0)]
    assert collect_tuples(store.quarantine("minute_signal_stats").read(), "reason") == [
        ("invalid",),
        ("not_on_time",),
    ]


def test_watermark_drops_no_rows_when_delivery_exceeds_batch_size(
    spark, store, can, monkeypatch
):
    monkeypatch.setattr(runner, "MAX_BATCH_BYTES", 1)
    can.deliver(
        make_df(
            spark, "can_log", [reading(day * 86400) for day in range(12)]
        ).repartition(4)
    )
    await_queries(signals.minute_statistics(store, can))
    assert store["minute_signal_stats"].read().count() == 12


def test_brake_join_matches_late_fixes_and_emits_unmatched_rows_at_end_of_stream(
    spark, store, gps, can, tmp_path
):
    clock = Feed(spark, f"{tmp_path}/clock", signals.CLOCK_SCHEMA)

    def start_job():
        return signals.brake_positions(store, gps, can, clock)

    send_rows(
        can,
        reading(10.2, "brake", 0.3),
        reading(11, "brake", 0.29),
        reading(3609, "brake", 0.9),
    )
    send_rows(gps, fix(9.2), fix(10.2), fix(3609, "other"))
    await_queries(start_job())
    send_rows(gps, fix(9.3, loaded=3609.3))
    await_queries(start_job())
    signals.end_feeds(clock)
    assert run_and_count_state_rows(start_job) == 2
    assert collect_tuples(store["brake_positions"].read(), "ts", "fix_ts") == [
        (at(10.2), at(9.3)),
        (at(10.2), at(10.2)),
        (at(3609), None),
    ]


def test_backlog_is_joined_per_delivery_without_storing_duplicates_in_state(
    spark, store, gps, can, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "MAX_BATCH_BYTES", 1)
    clock = Feed(spark, f"{tmp_path}/clock", signals.CLOCK_SCHEMA)
    for day in range(3):
        send_rows(can, *[reading(day * SECONDS_PER_DAY, "brake", 0.5)] * 3000)
        send_rows(gps, *[fix(day * SECONDS_PER_DAY, speed=None)] * 2)
    assert (
        run_and_count_state_rows(
            lambda: signals.brake_positions(store, gps, can, clock)
        )
        == 2
    )
    assert store["_streams/brake_positions_backlog"].snapshot().version == 2
    assert collect_tuples(
        store["brake_positions"].read().groupBy("fix_ts").count()
    ) == [(at(n * SECONDS_PER_DAY), 6000) for n in range(3)]


def test_new_chunk_evicts_lowest_ranked_search_result(spark, store, tmp_path):
    def make_vector(slope: float) -> list[float]:
        return [1.0, slope] + [0.0] * 382

    feed = Feed(spark, f"{tmp_path}/vectors", "chunk_id BIGINT, vector ARRAY<FLOAT>")
    requests_df = make_df(spark, "search_requests", [(1, "", 2, make_vector(0))])
    send_rows(feed, (5, make_vector(1)), (6, make_vector(2)), (7, None))
    run_with_crash(
        lambda: search.standing_search(store, feed, requests_df),
        "quarantine/standing_answers",
    )
    send_rows(feed, (4, make_vector(1)), (8, make_vector(3)))
    await_queries(search.standing_search(store, feed, requests_df))
    assert collect_tuples(search.read_search_results(store), "rank", "chunk_id") == [
        (1, 4),
        (2, 5),
    ]
    assert collect_tuples(
        store.quarantine("standing_answers").read(), "chunk_id", "reason"
    ) == [(7, "missing")]
