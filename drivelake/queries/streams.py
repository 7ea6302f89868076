"""Streaming jobs backfilled from a dataset. Each returns its output table after the final micro-batch."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from drivelake.chunks.features import GPS_FEATURES, with_signal_columns
from drivelake.queries.embedding import stored_vectors
from drivelake.schemas import GPS_COLUMNS, SCHEMAS
from drivelake.search.encoders import Encoder, TokenCountEncoder
from drivelake.session import new_scratch_path, tuned
from drivelake.sources.dataset import read_logs, read_table
from drivelake.sources.recorder import unpack_uploads
from drivelake.sources.store import Store
from drivelake.streaming import chunks, ingest, search, sessions, signals
from drivelake.streaming.replay import split_by_arrival, split_by_hash, replay
from drivelake.streaming.runner import Feed, await_queries


def _create_feed(spark: SparkSession, schema: str) -> Feed:
    return Feed(spark, new_scratch_path(spark, "feed"), schema)


def _backfill(
    spark: SparkSession, data_dir: str, job: Callable[..., list], *log_names: str
) -> Store:
    """Replay the named logs through ``job(store, *feeds)`` in arrival order and return the new store."""
    store = Store.scratch(spark)
    log_dfs = [read_table(spark, data_dir, name) for name in log_names]
    feeds = [_create_feed(spark, SCHEMAS[name]) for name in log_names]
    replay(
        dict(zip(feeds, log_dfs)),
        split_by_arrival(log_dfs[0]),
        partial(job, store, *feeds),
    )
    return store


def stream_ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming recorder files to the logs exactly once, quarantining invalid files instead.

    Returns one row per upload that produced rows, aggregated from the stored logs, with its row count, first and
    last timestamps and ``speed_sum``.
    """
    store = Store.scratch(spark)
    upload_dir = new_scratch_path(spark, "uploads")
    for batch_filter in split_by_hash("upload_id"):
        unpack_uploads(
            read_table(spark, data_dir, "csv_uploads").filter(batch_filter), upload_dir
        )
        with tuned(spark):
            await_queries(ingest.ingest_files(store, upload_dir))
    gps_df, can_df = store.read_logs()
    return (
        gps_df.selectExpr(
            "upload_id", "'gps_log' AS log_name", "vehicle_id", "ts", "speed"
        )
        .union(
            can_df.selectExpr(
                "upload_id",
                "'can_log'",
                "vehicle_id",
                "ts",
                "IF(signal = 'speed', value, NULL)",
            )
        )
        .groupBy("upload_id", "log_name", "vehicle_id")
        .agg(
            count("*").alias("row_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.sum("speed").alias("speed_sum"),
        )
    )


def stream_dedupe_gps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the GPS stream, no matter how late the duplicates arrive.

    Returns one row per distinct fix. Corrections are retained because they differ in at least one value.
    """
    return (
        _backfill(spark, data_dir, ingest.dedupe_fixes, "gps_log")["gps_log"]
        .read()
        .select(*GPS_COLUMNS)
    )


def stream_chunk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update chunk features from the GPS and CAN streams, including late-arriving rows.

    Returns one row per vehicle and ``window_start``, with the same GPS features and core signal means as a batch
    build.
    """
    stored_df = _backfill(
        spark, data_dir, chunks.maintain_features, "gps_log", "can_log"
    )["chunk_features"].read()
    features_df = stored_df.select(
        "vehicle_id", "window_start", "num_rows", *GPS_FEATURES, "signals"
    )
    return with_signal_columns(features_df, statistics=["mean"]).drop("signals")


def stream_embed_chunks(
    spark: SparkSession, data_dir: str, encoder: Encoder = TokenCountEncoder()
) -> DataFrame:
    """Incrementally update the search index from the GPS and CAN streams, encoding only new or changed texts.

    Returns one row per chunk, with the same text and vector as a batch build.
    """
    store = _backfill(
        spark,
        data_dir,
        partial(chunks.maintain_vectors, encoder=encoder),
        "gps_log",
        "can_log",
    )
    columns = [
        "vehicle_id",
        "chunk_id",
        "num_rows",
        "start_ts",
        "end_ts",
        "text_repr",
        "vector",
    ]
    return stored_vectors(store).select(columns)


def stream_minute_signal_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute statistics of every signal for a live dashboard.

    Returns one row per vehicle, signal and clock minute, based on readings that arrive within an hour. All other
    readings are quarantined, which allows the stream to evict state for old windows.
    """
    return _backfill(spark, data_dir, signals.minute_statistics, "can_log")[
        "minute_signal_stats"
    ].read()


def stream_latest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the latest value of each vehicle's signals.

    Returns one row per vehicle and signal, with the latest finite value, its timestamps and a running count of
    ``readings``.
    """
    return _backfill(spark, data_dir, signals.latest_signals, "can_log")[
        "latest_signals"
    ].read()


def stream_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the GPS stream, merging sessions when a late-arriving fix bridges the gap between them.

    Returns one row per session (a vehicle's consecutive fixes at most five minutes apart), with its start and end
    times, number of ``fixes`` and speed statistics.
    """
    return sessions.read_sessions(
        _backfill(spark, data_dir, sessions.maintain_sessions, "gps_log")
    )


def stream_gps_can_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate hard braking in real time with a stream-stream join of CAN readings and GPS fixes.

    Returns one row per pair of a brake reading of at least 0.3 and a fix in the preceding second. An unmatched
    reading yields one row with null GPS columns. Rows that arrive more than an hour late are excluded.
    """
    store, (gps_df, can_df) = Store.scratch(spark), read_logs(spark, data_dir)
    can_feed = _create_feed(spark, SCHEMAS["can_log"])
    gps_feed = _create_feed(spark, SCHEMAS["gps_log"])
    clock_feed = _create_feed(spark, signals.CLOCK_SCHEMA)
    job = partial(signals.brake_positions, store, gps_feed, can_feed, clock_feed)
    replay(
        {gps_feed: gps_df, can_feed: can_df},
        split_by_arrival(gps_df),
        job,
        partial(signals.end_feeds, clock_feed),
    )
    return store["brake_positions"].read()


def stream_standing_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update saved search results as chunks are indexed, scoring each chunk only once.

    Returns one row per request and ``rank``, matching an exact search over all chunks indexed so far.
    """
    store = Store.scratch(spark)
    feed = _create_feed(spark, SCHEMAS["chunk_vectors"])
    job = partial(
        search.standing_search,
        store,
        feed,
        read_table(spark, data_dir, "search_requests"),
    )
    replay(
        {feed: read_table(spark, data_dir, "chunk_vectors")},
        split_by_hash("chunk_id"),
        job,
    )
    return search.read_search_results(store)
