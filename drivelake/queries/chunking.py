"""Queries that split the logs into chunks and compute chunk features."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from drivelake.chunks import features, shape, windows
from drivelake.chunks.grid import ChunkGrid, compute_chunk_coverage
from drivelake.chunks.text import describe_logs
from drivelake.functions.time import timestamp
from drivelake.plans import indexing, refresh, serving
from drivelake.schemas import LOG_COLUMNS
from drivelake.session import run_concurrently
from drivelake.sources.dataset import read_for_storing, read_logs, read_table
from drivelake.sources.store import Store

FIRST_LOAD_BEFORE = "2024-03-16 00:00:00"


def chunk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each minute of driving into the base feature table for descriptions, models and reports.

    One row per vehicle and ``chunk_id``, with its window, the count and time range of its GPS fixes, the mean and
    standard deviation of GPS speed, the latitude and longitude ranges, and four statistics each for brake, speed,
    steering and throttle.
    """
    gps, can = read_logs(spark, data_dir)
    return features.chunk_features(ChunkGrid.of(gps), gps, can)


def chunk_features_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute features across the whole fleet, without grouping by vehicle.

    One row per ``chunk_id`` on a grid that starts at the log's first GPS fix, with the same statistics as
    :func:`chunk_features`.
    """
    gps, can = read_logs(spark, data_dir)
    pooled = features.chunk_features(ChunkGrid.of(gps, by=()), gps, can)
    return pooled.drop("start_ts", "end_ts").withColumn(
        "num_rows", col("num_rows").cast("long")
    )


def chunk_signal_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-chunk statistics for every signal, including signals that only some vehicles report.

    One row per chunk and signal, with the number of ``readings`` and their mean, standard deviation, max and min.
    """
    gps, can = read_logs(spark, data_dir)
    return features.compute_chunk_signal_statistics(ChunkGrid.of(gps), gps, can)


def describe_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a text description of each chunk for a text encoder to embed.

    One row per chunk, with its name (``chunk_file``) and ``text_repr``: templated sentences covering speed,
    location, every CAN signal, heading and row count.
    """
    return describe_logs(*read_logs(spark, data_dir)).select(
        "vehicle_id", "chunk_id", "chunk_file", "text_repr"
    )


def chunk_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile log and chunk row counts to explain why the chunks contain fewer rows than the logs.

    One row per log and vehicle, with ``total_rows`` broken down into ``no_key``, ``no_gps``, ``before_start``,
    ``in_tail`` (the incomplete last window), ``empty_window`` (no GPS fix) and ``chunked``.
    """
    return compute_chunk_coverage(*read_logs(spark, data_dir))


def chunk_features_multiscale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features over 10, 60 and 300 second windows in one pass, to compare time resolutions.

    One row per ``length_s``, vehicle and ``chunk_id``, with the GPS features and the mean of each core signal.
    """
    return windows.compute_multiscale_features(*read_logs(spark, data_dir))


def sliding_chunk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features over one-minute sliding windows, to capture manoeuvres that span a chunk boundary.

    One row per vehicle and ``window_start``, at 15-second intervals, with the GPS features and the mean of each
    core signal.
    """
    return windows.compute_sliding_features(*read_logs(spark, data_dir))


def chunk_motion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each chunk's heading and displacement, handling wraparound at north and at the antimeridian.

    One row per chunk, with the circular ``heading_mean``, ``straightness`` from 0 to 1, ``lon_span``, and the
    ``displacement_m`` between its first and last valid positions.
    """
    return shape.compute_chunk_motion(read_table(spark, data_dir, "gps_log"))


def chunk_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the power spectrum of each signal in each chunk, to reveal weaving and stop-and-go driving.

    One row per chunk and signal with at least 30 recorded ``seconds``, with the band power at 1 to 3, 4 to 12 and
    13 to 30 cycles per minute, and the dominant frequency ``peak_hz``.
    """
    return shape.compute_chunk_spectrum(*read_logs(spark, data_dir))


def build_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the chunk dataset used for previews and embeddings, and return its rows.

    One row per GPS fix that falls in a chunk, with its log columns, epoch second, ``chunk_id``, ``window_start``
    and the chunk's denormalized features.
    """
    store = Store.scratch(spark)
    indexing.build_chunks(store, *read_logs(spark, data_dir))
    return store["chunks/rows"].read().select(*features.CHUNK_ROW_COLUMNS)


def create_store_with_chunk_names(gps: DataFrame) -> Store:
    """Create a scratch store with only a GPS log's chunk summaries, which are enough to list the chunks."""
    store = Store.scratch(gps.sparkSession)
    store.declare()
    store["chunks/summaries"].replace(
        features.build_chunk_summaries(ChunkGrid.of(gps), gps, store["can_log"].read())
    )
    return store


def list_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the chunks and list them by name.

    One row per chunk, with ``chunk_file``, its lexicographic ``position`` among the vehicle's chunk names, and the
    vehicle's ``chunk_count``.
    """
    return serving.list_chunks(
        create_store_with_chunk_names(read_table(spark, data_dir, "gps_log"))
    )


def preview_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the chunks and return the first rows of each requested chunk.

    One row per request and ``position`` up to 50, with the chunk's ``total_rows`` and the columns of
    :func:`build_chunks`. Requests for unknown chunks are quarantined.
    """
    store = Store.scratch(spark)
    indexing.build_chunks(store, *read_logs(spark, data_dir))
    return serving.preview_chunks(store, read_table(spark, data_dir, "chunk_requests"))


def refresh_chunks(
    spark: SparkSession, data_dir: str, first_load_before: str = FIRST_LOAD_BEFORE
) -> DataFrame:
    """Store the features as of ``first_load_before``, then refresh them incrementally with the remaining rows.

    One row per window in either snapshot, with its new features and its ``change``: inserted, deleted, updated,
    renumbered or unchanged. A late-arriving GPS fix can shift a vehicle's entire chunk grid.
    """
    store = Store.scratch(spark)
    logs = {name: read_for_storing(spark, data_dir, name) for name in LOG_COLUMNS}

    def append_and_refresh(batch_filter: Column) -> DataFrame:
        append_actions = (
            partial(store[name].append, df.filter(batch_filter))
            for name, df in logs.items()
        )
        run_concurrently(spark, *append_actions)
        return refresh.refresh_stored_features(store)

    in_first_load = col("loaded_at") < timestamp(first_load_before)
    old_features = append_and_refresh(in_first_load)
    new_features = features.with_signal_columns(
        append_and_refresh(~in_first_load.eqNullSafe(True)), ["speed"], ["mean"]
    )
    feature_columns = [
        "chunk_id",
        "num_rows",
        "can_rows",
        "speed_mean",
        "speed_std",
        "can_speed_mean",
    ]
    return refresh.diff_features(old_features, new_features).select(
        "vehicle_id", "window_start", "change", "old_chunk_id", *feature_columns
    )
