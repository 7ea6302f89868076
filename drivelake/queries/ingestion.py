"""Queries that ingest data into a store and clean the logs."""

from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from drivelake.plans import cleaning, erasure, ingest, retention, sql
from drivelake.queries.embedding import ERASED_VEHICLES
from drivelake.schemas import CAN_COLUMNS, GPS_COLUMNS, LOG_COLUMNS
from drivelake.session import as_scratch_table, new_scratch_path, run_concurrently
from drivelake.sources import recorder
from drivelake.sources.dataset import read_for_storing, read_table
from drivelake.sources.store import Store

RETENTION_START_DATE = date(2024, 3, 4)

ROWS_PER_VEHICLE_AND_DATE_SQL = """
SELECT :stage AS stage, table_name, vehicle_id, CAST(ts AS DATE) AS log_date,
    count(*) AS row_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM (
    SELECT 'can_log' AS table_name, vehicle_id, ts FROM can_log
    UNION ALL SELECT 'gps_log', vehicle_id, ts FROM gps_log
    UNION ALL SELECT 'chunk_embeddings', vehicle_id, start_ts FROM chunk_embeddings
) GROUP BY ALL
"""


def upload_folder(spark: SparkSession, data_dir: str) -> str:
    """Unpack the dataset's uploads as files in a new scratch directory, and return its path."""
    upload_dir = new_scratch_path(spark, "uploads")
    recorder.unpack_uploads(read_table(spark, data_dir, "csv_uploads"), upload_dir)
    return upload_dir


def _build_log_copy_actions(
    store: Store, data_dir: str, *log_names: str
) -> list[Callable[[], int]]:
    """Return callables that copy the given logs from the dataset into the store."""
    return [
        partial(store[name].replace, read_for_storing(store.spark, data_dir, name))
        for name in log_names
    ]


def _build_append_actions(store: Store, data_dir: str) -> list[Callable[[], None]]:
    """Return callables that append the dataset's logs and vectors to the store's declared tables."""
    sources = {
        "can_log": "can_log",
        "gps_log": "gps_log",
        "chunk_embeddings": "chunk_vectors",
    }
    read_source = partial(read_for_storing, store.spark, data_dir)
    return [
        partial(store[name].append, read_source(source))
        for name, source in sources.items()
    ]


def create_store_with_logs(
    spark: SparkSession, data_dir: str, *log_names: str
) -> Store:
    """Create a scratch store populated with the given logs from the dataset."""
    store = Store.scratch(spark)
    run_concurrently(spark, *_build_log_copy_actions(store, data_dir, *log_names))
    return store


def _prepare_store_and_uploads(
    spark: SparkSession, data_dir: str, *log_names: str
) -> tuple[Store, str]:
    """Return a scratch store populated with the given logs, and the directory of the dataset's unpacked uploads."""
    store = Store.scratch(spark)
    upload_dir, *_ = run_concurrently(
        spark,
        partial(upload_folder, spark, data_dir),
        *_build_log_copy_actions(store, data_dir, *log_names)
    )
    return store, upload_dir


def init_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a store and show that declaring its tables is idempotent.

    The two logs and the vector table are declared, populated from the dataset and declared again. One row per
    table, with its initial (``rows_new``) and final (``row_count``) row counts.
    """
    store = Store.scratch(spark)
    store.declare()
    initial_counts = store.row_counts().withColumnRenamed("row_count", "rows_new")
    run_concurrently(spark, *_build_append_actions(store, data_dir))
    store.declare()
    return initial_counts.join(store.row_counts(), "table_name")


def query_store_sql(
    spark: SparkSession, data_dir: str, vehicle_ids: Sequence[str] = ERASED_VEHICLES
) -> DataFrame:
    """Run the same SQL against a store's named tables after a load, a full refresh and an erasure.

    One row per ``stage`` (loaded, refreshed or erased), table, vehicle and date with data, giving the row count
    and the first and last timestamps. Each stage is queried in a new session that is given only the store's path.
    """
    store = Store.scratch(spark)

    def query_stage(stage: str) -> DataFrame:
        # Materialize the result now, because the erasure deletes the files that earlier stages read.
        return as_scratch_table(
            sql.query_store(store, ROWS_PER_VEHICLE_AND_DATE_SQL, {"stage": stage}),
            spark,
        )

    store.declare()
    upload_dir, *_ = run_concurrently(
        spark,
        partial(upload_folder, spark, data_dir),
        *_build_append_actions(store, data_dir)
    )
    results = [query_stage("loaded")]
    ingest.load_logs(store, upload_dir)
    results.append(query_stage("refreshed"))
    erasure.erase_vehicles(store, vehicle_ids)
    return reduce(DataFrame.union, [*results, query_stage("erased")])


def ingest_can(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide CAN recorder files into the long-format CAN log, and return the stored log.

    One row per data line and signal column; lines are 0.1 seconds apart. Missing cells default to 0. A file with
    text in a numeric cell or an overlong line is quarantined in full, since its timestamps cannot be
    trusted.
    """
    store, upload_dir = _prepare_store_and_uploads(spark, data_dir)
    store.declare()
    ingest.load_log(store, upload_dir, recorder.CAN)
    return store["can_log"].read().select(*CAN_COLUMNS)


def ingest_gps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load GPS recorder files with varying headers into the GPS log, and return the stored log.

    One row per data line; lines are one second apart. Each field is read from the first of its aliases found in
    the file's header, and defaults to 0 if none is. Malformed files are quarantined as in :func:`ingest_can`.
    """
    store, upload_dir = _prepare_store_and_uploads(spark, data_dir)
    store.declare()
    ingest.load_log(store, upload_dir, recorder.GPS)
    return store["gps_log"].read().select(*GPS_COLUMNS)


def ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh both existing logs from the recorder files. An empty load leaves the existing log unchanged.

    One row per log, with ``rows_before``, the number of matching ``files``, ``files_rejected``, ``rows_loaded``
    and ``rows_after``.
    """
    store, upload_dir = _prepare_store_and_uploads(spark, data_dir, *LOG_COLUMNS)
    store.declare()
    counts_before = store.row_counts().withColumnRenamed("row_count", "rows_before")
    load_reports = spark.createDataFrame(
        pa.Table.from_pylist(
            [asdict(report) for report in ingest.load_logs(store, upload_dir)]
        )
    )
    counts_after = store.row_counts().withColumnRenamed("row_count", "rows_after")
    return counts_before.join(load_reports, "table_name").join(
        counts_after, "table_name"
    )


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every upload without loading it, to detect faulty recorders before they cause data loss.

    One row per upload, with its ``status`` (ignored, empty, rejected, no_columns or ok), counts of its lines and
    of its missing and invalid cells, and the ``first_bad_line``. The report is stored; the logs are not modified.
    """
    return ingest.validate_uploads(
        Store.scratch(spark), read_table(spark, data_dir, "csv_uploads")
    )


def gps_header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the GPS headers in use, to reveal fields that silently default to zero.

    One row per distinct header, with its ``files`` and ``vehicles`` and the source column of each field
    (``lat_source`` and so on), which is null if the field is unmapped.
    """
    return recorder.header_layouts(
        read_table(spark, data_dir, "csv_uploads"), recorder.GPS
    )


def merge_gps_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the GPS files into the existing log instead of overwriting it, and return the full merged log.

    The fix from the latest upload replaces all stored rows with the same vehicle and timestamp. ``action`` is
    ``updated`` or ``inserted`` for upserted fixes and ``kept`` for all other rows.
    """
    store, upload_dir = _prepare_store_and_uploads(spark, data_dir, "gps_log")
    merge_actions = ingest.merge_gps(store, upload_dir).select(
        "vehicle_id", "ts", "action"
    )
    merged = store["gps_log"].read().join(merge_actions, ["vehicle_id", "ts"], "left")
    return merged.selectExpr(
        *GPS_COLUMNS, "loaded_at", "coalesce(action, 'kept') AS action"
    )


def replace_can_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite only the vehicle-days covered by the CAN files; other date partitions are not rewritten.

    One row per vehicle and date in the stored log, with whether it was ``replaced``, its row counts before and
    after, and its number of ``signals``.
    """
    return ingest.replace_can_days(
        *_prepare_store_and_uploads(spark, data_dir, "can_log")
    )


def expire_logs(
    spark: SparkSession, data_dir: str, keep_from: date = RETENTION_START_DATE
) -> DataFrame:
    """Enforce a retention period on both stored logs, and report what was deleted.

    One row per log and date before ``keep_from``, with its ``expired_rows`` and ``vehicles``.
    """
    return retention.expire_logs(
        create_store_with_logs(spark, data_dir, *LOG_COLUMNS), keep_from
    )


def compact_can_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the CAN log, resolving resent rows and corrections, and return the stored result.

    One row per vehicle, signal and timestamp, with the most recently loaded value and the number of ``versions``
    of that key. Rows with an incomplete key are quarantined.
    """
    return cleaning.compact_can_log(
        Store.scratch(spark), read_table(spark, data_dir, "can_log")
    )


def gps_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a GPS log containing only valid fixes, and quarantine the rest with their rejection reason.

    One row per vehicle, with row counts by quality class: ``no_key``, ``no_position``, ``zero_position``,
    ``out_of_range``, ``superseded`` by a later version, ``jump`` (over 100 m/s from both neighbours) and
    ``good``.
    """
    return cleaning.clean_gps_log(
        Store.scratch(spark), read_table(spark, data_dir, "gps_log")
    )


def decode_can_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw CAN frames using the signal definitions, store the readings as a log, and return them.

    One row per signal in each valid frame, with the ``raw`` integer and the physical ``value``. Corrupt frames
    and frames with unknown IDs are quarantined.
    """
    frames, definitions = (
        read_table(spark, data_dir, name) for name in ("can_frames", "signal_defs")
    )
    return cleaning.decode_frames(Store.scratch(spark), frames, definitions)


def decode_obd_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the OBD-II replies from the raw frames, and store the successful ones as a log.

    One row per frame with a diagnostic ID. ``status`` is malformed, refused, unknown_pid, short or ok; ``pid``,
    ``signal`` and ``value`` are populated where they could be parsed.
    """
    frames, definitions = (
        read_table(spark, data_dir, name) for name in ("can_frames", "signal_defs")
    )
    return cleaning.decode_obd_replies(Store.scratch(spark), frames, definitions)
