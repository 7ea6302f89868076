"""Streaming ingestion into the log tables: recorder file loading and GPS fix deduplication."""

from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit
from pyspark.sql.streaming import StreamingQuery

from drivelake.functions.telemetry import has_key
from drivelake.functions.time import epoch_second
from drivelake.operators.lookup import Lookup, total_bytes
from drivelake.schemas import GPS_COLUMNS, SCHEMAS
from drivelake.session import (
    as_scratch_table,
    checkpointed,
    new_scratch_path,
    run_concurrently,
    run_with_metrics,
)
from drivelake.sources import recorder
from drivelake.sources.files import Folder, list_files
from drivelake.sources.layout import vehicle_bucket
from drivelake.sources.scratch import releasing_scratch
from drivelake.sources.store import Store
from drivelake.sources.table import Table
from drivelake.sources.tagged_files import has_name
from drivelake.streaming.runner import (
    MAX_BATCH_BYTES,
    AVAILABLE_NOW,
    MicroBatch,
    Feed,
    Trigger,
    create_file_reader,
    start,
)

_MANIFEST_SCHEMA = "source STRING, inner STRING, size BIGINT"
_MANIFESTS_PER_BATCH = 8


def _enqueue_new_files(manifest_feed: Feed, folder: str) -> None:
    """Add unseen recorder file names to the feed, split into manifests so that each batch reads only a few."""
    with releasing_scratch(manifest_feed.spark):
        is_recorder_file = reduce(
            or_, (has_name(fmt.file_name) for fmt in recorder.FORMATS)
        ) & (col("size") > 0)
        known_files_df = manifest_feed.spark.read.schema(manifest_feed.schema).parquet(
            manifest_feed.folder, recursiveFileLookup=True
        )
        new_files_df = (
            list_files(manifest_feed.spark, folder)
            .filter(is_recorder_file)
            .join(known_files_df, "source", "anti")
        )
        new_files_df, metrics = run_with_metrics(
            as_scratch_table, new_files_df, size=expr("coalesce(sum(size), 0)")
        )
        if metrics["size"]:
            manifest_feed.deliver(
                new_files_df.repartition(
                    _MANIFESTS_PER_BATCH * (metrics["size"] // MAX_BATCH_BYTES + 1),
                    "source",
                )
            )


def _watch_folder(
    manifest_feed: Feed, folder: str, trigger: Trigger
) -> list[StreamingQuery]:
    """Enqueue the folder's new files now, then poll on every trigger unless it is ``availableNow`` or ``once``."""
    for path in (folder, manifest_feed.folder):
        Folder(manifest_feed.spark, path).create()
    _enqueue_new_files(manifest_feed, folder)
    if trigger.get("availableNow") or trigger.get("once"):
        return []
    rate_writer = manifest_feed.spark.readStream.format("rate").load().writeStream
    watcher = rate_writer.foreachBatch(
        lambda batch_df, batch_id: _enqueue_new_files(manifest_feed, folder)
    ).trigger(**trigger)
    return [
        watcher.start(
            checkpointLocation=new_scratch_path(manifest_feed.spark, "watcher")
        )
    ]


def ingest_files(
    store: Store,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW,
    max_whole_bytes: int = recorder.MAX_WHOLE_FILE_BYTES,
) -> list[StreamingQuery]:
    """Append each new recorder file under ``folder`` to its log, quarantining invalid files without failing.

    Spark's file source would list every file on the driver at every trigger. Instead, executors list the folder and
    the streams read a manifest feed of new file names. The feed is kept in the store, so no file is enqueued twice.
    """
    manifest_feed = Feed(
        store.spark, f"{store.root}/_streams/recorder_files", _MANIFEST_SCHEMA
    )

    def load_batch(fmt: recorder.RecorderFormat, batch: MicroBatch) -> None:
        manifest = recorder.Manifest.of_listed(folder, batch.rows, [fmt])
        if not manifest.count(fmt):
            return
        lines_df = as_scratch_table(
            recorder.file_lines(manifest.scan(fmt, max_whole_bytes), fmt)
        )
        quarantine = store.quarantine(f"{fmt.log_name}_files")
        rejected_df = as_scratch_table(recorder.rejected_files(lines_df, fmt))
        run_concurrently(
            store.spark,
            lambda: batch.append(quarantine, rejected_df),
            lambda: batch.append(
                store[fmt.log_name], recorder.log_rows(lines_df, fmt, rejected_df)
            ),
        )

    def start_ingest_query(fmt: recorder.RecorderFormat) -> StreamingQuery:
        store[fmt.log_name].declare(f"{SCHEMAS[fmt.log_name]}, upload_id BIGINT")
        reader = create_file_reader(store.spark, None).option(
            "maxFilesPerTrigger", _MANIFESTS_PER_BATCH
        )
        manifest_df = reader.schema(manifest_feed.schema).parquet(
            manifest_feed.folder, recursiveFileLookup=True
        )
        return start(
            store,
            f"{fmt.log_name}_files",
            manifest_df,
            partial(load_batch, fmt),
            trigger,
        )

    return [
        *_watch_folder(manifest_feed, folder, trigger),
        *map(start_ingest_query, recorder.FORMATS),
    ]


def _read_overlapping_rows(log_table: Table, fixes_df: DataFrame) -> DataFrame:
    """Return existing rows that share a vehicle and minute with ``fixes_df``, pruning by date and bucket."""
    minute = floor(epoch_second() / 60).alias("minute")
    keys_df = fixes_df.select("vehicle_id", minute).distinct()
    shards = expr(f"collect_set(array(floor(minute / 1440), {vehicle_bucket()}))")
    keys_df, metrics = run_with_metrics(
        checkpointed, keys_df, size=total_bytes(keys_df), shards=shards
    )
    existing_df = log_table.read_shards(metrics["shards"]).select("*", minute)
    return Lookup(keys_df, keys_df.columns, metrics["size"]).join(existing_df, "semi")


def dedupe_fixes(
    store: Store, gps: Feed, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Append deduplicated fixes to ``gps_log``, however late a duplicate arrives. Corrections count as new fixes.

    Without a watermark, ``dropDuplicates`` would keep every fix in state indefinitely. The log already
    contains them, so each batch is anti-joined against the existing fixes for the same minutes instead.
    """
    log_table = store["gps_log"]
    log_table.declare(SCHEMAS["gps_log"])

    def append_new_fixes(batch: MicroBatch) -> None:
        fixes_df = batch.rows.filter(has_key())
        existing_df = _read_overlapping_rows(log_table, fixes_df).alias("stored")
        deduped_df = (
            fixes_df.groupBy(*GPS_COLUMNS)
            .agg(F.min("loaded_at").alias("loaded_at"))
            .alias("arrived")
        )
        join_condition = expr(
            " AND ".join(f"arrived.{name} <=> stored.{name}" for name in GPS_COLUMNS)
        )
        batch.append(
            log_table,
            as_scratch_table(deduped_df.join(existing_df, join_condition, "anti")),
        )

    def quarantine_invalid_rows(batch: MicroBatch) -> None:
        batch.append(
            store.quarantine("gps_log"),
            batch.rows.filter(~has_key()).withColumn("reason", lit("no_key")),
        )

    def process_batch(batch: MicroBatch) -> None:
        run_concurrently(
            store.spark,
            partial(append_new_fixes, batch),
            partial(quarantine_invalid_rows, batch),
        )

    return [start(store, "distinct_fixes", gps.stream(), process_batch, trigger)]
