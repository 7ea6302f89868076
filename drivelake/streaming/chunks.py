"""Streaming jobs that incrementally update chunks, including for arbitrarily late data.

A vehicle's windows start at its first GPS fix, which a late row can change, so Spark's epoch-aligned window
state cannot represent them. Each batch is appended to the logs and to the per-second signal moments, and the
affected chunks are recomputed from the stored fixes and moments.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from drivelake.chunks.moments import compute_moments_per_second
from drivelake.chunks.revision import SPANS_SCHEMA, Revision
from drivelake.chunks.text import describe_chunks
from drivelake.plans.refresh import open_vector_table, refresh_vectors, upsert_features
from drivelake.search.encoders import Encoder
from drivelake.session import run_concurrently
from drivelake.sources.store import Store
from drivelake.streaming.runner import AVAILABLE_NOW, MicroBatch, Feed, Trigger, start

_RevisionCallback = Callable[[Revision, DataFrame, DataFrame], None]


def _start_log_streams(
    store: Store,
    job: str,
    gps: Feed,
    can: Feed,
    on_revision: _RevisionCallback,
    trigger: Trigger,
) -> list[StreamingQuery]:
    """Append both feeds to the logs and call ``on_revision`` with each batch's revision, fixes and moments.

    The job must be the only writer of the store's logs: a second job on the same feeds would duplicate rows.
    """
    files_df = (
        gps.files()
        .withColumn("is_fix", lit(True))
        .union(can.files().withColumn("is_fix", lit(False)))
    )
    spans_table = store[f"{job}_spans"]
    spans_table.declare(SPANS_SCHEMA)
    gps_log, can_log = (store[name].unshuffled() for name in ("gps_log", "can_log"))
    moments_table = store["can_seconds"]

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(spans_table):
            return
        files = batch.rows.collect()
        new_gps_df = gps.read([path for path, is_fix in files if is_fix])
        new_can_df = can.read([path for path, is_fix in files if not is_fix])
        revision, *_ = run_concurrently(
            store.spark,
            lambda: Revision.of(spans_table.read(), new_gps_df, new_can_df),
            lambda: batch.append(gps_log, new_gps_df),
            lambda: batch.append(can_log, new_can_df),
            lambda: batch.append(moments_table, compute_moments_per_second(new_can_df)),
        )
        on_revision(
            revision,
            gps_log.read_shards(revision.log_shards),
            moments_table.read_shards(revision.log_shards),
        )
        batch.replace(spans_table, revision.spans)

    return [start(store, job, files_df, process_batch, trigger)]


def maintain_features(
    store: Store, gps: Feed, can: Feed, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Incrementally update ``chunk_features`` to match a batch build over all rows received so far."""

    def update_features(
        revision: Revision, fixes_df: DataFrame, moments_df: DataFrame
    ) -> None:
        upsert_features(store["chunk_features"], revision, fixes_df, moments_df)

    return _start_log_streams(
        store, "chunk_features", gps, can, update_features, trigger
    )


def maintain_vectors(
    store: Store,
    gps: Feed,
    can: Feed,
    encoder: Encoder,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Update ``chunk_embeddings`` to match a batch build, encoding only new and changed descriptions."""
    table = open_vector_table(store, encoder)

    def update_vectors(
        revision: Revision, fixes_df: DataFrame, moments_df: DataFrame
    ) -> None:
        existing_df = table.read_shards(revision.chunk_shards)
        descriptions_df = describe_chunks(
            revision.summaries(fixes_df, moments_df, existing_df)
        )
        refresh_vectors(store, descriptions_df, encoder, revision.outdated(existing_df))

    return _start_log_streams(
        store, "chunk_embeddings", gps, can, update_vectors, trigger
    )
