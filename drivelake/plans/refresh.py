"""Incremental refresh of chunk features and vectors as new log rows arrive."""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit

from drivelake.chunks.features import GPS_FEATURES
from drivelake.chunks.moments import compute_moments_per_second
from drivelake.chunks.revision import Revision
from drivelake.logs.changes import LEDGER_SCHEMA, diff_against_ledger
from drivelake.operators.lookup import Lookup, total_bytes
from drivelake.plans.indexing import select_vector_columns
from drivelake.schemas import LOG_COLUMNS, SCHEMAS
from drivelake.search.encoders import Encoder, embed
from drivelake.session import as_scratch_table, run_concurrently, run_with_metrics
from drivelake.sources.layout import Shard, vehicle_bucket
from drivelake.sources.log_table import aggregate_by_minute
from drivelake.sources.scratch import releases_scratch
from drivelake.sources.store import Store
from drivelake.sources.table import Table

_CHUNK_KEYS = ["vehicle_id", "chunk_id"]
_WINDOW_KEYS = ["vehicle_id", "window_start"]


def upsert_features(
    table: Table, revision: Revision, gps: DataFrame, moments: DataFrame
) -> None:
    """Upsert the revision's chunks into a chunk summary table and delete chunks that no longer exist."""
    if not table.exists():
        table.replace(revision.summaries(gps, moments, None))
        return
    existing_df = table.read_shards(revision.chunk_shards)
    table.upsert(
        revision.summaries(gps, moments, existing_df),
        _WINDOW_KEYS,
        removed=revision.outdated(existing_df),
    )


@releases_scratch
def _apply_changes(
    store: Store,
    minutes: Mapping[str, DataFrame],
    is_counted: Column,
    rows_of: Callable[[str, list[Shard]], DataFrame],
    **progress: Any,
) -> None:
    """Update ``can_seconds`` and ``chunk_features`` where each log's per-minute counts differ from the ledger.

    ``is_counted`` selects the ledger rows covered by the counts in ``minutes``. The ledger is committed last, so an
    interrupted run can safely be retried.
    """
    ledger_table = store["chunk_features_ledger"]
    moments_table = store["can_seconds"]
    ledger_table.declare(LEDGER_SCHEMA)
    old_ledger = ledger_table.read()
    minute_counts = DataFrame.union(
        *(df.withColumn("log_name", lit(name)) for name, df in minutes.items())
    )
    is_can_change = "log_name = 'can_log' AND earliest IS NOT NULL"
    diff_df, metrics = run_with_metrics(
        as_scratch_table,
        diff_against_ledger(old_ledger.filter(is_counted), minute_counts),
        size=total_bytes(old_ledger.select("vehicle_id", "day")),
        changes=count("earliest"),
        can_shards=expr(
            f"collect_set(IF({is_can_change}, array(day, {vehicle_bucket()}), NULL))"
        ),
    )
    if not metrics["changes"] and store["chunk_features"].exists():
        if progress != ledger_table.snapshot().notes:
            ledger_table.annotate(**progress)
        return

    def update_moments() -> None:
        changed_days = diff_df.filter(is_can_change).select("vehicle_id", "day")
        readings = rows_of("can_log", metrics["can_shards"]).withColumn(
            "day", expr("unix_date(date(ts))")
        )
        new_moments = compute_moments_per_second(
            Lookup(changed_days, changed_days.columns, metrics["size"]).join(
                readings, "semi"
            )
        )
        moments_table.declare(new_moments.schema)
        if metrics["can_shards"]:
            groups_to_replace = changed_days.selectExpr(
                "vehicle_id", "day * 86400L AS sec"
            )
            moments_table.replace_groups(
                groups_to_replace, new_moments, ["vehicle_id", "floor(sec / 86400)"]
            )

    new_ledger = old_ledger.filter(~is_counted).unionByName(
        diff_df.filter("rows IS NOT NULL").drop("earliest")
    )
    changes = diff_df.filter("earliest IS NOT NULL")
    revision, _ = run_concurrently(
        store.spark,
        lambda: Revision.between(old_ledger, new_ledger, changes),
        update_moments,
    )
    feature_inputs = rows_of("gps_log", revision.log_shards), moments_table.read_shards(
        revision.log_shards
    )
    upsert_features(store["chunk_features"], revision, *feature_inputs)
    ledger_table.replace(new_ledger, **progress)


def refresh_stored_features(store: Store) -> DataFrame:
    """Incrementally update ``chunk_features`` to reflect any change to the store's logs, and return it.

    Changed vehicles are detected by reading the log indexes for the modified dates. Only those vehicles are
    recomputed, and only their changed days are read from the CAN log. Compaction does not trigger recomputation,
    and no Spark job runs if nothing has been written.
    """
    logs = {name: store.log(name) for name in LOG_COLUMNS}
    current_marks = {
        name: {
            str(day): mark for day, mark in logs[name].days().items() if day is not None
        }
        for name in logs
    }
    applied_marks = store["chunk_features_ledger"].note("marks")
    if current_marks != applied_marks:
        minutes = {name: log.index.read() for name, log in logs.items()}
        is_counted = lit(applied_marks is None)
        for name, old_marks in (applied_marks or {}).items():
            changed_days = sorted(
                {int(day) for day, _ in old_marks.items() ^ current_marks[name].items()}
            )
            minutes[name] = logs[name].index.read_shards(
                [(day, None) for day in changed_days]
            )
            is_counted |= (col("log_name") == name) & col("day").isin(changed_days)
        _apply_changes(
            store,
            minutes,
            is_counted,
            lambda name, shards: logs[name].read_shards(shards),
            marks=current_marks,
        )
    return store["chunk_features"].read()


def refresh_features(store: Store, gps: DataFrame, can: DataFrame) -> DataFrame:
    """Like :func:`refresh_stored_features`, but for external logs. Corrected rows must have a new ``loaded_at``.

    These logs have no index, so detecting changed vehicles requires a full scan of their IDs and timestamps.
    """
    logs = {"gps_log": gps, "can_log": can}
    minutes = {
        name: aggregate_by_minute(log, ["ts", "loaded_at"])
        for name, log in logs.items()
    }
    _apply_changes(
        store, minutes, lit(True), lambda name, shards: logs[name], marks=None
    )
    return store["chunk_features"].read()


def diff_features(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the new features with ``old_chunk_id`` and ``change``: inserted, deleted, updated, renumbered or unchanged."""
    previous_df = old_df.selectExpr(
        *_WINDOW_KEYS,
        *(f"{name} AS old_{name}" for name in ("chunk_id", "num_rows", "can_rows")),
    )
    change_sql = """CASE WHEN old_chunk_id IS NULL THEN 'inserted' WHEN chunk_id IS NULL THEN 'deleted'
                     WHEN num_rows != old_num_rows OR can_rows != old_can_rows THEN 'updated'
                     WHEN chunk_id != old_chunk_id THEN 'renumbered' ELSE 'unchanged' END"""
    return (
        previous_df.join(new_df, _WINDOW_KEYS, "full")
        .withColumn("change", expr(change_sql))
        .drop("old_num_rows", "old_can_rows")
    )


def open_vector_table(store: Store, encoder: Encoder) -> Table:
    """Return the vector table, creating it if needed. Raise ``ValueError`` if it holds vectors from another encoder."""
    table = store["chunk_embeddings"]
    table.declare(SCHEMAS["chunk_vectors"])
    stored_encoder_name = table.note("encoder", "an unknown encoder")
    if table.snapshot().folders and stored_encoder_name != encoder.name:
        raise ValueError(
            f"The vector table was made by {stored_encoder_name}, not {encoder.name}"
        )
    return table


def _select_chunk_metadata(chunks: DataFrame, struct_name: str) -> DataFrame:
    """Select the chunk key and a struct of the vector table's columns, excluding ``vector``, which is not compared."""
    metadata_df = select_vector_columns(chunks.withColumn("vector", lit(None))).drop(
        "vector"
    )
    return metadata_df.selectExpr(*_CHUNK_KEYS, f"struct(*) AS {struct_name}")


def refresh_vectors(
    store: Store,
    descriptions: DataFrame,
    encoder: Encoder,
    outdated_df: DataFrame | None = None,
) -> DataFrame:
    """Replace the vector table rows in ``outdated_df`` (all rows by default) with the chunks in ``descriptions``.

    Only new or changed texts are encoded, and only affected folders are rewritten. Returns each
    chunk's ``change``: inserted, deleted, reencoded or reused.
    """
    table = open_vector_table(store, encoder)
    existing_df = table.read() if outdated_df is None else outdated_df
    change_sql = """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted'
                     WHEN old.text_repr <=> new.text_repr THEN 'reused' ELSE 'reencoded' END"""
    joined_df = _select_chunk_metadata(descriptions, "new").join(
        _select_chunk_metadata(existing_df, "old"), _CHUNK_KEYS, "full"
    )
    diff_df = as_scratch_table(joined_df.withColumn("change", expr(change_sql)))

    # A summary can change even if its text does not. Ignore floating-point differences caused by summation order.
    equality_checks = [
        f"old.{name} <=> new.{name}" for name in ("text_repr", "start_ts", "end_ts")
    ]
    equality_checks += [
        f"(old.{name} <=> new.{name} OR abs(old.{name} - new.{name}) < 1e-12)"
        for name in GPS_FEATURES
    ]
    changed_df = diff_df.filter(f"({' AND '.join(equality_checks)}) IS NOT TRUE")
    encoded_df = embed(
        changed_df.filter("change IN ('inserted', 'reencoded')").select("new.*"),
        encoder,
    )
    reused_df = (
        changed_df.filter("change = 'reused'")
        .select("new.*")
        .join(existing_df.select(*_CHUNK_KEYS, "vector"), _CHUNK_KEYS)
    )
    removed_df = changed_df.filter("old IS NOT NULL").select(
        *_CHUNK_KEYS, "old.start_ts"
    )
    table.upsert(
        select_vector_columns(encoded_df.unionByName(reused_df)),
        _CHUNK_KEYS,
        removed_df,
        encoder=encoder.name,
    )
    return diff_df.select(*_CHUNK_KEYS, "change")
