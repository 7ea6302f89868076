"""Determine which chunks a log change can affect, so that only those are recomputed.

For a vehicle with changed rows, recomputation starts at the window of its earliest change, or at its
previously incomplete window if that is earlier. In-order rows therefore only recompute a few minutes of
data; a new first fix shifts the vehicle's grid and invalidates all of its chunks. In both cases, reads
are pruned to the dates on which the vehicle drove and, within those dates, to its bucket.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, greatest, least, lit

from drivelake.chunks.features import build_summaries_from_statistics
from drivelake.chunks.grid import (
    BY_VEHICLE,
    CHUNK_SECONDS,
    ChunkGrid,
    most_chunks,
    with_epoch_second,
)
from drivelake.chunks.moments import merge_signal_statistics
from drivelake.functions.time import date_of_second, epoch_second, timestamp
from drivelake.operators.lookup import Lookup, total_bytes
from drivelake.session import checkpointed, run_with_metrics
from drivelake.sources.layout import Shard, vehicle_bucket

SPANS_SCHEMA = "vehicle_id STRING, first_sec BIGINT, last_sec BIGINT, fixes BIGINT, days ARRAY<INT>"


def _summarise_new_rows(new_gps: DataFrame, new_can: DataFrame) -> DataFrame:
    """Return each vehicle's earliest new epoch second, and the time range, count and days of its new fixes."""
    fixes = with_epoch_second(new_gps).selectExpr("vehicle_id", "sec", "sec AS fix_sec")
    agg_specs = {
        "earliest": (F.min, "sec"),
        "first_fix": (F.min, "fix_sec"),
        "last_fix": (F.max, "fix_sec"),
    }
    return (
        fixes.unionByName(
            with_epoch_second(new_can).select("vehicle_id", "sec"),
            allowMissingColumns=True,
        )
        .groupBy("vehicle_id", expr("int(floor(fix_sec / 86400)) AS day"))
        .agg(
            *(func(column).alias(name) for name, (func, column) in agg_specs.items()),
            count("fix_sec").alias("n"),
        )
        .groupBy("vehicle_id")
        .agg(
            *(func(name).alias(name) for name, (func, _) in agg_specs.items()),
            F.sum("n").alias("new_fixes"),
            collect_list("day").alias("new_days"),
        )
    )


def _extend_spans(spans: DataFrame, new_row_summary: DataFrame) -> DataFrame:
    """Merge new rows into all spans. ``reopened`` is the start of the first window to recompute, or null if none."""
    change_sec = (
        "IF(earliest IS NULL, NULL, greatest(first_sec, least(earliest, last_sec)))"
    )
    return (
        new_row_summary.join(spans, "vehicle_id", "full")
        .withColumn("first_sec", least("first_sec", "first_fix"))
        .withColumn(
            "reopened",
            expr(f"{change_sec} - pmod({change_sec} - first_sec, {CHUNK_SECONDS})"),
        )
        .withColumn("last_sec", greatest("last_sec", "last_fix"))
        .withColumn("fixes", expr("coalesce(fixes, 0) + coalesce(new_fixes, 0)"))
        .withColumn(
            "days",
            expr(
                "sort_array(array_union(coalesce(days, array()), coalesce(new_days, array())))"
            ),
        )
    )


def _compute_changed_spans(
    old_ledger: DataFrame, new_ledger: DataFrame, changes: DataFrame
) -> DataFrame:
    """Like :func:`_extend_spans`, but from two ledgers and for changed vehicles only. Also handles deleted rows."""
    ledgers = old_ledger.withColumn("is_new", lit(False)).union(
        new_ledger.withColumn("is_new", lit(True))
    )
    span_aggs = (
        "min(IF(is_new, first_sec, NULL)) AS first_sec",
        "max(IF(is_new, last_sec, NULL)) AS last_sec",
        "sum(IF(is_new, rows, 0)) AS fixes",
        "sort_array(collect_set(day)) AS days",
        "min(first_sec) AS first_ever",
        "max(IF(is_new, NULL, last_sec)) AS former_last",
    )
    # A window of the new grid that precedes its first fix yields no chunk, but invalidates any chunks stored there.
    change_sec = "greatest(first_ever, least(earliest, former_last, last_sec))"
    return (
        ledgers.filter("log_name = 'gps_log'")
        .join(
            changes.groupBy("vehicle_id").agg(F.min("earliest").alias("earliest")),
            "vehicle_id",
        )
        .groupBy("vehicle_id", "earliest")
        .agg(*map(expr, span_aggs))
        .withColumn(
            "reopened",
            expr(
                f"{change_sec} - coalesce(pmod({change_sec} - first_sec, {CHUNK_SECONDS}), 0)"
            ),
        )
    )


def _find_required_shards(spans: DataFrame) -> tuple[list[Shard], list[Shard]]:
    """Return the log shards and chunk shards needed to recompute the windows: at most a few hundred per date.

    A window can cross midnight, so readings are also needed from the days adjacent to a day with fixes. The
    last retained chunk, from which numbering continues, started on one of the last two earlier days with fixes.
    """
    first_day = "floor(reopened / 86400)"
    log_days = f"filter(flatten(transform(days, day -> sequence(day - 1, day + 1))), day -> day >= {first_day})"
    chunk_days = f"slice(days, greatest(size(filter(days, day -> day < {first_day})) - 1, 1), size(days))"
    shards = (
        spans.filter("reopened IS NOT NULL")
        .selectExpr(
            "vehicle_id", f"posexplode(array({log_days}, {chunk_days})) AS (kind, days)"
        )
        .selectExpr("vehicle_id", "kind", "explode(days) AS day")
        .selectExpr("kind", "day", vehicle_bucket())
        .distinct()
        .collect()
    )
    return [row[1:] for row in shards if row.kind == 0], [
        row[1:] for row in shards if row.kind == 1
    ]


@dataclass(frozen=True)
class Revision:
    """The incremental update required by a change to the logs. Applying it is idempotent.

    ``spans`` holds the vehicles' updated GPS spans and ``grid`` the windows to recompute. Recomputation needs no
    log rows before ``first_date`` or outside ``log_shards``, and no stored chunks outside ``chunk_shards``.
    """

    spans: DataFrame
    grid: ChunkGrid
    first_date: str | None
    log_shards: list[Shard]
    chunk_shards: list[Shard]

    @classmethod
    def of(
        cls, old_spans: DataFrame, new_gps: DataFrame, new_can: DataFrame
    ) -> "Revision":
        """Build a revision in one pass over appended rows, given all vehicles' previous spans (``SPANS_SCHEMA``)."""
        return cls._reopening(
            _extend_spans(old_spans, _summarise_new_rows(new_gps, new_can))
        )

    @classmethod
    def between(
        cls, old_ledger: DataFrame, new_ledger: DataFrame, changes: DataFrame
    ) -> "Revision":
        """Build a revision for arbitrary changes, as found by :func:`drivelake.logs.changes.diff_against_ledger`."""
        return cls._reopening(_compute_changed_spans(old_ledger, new_ledger, changes))

    @classmethod
    def _reopening(cls, spans: DataFrame) -> "Revision":
        spans, metrics = run_with_metrics(
            checkpointed,
            spans,
            size=total_bytes(spans.select("vehicle_id", "reopened", "last_sec")),
            chunks=most_chunks(),
            first_date=date_of_second("min(reopened)").cast("string"),
        )
        reopened = spans.filter("reopened IS NOT NULL").selectExpr(
            "vehicle_id", "reopened AS first_sec", "last_sec"
        )
        return cls(
            spans.filter("first_sec IS NOT NULL").select(
                "vehicle_id", "first_sec", "last_sec", "fixes", "days"
            ),
            ChunkGrid(Lookup(reopened, BY_VEHICLE, metrics["size"]), metrics["chunks"]),
            metrics["first_date"],
            *_find_required_shards(spans),
        )

    def outdated(self, stored_chunks: DataFrame) -> DataFrame:
        """Return the stored chunks that this revision replaces."""
        candidates = self.grid.with_span(
            stored_chunks.filter(col("start_ts") >= timestamp(self.first_date))
        )
        return candidates.filter(epoch_second("start_ts") >= col("first_sec")).select(
            stored_chunks.columns
        )

    def summaries(
        self, gps: DataFrame, moments: DataFrame, stored_chunks: DataFrame | None
    ) -> DataFrame:
        """Recompute chunk summaries from fixes and signal moments, continuing chunk IDs from the retained chunks."""
        recent_gps = gps.filter(col("ts") >= timestamp(self.first_date))
        recomputed = build_summaries_from_statistics(
            self.grid, recent_gps, merge_signal_statistics(self.grid, moments)
        )
        if stored_chunks is None:
            return recomputed
        retained = self.grid.with_span(stored_chunks).filter(
            epoch_second("start_ts") < col("first_sec")
        )
        next_ids = retained.groupBy("vehicle_id").agg(
            expr("max(chunk_id) + 1 AS next_id")
        )
        with_next_id = recomputed.join(next_ids, "vehicle_id", "left")
        return with_next_id.withColumn(
            "chunk_id", expr("int(chunk_id + coalesce(next_id, 0))")
        ).drop("next_id")
