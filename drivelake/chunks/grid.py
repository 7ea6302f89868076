"""Chunk boundaries.

Each vehicle has half-open tumbling windows aligned to its first GPS second. A window is a *chunk* if it
contains a fix and ends no later than the vehicle's last GPS second. The window containing the last fix,
which may still be incomplete, is therefore never a chunk. Chunks are numbered from 0 in time order.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr, floor, lit

from drivelake.functions.time import epoch_second
from drivelake.operators.lookup import Lookup, total_bytes
from drivelake.operators.ordering import number_rows
from drivelake.session import checkpointed, run_with_metrics

CHUNK_SECONDS = 60
BY_VEHICLE = ("vehicle_id",)

_WINDOWS_PER_BLOCK = 10_000


def with_epoch_second(log: DataFrame, by: Sequence[str] = BY_VEHICLE) -> DataFrame:
    """Drop rows with a null timestamp or key, and add the epoch second as ``sec``."""
    return log.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in ("ts", *by))
    ).withColumn("sec", epoch_second())


def compute_gps_spans(gps: DataFrame, by: Sequence[str] = BY_VEHICLE) -> DataFrame:
    """Return ``first_sec``, ``last_sec`` and the number of ``fixes`` for each key in the GPS log."""
    span_aggs = ("min(sec) AS first_sec", "max(sec) AS last_sec", "count(*) AS fixes")
    return with_epoch_second(gps, by).groupBy(*by).agg(*map(expr, span_aggs))


def most_chunks(length: int = CHUNK_SECONDS) -> Column:
    """Return an aggregate over :func:`compute_gps_spans` that gives an upper bound on the chunks per key."""
    return expr(f"coalesce(max(least(fixes, (last_sec - first_sec) div {length})), 0)")


def chunk_file_name() -> Column:
    """Return an expression for a chunk's user-facing file name."""
    return expr("concat('chunk_', chunk_id, '.parquet')")


@dataclass(frozen=True)
class ChunkGrid:
    """Tumbling windows of ``length`` seconds within each key's span; usually created with :meth:`of`.

    ``spans`` holds ``first_sec`` and ``last_sec``: as a lookup table by key, or as one row if ``by`` is empty.
    """

    spans: Lookup | Row
    most_chunks: int | None = None
    length: int = CHUNK_SECONDS
    by: Sequence[str] = BY_VEHICLE

    @classmethod
    def of(
        cls, gps: DataFrame, length: int = CHUNK_SECONDS, by: Sequence[str] = BY_VEHICLE
    ) -> "ChunkGrid":
        """Build the grid from one scan of a GPS log's timestamps. With ``by=()``, all vehicles share one grid."""
        if length < 1:
            raise ValueError(f"A chunk lasts at least one second, not {length}")
        spans = compute_gps_spans(gps, by)
        if not by:
            return cls(spans.drop("fixes").first(), None, length, by)
        spans, metrics = run_with_metrics(
            checkpointed, spans, size=total_bytes(spans), chunks=most_chunks(length)
        )
        return cls(
            Lookup(spans.drop("fixes"), by, metrics["size"]),
            metrics["chunks"],
            length,
            by,
        )

    @property
    def window_key(self) -> list[str]:
        """The columns that identify a window."""
        return [*self.by, "window_start"]

    def with_span(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add the ``first_sec`` and ``last_sec`` of each row's key."""
        if self.by:
            return self.spans.join(df, how)
        return df.withColumns(
            {name: lit(sec).cast("long") for name, sec in self.spans.asDict().items()}
        )

    def place(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Assign each row to a window by its ``sec``, adding the span columns and ``window_start``."""
        window_start = expr(f"sec - pmod(sec - first_sec, {self.length})")
        return self.with_span(df, how).withColumn("window_start", window_start)

    def complete(self, df: DataFrame) -> DataFrame:
        """Assign rows to windows and keep those in complete windows. Grouping by ``window_start`` avoids a range join."""
        return self.place(df).filter(
            f"sec >= first_sec AND window_start + {self.length} <= last_sec"
        )

    def in_windows(self, log: DataFrame) -> DataFrame:
        """Return the log rows in complete windows, with ``sec``, the span columns and ``window_start`` added."""
        return self.complete(with_epoch_second(log, self.by))

    def number(self, windows: DataFrame) -> DataFrame:
        """Add ``chunk_id`` to a table with one row per chunk."""
        block = floor(col("window_start") / (self.length * _WINDOWS_PER_BLOCK))
        return number_rows(
            windows,
            self.by,
            "window_start",
            block,
            "chunk_id",
            largest_group=self.most_chunks,
        )

    def windows(self, gps: DataFrame) -> DataFrame:
        """Return the key and ``window_start`` of every chunk."""
        return self.in_windows(gps).select(self.window_key).distinct()

    def chunks(self, gps: DataFrame) -> DataFrame:
        """Return the key, ``window_start`` and ``chunk_id`` of every chunk."""
        return self.number(self.windows(gps))


def compute_chunk_coverage(
    gps: DataFrame, can: DataFrame, length: int = CHUNK_SECONDS
) -> DataFrame:
    """Count, per log and vehicle, the rows included in a chunk and the rows excluded for each reason."""
    grid = ChunkGrid.of(gps, length)
    log_rows = gps.selectExpr("ts", "vehicle_id", "true AS is_fix").union(
        can.selectExpr("ts", "vehicle_id", "false")
    )
    exclusion_reason = expr(
        f"""
        CASE WHEN ts IS NULL OR vehicle_id IS NULL THEN 'no_key' WHEN first_sec IS NULL THEN 'no_gps'
             WHEN sec < first_sec THEN 'before_start' WHEN window_start + {length} > last_sec THEN 'in_tail' END"""
    )
    categories = (
        "no_key",
        "no_gps",
        "before_start",
        "in_tail",
        "empty_window",
        "chunked",
    )
    return (
        grid.place(log_rows.withColumn("sec", epoch_second()), "left")
        .groupBy("vehicle_id", "window_start", exclusion_reason.alias("outside"))
        .agg(
            expr("count_if(is_fix) AS fixes"), expr("count_if(NOT is_fix) AS readings")
        )
        .selectExpr(
            "vehicle_id",
            "coalesce(outside, IF(fixes = 0, 'empty_window', 'chunked')) AS class",
            "stack(2, 'gps_log', fixes, 'can_log', readings) AS (log_name, size)",
        )
        .filter("size > 0")
        .groupBy("log_name", "vehicle_id")
        .agg(
            expr("sum(size) AS total_rows"),
            *(expr(f"sum(IF(class = '{c}', size, 0)) AS {c}") for c in categories),
        )
    )
