"""Sessionization of the GPS stream into driving sessions.

A late fix can merge two sessions at any time, so no session is ever final, and Spark's session windows
would have to keep them all in state. The output table serves as that state instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor
from pyspark.sql.streaming import StreamingQuery

from drivelake.analytics.tracks import TRIP_GAP_S
from drivelake.functions.numeric import finite_or_null
from drivelake.functions.telemetry import has_key
from drivelake.functions.time import calendar_date, epoch_second
from drivelake.operators.timeline import merge_spans
from drivelake.session import checkpointed, run_with_metrics
from drivelake.sources.layout import MAX_BUCKETS, Shard, vehicle_bucket
from drivelake.sources.store import Store
from drivelake.streaming.runner import AVAILABLE_NOW, MicroBatch, Feed, Trigger, start

_SCHEMA = (
    "vehicle_id STRING, start_ts TIMESTAMP_NTZ, end_ts TIMESTAMP_NTZ, "
    "fixes BIGINT, speeds BIGINT, speed_sum DOUBLE, speed_max DOUBLE"
)
_MERGE_AGGREGATES = {
    "fixes": F.sum,
    "speeds": F.sum,
    "speed_sum": F.sum,
    "speed_max": F.max,
}


def _build_partial_sessions(gps: DataFrame, max_gap_s: int) -> DataFrame:
    """Pre-aggregate fixes per vehicle and ``max_gap_s``-second time bucket. No gap within one can end a session."""
    speed = finite_or_null("speed")
    grouped = gps.filter(has_key()).groupBy(
        "vehicle_id", floor(epoch_second() / max_gap_s).alias("slot")
    )
    return grouped.agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        count("*").alias("fixes"),
        count(speed).alias("speeds"),
        F.sum(speed).alias("speed_sum"),
        F.max(speed).alias("speed_max"),
    ).drop("slot")


def _get_candidate_shards(
    partial_df: DataFrame, max_gap_s: int, lookback_days: list[int]
) -> list[Shard]:
    """Return the shards that may hold sessions to merge with ``partial_df``: at most a few hundred per date."""
    earliest_date_sql = f"date(start_ts - INTERVAL {max_gap_s} SECONDS) - array{tuple(lookback_days)}[{vehicle_bucket()}]"
    days_sql = f"explode(sequence({earliest_date_sql}, date(end_ts + INTERVAL {max_gap_s} SECONDS))) AS day"
    return (
        partial_df.selectExpr("vehicle_id", days_sql)
        .selectExpr("unix_date(day)", vehicle_bucket())
        .distinct()
        .collect()
    )


def maintain_sessions(
    store: Store,
    gps: Feed,
    trigger: Trigger = AVAILABLE_NOW,
    max_gap_s: int = TRIP_GAP_S,
) -> list[StreamingQuery]:
    """Update ``sessions`` by merging each batch's fixes with the existing sessions within ``max_gap_s`` of them.

    Sessions are partitioned by start date. The table metadata records how many date boundaries the longest
    session in each vehicle bucket crosses, which limits how far back a batch has to read.
    """
    table = store["sessions"]
    table.declare(_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(table):
            return
        partial_df = checkpointed(_build_partial_sessions(batch.rows, max_gap_s))
        lookback_days = table.note("days", [0] * MAX_BUCKETS)
        bounds_df = partial_df.groupBy(
            col("vehicle_id").alias("vehicle"), calendar_date("start_ts").alias("day")
        ).agg(
            expr(f"min(start_ts) - INTERVAL {max_gap_s} SECONDS AS earliest"),
            expr(f"max(end_ts) + INTERVAL {max_gap_s} SECONDS AS latest"),
        )
        overlaps_bounds = expr(
            "vehicle_id = vehicle AND end_ts >= earliest AND start_ts <= latest"
        )
        candidates_df = table.read_shards(
            _get_candidate_shards(partial_df, max_gap_s, lookback_days)
        ).join(bounds_df, overlaps_bounds, "semi")
        merged_df, metrics = run_with_metrics(
            checkpointed,
            merge_spans(
                candidates_df.union(partial_df),
                ["vehicle_id"],
                max_gap_s,
                _MERGE_AGGREGATES,
            ),
            lengths=expr(
                f"collect_set(datediff(end_ts, start_ts) * {MAX_BUCKETS}L + {vehicle_bucket()})"
            ),
        )
        for days, bucket in (
            divmod(encoded, MAX_BUCKETS) for encoded in metrics["lengths"]
        ):
            lookback_days[bucket] = max(lookback_days[bucket], days)
        table.upsert(
            merged_df,
            ["vehicle_id", "start_ts"],
            candidates_df,
            days=lookback_days,
            **batch.note,
        )

    return [start(store, "sessions", gps.stream(), process_batch, trigger)]


def read_sessions(store: Store) -> DataFrame:
    """Return the stored sessions with the mean of their finite speed values."""
    speed_mean_sql = "try_divide(speed_sum, speeds) AS speed_mean"
    return (
        store["sessions"]
        .read()
        .selectExpr(
            "vehicle_id", "start_ts", "end_ts", "fixes", speed_mean_sql, "speed_max"
        )
    )
