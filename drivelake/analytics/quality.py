"""Data quality checks for the logs: invalid GPS fixes and late-arriving rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, floor, lit, struct

from drivelake.analytics.tracks import MAX_SPEED_M_S
from drivelake.functions.geo import great_circle_m
from drivelake.functions.telemetry import has_key
from drivelake.functions.time import calendar_date, epoch_second, seconds_between
from drivelake.logs.versions import build_track
from drivelake.operators.lookup import Lookup
from drivelake.operators.multiset import except_rows
from drivelake.operators.ordering import with_preceding_max, exact_percentiles
from drivelake.operators.timeline import with_neighbours
from drivelake.schemas import GPS_COLUMNS
from drivelake.session import as_scratch_table

FIX_FAULTS = (
    "no_key",
    "no_position",
    "zero_position",
    "out_of_range",
    "superseded",
    "jump",
)

_FIX_COLUMNS = [*GPS_COLUMNS, "loaded_at"]


def flag_jumps(gps: DataFrame) -> DataFrame:
    """Return the track with ``is_jump`` set where the implied speed to both neighbouring points is implausible."""

    def exceeds_max_speed(neighbour: str) -> Column:
        distance_m = great_circle_m(
            f"{neighbour}.lat", f"{neighbour}.lon", "lat", "lon"
        )
        return distance_m > MAX_SPEED_M_S * F.abs(
            seconds_between(f"{neighbour}.ts", "ts")
        )

    points = with_neighbours(
        build_track(gps, "speed", "heading"), ["vehicle_id"], struct("ts", "lat", "lon")
    )
    return points.select(
        *_FIX_COLUMNS,
        coalesce(
            exceeds_max_speed("previous") & exceeds_max_speed("following"), lit(False)
        ).alias("is_jump"),
    )


def find_faulty_fixes(gps: DataFrame, flagged_track: DataFrame) -> DataFrame:
    """Return the GPS rows that :func:`flag_jumps` excluded or flagged, with a ``reason`` from ``FIX_FAULTS``."""
    reason_sql = """
        CASE WHEN ts IS NULL OR vehicle_id IS NULL THEN 'no_key'
             WHEN lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon) THEN 'no_position'
             WHEN lat = 0 AND lon = 0 THEN 'zero_position'
             WHEN abs(lat) > 90 OR abs(lon) > 180 THEN 'out_of_range'
             ELSE 'superseded' END"""
    rejected = except_rows(
        gps.select(_FIX_COLUMNS), flagged_track.select(_FIX_COLUMNS)
    ).withColumn("reason", expr(reason_sql))
    return rejected.unionByName(
        flagged_track.filter("is_jump").selectExpr(*_FIX_COLUMNS, "'jump' AS reason")
    )


def compute_arrival_delays(gps: DataFrame, can: DataFrame) -> DataFrame:
    """Return ingestion delay percentiles and out-of-order row counts per log and load date.

    A row is out of order if it was loaded after a newer row from the same vehicle and log.
    """
    rows = (
        gps.selectExpr("'gps_log' AS log_name", "vehicle_id", "ts", "loaded_at")
        .union(can.selectExpr("'can_log'", "vehicle_id", "ts", "loaded_at"))
        .filter(has_key())
    )
    source_key = ["log_name", "vehicle_id"]
    daily_key = ["log_name", "load_date"]
    batch_aggs = (
        "count(*) AS rows",
        "min(ts) AS oldest",
        "max(ts) AS newest",
        "count_if(ts < loaded_at - INTERVAL 1 HOUR) AS over_one_hour",
    )
    batches = as_scratch_table(
        rows.groupBy(*source_key, "loaded_at").agg(*map(expr, batch_aggs))
    )
    load_hour = floor(epoch_second("loaded_at") / 3600)
    watermarks = as_scratch_table(
        with_preceding_max(
            batches, source_key, "loaded_at", load_hour, "newest", "newest_before"
        )
    )
    # A batch's min and max timestamps usually show that all or none of it is out of order.
    # Only batches that straddle the high-water mark are joined back to their rows.
    mixed_batches = watermarks.filter(
        "oldest < newest_before AND newest_before <= newest"
    )
    mixed_rows = Lookup(
        mixed_batches.select(*source_key, "loaded_at", "newest_before"),
        [*source_key, "loaded_at"],
    ).join(rows)
    batch_count_exprs = (
        "rows AS total_rows",
        "IF(newest < newest_before, rows, 0) AS out_of_order",
        "over_one_hour",
    )
    totals = (
        watermarks.filter("loaded_at IS NOT NULL")
        .selectExpr("log_name", "loaded_at", *batch_count_exprs)
        .union(
            mixed_rows.filter("ts < newest_before").selectExpr(
                "log_name", "loaded_at", "0L", "1L", "0L"
            )
        )
        .groupBy("log_name", calendar_date("loaded_at").alias("load_date"))
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("total_rows", "out_of_order", "over_one_hour")
            )
        )
    )
    with_load_date = rows.withColumn("load_date", calendar_date("loaded_at"))
    delays = with_load_date.withColumn("delay", seconds_between("ts", "loaded_at"))
    quantiles = {"delay_p50": 0.5, "delay_p99": 0.99, "delay_max": 1.0}
    return totals.join(
        exact_percentiles(delays, daily_key, "delay", quantiles, bin_width=1), daily_key
    )
