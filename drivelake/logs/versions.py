"""Deduplicate rows that recorders have resent or corrected, keeping the latest version of each.

The row with the latest ``loaded_at`` is kept, with ties broken by the greatest values, so the result is independent
of row order. Using an aggregate lets Spark combine any number of duplicates before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from drivelake.functions.geo import has_position
from drivelake.functions.telemetry import has_key, is_valid_reading
from drivelake.operators.multiset import collapse_repeats
from drivelake.operators.timeline import BLOCK_COLUMN, repartition_by_block

_LOG_ROWS_PER_TASK = 1_000_000


def get_latest_versions(
    log: DataFrame, keys: Sequence[str], values: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest version's ``loaded_at`` and ``values`` per ``ts`` and ``keys``, plus any ``extra_aggs``."""
    # Spark uses a sort-based aggregate here, which is fastest when the first key has the highest cardinality.
    grouped = log.groupBy("ts", *keys).agg(
        F.max(struct("loaded_at", *values)).alias("winner"), *extra_aggs
    )
    return grouped.select("*", "winner.*").drop("winner")


def build_track(gps: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one point per vehicle and timestamp from the GPS fixes with a valid position, with ``extra_cols``."""
    return get_latest_versions(
        gps.filter(has_key() & has_position()),
        ["vehicle_id"],
        ["lat", "lon", *extra_cols],
    )


def get_latest_readings(can: DataFrame, signals: Sequence[str]) -> DataFrame:
    """Return the latest finite value of ``signals`` per vehicle, signal and timestamp, partitioned by time block.

    The partition count is based on the row count. Spark would base it on shuffle bytes, and readings compress so well
    that one task would sort millions of rows. Duplicates are collapsed before the shuffle so they cannot skew a block.
    """
    series_keys = ["vehicle_id", "signal"]
    readings = can.filter(is_valid_reading() & col("signal").isin(*signals)).select(
        "ts", *series_keys, "loaded_at", "value"
    )
    num_partitions = max(
        can.count() // _LOG_ROWS_PER_TASK + 1,
        can.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned = repartition_by_block(
        collapse_repeats(readings).drop("copies"), series_keys, num_partitions
    )
    return get_latest_versions(partitioned, [*series_keys, BLOCK_COLUMN], ["value"])
