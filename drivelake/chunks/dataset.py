"""The stored chunk dataset: a summaries table and a GPS fixes table, bucketed to minimise shuffles and scans.

Summaries are bucketed by vehicle and chunk ID range, matching the lookup key of a request. Fixes are bucketed by
vehicle and *time block* of a few hours, which can be computed before a fix is assigned to a chunk. Both layouts
spread a high-volume vehicle across all buckets.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    isnull,
    last,
    lit,
    sequence,
    shiftleft,
    shiftright,
    spark_partition_id,
    struct,
)

from drivelake.chunks.features import (
    CHUNK_ROW_COLUMNS,
    GPS_FEATURES,
    signal_column_names,
    with_signal_columns,
)
from drivelake.chunks.grid import with_epoch_second
from drivelake.functions.time import epoch_second
from drivelake.operators.lookup import Lookup
from drivelake.schemas import GPS_COLUMNS
from drivelake.session import checkpointed
from drivelake.sources.layout import ROWS_PER_TASK, Layout
from drivelake.sources.table import Table

BUCKETS_SETTING = "spark.drivelake.chunkBuckets"

# A chunk skewed by resent fixes is written by several tasks if it exceeds both this row count and this fraction of all fixes.
SWOLLEN_ROWS = 100_000
SKEWED_CHUNK_FRACTION = 1e-5

_CHUNK_KEY = ["vehicle_id", "chunk_id"]
_TIME_BLOCK_BITS = 14
_BUCKET_OPTIONS = {"buckets": (8, 1024), "buckets_setting": BUCKETS_SETTING}

SUMMARIES_LAYOUT = Layout(
    {"bucket INT": "pmod(hash(vehicle_id, chunk_id div 256), {buckets})"},
    order=_CHUNK_KEY,
    **_BUCKET_OPTIONS,
)
# Matches Spark's hash partitioning on vehicle, time block and salt 0, so each task writes to one bucket.
ROWS_LAYOUT = Layout(
    {
        "bucket INT": f"pmod(hash(vehicle_id, shiftright(sec, {_TIME_BLOCK_BITS}), 0), {{buckets}})"
    },
    order=("vehicle_id", "ts"),
    **_BUCKET_OPTIONS,
)


class Chunks(NamedTuple):
    """The summaries and rows of a set of stored chunks."""

    summaries: DataFrame
    rows: DataFrame


def _explode_time_blocks(summaries: DataFrame) -> DataFrame:
    """Return one row per chunk and time block it overlaps, with ``sec`` set to the start of the block."""
    first_block, last_block = (
        shiftright(epoch_second(ts_col), _TIME_BLOCK_BITS)
        for ts_col in ("start_ts", "end_ts")
    )
    exploded = summaries.withColumn("sec", explode(sequence(first_block, last_block)))
    return exploded.withColumn("sec", shiftleft("sec", _TIME_BLOCK_BITS))


def _add_salt(rows: DataFrame, summaries: DataFrame, skew_threshold: int) -> DataFrame:
    """Add a ``salt`` column that splits the time blocks containing skewed chunks.

    In those blocks, fixes are salted by input partition and chunk header rows are replicated to every salt value.
    """
    skewed_blocks = (
        _explode_time_blocks(summaries.filter(col("num_rows") > skew_threshold))
        .groupBy("vehicle_id", shiftright("sec", _TIME_BLOCK_BITS).alias("stretch"))
        .agg(expr(f"int(8 * sum(num_rows) / {skew_threshold}) AS salts"))
    )
    salts_sql = "CASE WHEN salts IS NULL THEN array(0) WHEN is_fix THEN array(task % salts) ELSE sequence(0, salts - 1) END"
    joined = Lookup(skewed_blocks, ["vehicle_id", "stretch"]).join(
        rows.withColumn("task", spark_partition_id()), "left"
    )
    return joined.withColumn("salt", explode(expr(salts_sql)))


def chunk_rows(gps: DataFrame, summaries: DataFrame, buckets: int) -> DataFrame:
    """Return each fix in a chunk with that chunk's features: ``CHUNK_ROW_COLUMNS``, ``num_rows`` and ``bucket``.

    Fixes and chunks are co-partitioned and merged by time, as-of joining each fix to the most recently started chunk.
    The result is already bucketed and sorted for ``ROWS_LAYOUT``, so writing it needs no further shuffle or sort.
    """
    total_rows, max_chunk_rows = summaries.selectExpr(
        "coalesce(sum(num_rows), 0)", "coalesce(max(num_rows), 0)"
    ).first()
    chunk_struct = struct(
        "end_ts",
        "chunk_id",
        "window_start",
        "num_rows",
        *GPS_FEATURES,
        *signal_column_names(),
    )
    chunk_headers = _explode_time_blocks(with_signal_columns(summaries)).withColumn(
        "ts", col("start_ts")
    )
    combined = (
        with_epoch_second(gps)
        .select(*GPS_COLUMNS, "sec")
        .unionByName(
            chunk_headers.select(
                "vehicle_id", "ts", "sec", chunk_struct.alias("chunk")
            ),
            allowMissingColumns=True,
        )
        .withColumns(
            {
                "stretch": shiftright("sec", _TIME_BLOCK_BITS),
                "is_fix": isnull("chunk"),
                "salt": lit(0),
            }
        )
    )
    if max_chunk_rows > (
        skew_threshold := max(SWOLLEN_ROWS, int(total_rows * SKEWED_CHUNK_FRACTION))
    ):
        combined = _add_salt(combined, summaries, skew_threshold).select(
            combined.columns
        )
    partition_cols = ["vehicle_id", "stretch", "salt"]
    running_window = (
        Window.partitionBy("bucket", *partition_cols)
        .orderBy("ts", "is_fix")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        ROWS_LAYOUT.place(
            combined.repartition(
                buckets * (total_rows // (buckets * ROWS_PER_TASK) + 1), *partition_cols
            ),
            buckets,
        )
        .withColumn("chunk", last("chunk", ignorenulls=True).over(running_window))
        .filter("is_fix AND ts <= chunk.end_ts")
        .select("*", "chunk.*")
        .select(*CHUNK_ROW_COLUMNS, "num_rows", "bucket")
    )


def _prune_buckets(table: Table, keys: DataFrame) -> DataFrame:
    """Scan only the buckets that ``keys`` map to, using dynamic partition pruning."""
    snapshot = table.snapshot()
    # Spark only prunes on a join side that is filtered and broadcast. This one has at most one row per bucket.
    buckets = (
        table.layout.place(keys, snapshot.buckets)
        .select("bucket")
        .filter("bucket >= 0")
        .distinct()
    )
    return (
        table.scan(snapshot)
        .join(broadcast(buckets), "bucket", "semi")
        .drop("bucket", "write")
    )


def lookup_chunks(summaries: Table, rows: Table, keys: DataFrame) -> Chunks:
    """Return the stored chunks matching ``keys`` on ``vehicle_id`` and ``chunk_id``, reading only their buckets."""
    key_lookup = Lookup(keys.select(_CHUNK_KEY).dropna().distinct(), _CHUNK_KEY)
    matched_summaries = checkpointed(
        key_lookup.join(_prune_buckets(summaries, key_lookup.table), "semi")
    )
    return Chunks(
        matched_summaries,
        key_lookup.join(
            _prune_buckets(rows, _explode_time_blocks(matched_summaries)), "semi"
        ),
    )


def lookup_chunk(
    summaries: Table, rows: Table, chunk_id: int, vehicle_id: str | None = None
) -> Chunks:
    """Return the chunk with ``chunk_id`` for one vehicle, or for every vehicle if ``vehicle_id`` is None.

    Within each bucket, Parquet statistics are used to skip non-matching data.
    """
    predicate = col("chunk_id") == chunk_id
    if vehicle_id is None:
        matched_summaries = summaries.read(predicate)
    else:
        predicate &= col("vehicle_id") == vehicle_id
        key_df = (
            summaries.spark.range(chunk_id, chunk_id + 1, numPartitions=1)
            .select(lit(vehicle_id), "id")
            .toDF(*_CHUNK_KEY)
        )
        matched_summaries = _prune_buckets(summaries, key_df).filter(predicate)
    matched_summaries = checkpointed(matched_summaries)
    return Chunks(
        matched_summaries,
        _prune_buckets(rows, _explode_time_blocks(matched_summaries)).filter(predicate),
    )
