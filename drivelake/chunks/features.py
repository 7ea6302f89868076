"""Per-chunk GPS and CAN statistics.

Statistics ignore null and NaN and are null if no values remain; standard deviations are sample standard
deviations. Both logs are aggregated to one row per window before any shuffle or join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, first

from drivelake.chunks.grid import ChunkGrid
from drivelake.functions.numeric import nan_to_null
from drivelake.schemas import CORE_SIGNALS, GPS_COLUMNS

GPS_FEATURES = ("speed_mean", "speed_std", "lat_range", "lon_range")
SIGNAL_STATISTICS = {"mean": "avg", "std": "stddev_samp", "max": "max", "min": "min"}
MAX_WIDE_SIGNALS = 250

_FIX_STATISTICS = (
    "int(count(*)) AS num_rows",
    "min(ts) AS start_ts",
    "max(ts) AS end_ts",
    "avg(speed) AS speed_mean",
    "stddev_samp(speed) AS speed_std",
    "max(speed) AS speed_max",
    "min(speed) AS speed_min",
    "min(lat) AS lat_min",
    "max(lat) AS lat_max",
    "min(lon) AS lon_min",
    "max(lon) AS lon_max",
    "max(lat) - min(lat) AS lat_range",
    "max(lon) - min(lon) AS lon_range",
    "avg(heading) AS heading_mean",
)


def summarise_fixes(
    fixes: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate fixes by key: row count, first and last timestamp, and speed, position and heading statistics."""
    cleaned = fixes.withColumns(
        {name: nan_to_null(name) for name in ("lat", "lon", "speed", "heading")}
    )
    return cleaned.groupBy(*keys).agg(*map(expr, _FIX_STATISTICS), *extra_aggs)


def compute_signal_statistics(grid: ChunkGrid, can: DataFrame) -> DataFrame:
    """Compute ``readings``, ``first_ts`` and ``SIGNAL_STATISTICS`` per complete window and signal, including null signals."""
    value_aggs = [
        expr(f"{function}(value) AS {name}")
        for name, function in SIGNAL_STATISTICS.items()
    ]
    readings = grid.in_windows(can).withColumn("value", nan_to_null("value"))
    base_aggs = count("*").alias("readings"), F.min("ts").alias("first_ts")
    return readings.groupBy(*grid.window_key, "signal").agg(*base_aggs, *value_aggs)


def build_chunk_summaries(grid: ChunkGrid, gps: DataFrame, can: DataFrame) -> DataFrame:
    """Return one row per chunk, with ``chunk_id``, the statistics of its fixes, ``can_rows`` and ``signals``.

    ``signals`` is an array of statistics for each signal in the chunk, sorted by name, which avoids an extra scan
    of the log to discover the names. :func:`with_signal_columns` pivots selected signals into columns.
    """
    return build_summaries_from_statistics(
        grid, gps, compute_signal_statistics(grid, can)
    )


def build_summaries_from_statistics(
    grid: ChunkGrid, gps: DataFrame, statistics: DataFrame
) -> DataFrame:
    """Like :func:`build_chunk_summaries`, but from the output of :func:`compute_signal_statistics` for the same grid."""
    signal_struct_sql = f"IF(signal IS NULL, NULL, struct(signal, readings, first_ts, {', '.join(SIGNAL_STATISTICS)}))"
    aggs = expr("sum(readings) AS can_rows"), expr(
        f"sort_array(collect_list({signal_struct_sql})) AS signals"
    )
    signals_per_window = statistics.groupBy(*grid.window_key).agg(*aggs)
    chunks = grid.number(summarise_fixes(grid.in_windows(gps), grid.window_key))
    return chunks.join(signals_per_window, grid.window_key, "left").withColumns(
        {
            "can_rows": expr("coalesce(can_rows, 0)"),
            "signals": expr("coalesce(signals, array())"),
        }
    )


def signal_column_names(
    signals: Sequence[str] = CORE_SIGNALS,
    statistics: Sequence[str] = tuple(SIGNAL_STATISTICS),
) -> list[str]:
    """Return the names of the columns added by :func:`with_signal_columns`."""
    return [
        f"can_{signal}_{statistic}" for signal in signals for statistic in statistics
    ]


def with_signal_columns(
    summaries: DataFrame,
    signals: Sequence[str] = CORE_SIGNALS,
    statistics: Sequence[str] = tuple(SIGNAL_STATISTICS),
) -> DataFrame:
    """Add a column ``can_<signal>_<statistic>`` for each pair, null where a chunk lacks the signal."""
    values = [
        col("_by_name")[signal][statistic]
        for signal in signals
        for statistic in statistics
    ]
    columns = [
        value.alias(name)
        for name, value in zip(signal_column_names(signals, statistics), values)
    ]
    with_signal_map = summaries.withColumn(
        "_by_name", expr("map_from_arrays(signals.signal, signals)")
    )
    return with_signal_map.select(*summaries.columns, *columns)


def collect_signal_names(can: DataFrame) -> list[str]:
    """Return the sorted distinct signal names for a wide table. Raise if there are more than ``MAX_WIDE_SIGNALS``."""
    signal_rows = (
        can.select("signal").dropna().distinct().limit(MAX_WIDE_SIGNALS + 1).collect()
    )
    if len(signal_rows) > MAX_WIDE_SIGNALS:
        raise ValueError(
            f"The log has more than {MAX_WIDE_SIGNALS} signals; use the long form"
        )
    return sorted(row.signal for row in signal_rows)


def chunk_features(
    grid: ChunkGrid,
    gps: DataFrame,
    can: DataFrame,
    signals: Sequence[str] = CORE_SIGNALS,
) -> DataFrame:
    """Build the wide feature table: one row per chunk, with four columns for each of ``signals``."""
    metadata_cols = [
        *grid.by,
        "chunk_id",
        "window_start",
        "num_rows",
        "start_ts",
        "end_ts",
    ]
    summaries = build_chunk_summaries(
        grid, gps, can.filter(col("signal").isin(*signals))
    )
    return with_signal_columns(
        summaries.select(*metadata_cols, *GPS_FEATURES, "signals"), signals
    ).drop("signals")


def compute_chunk_signal_statistics(
    grid: ChunkGrid, gps: DataFrame, can: DataFrame
) -> DataFrame:
    """Build the long feature table: one row per chunk and signal present in that chunk."""
    statistics = compute_signal_statistics(grid, can.filter("signal IS NOT NULL"))
    return statistics.join(grid.chunks(gps), grid.window_key).selectExpr(
        *grid.by,
        "chunk_id",
        "signal",
        "concat('can_', signal) AS feature_prefix",
        "window_start",
        "readings",
        *(f"{name} AS value_{name}" for name in SIGNAL_STATISTICS),
    )


CHUNK_ROW_COLUMNS = (
    *GPS_COLUMNS,
    "sec",
    *GPS_FEATURES,
    *signal_column_names(),
    "chunk_id",
    "window_start",
)


def summarise_chunk_files(files: DataFrame) -> DataFrame:
    """Return one summary per parsed chunk file. A feature is 0 if its source column is missing from the file."""
    metadata_aggs = [
        first(name).alias(name)
        for name in ("file_id", "vehicle_id", "chunk_id", "file_name", "columns")
    ]
    fixes = files.selectExpr("*", "inline(fixes)")
    summaries = summarise_fixes(
        fixes, ["source"], *metadata_aggs, first("signal_means").alias("signals")
    )
    source_cols = {
        "speed_mean": "speed",
        "speed_std": "speed",
        "lat_range": "lat",
        "lon_range": "lon",
    }
    return summaries.withColumnRenamed("file_name", "chunk_file").withColumns(
        {
            name: expr(f"IF(array_contains(columns, '{source_col}'), {name}, 0D)")
            for name, source_col in source_cols.items()
        }
    )
