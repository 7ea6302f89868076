"""Statistical moments per vehicle, second and signal, which can be merged into the statistics of any window.

Windows always start on whole seconds, even when a late-arriving fix shifts a vehicle's grid. Once the moments are
stored, the vehicle's chunks can therefore be recomputed without rescanning its CAN rows.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from drivelake.chunks.grid import ChunkGrid, with_epoch_second
from drivelake.functions.numeric import nan_to_null
from drivelake.operators.multiset import reduce_within_partitions

_SIGNAL_SECOND_KEY = ["vehicle_id", "sec", "signal"]
_MOMENTS_SCHEMA = (
    "vehicle_id STRING, sec BIGINT, signal STRING, readings BIGINT, first_ts TIMESTAMP_NTZ, numbers BIGINT, "
    "total DOUBLE, squares DOUBLE, max DOUBLE, min DOUBLE"
)

_MEAN_SQL = "try_divide(sum(total), sum(numbers))"
# Weighted sum of squares of the partial means about the overall mean. Spark merges covariances in a numerically
# stable way, so this form avoids the catastrophic cancellation of subtracting raw sums of squares.
_BETWEEN_GROUP_SQUARES_SQL = f"count(total) * (covar_pop(total, own_mean) - {_MEAN_SQL} * covar_pop(numbers, own_mean))"
_VARIANCE_SQL = f"try_divide(greatest(sum(squares) + {_BETWEEN_GROUP_SQUARES_SQL}, 0), sum(numbers) - 1)"
_MERGE_AGGREGATES = (
    "sum(readings) AS readings",
    "min(first_ts) AS first_ts",
    f"{_MEAN_SQL} AS mean",
    f"IF(sum(numbers) > 1, sqrt({_VARIANCE_SQL}), NULL) AS std",
    "max(max) AS max",
    "min(min) AS min",
)


def compute_moments_per_second(can: DataFrame) -> DataFrame:
    """Compute partial moments per vehicle, ``sec`` and signal. Results from separate batches can simply be appended.

    The same holds across tasks, so no shuffle is needed. Each second has only a few readings, and a full aggregation
    would shuffle nearly half as many rows as the log has just to merge the rare keys that span partitions.
    """

    def aggregate_moments(readings: pa.Table) -> pa.Table:
        value_aggs = [
            ("value", name) for name in ("count", "sum", "variance", "max", "min")
        ]
        stats = readings.group_by(_SIGNAL_SECOND_KEY, use_threads=False).aggregate(
            [([], "count_all"), ("ts", "min"), *value_aggs]
        )
        return pa.table(
            {
                **{name: stats[name] for name in _SIGNAL_SECOND_KEY},
                "readings": stats["count_all"],
                "first_ts": stats["ts_min"],
                "numbers": stats["value_count"],
                "total": stats["value_sum"],
                "squares": pc.multiply(stats["value_variance"], stats["value_count"]),
                "max": stats["value_max"],
                "min": stats["value_min"],
            }
        )

    readings = with_epoch_second(can).select(
        *_SIGNAL_SECOND_KEY, "ts", nan_to_null("value").alias("value")
    )
    return reduce_within_partitions(readings, aggregate_moments, _MOMENTS_SCHEMA)


def merge_signal_statistics(grid: ChunkGrid, moments: DataFrame) -> DataFrame:
    """Merge moments per window, matching :func:`drivelake.chunks.features.compute_signal_statistics` on the raw readings."""
    partial_stats = grid.complete(moments).withColumn(
        "own_mean", expr("try_divide(total, numbers)")
    )
    return partial_stats.groupBy(*grid.window_key, "signal").agg(
        *map(expr, _MERGE_AGGREGATES)
    )
