"""Quantile sketches stored as tables of logarithmic bucket counts (DDSketch; Masson, Rim and Lee, VLDB 2019).

A sketch has one row per group and non-empty bucket. Sketches merge by summing counts, so sketches from shards or
earlier crawls can be stored and combined, and results do not depend on partitioning or retries.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, log, when

RELATIVE_ERROR = 0.005

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = -(1 << 20)


def sketch(df: DataFrame, by: Sequence[str], value: Column) -> DataFrame:
    """Count values per group and ``bucket``. Values must be finite and non-negative; nulls are ignored."""
    bucket = when(
        value > 0, ceil(log(value) / math.log(_BUCKET_GROWTH_FACTOR))
    ).otherwise(_ZERO_BUCKET)
    return df.filter(value.isNotNull()).groupBy(*by, bucket.alias("bucket")).count()


def merged(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge sketches that have the same values in the ``by`` columns."""
    return sketches.groupBy(*by, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, by: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return each group's ``count`` and named quantiles, within ``RELATIVE_ERROR`` of the exact value at that rank."""
    group_window = Window.partitionBy(*by)
    cumulative_counts = merged(sketches, by).withColumns(
        {
            "seen": F.sum("count").over(group_window.orderBy("bucket")),
            "total": F.sum("count").over(group_window),
        }
    )
    bucket_value = when(col("bucket") == _ZERO_BUCKET, 0.0).otherwise(
        F.pow(_BUCKET_GROWTH_FACTOR, "bucket") * 2 / (_BUCKET_GROWTH_FACTOR + 1)
    )
    quantile_cols = [
        F.min(when(col("seen") >= col("total") * q, bucket_value)).alias(name)
        for name, q in probabilities.items()
    ]
    return cumulative_counts.groupBy(*by).agg(
        F.sum("count").alias("count"), *quantile_cols
    )
