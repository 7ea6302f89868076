"""Data quality checks for indexed chunks that would degrade search results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, expr, when

from drivelake.chunks.grid import CHUNK_SECONDS
from drivelake.functions.vectors import euclidean_norm, vector_status


def audit_index(index_df: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Return each chunk's vector status, dimension and norm, with flags for non-empty text and a valid time range."""
    is_valid_time_range = (
        f"end_ts >= start_ts AND end_ts < start_ts + INTERVAL {chunk_seconds} SECONDS"
    )
    return index_df.withColumn("status", vector_status()).select(
        "chunk_id",
        "status",
        array_size("vector").alias("dimension"),
        when(col("status").isin("ok", "zero"), euclidean_norm()).alias("norm"),
        expr("coalesce(text_repr != '', false) AS has_text"),
        expr(f"coalesce({is_valid_time_range}, false) AS times_ok"),
    )
