"""Map search hits back to their drives and raw readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from drivelake.chunks.grid import CHUNK_SECONDS, ChunkGrid
from drivelake.operators.lookup import Lookup
from drivelake.operators.timeline import merge_spans


def get_readings_for_hits(
    grid: ChunkGrid, hits: DataFrame, can: DataFrame
) -> DataFrame:
    """Return each CAN row in a matched chunk once, with the chunk's number of ``requests`` and ``best_rank``."""
    matched_chunks = hits.groupBy(*grid.window_key, "chunk_id").agg(
        count("*").alias("requests"), F.min("rank").alias("best_rank")
    )
    readings = Lookup(matched_chunks, grid.window_key).join(grid.in_windows(can))
    return readings.select(
        "ts", "vehicle_id", "signal", "value", "chunk_id", "requests", "best_rank"
    )


def merge_hits_into_episodes(
    hits: DataFrame, max_gap_s: int = 2 * CHUNK_SECONDS
) -> DataFrame:
    """Sessionise hits by request and vehicle, merging those at most ``max_gap_s`` apart into one episode row.

    An episode has ``start_ts``, ``end_ts``, its number of ``chunks``, and their ``best_rank`` and maximum
    ``similarity``. A hit with a null vehicle or an invalid time range becomes a separate episode.
    """
    spans = hits.selectExpr(
        "*",
        "1L AS chunks",
        "rank AS best_rank",
        "IF(vehicle_id IS NOT NULL AND start_ts <= end_ts, NULL, rank) AS alone",
    )
    aggregations = {"chunks": F.sum, "best_rank": F.min, "similarity": F.max}
    return merge_spans(
        spans, ["request_id", "vehicle_id", "alone"], max_gap_s, aggregations
    ).drop("alone")
