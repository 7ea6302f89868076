"""Exact (brute-force) cosine search that scores every stored vector against a batch of requests in one scan.

Chunks are ordered by similarity rounded to nine decimals, with ties broken by key, so results do not depend
on how the index is partitioned. No similarity threshold is applied.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, when

from drivelake.functions.vectors import is_valid_vector
from drivelake.operators.neighbours import MAX_TOP_K, Ranking, nearest
from drivelake.search.encoders import Encoder, embed

DEFAULT_TOP_K = 5
ARCHIVE_KEY = ("chunk_id",)
CHUNK_KEY = ("vehicle_id", "chunk_id")
HIT_COLUMNS = (
    "chunk_file",
    "text_repr",
    "speed_mean",
    "speed_std",
    "num_rows",
    "start_ts",
    "end_ts",
)


def request_status() -> Column:
    """Return a search request's validation status: ``missing_text``, ``bad_top_k``, ``bad_vector`` or ``ok``."""
    return (
        when(col("q").isNull(), "missing_text")
        .when(~col("top_k").between(1, MAX_TOP_K), "bad_top_k")
        .when(~is_valid_vector("q_vector"), "bad_vector")
        .otherwise("ok")
    )


def _filter_valid_top_k(requests: DataFrame) -> DataFrame:
    queries = requests.withColumnRenamed("request_id", "query_id").fillna(
        {"top_k": DEFAULT_TOP_K}
    )
    return queries.filter(col("top_k").between(1, MAX_TOP_K))


def build_vector_queries(requests: DataFrame) -> DataFrame:
    """Build queries from the requests that have a valid ``top_k`` and ``q_vector``."""
    valid_requests = _filter_valid_top_k(requests).filter(is_valid_vector("q_vector"))
    return valid_requests.selectExpr("query_id", "top_k", "q_vector AS query_vector")


def build_text_queries(requests: DataFrame, encoder: Encoder) -> DataFrame:
    """Build queries by embedding the text ``q``, skipping requests with an invalid ``top_k`` or unencodable text."""
    valid_requests = _filter_valid_top_k(requests).filter(encoder.can_encode(col("q")))
    return embed(valid_requests, encoder, "q", "query_vector").select(
        "query_id", "top_k", "query_vector"
    )


def search(
    queries: DataFrame,
    index: DataFrame,
    key_cols: Sequence[str] = ARCHIVE_KEY,
    columns: Sequence[str] = HIT_COLUMNS,
) -> DataFrame:
    """Return the top-k chunks for each request. Chunks with an invalid vector have null similarity and rank last.

    To restrict a search, pre-filter ``index`` so that requests still get a full ``top_k`` results.
    """
    candidates = index.select(
        *key_cols, *columns, when(is_valid_vector(), col("vector")).alias("vector")
    )
    hits = nearest(queries, candidates, Ranking(key_cols))
    return hits.selectExpr(
        "query_id AS request_id", "rank", *key_cols, *columns, "similarity"
    )


def search_vehicles(queries: DataFrame, index: DataFrame) -> DataFrame:
    """Return each request's top-k vehicles, ranked by best chunk so that one long drive cannot dominate the results."""
    candidates = index.filter(is_valid_vector() & col("vehicle_id").isNotNull()).select(
        "vehicle_id", "chunk_id", "vector"
    )
    hits = nearest(
        queries, candidates, Ranking(("chunk_id", "vehicle_id"), one_per="vehicle_id")
    )
    chunk_counts = candidates.groupBy("vehicle_id").agg(
        count("*").alias("vehicle_chunks")
    )
    return hits.join(chunk_counts, "vehicle_id").selectExpr(
        "query_id AS request_id",
        "rank",
        "vehicle_id",
        "chunk_id",
        "similarity",
        "vehicle_chunks",
    )
