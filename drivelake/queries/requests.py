"""Queries that serve, export and validate the saved log, search and chunk requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from drivelake.chunks.grid import ChunkGrid
from drivelake.logs import excerpts
from drivelake.plans import exports, indexing, serving
from drivelake.queries.chunking import create_store_with_chunk_names
from drivelake.queries.ingestion import create_store_with_logs
from drivelake.schemas import LOG_COLUMNS
from drivelake.search import exact
from drivelake.session import new_scratch_path
from drivelake.sources.dataset import read_logs, read_table
from drivelake.sources.store import Store


def _query_log(spark: SparkSession, data_dir: str, log_name: str) -> DataFrame:
    store = create_store_with_logs(spark, data_dir, log_name)
    return serving.query_logs(
        store, log_name, read_table(spark, data_dir, "log_requests")
    )


def query_gps_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the GPS log and run the saved requests, which filter by vehicle and inclusive time range.

    Returns one row per request and ``position`` up to the request's limit, earliest first. Requests with an
    invalid limit, time or log name return no rows and are quarantined.
    """
    return _query_log(spark, data_dir, "gps_log")


def query_can_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved requests for CAN readings, with the same semantics as :func:`query_gps_log`."""
    return _query_log(spark, data_dir, "can_log")


def export_log_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the result of each valid log request as a JSON file, for clients that do not read Parquet.

    Reads the files back and returns one row per document: ``log_name``, ``row_count`` and the ``body``, which
    has the keys ``table``, ``count`` and ``data``.
    """
    store = create_store_with_logs(spark, data_dir, *LOG_COLUMNS)
    return exports.export_logs(
        store,
        read_table(spark, data_dir, "log_requests"),
        new_scratch_path(spark, "json"),
    )


def export_preview_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the chunks and export each requested preview as a JSON file with statistics for all its signals.

    Reads the files back and returns one row per document: the chunk, its ``total_rows``, its number of
    ``signals`` and the ``body``. Requests for unknown chunks are quarantined.
    """
    store = Store.scratch(spark)
    indexing.build_chunks(store, *read_logs(spark, data_dir))
    return exports.export_previews(
        store,
        read_table(spark, data_dir, "chunk_requests"),
        new_scratch_path(spark, "json"),
    )


def export_search_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the results of each similarity search as a JSON file of ranked chunks.

    Reads the files back and returns one row per document: ``top_k``, ``result_count`` and the ``body``. Requests
    with missing text, an invalid vector or a ``top_k`` outside 1 to 50 are quarantined.
    """
    requests = read_table(spark, data_dir, "search_requests")
    archive = read_table(spark, data_dir, "chunk_vectors")
    return exports.export_searches(
        Store.scratch(spark), requests, archive, new_scratch_path(spark, "json")
    )


def export_catalog_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the chunks and export each vehicle's chunk catalog as a JSON file.

    Reads the files back and returns one row per document: ``chunk_count`` and the ``body``, which lists all
    chunk names in lexicographic order.
    """
    store = create_store_with_chunk_names(read_table(spark, data_dir, "gps_log"))
    return exports.export_catalogs(store, new_scratch_path(spark, "json"))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the saved requests without running them, and report why any would be rejected.

    Returns one row per request of each ``kind`` (log, search or chunk). ``outcome`` is ok, or the first error
    that applies: bad_limit, unknown_log, bad_time, missing_text, bad_top_k, bad_vector or not_found.
    """
    gps = read_table(spark, data_dir, "gps_log")
    chunk_counts = ChunkGrid.of(gps).windows(gps).groupBy("vehicle_id").count()
    log_requests = excerpts.parse_requests(read_table(spark, data_dir, "log_requests"))
    search_requests = read_table(spark, data_dir, "search_requests")
    chunk_requests = read_table(spark, data_dir, "chunk_requests").join(
        chunk_counts, "vehicle_id", "left"
    )
    return (
        log_requests.selectExpr("'log' AS kind", "request_id", "outcome")
        .union(
            search_requests.select(lit("search"), "request_id", exact.request_status())
        )
        .union(
            chunk_requests.selectExpr(
                "'chunk'",
                "request_id",
                "IF(chunk_no >= 0 AND chunk_no < count, 'ok', 'not_found')",
            )
        )
    )
