"""Listing and previewing the chunks of a stored chunk dataset."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, expr, lit

from drivelake.chunks.features import CHUNK_ROW_COLUMNS
from drivelake.chunks.grid import chunk_file_name
from drivelake.operators.lookup import Lookup, total_bytes
from drivelake.operators.ordering import number_rows, top_n_per_group
from drivelake.session import checkpointed, run_with_metrics

PREVIEW_ROWS = 50

_CHUNK_KEY = ["vehicle_id", "chunk_id"]


def catalog(summaries: DataFrame) -> DataFrame:
    """List each chunk with its file name, the name's lexicographic ``position`` and the vehicle's ``chunk_count``."""
    file_names = summaries.select(_CHUNK_KEY).withColumn(
        "chunk_file", chunk_file_name()
    )
    counts = file_names.groupBy("vehicle_id").agg(count("*").alias("chunk_count"))
    counts, metrics = run_with_metrics(
        checkpointed, counts, size=total_bytes(counts), most=F.max("chunk_count")
    )
    id_prefix = expr("int(rpad(string(chunk_id), 3, '0'))")
    numbered = number_rows(
        file_names,
        ["vehicle_id"],
        "chunk_file",
        id_prefix,
        "position",
        1,
        metrics["most"],
    )
    with_counts = Lookup(counts, ["vehicle_id"], metrics["size"]).join(numbered)
    return with_counts.select(*_CHUNK_KEY, "chunk_file", "position", "chunk_count")


def get_first_rows(chunks: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the earliest ``limit`` rows of each chunk, with their ``position`` and the chunk's ``total_rows``."""
    sort_order = [
        asc_nulls_last(name) for name in ("ts", "lat", "lon", "speed", "heading")
    ]
    first_rows = top_n_per_group(chunks, _CHUNK_KEY, sort_order, limit, "position")
    return first_rows.selectExpr(
        "position", "bigint(num_rows) AS total_rows", *CHUNK_ROW_COLUMNS
    )


def get_requested_keys(requests: DataFrame) -> DataFrame:
    """Return the ``request_id`` and chunk key of each request."""
    return requests.selectExpr("request_id", "vehicle_id", "chunk_no AS chunk_id")


def build_previews(
    chunks: DataFrame, requests: DataFrame, limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Return :func:`get_first_rows` for each request, given the rows of the requested chunks.

    Each chunk's preview is computed once, even if it is requested many times.
    """
    first_rows = get_first_rows(chunks, limit)
    return (
        get_requested_keys(requests)
        .join(first_rows, _CHUNK_KEY)
        .select("request_id", *first_rows.columns)
    )


def find_unknown_chunks(summaries: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the requests that match no stored chunk, with ``reason`` set to ``not_found``."""
    stored_keys = summaries.selectExpr("vehicle_id", "chunk_id AS chunk_no")
    return requests.join(stored_keys, ["vehicle_id", "chunk_no"], "anti").withColumn(
        "reason", lit("not_found")
    )
