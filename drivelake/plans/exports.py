"""Export results as JSON documents, one per file, for clients that cannot read Parquet.

Each export is published atomically to a new folder once all documents are written, and returns the documents read
back from that folder. Timestamps keep microsecond precision. Null, NaN and infinite values are written as null.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    expr,
    lit,
    map_from_entries,
    overlay,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from drivelake.chunks import catalog
from drivelake.chunks.features import GPS_FEATURES, SIGNAL_STATISTICS
from drivelake.chunks.grid import chunk_file_name
from drivelake.functions.json import json_record, to_json
from drivelake.logs import excerpts
from drivelake.plans.serving import get_requested_chunks, require_vectors
from drivelake.schemas import GPS_COLUMNS, LOG_COLUMNS
from drivelake.search import exact
from drivelake.session import run_concurrently
from drivelake.sources.files import publish_files
from drivelake.sources.scratch import releases_scratch
from drivelake.sources.store import Store

_CHUNK_KEYS = ["vehicle_id", "chunk_id"]
_PREVIEW_COLUMNS = [*GPS_COLUMNS, "sec", *GPS_FEATURES]


def _write_documents(documents: DataFrame, file_stem: Column, folder: str) -> DataFrame:
    """Write each ``body`` to ``<folder>/<file_stem>.json`` and read the files back as ``name`` and ``body``."""
    publish_files(documents, folder, concat(file_stem, lit(".json")), "body")
    files = documents.sparkSession.read.text(folder, wholetext=True)
    return files.selectExpr(
        "substring_index(_metadata.file_name, '.', 1) AS name", "value AS body"
    )


def _collect_ordered(order_by: str, value: Column) -> Column:
    """Collect ``value`` into an array sorted by ``order_by`` in ascending order."""
    return sort_array(collect_list(struct(order_by, value.alias("value"))))["value"]


@releases_scratch
def export_logs(store: Store, requests: DataFrame, folder: str) -> DataFrame:
    """Write {table, count, data} for each accepted log request to ``<request_id>.json``.

    Returns ``request_id``, ``log_name``, ``row_count`` and ``body``.
    """
    parsed_requests = excerpts.parse_requests(requests)
    document_builders = [
        partial(excerpts.json_documents, store.log(name), parsed_requests)
        for name in LOG_COLUMNS
    ]
    can_documents, gps_documents = run_concurrently(
        requests.sparkSession, *document_builders
    )
    return _write_documents(
        can_documents.union(gps_documents), col("request_id"), folder
    ).selectExpr(
        "bigint(name) AS request_id",
        "get_json_object(body, '$.table') AS log_name",
        "bigint(get_json_object(body, '$.count')) AS row_count",
        "body",
    )


def _build_preview_documents(summaries: DataFrame, chunk_rows: DataFrame) -> DataFrame:
    """Build each chunk's JSON ``body``. Signals vary by chunk, so their fields are appended to the serialised records."""
    preview_rows = catalog.get_first_rows(chunk_rows)
    record_json = to_json(json_record(preview_rows.select(_PREVIEW_COLUMNS).dtypes))
    records = preview_rows.groupBy(_CHUNK_KEYS).agg(
        _collect_ordered("position", record_json).alias("records")
    )
    signal_fields_sql = ", ".join(
        f"named_struct('name', concat('can_', s.signal, '_{stat}'),"
        f" 'value', IF(abs(s.{stat}) < double('inf'), s.{stat}, NULL))"
        for stat in SIGNAL_STATISTICS
    )
    sorted_signals_sql = "sort_array(transform(signals, s -> named_struct('ts', s.first_ts, 'entry', s))).entry"
    record_suffix = when(
        size("members") > 0, overlay(to_json(map_from_entries("members")), lit(","), 1)
    )
    columns = concat(lit(_PREVIEW_COLUMNS), "members.name").alias("columns")
    data_sql = "concat_ws(',', transform(records, record -> left(record, length(record) - 1) || ending))"
    return (
        summaries.join(records, _CHUNK_KEYS)
        .withColumn(
            "members",
            expr(
                f"flatten(transform({sorted_signals_sql}, s -> array({signal_fields_sql})))"
            ),
        )
        .withColumn("ending", record_suffix.otherwise("}"))
        .withColumn(
            "head",
            to_json(struct("chunk_id", col("num_rows").alias("total_rows"), columns)),
        )
        .selectExpr(
            *_CHUNK_KEYS,
            f"""left(head, length(head) - 1) || ',"data":[' || {data_sql} || ']}}' AS body""",
        )
    )


def export_previews(store: Store, requests: DataFrame, folder: str) -> DataFrame:
    """Write {chunk_id, total_rows, columns, data} for each request for a stored chunk to ``<request_id>.json``.

    Each record includes four statistics for every signal in the chunk. Requests for unknown chunks are
    quarantined. Returns ``request_id``, the chunk key, ``total_rows``, the ``signals`` count and ``body``.
    """
    (summaries, chunk_rows), requested_keys = get_requested_chunks(
        store, requests
    ), catalog.get_requested_keys(requests)
    exported_df = _write_documents(
        requested_keys.join(
            _build_preview_documents(summaries, chunk_rows), _CHUNK_KEYS
        ),
        col("request_id"),
        folder,
    )
    header_sql = (
        "from_json(body, 'chunk_id INT, total_rows BIGINT, columns ARRAY<STRING>')"
    )
    signal_count_sql = f"int((size(columns) - {len(_PREVIEW_COLUMNS)}) div {len(SIGNAL_STATISTICS)}) AS signals"
    return (
        exported_df.selectExpr(
            "bigint(name) AS request_id", "body", f"inline(array({header_sql}))"
        )
        .join(requested_keys.drop("chunk_id"), "request_id")
        .selectExpr("request_id", *_CHUNK_KEYS, "total_rows", signal_count_sql, "body")
    )


@releases_scratch
def export_searches(
    store: Store, requests: DataFrame, index: DataFrame, folder: str
) -> DataFrame:
    """Write {query, top_k, results} for each valid search request to ``<request_id>.json``.

    Invalid requests are quarantined, and an empty ``index`` raises ``LookupError``. Returns
    ``request_id``, ``top_k``, ``result_count`` and ``body``.
    """
    checked_requests = requests.withColumn("reason", exact.request_status())
    store.quarantine("search_requests").replace(
        checked_requests.filter("reason != 'ok'")
    )
    valid_requests = checked_requests.filter("reason = 'ok'").fillna(
        {"top_k": exact.DEFAULT_TOP_K}
    )
    hits = exact.search(
        exact.build_vector_queries(valid_requests), require_vectors(index)
    )
    results = hits.groupBy("request_id").agg(
        _collect_ordered("rank", json_record(hits.dtypes[2:])).alias("results")
    )
    documents = valid_requests.join(results, "request_id").withColumn(
        "body", to_json(expr("(q AS query, top_k, results)"))
    )
    return _write_documents(documents, col("request_id"), folder).selectExpr(
        "bigint(name) AS request_id",
        "int(get_json_object(body, '$.top_k')) AS top_k",
        "json_array_length(get_json_object(body, '$.results')) AS result_count",
        "body",
    )


def export_catalogs(store: Store, folder: str) -> DataFrame:
    """Write {count, chunks} for each vehicle with a stored chunk. Returns ``vehicle_id``, ``chunk_count`` and ``body``.

    Vehicle IDs can contain any character, so each file is named after the SHA-256 hex digest of the ID.
    """
    chunks = store["chunks/summaries"].read()
    file_stem = sha2("vehicle_id", 256)
    chunks_by_vehicle = chunks.groupBy("vehicle_id").agg(
        sort_array(collect_list(chunk_file_name())).alias("chunks")
    )
    documents = chunks_by_vehicle.withColumn(
        "body", to_json(expr("(size(chunks) AS count, chunks)"))
    )
    return (
        _write_documents(documents, file_stem, folder)
        .join(chunks.select("vehicle_id").distinct(), col("name") == file_stem)
        .selectExpr(
            "vehicle_id",
            "bigint(get_json_object(body, '$.count')) AS chunk_count",
            "body",
        )
    )
