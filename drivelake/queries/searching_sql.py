"""DuckDB reference SQL for :mod:`drivelake.queries.searching`, using exact brute-force search."""

from drivelake.queries.chunking_sql import chunked, build_descriptions_sql
from drivelake.queries.ingestion_sql import UPLOADED_FIXES_SQL, UPLOADED_READINGS_SQL
from drivelake.queries.shared_sql import is_valid_vector_sql, with_token_vector

_VALID_REQUESTS = (
    "(SELECT *, coalesce(top_k, 5) AS k FROM search_requests WHERE k BETWEEN 1 AND 50)"
)
_VECTOR_QUERIES = f"(SELECT request_id, k, q_vector AS wanted FROM {_VALID_REQUESTS} WHERE {is_valid_vector_sql('q_vector')})"
_TEXT_QUERIES = f"(SELECT request_id, k, token_vector AS wanted FROM {with_token_vector(_VALID_REQUESTS, 'q')} WHERE tokens > 0)"
_VALID_VECTOR_INDEX = f"(SELECT *, vector AS held FROM chunk_vectors WHERE {is_valid_vector_sql('vector')})"
_HIT_COLUMNS = "chunk_id, chunk_file, text_repr, speed_mean, speed_std, num_rows, start_ts, end_ts, similarity"


def _token_index_sql(relation: str) -> str:
    return f"(SELECT *, token_vector AS held FROM {with_token_vector(relation)} WHERE tokens > 0)"


def _top_k_sql(
    queries_sql: str,
    index_sql: str,
    columns: str,
    ties: str = "chunk_id",
    keep: str = "",
) -> str:
    return f"""
        WITH asked AS MATERIALIZED {queries_sql}, indexed AS MATERIALIZED {index_sql},
        scored AS (
            SELECT *, list_cosine_similarity(wanted::DOUBLE[], held::DOUBLE[]) AS similarity,
                   round(similarity, 9) AS score
            FROM asked, indexed {keep})
        SELECT request_id, (row_number() OVER (PARTITION BY request_id
                                               ORDER BY score DESC NULLS LAST, {ties}))::INT AS rank, {columns}
        FROM scored QUALIFY rank <= k"""


NEAREST_CHUNKS = _top_k_sql(
    _VECTOR_QUERIES,
    f"(SELECT *, CASE WHEN {is_valid_vector_sql('vector')} THEN vector END AS held FROM chunk_vectors)",
    _HIT_COLUMNS,
)

NEAREST_VALID_CHUNKS = _top_k_sql(
    _VECTOR_QUERIES, _VALID_VECTOR_INDEX, "chunk_id, similarity"
)

NEAREST_FILTERED_CHUNKS = _top_k_sql(
    _VECTOR_QUERIES,
    f"(FROM {_VALID_VECTOR_INDEX} WHERE isfinite(speed_mean) AND speed_mean >= 20 AND num_rows >= 30 AND start_ts >= '2023-09-01')",
    "chunk_id, vehicle_id, speed_mean, start_ts, similarity",
)

NEAREST_VEHICLES = _top_k_sql(
    _VECTOR_QUERIES,
    f"(SELECT *, count(*) OVER (PARTITION BY vehicle_id) AS vehicle_chunks"
    f" FROM {_VALID_VECTOR_INDEX} WHERE vehicle_id IS NOT NULL)",
    "vehicle_id, chunk_id, similarity, vehicle_chunks",
    keep="QUALIFY row_number() OVER (PARTITION BY request_id, vehicle_id ORDER BY score DESC, chunk_id) = 1",
)

EPISODES = f"""
    WITH hits AS (
        SELECT *, IF(vehicle_id IS NOT NULL AND start_ts <= end_ts, 0, rank) AS alone
        FROM ({_top_k_sql(_VECTOR_QUERIES, _VALID_VECTOR_INDEX, "vehicle_id, start_ts, end_ts, similarity")})),
    marked AS (
        SELECT *, NOT EXISTS (
            FROM hits o WHERE (o.request_id, o.vehicle_id, o.alone) = (h.request_id, h.vehicle_id, h.alone)
            AND o.start_ts < h.start_ts AND h.start_ts <= o.end_ts + INTERVAL 120 SECONDS) AS opens
        FROM hits h)
    SELECT request_id, vehicle_id, min(start_ts) AS start_ts, max(end_ts) AS end_ts, count(*) AS chunks,
           min(rank) AS best_rank, max(similarity) AS similarity
    FROM (SELECT *, max(start_ts) FILTER (opens) OVER (PARTITION BY request_id, vehicle_id, alone
                                                       ORDER BY start_ts) AS opened FROM marked)
    GROUP BY request_id, vehicle_id, alone, opened"""

NEAREST_TEXTS = _top_k_sql(
    _TEXT_QUERIES, _token_index_sql("chunk_vectors"), _HIT_COLUMNS
)


def _text_search_sql(chunk_ctes: str) -> str:
    columns = "vehicle_id, chunk_id, text_repr, num_rows, start_ts, end_ts, similarity"
    return _top_k_sql(
        _TEXT_QUERIES,
        _token_index_sql(f"({build_descriptions_sql(chunk_ctes)})"),
        columns,
        ties="vehicle_id, chunk_id",
    )


NEAREST_UPLOADED_CHUNKS = f"""
    WITH uploaded_gps AS MATERIALIZED {UPLOADED_FIXES_SQL}, uploaded_can AS MATERIALIZED {UPLOADED_READINGS_SQL}
    FROM ({_text_search_sql(chunked("uploaded_gps", "uploaded_can"))})"""

READINGS_OF_HITS = f"""
    WITH {chunked()}
    SELECT ts, vehicle_id, signal, value, chunk_id, requests, best_rank
    FROM readings
    JOIN (SELECT vehicle_id, chunk_id, count(*) AS requests, min(rank) AS best_rank
          FROM ({_text_search_sql(chunked())}) GROUP BY ALL)
    USING (vehicle_id, chunk_id)"""
