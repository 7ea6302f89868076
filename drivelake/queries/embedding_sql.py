"""DuckDB reference SQL for :mod:`drivelake.queries.embedding`."""

from drivelake.queries.chunking_sql import (
    FIRST_LOAD_CTES,
    chunked,
    build_descriptions_sql,
)
from drivelake.queries.shared_sql import seconds, is_valid_vector_sql, with_token_vector

_UNEXPIRED_CTES = chunked(
    *(f"(FROM {log} WHERE ts >= '2024-03-04')" for log in ("gps_log", "can_log"))
)

VECTOR_CHANGES_SQL = f"""
    SELECT vehicle_id, chunk_id,
           CASE WHEN o.text_repr IS NULL THEN 'inserted' WHEN n.text_repr IS NULL THEN 'deleted'
                WHEN o.text_repr = n.text_repr THEN 'reused' ELSE 'reencoded' END AS change,
           n.text_repr, token_vector AS vector
    FROM ({build_descriptions_sql(FIRST_LOAD_CTES)}) o
    FULL JOIN {with_token_vector(f"({build_descriptions_sql(_UNEXPIRED_CTES)})")} n USING (vehicle_id, chunk_id)"""

TOKEN_VECTORS_SQL = f"SELECT chunk_id, tokens, token_vector AS vector FROM {with_token_vector('chunk_vectors')}"

VECTOR_AUDIT_SQL = f"""
    SELECT chunk_id, status, len(vector)::INT AS dimension,
           CASE WHEN status IN ('ok', 'zero') THEN sqrt(list_sum([x::DOUBLE * x FOR x IN vector])) END AS norm,
           coalesce(length(text_repr) > 0, false) AS has_text,
           coalesce({seconds("start_ts", "end_ts")} >= 0 AND {seconds("start_ts", "end_ts")} < 60, false) AS times_ok
    FROM (SELECT *, CASE WHEN vector IS NULL THEN 'missing' WHEN len(vector) != 384 THEN 'wrong_length'
                         WHEN {is_valid_vector_sql("vector")} THEN 'ok'
                         WHEN len([x FOR x IN vector IF x = 0]) = 384 THEN 'zero' ELSE 'not_finite' END AS status
          FROM chunk_vectors)"""
