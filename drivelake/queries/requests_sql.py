"""DuckDB reference SQL for the queries in :mod:`drivelake.queries.requests`."""

from drivelake.queries.chunking_sql import chunked
from drivelake.queries.shared_sql import is_valid_vector_sql

_ISO_TIME_PATTERN = r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?)?(Z| ?[A-Z]{3,5})?([+-]\d\d(:?\d\d)*)?(\[.+\])?"


def _parse_time_bound_sql(text_col: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text_col}, '{_ISO_TIME_PATTERN}')
                     THEN TRY_CAST(regexp_extract({text_col}, '^.{{10}}([T ][\d:.]+)?') AS TIMESTAMP) END"""


_LOG_REQUESTS_SQL = f"""(
    SELECT request_id, coalesce(log_name, 'gps_log') AS log, nullif(vehicle_id, '') AS vehicle,
           coalesce(row_limit, 100) AS most,
           {_parse_time_bound_sql("start_text")} AS earliest, {_parse_time_bound_sql("end_text")} AS latest,
           CASE WHEN most NOT BETWEEN 1 AND 10000 THEN 'bad_limit'
                WHEN log NOT IN ('gps_log', 'can_log') THEN 'unknown_log'
                WHEN start_text != '' AND earliest IS NULL OR end_text != '' AND latest IS NULL THEN 'bad_time'
                ELSE 'ok' END AS outcome
    FROM log_requests)"""


def _earliest_rows_sql(log_name: str, columns: str) -> str:
    return f"""
        SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY {columns}))::INT AS position, {columns}
        FROM {_LOG_REQUESTS_SQL}, {log_name}
        WHERE outcome = 'ok' AND log = '{log_name}' AND (vehicle IS NULL OR vehicle_id = vehicle)
          AND (earliest IS NULL OR ts >= earliest) AND (latest IS NULL OR ts <= latest)
        QUALIFY position <= most"""


EARLIEST_FIXES_SQL = _earliest_rows_sql(
    "gps_log", "ts, vehicle_id, lat, lon, speed, heading"
)
EARLIEST_READINGS_SQL = _earliest_rows_sql("can_log", "ts, vehicle_id, signal, value")

REQUEST_OUTCOMES_SQL = f"""
    WITH {chunked()}
    SELECT 'log' AS kind, request_id, outcome FROM {_LOG_REQUESTS_SQL}
    UNION ALL
    SELECT 'search', request_id, CASE WHEN q IS NULL THEN 'missing_text'
                                      WHEN top_k NOT BETWEEN 1 AND 50 THEN 'bad_top_k'
                                      WHEN {is_valid_vector_sql("q_vector")} THEN 'ok' ELSE 'bad_vector' END
    FROM search_requests
    UNION ALL
    SELECT 'chunk', request_id, IF(chunk_id IS NULL, 'not_found', 'ok')
    FROM chunk_requests r LEFT JOIN chunks c ON r.vehicle_id = c.vehicle_id AND chunk_no = chunk_id"""
