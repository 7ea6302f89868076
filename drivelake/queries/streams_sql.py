"""DuckDB reference SQL for the final tables of :mod:`drivelake.queries.streams`, computed in a single batch."""

from drivelake.queries.chunking_sql import (
    CHUNK_FEATURES_SQL,
    MEAN_FEATURE_COLUMNS_SQL,
    chunked,
    build_descriptions_sql,
)
from drivelake.queries.ingestion_sql import UPLOADED_FIXES_SQL, UPLOADED_READINGS_SQL
from drivelake.queries.shared_sql import (
    HAS_KEYS,
    HAS_VALID_POSITION,
    IS_VALID_READING,
    seconds,
    with_token_vector,
)

_IS_ON_TIME = f"{seconds('ts', 'loaded_at')} BETWEEN 0 AND 3600"

ROWS_PER_UPLOAD = f"""
    SELECT upload_id, log_name, vehicle_id, count(*) AS row_count, min(ts) AS first_ts, max(ts) AS last_ts,
           sum(speed) AS speed_sum
    FROM (SELECT upload_id, 'gps_log' AS log_name, vehicle_id, ts, speed FROM {UPLOADED_FIXES_SQL}
          UNION ALL SELECT upload_id, 'can_log', vehicle_id, ts, IF(signal = 'speed', value, NULL)
          FROM {UPLOADED_READINGS_SQL})
    GROUP BY ALL"""

DISTINCT_FIXES = f"SELECT DISTINCT ts, vehicle_id, lat, lon, speed, heading FROM gps_log WHERE {HAS_KEYS}"

CHUNK_MEANS = (
    f"SELECT vehicle_id, {MEAN_FEATURE_COLUMNS_SQL} FROM ({CHUNK_FEATURES_SQL})"
)

CHUNK_VECTORS = f"""
    SELECT vehicle_id, chunk_id, num_rows, start_ts, end_ts, text_repr, token_vector AS vector
    FROM {with_token_vector(f"({build_descriptions_sql(chunked())})")}"""

MINUTE_STATISTICS = f"""
    SELECT vehicle_id, signal, date_trunc('minute', ts) AS minute_start, count(*) AS readings, avg(value) AS value_mean,
           stddev_samp(value) AS value_std, max(value) AS value_max, min(value) AS value_min
    FROM can_log WHERE {IS_VALID_READING} AND {_IS_ON_TIME} GROUP BY ALL"""

LATEST_SIGNALS = f"""
    SELECT vehicle_id, signal, ts, loaded_at, value, count(*) OVER (PARTITION BY vehicle_id, signal) AS readings
    FROM can_log WHERE {IS_VALID_READING}
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, signal ORDER BY ts DESC, loaded_at DESC, value DESC) = 1"""

SESSIONS = f"""
    WITH marked AS (
        SELECT *, {seconds("lag(ts) OVER (PARTITION BY vehicle_id ORDER BY ts)", "ts")} > 300 AS breaks FROM gps_log
        WHERE {HAS_KEYS})
    SELECT vehicle_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS fixes,
           avg(speed) FILTER (isfinite(speed)) AS speed_mean, max(speed) FILTER (isfinite(speed)) AS speed_max
    FROM (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY vehicle_id ORDER BY ts) AS run FROM marked)
    GROUP BY vehicle_id, run"""

BRAKE_POSITIONS = f"""
    SELECT b.vehicle_id, b.ts, value AS brake, f.ts AS fix_ts, lat, lon, speed
    FROM (FROM can_log WHERE {IS_VALID_READING} AND {_IS_ON_TIME} AND signal = 'brake' AND value >= 0.3) b
    LEFT JOIN (FROM gps_log WHERE {HAS_VALID_POSITION} AND {_IS_ON_TIME}) f
    ON b.vehicle_id = f.vehicle_id AND f.ts > b.ts - INTERVAL 1 SECOND AND f.ts <= b.ts"""
