"""DuckDB reference SQL for the queries in :mod:`drivelake.queries.ingestion`."""

from drivelake.queries.shared_sql import (
    HAS_KEYS,
    HAS_VALID_POSITION,
    TRACK_POINTS,
    haversine_sql,
    seconds,
)

_LINES_SQL = r"""(
    SELECT *, [l FOR l IN regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''),
                                                '\r?\n') IF trim(l, ' ') != ''] AS lines
    FROM csv_uploads)"""

_FIELD_MAPPING_SQL = """(VALUES
    ('can.csv', 'steering', ['steering']), ('can.csv', 'throttle', ['throttle']),
    ('can.csv', 'brake', ['brake']), ('can.csv', 'speed', ['speed']),
    ('gps.csv', 'lat', ['lat', 'latitude', 'Latitude']), ('gps.csv', 'lon', ['lon', 'longitude', 'Longitude']),
    ('gps.csv', 'speed', ['speed', 'Speed', 'spd']), ('gps.csv', 'heading', ['heading', 'Heading', 'course', 'Course'])
) fields(file_name, field, aliases)"""


def _split_cells_sql(line: str) -> str:
    raw_cells = f"""regexp_extract_all(',' || {line}, ',("(?:[^"]|"")*"|[^,]*)', 1)"""
    return f"""[regexp_replace(c, '^"(.*)"$', '\\1') FOR c IN {raw_cells}]"""


_PARSED_UPLOADS_CTES = rf"""
    files AS MATERIALIZED (SELECT * EXCLUDE (content), {_split_cells_sql("lines[1]")} AS header FROM {_LINES_SQL}),
    used AS (
        SELECT upload_id, field, list_position(header, [a FOR a IN aliases IF list_contains(header, a)][1]) AS place
        FROM files JOIN {_FIELD_MAPPING_SQL} USING (file_name) WHERE place IS NOT NULL),
    data_lines AS MATERIALIZED (
        SELECT upload_id, line_no, {_split_cells_sql("line")} AS cells, len(cells) > width AS too_long
        FROM (SELECT upload_id, len(header) AS width, unnest(lines[2:]) AS line,
                     unnest(range(len(lines) - 1)) AS line_no
              FROM files WHERE file_name IN ('can.csv', 'gps.csv'))),
    cell_values AS MATERIALIZED (
        SELECT upload_id, line_no, field, trim(coalesce(cells[place], ''), ' ') AS cell,
               cell IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'NaN') AS missing,
               NOT missing AND NOT regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS bad,
               IF(missing, 0, TRY_CAST(cell AS DOUBLE)) AS value
        FROM data_lines JOIN used USING (upload_id) WHERE NOT too_long),
    faults AS (
        SELECT upload_id, line_no FROM data_lines WHERE too_long
        UNION ALL SELECT upload_id, line_no FROM cell_values WHERE bad),
    loaded AS (
        SELECT upload_id, line_no, file_name, uploaded_at, coalesce(vehicle_id, 'sample_vehicle_01') AS vehicle_id,
               coalesce(started_at, TIMESTAMP '2024-01-01')
                   + to_microseconds(line_no * IF(file_name = 'can.csv', 100000, 1000000)) AS ts
        FROM files JOIN data_lines USING (upload_id) ANTI JOIN faults USING (upload_id))"""

UPLOADED_READINGS_SQL = f"""(
    WITH {_PARSED_UPLOADS_CTES}
    SELECT ts, vehicle_id, field AS signal, value, upload_id
    FROM loaded JOIN cell_values USING (upload_id, line_no) WHERE file_name = 'can.csv')"""

UPLOADED_FIXES_SQL = f"""(
    WITH {_PARSED_UPLOADS_CTES}
    SELECT ts, vehicle_id,
           coalesce(max(value) FILTER (field = 'lat'), 0) AS lat,
           coalesce(max(value) FILTER (field = 'lon'), 0) AS lon,
           coalesce(max(value) FILTER (field = 'speed'), 0) AS speed,
           coalesce(max(value) FILTER (field = 'heading'), 0) AS heading,
           uploaded_at AS loaded_at, upload_id
    FROM loaded LEFT JOIN cell_values USING (upload_id, line_no) WHERE file_name = 'gps.csv' GROUP BY ALL)"""

INGESTED_CAN_SQL = f"SELECT ts, vehicle_id, signal, value FROM {UPLOADED_READINGS_SQL}"
INGESTED_GPS_SQL = (
    f"SELECT ts, vehicle_id, lat, lon, speed, heading FROM {UPLOADED_FIXES_SQL}"
)

TABLE_COUNTS_SQL = """
    SELECT 'can_log' AS table_name, 0::BIGINT AS rows_new, count(*) AS row_count FROM can_log
    UNION ALL SELECT 'gps_log', 0, count(*) FROM gps_log
    UNION ALL SELECT 'chunk_embeddings', 0, count(*) FROM chunk_vectors"""

UPLOAD_REPORT_SQL = f"""
    WITH {_PARSED_UPLOADS_CTES},
    counted AS (
        SELECT upload_id, file_name,
               (SELECT count(*) FROM data_lines d WHERE d.upload_id = f.upload_id) AS line_count,
               (SELECT count(*) FROM used u WHERE u.upload_id = f.upload_id) AS used_count,
               (SELECT count(*) FROM data_lines d WHERE d.upload_id = f.upload_id AND too_long) AS long_lines,
               (SELECT count(*) FROM cell_values c WHERE c.upload_id = f.upload_id AND missing) AS missing_cells,
               (SELECT count(*) FROM cell_values c WHERE c.upload_id = f.upload_id AND bad) AS bad_cells,
               (SELECT min(line_no) FROM faults x WHERE x.upload_id = f.upload_id) AS first_bad_line
        FROM files f)
    SELECT upload_id,
           CASE WHEN file_name NOT IN ('can.csv', 'gps.csv') THEN 'ignored' WHEN line_count = 0 THEN 'empty'
                WHEN first_bad_line IS NOT NULL THEN 'rejected' WHEN used_count = 0 THEN 'no_columns'
                ELSE 'ok' END AS status,
           line_count AS data_lines, IF(line_count = 0, 0, used_count)::INT AS used_columns,
           long_lines, missing_cells, bad_cells, first_bad_line
    FROM counted"""

LOAD_TOTALS_SQL = " UNION ALL ".join(
    f"""SELECT *, IF(rows_loaded > 0, rows_loaded, rows_before) AS rows_after FROM (
        SELECT '{log_type}_log' AS table_name, (SELECT count(*) FROM {log_type}_log) AS rows_before, count(*) AS files,
               count(*) FILTER (status = 'rejected') AS files_rejected, (SELECT count(*) FROM {rows_sql}) AS rows_loaded
        FROM ({UPLOAD_REPORT_SQL}) JOIN csv_uploads USING (upload_id) WHERE file_name = '{log_type}.csv')"""
    for log_type, rows_sql in (
        ("can", UPLOADED_READINGS_SQL),
        ("gps", UPLOADED_FIXES_SQL),
    )
)

HEADER_LAYOUTS_SQL = f"""
    WITH headers AS (
        SELECT lines[1] AS header, count(*) AS files, count(DISTINCT vehicle_id) AS vehicles
        FROM {_LINES_SQL} WHERE file_name = 'gps.csv' AND len(lines) > 0 GROUP BY ALL)
    SELECT header, files, vehicles,
           [a FOR a IN ['lat', 'latitude', 'Latitude'] IF list_contains(cells, a)][1] AS lat_source,
           [a FOR a IN ['lon', 'longitude', 'Longitude'] IF list_contains(cells, a)][1] AS lon_source,
           [a FOR a IN ['speed', 'Speed', 'spd'] IF list_contains(cells, a)][1] AS speed_source,
           [a FOR a IN ['heading', 'Heading', 'course', 'Course'] IF list_contains(cells, a)][1] AS heading_source
    FROM (SELECT *, {_split_cells_sql("header")} AS cells FROM headers)"""

MERGED_GPS_LOG_SQL = f"""
    WITH winners AS (
        SELECT * EXCLUDE (upload_id) FROM {UPLOADED_FIXES_SQL}
        QUALIFY row_number() OVER (PARTITION BY vehicle_id, ts ORDER BY loaded_at DESC, upload_id DESC) = 1)
    SELECT *, 'kept' AS action FROM gps_log ANTI JOIN winners USING (vehicle_id, ts)
    UNION ALL SELECT *, 'updated' FROM winners SEMI JOIN gps_log USING (vehicle_id, ts)
    UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN gps_log USING (vehicle_id, ts)"""

REPLACED_DAYS_SQL = f"""
    WITH stored AS (SELECT vehicle_id, ts::DATE AS d, count(*) AS n, count(DISTINCT signal) AS s FROM can_log
                    GROUP BY ALL),
         fresh AS (SELECT vehicle_id, ts::DATE AS d, count(*) AS n, count(DISTINCT signal) AS s
                   FROM {UPLOADED_READINGS_SQL} GROUP BY ALL)
    SELECT vehicle_id, d AS log_date, fresh.n IS NOT NULL AS replaced, coalesce(stored.n, 0) AS rows_before,
           coalesce(fresh.n, stored.n) AS rows_after, coalesce(fresh.s, stored.s) AS signals
    FROM stored FULL JOIN fresh USING (vehicle_id, d)"""

COMPACTED_CAN_LOG_SQL = f"""
    SELECT vehicle_id, signal, ts, value, loaded_at, count(*) OVER (PARTITION BY vehicle_id, signal, ts) AS versions
    FROM can_log WHERE {HAS_KEYS} AND signal IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, signal, ts
                               ORDER BY loaded_at DESC, value DESC NULLS LAST) = 1"""

FIX_CLASSES_SQL = f"""
    WITH steps AS (
        SELECT vehicle_id, ts,
               {haversine_sql("lag(lat) OVER w", "lag(lon) OVER w", "lat", "lon")}
                   / {seconds("lag(ts) OVER w", "ts")} > 100 AS fast
        FROM {TRACK_POINTS} WINDOW w AS (PARTITION BY vehicle_id ORDER BY ts)),
    points AS (
        SELECT vehicle_id, count(*) AS kept, count(*) FILTER (fast AND next_fast) AS jumps
        FROM (SELECT *, lead(fast) OVER (PARTITION BY vehicle_id ORDER BY ts) AS next_fast FROM steps) GROUP BY ALL),
    classes AS (
        SELECT vehicle_id,
               CASE WHEN NOT ({HAS_KEYS}) THEN 1 WHEN coalesce(isnan(lat), true) OR coalesce(isnan(lon), true) THEN 2
                    WHEN lat = 0 AND lon = 0 THEN 3 WHEN NOT ({HAS_VALID_POSITION}) THEN 4 ELSE 5 END AS class
        FROM gps_log)
    SELECT vehicle_id, count(*) AS total_rows, count(*) FILTER (class = 1) AS no_key,
           count(*) FILTER (class = 2) AS no_position,
           count(*) FILTER (class = 3) AS zero_position, count(*) FILTER (class = 4) AS out_of_range,
           count(*) FILTER (class = 5) - coalesce(max(kept), 0) AS superseded,
           coalesce(max(jumps), 0) AS jump, coalesce(max(kept - jumps), 0) AS good
    FROM classes LEFT JOIN points USING (vehicle_id) GROUP BY vehicle_id"""

_FIELD_FITS_SQL = "bit_length BETWEEN 1 AND 32 AND start_bit >= 0 AND start_bit + bit_length <= 8 * octet_length(payload)"
_BIT_VALUE_SQL = """(('0x' || substr(hex(payload), (start_bit + i) // 8 * 2 + 1, 2))::BIGINT
           >> IF(big_endian, 7 - (start_bit + i) % 8, (start_bit + i) % 8) & 1)"""
_BIT_POSITION_SQL = "IF(big_endian, bit_length - 1 - i, i)"
_RAW_VALUE_SQL = f"""list_sum([{_BIT_VALUE_SQL} * (1::BIGINT << {_BIT_POSITION_SQL}) * IF(is_signed AND {_BIT_POSITION_SQL} = bit_length - 1, -1, 1)
                     FOR i IN range(bit_length)])::BIGINT"""

DECODED_FRAMES_SQL = f"""
    SELECT * EXCLUDE (factor, bias), raw * factor + bias AS value FROM (
        SELECT ts, vehicle_id, signal, {_RAW_VALUE_SQL} AS raw, factor, bias FROM can_frames JOIN signal_defs USING (can_id)
        WHERE {HAS_KEYS} AND octet_length(payload) = dlc AND dlc <= 8 AND pid IS NULL AND {_FIELD_FITS_SQL})"""

OBD_REPLIES_SQL = f"""
    WITH parameters AS (
        SELECT * FROM signal_defs WHERE pid IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY can_id, pid ORDER BY signal) = 1),
    replies AS (
        SELECT *, CASE WHEN payload IS NULL OR octet_length(payload) != dlc OR dlc NOT BETWEEN 3 AND 8 THEN 'malformed'
                       WHEN hex(payload)[3:4] != '41' THEN 'refused' END AS fault,
               CASE WHEN fault IS NULL THEN ('0x' || hex(payload)[5:6])::INT END AS pid
        FROM can_frames SEMI JOIN parameters USING (can_id))
    SELECT ts, vehicle_id, coalesce(fault, CASE WHEN signal IS NULL THEN 'unknown_pid' WHEN {_FIELD_FITS_SQL} THEN 'ok'
                                                ELSE 'short' END) AS status,
           pid, signal, CASE WHEN {_FIELD_FITS_SQL} THEN {_RAW_VALUE_SQL} * factor + bias END AS value
    FROM replies LEFT JOIN parameters USING (can_id, pid)"""

EXPIRED_DAYS_SQL = " UNION ALL ".join(
    f"""SELECT '{log_name}' AS log_name, ts::DATE AS log_date, count(*) AS expired_rows,
               count(DISTINCT vehicle_id) AS vehicles
        FROM {log_name} WHERE ts < '2024-03-04' GROUP BY ALL"""
    for log_name in ("can_log", "gps_log")
)

ROWS_AFTER_EACH_STAGE_SQL = f"""
WITH loaded AS (
    SELECT 'can_log' AS table_name, vehicle_id, ts FROM can_log
    UNION ALL SELECT 'gps_log', vehicle_id, ts FROM gps_log
    UNION ALL SELECT 'chunk_embeddings', vehicle_id, start_ts FROM chunk_vectors
), uploaded AS (
    SELECT 'can_log' AS table_name, vehicle_id, ts FROM ({INGESTED_CAN_SQL})
    UNION ALL SELECT 'gps_log', vehicle_id, ts FROM ({INGESTED_GPS_SQL})
), refreshed AS (
    FROM uploaded UNION ALL FROM loaded WHERE table_name NOT IN (SELECT table_name FROM uploaded)
)
SELECT stage, table_name, vehicle_id, ts::DATE AS log_date,
    count(*) AS row_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM (
    SELECT 'loaded' AS stage, * FROM loaded
    UNION ALL SELECT 'refreshed', * FROM refreshed
    UNION ALL SELECT 'erased', * FROM refreshed
    WHERE (vehicle_id IN ('VH-000008', '試験車-000005', 'pool/o''000033')) IS NOT TRUE
) GROUP BY ALL
"""
