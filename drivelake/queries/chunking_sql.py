"""DuckDB reference SQL for :mod:`drivelake.queries.chunking`. Rows are assigned to windows with range joins."""

from drivelake.queries.shared_sql import (
    HAS_VALID_POSITION,
    EPOCH_SECOND,
    SIGNALS,
    haversine_sql,
    aggregate_sql,
    with_epoch_second,
)

_GPS_FEATURES_SQL = ", ".join(
    f"{aggregate_sql(stat, column)} AS {column}_{stat}"
    for column, stat in (
        ("speed", "mean"),
        ("speed", "std"),
        ("lat", "range"),
        ("lon", "range"),
    )
)
_CAN_FEATURES_SQL = ", ".join(
    f"{aggregate_sql(stat, 'value', f'signal = {signal!r}')} AS can_{signal}_{stat}"
    for signal in SIGNALS
    for stat in ("mean", "std", "max", "min")
)
MEAN_FEATURE_COLUMNS_SQL = "window_start, num_rows, speed_mean, speed_std, lat_range, lon_range, COLUMNS('can_.*_mean')"


def chunked(
    gps: str = "gps_log",
    can: str = "can_log",
    length: int = 60,
    step: int | None = None,
) -> str:
    """Build the ``chunks``, ``fixes`` and ``readings`` CTEs. The last two hold the GPS and CAN rows within chunks."""
    step = step or length

    def join_to_chunks(log: str) -> str:
        return f"""SELECT r.*, chunk_id, window_start FROM {with_epoch_second(log)} r JOIN chunks c
                   ON r.vehicle_id = c.vehicle_id AND sec >= window_start AND sec < window_start + {length}"""

    return f"""
        starts AS (
            SELECT DISTINCT vehicle_id, first_sec, last_sec,
                   first_sec + ((sec - first_sec) // {step} - back) * {step} AS window_start
            FROM (SELECT vehicle_id, sec, min(sec) OVER v AS first_sec, max(sec) OVER v AS last_sec
                  FROM {with_epoch_second(gps)} WINDOW v AS (PARTITION BY vehicle_id)), range({length // step}) backs(back)),
        chunks AS MATERIALIZED (
            SELECT vehicle_id, (row_number() OVER (PARTITION BY vehicle_id
                                                   ORDER BY window_start) - 1)::INT AS chunk_id, window_start
            FROM starts WHERE window_start >= first_sec AND window_start + {length} <= last_sec),
        fixes AS ({join_to_chunks(gps)}),
        readings AS ({join_to_chunks(can)})"""


def build_features_sql(ctes: str) -> str:
    return f"""
        WITH {ctes}
        SELECT * FROM (
            SELECT vehicle_id, chunk_id, window_start, count(*)::INT AS num_rows, min(ts) AS start_ts,
                   max(ts) AS end_ts, {_GPS_FEATURES_SQL}
            FROM fixes GROUP BY 1, 2, 3)
        LEFT JOIN (SELECT vehicle_id, chunk_id, {_CAN_FEATURES_SQL}, count(*) AS can_rows FROM readings GROUP BY 1, 2)
        USING (vehicle_id, chunk_id)"""


def _format_number_sql(stat: str, column: str, decimals: int) -> str:
    rounded = f"round({aggregate_sql(stat, column)}, 9)"
    return f"IF(NOT isnan({rounded}), printf('%.{decimals}f', IF({rounded} = 0, 0, {rounded})), 'nan')"


def build_descriptions_sql(ctes: str) -> str:
    return f"""
        WITH {ctes},
        sentences AS (
            SELECT vehicle_id, chunk_id, string_agg(sentence, '' ORDER BY signal) AS can_text
            FROM (SELECT vehicle_id, chunk_id, signal,
                         'CAN ' || signal || ': mean=' || {_format_number_sql("mean", "value", 2)} || '. ' AS sentence
                  FROM readings GROUP BY 1, 2, 3) GROUP BY 1, 2)
        SELECT vehicle_id, chunk_id, 'chunk_' || chunk_id || '.parquet' AS chunk_file,
               concat('Vehicle driving segment from file chunk_', chunk_id, '.parquet. ',
                      'Speed: mean=', {_format_number_sql("mean", "speed", 2)}, ', std=', {_format_number_sql("std", "speed", 2)},
                      ', max=', {_format_number_sql("max", "speed", 2)}, ', min=', {_format_number_sql("min", "speed", 2)},
                      '. GPS range: lat=[', {_format_number_sql("min", "lat", 6)}, ', ', {_format_number_sql("max", "lat", 6)},
                      '], lon=[', {_format_number_sql("min", "lon", 6)}, ', ', {_format_number_sql("max", "lon", 6)}, ']. ', max(can_text),
                      'Heading: mean=', {_format_number_sql("mean", "heading", 1)}, '. Segment contains ', count(*),
                      ' data points.') AS text_repr,
               count(*)::INT AS num_rows, min(ts) AS start_ts, max(ts) AS end_ts
        FROM fixes LEFT JOIN sentences USING (vehicle_id, chunk_id) GROUP BY 1, 2"""


FIRST_LOAD_CTES = chunked(
    *(f"(FROM {log} WHERE loaded_at < '2024-03-16')" for log in ("gps_log", "can_log"))
)
_POOLED_CTES = chunked(
    *(
        f"(SELECT * REPLACE ('all' AS vehicle_id) FROM {log})"
        for log in ("gps_log", "can_log")
    )
)

CHUNK_FEATURES_SQL = (
    f"SELECT * EXCLUDE (can_rows) FROM ({build_features_sql(chunked())})"
)

POOLED_FEATURES_SQL = f"""
    SELECT * EXCLUDE (vehicle_id, start_ts, end_ts, can_rows) REPLACE (num_rows::BIGINT AS num_rows)
    FROM ({build_features_sql(_POOLED_CTES)})"""

SIGNAL_STATISTICS_SQL = f"""
    WITH {chunked()}
    SELECT vehicle_id, chunk_id, signal, 'can_' || signal AS feature_prefix, window_start, count(*) AS readings,
           {", ".join(f"{aggregate_sql(stat, 'value')} AS value_{stat}" for stat in ("mean", "std", "max", "min"))}
    FROM readings WHERE signal IS NOT NULL GROUP BY 1, 2, 3, 5"""

DESCRIPTIONS_SQL = f"SELECT vehicle_id, chunk_id, chunk_file, text_repr FROM ({build_descriptions_sql(chunked())})"

COVERAGE_SQL = f"""
    WITH {chunked()},
    spans AS (SELECT vehicle_id, min(sec) AS first_sec, max(sec) AS last_sec FROM {with_epoch_second("gps_log")} GROUP BY 1),
    logged AS (
        SELECT 'gps_log' AS log_name, vehicle_id, {EPOCH_SECOND} AS sec FROM gps_log
        UNION ALL SELECT 'can_log', vehicle_id, {EPOCH_SECOND} FROM can_log),
    classes AS (
        SELECT log_name, l.vehicle_id,
               CASE WHEN sec IS NULL OR l.vehicle_id IS NULL THEN 1 WHEN first_sec IS NULL THEN 2
                    WHEN sec < first_sec THEN 3
                    WHEN (sec - first_sec) // 60 >= (last_sec - first_sec) // 60 THEN 4 WHEN chunk_id IS NULL THEN 5
                    ELSE 6 END AS class
        FROM logged l LEFT JOIN spans s ON l.vehicle_id = s.vehicle_id
        LEFT JOIN chunks c ON l.vehicle_id = c.vehicle_id AND sec >= window_start AND sec < window_start + 60)
    SELECT log_name, vehicle_id, count(*) AS total_rows, count(*) FILTER (class = 1) AS no_key,
           count(*) FILTER (class = 2) AS no_gps,
           count(*) FILTER (class = 3) AS before_start, count(*) FILTER (class = 4) AS in_tail,
           count(*) FILTER (class = 5) AS empty_window, count(*) FILTER (class = 6) AS chunked
    FROM classes GROUP BY 1, 2"""

MULTISCALE_FEATURES_SQL = " UNION ALL ".join(
    f"SELECT {length} AS length_s, vehicle_id, chunk_id, {MEAN_FEATURE_COLUMNS_SQL} FROM ({build_features_sql(chunked(length=length))})"
    for length in (10, 60, 300)
)

SLIDING_FEATURES_SQL = f"SELECT vehicle_id, {MEAN_FEATURE_COLUMNS_SQL} FROM ({build_features_sql(chunked(step=15))})"

MOTION_SQL = f"""
    WITH {chunked()},
    directions AS (
        SELECT vehicle_id, chunk_id, avg(sin(radians(heading))) AS east, avg(cos(radians(heading))) AS north
        FROM fixes WHERE isfinite(heading) AND heading BETWEEN 0 AND 360 GROUP BY 1, 2),
    extents AS (
        SELECT vehicle_id, chunk_id,
               least(max(lon) - min(lon), max(lon + 360 * (lon < 0)::INT) - min(lon + 360 * (lon < 0)::INT))
                   AS lon_span,
               list(lat ORDER BY ts, lat, lon) AS lats, list(lon ORDER BY ts, lat, lon) AS lons
        FROM fixes WHERE {HAS_VALID_POSITION} GROUP BY 1, 2)
    SELECT vehicle_id, chunk_id,
           CASE WHEN sqrt(east ** 2 + north ** 2) < 1e-9 THEN NULL WHEN abs(degrees(atan2(east, north))) <= 1e-9 THEN 0
                ELSE (degrees(atan2(east, north)) + 360) % 360 END AS heading_mean,
           IF(sqrt(east ** 2 + north ** 2) < 1e-9, 0, sqrt(east ** 2 + north ** 2)) AS straightness,
           lon_span, {haversine_sql("lats[1]", "lons[1]", "lats[-1]", "lons[-1]")} AS displacement_m
    FROM chunks LEFT JOIN directions USING (vehicle_id, chunk_id) LEFT JOIN extents USING (vehicle_id, chunk_id)"""

SPECTRA_SQL = f"""
    WITH {chunked()},
    levels AS (
        SELECT vehicle_id, chunk_id, signal, sec - window_start AS j, avg(value) - avg(avg(value)) OVER s AS x,
               count(*) OVER s AS n
        FROM readings WHERE signal IS NOT NULL AND isfinite(value) GROUP BY 1, 2, 3, 4
        WINDOW s AS (PARTITION BY vehicle_id, chunk_id, signal)),
    powers AS (
        SELECT *, IF(raw < 1e-9, 0, raw) AS p, max(raw) OVER (PARTITION BY vehicle_id, chunk_id, signal) AS top
        FROM (SELECT vehicle_id, chunk_id, signal, n, k,
                     (sum(x * cos(2 * pi() * j * k / 60)) ** 2 + sum(x * sin(2 * pi() * j * k / 60)) ** 2) / 60 AS raw
              FROM levels, range(1, 31) ks(k) WHERE n >= 30 GROUP BY ALL))
    SELECT vehicle_id, chunk_id, signal, n::INT AS seconds, sum(p) FILTER (k <= 3) AS power_low,
           sum(p) FILTER (k BETWEEN 4 AND 12) AS power_mid, sum(p) FILTER (k >= 13) AS power_high,
           min(k) FILTER (p > 0 AND p >= 0.999999 * top) / 60 AS peak_hz
    FROM powers GROUP BY ALL"""

CHUNK_ROWS_SQL = f"""
    WITH {chunked()}
    SELECT ts, vehicle_id, lat, lon, speed, heading, sec, speed_mean, speed_std, lat_range, lon_range,
           COLUMNS('^can_'), chunk_id, window_start
    FROM fixes JOIN ({CHUNK_FEATURES_SQL}) USING (vehicle_id, chunk_id, window_start)"""

CATALOG_SQL = f"""
    WITH {chunked()}
    SELECT *, (row_number() OVER (PARTITION BY vehicle_id ORDER BY chunk_file))::INT AS position,
           count(*) OVER (PARTITION BY vehicle_id) AS chunk_count
    FROM (SELECT vehicle_id, chunk_id, 'chunk_' || chunk_id || '.parquet' AS chunk_file FROM chunks)"""

PREVIEWS_SQL = f"""
    SELECT request_id, (row_number() OVER (PARTITION BY request_id
                                           ORDER BY ts, lat, lon, speed, heading))::INT AS position,
           count(*) OVER (PARTITION BY request_id) AS total_rows, c.*
    FROM chunk_requests r JOIN ({CHUNK_ROWS_SQL}) c ON r.vehicle_id = c.vehicle_id AND chunk_no = chunk_id
    QUALIFY position <= 50"""

FEATURE_CHANGES_SQL = f"""
    SELECT vehicle_id, window_start,
           CASE WHEN o.chunk_id IS NULL THEN 'inserted' WHEN n.chunk_id IS NULL THEN 'deleted'
                WHEN o.num_rows != n.num_rows OR o.can_rows IS DISTINCT FROM n.can_rows THEN 'updated'
                WHEN o.chunk_id != n.chunk_id THEN 'renumbered' ELSE 'unchanged' END AS change,
           o.chunk_id AS old_chunk_id, n.chunk_id, n.num_rows,
           IF(n.chunk_id IS NULL, NULL, coalesce(n.can_rows, 0)) AS can_rows,
           n.speed_mean, n.speed_std, n.can_speed_mean
    FROM ({build_features_sql(FIRST_LOAD_CTES)}) o FULL JOIN ({build_features_sql(chunked())}) n USING (vehicle_id, window_start)"""
