"""DuckDB reference SQL giving the exact expected results of :mod:`drivelake.queries.tracks`.

Window functions use a single partition per vehicle.
"""

from drivelake.queries.shared_sql import (
    HAS_KEYS,
    HAS_VALID_POSITION,
    TRACK_POINTS,
    haversine_sql,
    seconds,
    with_epoch_second,
    within,
)

_IS_RECENT_FIX = f"{seconds('t.ts', 'c.ts')} <= 5"
_VEHICLE_WINDOW = "WINDOW w AS (PARTITION BY vehicle_id ORDER BY ts)"

GEOTAGGED_READINGS = f"""
    SELECT c.ts, c.vehicle_id, signal, value,
           IF({_IS_RECENT_FIX}, t.ts, NULL) AS fix_ts, IF({_IS_RECENT_FIX}, lat, NULL) AS lat, IF({_IS_RECENT_FIX}, lon, NULL) AS lon
    FROM can_log c ASOF LEFT JOIN {TRACK_POINTS} t ON c.vehicle_id = t.vehicle_id AND c.ts >= t.ts"""

RESAMPLED_TRACKS = f"""
    WITH steps AS (
        SELECT vehicle_id, epoch_us(ts) AS t0, epoch_us(lead(ts) OVER w) AS t1, lat, lon,
               lead(lat) OVER w - lat AS north, lead(lon) OVER w - lon AS east
        FROM {TRACK_POINTS} {_VEHICLE_WINDOW}),
    ticks AS (SELECT *, (t0 // 100000 + i) * 100000 AS t FROM steps, range(-1, 102) r(i)
              WHERE t1 - t0 <= 1e7 AND t > t0 AND t < t1),
    filled AS (
        SELECT vehicle_id, t, lat + north * ((t - t0) / (t1 - t0)) AS y,
               lon + IF(abs(east) > 180, east - 360.0 * sign(east), east) * ((t - t0) / (t1 - t0)) AS x
        FROM ticks)
    SELECT vehicle_id, ts, lat, lon, true AS measured FROM {TRACK_POINTS} WHERE epoch_us(ts) % 100000 = 0
    UNION ALL SELECT vehicle_id, make_timestamp(t), y, x - 360 * (x >= 180)::INT + 360 * (x < -180)::INT, false
    FROM filled"""

TRIPS = f"""
    WITH steps AS (
        SELECT *, {seconds("lag(ts) OVER w", "ts")} AS s,
               {haversine_sql("lag(lat) OVER w", "lag(lon) OVER w", "lat", "lon")} AS m
        FROM {TRACK_POINTS} {_VEHICLE_WINDOW})
    SELECT vehicle_id, trip_no, min(ts) AS start_ts, max(ts) AS end_ts, arg_min(lat, ts) AS start_lat,
           arg_min(lon, ts) AS start_lon,
           arg_max(lat, ts) AS end_lat, arg_max(lon, ts) AS end_lon, count(*) AS points,
           {seconds("min(ts)", "max(ts)")} AS duration_s,
           coalesce(sum(m) FILTER (s <= 300 AND m / s <= 100), 0) AS distance_m
    FROM (SELECT *, (count(*) FILTER (s > 300) OVER w)::INT AS trip_no FROM steps {_VEHICLE_WINDOW}) GROUP BY 1, 2"""

TRIP_FLOWS = f"""
    SELECT floor(start_lat * 100)::INT AS start_cell_lat, floor(start_lon * 100)::INT AS start_cell_lon,
           floor(end_lat * 100)::INT AS end_cell_lat, floor(end_lon * 100)::INT AS end_cell_lon,
           count(*) AS trips, count(DISTINCT vehicle_id) AS vehicles, avg(distance_m) AS distance_mean_m,
           avg(duration_s) AS duration_mean_s, min(duration_s) AS duration_min_s
    FROM ({TRIPS}) WHERE distance_m > 0 GROUP BY ALL"""

STOPS = f"""
    WITH points AS (
        SELECT * FROM gps_log WHERE {HAS_KEYS} AND {HAS_VALID_POSITION} AND isfinite(speed) AND speed >= 0
        QUALIFY row_number() OVER (PARTITION BY vehicle_id, ts
                                   ORDER BY loaded_at DESC, lat DESC, lon DESC, speed DESC) = 1),
    marked AS (SELECT *, speed >= 1 OR {seconds("lag(ts) OVER w", "ts")} > 10 AS breaks FROM points {_VEHICLE_WINDOW})
    SELECT vehicle_id, min(ts) AS start_ts, max(ts) AS end_ts, {seconds("min(ts)", "max(ts)")} AS duration_s,
           count(*) AS points, arg_min(lat, ts) AS lat, arg_min(lon, ts) AS lon
    FROM (SELECT *, count(*) FILTER (breaks) OVER w AS run FROM marked {_VEHICLE_WINDOW})
    WHERE speed < 1 GROUP BY vehicle_id, run HAVING duration_s >= 15"""

STOP_PLACES = f"""
    WITH RECURSIVE
    visits AS MATERIALIZED (
        SELECT vehicle_id, duration_s, floor(lat * 2000)::INT AS y, floor(IF(lon = 180, -180, lon) * 2000)::INT AS x
        FROM ({STOPS})),
    reach(y, x, to_y, to_x) AS (
        SELECT y, x, y, x FROM visits
        UNION
        SELECT r.y, r.x, v.y, v.x FROM reach r JOIN visits v
        ON abs(v.y - to_y) <= 1 AND abs(v.x - to_x) IN (0, 1, 719999))
    SELECT place[1] AS cell_lat, place[2] AS cell_lon, count(DISTINCT [y, x]) AS cells, count(*) AS stops,
           count(DISTINCT vehicle_id) AS vehicles, sum(duration_s) AS dwell_s
    FROM visits JOIN (SELECT y, x, min([to_y, to_x]) AS place FROM reach GROUP BY ALL) USING (y, x) GROUP BY 1, 2"""

SPEED_GRID = f"""
    SELECT cell_lat, cell_lon, count(*) AS observations, count(DISTINCT vehicle_id) AS vehicles, avg(v) AS speed_mean,
           quantile_cont(v, 0.5) AS speed_p50, quantile_cont(v, 0.85) AS speed_p85
    FROM (SELECT floor(lat * 1000)::INT AS cell_lat, floor(lon * 1000)::INT AS cell_lon, vehicle_id, sec,
                 avg(speed) AS v
          FROM {with_epoch_second("gps_log")} WHERE {HAS_VALID_POSITION} AND {within("speed", 300)} GROUP BY ALL)
    GROUP BY ALL"""

ENCOUNTERS = f"""
    WITH places AS (
        SELECT * FROM {with_epoch_second("gps_log")} WHERE {HAS_VALID_POSITION}
        QUALIFY row_number() OVER (PARTITION BY vehicle_id, sec
                                   ORDER BY ts DESC, loaded_at DESC, lat DESC, lon DESC) = 1)
    SELECT vehicle_a, vehicle_b, log_date, count(*) AS seconds, min(sec) AS first_sec, max(sec) AS last_sec,
           min(m) AS min_distance_m
    FROM (SELECT a.vehicle_id AS vehicle_a, b.vehicle_id AS vehicle_b, a.ts::DATE AS log_date, sec,
                 {haversine_sql("a.lat", "a.lon", "b.lat", "b.lon")} AS m
          FROM places a JOIN places b USING (sec) WHERE a.vehicle_id < b.vehicle_id)
    WHERE m <= 50 GROUP BY ALL"""
