"""DuckDB reference SQL giving the exact expected results of :mod:`drivelake.queries.signals`."""

from drivelake.queries.chunking_sql import chunked
from drivelake.queries.shared_sql import (
    LATEST_READINGS,
    HAS_KEYS,
    HAS_VALID_POSITION,
    IS_VALID_READING,
    SIGNALS,
    seconds,
    with_epoch_second,
    within,
)

_IS_VALID_CAN_SPEED = f"signal = 'speed' AND {within('value', 300)}"
_SPEED_CTES = f"""
    by_gps AS (SELECT vehicle_id, sec, avg(speed) AS g FROM {with_epoch_second("gps_log")} WHERE {within("speed", 300)}
               GROUP BY ALL),
    by_can AS (SELECT vehicle_id, sec, avg(value) AS c FROM {with_epoch_second("can_log")} WHERE {_IS_VALID_CAN_SPEED} GROUP BY ALL)"""

MERGED_SERIES = f"""
    WITH fixes AS (
        SELECT *, count(*) OVER (PARTITION BY vehicle_id, sec) AS n FROM {with_epoch_second("gps_log")}
        QUALIFY row_number() OVER (PARTITION BY vehicle_id, sec ORDER BY ts DESC, loaded_at DESC,
            lat DESC NULLS LAST, lon DESC NULLS LAST, speed DESC NULLS LAST, heading DESC NULLS LAST) = 1),
    means AS (
        SELECT vehicle_id, sec, count(*) AS n,
               {", ".join(f"avg(value) FILTER (signal = '{s}' AND isfinite(value)) AS can_{s}" for s in SIGNALS)}
        FROM {with_epoch_second("can_log")} GROUP BY ALL)
    SELECT vehicle_id, sec, coalesce(fixes.n, 0) AS gps_rows, coalesce(means.n, 0) AS can_rows,
           lat, lon, speed AS gps_speed, heading, COLUMNS('^can_')
    FROM fixes FULL JOIN means USING (vehicle_id, sec)"""

WIDE_CAN_LOG = f"""
    WITH readings AS MATERIALIZED (FROM {LATEST_READINGS} WHERE signal IN {SIGNALS}),
    slots AS (SELECT vehicle_id, ts, unnest({list(SIGNALS)}) AS signal
              FROM (SELECT DISTINCT vehicle_id, ts FROM readings))
    SELECT s.vehicle_id, s.ts, {", ".join(f"max(value) FILTER (s.signal = '{s}') AS {s}" for s in SIGNALS)},
           (count(*) FILTER (r.ts < s.ts))::INT AS filled
    FROM slots s ASOF JOIN readings r ON s.vehicle_id = r.vehicle_id AND s.signal = r.signal AND s.ts >= r.ts
    WHERE {seconds("r.ts", "s.ts")} <= 2 GROUP BY 1, 2"""

_ROLLUP_LEVELS = {
    "day": ("vehicle_id", "ts::DATE"),
    "vehicle": ("vehicle_id", "NULL"),
    "fleet": ("NULL", "NULL"),
}
SIGNAL_ROLLUP = " UNION ALL ".join(
    f"""SELECT '{level}' AS level, signal, {vehicle_expr} AS vehicle_id, {date_expr} AS log_date, count(*) AS readings,
               avg(value) AS value_mean, stddev_samp(value) AS value_std, min(value) AS value_min,
               max(value) AS value_max
        FROM can_log WHERE signal IS NOT NULL AND isfinite(value) GROUP BY ALL"""
    for level, (vehicle_expr, date_expr) in _ROLLUP_LEVELS.items()
)

SIGNAL_CORRELATIONS = f"""
    WITH means AS (SELECT vehicle_id, sec, signal, avg(value) AS x FROM {with_epoch_second("can_log")} WHERE {IS_VALID_READING} GROUP BY ALL)
    SELECT vehicle_id, a.signal AS signal_a, b.signal AS signal_b, count(*) AS seconds,
           CASE WHEN count(*) >= 3 AND stddev_samp(a.x) >= 1e-9 AND stddev_samp(b.x) >= 1e-9
                THEN corr(a.x, b.x) END AS correlation
    FROM means a JOIN means b USING (vehicle_id, sec) WHERE a.signal < b.signal GROUP BY ALL"""

DAILY_SUMMARY = f"""
    WITH ticks AS (
        SELECT vehicle_id, ts::DATE AS log_date, sec, true AS is_gps, avg(speed) FILTER ({within("speed", 300)}) AS v,
               max(speed) FILTER ({within("speed", 300)}) AS top, false AS braking
        FROM {with_epoch_second("gps_log")} GROUP BY 1, 2, 3
        UNION ALL
        SELECT vehicle_id, ts::DATE, sec, false, NULL, NULL, bool_or(signal = 'brake' AND isfinite(value) AND value > 0)
        FROM {with_epoch_second("can_log")} GROUP BY 1, 2, 3)
    SELECT vehicle_id, log_date, count(*) FILTER (is_gps) AS gps_seconds, count(*) FILTER (NOT is_gps) AS can_seconds,
           count(*) FILTER (top >= 1) AS moving_seconds, count(*) FILTER (braking) AS braking_seconds,
           coalesce(sum(v), 0) / 3600 AS distance_km, max(top) AS top_speed
    FROM ticks GROUP BY ALL"""

LOAD_PROFILE = f"""
    WITH ticks AS (
        SELECT vehicle_id, sec, max(value) FILTER ({_IS_VALID_CAN_SPEED}) AS v,
               max(value) FILTER (signal = 'throttle' AND {within("value", 1)}) AS t
        FROM {with_epoch_second("can_log")} GROUP BY ALL)
    SELECT vehicle_id, floor(v / 10)::INT AS speed_bin, least(floor(t * 10), 9)::INT AS throttle_bin,
           count(*) AS seconds,
           count(*) / sum(count(*)) OVER (PARTITION BY vehicle_id) AS share
    FROM ticks WHERE v IS NOT NULL AND t IS NOT NULL GROUP BY 1, 2, 3"""

HARSH_BRAKING = f"""
    WITH {chunked()},
    speeds AS (SELECT vehicle_id, sec, min(value) AS v FROM {with_epoch_second("can_log")} WHERE {_IS_VALID_CAN_SPEED} GROUP BY ALL),
    harsh AS (
        SELECT n.vehicle_id, n.sec, p.v AS was, n.v,
               n.sec - row_number() OVER (PARTITION BY n.vehicle_id ORDER BY n.sec) AS run
        FROM speeds n JOIN speeds p ON n.vehicle_id = p.vehicle_id AND n.sec = p.sec + 1 WHERE p.v - n.v > 10.5912),
    runs AS (
        SELECT vehicle_id, min(sec) AS start_sec, max(sec) AS end_sec, arg_min(was, sec) AS speed_before,
               arg_max(v, sec) AS speed_after, max(was - v) AS peak_drop
        FROM harsh GROUP BY vehicle_id, run)
    SELECT r.*,
           (SELECT max(value) FROM {with_epoch_second("can_log")} b
            WHERE b.vehicle_id = r.vehicle_id AND signal = 'brake' AND isfinite(value)
               AND sec BETWEEN start_sec - 1 AND end_sec) AS brake_max,
           chunk_id
    FROM runs r LEFT JOIN chunks c ON r.vehicle_id = c.vehicle_id AND start_sec BETWEEN window_start
        AND window_start + 59"""

SIGNAL_GAPS = f"""
    WITH gaps AS (
        SELECT vehicle_id, signal, lag(ts) OVER (PARTITION BY vehicle_id, signal ORDER BY ts) AS gap_start,
               ts AS gap_end
        FROM (SELECT DISTINCT vehicle_id, signal, ts FROM can_log WHERE {IS_VALID_READING}))
    SELECT *, {seconds("gap_start", "gap_end")} AS gap_s,
           (SELECT count(DISTINCT ts) FROM gps_log g
            WHERE g.vehicle_id = gaps.vehicle_id AND ts > gap_start AND ts < gap_end) AS gps_times
    FROM gaps WHERE gap_s > 5 AND gap_s <= 300"""

STUCK_SIGNALS = f"""
    WITH marked AS (
        SELECT *, value != lag(value) OVER w OR {seconds("lag(ts) OVER w", "ts")} > 5 AS breaks
        FROM {LATEST_READINGS} WHERE signal IN ('steering', 'speed')
        WINDOW w AS (PARTITION BY vehicle_id, signal ORDER BY ts))
    SELECT vehicle_id, signal, min(ts) AS start_ts, max(ts) AS end_ts, value, count(*) AS readings
    FROM (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY vehicle_id, signal ORDER BY ts) AS run FROM marked)
    WHERE value != 0 GROUP BY vehicle_id, signal, run, value HAVING {seconds("min(ts)", "max(ts)")} >= 30"""

SPEED_AGREEMENT = f"""
    WITH {_SPEED_CTES}
    SELECT vehicle_id, count(*) AS seconds, avg(c - g) AS bias, sqrt(avg((c - g) ** 2)) AS rmse,
           sum(c * g) / nullif(sum(g * g), 0) AS gain
    FROM by_gps JOIN by_can USING (vehicle_id, sec) GROUP BY ALL"""

CLOCK_OFFSETS = f"""
    WITH {_SPEED_CTES},
    scores AS (
        SELECT s.vehicle_id, lag_s::INT AS lag_s, count(*) AS pairs, corr(g, c) AS correlation
        FROM (FROM by_gps, range(-5, 6) lags(lag_s)) s JOIN by_can k
        ON s.vehicle_id = k.vehicle_id AND s.sec + lag_s = k.sec
        GROUP BY ALL HAVING count(*) >= 30 AND stddev_samp(g) > 0.001 AND stddev_samp(c) > 0.001)
    FROM scores QUALIFY row_number() OVER (PARTITION BY vehicle_id
                                           ORDER BY round(correlation, 9) DESC, abs(lag_s), lag_s) = 1"""

CALIBRATED_CAN_LOG = f"""
    WITH {_SPEED_CTES},
    trusted AS (
        SELECT vehicle_id, lag_s, sum(c * g) / sum(g * g) AS gain
        FROM (SELECT vehicle_id, lag_s, sec + lag_s AS sec, g FROM ({CLOCK_OFFSETS}) JOIN by_gps USING (vehicle_id)
              WHERE correlation >= 0.9)
        JOIN by_can USING (vehicle_id, sec) GROUP BY ALL)
    SELECT ts - to_seconds(coalesce(lag_s, 0)) AS ts, vehicle_id, signal,
           IF({_IS_VALID_CAN_SPEED}, value / coalesce(gain, 1), value) AS value, loaded_at, lag_s, gain
    FROM can_log LEFT JOIN trusted USING (vehicle_id)"""

_SPEED_CHANGE_CTES = f"""
    {_SPEED_CTES},
    gains AS (SELECT vehicle_id, sum(c * g) / sum(g * g) AS gain, count(*) AS paired
              FROM by_gps JOIN by_can USING (vehicle_id, sec) GROUP BY ALL HAVING gain BETWEEN 0.5 AND 2),
    least_speeds AS (SELECT vehicle_id, sec, min(value / coalesce(gain, 1)) AS v
                     FROM {with_epoch_second("can_log")} LEFT JOIN gains USING (vehicle_id) WHERE {_IS_VALID_CAN_SPEED} GROUP BY ALL),
    changes AS (SELECT a.vehicle_id, a.sec, a.v, a.v - b.v AS change FROM least_speeds a
                LEFT JOIN least_speeds b ON a.vehicle_id = b.vehicle_id AND a.sec = b.sec + 1)"""

DRIVING_STYLES = f"""
    WITH {_SPEED_CHANGE_CTES},
    totals AS (
        SELECT vehicle_id, coalesce(gain, 1) AS speed_gain, coalesce(paired, 0) AS gain_seconds,
               count(*) AS seconds, sum(v) / 3600 AS distance_km, avg((v < 1)::INT) AS standing_share,
               count(*) FILTER (change < -10.5912) AS braking_seconds,
               count(*) FILTER (change > 10.5912) AS accelerating_seconds
        FROM changes LEFT JOIN gains USING (vehicle_id) GROUP BY ALL),
    fleet AS (SELECT sum(braking_seconds + accelerating_seconds) / nullif(sum(distance_km), 0) AS rate FROM totals)
    SELECT totals.*,
           (braking_seconds + accelerating_seconds + 20 * rate) / nullif(rate * (distance_km + 20), 0) AS harshness
    FROM totals, fleet"""

BRAKING_HOTSPOTS = f"""
    WITH {_SPEED_CHANGE_CTES},
    places AS (
        FROM {with_epoch_second("gps_log")} WHERE {HAS_VALID_POSITION}
        QUALIFY row_number() OVER (PARTITION BY vehicle_id, sec
                                   ORDER BY ts DESC, loaded_at DESC, lat DESC, lon DESC) = 1)
    SELECT floor(lat * 1000)::INT AS cell_lat, floor(lon * 1000)::INT AS cell_lon,
           count(DISTINCT vehicle_id) AS vehicles,
           count(DISTINCT vehicle_id) FILTER (change < -10.5912) AS braking_vehicles,
           count(*) FILTER (change < -10.5912) AS braking_seconds, -min(change) AS peak_drop
    FROM places LEFT JOIN changes USING (vehicle_id, sec) GROUP BY 1, 2 HAVING braking_seconds > 0"""

ARRIVAL_DELAYS = " UNION ALL ".join(
    f"""SELECT '{log_name}' AS log_name, loaded_at::DATE AS load_date, count(*) AS total_rows,
    count(*) FILTER (ts < seen) AS out_of_order,
               count(*) FILTER (delay > 3600) AS over_one_hour, quantile_cont(delay, 0.5) AS delay_p50,
               quantile_cont(delay, 0.99) AS delay_p99, max(delay) AS delay_max
        FROM (SELECT *, {seconds("ts", "loaded_at")} AS delay,
                     max(ts) OVER (PARTITION BY vehicle_id ORDER BY epoch_us(loaded_at)
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
              FROM {log_name} WHERE {HAS_KEYS})
        GROUP BY ALL"""
    for log_name in ("can_log", "gps_log")
)
