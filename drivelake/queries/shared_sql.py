"""DuckDB SQL fragments shared by the reference queries."""

SIGNALS = ("brake", "speed", "steering", "throttle")

EPOCH_SECOND = "floor(epoch_us(ts) / 1e6)::BIGINT"
HAS_KEYS = "ts IS NOT NULL AND vehicle_id IS NOT NULL"
HAS_VALID_POSITION = "abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0)"
IS_VALID_READING = f"{HAS_KEYS} AND signal IS NOT NULL AND isfinite(value)"

TRACK_POINTS = f"""(
    SELECT * FROM gps_log WHERE {HAS_KEYS} AND {HAS_VALID_POSITION}
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, ts ORDER BY loaded_at DESC, lat DESC, lon DESC) = 1)"""

LATEST_READINGS = f"""(
    SELECT * FROM can_log WHERE {IS_VALID_READING}
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, signal, ts ORDER BY loaded_at DESC, value DESC) = 1)"""


def with_epoch_second(relation: str) -> str:
    return f"(SELECT *, {EPOCH_SECOND} AS sec FROM {relation} WHERE {HAS_KEYS})"


def within(value: str, upper_bound: int) -> str:
    return f"(isfinite({value}) AND {value} BETWEEN 0 AND {upper_bound})"


def seconds(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def haversine_sql(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    haversine = (
        f"sin(radians({lat_b} - {lat_a}) / 2) ** 2"
        f" + cos(radians({lat_a})) * cos(radians({lat_b})) * sin(radians({lon_b} - {lon_a}) / 2) ** 2"
    )
    return f"(2 * 6371000 * asin(sqrt(IF({haversine} > 1, 1, {haversine}))))"


def aggregate_sql(agg_name: str, value: str, condition: str = "true") -> str:
    """Return SQL for a mean, std, max, min or range aggregate that ignores nulls and NaNs."""
    filter_clause = f"FILTER (WHERE {condition} AND NOT isnan({value}))"
    if agg_name == "range":
        return f"(max({value}) {filter_clause} - min({value}) {filter_clause})"
    if agg_name == "std":
        return (
            f"CASE WHEN count({value}) {filter_clause} < 2 THEN NULL"
            f" WHEN bool_or(isinf({value})) {filter_clause} THEN 'nan'::DOUBLE"
            f" ELSE stddev_samp({value}) FILTER (WHERE {condition} AND isfinite({value})) END"
        )
    return f"{agg_name}({value}) {filter_clause}"


def is_valid_vector_sql(vector: str) -> str:
    return (
        f"coalesce(len({vector}) = 384 AND len([x FOR x IN {vector} IF isfinite(x)]) = 384"
        f" AND len([x FOR x IN {vector} IF x != 0]) > 0, false)"
    )


def with_token_vector(relation: str, text_col: str = "text_repr") -> str:
    """Return a subquery that adds ``tokens`` (the token count) and ``token_vector`` (counts per hash bucket)."""
    return f"""(
        SELECT * EXCLUDE (places), len(places)::INT AS tokens,
               CASE WHEN places IS NOT NULL THEN [len([p FOR p IN places IF p = i])::FLOAT
                                                      FOR i IN range(384)] END AS token_vector
        FROM (SELECT *, [('0x' || md5(lower(t))[:8])::BIGINT % 384
                             FOR t IN regexp_extract_all({text_col}, '[A-Za-z0-9]+')] AS places
              FROM {relation}))"""
