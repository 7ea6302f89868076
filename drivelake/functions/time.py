"""Arithmetic on ``TIMESTAMP_NTZ`` values. Nothing here depends on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, regexp_extract, timestamp_micros

_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_SECONDS_BEFORE_1970 = 719_162 * 86400

# An ISO 8601 date, optionally followed by a time of day and a time zone: a name or abbreviation, an offset,
# a bracketed name, or a combination. AM and PM are not time zones and must not be discarded as such.
_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"[T ]\d{2}:\d{2}:\d{2}(?:\.\d+)?"
_ZONE_NAME_PATTERN = (
    r"[Zz]|(?i:utc|gmt)|(?![AP]M\b)[A-Z]{2,5}(?:\d[A-Z]{3})?|[A-Za-z]+(?:/[\w+-]+)+"
)
_ZONE_PATTERN = rf"(?: ?(?:{_ZONE_NAME_PATTERN}))?(?: ?[+-]\d\d?(?::?\d\d){{0,2}})?(?: ?\[[^\]]+\]| ?\([^)]+\))*"
_ISO_TIME_PATTERN = rf"^({_DATE_PATTERN}(?:{_TIME_PATTERN})?){_ZONE_PATTERN}\z"


def epoch_second(ts: str = "ts") -> Column:
    """Convert a timestamp to whole seconds since the Unix epoch, rounding down."""
    # unix_timestamp is a plain division here, several times faster than interval arithmetic, but truncates to zero.
    return expr(
        f"IF({ts} >= {_EPOCH_SQL}, unix_timestamp({ts}), "
        f"CAST(floor(CAST(({ts}) - {_EPOCH_SQL} AS DECIMAL(20, 6))) AS BIGINT))"
    )


def from_epoch_second(second: str) -> Column:
    """Convert epoch seconds to a timestamp."""
    return expr(f"timestampadd(SECOND, {second}, {_EPOCH_SQL})")


def seconds_between(start: str, end: str) -> Column:
    """Return the fractional seconds from ``start`` to ``end``."""
    return expr(f"double(CAST({end} - {start} AS DECIMAL(20, 6)))")


def epoch_micros(ts: str = "ts") -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return expr(f"bigint(CAST({ts} - {_EPOCH_SQL} AS DECIMAL(20, 6)) * 1000000)")


def from_epoch_micros(micros: str) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`epoch_micros`."""
    return expr(f"timestampadd(MICROSECOND, {micros}, {_EPOCH_SQL})")


def event_time(micros: Column) -> Column:
    """Convert epoch microseconds to the time-zone-aware timestamp type that streaming watermarks require.

    Spark's initial watermark is 1970 and would drop earlier rows, so event time is offset to count from year 1.
    """
    return timestamp_micros(micros + _SECONDS_BEFORE_1970 * 1_000_000)


def from_event_time(event_ts: str) -> Column:
    """Convert an :func:`event_time` value back to the original timestamp."""
    return from_epoch_micros(
        f"unix_micros({event_ts}) - {_SECONDS_BEFORE_1970 * 1_000_000}"
    )


def calendar_date(ts: str = "ts") -> Column:
    """Return the date part of ``ts``."""
    return expr(f"CAST({ts} AS DATE)")


def date_of_second(second: str) -> Column:
    """Convert epoch seconds to a date."""
    return expr(f"date_from_unix_date(int(floor({second} / 86400)))")


def timestamp(text: str) -> Column:
    """Create a ``TIMESTAMP_NTZ`` literal. ``F.lit(datetime)`` would be time-zone-aware."""
    return lit(text).cast("timestamp_ntz")


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 date or datetime, discarding any time zone. Return null for any other input."""
    return regexp_extract(text, _ISO_TIME_PATTERN, 1).try_cast("timestamp_ntz")
