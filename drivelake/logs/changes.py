"""Detect which vehicle-days have changed in the logs through inserted, updated or deleted rows.

The *ledger* stores a time range, row count and checksums per log, vehicle and day. Comparing it with per-minute
counts does not scan the log, and is independent of reported arrival times and file layout.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# ``mark`` is a checksum of all rows of the day; ``settled_mark`` excludes the day's last minute.
LEDGER_SCHEMA = (
    "log_name STRING, vehicle_id STRING, day INT, first_sec BIGINT, last_sec BIGINT, rows BIGINT, "
    "mark BIGINT, settled_mark BIGINT"
)

_DAY_KEYS = ["log_name", "vehicle_id", "day"]
_EXTENT_AGGREGATES = (
    "min(first_sec) AS first_sec",
    "max(last_sec) AS last_sec",
    "sum(rows) AS rows",
)


def diff_against_ledger(ledger: DataFrame, minute_counts: DataFrame) -> DataFrame:
    """Build ledger rows from ``minute_counts``, each with the ``earliest`` second that may differ from ``ledger``.

    ``minute_counts`` is the output of :func:`drivelake.sources.log_table.aggregate_by_minute` plus a ``log_name``.
    ``earliest`` is null for an unchanged day, and ``rows`` is null for a deleted day. If a day was only appended
    to, ``earliest`` is the start of its previous last minute; after any other change it is its first second.
    """
    minute_checksums = (
        minute_counts.filter("vehicle_id IS NOT NULL AND minute IS NOT NULL")
        .groupBy(
            "log_name", "vehicle_id", "minute", expr("int(floor(minute / 1440)) AS day")
        )
        .agg(
            *map(expr, _EXTENT_AGGREGATES),
            expr("xxhash64(minute, sum(rows), try_sum(checksum)) AS mark")
        )
    )
    old_cols = ["old_first_sec", "old_last_minute", "old_mark", "old_settled_mark"]
    old_ledger = ledger.selectExpr(
        *_DAY_KEYS, "first_sec", "floor(last_sec / 60)", "mark", "settled_mark"
    ).toDF(*_DAY_KEYS, *old_cols)
    checksum_aggs = (
        "bit_xor(mark) AS mark",
        "bit_xor(mark) ^ max_by(mark, minute) AS settled_mark",
    )
    earliest_sql = """CASE WHEN bit_xor(mark) <=> old_mark THEN NULL
                       WHEN bit_xor(IF(minute < old_last_minute, mark, 0)) = old_settled_mark THEN old_last_minute * 60
                       ELSE least(min(first_sec), old_first_sec) END AS earliest"""
    by_day = minute_checksums.join(old_ledger, _DAY_KEYS, "full").groupBy(
        *_DAY_KEYS, *old_cols
    )
    return by_day.agg(
        *map(expr, (*_EXTENT_AGGREGATES, *checksum_aggs, earliest_sql))
    ).drop(*old_cols)
