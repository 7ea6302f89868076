"""Query the earliest rows of a log by vehicle and time range, for a single request or a table of requests.

Null or empty filters are ignored. Both time bounds are inclusive, a date without a time means the start
of that day, and time zone suffixes are discarded. Rows are sorted by all columns, time first and nulls
last, so excerpts are deterministic.

Per-minute row counts identify the minutes each request needs, and only those are read. A stored log keeps these
counts in its index. For any other log, computing them takes one pass over the requested vehicles and time ranges.
"""

import heapq
from collections.abc import Callable, Collection, Iterator, Sequence
from functools import reduce
from itertools import batched, chain, pairwise
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from drivelake.functions.json import json_record, to_json
from drivelake.functions.time import (
    epoch_second,
    from_epoch_second,
    parse_iso_time,
    timestamp,
)
from drivelake.operators.lookup import Lookup, total_bytes
from drivelake.operators.ordering import top_n_per_group
from drivelake.schemas import LOG_COLUMNS
from drivelake.session import checkpointed, run_with_metrics
from drivelake.sources.layout import Shard, vehicle_bucket
from drivelake.sources.log_table import LogTable, aggregate_by_minute

DEFAULT_LOG = "gps_log"
DEFAULT_LIMIT = 100
MAX_LIMIT = 10_000

_FLEET_SCOPE_SQL = "''"
_MINUTES_PER_DAY = 1440
# Sentinel minute for null timestamps: later than any real timestamp, because nulls sort last.
_UNBOUNDED_MINUTE = 1 << 40
_INITIAL_INDEX_DAYS = 8
_MAX_SCAN_RANGES = 16
_MAX_SCAN_VEHICLES = 1000
_RANGE_BOUNDS = (("min", "start"), ("max", "end"))


def parse_requests(requests: DataFrame) -> DataFrame:
    """Apply defaults, parse the time bounds into ``start`` and ``end``, and add a validation ``outcome``.

    The outcome is ``bad_limit``, ``unknown_log``, ``bad_time`` or ``ok``.
    """
    outcome = (
        when(~col("row_limit").between(1, MAX_LIMIT), "bad_limit")
        .when(~col("log_name").isin(*LOG_COLUMNS), "unknown_log")
        .when(
            expr(
                "start_text != '' AND start IS NULL OR end_text != '' AND end IS NULL"
            ),
            "bad_time",
        )
        .otherwise("ok")
    )
    return requests.withColumns(
        {
            "log_name": coalesce("log_name", lit(DEFAULT_LOG)),
            "row_limit": coalesce("row_limit", lit(DEFAULT_LIMIT)),
            "start": parse_iso_time(col("start_text")),
            "end": parse_iso_time(col("end_text")),
        }
    ).withColumn("outcome", outcome)


def _filter_accepted_requests(requests: DataFrame, log_name: str) -> DataFrame:
    return requests.filter((col("outcome") == "ok") & (col("log_name") == log_name))


def _row_order(log_name: str) -> list[Column]:
    return [asc_nulls_last(name) for name in LOG_COLUMNS[log_name]]


def _epoch_minute(time: str, if_null: int) -> Column:
    return coalesce(floor(epoch_second(time) / 60), lit(if_null))


def _epoch_day(minute: str) -> Column:
    return expr(f"floor({minute} / {_MINUTES_PER_DAY})")


def _explode_scopes(rows: DataFrame) -> DataFrame:
    """Emit each row once per ``scope``, so it can match both fleet-wide requests and those for its vehicle."""
    scopes = expr(
        f"explode(array({_FLEET_SCOPE_SQL}, nullif(vehicle_id, {_FLEET_SCOPE_SQL})))"
    )
    return rows.withColumn("scope", scopes)


def _covering_ranges(hours: list[int]) -> list[tuple[int, int]]:
    """Cover the sorted ``hours`` with at most ``_MAX_SCAN_RANGES`` inclusive ranges, split at the widest gaps."""
    gaps = [
        (prev_hour, next_hour)
        for prev_hour, next_hour in pairwise(hours)
        if next_hour > prev_hour + 1
    ]
    widest_gaps = sorted(
        heapq.nlargest(_MAX_SCAN_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    return list(
        batched([*hours[:1], *chain.from_iterable(widest_gaps), *hours[-1:]], 2)
    )


def _hour_range_filter(hours: Collection[int]) -> Column:
    """Build a ``ts`` predicate that covers at least these epoch hours and can be pushed down to the scan."""
    non_null_hours = sorted(set(hours) - {_UNBOUNDED_MINUTE // 60})
    # Match null timestamps only when needed: nearly every row group has one, which would defeat data skipping.
    predicate = col("ts").isNull() if _UNBOUNDED_MINUTE // 60 in hours else lit(False)
    for first, last in _covering_ranges(non_null_hours):
        start, end = (from_epoch_second(str(hour * 3600)) for hour in (first, last + 1))
        predicate |= col("ts").between(start, end)
    return predicate


def _take_periods_until_limit(periods: DataFrame, unit: str) -> DataFrame:
    """Keep each request's earliest days or minutes until their cumulative row ``count`` reaches its limit."""
    # The start bound may exclude any part of the first period, so its rows do not count toward the limit.
    guaranteed_count = expr(f"IF({unit} > first_{unit}, count, 0)")
    preceding_window = (
        Window.partitionBy("request_id")
        .orderBy(unit)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        periods.filter(f"{unit} BETWEEN first_{unit} AND last_{unit}")
        .withColumn("secured", F.sum(guaranteed_count).over(preceding_window))
        .filter("coalesce(secured, 0) < row_limit")
        .drop("secured", "count")
    )


def _find_required_minutes(
    minute_counts: DataFrame, accepted_requests: DataFrame
) -> DataFrame:
    """Return the ``scope`` and ``minute`` pairs each request needs, narrowing first by day and then by minute."""
    per_minute = checkpointed(
        _explode_scopes(minute_counts.fillna({"minute": _UNBOUNDED_MINUTE}))
        .join(accepted_requests.select("scope").distinct(), "scope", "semi")
        .groupBy("scope", "minute", _epoch_day("minute").alias("day"))
        .agg(F.sum("rows").alias("count"))
    )
    per_day = per_minute.groupBy("scope", "day").agg(F.sum("count").alias("count"))
    request_ranges = (
        accepted_requests.withColumn(
            "first_minute", _epoch_minute("start", -_UNBOUNDED_MINUTE)
        )
        .withColumn("last_minute", _epoch_minute("end", _UNBOUNDED_MINUTE))
        .withColumns(
            {
                "first_day": _epoch_day("first_minute"),
                "last_day": _epoch_day("last_minute"),
            }
        )
    )
    required_days = _take_periods_until_limit(
        request_ranges.join(per_day, "scope"), "day"
    )
    return _take_periods_until_limit(
        required_days.join(per_minute, ["scope", "day"]), "minute"
    )


class _ScanBounds(NamedTuple):
    """Vehicles and time range covering a set of requests. An empty ID means all vehicles; None means unbounded."""

    vehicles: Sequence[str]
    start: str | None
    end: str | None

    def of_vehicles(self) -> Column:
        return (
            col("vehicle_id").isin(*self.vehicles) if all(self.vehicles) else lit(True)
        )

    def within(self, column: str = "ts", kind: str = "timestamp_ntz") -> Column:
        start_filter = (
            col(column) >= timestamp(self.start).cast(kind) if self.start else lit(True)
        )
        return (
            start_filter & (col(column) <= timestamp(self.end).cast(kind))
            if self.end
            else start_filter
        )

    def in_rows(self) -> Column:
        """Return a row filter that can be pushed down to the log scan."""
        return self.of_vehicles() & self.within()

    def in_partitions(self, buckets: int) -> Column:
        """Return a filter that prunes a stored log or its index by date and vehicle bucket."""
        if not all(self.vehicles):
            return self.within("log_date", "date")
        bucket_filter = col("bucket").isin(
            [pmod(xxhash64(lit(vehicle)), buckets) for vehicle in self.vehicles]
        )
        return bucket_filter & self.of_vehicles() & self.within("log_date", "date")


def _compute_scan_bounds(accepted_requests: DataFrame) -> tuple[list[_ScanBounds], int]:
    """Return scan bounds that cover all requests, and the largest row limit.

    Up to ``_MAX_SCAN_RANGES`` scopes get their own time range; beyond that, the vehicles share one range.
    Above ``_MAX_SCAN_VEHICLES``, the vehicle filter is dropped.
    """

    def collect_ranges(rows: DataFrame, *keys: str) -> list[Row]:
        bound_aggs = (
            f"IF(every({bound} IS NOT NULL), string({agg}({bound})), NULL)"
            for agg, bound in _RANGE_BOUNDS
        )
        return (
            rows.groupBy(*keys)
            .agg(*map(expr, bound_aggs), F.max("row_limit"))
            .take(_MAX_SCAN_VEHICLES + 1)
        )

    ranges = collect_ranges(accepted_requests, "scope")
    if len(ranges) > _MAX_SCAN_VEHICLES:
        ((start, end, limit),) = collect_ranges(accepted_requests)
        return [_ScanBounds([""], start, end)], limit
    scan_bounds = [_ScanBounds([scope], start, end) for scope, start, end, _ in ranges]
    if len(scan_bounds) > _MAX_SCAN_RANGES:
        scopes, starts, ends, _ = zip(*(row for row in ranges if row.scope))
        merged_bounds = _ScanBounds(
            scopes,
            min(starts) if all(starts) else None,
            max(ends) if all(ends) else None,
        )
        scan_bounds = [
            merged_bounds,
            *(bounds for bounds in scan_bounds if not all(bounds.vehicles)),
        ]
    return scan_bounds, max((limit for *_, limit in ranges), default=1)


def _any_of(conditions: Iterator[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def _answer_requests(
    requests: DataFrame,
    log_name: str,
    read_counts: Callable[[list[_ScanBounds]], DataFrame],
    read_rows: Callable[[list[Shard]], DataFrame],
) -> DataFrame:
    """Join each request to only the minutes it needs; a direct join would match a broad request to most of the log."""
    accepted_requests = _filter_accepted_requests(requests, log_name).withColumn(
        "scope", expr(f"coalesce(vehicle_id, {_FLEET_SCOPE_SQL})")
    )
    scan_bounds, max_row_limit = _compute_scan_bounds(accepted_requests)
    required_minutes = _find_required_minutes(
        read_counts(scan_bounds), accepted_requests
    )
    required_minutes = required_minutes.select(
        "scope", "day", "minute", "request_id", "start", "end", "row_limit"
    )
    bucket_sql = (
        f"IF(scope = {_FLEET_SCOPE_SQL}, NULL, {vehicle_bucket(vehicle='scope')})"
    )
    required_minutes, metrics = run_with_metrics(
        checkpointed,
        required_minutes,
        size=total_bytes(required_minutes),
        hours=expr("collect_set(floor(minute / 60))"),
        shards=expr(
            f"collect_set(array(IF(minute < {_UNBOUNDED_MINUTE}, day, NULL), {bucket_sql}))"
        ),
    )
    rows = read_rows(metrics["shards"]).filter(
        _any_of(map(_ScanBounds.in_rows, scan_bounds))
        & _hour_range_filter(metrics["hours"])
    )
    matches = (
        Lookup(required_minutes, ["scope", "minute"], metrics["size"])
        .join(
            _explode_scopes(
                rows.withColumn("minute", _epoch_minute("ts", _UNBOUNDED_MINUTE))
            )
        )
        .filter("(start IS NULL OR ts >= start) AND (end IS NULL OR ts <= end)")
        .select("request_id", "row_limit", *LOG_COLUMNS[log_name])
    )
    ranked = top_n_per_group(
        matches, ["request_id"], _row_order(log_name), max_row_limit, "position"
    )
    return ranked.filter("position <= row_limit").select(
        "request_id", "position", *LOG_COLUMNS[log_name]
    )


def select_excerpts(log: DataFrame, log_name: str, requests: DataFrame) -> DataFrame:
    """Return ``request_id``, ``position`` and the log's columns for each accepted request for this log.

    ``requests`` is the output of :func:`parse_requests`.
    """

    def compute_counts(scan_bounds: list[_ScanBounds]) -> DataFrame:
        return aggregate_by_minute(
            log.filter(_any_of(map(_ScanBounds.in_rows, scan_bounds))), ["ts"]
        )

    return _answer_requests(requests, log_name, compute_counts, lambda shards: log)


def read_stored_excerpts(log: LogTable, requests: DataFrame) -> DataFrame:
    """Like :func:`select_excerpts`, but list and read only the log's required date and bucket partitions."""
    buckets = log.snapshot().buckets

    def read_index_counts(scan_bounds: list[_ScanBounds]) -> DataFrame:
        return log.index.read(
            _any_of(bounds.in_partitions(buckets) for bounds in scan_bounds)
        )

    return _answer_requests(requests, log.name, read_index_counts, log.read_shards)


def _iter_earliest_minutes(
    log: LogTable, predicate: Column, most: int
) -> Iterator[Row]:
    """Yield matching index minutes and row counts in order, lazily reading up to ``most`` per batch of dates."""
    days, buckets, batch_size = (
        list(log.days()),
        log.snapshot().buckets,
        _INITIAL_INDEX_DAYS,
    )
    while days:
        counts = log.index.read(
            predicate
            & log.layout.holding([(day, None) for day in days[:batch_size]], buckets)
        )
        yield from counts.fillna({"minute": _UNBOUNDED_MINUTE}).groupBy("minute").sum(
            "rows"
        ).orderBy("minute").take(most)
        days, batch_size = days[batch_size:], batch_size * _INITIAL_INDEX_DAYS


def read_stored_excerpt(
    log: LogTable,
    vehicle_id: str | None,
    start: str | None,
    end: str | None,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the sorted rows for a single request, reading little more of the log and its index than needed."""
    start_ts, end_ts = (parse_iso_time(lit(text or "")) for text in (start, end))
    range_df = log.spark.sql("VALUES (0)").select(
        start_ts.alias("start"), end_ts.alias("end")
    )
    minute_bounds = _epoch_minute("start", -_UNBOUNDED_MINUTE), _epoch_minute(
        "end", _UNBOUNDED_MINUTE
    )
    *parsed_times, first_minute, last_minute = range_df.select(
        expr("string(start)"), expr("string(end)"), *minute_bounds
    ).first()
    for text, time in zip((start, end), parsed_times):
        if text and not time:
            raise ValueError(f"{text!r} is not an ISO 8601 date or time")
    if not 1 <= limit <= MAX_LIMIT:
        raise ValueError(f"The limit must be from 1 to {MAX_LIMIT}, not {limit}")

    bounds = _ScanBounds([vehicle_id or ""], *parsed_times)
    buckets = log.snapshot().buckets
    hours = set()
    guaranteed_count = 0
    in_range = (
        col("minute").between(first_minute, last_minute) if start or end else lit(True)
    )
    for minute, rows in _iter_earliest_minutes(
        log, bounds.in_partitions(buckets) & in_range, limit + 1
    ):
        hours.add(minute // 60)
        guaranteed_count += rows if minute > first_minute else 0
        if guaranteed_count >= limit:
            break
    day_filter = log.layout.holding(
        {
            (None if hour == _UNBOUNDED_MINUTE // 60 else hour // 24, None)
            for hour in hours
        },
        buckets,
    )
    rows = log.read(
        day_filter
        & bounds.in_partitions(buckets)
        & bounds.in_rows()
        & _hour_range_filter(hours)
    )
    return (
        rows.select(*LOG_COLUMNS[log.name]).orderBy(_row_order(log.name)).limit(limit)
    )


def json_documents(log: LogTable, requests: DataFrame) -> DataFrame:
    """Return ``request_id`` and a JSON ``body`` of {table, count, data} for each accepted request for this log.

    A document holds at most ``MAX_LIMIT`` records, so it fits in one task.
    """
    rows = read_stored_excerpts(log, requests)
    numbered_record = struct("position", json_record(rows.dtypes[2:]).alias("record"))
    records = rows.groupBy("request_id").agg(
        sort_array(collect_list(numbered_record))["record"].alias("data")
    )
    document = expr("struct(log_name AS table, size(data) AS count, data)")
    return (
        _filter_accepted_requests(requests, log.name)
        .join(records, "request_id", "left")
        .withColumn("data", coalesce("data", array()))
        .select("request_id", to_json(document).alias("body"))
    )
