"""Tests for the stored log index and the file pruning it enables for log requests."""

import random
import re

import pytest
from pyspark.sql.functions import col, expr

from drivelake.logs.excerpts import (
    select_excerpts,
    parse_requests,
    read_stored_excerpts,
)
from drivelake.plans import serving
from drivelake.schemas import CAN_COLUMNS
from drivelake.sources.layout import BUCKETS_SETTING
from drivelake.sources.log_table import aggregate_by_minute
from drivelake.sources.store import Store
from tests.support import (
    assert_same_rows,
    at,
    crashing_before_publish,
    make_df,
    only_readable,
    reading,
    collect_tuples,
)

SECONDS_PER_DAY = 86400
VEHICLES = ("car", "van", "", None)


def random_readings() -> list[tuple]:
    """Generate 40 readings per day around noon for 20 days, plus three with a null timestamp."""
    rng = random.Random(0)
    seconds = [
        day * SECONDS_PER_DAY + 43200 + rng.randrange(150)
        for day in range(20)
        for _ in range(40)
    ]
    rows = [
        reading(second, vehicle=VEHICLES[i % 4]) for i, second in enumerate(seconds)
    ]
    return rows + [(None, "van", "speed", 1.0, None)] * 3


def earliest(vehicle, start, end, limit) -> list[tuple]:
    rows = [row[:4] for row in random_readings() if not vehicle or row[1] == vehicle]
    rows = [
        row
        for row in rows
        if not (start or end)
        or row[0]
        and (start or row[0]) <= row[0] <= (end or row[0])
    ]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])[
        :limit
    ]


def get_scanned_dates(df) -> list[str]:
    """Return the sorted partition dates of the query's input files, one per file."""
    return sorted(re.search("log_date=([^/]+)", file)[1] for file in df.inputFiles())


@pytest.fixture(scope="module")
def filled(spark, tmp_path_factory) -> Store:
    store = Store(spark, f"{tmp_path_factory.mktemp('indexed')}/store")
    spark.conf.set(BUCKETS_SETTING, 64)
    store["can_log"].replace(make_df(spark, "can_log", random_readings()))
    spark.conf.unset(BUCKETS_SETTING)
    return store


def test_unfiltered_request_scans_only_earliest_partitions(spark, filled):
    expected_dates = sorted([f"2024-01-0{day}" for day in (1, 2, 3)] * len(VEHICLES))
    with only_readable(filled.root, lambda file: "=2024-01-0" in file):
        single_df = serving.query_log(filled, "can_log")
        assert list(map(tuple, single_df.collect())) == earliest(None, None, None, 100)
    batch_df = serving.query_logs(
        filled, "can_log", make_df(spark, "log_requests", [(1, "can_log")])
    )
    assert (
        get_scanned_dates(single_df) == get_scanned_dates(batch_df) == expected_dates
        and batch_df.count() == 100
    )


def test_vehicle_request_reads_one_log_file_and_one_index_file(spark, filled):
    requests_df = parse_requests(
        make_df(
            spark,
            "log_requests",
            [(1, "can_log", "van", "2024-01-09", "2024-01-09 23:00:00", 5)],
        )
    )
    (log_file,) = read_stored_excerpts(filled.log("can_log"), requests_df).inputFiles()
    with only_readable(
        filled.root, lambda file: re.search("log_date=.*/", log_file)[0] in file
    ):
        assert read_stored_excerpts(filled.log("can_log"), requests_df).count() == 5


def test_single_and_batch_results_match_reference_sort(spark, filled):
    def random_bound():
        return rng.choice(
            [None, at(rng.randrange(20) * SECONDS_PER_DAY + 43200 + rng.randrange(150))]
        )

    rng = random.Random(1)
    cases = [("van", None, None, 10_000), ("car", at(43259), None, 95)]
    cases += [
        (
            rng.choice(VEHICLES),
            random_bound(),
            random_bound(),
            rng.choice([1, 7, 100, 2000]),
        )
        for _ in range(60)
    ]
    cases += [(f"unknown {i}", random_bound(), random_bound(), 1) for i in range(20)]
    request_args = [
        (vehicle, *(time and str(time) for time in times), limit)
        for vehicle, *times, limit in cases
    ]
    for case, request in zip(cases[:6], request_args):
        assert list(
            map(tuple, serving.query_log(filled, "can_log", *request).collect())
        ) == earliest(*case)
    requests_df = parse_requests(
        make_df(
            spark,
            "log_requests",
            [(n, "can_log", *case) for n, case in enumerate(request_args)],
        )
    )
    expected = [
        (n, position, *row)
        for n, case in enumerate(cases)
        for position, row in enumerate(earliest(*case), 1)
    ]
    assert (
        collect_tuples(read_stored_excerpts(filled.log("can_log"), requests_df))
        == expected
    )
    assert (
        collect_tuples(
            select_excerpts(
                make_df(spark, "can_log", random_readings()), "can_log", requests_df
            )
        )
        == expected
    )


def test_index_matches_log_after_append_upsert_delete_and_crash(spark, store):
    log = store.log("can_log")
    far_future_df = make_df(spark, "can_log", [reading(0)]).withColumn(
        "ts", expr("ts + INTERVAL 9000 YEARS")
    )
    log.append(
        make_df(
            spark,
            "can_log",
            [
                reading(-20_000 * SECONDS_PER_DAY - 1),
                reading(0),
                reading(SECONDS_PER_DAY),
                (None,) * 5,
            ],
        )
    )
    log.append(
        make_df(
            spark,
            "can_log",
            [reading(1), reading(1), reading(2 * SECONDS_PER_DAY, vehicle="van")],
        ).union(far_future_df)
    )
    log.upsert(
        make_df(
            spark,
            "can_log",
            [reading(SECONDS_PER_DAY, value=2.0), reading(SECONDS_PER_DAY + 60)],
        ),
        ["ts"],
    )
    log.delete(col("vehicle_id") == "van")
    with crashing_before_publish("can_log"):
        log.append(make_df(spark, "can_log", [reading(5)]))
    agg_exprs = (
        expr(f"{agg_func}({name}) AS {name}")
        for agg_func, name in (("sum", "rows"), ("sum", "checksum"))
    )
    index_df = log.index.read().groupBy("vehicle_id", "minute").agg(*agg_exprs)
    assert_same_rows(
        index_df, aggregate_by_minute(log.read(), CAN_COLUMNS).select(index_df.columns)
    )
    assert serving.query_log(store, "can_log").count() == log.read().count() == 8
