"""Check that driver and per-task work stay bounded as input grows, and that logs are not scanned redundantly."""

import re
import time
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from drivelake.analytics import quality, sensors
from drivelake.chunks.moments import compute_moments_per_second
from drivelake.chunks.revision import Revision
from drivelake.logs import versions
from drivelake.operators.matrices import to_lists
from drivelake.plans.refresh import refresh_stored_features
from drivelake.queries import ingestion, requests
from drivelake.schemas import SCHEMAS
from drivelake.search import cell_index
from drivelake.sources import layout, table
from drivelake.sources.store import LAYOUTS
from drivelake.streaming import chunks, ingest
from drivelake.streaming.runner import Feed, await_queries
from tests.support import (
    make_arrow_table,
    at,
    count_listed_files,
    fix,
    make_df,
    physical_plan,
    reading,
    collect_tuples,
    write_folder,
)


def test_streaming_ingest_does_not_list_files_on_driver(spark, store, tmp_path):
    # Synthetic recorder files.
    input_dir = write_folder(
        tmp_path / "in", {f"upload_id={n}~can.csv": "speed\n1\n" for n in range(400)}
    )
    listed_before = count_listed_files(spark)
    await_queries(ingest.ingest_files(store, input_dir))
    assert count_listed_files(spark) - listed_before < 400
    await_queries(ingest.ingest_files(store, input_dir))
    assert collect_tuples(store["can_log"].read(), "upload_id") == list(zip(range(400)))


def test_running_stream_discovers_new_file(store, tmp_path):
    queries = ingest.ingest_files(
        store, f"{tmp_path}/in", {"processingTime": "2 seconds"}
    )
    try:
        # Write a synthetic recorder file, then rename it so that it appears atomically.
        write_folder(tmp_path / "in", {".draft": "lat\n1\n"})
        (tmp_path / "in/.draft").rename(tmp_path / "in/upload_id=7~gps.csv")
        deadline = time.monotonic() + 120
        while not store["gps_log"].snapshot().folders and time.monotonic() < deadline:
            time.sleep(0.2)
    finally:
        for query in queries:
            query.stop()
    assert collect_tuples(store["gps_log"].read(), "upload_id", "lat") == [(7, 1.0)]


def test_micro_batch_scans_only_required_log_and_columns(
    spark, store, tmp_path, monkeypatch
):
    def spy_revision_of(spans, new_gps, new_can):
        plans.append(physical_plan(new_can.select("vehicle_id")))
        return original(spans, new_gps, new_can)

    plans, original = [], Revision.of
    monkeypatch.setattr(Revision, "of", spy_revision_of)
    gps_feed, can_feed = (
        Feed(spark, f"{tmp_path}/the {name}", SCHEMAS[name])
        for name in ("gps_log", "can_log")
    )
    gps_feed.deliver(make_df(spark, "gps_log", [fix(0), fix(60)]))
    can_feed.deliver(make_df(spark, "can_log", [reading(1), reading(2)]))
    await_queries(chunks.maintain_features(store, gps_feed, can_feed))
    assert collect_tuples(store["chunk_features"].read(), "num_rows", "can_rows") == [
        (1, 2)
    ]
    assert [plan.count("ReadSchema: struct<vehicle_id:string>") for plan in plans] == [
        1
    ]


def test_moments_are_computed_without_shuffle(spark):
    rows = [
        reading(0, value=1.0),
        reading(0.5, value=3.0),
        reading(0.7, value=None),
        reading(1, value=None),
    ]
    moments_df = compute_moments_per_second(make_df(spark, "can_log", rows).coalesce(1))
    result = collect_tuples(
        moments_df, "readings", "numbers", "total", "squares", "max", "min"
    )
    assert result == [(1, 0, None, None, None, None), (3, 2, 4.0, 2.0, 3.0, 1.0)]
    assert "Exchange" not in physical_plan(
        compute_moments_per_second(make_df(spark, "can_log", rows))
    )


def test_refresh_writes_updated_moments_only_once(spark, store, monkeypatch):
    def spy_as_scratch_table(df):
        staged_columns.update(df.columns)
        return original(df)

    staged_columns = set()
    original = table.as_scratch_table
    monkeypatch.setattr(table, "as_scratch_table", spy_as_scratch_table)
    store["gps_log"].append(
        make_df(
            spark,
            "gps_log",
            [fix(second, vehicle) for second in (0, 60) for vehicle in "ab"],
        )
    )
    for rows in (
        [reading(1, vehicle="a"), reading(1, vehicle="b")],
        [reading(1.5, vehicle="a")],
    ):
        store["can_log"].append(make_df(spark, "can_log", rows))
        features_df = refresh_stored_features(store)
    assert collect_tuples(features_df, "vehicle_id", "can_rows") == [("a", 2), ("b", 1)]
    assert "squares" not in staged_columns


def test_large_load_is_range_partitioned_at_two_million_rows_or_fewer(spark):
    df = layout.ranged(spark.range(60_000_000), ["id"])
    assert "rangepartitioning(id" in (plan := physical_plan(df))
    assert int(re.search(r"(\d+)\), REPARTITION_BY_NUM", plan)[1]) >= 30


def spy_on_writes(log, shuffled_counts: list[int]):
    """Return a copy of ``log`` that records in ``shuffled_counts`` how many rows each write repartitions."""

    def spy_repartition(df, keys):
        shuffled_counts.append(df.count())
        return layout.ranged(df, keys)

    return replace(log, layout=replace(log.layout, spread=spy_repartition))


def test_deleting_vehicle_rewrites_one_bucket_without_repartitioning(
    spark, store, monkeypatch
):
    monkeypatch.setattr(layout, "ROWS_PER_BUCKET", 10, raising=False)
    log = spy_on_writes(store["can_log"], shuffled_counts := [])
    log.replace(
        make_df(spark, "can_log", [reading(0, vehicle=f"car {n}") for n in range(50)])
    )
    old_folders = set(log.snapshot().folders)
    log.delete(col("vehicle_id") == "car 7")
    assert (
        len(old_folders) == 4
        and len(old_folders & set(log.snapshot().folders)) == 3
        and shuffled_counts == [50]
    )
    remaining = sorted((f"car {n}",) for n in range(50) if n != 7)
    assert (
        collect_tuples(log.read(), "vehicle_id")
        == collect_tuples(log.index.read(), "vehicle_id")
        == remaining
    )


def test_find_stuck_signals_scales_partition_count_with_log_size(spark, monkeypatch):
    monkeypatch.setattr(versions, "_LOG_ROWS_PER_TASK", 2, raising=False)
    rows = [reading(second, value=5.0) for second in range(3580, 3620)] * 2
    stuck_df = sensors.find_stuck_signals(make_df(spark, "can_log", rows))
    plan = physical_plan(stuck_df)
    assert ", 41), REPARTITION_BY_NUM" in plan and plan.count("hashpartitioning") == 2
    assert collect_tuples(stuck_df, "value", "readings") == [(5.0, 40)]


def test_vectors_are_routed_to_cells_in_bounded_batches(spark):
    class BatchSizeCheckingCells(cell_index._TopLevelCells):
        def nearest_first(self, vectors):
            assert len(vectors) <= 256
            return super().nearest_first(vectors)

    axes = np.eye(4, 384, dtype=np.float32)
    ids = np.arange(1000)
    top_cells = BatchSizeCheckingCells(
        spark.createDataFrame(
            pa.table({"child": np.arange(4), "vector": to_lists(axes)})
        )
    )
    query_df = spark.createDataFrame(
        pa.table({"id": ids, "top_k": 0 * ids, "query_vector": to_lists(axes[ids % 4])})
    )
    assert collect_tuples(
        top_cells.enter(query_df.repartition(1), 1), "id", "cells"
    ) == [(n, [n % 4]) for n in range(1000)]


def test_log_upsert_shuffles_only_new_rows(spark, store):
    log = spy_on_writes(store["can_log"], shuffled_counts := [])
    log.replace(
        make_df(
            spark,
            "can_log",
            [
                reading(second, vehicle=vehicle)
                for second in range(5)
                for vehicle in "ab"
            ],
        )
    )
    log.upsert(
        make_df(spark, "can_log", [reading(9, vehicle="a")]),
        ["vehicle_id", "CAST(ts AS DATE)"],
    )
    assert shuffled_counts == [10, 1]
    assert collect_tuples(log.read().groupBy("vehicle_id").count()) == [
        ("a", 1),
        ("b", 5),
    ]
    assert collect_tuples(log.index.read().groupBy("vehicle_id").sum("rows")) == [
        ("a", 1),
        ("b", 5),
    ]


def test_log_write_scales_sort_tasks_with_row_count(spark, store):
    exprs = (
        "timestampadd(MICROSECOND, id, TIMESTAMP_NTZ '2024-01-01') AS ts",
        "'car' AS vehicle_id",
        "'speed' AS signal",
    )
    assert (
        store["can_log"].replace(
            spark.range(20_000_000).selectExpr(*exprs, "1D AS value")
        )
        == 20_000_000
    )
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in Path(store["can_log"].path).glob("write=*/*/*/*.parquet")
    ]
    assert sum(row_counts) == 20_000_000 and len(row_counts) >= 10


@pytest.fixture
def largest_reads(monkeypatch) -> list[int]:
    """Record the row count of the largest input partition of each CAN log write, targeting 100 rows per task."""

    def spy_repartition(df, keys):
        max_partition_sizes.append(
            df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        )
        return layout.ranged(df, keys)

    max_partition_sizes = []
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 100)
    monkeypatch.setitem(
        LAYOUTS, "can_log", replace(LAYOUTS["can_log"], spread=spy_repartition)
    )
    return max_partition_sizes


def write_dataset(folder: Path, num_can_files: int) -> str:
    """Write a 1 Hz CAN log with 100 readings per file, plus a request for three readings spanning two files."""
    tables = {
        "log_requests": [[(1, "can_log", "car", str(at(99)), None, 3)]],
        "gps_log": [[]],
        "chunk_vectors": [[]],
    }
    tables["can_log"] = [
        [reading(100 * file_index + second) for second in range(100)]
        for file_index in range(num_can_files)
    ]
    for name, parts in tables.items():
        (folder / f"{name}.parquet").mkdir()
        for file_index, rows in enumerate(parts):
            pq.write_table(
                make_arrow_table(SCHEMAS[name], rows),
                folder / f"{name}.parquet/{file_index}.parquet",
            )
    return str(folder)


@pytest.mark.parametrize("files_per_core", [2, 6])
def test_query_can_log_bounds_input_partition_size_as_log_grows(
    spark, tmp_path, largest_reads, files_per_core
):
    data_dir = write_dataset(
        tmp_path, files_per_core * spark.sparkContext.defaultParallelism
    )
    result_df = requests.query_can_log(spark, data_dir)
    assert collect_tuples(result_df, "position", "ts") == [
        (1, at(99)),
        (2, at(100)),
        (3, at(101)),
    ]
    assert largest_reads == [100]


def test_init_store_bounds_input_partition_size(spark, tmp_path, largest_reads):
    num_files = 3 * spark.sparkContext.defaultParallelism
    counts_df = ingestion.init_store(spark, write_dataset(tmp_path, num_files))
    assert (
        dict(collect_tuples(counts_df, "table_name", "row_count"))["can_log"]
        == 100 * num_files
    )
    assert largest_reads == [100]


def test_compaction_bounds_input_partition_size(spark, store, largest_reads):
    log = store["can_log"]
    num_days = 3 * spark.sparkContext.defaultParallelism
    rows = [
        reading(86400 * day + second)
        for day in range(num_days)
        for second in range(100)
    ]
    log.unshuffled().append(
        make_df(spark, "can_log", rows).coalesce(1), source="recorder"
    )
    assert log.compact() == len(rows) and log.note("source") == "recorder"
    assert collect_tuples(log.read()) == rows
    assert largest_reads == [100]


def test_arrival_delays_joins_back_only_partially_out_of_order_batches(
    spark, monkeypatch
):
    class SpyLookup(quality.Lookup):
        def join(self, df):
            lookup_sizes.append(self.table.count())
            return super().join(df)

    lookup_sizes = []
    monkeypatch.setattr(quality, "Lookup", SpyLookup)
    batches = {
        100: [10, 50],
        200: [20, 30],
        300: [40, 40, 50, 60],
        400: [60, 70],
        4000: [5, 400],
    }
    gps_df = make_df(
        spark,
        "gps_log",
        [
            fix(second, loaded=loaded_at)
            for loaded_at, seconds in batches.items()
            for second in seconds
        ],
    )
    result_df = quality.compute_arrival_delays(gps_df, make_df(spark, "can_log", []))
    assert collect_tuples(
        result_df, "total_rows", "out_of_order", "over_one_hour", "delay_max"
    ) == [(12, 5, 1, 3995.0)]
    assert lookup_sizes == [2]
