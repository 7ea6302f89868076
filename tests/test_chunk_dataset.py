"""Test shuffle cost when building the chunk dataset and partition pruning on lookups."""

import re
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from drivelake.chunks import catalog, dataset
from drivelake.operators.lookup import BROADCAST_SETTING
from drivelake.plans import exports, indexing, serving
from drivelake.sources.store import Store
from tests.support import (
    assert_same_rows,
    fix,
    make_df,
    only_readable,
    physical_plan,
    collect_tuples,
)


def fleet(spark, vehicles: int = 60):
    fixes = [
        fix(second, f"car {n}")
        for n in range(vehicles)
        for second in range(200, 0, -10)
    ]
    return make_df(spark, "gps_log", fixes), make_df(spark, "can_log", [])


@pytest.fixture(scope="module")
def filled(spark, tmp_path_factory) -> Store:
    store = Store(spark, f"{tmp_path_factory.mktemp('chunked')}/store")
    spark.conf.set(dataset.BUCKETS_SETTING, 40)
    indexing.build_chunks(store, *fleet(spark))
    spark.conf.unset(dataset.BUCKETS_SETTING)
    return store


def contains_any_vehicle(*vehicles: str):
    return lambda file: bool(
        set(vehicles) & set(pq.ParquetFile(file).read()["vehicle_id"].to_pylist())
    )


def test_batch_preview_reads_only_requested_partitions(
    spark, filled, setting, tmp_path
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    vehicles = [f"car {n}" for n in range(10)]
    requests_df = make_df(
        spark,
        "chunk_requests",
        [(n, vehicle, n % 3) for n, vehicle in enumerate(vehicles)],
    )
    expected = catalog.build_previews(
        filled["chunks/rows"].read(), requests_df
    ).toArrow()
    with only_readable(f"{filled.root}/chunks", contains_any_vehicle(*vehicles)):
        previews_df = serving.preview_chunks(filled, requests_df)
        assert re.search(
            r"PartitionFilters: .*dynamicpruningexpression\(bucket",
            physical_plan(previews_df),
        )
        assert_same_rows(previews_df, expected)
        assert (
            exports.export_previews(filled, requests_df, f"{tmp_path}/out").count()
            == 10
        )
    assert expected.num_rows == 60


def test_single_preview_reads_one_partition_per_table(filled):
    with only_readable(f"{filled.root}/chunks", contains_any_vehicle("car 7")):
        assert serving.preview_chunk(filled, 2, "car 7").count() == 6
    assert serving.preview_chunk(filled, 2).count() == 360


def test_each_bucket_is_one_file_sorted_by_vehicle_and_timestamp(filled):
    for bucket_dir in Path(filled["chunks/rows"].path).glob("*/bucket=*"):
        (file,) = bucket_dir.glob("*.parquet")
        sort_keys = [
            (row["vehicle_id"], row["ts"])
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)


def test_writing_rows_uses_one_shuffle_and_one_sort_with_broadcast_disabled(
    spark, store, setting
):
    setting(BROADCAST_SETTING, 0)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        indexing.build_chunks(store, *fleet(spark, 3))
    writer, path = write_spy.call_args.args
    plan_nodes = re.findall(r"(\w+) \(\d+\)", physical_plan(writer._df))
    assert "chunks/rows" in path and (
        plan_nodes.count("Exchange"),
        plan_nodes.count("Sort"),
    ) == (1, 1)
    assert store["chunks/rows"].read().count() == 54


@pytest.mark.parametrize("length", [1000, 50_000])
def test_lookup_returns_all_rows_of_chunks_spanning_time_slices(
    spark, store, monkeypatch, length
):
    monkeypatch.setattr(dataset, "SWOLLEN_ROWS", 100)
    gps_df = make_df(spark, "gps_log", map(fix, range(0, 100_001, 100))).repartition(4)
    indexing.build_chunks(store, gps_df, make_df(spark, "can_log", []), length)
    summaries_table = store["chunks/summaries"]
    rows_table = store["chunks/rows"]
    counts_df = (
        dataset.lookup_chunks(summaries_table, rows_table, summaries_table.read())
        .rows.groupBy("chunk_id", "num_rows")
        .count()
    )
    assert collect_tuples(counts_df) == [
        (chunk_id, length // 100, length // 100)
        for chunk_id in range(100_000 // length)
    ]
