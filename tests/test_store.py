from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import concat, expr, lit
from drivelake.session import checkpointed, shared_folder, tuned
from drivelake.sources import session_catalog
from drivelake.sources.files import write_files
from drivelake.sources.layout import BUCKETS_SETTING
from tests.support import count_listed_files, make_df, reading, collect_tuples

SECONDS_PER_DAY = 86400


def readings(spark, *rows):
    return make_df(spark, "can_log", rows)


def test_declare_is_idempotent(spark, store):
    store.declare()
    assert collect_tuples(store.row_counts()) == [
        ("can_log", 0),
        ("chunk_embeddings", 0),
        ("gps_log", 0),
    ]
    assert store["gps_log"].read().columns == [
        "ts",
        "vehicle_id",
        "lat",
        "lon",
        "speed",
        "heading",
        "loaded_at",
    ]
    store["can_log"].append(readings(spark, reading(0), reading(0), (None,) * 5))
    snapshot_before = store["can_log"].snapshot()
    store.declare()
    assert store["can_log"].snapshot() == snapshot_before
    assert ("can_log", 3) in collect_tuples(store.row_counts())


def test_missing_table_and_unknown_log_raise(store):
    with pytest.raises(LookupError):
        store["gps_log"].read()
    with pytest.raises(ValueError):
        store.log("gps_log; DROP TABLE gps_log")


def test_empty_reload_preserves_rows_and_empty_replace_truncates(spark, store):
    table = store["can_log"]
    assert table.reload(readings(spark, reading(0), reading(SECONDS_PER_DAY))) == 2
    assert table.reload(readings(spark)) == 0
    assert table.read().count() == 2
    assert table.replace(readings(spark)) == 0
    assert table.read().count() == 0


def test_task_retries_do_not_lose_or_duplicate_rows(spark, store, setting, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    df = spark.range(0, 40, numPartitions=4).mapInArrow(
        fail_on_first_attempt, "id BIGINT"
    )
    assert store["numbers"].replace(df) == 40
    assert (
        collect_tuples(store["numbers"].read())
        == collect_tuples(checkpointed(df))
        == list(zip(range(40)))
    )
    write_files(
        df.selectExpr("string(id) AS content"),
        f"{tmp_path}/files",
        concat("content", lit(".txt")),
    )
    assert sorted(
        int(file.read_text()) for file in tmp_path.glob("files/*.txt")
    ) == list(range(40))


def test_append_allows_new_columns_but_rejects_type_changes(spark, store):
    table = store["can_log"]
    table.append(readings(spark, reading(0)))
    table.append(readings(spark, reading(1)).withColumn("upload_id", lit(7)))
    assert collect_tuples(table.read(), "upload_id") == [(7,), (None,)]
    with pytest.raises(ValueError, match="value"):
        table.append(readings(spark, reading(2)).withColumn("value", lit("text")))


def test_compaction_preserves_rows_and_commit_metadata(spark, store):
    table = store["can_log"]
    for second in range(3):
        table.append(readings(spark, reading(second)), batch=second)
    assert table.compact() == 3
    assert len(table.snapshot().folders) == 1 and table.note("batch") == 2


def test_concurrent_write_conflict_is_detected(spark, store):
    table = store["can_log"]
    df = readings(spark, reading(0))
    base_snapshot = table.snapshot()
    table.replace(df)
    with pytest.raises(FileExistsError):
        table.publish(base_snapshot, df.schema, [], {})


def test_log_files_are_sorted_by_vehicle_and_time(spark, store):
    store["can_log"].replace(
        readings(
            spark, *(reading(n * 37 % 100, vehicle="ba"[n % 2]) for n in range(100))
        )
    )
    (file,) = Path(store["can_log"].path).glob(
        "*/log_date=2024-01-01/bucket=0/*.parquet"
    )
    sort_keys = [
        (row["vehicle_id"], row["ts"])
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert sort_keys == sorted(sort_keys)


def test_date_filter_lists_only_matching_partition(spark, store):
    store["can_log"].replace(
        readings(spark, *(reading(day * SECONDS_PER_DAY) for day in range(12)))
    )
    listed_before = count_listed_files(spark)
    assert store["can_log"].read(expr("log_date = DATE '2024-01-05'")).count() == 1
    assert count_listed_files(spark) - listed_before == 1


def test_bucket_count_is_unchanged_until_table_is_rewritten(spark, store, setting):
    table, vehicles = store["can_log"], "abcdefgh"
    setting(BUCKETS_SETTING, 2)
    table.append(
        readings(spark, *(reading(0, vehicle=vehicle) for vehicle in vehicles))
    )
    setting(BUCKETS_SETTING, 256)
    table.upsert(
        readings(
            spark, *(reading(0, value=2.0, vehicle=vehicle) for vehicle in vehicles)
        ),
        ["vehicle_id"],
    )
    assert (
        len(table.snapshot().folders) == 2
        and collect_tuples(table.read(), "value") == [(2.0,)] * 8
    )
    assert table.compact() == 8 and len(table.snapshot().folders) > 2


def test_stale_catalog_entries_are_dropped_without_deleting_files(
    spark, store, monkeypatch
):
    monkeypatch.setattr(session_catalog, "VERSIONS_PER_ENTRY", 1)
    table = store["decoded_log"]
    entries_before = spark.sql("SHOW TABLES").count()
    for count in range(1, 5):
        table.append(readings(spark, reading(count)))
        assert table.read().count() == count
    assert spark.sql("SHOW TABLES").count() == entries_before + 2


def test_skewed_write_of_identical_rows_is_split_across_tasks(spark, store):
    exprs = (
        "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS ts",
        "'car' AS vehicle_id",
        "'speed' AS signal",
        "1D AS value",
    )
    assert (
        store["can_log"].replace(
            spark.range(4_000_000, numPartitions=8).selectExpr(*exprs)
        )
        == 4_000_000
    )
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in Path(store["can_log"].path).glob("write=*/*/*/*.parquet")
    ]
    assert sum(row_counts) == 4_000_000 and max(row_counts) <= 1_500_000


def test_tuned_defaults_are_temporary_and_do_not_override_user_config(spark):
    session = spark.newSession()
    config_key = "spark.sql.files.openCostInBytes"
    session.conf.set("spark.sql.shuffle.partitions", 3)
    with tuned(session):
        assert (
            session.conf.get(config_key, None)
            and session.conf.get("spark.sql.shuffle.partitions") == "3"
        )
    assert session.conf.get(config_key, None) is None


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_fake_session(master, conf):
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    checkpoint_dirs = []
    assert (
        shared_folder(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    assert not checkpoint_dirs
    assert (
        Path(shared_folder(make_fake_session("local[2]", {}))).is_dir()
        and len(checkpoint_dirs) == 1
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_session("yarn", {}))
