"""Tests that steps, jobs, commands and micro-batches clean up their intermediate data in the shared folder."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from drivelake import session
from drivelake.plans import indexing
from drivelake.schemas import SCHEMAS
from drivelake.session import as_scratch_table, checkpointed, run_concurrently
from drivelake.sources.files import Folder
from drivelake.sources.scratch import releasing_scratch, materialize_and_clean_up
from drivelake.streaming import sessions
from drivelake.streaming.runner import Feed, await_queries
from tests.support import fix, make_df, collect_tuples


@pytest.fixture
def tables(spark, monkeypatch, tmp_path_factory):
    """Return a function that counts scratch tables in a per-test shared folder plus checkpoints created by the test."""
    checkpointed(spark.range(1))
    shared_dir = tmp_path_factory.mktemp("shared")
    checkpoint_dir = Folder(spark, spark.sparkContext.getCheckpointDir())
    existing_checkpoints = set(checkpoint_dir.names("rdd-*"))
    monkeypatch.setattr(session, "shared_folder", lambda spark: str(shared_dir))
    return lambda: len(list(shared_dir.iterdir())) + len(
        set(checkpoint_dir.names("rdd-*")) - existing_checkpoints
    )


def test_cleanup_keeps_only_result_and_existing_tables(spark, tables):
    existing_df = as_scratch_table(spark.range(10))

    def outer_step():
        even_df = materialize_and_clean_up(
            spark, lambda: as_scratch_table(existing_df.filter("id % 2 = 0"))
        )
        assert tables() == 2
        return as_scratch_table(even_df.selectExpr("id * id AS id")).filter("id > 0")

    assert sorted(materialize_and_clean_up(spark, outer_step).collect()) == [
        (4,),
        (16,),
        (36,),
        (64,),
    ]
    assert tables() == 2 and existing_df.count() == 10


def test_failed_step_cleans_up_scratch_tables(spark, tables):
    def failing_step():
        as_scratch_table(spark.range(3))
        raise KeyError

    with pytest.raises(KeyError):
        materialize_and_clean_up(spark, failing_step)
    assert tables() == 0


def test_cleanup_keeps_tables_from_other_threads(spark, tables):
    with ThreadPoolExecutor(1) as pool:
        other_thread_dfs = []

        def step():
            other_thread_dfs.append(
                pool.submit(as_scratch_table, spark.range(3)).result()
            )
            return spark.range(1)

        materialize_and_clean_up(spark, step)
    assert tables() == 2 and other_thread_dfs[0].count() == 3


def test_cleanup_covers_checkpoints_and_concurrent_actions(spark, tables):
    existing_df = checkpointed(spark.range(5))
    with releasing_scratch(spark):
        run_concurrently(
            spark,
            lambda: checkpointed(existing_df),
            lambda: as_scratch_table(existing_df),
        )
        checkpointed(existing_df.filter("false"))
        assert tables() == 4
    assert tables() == 1 and existing_df.count() == 5


def test_job_keeps_input_scratch_tables(spark, store, tables):
    gps_df = as_scratch_table(make_df(spark, "gps_log", map(fix, range(70))))
    assert indexing.build_chunks(store, gps_df, make_df(spark, "can_log", [])) == 1
    assert tables() == 1 and gps_df.count() == 70


def test_stream_cleans_up_after_each_micro_batch(spark, store, tables, tmp_path):
    gps_feed = Feed(spark, f"{tmp_path}/feed", SCHEMAS["gps_log"])
    for seconds in ([0, 10], [20, 30]):
        gps_feed.deliver(make_df(spark, "gps_log", map(fix, seconds)))
        await_queries(sessions.maintain_sessions(store, gps_feed))
        assert tables() == 0
    assert collect_tuples(sessions.read_sessions(store), "vehicle_id", "fixes") == [
        ("car", 4)
    ]
