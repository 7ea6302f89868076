import importlib.util
import math
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import input_file_name

from drivelake.chunks.text import describe_logs
from drivelake.plans import indexing, refresh, resumable, serving, workflow
from drivelake.search.encoders import (
    PhraseEncoder,
    TokenCountEncoder,
    embed,
    get_encoder,
)
from tests.awkward_data import to_parquet_bytes
from tests.encoders import make_char_count_encoder
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    connect_duckdb,
    crashing_before_publish,
    fix,
    make_df,
    reading,
    collect_tuples,
    write_folder,
)


def fleet(spark, seconds=range(0, 200, 10), vehicles="abcdef"):
    fixes = [
        fix(second, vehicle, speed=float(second + ord(vehicle)))
        for vehicle in vehicles
        for second in seconds
    ]
    return make_df(spark, "gps_log", fixes), make_df(spark, "can_log", [])


@pytest.mark.parametrize(
    "encoder",
    [TokenCountEncoder(), PhraseEncoder(), make_char_count_encoder()],
    ids=lambda encoder: encoder.name,
)
def test_embeddings_are_independent_of_batching(spark, setting, encoder):
    texts = make_df(
        spark,
        "text_repr STRING",
        zip(["max=80, min=20", None, "", "停車", "max=20, min=80", "word " * 5000]),
    )
    single_batch = embed(texts.coalesce(1), encoder).toArrow()
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    assert_same_rows(embed(texts, encoder), single_batch)
    vectors = single_batch["vector"].to_pylist()
    assert vectors[1] is None
    assert (vectors[0] != vectors[4]) == isinstance(encoder, PhraseEncoder)


def test_get_encoder_raises_instead_of_falling_back(monkeypatch):
    monkeypatch.setattr(importlib.util, "find_spec", lambda name: None)
    with pytest.raises(ImportError, match="sentence-transformers"):
        get_encoder("sentence-model")
    with pytest.raises(ValueError):
        get_encoder("guess")


def test_invalid_model_or_empty_input_does_not_overwrite_embeddings(spark, store):
    with pytest.raises(LookupError):
        indexing.embed_chunks(store, PhraseEncoder())
    indexing.build_chunks(store, *fleet(spark))
    assert indexing.embed_chunks(store, PhraseEncoder()) == 18
    before = store["chunk_embeddings"].snapshot()
    with pytest.raises(Exception, match="needs 384 numbers, not 100"):
        indexing.embed_chunks(store, make_char_count_encoder(size=100))
    indexing.build_chunks(store, *fleet(spark, seconds=[0]))
    assert indexing.embed_chunks(store, PhraseEncoder()) == 0
    assert store["chunk_embeddings"].snapshot() == before


def test_failed_chunk_build_leaves_both_tables_unchanged(spark, store, monkeypatch):
    indexing.build_chunks(store, *fleet(spark))
    monkeypatch.setattr(
        indexing.dataset, "chunk_rows", mock.Mock(side_effect=SimulatedCrash)
    )
    with pytest.raises(SimulatedCrash):
        indexing.build_chunks(store, *fleet(spark, vehicles="z"))
    assert (
        store["chunks/summaries"].read().count() == 18
        and store["chunks/rows"].read().count() == 108
    )


def test_chunk_tables_stay_consistent_after_crash_before_publish(spark, store):
    def get_vehicles_per_table():
        return [
            set(collect_tuples(store[name].read(), "vehicle_id"))
            for name in ("chunks/summaries", "chunks/rows")
        ]

    indexing.build_chunks(store, *fleet(spark, vehicles="a"))
    with crashing_before_publish("chunks/summaries"):
        indexing.build_chunks(store, *fleet(spark, vehicles="z"))
    assert get_vehicles_per_table() == [{("a",)}, {("a",)}]
    indexing.build_chunks(store, *fleet(spark, vehicles="z"))
    assert get_vehicles_per_table() == [{("z",)}, {("z",)}]


def test_chunk_skewed_by_duplicates_is_fully_written_by_multiple_tasks(
    spark, store, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    gps, can = fleet(spark, [0, 60], "a")
    duplicates = (
        gps.limit(1)
        .selectExpr("*", "explode(sequence(1, 120000))")
        .repartition(8)
        .select(gps.columns)
    )
    indexing.build_chunks(store, gps.union(duplicates), can)
    rows_per_file = [
        count
        for _, count in collect_tuples(
            store["chunks/rows"].read().groupBy(input_file_name()).count()
        )
    ]
    assert sum(rows_per_file) == 120_001 and len(rows_per_file) > 2


def test_invalid_chunk_files_are_quarantined_and_not_indexed(store, tmp_path):
    # The files are deliberately misnamed, truncated or empty.
    valid_bytes = to_parquet_bytes(speed=[1.0])
    files = {
        "chunk_1_old.parquet": valid_bytes,
        "chunk_2.parquet": valid_bytes[:50],
        "chunk_3.parquet": to_parquet_bytes(other=[]),
    }
    input_dir = write_folder(
        tmp_path / "in 100%",
        {**files, "chunk_4.parquet": b"", "a/b/file_id=7~chunk_5.parquet": b""},
    )
    assert indexing.embed_chunk_files(store, input_dir, PhraseEncoder()) == 0
    reasons = collect_tuples(
        store.quarantine("chunk_files").read(), "reason", "file_id"
    )
    assert reasons == [
        ("no_rows", None),
        ("stray_name", None),
        ("unreadable", 7),
        *[("unreadable", None)] * 2,
    ]
    assert not store["chunk_embeddings"].exists()


def test_resumed_build_skips_completed_work_and_publishes_no_partial_index(
    spark, store, tmp_path
):
    encode_log = tmp_path / "encoded.txt"
    encoder = make_char_count_encoder(journal=encode_log)
    logs = fleet(spark)
    assert not resumable.build_index(
        store, *logs, encoder, "first", shards=3, shards_per_run=1
    )
    with crashing_before_publish("chunk_embeddings"):
        resumable.build_index(store, *logs, encoder, "first")
    with pytest.raises(LookupError):
        serving.search_text(store, "speed", encoder=encoder)
    assert resumable.build_index(store, *logs, encoder, "first")
    completed_snapshot = store["chunk_embeddings"].snapshot()
    assert resumable.build_index(store, *logs, encoder, "first")
    assert (
        store["chunk_embeddings"].snapshot() == completed_snapshot
        and store["chunks/rows"].snapshot().version == 1
    )
    assert (
        len(encode_log.read_text().splitlines())
        == store["chunk_embeddings"].read().count()
        == 18
    )

    assert not resumable.build_index(
        store, *fleet(spark, vehicles="wxyz"), encoder, "second", shards_per_run=1
    )
    assert store["chunk_embeddings"].snapshot().folders == completed_snapshot.folders


def test_vector_refresh_encodes_only_changed_texts(spark, store, tmp_path):
    encode_log = tmp_path / "encoded.txt"
    encoder = make_char_count_encoder(journal=encode_log)
    refresh.refresh_vectors(
        store, describe_logs(*fleet(spark, [0, 60, 120, 180], "a")), encoder
    )
    updated_texts = describe_logs(*fleet(spark, [0, 61, 120], "a"))
    assert collect_tuples(refresh.refresh_vectors(store, updated_texts, encoder)) == [
        ("a", 0, "reused"),
        ("a", 1, "reencoded"),
        ("a", 2, "deleted"),
    ]
    before = store["chunk_embeddings"].snapshot()
    refresh.refresh_vectors(store, updated_texts, encoder)
    assert store["chunk_embeddings"].snapshot() == before
    assert len(encode_log.read_text().splitlines()) == 4
    assert_same_rows(
        store["chunk_embeddings"].read(),
        indexing.select_vector_columns(embed(updated_texts, encoder)),
    )
    with pytest.raises(ValueError, match="made by sentence-model:letters"):
        refresh.refresh_vectors(store, updated_texts, TokenCountEncoder())


def test_feature_refresh_skips_other_vehicles_and_earlier_days(spark, store):
    day = 86400
    initial_rows = [
        fix(second, vehicle, loaded=0)
        for vehicle in "ab"
        for second in (0, 60, 3 * day, 3 * day + 60)
    ]
    refresh.refresh_features(
        store, make_df(spark, "gps_log", initial_rows), make_df(spark, "can_log", [])
    )
    first_day_folder = store["chunk_features"].snapshot().folders[0]

    # The initial rows are modified only to verify that unaffected chunks are not recomputed.
    modified_rows = [(*row[:4], 99.0, *row[5:]) for row in initial_rows]
    gps = make_df(spark, "gps_log", [*modified_rows, fix(3 * day + 120, "a")])
    logs = gps, make_df(spark, "can_log", [reading(3 * day + 61, vehicle="a")])
    actual = collect_tuples(
        refresh.refresh_features(store, *logs),
        "vehicle_id",
        "chunk_id",
        "speed_mean",
        "can_rows",
    )
    assert actual == [
        *(("a", n, 30.0, 0) for n in range(3)),
        ("a", 3, 99.0, 1),
        *(("b", n, 30.0, 0) for n in range(3)),
    ]
    after = store["chunk_features"].snapshot()
    assert first_day_folder in after.folders
    refresh.refresh_features(store, *logs)
    assert store["chunk_features"].snapshot() == after


@pytest.mark.parametrize(
    "run",
    [
        refresh.refresh_stored_features,
        lambda store: refresh.refresh_features(store, *store.read_logs()),
    ],
)
def test_feature_refresh_processes_appended_rows_with_old_ingestion_time(
    spark, store, run
):
    store.declare()
    for vehicle, loaded in (("a", 500), ("b", 500), ("c", 0)):
        store["gps_log"].append(
            make_df(
                spark,
                "gps_log",
                [fix(second, vehicle, loaded=loaded) for second in (0, 60)],
            )
        )
        features = run(store)
    assert collect_tuples(features, "vehicle_id", "chunk_id") == [
        ("a", 0),
        ("b", 0),
        ("c", 0),
    ]


def test_failed_stage_stops_downstream_stages(store, tmp_path):
    with pytest.raises(FileNotFoundError):
        workflow.run_stages(
            store, write_folder(tmp_path / "in", {}), TokenCountEncoder()
        )
    assert store["gps_log"].exists() and not store["chunks/summaries"].exists()
    with pytest.raises(ValueError):
        workflow.run_stages(store, str(tmp_path), TokenCountEncoder(), ["serve"])
