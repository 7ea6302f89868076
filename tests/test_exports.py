"""Check that exported JSON documents match the results of the corresponding table queries."""

import json
import math
from collections import defaultdict
from datetime import datetime
from unittest import mock

import pytest
from pyspark.sql.functions import expr

from drivelake.plans import exports, indexing
from drivelake.queries import chunking, requests, searching
from drivelake.sources import files
from tests.support import (
    SimulatedCrash,
    connect_duckdb,
    fix,
    make_df,
    reading,
    collect_tuples,
)


def parse_strict_json(body: str):
    return json.loads(body, parse_constant=pytest.fail)


def to_json_record(record: dict) -> dict:
    def to_json_value(value):
        if isinstance(value, datetime):
            return value.isoformat(timespec="microseconds")
        return None if isinstance(value, float) and not math.isfinite(value) else value

    return {name: to_json_value(value) for name, value in record.items()}


def test_preview_includes_all_chunk_signals_in_first_seen_order(spark, store, tmp_path):
    gps = make_df(
        spark,
        "gps_log",
        [fix(n / 2, "a/'車", speed=math.nan) for n in (*range(121), 240)],
    )
    signals = [
        (2, "brake", 1.0),
        (1, "speed", 2.0),
        (3, "speed", 4.0),
        (1, 'Sp"eed', math.inf),
        (0, None, 1.0),
    ]
    indexing.build_chunks(
        store,
        gps,
        make_df(spark, "can_log", [reading(*row, vehicle="a/'車") for row in signals]),
    )
    requests_df = make_df(
        spark,
        "chunk_requests",
        [(1, "a/'車", 0), (-2, "a/'車", 1), (3, "a/'車", 2), (4, None, 0)],
    )
    gps_only, with_can = collect_tuples(
        exports.export_previews(store, requests_df, f"{tmp_path}/out")
    )
    assert (gps_only[:5], with_can[:5]) == (
        (-2, "a/'車", 1, 1, 0),
        (1, "a/'車", 0, 120, 3),
    )
    assert collect_tuples(store.quarantine("chunk_requests").read(), "request_id") == [
        (3,),
        (4,),
    ]
    assert (tmp_path / "out" / "1.json").read_text(encoding="utf-8") == with_can[5]

    document = parse_strict_json(with_can[5])
    fields = {
        "ts": "2024-01-01T00:00:00.500000",
        "vehicle_id": "a/'車",
        "lat": 35,
        "lon": 139,
        "speed": None,
    }
    fields |= {
        "heading": 90,
        "sec": 1_704_067_200,
        "speed_mean": None,
        "speed_std": None,
    }
    fields |= {"lat_range": 0, "lon_range": 0}
    for signal, values in {
        'Sp"eed': [None] * 4,
        "speed": [3, math.sqrt(2), 4, 2],
        "brake": [1, None, 1, 1],
    }.items():
        fields |= {
            f"can_{signal}_{name}": value
            for name, value in zip(("mean", "std", "max", "min"), values)
        }
    assert (document["columns"], len(document["data"]), document["data"][1]) == (
        list(fields),
        50,
        fields,
    )
    assert (
        list(parse_strict_json(gps_only[5])["data"][0])
        == parse_strict_json(gps_only[5])["columns"]
        == list(fields)[:11]
    )


def test_exports_one_document_per_previewed_request(spark, awkward_dir):
    columns = ("request_id", "vehicle_id", "chunk_id", "total_rows")
    expected = chunking.preview_chunks(spark, awkward_dir).filter("position = 1")
    assert collect_tuples(
        requests.export_preview_json(spark, awkward_dir), *columns
    ) == collect_tuples(expected, *columns)


def test_search_documents_contain_ranked_hits(spark, awkward_dir):
    search_requests = (
        connect_duckdb(awkward_dir)
        .sql("SELECT request_id, q, coalesce(top_k, 5) FROM search_requests")
        .fetchall()
    )
    hits = defaultdict(list)
    for hit in (
        searching.search_chunks(spark, awkward_dir)
        .toArrow()
        .sort_by("rank")
        .drop_columns("rank")
        .to_pylist()
    ):
        hits[hit.pop("request_id")].append(to_json_record(hit))
    expected = [
        (
            request_id,
            top_k,
            len(hits[request_id]),
            {"query": text, "top_k": top_k, "results": hits[request_id]},
        )
        for request_id, text, top_k in sorted(search_requests)
        if text is not None and request_id in hits
    ]
    assert expected == [
        (*row[:3], parse_strict_json(row[3]))
        for row in collect_tuples(requests.export_search_json(spark, awkward_dir))
    ]


def test_catalog_documents_list_all_chunk_files_in_lexicographic_order(
    spark, awkward_dir
):
    names_by_vehicle = defaultdict(list)
    for vehicle, name in collect_tuples(
        chunking.list_chunks(spark, awkward_dir), "vehicle_id", "chunk_file"
    ):
        names_by_vehicle[vehicle].append(name)
    expected = [
        (vehicle, len(names), {"count": len(names), "chunks": names})
        for vehicle, names in names_by_vehicle.items()
    ]
    assert expected == [
        (*row[:2], parse_strict_json(row[2]))
        for row in collect_tuples(requests.export_catalog_json(spark, awkward_dir))
    ]


def test_export_raises_on_missing_dataset_or_empty_index(spark, store, tmp_path):
    with pytest.raises(LookupError):
        exports.export_catalogs(store, f"{tmp_path}/a")
    requests_df = make_df(spark, "search_requests", [])
    index = make_df(spark, "chunk_vectors", [])
    with pytest.raises(LookupError):
        exports.export_searches(store, requests_df, index, f"{tmp_path}/b")


def test_interrupted_export_publishes_nothing_and_can_be_retried(
    spark, store, tmp_path
):
    gps = make_df(
        spark,
        "gps_log",
        [fix(second, vehicle) for vehicle in "abc" for second in (0, 60)],
    )
    indexing.build_chunks(store, gps, make_df(spark, "can_log", []))
    # Simulate a killed application, which neither publishes nor cleans up its staged files.
    crash_patch = mock.patch.multiple(
        files.Folder, publish=mock.Mock(side_effect=SimulatedCrash), remove=mock.Mock()
    )
    with crash_patch, pytest.raises(SimulatedCrash):
        exports.export_catalogs(store, f"{tmp_path}/out")
    assert (
        not (tmp_path / "out").exists() and len(list(tmp_path.glob(".*/*/*.json"))) == 3
    )
    assert exports.export_catalogs(store, f"{tmp_path}/out").count() == 3
    assert parse_strict_json((tmp_path / "out" / "_SUCCESS").read_text()) == {
        "files": 3
    }
    with pytest.raises(FileExistsError):
        exports.export_catalogs(store, f"{tmp_path}/out")


@pytest.mark.parametrize(
    ("name", "error"),
    [
        ("IF(id = 39, raise_error('lost'), string(id))", "lost"),
        ("string(id % 39)", "share a name"),
    ],
)
def test_publishes_nothing_on_task_failure_or_file_name_collision(
    spark, tmp_path, name, error
):
    df = spark.range(40, numPartitions=4).selectExpr("id", "'{}' AS content")
    with pytest.raises(Exception, match=error):
        files.publish_files(df, f"{tmp_path}/out", expr(name))
    assert not (tmp_path / "out").exists()
    files.publish_files(df.limit(0), f"{tmp_path}/out", expr("string(id)"))
    assert [file.name for file in (tmp_path / "out").glob("[!.]*")] == ["_SUCCESS"]
