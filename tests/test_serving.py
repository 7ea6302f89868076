"""Tests for querying a store through the Python API and the CLI."""

import itertools
import json
import math

import pytest

from drivelake import cli
from drivelake.plans import serving
from drivelake.queries import requests, requests_sql
from drivelake.search.encoders import PhraseEncoder
from drivelake.sources.dataset import read_table
from drivelake.sources.store import Store
from tests.support import (
    at,
    connect_duckdb,
    fix,
    make_df,
    physical_plan,
    collect_tuples,
    write_folder,
)


@pytest.fixture(scope="module")
def filled(spark, tmp_path_factory) -> Store:
    """Build a store through the CLI from one synthetic drive of 11 chunks."""
    folder = tmp_path_factory.mktemp("served")
    files = {
        "vehicle_id=car/gps.csv": "lat,lon,speed\n"
        + "".join(f"35,139,{700 + n // 60}\n" for n in range(670)),
        "vehicle_id=car/can.csv": "steering,throttle,brake,speed\n" + "1,2,3,4\n" * 50,
    }
    upload_dir = write_folder(folder / "in", files)
    assert (
        cli.main(
            ["run", f"{folder}/store", upload_dir, "--encoder", "token-count"], spark
        )
        == 0
    )
    return Store(spark, f"{folder}/store")


@pytest.fixture
def run(spark, capsys):
    def run_cli(*arguments) -> list[dict]:
        capsys.readouterr()
        assert cli.main([str(argument) for argument in arguments], spark) == 0
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_cli


def test_table_counts(run, filled):
    counts = {
        line["table_name"]: line["row_count"] for line in run("init", filled.root)
    }
    assert counts == {"can_log": 200, "gps_log": 670, "chunk_embeddings": 11}


def test_chunks_are_listed_in_lexicographic_order(run, filled):
    chunks = run("chunks", filled.root)
    assert [line["chunk_id"] for line in chunks] == [0, 1, 10, *range(2, 10)]
    assert {line["chunk_count"] for line in chunks} == {11}


def test_preview_returns_fifty_rows_and_total_count(run, filled):
    rows = run("preview", filled.root, 1, "--vehicle", "car")
    assert [(row["position"], row["total_rows"]) for row in rows] == [
        (n, 60) for n in range(1, 51)
    ]
    assert (
        rows[0]["ts"] == "2024-01-01T00:01:00.000000"
        and rows[0]["can_speed_mean"] is None
    )


def test_unknown_chunks_are_reported(spark, filled):
    with pytest.raises(LookupError):
        serving.preview_chunk(filled, 999)
    requests_df = make_df(
        spark,
        "chunk_requests",
        [(1, "car", 0), (2, "car", 0), (3, "car", 11), (4, None, 0)],
    )
    assert collect_tuples(
        serving.preview_chunks(filled, requests_df).groupBy("request_id").count()
    ) == [(1, 50), (2, 50)]
    result = collect_tuples(
        filled.quarantine("chunk_requests").read(), "request_id", "reason"
    )
    assert result == [(3, "not_found"), (4, "not_found")]


def test_text_search_ranks_matching_chunk_first(run, filled):
    hits = run("search", filled.root, "Speed: max=704", "--top-k", 2)
    assert len(hits) == 2 and hits[0]["chunk_file"] == "chunk_4.parquet"
    assert hits[0]["similarity"] > hits[1]["similarity"]


def test_approximate_search_requires_up_to_date_cell_index(run, filled):
    search_args = ("search", filled.root, "Speed: max=704", "--top-k", 1)
    assert run("cells", filled.root) == [{"chunks": 11}]
    (exact,), (approximate,) = run(*search_args), run(*search_args, "--approximate")
    assert approximate == exact | {"similarity": pytest.approx(exact["similarity"])}
    run("embed", filled.root, "--encoder", "token-count")
    with pytest.raises(LookupError, match="cell index"):
        serving.search_text(filled, "fast", approximate=True)


@pytest.mark.parametrize(
    "arguments", [(None,), ("fast", 0), ("fast", 51), ("fast", 5, PhraseEncoder())]
)
def test_search_rejects_invalid_arguments_and_mismatched_encoder(filled, arguments):
    with pytest.raises(ValueError):
        serving.search_text(filled, *arguments)


def test_missing_or_empty_store_raises_lookup_error(store):
    for query_fn in (
        serving.list_chunks,
        serving.query_log,
        lambda missing_store: serving.search_text(missing_store, "fast"),
    ):
        with pytest.raises(LookupError):
            query_fn(store)
    store.declare()
    with pytest.raises(LookupError, match="No vectors"):
        serving.search_text(store, "fast")


def test_log_bounds_are_inclusive_and_filters_prevent_sql_injection(filled):
    df = serving.query_log(
        filled,
        vehicle_id="",
        start="2024-01-01T00:00:05+09:00",
        end="2024-01-01 00:00:10",
    )
    assert collect_tuples(df, "ts") == [(at(second),) for second in range(5, 11)]
    assert serving.query_log(filled).count() == 100
    assert serving.query_log(filled, end="2024-01-01").count() == 1
    assert serving.query_log(filled, vehicle_id="x' OR '1'='1").count() == 0


def test_log_query_pushes_down_filters_and_avoids_global_sort(filled):
    plan = physical_plan(
        serving.query_log(filled, "can_log", "car", "2024-01-01", "2024-01-02")
    )
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
    assert (
        "EqualTo(vehicle_id,car)" in plan
        and "GreaterThanOrEqual(ts" in plan
        and "PartitionFilters" in plan
    )


def test_readings_with_same_timestamp_have_deterministic_order(run, filled):
    result = [
        line["signal"]
        for line in run("logs", filled.root, "--table", "can_log", "--limit", 2)
    ]
    assert result == ["brake", "speed"]


@pytest.mark.parametrize(
    "option",
    [
        ("--limit", "0"),
        ("--limit", "10001"),
        ("--table", "chunk_embeddings"),
        ("--end", "soon"),
    ],
)
def test_malformed_log_requests_are_rejected(spark, filled, capsys, option):
    assert cli.main(["logs", filled.root, *option], spark) == 2
    assert option[1] in capsys.readouterr().err


def test_refresh_handles_appends_and_log_overwrite(spark, run, store):
    store.declare()
    store["gps_log"].append(make_df(spark, "gps_log", map(fix, [0, 60])))
    assert run("refresh", store.root) == [{"chunks": 1}]
    store["gps_log"].append(make_df(spark, "gps_log", map(fix, [120, 180])))
    assert run("refresh", store.root) == [{"chunks": 3}]
    store["gps_log"].replace(make_df(spark, "gps_log", [fix(0, "van"), fix(60, "van")]))
    assert run("refresh", store.root) == [{"chunks": 1}]


def test_cli_erases_vehicle_and_exports_documents(spark, run, store, tmp_path):
    store.declare()
    store["gps_log"].append(
        make_df(
            spark,
            "gps_log",
            [fix(n, vehicle) for vehicle in ("car", "van") for n in (0, 60)],
        )
    )
    make_df(spark, "chunk_requests", [(7, "van", 0)]).write.parquet(f"{tmp_path}/asked")
    run("chunk", store.root)
    assert run("erase", store.root, "car") == []
    assert run("export", store.root, "catalog", tmp_path / "a") == [
        {"vehicle_id": "van", "chunk_count": 1}
    ]
    (preview,) = run(
        "export", store.root, "chunk", tmp_path / "b", "--requests", tmp_path / "asked"
    )
    assert preview["total_rows"] == 1 and (tmp_path / "b" / "7.json").exists()


def test_cli_runs_streaming_ingest(spark, run, store, tmp_path):
    folder = write_folder(tmp_path / "in", {"gps.csv": "lat\n1\n2\n"})
    assert run("stream", store.root, "ingest", folder) == []
    assert store["gps_log"].read().count() == 2
    assert cli.main(["stream", store.root, "features", folder], spark) == 2


def test_json_export_matches_reference_rows(spark, awkward_dir):
    def to_json_value(value):
        if isinstance(value, float) and not math.isfinite(value):
            return None
        return (
            value.isoformat(timespec="microseconds")
            if hasattr(value, "isoformat")
            else value
        )

    connection = connect_duckdb(awkward_dir)
    accepted_sql = f"""SELECT request_id, coalesce(log_name, 'gps_log') FROM ({requests_sql.REQUEST_OUTCOMES_SQL})
                   JOIN log_requests USING (request_id) WHERE kind = 'log' AND outcome = 'ok'"""
    expected = {
        request_id: {"table": log, "count": 0, "data": []}
        for request_id, log in connection.sql(accepted_sql).fetchall()
    }
    for statement in (
        requests_sql.EARLIEST_FIXES_SQL,
        requests_sql.EARLIEST_READINGS_SQL,
    ):
        table = connection.sql(statement).to_arrow_table()
        for request_id, rows in itertools.groupby(
            collect_tuples(table), lambda row: row[0]
        ):
            data = [
                dict(zip(table.column_names[2:], map(to_json_value, row[2:])))
                for row in rows
            ]
            expected[request_id].update(count=len(data), data=data)

    documents = collect_tuples(requests.export_log_json(spark, awkward_dir))
    assert {
        request_id: json.loads(body) for request_id, _, _, body in documents
    } == expected
    assert [row[:3] for row in documents] == sorted(
        (request_id, body["table"], body["count"])
        for request_id, body in expected.items()
    )
