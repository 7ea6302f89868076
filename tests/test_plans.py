"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest

from drivelake.logs import excerpts as log_excerpts
from drivelake.logs.excerpts import select_excerpts, parse_requests
from drivelake.queries import chunking, requests, searching, signals, tracks
from drivelake.sources.dataset import read_table
from tests.support import make_df, physical_plan

NATIVE_ONLY_QUERIES = [
    chunking.chunk_features,
    chunking.chunk_coverage,
    chunking.chunk_features_multiscale,
    chunking.describe_chunks,
    requests.query_can_log,
    tracks.geotag_can_readings,
    tracks.interpolate_gps,
    tracks.vehicle_stops,
    tracks.vehicle_encounters,
    tracks.speed_grid,
    signals.can_wide_filled,
    signals.can_clock_offset,
    signals.signal_gaps,
    signals.harsh_braking_events,
    signals.braking_hotspots,
]


@pytest.mark.parametrize("query", NATIVE_ONLY_QUERIES, ids=lambda query: query.__name__)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    spark, tiny_dir, setting, query
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    assert not re.findall(
        "Cartesian|NestedLoop|SinglePartition|Python|InArrow",
        physical_plan(query(spark, tiny_dir)),
    )


def test_chunking_scans_can_log_once_and_shuffles_only_aggregates(
    spark, tiny_dir, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = physical_plan(chunking.chunk_features(spark, tiny_dir))
    assert plan.count("can_log.parquet") == 1 and "loaded_at" not in plan
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", plan)
    assert shuffle_inputs and not any(
        re.search(r"\b(ts|value)#", columns) for columns in shuffle_inputs
    )


def test_log_requests_scan_only_required_days(spark, tiny_dir):
    requests_df = parse_requests(
        make_df(spark, "log_requests", [(1, "gps_log", None, "2024-01-01", None, 5)])
    )
    plan = physical_plan(
        select_excerpts(read_table(spark, tiny_dir, "gps_log"), "gps_log", requests_df)
    )
    (pushed_filters,) = re.findall(r"PushedFilters: .*", plan)
    assert (
        "GreaterThanOrEqual(ts" in pushed_filters
        and "LessThanOrEqual(ts" in pushed_filters
        and "IsNull" not in pushed_filters
    )


def test_log_request_pushes_down_vehicle_and_time_filters_to_every_scan(
    spark, tiny_dir, monkeypatch
):
    plans = []
    original_checkpointed = log_excerpts.checkpointed

    def capture_plan_and_checkpoint(df):
        plans.append(physical_plan(df))
        return original_checkpointed(df)

    monkeypatch.setattr(log_excerpts, "checkpointed", capture_plan_and_checkpoint)
    requests_df = parse_requests(
        make_df(
            spark,
            "log_requests",
            [(1, "can_log", "VH-000000", "2024-03-01", "2024-04-01", 5)],
        )
    )
    plans.append(
        physical_plan(
            select_excerpts(
                read_table(spark, tiny_dir, "can_log"), "can_log", requests_df
            )
        )
    )
    scans = re.findall(r"PushedFilters: .*", "".join(plans))
    expected_filters = (
        "EqualTo(vehicle_id,VH-000000)",
        "GreaterThanOrEqual(ts,2024-03-01",
        "LessThanOrEqual(ts,2024-04-01",
    )
    assert len(scans) == 2 and all(
        condition in scan for scan in scans for condition in expected_filters
    )
    assert "WindowGroupLimit" in plans[-1]


def test_search_does_not_shuffle_vectors(spark, tiny_dir):
    plan = physical_plan(searching.search_chunks(spark, tiny_dir))
    (shuffle_input,) = re.findall(r"\) Exchange\nInput.*", plan)
    assert "vector" not in shuffle_input and "WindowGroupLimit" in plan
