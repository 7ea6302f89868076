"""Compare the operators with brute-force reference implementations on skewed data."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from drivelake.operators import ordering, timeline
from drivelake.operators.components import label_touching_cells
from drivelake.operators.kmeans import fit_clusters
from drivelake.operators.lookup import BROADCAST_SETTING, Lookup
from drivelake.operators.multiset import except_rows
from drivelake.operators.neighbours import Ranking, nearest, score_in_cells
from tests.support import assert_same_rows, at, make_df, physical_plan, collect_tuples


@pytest.fixture
def skewed(spark):
    return spark.range(0, 3000, numPartitions=12).selectExpr(
        "IF(id % 10 < 7, 'hot', string(id % 50)) AS key",
        "id",
        "double(pmod(hash(id), 400)) / 8 - 20 AS value",
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_above_broadcast_threshold_matches_plain_join(skewed, setting, how):
    lookup_df = (
        skewed.groupBy("key").agg(F.max("value").alias("top")).filter("key != '7'")
    )
    assert "BroadcastHashJoin" in physical_plan(
        Lookup(lookup_df, ["key"]).join(skewed, how)
    )
    setting(BROADCAST_SETTING, 100)
    salted_df = Lookup(lookup_df, ["key"]).join(skewed, how)
    assert "Broadcast" not in physical_plan(salted_df)
    assert_same_rows(salted_df, skewed.join(lookup_df, "key", how))


@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_left_lookup_keeps_rows_failing_join_condition(skewed, setting, limit):
    setting(BROADCAST_SETTING, limit)
    lookup_df = skewed.groupBy("key").agg(avg("value").alias("usual"))
    expected_df = skewed.join(lookup_df, "key").withColumn(
        "usual", expr("IF(value > usual, usual, NULL)")
    )
    assert_same_rows(
        Lookup(lookup_df, ["key"]).join(skewed, "left", expr("value > usual")),
        expected_df,
    )


def test_salting_spreads_hot_key_across_partitions(skewed, setting):
    setting(BROADCAST_SETTING, 0)
    setting("spark.sql.adaptive.enabled", False)
    joined_df = Lookup(skewed.select("key").distinct(), ["key"]).join(skewed)
    assert (
        joined_df.select("key", spark_partition_id())
        .distinct()
        .filter("key = 'hot'")
        .count()
        >= 4
    )


def test_row_number_and_running_max_match_window_functions(skewed):
    window = Window.partitionBy("key").orderBy("id")
    block = expr("id div 97")
    assert_same_rows(
        ordering.number_rows(skewed, ["key"], "id", block, "n", 1),
        skewed.withColumn("n", row_number().over(window)),
    )
    preceding_max = F.max("value").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_same_rows(
        ordering.with_preceding_max(skewed, ["key"], "id", block, "value", "top"),
        skewed.withColumn("top", preceding_max),
    )


def test_only_small_groups_are_sorted_without_blocks(skewed):
    small_df, large_df = (
        ordering.number_rows(
            skewed, ["key"], "id", expr("id div 97"), "n", largest_group=size
        )
        for size in (3000, ordering.MAX_ROWS_SORTED_WHOLE + 1)
    )
    assert "_block" in physical_plan(large_df) and "_block" not in physical_plan(
        small_df
    )
    assert_same_rows(small_df, large_df)


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_n_per_group(skewed, limit):
    ranked_df = skewed.withColumn(
        "rank", row_number().over(Window.partitionBy("key").orderBy("value", "id"))
    )
    assert_same_rows(
        ordering.top_n_per_group(skewed, ["key"], ["value", "id"], limit),
        ranked_df.filter(col("rank") <= limit),
    )


@pytest.mark.parametrize("bin_width", [0.01, 3, 1000])
def test_percentiles_match_numpy(skewed, bin_width):
    quantiles = {"low": 0.0, "middle": 0.5, "high": 0.99, "top": 1.0}
    groups = itertools.groupby(
        collect_tuples(skewed, "key", "value"), lambda row: row[0]
    )
    expected = {
        key: np.quantile([value for _, value in rows], list(quantiles.values()))
        for key, rows in groups
    }
    actual = collect_tuples(
        ordering.exact_percentiles(skewed, ["key"], "value", quantiles, bin_width)
    )
    assert {key: pytest.approx(values) for key, *values in actual} == {
        key: list(values) for key, values in expected.items()
    }


def test_except_rows_preserves_duplicates(skewed):
    left_df = skewed.select("key")
    right_df = skewed.filter("id < 40 OR key = '9'").select("key")
    assert_same_rows(
        except_rows(left_df, right_df, copies_at_once=7), left_df.exceptAll(right_df)
    )


def series(seed: int) -> list[tuple[float, int]]:
    """Generate (second, state) points with hours-long runs and gaps at and above the 600-second limit."""
    rng = random.Random(seed)
    second = 0.0
    state = 0
    points = []
    for _ in range(1500):
        second += rng.choices([0.5, 200, 600, 600.5, 20_000], [30, 50, 15, 3, 1])[0]
        state ^= rng.random() < 0.06
        points.append((second, state))
    return points


@pytest.mark.parametrize("state", [None, "state"])
def test_runs_are_merged_across_blocks(spark, state):
    points, runs = series(1), []
    for previous, point in zip([None, *points], points):
        if (
            previous is None
            or point[0] - previous[0] > 600
            or (state and point[1] != previous[1])
        ):
            runs.append([])
        runs[-1].append(point[0])
    df = make_df(
        spark,
        "key INT, ts TIMESTAMP_NTZ, second DOUBLE, state INT",
        [(0, at(s), s, flag) for s, flag in points],
    )
    measures = {
        "size": (lit(1), F.sum),
        "first": (col("second"), timeline.at_start),
        "last": (col("second"), timeline.at_end),
    }
    runs_df = timeline.find_runs(df, ["key"], 600, measures, state)
    assert collect_tuples(runs_df, "start_ts", "end_ts", *measures) == [
        (at(r[0]), at(r[-1]), len(r), r[0], r[-1]) for r in runs
    ]


def test_previous_and_next_rows_are_found_across_any_gap(spark):
    timestamps = [at(second) for second, _ in series(2)]
    neighbours_df = timeline.with_neighbours(
        make_df(spark, "ts TIMESTAMP_NTZ, key INT", [(ts, 0) for ts in timestamps]),
        ["key"],
        struct("ts"),
    )
    actual_df = neighbours_df.selectExpr(
        "ts", "previous.ts AS before", "following.ts AS after"
    )
    assert collect_tuples(actual_df) == list(
        zip(timestamps, [None, *timestamps], [*timestamps[1:], None])
    )


def test_broadcast_and_tiled_knn_match_brute_force(spark):
    rng = np.random.default_rng(0)
    candidate_vectors = rng.normal(size=(40, 6)).astype(np.float32)[
        np.minimum(rng.integers(0, 60, 200), 39)
    ]
    query_vectors = np.vstack(
        [rng.normal(size=(29, 6)), candidate_vectors.max(axis=0)]
    ).astype(np.float32)
    queries_df = make_df(
        spark,
        "query_id BIGINT, top_k INT, query_vector ARRAY<FLOAT>",
        [(i, i + 1, v) for i, v in enumerate(query_vectors)],
    )
    candidates_df = make_df(
        spark, "id BIGINT, vector ARRAY<FLOAT>", enumerate(candidate_vectors)
    ).repartition(5)
    cosines = (
        query_vectors.astype(float)
        @ candidate_vectors.T
        / np.linalg.norm(candidate_vectors.astype(float), axis=1)
    ).round(9)
    expected = [
        (i, rank + 1, j)
        for i, row in enumerate(cosines)
        for rank, j in enumerate(np.argsort(-row, stable=True)[: i + 1])
    ]

    ranking = Ranking(["id"])
    tiled_scores_df = score_in_cells(
        queries_df.selectExpr("*", "array(0L) AS cells"),
        candidates_df.selectExpr("*", "0L AS cell"),
        ranking,
        16,
    )
    for hits_df in (
        nearest(queries_df, candidates_df, ranking),
        nearest(queries_df, candidates_df, ranking, max_broadcast=5),
        ranking.rank(tiled_scores_df),
    ):
        assert collect_tuples(hits_df, "query_id", "rank", "id") == expected


def test_connected_components_span_tile_borders_and_antimeridian(spark):
    width, rng = 100_000, random.Random(3)
    cells = {(60_000 + step, 60_000 + step) for step in range(7000)} | {
        (5, 0),
        (6, width - 1),
        (8, 0),
    }
    cells |= {
        (rng.randrange(1000, 1050), rng.randrange(16_360, 16_410)) for _ in range(1100)
    }
    expected = {}
    for origin in sorted(cells):
        frontier = [origin]
        while frontier:
            row, column = cell = frontier.pop()
            if cell in cells and cell not in expected:
                expected[cell] = origin
                frontier += [
                    (row + d_row, (column + d_col) % width)
                    for d_row in (-1, 0, 1)
                    for d_col in (-1, 0, 1)
                ]
    labelled_df = label_touching_cells(
        make_df(
            spark, "cell BIGINT", [(row * width + column,) for row, column in cells]
        ),
        width,
    )
    assert {
        divmod(cell, width): divmod(label, width)
        for cell, label in collect_tuples(labelled_df, "cell", "label")
    } == expected


def test_kmeans_finds_clusters_of_one_or_two_rows(spark):
    points = [[0.0, 0.0]] * 2000 + [[5.0, 0.0], [0.0, 7.0], [0.0, 7.0]]
    df = make_df(spark, "point ARRAY<DOUBLE>", zip(points))
    assigned_df = fit_clusters(df, "point", 5).assign(df)
    result = collect_tuples(
        assigned_df.groupBy("cluster", "distance").count(), "count", "distance"
    )
    assert result == [(1, 0.0), (2, 0.0), (2000, 0.0)]


def test_kmeans_converges_on_uniform_data(spark):
    points = np.random.default_rng(1).uniform(size=(3000, 2))
    df = make_df(spark, "point ARRAY<DOUBLE>", zip(points))
    assignments = fit_clusters(df, "point", 4).assign(df).toArrow()
    labels = assignments["cluster"].to_numpy()
    distances = np.linalg.norm(
        points[:, None] - [points[labels == label].mean(axis=0) for label in range(4)],
        axis=2,
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.995
    assert assignments["distance"].to_numpy() == pytest.approx(
        distances[np.arange(3000), labels]
    )
