import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from drivelake.chunks.features import build_chunk_summaries
from drivelake.chunks.grid import ChunkGrid
from drivelake.learning import chunk_space, vector_space
from drivelake.learning.scenes import build_scene_examples
from drivelake.operators import kmeans
from drivelake.plans.scenes import train_scene_model, load_scene_model
from drivelake.queries import chunking_sql, learning
from drivelake.sources.dataset import read_logs, read_table
from tests.awkward_data import write_dataset
from tests.support import (
    assert_same_rows,
    at,
    connect_duckdb,
    fix,
    make_df,
    reading,
    collect_tuples,
    unit_vectors,
)

FEATURES_SCHEMA = "vehicle_id STRING, chunk_id INT, " + ", ".join(
    f"{name} DOUBLE" for name in chunk_space.FEATURES
)
INDEX_SCHEMA = "chunk_id BIGINT, vector ARRAY<FLOAT>"


def load_archive_vectors(data_dir: str) -> tuple[np.ndarray, np.ndarray]:
    return unit_vectors(
        pq.read_table(f"{data_dir}/chunk_vectors.parquet").sort_by("chunk_id"),
        "chunk_id",
        "vector",
    )


def load_complete_features(data_dir: str) -> np.ndarray:
    finite_filter = " AND ".join(f"isfinite({name})" for name in chunk_space.FEATURES)
    query = f"""SELECT {", ".join(chunk_space.FEATURES)} FROM ({chunking_sql.CHUNK_FEATURES_SQL})
                    WHERE {finite_filter} ORDER BY vehicle_id, chunk_id"""
    return np.array(connect_duckdb(data_dir).sql(query).fetchall())


def distances_to_centroids(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.linalg.norm(
        points[:, None]
        - [points[labels == label].mean(axis=0) for label in np.unique(labels)],
        axis=2,
    )


def assert_good_clustering(points: np.ndarray, actual, k: int) -> None:
    """Assert correct distances, converged assignments, and a cost within 10% of the best of 20 k-means runs."""
    labels = actual["cluster"].to_numpy()
    rng = np.random.default_rng(0)
    costs = []
    distances = distances_to_centroids(points, labels)
    assert (
        set(labels) == set(range(k))
        and (distances.argmin(axis=1) == labels).mean() >= 0.99
    )
    assert actual["distance"].to_numpy() == pytest.approx(
        distances[np.arange(len(points)), labels], abs=1e-9
    )
    for _ in range(20):
        trial_distances = np.linalg.norm(
            points[:, None] - rng.choice(points, k, replace=False), axis=2
        )
        for _ in range(15):
            trial_distances = distances_to_centroids(
                points, trial_distances.argmin(axis=1)
            )
        costs.append(np.square(trial_distances.min(axis=1)).sum())
    assert np.square(actual["distance"]).sum() <= 1.1 * min(costs)


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_cluster_chunk_vectors(spark, request, data):
    ids, points = load_archive_vectors(request.getfixturevalue(data))
    actual = (
        learning.cluster_chunk_vectors(spark, request.getfixturevalue(data))
        .toPandas()
        .sort_values("chunk_id")
    )
    assert actual.chunk_id.tolist() == ids.tolist()
    assert_good_clustering(points, actual, 8)
    assert actual.cluster.unique().tolist() == list(range(8))
    min_distances = actual.groupby("cluster").distance.min()
    assert (
        actual[actual.typical].sort_values("cluster").distance.tolist()
        == min_distances.tolist()
    )


def test_rare_extreme_outliers_form_their_own_cluster(spark):
    rng = np.random.default_rng(0)
    true_labels = np.append(rng.integers(4, size=99_985), [4] * 15)
    features = np.eye(5)[true_labels] + rng.normal(0, 0.05, (len(true_labels), 5))
    features[true_labels == 4, 4] = 655.35
    columns = {
        "vehicle_id": ["car"] * len(true_labels),
        "chunk_id": np.arange(len(true_labels), dtype=np.int32),
    }
    df = spark.createDataFrame(
        pa.table(columns | dict(zip(chunk_space.FEATURES, features.T)))
    )
    actual = chunk_space.discover_scenes(df).toArrow()
    points = (features - features.mean(axis=0)) / features.std(axis=0, ddof=1)
    ground_truth_cost = np.square(
        distances_to_centroids(points, true_labels).min(axis=1)
    ).sum()
    assert np.square(actual["distance"]).sum() <= 1.01 * ground_truth_cost


def test_kmeans_selects_restart_by_final_cost_not_initial_cost(spark, monkeypatch):
    local_optimum_seeds = np.array([[0.0], [16.0]])
    global_optimum_seeds = np.array([[26.0], [30.0]])
    restart_seeds = iter(
        [local_optimum_seeds] * (kmeans.RESTARTS - 1) + [global_optimum_seeds]
    )
    monkeypatch.setattr(kmeans, "_spread_seeds", lambda *_: next(restart_seeds))
    df = make_df(
        spark,
        "point ARRAY<DOUBLE>",
        [([value],) for value in [0.0, 10.0, 22.0] * 10 + [30.0]],
    )
    assert kmeans.fit_clusters(df, "point", 2).means.ravel() == pytest.approx(
        [5, 250 / 11]
    )


def test_kmeans_raises_if_not_converged(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="settled"):
        kmeans.fit_clusters(
            make_df(spark, "point ARRAY<DOUBLE>", [([float(n)],) for n in range(9)]),
            "point",
            2,
        )


def test_two_directions_yield_two_clusters_and_two_vectors_yield_no_projection(spark):
    index = make_df(
        spark,
        INDEX_SCHEMA,
        [(3, [1.0] * 384), (1, [-1.0] * 384), (2, [2.0] * 384), (0, None)],
    )
    assert collect_tuples(
        vector_space.cluster_vectors(index), "chunk_id", "cluster"
    ) == [(1, 0), (2, 1), (3, 1)]
    assert vector_space.project_vectors(index.where("chunk_id < 3")).count() == 0


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_pca_projection_matches_numpy_svd(spark, request, data):
    ids, points = load_archive_vectors(request.getfixturevalue(data))
    centred = points - points.mean(axis=0)
    axes = [
        axis * np.sign(max(axis, key=abs))
        for axis in np.linalg.svd(centred, full_matrices=False)[2][:2]
    ]
    actual = np.array(
        collect_tuples(
            learning.project_chunk_vectors(spark, request.getfixturevalue(data))
        )
    )
    assert actual == pytest.approx(
        np.column_stack([ids, centred @ np.transpose(axes)]), abs=1e-8
    )


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_discover_scenes(spark, request, data):
    data_dir = request.getfixturevalue(data)
    features = load_complete_features(data_dir)
    actual = (
        learning.discover_scenes(spark, data_dir)
        .toPandas()
        .sort_values(["vehicle_id", "chunk_id"])
    )
    assert_good_clustering(
        (features - features.mean(axis=0)) / features.std(axis=0, ddof=1), actual, 5
    )
    assert actual.groupby("cluster").speed_mean.mean().is_monotonic_increasing


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_anomaly_scores_match_squared_mahalanobis_distances(spark, request, data):
    features = load_complete_features(request.getfixturevalue(data))
    centred = features - features.mean(axis=0)
    scores = np.einsum(
        "ij,jk,ik->i", centred, np.linalg.inv(np.cov(features.T)), centred
    )
    actual = collect_tuples(
        learning.anomalous_chunks(spark, request.getfixturevalue(data))
    )
    assert [row[2:] for row in actual] == [
        (pytest.approx(score), score > 20.515) for score in scores
    ]


@pytest.mark.parametrize(
    "rows, last",
    [
        (5, lambda row: row[4]),
        (40, lambda row: 0.1),
        (40, lambda row: row[0] - 3 * row[1]),
    ],
)
def test_anomaly_scores_are_null_for_singular_covariance(spark, rows, last):
    values = np.random.default_rng(0).normal(size=(rows, 5))
    features = make_df(
        spark,
        FEATURES_SCHEMA,
        [("car", n, *row[:4], last(row)) for n, row in enumerate(values)],
    )
    assert (
        collect_tuples(
            chunk_space.compute_anomaly_scores(features), "score", "anomalous"
        )
        == [(None, None)] * rows
    )


def test_chunk_is_assigned_latest_label_covering_its_midpoint(spark, awkward_dir):
    expected = connect_duckdb(awkward_dir).sql(f"""
        WITH {chunking_sql.chunked()}
        SELECT c.vehicle_id, chunk_id, arg_max(scene, label_id) AS label,
               label IS NOT NULL AND window_start < epoch(DATE '2024-03-20') AS used_for_training
        FROM chunks c LEFT JOIN scene_labels l
        ON c.vehicle_id = l.vehicle_id AND epoch(start_ts) <= window_start + 30 AND window_start + 30 < epoch(end_ts)
        GROUP BY c.vehicle_id, chunk_id, window_start""")
    actual = learning.classify_scenes(spark, awkward_dir).toArrow()
    assert_same_rows(actual.drop_columns("predicted"), expected.to_arrow_table())
    assert set(actual["predicted"].to_pylist()) <= {"urban", "idle"}


def test_identical_chunks_yield_one_cluster_and_majority_class_predictions(
    spark, tmp_path
):
    seconds = range(0, 400, 20)
    tables = {
        "gps_log": [fix(second, speed=0.1) for second in seconds],
        "can_log": [
            reading(second, signal, 0.1)
            for second in seconds
            for signal in ("steering", "throttle", "brake")
        ],
        "scene_labels": [
            (1, "car", at(0), at(60), "idle"),
            (2, "car", at(60), at(200), "urban"),
        ],
    }
    data_dir = write_dataset(tmp_path, tables)
    assert (
        collect_tuples(learning.discover_scenes(spark, data_dir), "cluster", "distance")
        == [(0, 0.0)] * 6
    )
    assert (
        collect_tuples(learning.classify_scenes(spark, data_dir), "predicted")
        == [("urban",)] * 6
    )


def test_predictions_are_null_without_training_labels(spark, tiny_dir):
    assert set(
        collect_tuples(
            learning.classify_scenes(spark, tiny_dir, train_before="1900-01-01"),
            "predicted",
        )
    ) == {(None,)}


def test_scene_model_beats_majority_baseline_on_holdout_and_can_be_reloaded(
    spark, store, large_dir
):
    (gps, can), labels = read_logs(spark, large_dir), read_table(
        spark, large_dir, "scene_labels"
    )
    summaries = store.save(
        "summaries", build_chunk_summaries(ChunkGrid.of(gps), gps, can)
    )
    predictions = train_scene_model(store, summaries, labels, "2024-03-20")
    chunks = predictions.toPandas()
    holdout = chunks[chunks.label.notna() & ~chunks.used_for_training]
    majority_class = chunks[chunks.used_for_training].label.mode()[0]
    assert chunks.predicted.notna().all() and len(holdout) > 300
    assert (holdout.predicted != holdout.label).sum() <= 0.5 * (
        holdout.label != majority_class
    ).sum()
    assert store["scene_report"].note("accuracy") == pytest.approx(
        (holdout.predicted == holdout.label).mean()
    )

    reloaded_predictions = load_scene_model(store).predict(
        build_scene_examples(summaries, labels.limit(0))
    )
    assert collect_tuples(
        reloaded_predictions, "vehicle_id", "chunk_id", "predicted"
    ) == collect_tuples(predictions, "vehicle_id", "chunk_id", "predicted")
