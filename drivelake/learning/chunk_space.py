"""Clustering and anomaly detection on five chunk features. Chunks with a missing feature are excluded."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr

from drivelake.operators.kmeans import fit_clusters, renumber_clusters
from drivelake.session import checkpointed

FEATURES = (
    "speed_mean",
    "speed_std",
    "can_steering_std",
    "can_throttle_mean",
    "can_brake_mean",
)

# The 99.9th percentile of the chi-squared distribution with five degrees of freedom.
ANOMALY_THRESHOLD = 20.515

_EPSILON = 1e-12


def _standardise(features_df: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Return chunks with all-finite features, standardised into ``point``, and the covariance matrix of ``point``."""
    all_finite = " AND ".join(f"abs({name}) < double('inf')" for name in FEATURES)
    chunks_df = checkpointed(
        features_df.filter(all_finite).select("vehicle_id", "chunk_id", *FEATURES)
    )
    aggregates = [f"avg({name})" for name in FEATURES] + [
        f"covar_samp({a}, {b})" for a in FEATURES for b in FEATURES
    ]
    moments = np.nan_to_num(
        np.array(chunks_df.selectExpr(*aggregates).first(), float)
    ).reshape(-1, len(FEATURES))
    mean, covariance = moments[0], moments[1:]
    stddev = np.sqrt(np.diag(covariance))
    scale = np.divide(
        1, stddev, out=np.zeros_like(mean), where=stddev > _EPSILON * np.abs(mean)
    )
    point_sql = ", ".join(
        f"({name} - {centre}D) * {factor}D"
        for name, centre, factor in zip(FEATURES, mean, scale)
    )
    return chunks_df.withColumn(
        "point", expr(f"array({point_sql})")
    ), covariance * np.outer(scale, scale)


def discover_scenes(features_df: DataFrame, k: int = 5) -> DataFrame:
    """Cluster chunks into ``k`` scenes with k-means, numbered in ascending order of average speed."""
    points_df, _ = _standardise(features_df)
    assigned_df = checkpointed(fit_clusters(points_df, "point", k).assign(points_df))
    cluster_speeds = (
        assigned_df.groupBy("cluster").agg(avg("speed_mean").alias("order")).collect()
    )
    return renumber_clusters(assigned_df, cluster_speeds).select(
        "vehicle_id", "chunk_id", "speed_mean", "cluster", "distance"
    )


def compute_anomaly_scores(features_df: DataFrame) -> DataFrame:
    """Score each chunk by its squared Mahalanobis distance from the fleet mean; null if the covariance is singular."""
    points_df, covariance = _standardise(features_df)
    score_sql = "CAST(NULL AS DOUBLE)"
    if np.linalg.eigvalsh(covariance).min() > _EPSILON:
        weights = np.ndenumerate(np.linalg.inv(covariance))
        score_sql = " + ".join(
            f"point[{i}] * point[{j}] * {weight}D" for (i, j), weight in weights
        )
    scored_df = points_df.selectExpr("vehicle_id", "chunk_id", f"{score_sql} AS score")
    return scored_df.withColumn("anomalous", col("score") > ANOMALY_THRESHOLD)
