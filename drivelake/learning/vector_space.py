"""Clustering and PCA of the stored vectors. Invalid vectors are excluded and the rest are L2-normalised."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, min_by, struct

from drivelake.functions.vectors import is_valid_vector
from drivelake.operators.kmeans import fit_clusters, renumber_clusters
from drivelake.operators.matrices import sum_over_batches, to_matrix, unit_rows
from drivelake.schemas import VECTOR_SIZE
from drivelake.session import as_scratch_table, checkpointed


def cluster_vectors(index_df: DataFrame, k: int = 8) -> DataFrame:
    """Return each chunk's ``cluster``, its ``distance`` to the centroid, and whether it is the closest (``typical``).

    Clusters are numbered in order of their minimum ``chunk_id``.
    """
    # Materialise the valid vectors: fitting takes a dozen passes, and validation costs more than reading.
    vectors_df = as_scratch_table(
        index_df.filter(is_valid_vector()).select("chunk_id", "vector")
    )
    assigned_df = checkpointed(
        fit_clusters(vectors_df, "vector", k, unit_rows)
        .assign(vectors_df)
        .drop("vector")
    )
    clusters_df = assigned_df.groupBy("cluster").agg(
        F.min("chunk_id").alias("order"),
        min_by("chunk_id", struct("distance", "chunk_id")).alias("typical"),
    )
    cluster_rows = clusters_df.collect()
    is_typical = col("chunk_id").isin([cluster.typical for cluster in cluster_rows])
    return renumber_clusters(assigned_df, cluster_rows).withColumn(
        "typical", is_typical
    )


def _compute_moment_matrix(vectors: np.ndarray) -> np.ndarray:
    augmented = np.column_stack([np.ones(len(vectors)), unit_rows(vectors)])
    return augmented.T @ augmented


def project_vectors(index_df: DataFrame) -> DataFrame:
    """Project each chunk onto the top two principal components as ``x`` and ``y``; empty for fewer than three chunks.

    A single pass accumulates the count and the first and second moments in a fixed-size matrix.
    Each component's sign is chosen so that its largest-magnitude element is positive.
    """
    vectors_df = index_df.filter(is_valid_vector())
    totals = sum_over_batches(vectors_df, "vector", _compute_moment_matrix)
    if not len(totals) or totals[0] < 3:
        return vectors_df.selectExpr("chunk_id", "0D AS x", "0D AS y").limit(0)
    moments = totals.reshape(VECTOR_SIZE + 1, -1) / totals[0]
    mean = moments[0, 1:]
    components = np.linalg.eigh(moments[1:, 1:] - np.outer(mean, mean)).eigenvectors[
        :, [-1, -2]
    ]
    components *= np.sign(components[np.abs(components).argmax(axis=0), [0, 1]])

    @arrow_udf("x DOUBLE, y DOUBLE")
    def project(vectors: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            list(((unit_rows(to_matrix(vectors)) - mean) @ components).T), ["x", "y"]
        )

    return vectors_df.select("chunk_id", project("vector").alias("place")).select(
        "chunk_id", "place.*"
    )
