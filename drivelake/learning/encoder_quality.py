"""Evaluate how well an encoder separates driving scenes, which determines its usefulness for search.

Uses a nearest-centroid classifier: each scene's centroid is computed from the training chunks, and a
held-out chunk is classified correctly if the nearest centroid belongs to its labelled scene.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    col,
    concat,
    count,
    expr,
    lit,
)
from pyspark.sql.types import StringType

from drivelake.learning.scenes import collect_scene_names
from drivelake.operators.kmeans import find_nearest_centres
from drivelake.operators.matrices import sum_over_batches, to_matrix, unit_rows
from drivelake.search.encoders import Encoder, embed


def _compute_scene_centroids(embedded_df: DataFrame, scenes: list[str]) -> np.ndarray:
    """Return the mean of each scene's L2-normalised vectors."""

    def compute_counts_and_sums(batch: np.ndarray) -> np.ndarray:
        scene_mask = np.arange(len(scenes))[:, None] == batch[:, 0]
        return scene_mask @ np.column_stack(
            [np.ones(len(batch)), unit_rows(batch[:, 1:])]
        )

    scene_index = (array_position(lit(scenes), col("label")) - 1).cast("float")
    examples_df = embedded_df.select(
        concat(array(scene_index), "vector").alias("example")
    )
    totals = sum_over_batches(examples_df, "example", compute_counts_and_sums).reshape(
        len(scenes), -1
    )
    return totals[:, 1:] / totals[:, :1]


def scene_accuracy(
    training: DataFrame, held_out: DataFrame, encoder: Encoder
) -> DataFrame:
    """Compute per-scene classification accuracy on ``held_out``. Both inputs need ``text_repr`` and ``label``."""
    scenes = collect_scene_names(training)
    predictions_df = held_out.withColumn("nearest", lit(None).cast("string"))
    if scenes:
        centroids = _compute_scene_centroids(embed(training, encoder), scenes)

        @arrow_udf(StringType())
        def find_nearest_scene(vectors: pa.Array) -> pa.Array:
            return pa.array(scenes).take(
                find_nearest_centres(unit_rows(to_matrix(vectors)), centroids)
            )

        predictions_df = embed(held_out, encoder).withColumn(
            "nearest", find_nearest_scene("vector")
        )
    return (
        predictions_df.groupBy(
            lit(encoder.name).alias("encoder"), col("label").alias("scene")
        )
        .agg(count("*").alias("chunks"), expr("count_if(nearest = label) AS correct"))
        .withColumn("accuracy", expr("correct / chunks"))
    )
