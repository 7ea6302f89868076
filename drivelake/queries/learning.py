"""Machine learning queries over chunk features and archived embeddings."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from drivelake.chunks.features import build_chunk_summaries
from drivelake.chunks.grid import ChunkGrid
from drivelake.chunks.text import describe_logs
from drivelake.functions.time import from_epoch_second, timestamp
from drivelake.learning import chunk_space, vector_space
from drivelake.learning.encoder_quality import scene_accuracy
from drivelake.learning.scenes import with_labels
from drivelake.plans.scenes import train_scene_model
from drivelake.queries.chunking import chunk_features
from drivelake.search.distilled import DistilledEncoder
from drivelake.search.encoders import Encoder, PhraseEncoder, TokenCountEncoder
from drivelake.session import checkpointed, run_concurrently
from drivelake.sources.dataset import read_logs, read_table
from drivelake.sources.store import Store

TRAIN_BEFORE = "2024-03-20 00:00:00"


def cluster_chunk_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the archived embeddings into eight clusters, for browsing without a search query.

    Returns one row per chunk with a valid vector: its ``cluster``, its ``distance`` to the centroid, and a
    ``typical`` flag that marks the chunk nearest to the centroid.
    """
    return vector_space.cluster_vectors(read_table(spark, data_dir, "chunk_vectors"))


def project_chunk_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the archived embeddings to two dimensions with PCA, for use in a scatter plot.

    Returns one row per chunk with a valid vector, with ``x`` and ``y`` on the first two principal components.
    """
    return vector_space.project_vectors(read_table(spark, data_dir, "chunk_vectors"))


def discover_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five driving scenes by unsupervised clustering of speed, steering and pedal features.

    Returns one row per chunk with no missing features: its ``cluster``, numbered by ascending speed, and its
    ``distance`` to the centroid in standard deviations.
    """
    return chunk_space.discover_scenes(chunk_features(spark, data_dir))


def anomalous_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score for each chunk, to select chunks for review.

    Returns one row per chunk with no missing features: ``score`` is its squared Mahalanobis distance from the
    fleet mean, and ``anomalous`` flags outliers at the 0.001 significance level.
    """
    return chunk_space.compute_anomaly_scores(chunk_features(spark, data_dir))


def classify_scenes(
    spark: SparkSession, data_dir: str, train_before: str = TRAIN_BEFORE
) -> DataFrame:
    """Predict each chunk's scene with a model trained on the labelled intervals before ``train_before``.

    Returns one row per chunk: its manual ``label`` if any, whether it was ``used_for_training``, and the
    ``predicted`` scene. Also saves the model and its confusion matrix on the later, held-out labels.
    """
    gps, can = read_logs(spark, data_dir)
    labels = read_table(spark, data_dir, "scene_labels")
    return train_scene_model(
        Store.scratch(spark),
        build_chunk_summaries(ChunkGrid.of(gps), gps, can),
        labels,
        train_before,
    )


def compare_encoders(
    spark: SparkSession,
    data_dir: str,
    encoders: Sequence[Encoder] = (),
    train_before: str = TRAIN_BEFORE,
) -> DataFrame:
    """Compare encoders by nearest-centroid accuracy on labelled scenes, before the cost of building an index.

    Returns one row per encoder and scene: ``chunks`` counts the test chunks (from ``train_before`` on), and
    ``correct`` counts those nearest to their own scene's training centroid. Defaults to the encoders that need
    no pretrained model.
    """
    archive, labels = (
        read_table(spark, data_dir, name) for name in ("chunk_vectors", "scene_labels")
    )
    encoders = encoders or (
        TokenCountEncoder(),
        PhraseEncoder(),
        DistilledEncoder(archive),
    )
    texts = describe_logs(*read_logs(spark, data_dir)).select(
        "vehicle_id", "chunk_id", "window_start", "text_repr"
    )
    labelled = checkpointed(with_labels(texts, labels).filter("label IS NOT NULL"))
    is_train = from_epoch_second("window_start") < timestamp(train_before)
    evaluate = partial(
        scene_accuracy, labelled.filter(is_train), labelled.filter(~is_train)
    )
    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(evaluate, encoder) for encoder in encoders)),
    )
