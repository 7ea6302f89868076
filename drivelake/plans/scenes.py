"""Train, persist and evaluate the scene model."""

import logging
import uuid

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from drivelake.functions.time import from_epoch_second, timestamp
from drivelake.learning.scenes import SceneModel, build_scene_examples
from drivelake.session import checkpointed
from drivelake.sources.store import Store

logger = logging.getLogger(__name__)


def train_scene_model(
    store: Store, summaries: DataFrame, labels: DataFrame, train_before: str
) -> DataFrame:
    """Train on the labelled chunks that start before ``train_before``, and predict a scene for every chunk.

    The model is persisted for :func:`load_scene_model`. The confusion matrix for the later, held-out labelled
    chunks is written to ``scene_report``, with their ``accuracy`` recorded in the table's metadata.
    """
    is_training_row = col("label").isNotNull() & (
        from_epoch_second("window_start") < timestamp(train_before)
    )
    examples = checkpointed(
        build_scene_examples(summaries, labels).withColumn(
            "used_for_training", is_training_row
        )
    )
    model = SceneModel.train(examples.filter("used_for_training"))
    tree_folder = model.tree and f"scene_models/{uuid.uuid4().hex}"
    if model.tree:
        model.tree.save(f"{store.root}/{tree_folder}")

    predictions = model.predict(examples)
    held_out = predictions.filter("label IS NOT NULL AND NOT used_for_training")
    report = store["scene_report"]
    confusion_matrix = held_out.groupBy("label", "predicted").agg(
        count("*").alias("chunks")
    )
    report.replace(confusion_matrix, scenes=model.scenes, tree=tree_folder)
    accuracy = (
        report.read()
        .selectExpr("sum(IF(label = predicted, chunks, 0)) / sum(chunks)")
        .first()[0]
    )
    report.annotate(accuracy=accuracy)
    logger.info(
        "Accuracy on the labelled chunks from %s on: %s", train_before, accuracy
    )
    return predictions.select(
        "vehicle_id", "chunk_id", "label", "used_for_training", "predicted"
    )


def load_scene_model(store: Store) -> SceneModel:
    """Load the model saved by the latest :func:`train_scene_model` run, for classifying new chunks."""
    report = store["scene_report"]
    if not report.exists():
        raise LookupError(f"No scene model has been trained in {store.root}")
    folder = report.note("tree")
    return SceneModel(
        report.note("scenes"),
        folder and DecisionTreeClassificationModel.load(f"{store.root}/{folder}"),
    )
