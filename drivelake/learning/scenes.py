"""Train a driving scene classifier from manually labelled time intervals."""

from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    struct,
)

from drivelake.chunks.features import signal_column_names, with_signal_columns
from drivelake.chunks.grid import CHUNK_SECONDS
from drivelake.functions.numeric import finite_or_null
from drivelake.functions.time import epoch_second, from_epoch_second
from drivelake.session import checkpointed

# Sensor measurements only, so that vehicle, location and date cannot leak into predictions.
FEATURE_COLUMNS = (
    "speed_mean",
    "speed_std",
    "speed_max",
    "speed_min",
    *signal_column_names(),
)
MAX_SCENES = 100

# Lower than any real reading, so the tree can split off chunks with a missing signal.
_MISSING_SENTINEL = -1e6
_PERIOD_BITS = range(10, 41, 6)


def build_scene_examples(summaries_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return each chunk's feature array (``readings``) and its ``label``, which is null if unlabelled."""
    readings = array(
        *(
            coalesce(finite_or_null(name), lit(_MISSING_SENTINEL))
            for name in FEATURE_COLUMNS
        )
    )
    chunks_df = with_signal_columns(summaries_df).select(
        "vehicle_id", "chunk_id", "window_start", readings.alias("readings")
    )
    return with_labels(chunks_df, labels_df)


def collect_scene_names(examples_df: DataFrame) -> list[str]:
    """Return the distinct scene names of the labelled examples, sorted."""
    scenes = sorted(
        row.label
        for row in examples_df.select("label")
        .distinct()
        .limit(MAX_SCENES + 1)
        .collect()
    )
    if len(scenes) > MAX_SCENES:
        raise ValueError(f"The labels name more than {MAX_SCENES} scenes")
    return scenes


def with_labels(chunks_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Add the ``label`` of the latest labelled interval that contains each chunk's midpoint, if any.

    This is a binned range join. Each interval uses a bin size at least as long as itself, so it spans at
    most two bins, and each chunk probes one bin per size. This avoids row explosion for heavily labelled
    vehicles and very long intervals.
    """
    bin_size_cases = " ".join(
        f"WHEN last_sec - first_sec <= {1 << bits} THEN {bits}" for bits in _PERIOD_BITS
    )
    bins_sql = "sequence(shiftright(first_sec, period_bits), shiftright(last_sec, period_bits))"
    intervals_df = (
        labels_df.dropna()
        .filter("start_ts < end_ts")
        .groupBy(col("vehicle_id").alias("labelled_vehicle"), "start_ts", "end_ts")
        .agg(F.max(struct("label_id", "scene")).alias("verdict"))
        .withColumns(
            {"first_sec": epoch_second("start_ts"), "last_sec": epoch_second("end_ts")}
        )
        .withColumn(
            "period_bits", expr(f"CASE {bin_size_cases} ELSE {_PERIOD_BITS[-1]} END")
        )
        .withColumn("period", explode(expr(bins_sql)))
    )
    join_condition = expr(
        "vehicle_id = labelled_vehicle AND bits = period_bits AND shiftright(middle, bits) = period"
        " AND start_ts <= middle_ts AND middle_ts < end_ts"
    )
    chunks_df = checkpointed(chunks_df)
    chunk_labels_df = (
        chunks_df.withColumn("middle", col("window_start") + CHUNK_SECONDS // 2)
        .withColumns(
            {
                "middle_ts": from_epoch_second("middle"),
                "bits": explode(lit(list(_PERIOD_BITS))),
            }
        )
        .join(intervals_df, join_condition)
        .groupBy("vehicle_id", "chunk_id")
        .agg(F.max("verdict")["scene"].alias("label"))
    )
    return chunks_df.join(chunk_labels_df, ["vehicle_id", "chunk_id"], "left")


@dataclass(frozen=True)
class SceneModel:
    """A decision tree classifier and the scene name for each class index.

    Each leaf predicts its majority class, so training accuracy is never below the majority-class
    baseline. A minimum number of chunks per leaf prevents overfitting to label noise.
    """

    scenes: list[str]
    tree: DecisionTreeClassificationModel | None

    @classmethod
    def train(cls, examples_df: DataFrame) -> "SceneModel":
        """Fit on labelled rows from :func:`build_scene_examples`. No tree is trained for fewer than two scenes."""
        scenes = collect_scene_names(examples_df)
        if len(scenes) < 2:
            return cls(scenes, None)
        training_df = examples_df.select(
            array_to_vector(col("readings")).alias("features"),
            (array_position(lit(scenes), col("label")) - 1).alias("label"),
        )
        return cls(
            scenes,
            DecisionTreeClassifier(
                maxDepth=6, minInstancesPerNode=5, maxBins=64, seed=0
            ).fit(training_df),
        )

    def predict(self, examples_df: DataFrame) -> DataFrame:
        """Add the ``predicted`` scene, which is null only if the model was trained without any labels."""
        scene_names = lit(self.scenes).cast("array<string>")
        if self.tree is None:
            return examples_df.withColumn("predicted", get(scene_names, 0))
        scored_df = self.tree.transform(
            examples_df.withColumn("features", array_to_vector(col("readings")))
        )
        return scored_df.select(
            *examples_df.columns,
            get(scene_names, col("prediction").cast("int")).alias("predicted"),
        )
