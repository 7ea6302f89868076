"""A quality classifier trained on graded ratings, using ordinal regression on hashed text features.

All grades share one weight vector, and ordered thresholds map its score to grades. This gives each document
a probability distribution over grades: the mean is used for ranking and the upper tail for filtering.
A single score cannot rank two unrelated defects, so ratings may use several scales, each with its own model.
"""

import string
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from drivelake.llm.buffers import (
    TextBuffer,
    to_list_array,
    to_struct_array,
    make_byte_class_table,
    make_sliced_udf,
    splitmix64,
    count_hashes_per_owner,
    hash_ngrams,
)
from drivelake.llm.documents import text_or_empty, with_struct_fields
from drivelake.llm.ordinal import SparseRows, fit_with_feature_selection, sigmoid

FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS

# Word prefixes approximate stems, so the model generalizes to word forms missing from the training data.
_STEM_BYTES = (4, 6)

_WORD_BYTES = make_byte_class_table(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
)

# Word shapes preserve punctuation and map letters and digits to their character class.
_CHAR_CLASS_TABLE = bytes.maketrans(
    (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
    + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)


def _count_features(
    hashes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature) pairs, each packed into one integer, and their counts."""
    features = (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
    return np.unique(text_indices << FEATURE_BITS | features, return_counts=True)


def _extract_vocabulary_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Extract word and stem features. Length normalization is partial, so a few words still matter in a long text."""
    buffer = TextBuffer(texts, fold_case=True)
    words = buffer.words(_WORD_BYTES)
    is_first, _ = count_hashes_per_owner(
        word_hashes := buffer.hashes(words.starts, words.stops), words.owners
    )
    starts, stops, text_indices = (column[is_first] for column in words)
    hashes = [word_hashes[is_first]]
    hash_text_indices = [text_indices]
    for stem_length in _STEM_BYTES:
        is_longer = stops - starts > stem_length
        hashes.append(
            ~buffer.hashes(starts[is_longer], starts[is_longer] + stem_length)
        )
        hash_text_indices.append(text_indices[is_longer])
    packed_keys, _ = _count_features(
        np.concatenate(hashes), np.concatenate(hash_text_indices)
    )
    return packed_keys, buffer.count(text_indices)[packed_keys >> FEATURE_BITS] ** -0.25


def _extract_style_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Extract word shape frequency features, counting words that start a repeated bigram separately."""
    buffer = TextBuffer(texts)
    starts, stops, text_indices = buffer.words()
    bigram_hashes, bigram_starts = hash_ngrams(
        buffer.hashes(starts, stops), text_indices, 2
    )
    char_classes = np.frombuffer(buffer.raw.translate(_CHAR_CLASS_TABLE), np.uint8)
    shapes = char_classes[starts].astype(np.uint64) << np.uint64(9) | char_classes[
        stops - 1
    ].astype(np.uint64) << np.uint64(1)
    shapes[bigram_starts] |= ~count_hashes_per_owner(
        bigram_hashes, text_indices[bigram_starts]
    )[0]
    packed_keys, counts = _count_features(splitmix64(shapes), text_indices)
    return packed_keys, 4 * np.sqrt(
        counts / buffer.count(text_indices)[packed_keys >> FEATURE_BITS]
    )


def extract_text_features(texts: pa.Array) -> SparseRows:
    """Return the hashed vocabulary and style features as one sparse row per text."""
    packed_keys, values = map(
        np.concatenate,
        zip(_extract_vocabulary_features(texts), _extract_style_features(texts)),
    )
    order = np.argsort(packed_keys, kind="stable")
    sizes = np.bincount(packed_keys >> FEATURE_BITS, minlength=len(texts))
    return SparseRows(
        sizes,
        (packed_keys[order] & (NUM_FEATURES - 1)).astype(np.int32),
        values[order].astype(np.float32),
    )


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    rows = extract_text_features(texts)
    return to_struct_array(
        features=to_list_array(rows.features, rows.sizes),
        values=to_list_array(rows.values, rows.sizes),
    )


@dataclass(frozen=True, eq=False)
class QualityModel:
    """An ordinal model: observed ``grades`` in ascending order, ``thresholds`` between them, and shared ``weights``."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def chances(self, scores: np.ndarray) -> np.ndarray:
        """Return the probability of each grade for each score."""
        return -np.diff(
            sigmoid(scores[:, None] - self.thresholds), axis=1, prepend=1.0, append=0.0
        )


def _fit_ordinal_model(
    blocks: list[SparseRows], labels: np.ndarray, penalty: float
) -> QualityModel:
    grades, levels = np.unique(labels, return_inverse=True)
    weights, thresholds = fit_with_feature_selection(
        blocks, levels, NUM_FEATURES, penalty
    )
    return QualityModel(grades, thresholds, weights)


def fit_quality_models(
    docs: DataFrame,
    ratings: DataFrame,
    scales: Sequence[str] = ("grade",),
    max_examples: int = 10_000,
    penalty: float = 0.05,
) -> list[QualityModel]:
    """Fit one model per scale. ``ratings`` has ``doc_id`` and an integer column per scale, where higher is better.

    At most ``max_examples`` rated documents are sampled by id hash; their features are collected to the driver,
    but their texts are not. Ratings with a null or unknown id, or with any null grade, are ignored. Duplicate
    ratings resolve to the minimum grade on each scale, and duplicate document ids to the maximum text.
    If there are no training examples, the models have no grades.
    """
    sampled_ratings = (
        ratings.dropna(subset=list(scales))
        .groupBy("doc_id")
        .agg(struct(*[F.min(scale).alias(scale) for scale in scales]).alias("grade"))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    features_udf = make_sliced_udf(
        _extract_feature_lists, "features ARRAY<INT>, values ARRAY<FLOAT>"
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_ratings), "doc_id")
        .groupBy("doc_id", "grade")
        .agg(F.max(text_or_empty()).alias("text"))
        .select("grade", features_udf(col("text")).alias("row"))
        .select("grade", "row.*")
        .toArrow()
    )
    blocks = [
        SparseRows(
            features.value_lengths().to_numpy(),
            features.flatten().to_numpy(),
            values.flatten().to_numpy(),
        )
        for _, features, values in (
            batch.columns for batch in examples.to_batches() if len(batch)
        )
    ]
    return [
        _fit_ordinal_model(blocks, labels.to_numpy(), penalty)
        for labels in examples["grade"].flatten()
    ]


def grade_documents(
    docs: DataFrame,
    models: Sequence[QualityModel],
    min_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (the probability of at least ``min_grade``) and ``kept``.

    Both values are the minimum across models, and a document is kept if its tail probability is at least
    ``min_probability``. Null, empty and blank texts get the lowest grade with probability 1. Only the text is
    used, so duplicate rows and rows without an id are graded normally. Models without grades are skipped;
    if no model has grades, both values are null and every document is kept.
    """
    broadcast_models = docs.sparkSession.sparkContext.broadcast(
        [astuple(model) for model in models if len(model.grades)]
    )

    def grade_batch(texts: pa.Array) -> pa.Array:
        if not broadcast_models.value:
            nulls = pa.nulls(len(texts), pa.float64())
            return to_struct_array(
                expected_grade=nulls,
                tail_probability=nulls,
                kept=np.ones(len(texts), np.bool_),
            )
        rows = extract_text_features(texts)
        predictions = []
        for model in starmap(QualityModel, broadcast_models.value):
            probabilities = model.chances(
                np.where(rows.sizes > 0, rows.times(model.weights), -np.inf)
            )
            predictions.append(
                (
                    probabilities @ model.grades,
                    probabilities[:, model.grades >= min_grade].sum(axis=1),
                )
            )
        expected_grade, tail_probability = np.min(predictions, axis=0)
        return to_struct_array(
            expected_grade=expected_grade,
            tail_probability=tail_probability,
            kept=tail_probability >= min_probability,
        )

    grade_udf = make_sliced_udf(
        grade_batch, "expected_grade DOUBLE, tail_probability DOUBLE, kept BOOLEAN"
    )
    return with_struct_fields(docs, grade_udf(text_or_empty()))
