"""Embed new chunks in an archive's vector space when the archive's model is not available on the cluster.

Descriptions differ only in their numeric values, so the embedding is approximately a smooth function of them.
That function is fitted to the archive's (description, vector) pairs. Queries encoded by the original model
can then rank new chunks semantically. Free text cannot be encoded this way, and signals that never appear
in the archive are ignored because there is no training data for them.
"""

import hashlib
import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    inline,
    percentile_approx,
    when,
)
from pyspark.sql.types import ArrayType, FloatType

from drivelake.functions.numeric import is_finite
from drivelake.functions.vectors import is_valid_vector
from drivelake.operators.matrices import (
    sum_over_batches,
    to_lists,
    to_matrix,
    unit_rows,
)
from drivelake.schemas import VECTOR_SIZE
from drivelake.search.encoders import Encoder

MAX_LABELS = 300

_NUMBER = re.compile(r"(?<![\w.])(-?\d+(?:\.\d+)?|nan|-?inf)(?!\w)")
_KNOTS = 12
_RIDGE_PENALTY = 3.0
_QUANTILE_ACCURACY = 10_000


def _extract_labelled_numbers(text: str | None) -> dict[str, float]:
    """Extract every number in a description, keyed by the non-numeric text that precedes it in its sentence."""
    values_by_label = {}
    for sentence in (text or "").split(". "):
        parts = _NUMBER.split(sentence)
        values_by_label.update(zip(accumulate(parts[::2]), map(float, parts[1::2])))
    return values_by_label


def _compute_knots(examples: DataFrame) -> dict[str, np.ndarray]:
    """Return the spline knots for each label: evenly spaced quantiles from its minimum to its maximum value."""

    @arrow_udf("ARRAY<STRUCT<label: STRING, value: DOUBLE>>")
    def extract_entries(texts: pa.Array) -> pa.Array:
        entries = [
            list(_extract_labelled_numbers(text).items()) for text in texts.to_pylist()
        ]
        return pa.array(
            entries, pa.list_(pa.struct({"label": pa.string(), "value": pa.float64()}))
        )

    quantiles = percentile_approx(
        "value", np.linspace(0, 1, _KNOTS).tolist(), _QUANTILE_ACCURACY
    )
    labelled_values = examples.select(inline(extract_entries("text_repr"))).filter(
        is_finite("value")
    )
    label_quantiles = (
        labelled_values.groupBy("label").agg(quantiles).limit(MAX_LABELS + 1).collect()
    )
    if len(label_quantiles) > MAX_LABELS:
        raise ValueError(
            f"The archive's descriptions hold more than {MAX_LABELS} kinds of numbers"
        )
    return {label: np.unique(knots) for label, knots in sorted(label_quantiles)}


class DistilledEncoder(Encoder):
    """Encodes chunk descriptions by approximating the model that produced an archive's vectors."""

    def __init__(self, archive: DataFrame):
        """Fit a ridge regression on all valid archive rows, using one pass for the knots and one for the fit."""
        examples = archive.filter(is_valid_vector() & col("text_repr").isNotNull())
        self._knots = _compute_knots(examples)
        training_df = examples.select(
            concat(self._numbers(col("text_repr")), "vector").alias("example")
        )
        sums = (
            sum_over_batches(training_df, "example", self._normal_equations)
            if self._knots
            else []
        )
        if not len(sums):
            raise LookupError(
                "The archive has no description with numbers and a usable vector to learn from"
            )
        num_features = 1 + sum(len(knots) + 1 for knots in self._knots.values())
        gram, rhs = np.hsplit(sums.reshape(num_features, -1), [num_features])
        self._weights = np.linalg.solve(
            gram + _RIDGE_PENALTY * np.eye(num_features), rhs
        )
        self.name = f"distilled:{hashlib.md5(self._weights.astype(np.float16).tobytes()).hexdigest()[:12]}"

    def _numbers(self, text: Column) -> Column:
        """Return an array of the description's value for each archive label, with null for missing labels."""

        @arrow_udf("ARRAY<DOUBLE>")
        def extract_values(texts: pa.Array) -> pa.Array:
            records = map(_extract_labelled_numbers, texts.to_pylist())
            return pa.array(
                [list(map(record.get, self._knots)) for record in records],
                pa.list_(pa.float64()),
            )

        return extract_values(text)

    def _terms(self, inputs: np.ndarray) -> np.ndarray:
        """Build the design matrix: an intercept plus, per label, a linear spline basis and an extrapolation term."""
        features = [np.ones(len(inputs))]
        for values, knots in zip(inputs.T, self._knots.values()):
            position = np.where(
                np.isnan(values),
                np.nan,
                np.interp(values, knots, np.arange(len(knots))),
            )
            features.append(
                (1 - np.abs(position[:, None] - np.arange(len(knots)))).clip(0)
            )
            features.append(
                np.arcsinh((values - np.median(knots)) / (np.ptp(knots) or 1))
            )
        return np.nan_to_num(np.column_stack(features), posinf=0, neginf=0)

    def _normal_equations(self, examples: np.ndarray) -> np.ndarray:
        features = self._terms(examples[:, :-VECTOR_SIZE])
        return features.T @ np.column_stack(
            [features, unit_rows(examples[:, -VECTOR_SIZE:])]
        )

    def encode(self, text: Column) -> Column:
        @arrow_udf(ArrayType(FloatType()))
        def predict(inputs: pa.Array) -> pa.Array:
            return to_lists(
                unit_rows(self._terms(to_matrix(inputs)) @ self._weights).astype(
                    np.float32
                )
            )

        return when(text.isNotNull(), predict(self._numbers(text)))
