"""Convert between array columns and NumPy matrices within tasks, and sum small matrices across tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a float64 matrix with one row per list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return (
        lists.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(len(lists), -1)
    )


def to_lists(matrix: np.ndarray, is_null: pa.Array | None = None) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row, preserving the element type."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=is_null)


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return matrix / np.where(norms > 0, norms, 1)


def sum_over_batches(
    df: DataFrame, column: str, statistic: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum a fixed-size ``statistic`` over all batches of an array column into a flat array (empty if no rows).

    Each task sums its own batches and a shuffle combines the partial sums, so the driver collects only
    one statistic's worth of data regardless of the number of tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            statistic(to_matrix(batch[0])).ravel()
            for batch in batches
            if batch.num_rows
        )
        if np.ndim(total):
            yield pa.record_batch(
                {"slot": np.arange(total.size), "total": total.astype(np.float64)}
            )

    partial_sums = df.select(column).mapInArrow(
        sum_partition, "slot BIGINT, total DOUBLE"
    )
    totals = partial_sums.groupBy("slot").agg(F.sum("total").alias("total")).toArrow()
    return totals.sort_by("slot")["total"].to_numpy()
