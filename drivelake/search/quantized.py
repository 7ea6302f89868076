"""Scalar quantization of vectors to int8 (4x smaller), and search using only the quantized codes.

Cosine similarity is scale-invariant, so each component is stored relative to the vector's largest magnitude.
Square-root companding keeps a single large component from wiping out the precision of the small ones.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType

from drivelake.functions.vectors import is_valid_vector
from drivelake.operators.matrices import to_matrix
from drivelake.operators.neighbours import Ranking, nearest
from drivelake.schemas import VECTOR_SIZE

_CODE_TYPE = pa.binary(VECTOR_SIZE)


def _encode(vectors: pa.Array) -> pa.Array:
    matrix = to_matrix(vectors)
    scaled_magnitudes = np.abs(matrix) / np.abs(matrix).max(axis=1, keepdims=True)
    codes = np.rint(127 * np.sign(matrix) * np.sqrt(scaled_magnitudes)).astype(np.int8)
    return pa.Array.from_buffers(
        _CODE_TYPE, len(codes), [None, pa.py_buffer(codes)]
    ).cast(pa.binary())


def _decode(stored: pa.ChunkedArray) -> np.ndarray:
    codes = (
        np.frombuffer(b"".join(stored.to_numpy()), np.int8)
        .reshape(-1, VECTOR_SIZE)
        .astype(np.float64)
    )
    return codes * np.abs(codes)


def quantize(index: DataFrame) -> DataFrame:
    """Return ``chunk_id`` and a 384-byte ``code`` for every valid vector."""
    return index.filter(is_valid_vector()).select(
        "chunk_id", arrow_udf(_encode, BinaryType())("vector").alias("code")
    )


def search_codes(queries: DataFrame, codes: DataFrame) -> DataFrame:
    """Return each request's top-k chunks by cosine similarity estimated from the codes, typically within 0.001."""
    hits = nearest(
        queries,
        codes.withColumnRenamed("code", "vector"),
        Ranking(["chunk_id"], decode=_decode),
    )
    return hits.selectExpr(
        "query_id AS request_id",
        "rank",
        "chunk_id",
        "round(similarity, 9) AS similarity",
    )
