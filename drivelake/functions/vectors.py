"""Expressions for embedding vectors. Validity checks avoid lambdas so that they stay in whole-stage codegen."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, try_divide, when

from drivelake.schemas import VECTOR_SIZE


def vector_status(vector: str = "vector", size: int = VECTOR_SIZE) -> Column:
    """Return the first matching status: ``missing``, ``wrong_length``, ``not_finite``, ``zero`` or ``ok``."""
    # array_contains returns null, not false, when the array has a null element and no NaN.
    return expr(f"""
        CASE WHEN {vector} IS NULL THEN 'missing'
             WHEN size({vector}) != {size} THEN 'wrong_length'
             WHEN array_contains({vector}, float('NaN')) IS NOT FALSE
               OR array_max({vector}) = float('inf') OR array_min({vector}) = float('-inf') THEN 'not_finite'
             WHEN array_max({vector}) = 0 AND array_min({vector}) = 0 THEN 'zero'
             ELSE 'ok' END""")


def is_valid_vector(vector: str = "vector", size: int = VECTOR_SIZE) -> Column:
    """Return true if the vector has ``size`` finite elements, not all zero, as cosine similarity requires."""
    return vector_status(vector, size) == "ok"


def euclidean_norm(vector: str = "vector") -> Column:
    """Return the vector's L2 norm in double precision."""
    return expr(
        f"sqrt(aggregate({vector}, 0D, (total, x) -> total + double(x) * double(x)))"
    )


def cosine_similarity(left: str, right: str, size: int = VECTOR_SIZE) -> Column:
    """Return the cosine similarity of two vectors in the same row, or null if either is invalid.

    For many-to-many scoring, :mod:`drivelake.operators.neighbours` is much faster.
    """
    dot = expr(
        f"aggregate(zip_with({left}, {right}, (x, y) -> double(x) * y), 0D, (total, x) -> total + x)"
    )
    both_valid = is_valid_vector(left, size) & is_valid_vector(right, size)
    return when(
        both_valid, try_divide(dot, euclidean_norm(left) * euclidean_norm(right))
    )
