"""Per-group ordinary least squares regression, for many groups with few predictors."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, avg, col, covar_samp

from drivelake.operators.matrices import to_matrix

_SINGULARITY_TOLERANCE = 1e-6


def fit_least_squares(
    df: DataFrame,
    keys: Sequence[str],
    predictors: Sequence[str],
    target: str,
    min_samples: int,
) -> DataFrame:
    """Fit a linear model to each group with at least ``min_samples`` complete rows.

    Returns the keys, ``samples``, ``intercept``, ``<predictor>_coef`` and ``rmse``. A native aggregation
    reduces each group, however large, to its means and covariances, and only those are passed to NumPy.
    The fit is null if a predictor is constant or collinear with the others.
    """
    variables = [*predictors, target]
    output_cols = ["intercept", *(f"{name}_coef" for name in predictors), "rmse"]

    @arrow_udf(", ".join(f"{name} DOUBLE" for name in output_cols))
    def solve(samples: pa.Array, means: pa.Array, covariances: pa.Array) -> pa.Array:
        count, mean = samples.to_numpy(), to_matrix(means)
        covariance = to_matrix(covariances).reshape(-1, len(variables), len(variables))
        cov_xx = covariance[:, :-1, :-1]
        cov_xy = covariance[:, :-1, -1]
        variances = cov_xx.diagonal(axis1=1, axis2=2)
        is_solvable = np.sqrt(variances.min(axis=1)) >= _SINGULARITY_TOLERANCE
        is_solvable &= np.linalg.det(cov_xx) >= _SINGULARITY_TOLERANCE * variances.prod(
            axis=1
        )

        coefs = np.zeros_like(cov_xy)
        coefs[is_solvable] = np.linalg.solve(
            cov_xx[is_solvable], cov_xy[is_solvable, :, None]
        )[:, :, 0]
        intercept = mean[:, -1] - np.vecdot(coefs, mean[:, :-1])
        residual_variance = covariance[:, -1, -1] - np.vecdot(coefs, cov_xy)
        rmse = np.sqrt(residual_variance.clip(0) * (count - 1) / count)
        return pa.StructArray.from_arrays(
            [intercept, *coefs.T, rmse], output_cols, mask=pa.array(~is_solvable)
        )

    moments = (
        df.dropna(subset=variables)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("samples"),
            array(*map(avg, variables)).alias("means"),
            array(
                *(covar_samp(*sorted([a, b])) for a in variables for b in variables)
            ).alias("covariances"),
        )
        .filter(col("samples") >= min_samples)
    )
    return moments.withColumn("fit", solve("samples", "means", "covariances")).select(
        *keys, "samples", "fit.*"
    )
