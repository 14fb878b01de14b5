"""Ordinary least squares for any number of groups, in one aggregation."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itinera.session import pickle_module_by_value

# Features are treated as collinear if their correlation matrix has an eigenvalue below this.
_RANK_DEFICIENCY_TOLERANCE = 1e-11


def _solve(covariances: np.ndarray, ridge: float) -> tuple[list[float], float, bool]:
    """Return slopes, explained variance and a uniqueness flag from a covariance matrix with the target last."""
    stddev = np.sqrt(np.diag(covariances)[:-1].clip(0))
    scale = np.divide(1.0, stddev, out=np.zeros_like(stddev), where=stddev > 0)
    correlations = covariances[:-1, :-1] * np.outer(scale, scale)
    target_cov = covariances[:-1, -1] * scale
    inverse = np.linalg.pinv(
        correlations + ridge * np.eye(len(scale)),
        _RANK_DEFICIENCY_TOLERANCE,
        hermitian=True,
    )
    coefs = inverse @ target_cov
    explained_variance = 2 * coefs @ target_cov - coefs @ correlations @ coefs
    return (
        list(coefs * scale),
        explained_variance,
        np.linalg.eigvalsh(correlations)[0] > _RANK_DEFICIENCY_TOLERANCE,
    )


def least_squares(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: str,
    weight: str | None = None,
    ridge: float = 0.0,
) -> DataFrame:
    """Fit a linear regression of ``target`` on ``features`` per key, with an intercept. Inputs must not be null.

    Returns ``n``, ``intercept``, ``slopes`` (a struct with one field per feature), ``r_squared`` (null for a
    constant target) and ``is_unique``. If the fit is not unique, the minimum-norm solution is used.
    ``weight`` names a column of positive sample weights, and ``ridge`` is the L2 penalty on the standardised
    slopes. Spark aggregates each group to its covariance matrix; only that small matrix is solved in Python.
    """
    variables = [*features, target]
    upper_indices = np.triu_indices(len(variables))

    @F.pandas_udf("slopes array<double>, explained double, is_unique boolean")
    def solve(upper_triangles: pd.Series) -> pd.DataFrame:
        fits = []
        for upper_triangle in upper_triangles:
            matrix = np.zeros((len(variables), len(variables)))
            matrix[upper_indices] = matrix.T[upper_indices] = upper_triangle
            fits.append(_solve(matrix, ridge))
        return pd.DataFrame(fits, columns=["slopes", "explained", "is_unique"])

    def has_variance(name: str) -> Column:
        return F.min(name) < F.max(name)

    def mean(value: Column) -> Column:
        return F.sum(F.col(weight) * value) / F.sum(weight) if weight else F.avg(value)

    def covariance(x: Column, y: Column) -> Column:
        return mean(x * y) - mean(x) * mean(y) if weight else F.covar_pop(x, y)

    upper_triangle = [
        F.when(
            has_variance(x) & has_variance(y), covariance(F.col(x), F.col(y))
        ).otherwise(0.0)
        for x, y in combinations_with_replacement(variables, 2)
    ]
    moments = df.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.array(*[mean(F.col(name)) for name in variables]).alias("means"),
        F.array(*upper_triangle).alias("triangle"),
    )
    fitted = moments.where(F.col("n") > 0).withColumn(
        "fit", solve.asNondeterministic()("triangle")
    )
    slopes = F.col("fit.slopes")
    means = F.col("means")
    return fitted.select(
        *keys,
        "n",
        (
            means[len(features)]
            - sum(slopes[i] * means[i] for i in range(len(features)))
        ).alias("intercept"),
        F.struct(*[slopes[i].alias(name) for i, name in enumerate(features)]).alias(
            "slopes"
        ),
        F.try_divide("fit.explained", F.element_at("triangle", -1)).alias("r_squared"),
        "fit.is_unique",
    )


pickle_module_by_value(__name__)
