"""Least-squares regression from moments aggregated in a single pass over the data."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, covar_pop, try_divide

# Ridge penalty that keeps the weight of a constant feature at zero.
_RIDGE = 1e-9


def mean_of(name: str) -> Column:
    """Return the mean column that ``moment_aggregates`` produces for ``name``."""
    return col(f"mean_{name}")


def covariance_of(x: str, y: str) -> Column:
    """Return the covariance column that ``moment_aggregates`` produces for ``x`` and ``y``."""
    return col("cov_" + "_".join(sorted((x, y))))


def moment_aggregates(columns: Sequence[str]) -> list[Column]:
    """Build aggregates for the row count ``n`` and the means and covariances of ``columns``."""
    pairs = combinations_with_replacement(sorted(columns), 2)
    return [
        count("*").alias("n"),
        *[avg(name).alias(f"mean_{name}") for name in columns],
        *[covar_pop(x, y).alias(f"cov_{x}_{y}") for x, y in pairs],
    ]


def weighted_sum(weights: dict[str, float]) -> Column:
    """Return the weighted sum of the columns named in ``weights``."""
    return sum(weight * col(name) for name, weight in weights.items())


def fit_fixed_effects(
    group_moments: DataFrame, features: Sequence[str], label: str
) -> tuple[dict[str, float], float | None]:
    """Fit shared weights with per-group intercepts from the output of ``moment_aggregates``.

    Returns the weights and the mean intercept, or zero weights and None if the input is empty.
    """

    def pooled_mean(value: Column) -> Column:
        return try_divide(F.sum(col("n") * value), F.sum("n"))

    columns = (*features, label)
    means, covariances = group_moments.agg(
        array(*[pooled_mean(mean_of(name)) for name in columns]),
        array(*[pooled_mean(covariance_of(x, y)) for x in features for y in columns]),
    ).first()
    if means[-1] is None:
        return dict.fromkeys(features, 0.0), None
    cov_matrix = np.reshape(covariances, (len(features), len(columns)))
    weights = np.linalg.solve(
        cov_matrix[:, :-1] + _RIDGE * np.eye(len(features)), cov_matrix[:, -1]
    )
    return dict(zip(features, weights.tolist())), float(
        means[-1] - weights @ means[:-1]
    )
