"""Distributed minimum covariance determinant (MCD) estimation for grouped vectors.

The MCD estimate is the mean and covariance of the half of a group with the smallest covariance
determinant. It is computed with the concentration steps (C-steps) of Rousseeuw and Van Driessen:
fit, select the nearest half, and refit. Each step is a single aggregation over all rows. Rows are
pre-aggregated into narrow distance buckets (``shell``) before the shuffle, which reduces a group of
any size to a few hundred rows. The bucket that straddles the cutoff is weighted proportionally.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    count,
    count_if,
    expr,
    inline,
    lit,
    log2,
    pandas_udf,
    struct,
    zip_with,
)

from rosterlake.operators.joins import lookup
from rosterlake.sources.scratch import Scratch, materialize

_SHELLS_PER_DOUBLING = 12
_FIT_SCHEMA = (
    "rows long, center array<double>, scatter array<double>, log_determinant double"
)


def minimum_covariance_determinant(
    points: DataFrame,
    floors: Sequence[float],
    support_fraction: float = 0.5,
    tolerance: float = 0.01,
    max_steps: int = 30,
) -> DataFrame:
    """Return ``rows``, ``center`` and flattened ``scatter`` for each ``group`` of ``vector`` rows.

    ``floors`` sets a minimum standard deviation per dimension, which keeps the scatter matrix
    invertible when a dimension is constant in most rows. ``support_fraction`` is the fraction of
    rows to fit. C-steps are initialized from both the mean and the median, and each run stops once
    its log determinant decreases by less than ``tolerance``. The scatter matrix is scaled to match
    the covariance for normally distributed data.
    """
    num_dims = len(floors)
    ridge = np.diag(np.square(floors))
    with Scratch(points.sparkSession) as scratch:
        fits = scratch.materialize(_initial_fits(points, ridge))
        for _ in range(max_steps):
            updated_fits = _run_concentration_step(
                points, fits.where("improving"), ridge, support_fraction, tolerance
            )
            fits, metrics = scratch.measured(
                updated_fits.unionByName(fits.where("NOT improving")).hint("rebalance"),
                improving=count_if("improving"),
            )
            if not metrics["improving"]:
                break
        consistency_factor = support_fraction / chi_square_cdf(
            chi_square_quantile(support_fraction, num_dims), num_dims + 2
        )
        best_fits = fits.groupBy("group").agg(
            F.min(
                struct("log_determinant", "start", "rows", "center", "scatter")
            ).alias("fit")
        )
        flat_ridge = lit(ridge.ravel().tolist())
        scatter = zip_with(
            "fit.scatter", flat_ridge, lambda cov, reg: cov * consistency_factor + reg
        )
        return materialize(
            best_fits.select(
                "group", "fit.rows", "fit.center", scatter.alias("scatter")
            )
        )


def with_whitening(fits: DataFrame) -> DataFrame:
    """Add the ``whitening`` matrix of ``scatter``, as used by ``squared_mahalanobis_distance``."""

    def compute_whitening(scatters: pd.Series) -> pd.Series:
        return scatters.map(
            lambda flat: _whitening_matrix(flat.reshape(math.isqrt(len(flat)), -1))
        )

    return fits.withColumn(
        "whitening", pandas_udf(compute_whitening, "array<double>")("scatter")
    )


def squared_mahalanobis_distance(
    coordinates: Sequence[str], center: str, whitening: str
) -> Column:
    """Return a point's squared Mahalanobis distance from a fit. Arguments are SQL expressions."""
    num_dims = len(coordinates)
    deviations = [f"({value} - {center}[{i}])" for i, value in enumerate(coordinates)]
    whitened_coords = (
        " + ".join(
            f"{whitening}[{i * num_dims + j}] * {deviations[j]}" for j in range(i + 1)
        )
        for i in range(num_dims)
    )
    return expr(" + ".join(f"pow({coord}, 2)" for coord in whitened_coords))


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the power series of the incomplete gamma function."""
    x, shape = value / 2, dof / 2
    powers = (shape + term for term in range(int(value) + 60))
    return sum(
        math.exp(power * math.log(x) - x - math.lgamma(power + 1)) for power in powers
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 20.0 * dof + 200
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _initial_fits(points: DataFrame, ridge: np.ndarray) -> DataFrame:
    """Build two initial fits per group.

    The median fit measures distance from the median, scaled by the standard deviation floors. The
    mean fit gives every row zero distance, so its first step yields the sample mean and covariance.
    """
    bin_widths = np.sqrt(ridge.diagonal()) / 4
    medians = [
        f"median(rint(vector[{i}] / {width}d)) * {width}d"
        for i, width in enumerate(bin_widths)
    ]
    whitening_by_start = {
        "median": _whitening_matrix(ridge),
        "mean": np.zeros(ridge.size),
    }
    start_structs = [
        struct(lit(start).alias("start"), lit(whitening.tolist()).alias("whitening"))
        for start, whitening in whitening_by_start.items()
    ]
    return (
        points.groupBy("group")
        .agg(count("*").alias("rows"), array(*map(expr, medians)).alias("center"))
        .select(
            "*", inline(array(*start_structs)), lit(math.inf).alias("log_determinant")
        )
        .selectExpr("*", "cast(NULL AS array<double>) AS scatter", "true AS improving")
    )


def _run_concentration_step(
    points: DataFrame,
    fits: DataFrame,
    ridge: np.ndarray,
    support_fraction: float,
    tolerance: float,
) -> DataFrame:
    """Run one C-step: refit each group to the rows nearest to its current fit."""
    num_dims = len(ridge)
    deviations = [f"(vector[{i}] - center[{i}])" for i in range(num_dims)]
    products = [f"{a} * {b}" for a, b in combinations_with_replacement(deviations, 2)]
    distance = squared_mahalanobis_distance(
        [f"vector[{i}]" for i in range(num_dims)], "center", "whitening"
    )
    distance_bucket = ceil(log2(1 + distance) * _SHELLS_PER_DOUBLING)
    bucket_sums = (
        lookup(points, fits, ["group"], "inner")
        .groupBy(
            "group",
            "start",
            "center",
            "log_determinant",
            distance_bucket.alias("shell"),
        )
        .agg(
            expr(
                f"array({', '.join(f'sum({term})' for term in ['1d', *deviations, *products])})"
            )
        )
        .toDF("group", "start", "center", "log_determinant", "shell", "sums")
    )

    def refit(group: pd.DataFrame) -> pd.DataFrame:
        previous_fit = group.iloc[0]
        sums = np.stack(group.sort_values("shell")["sums"])
        counts = sums[:, 0]
        support_size = math.ceil(support_fraction * counts.sum())
        weights = np.clip((support_size - counts.cumsum()) / counts + 1, 0, 1)
        shift, second_moments = np.split(
            weights @ sums[:, 1:] / support_size, [num_dims]
        )
        scatter = np.zeros_like(ridge)
        scatter[np.triu_indices(num_dims)] = scatter.T[np.triu_indices(num_dims)] = (
            second_moments
        )
        scatter -= np.outer(shift, shift)
        log_determinant = np.linalg.slogdet(scatter + ridge).logabsdet
        fit = {
            "group": previous_fit["group"],
            "start": previous_fit["start"],
            "rows": round(counts.sum()),
            "center": previous_fit["center"] + shift,
            "scatter": scatter.ravel(),
            "log_determinant": log_determinant,
            "whitening": _whitening_matrix(scatter + ridge),
            "improving": previous_fit["log_determinant"] - log_determinant >= tolerance,
        }
        return pd.DataFrame([fit])

    schema = f"group string, start string, {_FIT_SCHEMA}, whitening array<double>, improving boolean"
    return bucket_sums.groupBy("group", "start").applyInPandas(refit, schema)


def _whitening_matrix(scatter: np.ndarray) -> np.ndarray:
    return np.linalg.inv(np.linalg.cholesky(scatter)).ravel()
