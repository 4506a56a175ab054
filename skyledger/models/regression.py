"""Linear regression that is robust to outliers in the feed."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from skyledger.functions.numbers import clamp

IRLS_ITERATIONS = 2
# Residuals are clipped to this multiple of the scale so that sums cannot overflow. Clipped rows have negligible weight.
OUTLIER_SCALES = 1000
# Weight of the baseline prediction, as an equivalent number of rows that match it exactly.
PRIOR_WEIGHT = 5.0
# Ridge penalty, relative to each term's magnitude, that keeps the fit stable with collinear features.
RIDGE = 1e-8


def fit_robust(
    training_df: DataFrame,
    label: Column,
    features: Sequence[Column],
    guess: Column,
    scale: float,
) -> Column:
    """Regress ``label`` on finite ``features`` and return the prediction as a column expression.

    Uses iteratively reweighted least squares (IRLS) with Cauchy weights: a residual of ``scale`` gets half
    weight. The model fits a regularised correction to the baseline ``guess``, so the prediction equals the
    baseline when there is no training data and moves away from it smoothly as the row count grows.
    """
    residual = clamp(label - guess, -OUTLIER_SCALES * scale, OUTLIER_SCALES * scale)
    labelled = training_df.filter(label.isNotNull())
    terms = [lit(1.0), *features]
    correction = lit(0.0)
    for _ in range(IRLS_ITERATIONS):
        equations = _normal_equations(
            labelled,
            terms,
            residual,
            1 / (1 + F.pow((residual - correction) / scale, 2)),
        )
        correction = sum(
            term * float(coef)
            for term, coef in zip(terms, _solve_normal_equations(equations))
        )
    return guess + correction


def _normal_equations(
    df: DataFrame, terms: list[Column], label: Column, weight: Column
) -> np.ndarray:
    """Compute the augmented matrix ``[X'WX | X'Wy]`` of the weighted normal equations in a single scan."""
    names = [f"value_{i}" for i in range(len(terms) + 1)]
    sum_exprs = [
        f"coalesce(sum(weight * {a} * {b}), 0)" for a in names[:-1] for b in names
    ]
    sums = (
        df.select(weight, *terms, label)
        .toDF("weight", *names)
        .selectExpr(*sum_exprs)
        .first()
    )
    return np.array(sums, float).reshape(len(terms), -1)


def _solve_normal_equations(equations: np.ndarray) -> np.ndarray:
    """Solve for the coefficients. Terms are normalised first, as they may differ by many orders of magnitude.

    The first term is the constant 1, so its weighted sum of squares is the total row weight.
    Small samples get a stronger ridge penalty.
    """
    gram = equations[:, :-1]
    rhs = equations[:, -1]
    total_weight = equations[0, 0]
    norms = np.where(gram.diagonal() > 0, np.sqrt(gram.diagonal()), 1.0)
    ridge = (RIDGE + 1 / (total_weight + PRIOR_WEIGHT) ** 2) * np.eye(len(norms))
    return (
        np.linalg.solve(gram / np.outer(norms, norms) + ridge, rhs / norms)
        / norms
        * total_weight
        / (total_weight + PRIOR_WEIGHT)
    )
