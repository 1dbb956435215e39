"""Logistic regression with a ridge penalty and standard errors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ridge_logit(rows: DataFrame, terms: dict[str, Column], outcome: Column, tolerance: float = 1e-10) -> dict[str, tuple[float, float]]:
    """The coefficient and standard error of each term, or nothing if all outcomes are equal.

    The coefficients maximise the log-likelihood minus half the sum of their squares; the
    intercept is free of that penalty. Each Newton step is one aggregation of ``rows``, of which
    only sums over pairs of terms reach the driver. Pass written rows, as every step reads them.
    """
    rows = rows.select(F.lit(1.0).alias("x0"), *[x.cast("double").alias(f"x{i + 1}") for i, x in enumerate(terms.values())], outcome.cast("double").alias("y"))
    n = len(terms) + 1
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    penalty = np.array([0.0] + [1.0] * len(terms))

    def sums(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """The maximised function with its gradient and negative Hessian."""
        score = sum(F.lit(float(b)) * F.col(f"x{i}") for i, b in enumerate(beta))
        at = rows.select("*", score.alias("score")).withColumn("p", 1 / (1 + F.exp(-F.col("score"))))
        likelihood = F.col("y") * F.col("score") - F.greatest("score", F.lit(0.0)) - F.log1p(F.exp(-F.abs("score")))
        found = at.agg(F.sum(likelihood), *[F.sum((F.col("y") - F.col("p")) * F.col(f"x{i}")) for i in range(n)],
                       *[F.sum(F.col("p") * (1 - F.col("p")) * F.col(f"x{i}") * F.col(f"x{j}")) for i, j in pairs]).first()
        curve = np.diag(penalty)
        for (i, j), value in zip(pairs, found[n + 1:]):
            curve[i, j] += value
            curve[j, i] = curve[i, j]
        return found[0] - beta @ (penalty * beta) / 2, np.array(found[1:n + 1]) - penalty * beta, curve

    ends = rows.agg(F.min("y"), F.max("y")).first()
    if ends[0] == ends[1]:
        return {}
    beta = np.zeros(n)
    value, slope, curve = sums(beta)
    while True:
        step = np.linalg.solve(curve, slope)
        if np.abs(step).max() < tolerance:
            errors = np.sqrt(np.diag(np.linalg.inv(curve)))
            return {term: (float(beta[i + 1]), float(errors[i + 1])) for i, term in enumerate(terms)}
        new = sums(beta + step)
        while new[0] < value - 1e-9 * abs(value):  # too far: the function is concave, so a shorter step rises
            step = step / 2
            new = sums(beta + step)
        beta = beta + step
        value, slope, curve = new
