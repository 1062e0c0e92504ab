"""Ordinary least squares per group from sufficient statistics aggregated in Spark.

One ``groupBy`` reduces any number of rows per group to means and covariances, with partial
aggregation before the shuffle. Spark computes them from deviations, so a constant column
has a covariance of exactly zero. Only these numbers reach Python, where a small linear
system is solved. Predictions are then a linear expression evaluated by Spark.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.session import ship_package

RANK_TOL = 1e-9   # smallest singular value of the correlation matrix, relative to the largest


def moments(rows: DataFrame, keys, features, target: str) -> DataFrame:
    """Per group: n, the mean of every column and the covariance of every pair."""
    names = [*features, target]
    col = [F.col(n).cast("double") for n in names]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(c).alias(f"mean_{i}") for i, c in enumerate(col)]
    aggs += [F.covar_pop(col[i], col[j]).alias(f"cov_{i}_{j}")
             for i in range(len(col)) for j in range(i, len(col))]
    return rows.groupBy(*keys).agg(*aggs)


def _solve(pdf: pd.DataFrame, *, keys, p: int) -> pd.DataFrame:
    """Coefficients of each group; ``p`` features precede the target."""
    out = []
    for _, row in pdf.iterrows():
        mean = np.array([row[f"mean_{i}"] for i in range(p + 1)], float)
        cov = np.array([[row[f"cov_{min(i, j)}_{max(i, j)}"] for j in range(p + 1)]
                        for i in range(p)], float)
        if row["n"] <= p or not (np.isfinite(mean).all() and np.isfinite(cov).all()):
            continue
        # A constant or collinear feature leaves the correlations without full rank.
        scale = np.sqrt(np.diag(cov))
        if (scale == 0).any():
            continue
        sv = np.linalg.svd(cov[:, :p] / np.outer(scale, scale), compute_uv=False)
        if sv.min() <= RANK_TOL * sv.max():
            continue
        slopes = np.linalg.solve(cov[:, :p] / np.outer(scale, scale), cov[:, p] / scale) / scale
        out.append({**{k: row[k] for k in keys},
                    "coef": [mean[p] - slopes @ mean[:p], *slopes.tolist()]})
    return pd.DataFrame(out, columns=[*keys, "coef"])


def fit_ols(rows: DataFrame, keys, features, target: str,
            key_types: dict | None = None) -> DataFrame:
    """``keys, coef`` (intercept first) for each group whose design has full column rank."""
    sums = moments(rows, keys, features, target)
    ship_package(rows.sparkSession)
    kt = key_types or {}
    schema = ", ".join([f"{k} {kt.get(k, 'string')}" for k in keys] + ["coef array<double>"])
    solve_keys, p = list(keys), len(features)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        return _solve(pdf, keys=solve_keys, p=p)

    return sums.groupBy(*keys).applyInPandas(solve, schema)


def predict_ols(rows: DataFrame, coefs: DataFrame, keys, features) -> DataFrame:
    """Rows of groups with a fit, plus ``pred`` = intercept + sum coef_i * x_i."""
    joined = rows.join(coefs, list(keys))
    pred = F.element_at("coef", 1)
    for k, f in enumerate(features):
        pred = pred + F.element_at("coef", k + 2) * F.col(f).cast("double")
    return joined.withColumn("pred", pred).drop("coef")
