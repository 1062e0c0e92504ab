"""Whitening against a full eigendecomposition, with odd vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidecast.llm.whitening import fixed_point, largest_eigenpairs, whiten


@pytest.mark.parametrize("size, count, falling", [(64, 32, 1.0), (200, 5, 0.97), (6, 6, 0.5), (1, 1, 1)])
def test_eigenpairs_are_exact(size, count, falling):
    draw = np.random.default_rng(1)
    axes = np.linalg.qr(draw.normal(size=(size, size)))[0]
    values = np.sort(draw.uniform(0.5, 1, size) * falling ** np.arange(size))[::-1]
    matrix = (axes * values) @ axes.T
    found, vectors = largest_eigenpairs(lambda v: matrix @ v, size, count)
    assert np.abs(found - values[:count]).max() < 1e-13
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13
    assert np.abs(vectors.T @ vectors - np.eye(count)).max() < 1e-13


def test_whitened_values_equal_a_full_decomposition(spark):
    draw = np.random.default_rng(2)
    made = draw.normal(size=(300, 12)) @ draw.normal(size=(12, 12))
    rows = [(2 ** 53 + i, v.tolist(), "x") for i, v in enumerate(made)]
    rows += [(1, None, "x"), (2, [None] + [0.0] * 11, "x"), (3, [float("nan")] * 12, "x"),
             (4, [float("inf")] * 12, "x"), (5, [1.0], "x"), (6, [], "x"),
             (2 ** 53, made[0].tolist(), "again")]
    table = spark.createDataFrame(rows, "vec_id bigint, vector array<double>, x string")
    found = whiten(table.select("vec_id", fixed_point(F.col("vector")).alias("v")), 5,
                   vector_col="v").toPandas()
    codes = np.floor(64 * np.vstack([made, made[:1]])).astype(np.int64) + 1_000_000
    n, sums = len(codes), codes.sum(axis=0)
    near = (n * codes - sums) / n
    values, axes = np.linalg.eigh(near.T @ near / n)
    wanted = (near @ axes[:, ::-1] / np.sqrt(values[::-1]))[:, :5]
    assert len(found) == 5 * n and set(found["n"]) == {n}
    for number, part in found.groupby("component"):
        own = part.drop_duplicates("vec_id").sort_values("vec_id")
        assert np.abs(np.abs(own["whitened"]) - np.abs(wanted[:300, number - 1])).max() < 1e-9
        assert own["deviation"].tolist() == ((n * codes - sums) ** 2).sum(axis=1)[:300].tolist()
        assert np.allclose(own["explained"], values[-number] / values.sum(), rtol=1e-10)
    assert 0 <= found["identity_error"].max() < 1e-10


def test_directions_without_variance_are_left_out(spark):
    line = [(i, [i, 2 * i, 7]) for i in range(20)]
    found = whiten(spark.createDataFrame(line, "vec_id int, x array<bigint>")).toPandas()
    assert set(found["component"]) == {1} and found["explained"].iloc[0] == pytest.approx(1)
    for rows in ([], [(1, [3, 4])] * 3):
        table = spark.createDataFrame(rows, "vec_id int, x array<bigint>")
        assert whiten(table).count() == 0
    far = spark.createDataFrame([(1, [2 ** 33, 0]), (2, [0, 1])], "vec_id int, x array<bigint>")
    assert {row["deviation"] for row in whiten(far).collect()} == {None}
