"""Whitening of embedding tables by their principal components.

The components are found by the Jacobi-Davidson method without ever forming the covariance
matrix. Spark multiplies it with a few vectors at a time: every task centres its rows, applies
them twice and adds up, so the driver sees as many numbers as those vectors have. Around these
products the method keeps a small search space. Its best approximations (Rayleigh-Ritz) are
locked once their residuals are down to rounding, and the others are improved by solving
projected correction equations with a few steps of MINRES.

Entries are whole numbers (see :func:`fixed_point`). Sums of them are exact, so neither the
mean nor the centring depends on how many rows there are or in which order they are added.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.session import cut_lineage

LARGEST_ENTRY = 2.0 ** 40
SPARE = 8                    # search directions beyond the wanted ones
INNER_STEPS = 4              # of MINRES, one pass over the vectors each
MOST_ROUNDS = 100
_ROUNDING = float(np.finfo(float).eps)

Product = Callable[[np.ndarray], np.ndarray]


def fixed_point(vector: Column, scale: int = 64, offset: int = 1_000_000) -> Column:
    """Each entry c of a vector as the whole number ``floor(scale * c) + offset``.

    Null if the vector is, or if an entry is null, not finite, or beyond 2^40 in size.
    """
    return F.when(F.forall(vector, lambda c: F.abs(c) < LARGEST_ENTRY), F.transform(
        vector, lambda c: F.floor(c.cast("double") * scale) + offset))


class Whitening(NamedTuple):
    """What turns a vector x into ``(x - mean) @ axes``, values of unit variance."""

    rows: int
    sums: np.ndarray         # per dimension, exact
    axes: np.ndarray         # eigenvectors by falling eigenvalue, over its root
    explained: np.ndarray    # each eigenvalue's share of the total variance
    error: float             # largest entry of the whitened covariance minus the identity


def centred(vectors: np.ndarray, rows: int, sums: np.ndarray) -> np.ndarray:
    """Whole-numbered vectors minus their mean, exact up to the last rounding."""
    whole, rest = np.divmod(sums, rows)
    return (vectors - whole) - rest / rows


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _total(vectors: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray],
           kind: str = "double") -> np.ndarray:
    """Sum of ``part`` over all vectors, a flat array whose size does not depend on them."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                value = part(_matrix(batch, width)).ravel()
                total = value if total is None else total + value
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)],
                ["at", "value"])

    found = (vectors.select("x").mapInArrow(add, f"at int, value {kind}")
             .groupBy("at").agg(F.sum("value").alias("value")).collect())
    return np.array([row["value"] for row in sorted(found)])


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """Fit to the column ``x`` of whole-numbered vectors, all of one length.

    Directions without variance are left out, so there may be fewer components. None if there
    is no vector.
    """
    first = vectors.select(F.size("x")).first()
    if first is None:
        return None
    width = first[0]
    # The last entry counts the rows.
    sums = _total(vectors, width, lambda x: np.append(x.sum(axis=0), len(x)), "bigint")
    sums, rows = sums[:-1], int(sums[-1])
    variance = _total(vectors, width,
                      lambda x: np.square(centred(x, rows, sums)).sum(axis=0)).sum() / rows

    def product(directions: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            own = centred(x, rows, sums)
            return own.T @ (own @ directions)

        return _total(vectors, width, part).reshape(directions.shape) / rows

    values, axes = largest_eigenpairs(product, width, min(components, width))
    kept = values > 16 * width * _ROUNDING * variance
    values, axes = values[kept], axes[:, kept] / np.sqrt(values[kept])

    def moments(x: np.ndarray) -> np.ndarray:
        own = centred(x, rows, sums) @ axes
        return np.vstack([own.sum(axis=0), own.T @ own])

    error = 0.0
    if len(values):
        found = _total(vectors, width, moments).reshape(-1, len(values)) / rows
        error = float(np.abs(found[1:] - np.outer(found[0], found[0]) - np.eye(len(values))).max())
    return Whitening(rows, sums, axes, values / variance if variance else values, error)


def largest_eigenpairs(product: Product, size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors.

    ``product`` multiplies the ``size`` x ``size`` matrix, which has no negative eigenvalue,
    with the columns it is given.
    """
    start = min(size, count + SPARE)
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(size, start)))[0]
    image = product(basis)
    locked = np.empty((size, 0))
    top = 0.0
    for _ in range(MOST_ROUNDS):
        values, turn = np.linalg.eigh((basis.T @ image + image.T @ basis) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        top = max(top, values[0])
        residual = image - basis * values
        residual -= locked @ (locked.T @ residual)
        far = np.linalg.norm(residual, axis=0) > size * _ROUNDING * top
        # A search space that is the whole space has exact pairs, whatever rounding leaves.
        done = int(far.argmax()) if far.any() and locked.shape[1] + len(values) < size else len(far)
        done = min(done, count - locked.shape[1])
        wanted = count - locked.shape[1] - done
        locked = np.hstack([locked, basis[:, :done]])
        if not wanted:
            break
        basis, image, values = basis[:, done:], image[:, done:], values[done:]
        residual = residual[:, done:]
        change = minres(product, values[:wanted], np.hstack([locked, basis[:, :wanted]]),
                        -residual[:, :wanted])
        if basis.shape[1] > 3 * start:       # go on from the best directions only
            basis, image = basis[:, :start], image[:, :start]
        new = orthonormal(change, np.hstack([locked, basis]))
        basis, image = np.hstack([basis, new]), np.hstack([image, product(new)])
    else:
        raise RuntimeError(f"no convergence in {MOST_ROUNDS} rounds")
    # Once more from fresh products, free of what the rounds have rounded off.
    locked = np.linalg.qr(locked)[0]
    small = locked.T @ product(locked)
    values, turn = np.linalg.eigh((small + small.T) / 2)
    return values[::-1], locked @ turn[:, ::-1]


def orthonormal(vectors: np.ndarray, against: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``vectors`` add to the span of orthonormal columns."""
    lengths = np.linalg.norm(vectors, axis=0)
    vectors = vectors[:, lengths > 0] / lengths[lengths > 0]
    for _ in range(2):                       # the second time removes what rounding has left
        vectors = vectors - against @ (against.T @ vectors)
        left, sizes, _ = np.linalg.svd(vectors, full_matrices=False)
        vectors = left[:, sizes > 1e-10]
    return vectors[:, :against.shape[0] - against.shape[1]]


def minres(product: Product, shifts: np.ndarray, against: np.ndarray,
           right: np.ndarray) -> np.ndarray:
    """Approximate solutions t of ``(A - shift) t = right``, orthogonal to ``against``.

    All columns take their steps together, so each step is one product.
    """
    def project(vectors: np.ndarray) -> np.ndarray:
        return vectors - against @ (against.T @ vectors)

    def ratio(above: np.ndarray, below: np.ndarray) -> np.ndarray:
        return np.divide(above, below, out=np.zeros_like(above), where=below > 0)

    ahead = project(right)
    beta = np.linalg.norm(ahead, axis=0)
    solution, before = np.zeros_like(right), np.zeros_like(right)
    way, way_before = np.zeros_like(right), np.zeros_like(right)
    cosine = cosine_before = np.ones_like(beta)
    sine = sine_before = np.zeros_like(beta)
    left = beta
    for _ in range(INNER_STEPS):
        now = ratio(ahead, np.broadcast_to(beta, ahead.shape))
        ahead = project(product(now) - now * shifts)
        alpha = (now * ahead).sum(axis=0)
        ahead = ahead - now * alpha - before * beta
        beta_next = np.linalg.norm(ahead, axis=0)
        delta = cosine * alpha - cosine_before * sine * beta
        length = np.hypot(delta, beta_next)
        step = (now - way_before * (sine_before * beta)
                - way * (sine * alpha + cosine_before * cosine * beta))
        way, way_before = ratio(step, np.broadcast_to(length, step.shape)), way
        cosine, cosine_before = ratio(delta, length), cosine
        sine, sine_before = ratio(beta_next, length), sine
        solution = solution + way * (cosine * left)
        left = -sine * left
        before, beta = now, beta_next
    return solution


def whiten(vectors: DataFrame, components: int = 32, id_col: str = "vec_id",
           vector_col: str = "x") -> DataFrame:
    """Every vector's whitened value for each principal component, by falling variance.

    Rows ``(<id_col>, component, n, deviation, whitened, explained, identity_error)`` for
    components 1 to ``components``: ``n`` vectors were fitted, ``deviation`` is the exact sum of
    ``(n * x - sum of x)^2`` over a vector's dimensions (null if it does not fit a long), and
    ``explained`` the component's share of the variance. ``identity_error`` is the largest
    entry, of all components' covariance minus the identity. Vectors are arrays of longs. Null
    and empty ones and those that lack the most frequent length (of equally frequent ones the
    longest) are left out, and so are components without variance; equal vectors leave no rows.
    Repeated rows and null ids are treated like any other; other columns are ignored.
    """
    given = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("x")).where("size(x) > 0")
    given = cut_lineage(given)
    usual = given.groupBy(F.size("x").alias("width")).count().orderBy(
        F.desc("count"), F.desc("width")).first()
    used = given.where(F.size("x") == (usual["width"] if usual else 0))
    model = fit_whitening(used, components)
    kind = dict(given.dtypes)["id"]
    return used.mapInArrow(_whitener(model), (
        f"id {kind}, component int, n bigint, deviation bigint, whitened double, "
        "explained double, identity_error double")).withColumnRenamed("id", id_col)


def _whitener(model: Whitening | None):
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            own = _matrix(batch, len(model.sums))
            near = centred(own, model.rows, model.sums)
            count = model.axes.shape[1]
            large = np.square(near * model.rows).sum(axis=1) > 2.0 ** 62.9
            exact = np.square(own * model.rows - model.sums).sum(axis=1)
            total = len(own) * count
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(np.repeat(np.arange(len(own)), count))),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(own))),
                pa.array(np.full(total, model.rows)),
                pa.array(np.repeat(exact, count), mask=np.repeat(large, count)),
                pa.array((near @ model.axes).ravel()),
                pa.array(np.tile(model.explained, len(own))),
                pa.array(np.full(total, model.error))],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return apply
