"""Whiten vectors: centre them, turn them onto their principal axes and scale each axis to variance one.

The axes are the leading eigenvectors of the covariance, found by the
Jacobi-Davidson method.  It never forms the covariance: Spark keeps the centred
vectors as blocks, and each step multiplies them by a few directions at a time.
From a small subspace it takes the best approximations (Rayleigh-Ritz), solves
a projected correction equation for each of them roughly by MINRES, and adds
the solutions to the subspace.  Finished axes are locked and kept out of
further work, until all of them are exact to double precision.

Copies of a vector count once.  Integer vectors are summed exactly.

Defined results for odd input: vectors that are NULL or hold NULL or non-finite
entries are left out, as are those of another length than most; axes without
any variance are left out, so constant or empty tables give no axes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.session import shared_dir

INNER_STEPS = 6
BLOCK_ROWS = 4096
PRECISION = 64 * np.finfo(float).eps  # of a residual, relative to the largest eigenvalue

Product = Callable[[np.ndarray], np.ndarray]


@dataclass
class Whitening:
    """``n`` different vectors with these ``sums``; ``axes`` are columns, by falling ``variances``.

    ``total`` is the variance over all dimensions; ``identity_error`` is the largest
    entry by which the whitened vectors' covariance differs from the identity.
    """

    n: int
    sums: list
    axes: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float


def usable(vectors: DataFrame, column: str = "vector") -> DataFrame:
    """Rows whose vector is complete and finite."""
    whole = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & whole)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _shift(n: int, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The mean as a whole number and a rest below one, so that large integers are centred without rounding."""
    whole = np.array([int(s) // n for s in sums.tolist()], np.float64)
    return whole, np.array([float(s - int(w) * n) / n for s, w in zip(sums.tolist(), whole)])


def fit(vectors: DataFrame, k: int = 16, column: str = "vector") -> Whitening:
    """The ``k`` axes of largest variance of the different vectors in ``column``."""
    spark = vectors.sparkSession
    shared_dir(spark)
    rows = usable(vectors, column).select(F.col(column).alias("vector"))
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:
        return Whitening(0, [], np.empty((0, 0)), np.empty(0), 0.0, 0.0)
    rows = rows.where(F.size("vector") == size[0]).distinct().checkpoint()
    # One row a dimension comes back.
    totals = rows.select(F.posexplode("vector").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("s"), F.count("*").alias("n"))
    found = sorted(totals.collect())
    n, sums = found[0]["n"], np.array([r["s"] for r in found])
    whole, rest = _shift(n, sums)

    def centred(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                block = _matrix(batch.column(0).slice(at, BLOCK_ROWS)) - whole - rest
                yield pa.record_batch([pa.array([block.tobytes()], pa.binary())], ["block"])

    # As many parts as the cluster has cores: each gives one small matrix per product, whatever the number of vectors.
    blocks = rows.coalesce(spark.sparkContext.defaultParallelism).mapInArrow(centred, "block binary").persist()

    def product(directions: np.ndarray) -> np.ndarray:
        """The covariance times some directions."""
        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out = np.zeros(directions.shape)
            for batch in batches:
                for block in batch.column(0):
                    x = np.frombuffer(block.as_buffer(), np.float64).reshape(-1, len(directions))
                    out += x.T @ (x @ directions)
            yield pa.record_batch([pa.array([out.tobytes()], pa.binary())], ["sums"])

        parts = blocks.mapInArrow(partial, "sums binary").collect()
        return sum(np.frombuffer(p[0]).reshape(directions.shape) for p in parts) / n

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((np.square(np.frombuffer(b.as_buffer())).sum() for batch in batches for b in batch.column(0)), 0.0)
        yield pa.record_batch([pa.array([total], pa.float64())], ["total"])

    try:
        total = blocks.mapInArrow(squares, "total double").agg(F.sum("total")).first()[0] / n
        variances, axes = largest_eigenpairs(product, size[0], min(k, size[0]))
        scaled = axes / np.sqrt(variances)
        error = np.abs(scaled.T @ product(scaled) - np.eye(len(variances))).max(initial=0) if len(variances) else 0.0
    finally:
        blocks.unpersist()
    return Whitening(n, sums.tolist(), axes, variances, total, float(error))


def whiten(vectors: DataFrame, model: Whitening, column: str = "vector") -> DataFrame:
    """All usable rows with ``whitened``: the position of their vector on each axis, in standard deviations."""
    width = len(model.sums)
    kept = usable(vectors, column).where(F.size(column) == width)
    whole, rest = _shift(model.n, np.array(model.sums)) if model.n else (np.empty(0), np.empty(0))
    scaled = model.axes / np.sqrt(model.variances)

    @F.pandas_udf("array<double>")
    def project(values):
        x = np.stack(values.to_numpy()) - whole - rest if len(values) else np.empty((0, width))
        return type(values)(list(x @ scaled))

    return kept.withColumn("whitened", project(F.col(column)))


def largest_eigenpairs(product: Product, size: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix without negative ones, and their unit eigenvectors.

    ``product`` multiplies the matrix by the columns it is given.  Eigenvalues
    that are zero beside the largest are left out.
    """
    most = max(4 * k + 8, 40)  # directions in the subspace before it starts anew from the best ones
    rng = np.random.default_rng(0)
    locked, values = np.empty((size, 0)), np.empty(0)
    space = np.linalg.qr(rng.standard_normal((size, min(size, k + 4))))[0]
    image = product(space)
    while True:
        theta, turn = np.linalg.eigh((space.T @ image + image.T @ space) / 2)
        theta, turn = theta[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn
        residual = image - space * theta
        residual -= locked @ (locked.T @ residual)
        scale = max(theta[0], *values, 1e-300)
        wanted = min(k - len(values), len(theta))
        norms = np.linalg.norm(residual[:, :wanted], axis=0)
        full = len(values) + len(theta) == size  # nothing is left to add, so these are as exact as they get
        done = wanted if full else int(np.argmax(np.append(norms > PRECISION * scale, True)))
        locked, values = np.column_stack([locked, space[:, :done]]), np.append(values, theta[:done])
        if len(values) == k or full:
            order = np.argsort(-values, kind="stable")
            order = order[values[order] > size * PRECISION * scale]
            return values[order], locked[:, order]
        space, image, theta, residual = space[:, done:], image[:, done:], theta[done:], residual[:, done:wanted]
        if len(theta) + k > most:
            keep = max(k + 4 - done, 2 * (k - len(values)))
            space, image, theta = space[:, :keep], image[:, :keep], theta[:keep]
        near = np.column_stack([locked, space])
        steps = _corrections(product, theta[:residual.shape[1]], residual, near)
        steps = _orthonormal(steps, near)
        if not steps.shape[1]:
            steps = _orthonormal(rng.standard_normal((size, min(k, size - near.shape[1]))), near)
        space, image = np.column_stack([space, steps]), np.column_stack([image, product(steps)])


def _orthonormal(x: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Unit columns that span what ``x`` adds to the columns of ``near``."""
    for _ in range(2):  # twice, for orthogonality to double precision
        x = x - near @ (near.T @ x)
        x, upper = np.linalg.qr(x)
        x = x[:, np.abs(np.diag(upper)) > 1e-12 * np.abs(upper).max(initial=1e-300)]
    return x[:, :len(x) - near.shape[1]]


def _corrections(product: Product, theta: np.ndarray, residual: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Rough solutions t of (A - theta) t = -residual, orthogonal to ``near``, one a column, by MINRES in lockstep."""
    def project(x: np.ndarray) -> np.ndarray:
        return x - near @ (near.T @ x)

    v = project(-residual)
    beta = np.linalg.norm(v, axis=0)
    alive = beta > 0
    v = np.divide(v, beta, out=np.zeros_like(v), where=alive)
    before = w = w_before = np.zeros_like(v)
    answer, left, coupling = np.zeros_like(v), beta.copy(), np.zeros_like(beta)
    cos = cos_before = np.ones_like(beta)
    sin = sin_before = np.zeros_like(beta)
    for _ in range(INNER_STEPS):
        # One Lanczos step, then the new column of the tridiagonal matrix is turned into triangular form.
        new = project(product(v)) - theta * v - coupling * before
        alpha = (v * new).sum(0)
        new -= alpha * v
        onward = np.linalg.norm(new, axis=0)
        top = sin_before * coupling
        middle = cos * cos_before * coupling + sin * alpha
        corner = cos * alpha - sin * cos_before * coupling
        length = np.hypot(corner, onward)
        usable_length = np.where(length > 0, length, 1)
        cos_before, sin_before, cos, sin = cos, sin, corner / usable_length, onward / usable_length
        w_before, w = w, (v - middle * w - top * w_before) / usable_length
        answer += np.where(length > 0, cos * left, 0) * w
        left = -sin * left
        before, v = v, np.divide(new, onward, out=np.zeros_like(new), where=onward > 1e-14 * beta.max(initial=0))
        coupling = onward
    return answer
