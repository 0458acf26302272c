"""Whiten embeddings by the singular values of their centred matrix.

Tasks reduce blocks of centred rows to small triangles by QR, and triangles to
one.  Householder reflections make that triangle bidiagonal, the differential
quotient-difference algorithm with shifts (dqds) finds its singular values, and
twisted factorisations give the directions.  The covariance matrix is never formed, so
small components keep their precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.storage import written

STEPS = 256
STACKED = 32
EPS = np.finfo(float).eps


class Whitening(NamedTuple):
    """Means, unit directions (a column each) and variances by falling variance, of ``n`` distinct vectors."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates of the rows of ``x``."""
        return (x - self.sums / self.n) @ self.directions / np.sqrt(self.variances)


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of ``B`` and the orthogonal ``V`` in ``r = U B V.T``, by Householder reflections."""
    r, n = r.copy(), r.shape[1]
    v = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        scale = np.abs(x).max(initial=0)
        h = x / scale if scale else np.zeros_like(x)
        if scale:
            h[0] += np.copysign(np.linalg.norm(h), h[0])
            h /= np.linalg.norm(h)
        return h

    for k in range(n):
        h = reflector(r[k:, k])
        r[k:, k:] -= 2 * np.outer(h, h @ r[k:, k:])
        if k < n - 2:
            h = reflector(r[k, k + 1 :])
            r[k:, k + 1 :] -= 2 * np.outer(r[k:, k + 1 :] @ h, h)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ h, h)
    return np.diagonal(r).copy(), np.diagonal(r, 1).copy(), v


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One step of dqds; nothing where the shift exceeds the smallest squared singular value."""
    d, new_q, new_e = q[0] - shift, [], []
    for i in range(len(q) - 1):
        if not d >= 0:
            return None
        new_q.append(d + e[i])
        ratio = q[i + 1] / new_q[i] if new_q[i] > 0 else 0.0
        new_e.append(e[i] * ratio)
        d = (d * ratio if new_q[i] > 0 else q[i + 1]) - shift
    return (new_q + [d], new_e) if d >= 0 else None


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squared singular values of an upper bidiagonal matrix, falling."""
    q, e = (diagonal**2).tolist(), (above**2).tolist()
    found, shifted = [], 0.0
    while q:
        if len(q) == 1 or e[-1] <= EPS * EPS * (shifted + q[-1]):
            found.append(shifted + q.pop())
            if e:
                e.pop()
            continue
        total, product = q[-2] + e[-1] + q[-1], q[-2] * q[-1]
        last = 2 * product / (total + np.sqrt(max(0.0, total * total - 4 * product))) if total else 0.0
        shift = max(0.0, last - (np.sqrt(e[-2] * q[-2]) if len(e) > 1 else EPS * last))
        for s in (shift, shift / 4, 0.0):
            step = _qd_step(q, e, s)
            if step:
                (q, e), shifted = step, shifted + s
                break
    return np.sort(np.array(found))[::-1]


def singular_vectors(diagonal: np.ndarray, above: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Right singular vectors of a bidiagonal matrix for falling squared singular values, by twisted factorisation.

    ``B.T @ B`` less the value is factored from the top and from the bottom; the
    two meet where the vector is largest.  Vectors of equal or close values are
    made orthogonal, each meeting where the earlier ones leave something.
    """
    n = len(diagonal)
    main = diagonal**2 + np.concatenate([[0], above**2])
    off = diagonal[:-1] * above
    tiny = EPS * max(main.max(initial=0), 1e-300)
    solid = lambda x: x if abs(x) > tiny * EPS else tiny * EPS
    found = np.zeros((n, len(squares)))
    for j, value in enumerate(squares):
        down, up = main - value, main - value
        for i in range(1, n):
            down[i] -= off[i - 1] ** 2 / solid(down[i - 1])
        for i in range(n - 2, -1, -1):
            up[i] -= off[i] ** 2 / solid(up[i + 1])
        close = found[:, :j][:, np.abs(squares[:j] - value) <= 1e-3 * abs(value)]
        best, most = None, 0.0
        for k in np.argsort(np.abs(down + up - main + value), kind="stable"):
            z = np.zeros(n)
            z[k] = 1
            for i in range(k - 1, -1, -1):
                z[i] = -off[i] * z[i + 1] / solid(down[i])
            for i in range(k, n - 1):
                z[i + 1] = -off[i] * z[i] / solid(up[i + 1])
            z /= np.linalg.norm(z)
            for _ in range(2):
                z -= close @ (close.T @ z)
            left = np.linalg.norm(z)
            if left > most:
                best, most = z / left, left
            if most > 0.1:
                break
        found[:, j] = best
    return found


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy()
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def _reduced(centre: np.ndarray):
    """Task that reduces rows, less ``centre``, to a triangle with the same singular values."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, len(centre)))
        for batch in batches:
            if len(batch):
                r = np.linalg.qr(np.concatenate([r, _matrix(batch["x"]) - centre]), mode="r")
        if len(r):
            yield pa.RecordBatch.from_pydict({"x": pa.array(list(r), pa.list_(pa.float64()))})

    return run


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task that adds its vectors up."""
    for batch in batches:
        if len(batch):
            total = _matrix(batch["x"]).sum(axis=0)
            yield pa.RecordBatch.from_pydict({"i": np.arange(len(total)), "total": total, "n": np.full(len(total), len(batch))})


def steps_of(embeddings: DataFrame, vector: str = "embedding") -> DataFrame:
    """``embeddings`` with the vectors in whole steps of 1/256 as ``x``, without rows that can't be used.

    These are null vectors, vectors with null or non-finite entries, and vectors
    whose length isn't the table's most common one (of equally common ones, the longest).
    """
    usable = embeddings.where(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))
    sizes = usable.groupBy(F.size(vector).alias("size")).count().where("size > 0")
    common = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    x = F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS).cast("long"))
    return usable.where(F.size(vector) == (common["size"] if common else -1)).withColumn("x", x)


def fit_whitening(vectors: DataFrame, components: int) -> tuple[Whitening, DataFrame] | None:
    """Fit on each distinct ``x`` of ``vectors`` once; nothing for an empty table.

    Returns the model and the distinct vectors.  Components without variance are left out, so there may be fewer.
    """
    distinct = written(vectors.select("x").distinct())
    sums = distinct.mapInArrow(_sums, "i long, total long, n long")
    sums = sums.groupBy("i").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow().sort_by("i")
    if not len(sums):
        return None
    n, totals = sums["n"][0].as_py(), sums["total"].to_numpy()
    width = len(totals)
    rows = written(distinct.mapInArrow(_reduced(totals / n), "x array<double>"))
    while (left := rows.count()) > width:
        rows = rows.repartition(-(-left // (STACKED * width)))
        rows = written(rows.mapInArrow(_reduced(np.zeros(width)), "x array<double>"))
    triangle = _matrix(rows.toArrow()["x"].combine_chunks())
    triangle = np.concatenate([triangle, np.zeros((width - len(triangle), width))])
    diagonal, above, v = bidiagonal(triangle)
    squares = squared_singular_values(diagonal, above)
    kept = squares[:components][squares[:components] > width * EPS * squares[0]]
    directions = v @ singular_vectors(diagonal, above, kept)
    return Whitening(n, totals, directions, kept / n, float(squares.sum() / n)), distinct


def _moments(model: Whitening):
    """Task that adds up the whitened coordinates of its vectors and their products."""

    def run(batches):
        for batch in batches:
            if len(batch):
                w = model.project(_matrix(batch["x"]))
                w = np.concatenate([w, np.ones((len(w), 1))], axis=1)
                i, j = np.indices((w.shape[1],) * 2).reshape(2, -1)
                yield pa.RecordBatch.from_pydict({"i": i, "j": j, "total": (w.T @ w).ravel()})

    return run


def identity_error(model: Whitening, distinct: DataFrame) -> float:
    """Largest difference between the whitened vectors' covariance and the identity."""
    moments = distinct.mapInArrow(_moments(model), "i long, j long, total double").groupBy("i", "j").agg(F.sum("total"))
    size = len(model.variances) + 1
    total = np.zeros((size, size))
    for i, j, value in moments.collect():
        total[i, j] = value
    mean = total[:-1, -1] / model.n
    return float(np.abs(total[:-1, :-1] / model.n - np.outer(mean, mean) - np.eye(size - 1)).max(initial=0))


def _projected(model: Whitening):
    def run(batches):
        for batch in batches:
            x = _matrix(batch["x"])
            w = model.project(x) if len(batch) else x
            added = {"whitened": pa.array(list(w), pa.list_(pa.float64())), "square": (x * x).sum(axis=1), "dot": x @ model.sums if len(batch) else x.sum(axis=1)}
            yield pa.RecordBatch.from_pydict({"vec_id": batch["vec_id"]} | added)

    return run


def whiten(embeddings: DataFrame, components: int) -> DataFrame:
    """Project ``embeddings(vec_id, embedding)`` on their main components, each scaled to variance 1.

    One row for each usable row (see ``steps_of``) and component, numbered from 1 by
    falling variance: ``n`` (distinct vectors fitted), ``deviation`` (squared distance of ``n``
    times the vector from the sum of all, exact), ``whitened``, ``explained`` (the component's
    share of all variance) and ``identity_error`` (how far the fitted vectors are from white).
    Repeated rows are fitted once and returned each time.  A table without usable
    rows or without variance gives an empty result.  Other columns are not read.

    The driver holds one triangle of the vectors' width, whatever the number of rows.
    """
    id_type = embeddings.schema["vec_id"].dataType.simpleString()
    vectors = steps_of(embeddings.select("vec_id", "embedding")).select("vec_id", "x")
    fitted = fit_whitening(vectors, components)
    schema = "vec_id {}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if fitted is None or not len(fitted[0].variances):
        return embeddings.sparkSession.createDataFrame([], schema.format(id_type))
    model, distinct = fitted
    error = identity_error(model, distinct)
    wide = "decimal(38,0)"
    n, sums = F.lit(model.n).cast("decimal(19,0)"), F.lit(sum(int(s) ** 2 for s in model.sums)).cast(wide)
    deviation = (n * F.col("square")).cast(wide) * n - (n * F.col("dot")).cast(wide) * 2 + sums
    shares = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances])
    rows = vectors.mapInArrow(_projected(model), f"vec_id {id_type}, whitened array<double>, square long, dot long")
    rows = rows.withColumn("deviation", deviation.cast(wide)).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )
