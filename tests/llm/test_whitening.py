"""Singular values, directions and whitened rows against numpy's own solvers."""

from __future__ import annotations

import numpy as np
import pytest

from reelrank.llm.whitening import bidiagonal, singular_vectors, squared_singular_values, whiten

SCHEMA = "vec_id long, embedding array<float>, x string, n int"


@pytest.mark.parametrize("kind", ["plain", "equal values", "low rank", "mixed scales"])
def test_solver(kind):
    rng = np.random.default_rng(4)
    for width in (1, 2, 3, 9, 30):
        r = np.triu(rng.integers(-9, 9, (width, width)).astype(float))
        if kind == "equal values":
            r = np.eye(width) * rng.integers(1, 3, width)
        elif kind == "low rank":
            r[:, width // 2 :] = 0
        elif kind == "mixed scales":
            r *= 10.0 ** rng.integers(-4, 4, width)
        diagonal, above, v = bidiagonal(r)
        squares = squared_singular_values(diagonal, above)
        expected = np.linalg.svd(r, compute_uv=False) ** 2
        assert np.allclose(squares, expected, rtol=1e-9, atol=1e-13 * max(1, expected[0]))
        kept = squares[squares > 1e-13 * squares[0]]
        directions = v @ singular_vectors(diagonal, above, kept)
        assert np.allclose(directions.T @ directions, np.eye(len(kept)), atol=1e-10)
        assert np.allclose(r.T @ (r @ directions), directions * kept, atol=1e-11 * max(1, expected[0]))


def test_whitened_rows(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(400, 6)) * [3, 2, 1.5, 1, 0.5, 0.1]).astype(np.float32)
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(vectors)]
    rows += [(0, vectors[0].tolist(), "x", 1)] * 50 + [(None, vectors[1].tolist(), None, None)]
    odd = [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0], []]
    table = spark.createDataFrame(rows + [(900 + i, v, "x", 1) for i, v in enumerate(odd)], SCHEMA).repartition(5)
    found = whiten(table, 4).toPandas()
    x = np.floor(vectors.astype(float) * 256)
    n, total = len(x), x.sum(axis=0)
    values, directions = np.linalg.eigh((x - total / n).T @ (x - total / n) / n)
    values, directions = values[::-1], directions[:, ::-1]
    expected = (x - total / n) @ directions[:, :4] / np.sqrt(values[:4])
    assert len(found) == 4 * len(rows) and set(found["n"]) == {n}
    assert found["identity_error"].max() < 1e-9 and found["identity_error"].nunique() == 1
    for k in range(4):
        part = found[(found["component"] == k + 1) & found["vec_id"].notna()].drop_duplicates("vec_id").sort_values("vec_id")
        assert np.allclose(part["explained"], values[k] / values.sum())
        assert [int(d) for d in part["deviation"]] == ((n * x - total) ** 2).sum(axis=1).astype(int).tolist()
        got = part["whitened"].to_numpy()
        assert np.allclose(got * np.sign(got[0]), expected[:, k] * np.sign(expected[0, k]), atol=1e-9)


def test_no_variance(spark):
    for rows in ([], [(1, None, "x", 1)], [(1, [1.0, 2.0], "x", 1), (2, [1.0, 2.0], "x", 1)]):
        assert whiten(spark.createDataFrame(rows, SCHEMA), 4).collect() == []
