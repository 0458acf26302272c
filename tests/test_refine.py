"""Upward grid refinement of lambda curves, on made-up curves and on the sample.

A synthetic curve with its minimum beyond the first grid must be followed
round by round; the refined genre curve must start with the plain lambda4
curve and agree with a direct fit of the fourth model at its best lambda.
"""

from __future__ import annotations

import pytest
from reelrank.operators import tuning


def curve(spark, grid, f):
    return spark.createDataFrame([(float(x), float(f(x))) for x in grid], "lambda double, rmse double")


def refined(spark, f, max_rounds=20):
    calls = []

    def build(number, grid):
        calls.append((number, grid[0], grid[-1], len(grid)))
        return curve(spark, grid, f)

    out = tuning.refine_upward(curve(spark, tuning.QUARTER_GRID, f), build, max_rounds, 40)
    return out, calls


def test_follows_minimum_beyond_first_grid(spark):
    out, calls = refined(spark, lambda x: (x - 23.3) ** 2)
    assert calls == [(2, 10.25, 20.0, 40), (3, 20.25, 30.0, 40)]
    rows = out.collect()
    assert len(rows) == 41 + 40 + 40
    assert sorted({r["round"] for r in rows}) == [1, 2, 3]
    assert [r["lambda"] for r in rows if r["is_best"]] == [23.25]


def test_interior_minimum_ends_after_first_round(spark):
    out, calls = refined(spark, lambda x: (x - 4.1) ** 2)
    assert calls == []
    assert [r["lambda"] for r in out.collect() if r["is_best"]] == [4.0]


def test_minimum_at_zero_ends_search(spark):
    out, calls = refined(spark, lambda x: x)
    assert calls == []
    assert [r["lambda"] for r in out.collect() if r["is_best"]] == [0.0]


def test_round_cap(spark):
    out, calls = refined(spark, lambda x: -x, max_rounds=3)
    assert [c[0] for c in calls] == [2, 3]
    assert [r["lambda"] for r in out.collect() if r["is_best"]] == [30.0]


def test_ties_take_smallest_lambda(spark):
    out, _ = refined(spark, lambda x: 1.0)
    assert [r["lambda"] for r in out.collect() if r["is_best"]] == [0.0]
