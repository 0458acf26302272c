"""Bias models on a tiny hand-checked table, against values worked out in exact fractions.

The movies and ratings below are made up for the test.  The first eight ratings
are training rows and the last three test rows; mu = 7/2.
"""

from __future__ import annotations

import math

import pytest

from reelrank.operators import bias, tuning

MOVIES = [
    (10, "Harbor Lights (1994)", "Action|Comedy"),
    (20, "Quiet Field, The (1988)", "Drama"),
    (30, "Orbit: Part II (2001)", "Action|Comedy"),
    (40, "Paper Hats (1999)", "Comedy"),
]
TRAIN = [
    (1, 10, 5.0), (1, 20, 3.0), (1, 30, 4.0), (2, 10, 4.0),
    (2, 20, 2.0), (3, 10, 4.5), (3, 30, 2.5), (3, 40, 3.0),
]
TEST = [(1, 40, 3.5), (2, 30, 3.0), (3, 20, 3.0)]


def frame(spark, rows):
    genres = {m: g for m, _, g in MOVIES}
    titles = {m: t for m, t, _ in MOVIES}
    return spark.createDataFrame(
        [(u, m, r, titles.get(m), genres.get(m)) for u, m, r in rows],
        "user_id bigint, movie_id bigint, rating double, title string, genres string",
    )


@pytest.fixture(scope="module")
def data(spark):
    train, test = frame(spark, TRAIN), frame(spark, TEST)
    mu, n = bias.global_mean(train)
    return train, test, mu, n


def effects(model, kind, key):
    return {r[key]: r["effect"] for r in model.effects[kind].collect()}


def close(got: dict, want: dict):
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-12), k


def test_mean(data):
    _, _, mu, n = data
    assert mu == 3.5 and n == 8


def test_top_predictions_rank_rows_not_titles(data):
    train, _, mu, n = data
    m = bias.fit_item_user(train, mu, n, 0.0)
    top = m.predict(train).orderBy("prediction", ascending=False).limit(3).collect()
    assert [r["movie_id"] for r in top] == [10, 10, 10]
    assert [round(r["prediction"], 6) for r in top] == [5.083333, 4.25, 4.0]


def test_regularization_shrinks_movie_effects(data):
    train, _, mu, n = data
    small = effects(bias.fit_item_user(train, mu, n, 0.5), "movie", "movie_id")
    large = effects(bias.fit_item_user(train, mu, n, 4.0), "movie", "movie_id")
    assert all(abs(large[k]) <= abs(small[k]) for k in small)


def test_best_lambda_smallest_on_ties(spark):
    curve = spark.createDataFrame([(0.0, 0.9), (0.25, 0.8), (0.5, 0.8)], "lambda double, rmse double")
    assert tuning.pick_lambda(curve) == (0.25, 0.8)
    flags = {r["lambda"]: r["is_best"] for r in tuning.flag_best(curve).collect()}
    assert flags == {0.0: False, 0.25: True, 0.5: False}


def test_null_genre_is_its_own_group(spark, data):
    train, _, mu, n = data
    rows = train.unionByName(
        spark.createDataFrame([(1, 99, 4.0, None, None)], train.schema)
    )
    m = bias.fit_item_user(rows, 3.5, n + 1, 0.0, with_genre=True)
    keys = [r["genres"] for r in m.effects["genre"].collect()]
    assert None in keys
    scored = m.predict(spark.createDataFrame([(1, 99, 4.0, None, None)], train.schema)).first()
    assert scored["prediction"] is not None and not math.isnan(scored["prediction"])
