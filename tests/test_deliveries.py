"""Deliveries in a row, the saved model, and jobs on a small folder worked out in plain Python."""

from __future__ import annotations

import io
import random
import zipfile

import pytest
from pyspark.sql import functions as F

from reelrank.plans import ingest, models, runs
from reelrank.plans.project import project_for

RATINGS = "user_id long, movie_id long, rating double, epoch_seconds long"
LINES = "line_no long, line string"
ARCHIVES = "archive_id long, file_name string, received_at timestamp, content binary"


def add(spark, folder, table, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


def archive(number: int, ratings: str, movies: str) -> tuple:
    """An invented delivery; without ratings its bytes are no zip."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        z.writestr(f"drop-{number}/ratings.dat", ratings)
        z.writestr(f"drop-{number}/movies.dat", movies)
    content = buffer.getvalue() if ratings else b"not a zip"
    return number, f"drop-{number:010d}.zip", None, content


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """40 invented users with ratings of 15 movies, and a first delivery."""
    folder, rng = str(tmp_path_factory.mktemp("shop")), random.Random(5)
    ratings = [
        (u, m, float(rng.randint(1, 5)), 900000000 + rng.randrange(10**6))
        for u in range(1, 41) for m in rng.sample(range(1, 16), 12)
    ]
    add(spark, folder, "ratings", ratings, RATINGS)
    catalog = [(m, f"{m}::Film {m} (2000)::{'Drama' if m % 3 else 'Comedy'}") for m in range(1, 16)]
    add(spark, folder, "movie_lines", catalog, LINES)
    add(spark, folder, "rating_lines", [(1, "1::1::5::1000000000"), (2, "99::1::2::1000000000")], LINES)
    return folder


def test_a_second_delivery_keeps_the_first(spark, tmp_path):
    folder = str(tmp_path)
    add(spark, folder, "ratings", [(1, 1, 3.0, 978307200), (1, 2, 3.0, 978307200)], RATINGS)
    spark.createDataFrame([(1, "1::1::5::978307300")], LINES).write.parquet(f"{folder}/rating_lines.parquet")
    merged = lambda: {tuple(r) for r in ingest.upsert_rating_drop(spark, folder).collect()}
    assert merged() == {(1, 1, 5.0, 978307300, "delivery"), (1, 2, 3.0, 978307200, "stored")}
    again = spark.createDataFrame([(1, "2::1::4::978307200")], LINES)
    again.write.mode("overwrite").parquet(f"{folder}/rating_lines.parquet")
    both = {(1, 1, 5.0, 978307300, "delivery"), (1, 2, 3.0, 978307200, "stored"), (2, 1, 4.0, 978307200, "delivery")}
    assert merged() == both
    # Other ratings in place of the old ones: what was merged into those is gone.
    spark.createDataFrame([(7, 7, 1.0, 978307200)], RATINGS).write.mode("overwrite").parquet(f"{folder}/ratings.parquet")
    assert merged() == {(7, 7, 1.0, 978307200, "stored"), (2, 1, 4.0, 978307200, "delivery")}


def test_archives_are_merged_once(spark, tmp_path, monkeypatch):
    folder, opened = str(tmp_path), []
    unpack = ingest.archive_src.unpack_archives

    def watched(archives):
        opened.append(sorted(r["archive_id"] for r in archives.select("archive_id").collect()))
        return unpack(archives)

    monkeypatch.setattr(ingest.archive_src, "unpack_archives", watched)
    add(spark, folder, "ratings", [(1, 1, 3.0, 978307200)], RATINGS)
    add(spark, folder, "movie_lines", [(1, "1::One (2000)::Drama")], LINES)
    first = archive(1, "1::1::5::978307300\n1::50::4::978307300\n", "50::Fifty (2001)::War\n1::Other (2001)::War\n")
    add(spark, folder, "archives", [first, archive(2, "", "")], ARCHIVES)
    merged = lambda: {(r["user_id"], r["movie_id"], r["rating"], r["title"]) for r in ingest.merge_archive_drops(spark, folder).collect()}
    assert merged() == {(1, 1, 5.0, "One (2000)"), (1, 50, 4.0, "Fifty (2001)")}
    add(spark, folder, "archives", [archive(3, "2::50::1::978307300\n", "50::Fifty, again (2001)::War\n")], ARCHIVES)
    assert merged() == {(1, 1, 5.0, "One (2000)"), (1, 50, 4.0, "Fifty, again (2001)"), (2, 50, 1.0, "Fifty, again (2001)")}
    assert opened == [[1, 2], [3]]


def test_saved_model_scores_later_deliveries(spark, shop, monkeypatch):
    effects = {(r["kind"], r["key_id"], r["genres"]): r["effect"] for r in models.fit_bias_model(spark, shop).collect()}
    monkeypatch.setattr(models, "dev_models", lambda p: pytest.fail("the saved model must be used"))
    add(spark, shop, "rating_lines", [(3, "2::3::1::1000000000")], LINES)
    scored = {(r["user_id"], r["movie_id"]): r for r in runs.score_rating_drop(spark, shop).collect()}
    assert set(scored) == {(1, 1), (99, 1), (2, 3)}
    assert not scored[99, 1]["known"] and scored[99, 1]["prediction"] is None
    keys = [("mean", None, None), ("movie", 3, None), ("user", 2, None), ("genre", None, "Comedy")]
    assert scored[2, 3]["prediction"] == pytest.approx(sum(effects[k] for k in keys))


def test_refresh_saves_a_version_for_its_lambdas(spark, shop):
    effects = lambda lam: {
        r["key_id"]: r["effect"] for r in runs.incremental_bias_refresh(spark, shop, lam, lam).where("kind = 'movie'").collect()
    }
    rows = ingest.upsert_rating_drop(spark, shop).collect()
    mu = sum(r["rating"] for r in rows) / len(rows)
    for lam in (0.0, 50.0):
        for movie, effect in effects(lam).items():
            own = [r["rating"] - mu for r in rows if r["movie_id"] == movie]
            assert effect == pytest.approx(sum(own) / (len(own) + lam))
    known = {r["user_id"]: r["known"] for r in runs.score_rating_drop(spark, shop, fitted_on="merged").collect()}
    assert known[99]


def test_recommendations_equal_scoring_every_pair(spark, shop):
    table = models.fit_bias_model(spark, shop).collect()
    effect = {(r["kind"], r["key_id"] or r["genres"]): r["effect"] for r in table}
    rated = {(r["user_id"], r["movie_id"]) for r in ingest.clean_ratings(spark, shop).collect()}
    got = {}
    for r in models.recommend_by_bias(spark, shop).orderBy("user_id", "rank").collect():
        got.setdefault(r["user_id"], []).append((r["movie_id"], r["prediction"]))
    for user in range(1, 41):
        scores = [
            (m, effect["mean", None] + effect["user", user] + effect["movie", m] + effect["genre", "Drama" if m % 3 else "Comedy"])
            for m in range(1, 16) if (user, m) not in rated and ("movie", m) in effect
        ]
        best = sorted(scores, key=lambda x: (-x[1], x[0]))[:10]
        assert [m for m, _ in got.get(user, [])] == [m for m, _ in best]
        assert [s for _, s in got.get(user, [])] == pytest.approx([s for _, s in best])


def test_boards_equal_models_scored_one_by_one(spark, shop):
    p = project_for(spark, shop)
    lam3, lam4 = p.lambda3(), p.lambda4()
    alone = [
        p.model("train", kind, *lams).predict(p.test()).agg(F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2))).first()[0]
        for kind, lams in [("plain", ()), ("plain_genre", ()), ("reg", (lam3,)), ("reg_genre", (lam3, lam4))]
    ]
    board = models.leaderboard_test_bias(spark, shop).collect()
    assert [r["method"] for r in board] == models.TEST_LABELS
    assert [r["rmse"] for r in board] == pytest.approx(alone)


def test_quality_report_counts_each_defect(spark, tmp_path):
    folder, t = str(tmp_path), 978307200
    rows = [
        (1, 1, 4.0, t), (1, 1, 4.0, t),                 # repeated
        (1, 1, 5.0, t + 10),                            # rated again
        (2, 9, 3.0, t + 20),                            # no such movie
        (3, 1, None, t + 30), (4, 1, 3.0, None),        # nulls
        (5, 1, 3.7, t + 40),                            # off the scale
        (6, 1, 3.0, t - 7200),                          # late
    ]
    add(spark, folder, "ratings", rows, RATINGS)
    add(spark, folder, "movie_lines", [(1, "1::One (2000)::Drama")], LINES)
    assert ingest.ratings_quality_report(spark, folder).first().asDict() == {
        "n_rows": 8, "null_rating": 1, "null_epoch": 1, "off_scale": 1,
        "repeated_rows": 1, "rerated_pairs": 1, "orphan_rows": 1, "late_rows": 1,
    }


def mean(values):
    values = list(values)
    return sum(values) / len(values)


def test_backtest_uses_earlier_years_only(spark, tmp_path):
    folder, rng, lam3, lam4 = str(tmp_path), random.Random(3), 2.0, 3.0
    rows = [
        (u, m, float(rng.randint(1, 5)), 978307200 + rng.randrange(3 * 365 * 86400))  # 2001 to 2003
        for u in range(1, 13) for m in rng.sample(range(1, 9), 5)
    ]
    add(spark, folder, "ratings", rows, RATINGS)
    add(spark, folder, "movie_lines", [(m, f"{m}::Film {m} (2000)::{'Drama' if m % 2 else 'War'}") for m in range(1, 8)], LINES)
    genre = lambda m: None if m == 8 else m % 2
    year_of = lambda t: 2001 + (t - 978307200) // (365 * 86400)

    def effects(past, key, residual, lam):
        groups = {}
        for r in past:
            groups.setdefault(key(r), []).append(residual(r))
        return {k: sum(v) / (len(v) + lam) for k, v in groups.items()}

    got = {r["year"]: r for r in models.backtest_by_year(spark, folder, lam3, lam4).collect()}
    assert set(got) == {2002, 2003}
    user, movie = lambda r: r[0], lambda r: r[1]
    for year, row in got.items():
        past = [r for r in rows if year_of(r[3]) < year]
        mu = mean(r[2] for r in past)
        item = {lam: effects(past, movie, lambda r: r[2] - mu, lam) for lam in (0.0, lam3, lam4)}
        users = effects(past, user, lambda r: r[2] - mu - item[lam3][r[1]], lam4)
        plain = effects(past, user, lambda r: r[2] - mu - item[0.0][r[1]], 0.0)
        genres = effects(past, lambda r: genre(r[1]), lambda r: r[2] - mu - item[0.0][r[1]] - plain[r[0]], lam4)
        now = [r for r in rows if year_of(r[3]) == year]
        known = [r for r in now if r[0] in users and r[1] in item[lam4]]
        errors = [mu + item[lam4][r[1]] + users[r[0]] + genres[genre(r[1])] - r[2] for r in known]
        assert (row["n_past"], row["n"], row["n_scored"]) == (len(past), len(now), len(known))
        assert row["rmse"] == pytest.approx(mean(e * e for e in errors) ** 0.5)
        assert row["rmse_mean"] == pytest.approx(mean((r[2] - mu) ** 2 for r in known) ** 0.5)


def test_the_better_model_is_published(spark, shop):
    # Invented: the users turn their taste around, so a model that knows the delivery is better.
    lines = [(100 + 15 * u + m, f"{u}::{m}::{5 if m < 8 else 1}::1100000000") for u in range(1, 41) for m in range(1, 16)]
    add(spark, shop, "rating_lines", lines, LINES)
    rows = {r["model"]: r for r in runs.retrain_and_promote(spark, shop).collect()}
    assert set(rows) == {"current", "retrained"}
    assert rows["retrained"]["n"] == rows["current"]["n"] > 20
    assert rows["retrained"]["rmse"] < 1 < rows["current"]["rmse"]
    assert rows["retrained"]["published"] and not rows["current"]["published"]
    scored = runs.score_rating_drop(spark, shop, fitted_on="published").where("user_id = 5")
    assert all(abs(r["prediction"] - r["rating"]) < 1.5 for r in scored.collect())
