"""Stratified hold-out, cold-start repair and the three-way split."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelrank.operators import current, split

# Made-up ratings: (user_id, movie_id, rating, epoch_seconds).
RATINGS = [
    (1, 10, 5.0, 946684799), (1, 20, 3.0, 946684800), (1, 30, 4.0, 978307200),
    (2, 10, 4.0, 978307201), (2, 20, 2.0, 978307202), (3, 10, 4.5, 1009843200),
    (3, 30, 2.5, 1009843201), (3, 40, 3.0, 1009843202), (1, 40, 3.5, 1009843203),
    (2, 30, 3.0, 1009843204), (3, 20, 3.0, 1009843205),
]


def small(spark):
    return spark.createDataFrame(
        RATINGS, "user_id bigint, movie_id bigint, rating double, epoch_seconds bigint"
    )


def test_quartile_breaks_and_one_draw_per_stratum(spark):
    df = small(spark)
    q = split.rating_quartiles(df).first()
    assert (q["q0"], q["q1"], q["q2"], q["q3"], q["q4"]) == (2.0, 3.0, 3.0, 4.0, 5.0)
    flagged = split.stratified_holdout(df)
    counts = {
        r["stratum"]: (r["n"], r["drawn"])
        for r in flagged.groupBy("stratum")
        .agg(F.count("*").alias("n"), F.count_if("is_holdout").alias("drawn"))
        .collect()
    }
    assert counts == {0: (6, 1), 1: (3, 1), 2: (2, 1)}


def test_repair_keeps_only_known_users_and_movies(spark):
    rows = [
        (1, 10, 4.0, False), (2, 20, 4.0, False),
        (1, 20, 4.0, True), (3, 10, 4.0, True), (2, 30, 4.0, True), (3, 20, 4.0, True),
    ]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, is_holdout boolean")
    out = {(r["user_id"], r["movie_id"]): (r["is_holdout"], r["moved"], r["moved_reason"])
           for r in split.repair_cold_start(df).collect()}
    assert out[(1, 20)] == (True, False, None)
    assert out[(3, 10)] == (False, True, "user")
    assert out[(2, 30)] == (False, True, "movie")
    assert out[(3, 20)] == (False, True, "user")
    assert out[(1, 10)] == (False, False, None)
    assert len(out) == 6


def test_years_in_utc_whatever_the_session_zone(spark):
    from reelrank.functions.time import utc_year

    df = small(spark)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            years = {r["y"]: r["n"] for r in df.groupBy(utc_year(F.col("epoch_seconds")).alias("y")).count().withColumnRenamed("count", "n").collect()}
            assert years == {1999: 1, 2000: 1, 2001: 3, 2002: 6}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_three_way_split_properties(spark, sf0001):
    from reelrank.sources.catalog import load_movie_catalog

    ratings = current.clean_ratings(spark.read.parquet(f"{sf0001}/ratings.parquet"))
    catalog = load_movie_catalog(spark.read.parquet(f"{sf0001}/movie_lines.parquet"))
    enriched = current.enrich_ratings(ratings, catalog).cache()
    a = split.three_way_split(enriched).select("user_id", "movie_id", "split").cache()
    shuffled = enriched.repartition(7, "rating").sortWithinPartitions("genres")
    b = split.three_way_split(shuffled).select("user_id", "movie_id", "split")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.count() == enriched.count()
    assert a.select("user_id", "movie_id").distinct().count() == a.count()
    sizes = {r["split"]: r["count"] for r in a.groupBy("split").count().collect()}
    total = sum(sizes.values())
    assert 0.07 < sizes["validation"] / total < 0.11
    assert 0.06 < sizes["test"] / total < 0.10
    train = a.where("split = 'train'")
    test = a.where("split = 'test'")
    dev = a.where("split <> 'validation'")
    val = a.where("split = 'validation'")
    assert test.join(train.select("user_id").distinct(), "user_id", "left_anti").count() == 0
    assert test.join(train.select("movie_id").distinct(), "movie_id", "left_anti").count() == 0
    assert val.join(dev.select("user_id").distinct(), "user_id", "left_anti").count() == 0
    assert val.join(dev.select("movie_id").distinct(), "movie_id", "left_anti").count() == 0
