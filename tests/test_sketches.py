"""Approximate summaries stay within their stated error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelrank.operators import sketches


def test_heavy_hitters_are_the_most_frequent(spark, sf001):
    events = spark.read.parquet(f"{sf001}/ratings.parquet").repartition(16)
    exact = {r["movie_id"]: r["count"] for r in events.groupBy("movie_id").count().collect()}
    best = sorted(exact.items(), key=lambda x: (-x[1], x[0]))[:10]
    top = sketches.heavy_hitters(events, "movie_id", 10).collect()
    assert [(r["position"], r["movie_id"], r["count_estimate"]) for r in top] == [(i, *x) for i, x in enumerate(best, 1)]


def test_quantiles_within_rank_error(spark, sf001):
    ratings = spark.read.parquet(f"{sf001}/ratings.parquet").where(F.col("rating").isNotNull())
    values = sorted(r["rating"] for r in ratings.select("rating").collect())
    n = len(values)
    q = sketches.approx_quantiles(ratings, "rating", [0.25, 0.5, 0.75]).first()["q"]
    for k, estimate in zip((1, 2, 3), q):
        ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
        assert ranks and min(abs(r - k * n / 4) for r in ranks) <= 0.01 * n
