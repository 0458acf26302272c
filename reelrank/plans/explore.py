"""Profiling jobs: what the ratings look like before and beside the models.

Charts of the original analysis become the tables behind them (histograms as
``bin, lower, upper, n``).  The development set (``dev``) is the train and test
splits together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions.binning import equal_width_histogram
from reelrank.functions.time import utc_year
from reelrank.operators import sketches
from reelrank.plans.project import project_for

TOP_K = 10
YEAR_BINS = 30
COUNT_BINS = 30
EFFECT_BINS = 10
PREVIEW_ROWS = 6
# The coded filter keeps all users or none, depending on the number of users.
MIN_USERS_FOR_MEAN_HISTOGRAM = 100


def _positioned(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with ``position`` 1..k (a top-k, then a tiny window)."""
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"), "*")


def top_genres(spark: SparkSession, folder: str) -> DataFrame:
    """The ten genre combinations with the most development-set ratings."""
    counts = project_for(spark, folder).dev().groupBy("genres").agg(F.count(F.lit(1)).alias("n"))
    return _positioned(counts, [F.desc("n"), F.asc_nulls_last("genres")], TOP_K).select(
        "position", "genres", "n"
    )


def _dev_years(spark: SparkSession, folder: str) -> DataFrame:
    return project_for(spark, folder).dev().select(F.year("rated_at").alias("year"))


def ratings_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Development-set ratings per UTC calendar year."""
    return (
        _dev_years(spark, folder)
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("year").cast("int").alias("year"), "n")
    )


def ratings_per_year_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """The 30 equal-width bins of the yearly rating chart."""
    return equal_width_histogram(_dev_years(spark, folder), "year", YEAR_BINS)


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Development-set ratings per distinct rating value."""
    return project_for(spark, folder).dev().groupBy("rating").agg(F.count(F.lit(1)).alias("n"))


def item_popularity_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Log-scale histogram of ratings per movie in the development set."""
    counts = project_for(spark, folder).dev().groupBy("movie_id").agg(F.count(F.lit(1)).alias("c"))
    return equal_width_histogram(counts, "c", COUNT_BINS, log10=True)


def user_activity_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Log-scale histogram of ratings per user in the development set."""
    counts = project_for(spark, folder).dev().groupBy("user_id").agg(F.count(F.lit(1)).alias("c"))
    return equal_width_histogram(counts, "c", COUNT_BINS, log10=True)


def user_mean_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of users' mean training ratings; empty when there are under 100 users."""
    means = project_for(spark, folder).train().groupBy("user_id").agg(F.avg("rating").alias("m"))
    n_users = means.count()
    if n_users < MIN_USERS_FOR_MEAN_HISTOGRAM:
        means = means.limit(0)
    return equal_width_histogram(means, "m", YEAR_BINS)


def item_effect_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of the unregularized movie effects in ten bins."""
    model = project_for(spark, folder).model("train", "plain")
    return equal_width_histogram(model.effects["movie"], "effect", EFFECT_BINS)


def user_effect_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of the unregularized user effects fitted on train, in 30 bins.

    The effects are each user's mean residual after the mean and movie effect,
    the quantity the user-bias chart is meant to show.
    """
    model = project_for(spark, folder).model("train", "plain")
    return equal_width_histogram(model.effects["user"], "effect", COUNT_BINS)


def genre_effect_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of the unregularized genre-combination effects in ten bins."""
    model = project_for(spark, folder).model("train", "plain_genre")
    return equal_width_histogram(model.effects["genre"], "effect", EFFECT_BINS)


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The six development-set rows with the smallest ``(user_id, movie_id)``."""
    dev = project_for(spark, folder).dev()
    return _positioned(dev, [F.asc("user_id"), F.asc("movie_id")], PREVIEW_ROWS).select(
        "position", "user_id", "movie_id", "rating", "rated_at", "title", "genres"
    )


def profile_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Each development-set column's position, name, type and null count."""
    dev = project_for(spark, folder).dev()
    fields = dev.schema.fields
    counts = dev.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(f.name).isNull()).alias(f"nulls_{i}") for i, f in enumerate(fields)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("ordinal"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col("n_rows").alias("n_rows"),
                F.col(f"nulls_{i}").alias("n_nulls"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.inline(rows))


def movie_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per movie: title, genres, count, mean rating, first and last rating time."""
    return (
        project_for(spark, folder)
        .enriched()
        .groupBy("movie_id")
        .agg(
            F.any_value("title").alias("title"),
            F.any_value("genres").alias("genres"),
            F.count(F.lit(1)).alias("n"),
            F.avg("rating").alias("mean_rating"),
            F.min("rated_at").alias("first_rated"),
            F.max("rated_at").alias("last_rated"),
        )
    )


def most_rated_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The ten movies with the most current ratings."""
    stats = movie_rating_stats(spark, folder)
    return _positioned(stats, [F.desc("n"), F.asc("movie_id")], TOP_K).select(
        "position", "movie_id", "title", "n", "mean_rating"
    )


def genre_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per whole genre combination: ratings, distinct movies and mean rating."""
    return (
        project_for(spark, folder)
        .enriched()
        .groupBy("genres")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_distinct("movie_id").alias("n_movies"),
            F.avg("rating").alias("mean_rating"),
        )
    )


def user_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: count, mean rating, active period and ratings that are not whole stars."""
    return (
        project_for(spark, folder)
        .current()
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("rating").alias("mean_rating"),
            F.min("epoch_seconds").alias("first_epoch"),
            F.max("epoch_seconds").alias("last_epoch"),
            F.count_if(F.col("rating") != F.floor("rating")).alias("n_half_stars"),
        )
    )


def hot_movie_skew(spark: SparkSession, folder: str) -> DataFrame:
    """How concentrated current ratings are on the top movie and user, to size skew handling."""
    current = project_for(spark, folder).current()
    parts = []
    for dimension, key in (("movie", "movie_id"), ("user", "user_id")):
        counts = current.groupBy(F.col(key).alias("id")).agg(F.count(F.lit(1)).alias("rows"))
        top = counts.orderBy(F.desc("rows"), F.asc("id")).limit(TOP_K)
        ranked = top.select(
            "id", "rows", F.row_number().over(Window.orderBy(F.desc("rows"), F.asc("id"))).alias("r")
        )
        head = ranked.agg(
            F.max(F.when(F.col("r") == 1, F.col("id"))).alias("top_id"),
            F.max(F.when(F.col("r") == 1, F.col("rows"))).alias("top_rows"),
            F.sum("rows").alias("top10_rows"),
        )
        totals = counts.agg(
            F.sum("rows").alias("n"), F.count(F.lit(1)).alias("distinct_ids")
        )
        parts.append((dimension, head.first(), totals.first()))
    rows = [
        (
            dimension,
            head["top_id"],
            head["top_rows"],
            (head["top_rows"] / totals["n"]) if totals["n"] else None,
            (head["top10_rows"] / totals["n"]) if totals["n"] else None,
            totals["distinct_ids"],
        )
        for dimension, head, totals in parts
    ]
    return spark.createDataFrame(
        rows,
        "dimension string, top_id bigint, top_rows bigint, top_share double, "
        "top10_share double, distinct_ids bigint",
    )


# -- approximate summaries -------------------------------------------------------------


def approx_rating_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Rating quartiles within a rank error of n / 1000, minimum and maximum exact."""
    q = sketches.approx_quantiles(project_for(spark, folder).current(), "rating", [0.25, 0.5, 0.75])
    return q.select(
        F.col("min").cast("double").alias("q0"),
        F.col("q")[0].cast("double").alias("q1"),
        F.col("q")[1].cast("double").alias("q2"),
        F.col("q")[2].cast("double").alias("q3"),
        F.col("max").cast("double").alias("q4"),
    )


def approx_user_activity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Percentiles of ratings per user (50, 90, 99, 99.9%), with user count and maximum."""
    probs = [0.5, 0.9, 0.99, 0.999]
    counts = project_for(spark, folder).current().groupBy("user_id").agg(
        F.count(F.lit(1)).alias("c")
    )
    q = sketches.approx_quantiles(counts, "c", probs)
    rows = F.array(
        *[
            F.struct(
                F.lit(p).alias("p"),
                F.col("q")[i].cast("bigint").alias("ratings_estimate"),
                F.col("n").cast("bigint").alias("n_users"),
                F.col("max").cast("bigint").alias("max_ratings"),
            )
            for i, p in enumerate(probs)
        ]
    )
    return q.select(F.inline(rows))


def approx_distinct_users_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre combination: exact ratings and estimated distinct users (HyperLogLog++)."""
    return (
        project_for(spark, folder)
        .enriched()
        .groupBy("genres")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.approx_count_distinct("user_id", sketches.DISTINCT_RSD).cast("bigint").alias(
                "users_estimate"
            ),
        )
    )


def approx_top_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most-rated movies over all rating events, with their exact counts."""
    events = project_for(spark, folder).raw("ratings")
    return sketches.heavy_hitters(events, "movie_id", TOP_K).select(
        F.col("position").cast("int").alias("position"), "movie_id", "count_estimate"
    )


def half_star_share_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC year of current ratings: count, half-star count and their share.

    Whole stars were the only choice before half stars were introduced; the
    share shows when that happened and flags half stars in years before it.
    """
    current = project_for(spark, folder).current()
    return (
        current.groupBy(utc_year(F.col("epoch_seconds")).cast("int").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("rating") != F.floor("rating")).alias("n_half_stars"),
        )
        .select("year", "n", "n_half_stars", (F.col("n_half_stars") / F.col("n")).alias("half_star_share"))
    )
