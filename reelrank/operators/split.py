"""Reproducible stratified hold-outs with an exact quota per rating band.

The rating is cut at its minimum and quartiles into at most four bands
(strata).  Within a stratum the rows are ordered by a seeded MD5 draw of the
row key and the first ``ceil(n / 10)`` are held out.  Held-out rows whose user
or movie never occurs in the remaining training rows then move back to
training, so every hold-out row can be scored.

Scale: there are only four strata, so ranking rows with a window partitioned
by stratum would funnel the whole table through four tasks.  Instead each row
gets a bucket from the first hex digits of its draw.  A count per
``(stratum, bucket)`` and a running sum over that small table show which
bucket holds each stratum's quota boundary; only the rows of those (at most
four) buckets are ranked, which yields one threshold key per stratum.  The
flag is then a comparison against a four-row table.  The result is the exact
ordered quota, independent of partitioning.

Ratings that are already dealt by user are never shuffled: they are only joined
to the short lists of movies and users that training lacks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEED = 1
OUTER_SALT = "holdout"
INNER_SALT = "inner"
HOLDOUT_PERCENT = 10
# Hex digits of the draw used as the bucket: 16**3 buckets per stratum.
BUCKET_DIGITS = 3
BUCKET_COLUMNS = ["outer_bucket", "inner_bucket"]

SPLIT_TRAIN, SPLIT_TEST, SPLIT_VALIDATION = "train", "test", "validation"


def rating_quartiles(df: DataFrame, rating: str = "rating") -> DataFrame:
    """``q0..q4``: minimum, the three quartiles (linear interpolation) and maximum.

    Spark's exact ``percentile`` keeps a count per distinct value, so its state
    is as small as the set of rating values however many rows there are.
    """
    r = F.col(rating)
    q = F.percentile(r, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return df.agg(
        F.min(r).cast("double").alias("q0"),
        q.alias("q"),
        F.max(r).cast("double").alias("q4"),
    ).select(
        "q0",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("q2"),
        F.col("q")[2].alias("q3"),
        "q4",
    )


def stratum_of(rating: Column, q0: float, q1: float, q2: float, q3: float) -> Column:
    """Band of a rating: one point per quartile it exceeds, counting distinct cuts only."""
    def point(above: Column, distinct: bool) -> Column:
        return (above & F.lit(distinct)).cast("int")

    return (
        point(rating > F.lit(q1), q1 > q0)
        + point(rating > F.lit(q2), q2 > q1)
        + point(rating > F.lit(q3), q3 > q2)
    )


def draw_of(salt: str, seed: int = SEED) -> Column:
    """Lower-case hex MD5 of ``'<seed>:<salt>:<user_id>:<movie_id>'``."""
    return F.md5(
        F.concat_ws(
            ":",
            F.lit(str(seed)),
            F.lit(salt),
            F.col("user_id").cast("string"),
            F.col("movie_id").cast("string"),
        )
    )


def draw_bucket(salt: str, seed: int = SEED) -> Column:
    """The first digits of a row's draw, enough to tell for nearly all rows whether they are held out."""
    return F.substring(draw_of(salt, seed), 1, BUCKET_DIGITS)


def stratified_holdout(
    df: DataFrame,
    salt: str = OUTER_SALT,
    seed: int = SEED,
    percent: int = HOLDOUT_PERCENT,
    bucket: Column | None = None,
) -> DataFrame:
    """Add ``stratum`` and ``is_holdout``: an exact ``ceil(n * percent / 100)`` per stratum.

    Rows are keyed by ``(user_id, movie_id)``; within a stratum they are taken
    in order of ``(draw, user_id, movie_id)``.  ``bucket`` is a column that holds
    :func:`draw_bucket` of the same salt and seed, if there is one: whole draws
    are then computed only for the few rows whose bucket leaves them open.
    """
    quart = rating_quartiles(df).first()
    if quart is None or quart["q0"] is None:
        return df.withColumn("stratum", F.lit(0)).withColumn("is_holdout", F.lit(False))

    keyed = df.select(
        "*",
        stratum_of(F.col("rating"), quart["q0"], quart["q1"], quart["q2"], quart["q3"]).alias(
            "stratum"
        ),
        (draw_bucket(salt, seed) if bucket is None else bucket).alias("_bucket"),
    )

    # Rows per bucket, and how many of them each stratum's quota still needs.
    counts = keyed.groupBy("stratum", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    per_stratum = Window.partitionBy("stratum")
    running = Window.partitionBy("stratum").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    boundary = (
        counts.select(
            "stratum",
            "_bucket",
            "_n",
            F.sum("_n").over(running).alias("_upto"),
            F.sum("_n").over(per_stratum).alias("_total"),
        )
        # ceil(total * percent / 100), in integers
        .withColumn("_quota", F.expr(f"(_total * {int(percent)} + 99) div 100"))
        .where((F.col("_upto") - F.col("_n") < F.col("_quota")) & (F.col("_quota") <= F.col("_upto")))
        .select(
            "stratum",
            "_bucket",
            (F.col("_quota") - (F.col("_upto") - F.col("_n"))).alias("_need"),
        )
    )

    # Rank only the rows of each stratum's boundary bucket to find the last row taken.
    row_key = F.struct(draw_of(salt, seed).alias("d"), F.col("user_id").alias("u"), F.col("movie_id").alias("m"))
    in_boundary = keyed.select("stratum", "_bucket", "user_id", "movie_id").join(
        F.broadcast(boundary), ["stratum", "_bucket"]
    )
    thresholds = (
        in_boundary.withColumn("_last", row_key)
        .withColumn("_rank", F.row_number().over(Window.partitionBy("stratum").orderBy("_last")))
        .where(F.col("_rank") == F.col("_need"))
        .select("stratum", F.col("_bucket").alias("_t_bucket"), "_last")
    )
    # Four rows at most, so they are kept as values and later reads don't rank again.
    thresholds = df.sparkSession.createDataFrame(thresholds.collect(), thresholds.schema)

    taken = (
        F.when(F.col("_bucket") < F.col("_t_bucket"), F.lit(True))
        .when(F.col("_bucket") > F.col("_t_bucket"), F.lit(False))
        .otherwise(row_key <= F.col("_last"))
    )
    return keyed.join(F.broadcast(thresholds), "stratum", "left").select(
        *df.columns, "stratum", F.coalesce(taken, F.lit(False)).alias("is_holdout")
    )


def repair_cold_start(
    flagged: DataFrame, persist: Callable[[DataFrame, str], DataFrame] = lambda df, name: df
) -> DataFrame:
    """Move hold-out rows whose movie or user is absent from training back to training.

    Training is judged once, before any row moves.  Adds ``moved`` and
    ``moved_reason`` (``'movie'`` when the movie was absent, else ``'user'``) and
    rewrites ``is_holdout`` to the final flag.  ``persist`` may write the movies and
    the few users without any training row, which every read of the result needs.
    """
    absent = ~F.max(~F.col("is_holdout"))
    movies, users = (
        persist(flagged.groupBy(key).agg(absent.alias("_absent")).where("_absent").select(key), f"absent_{key}")
        for key in ("movie_id", "user_id")
    )
    movies = movies.select("movie_id", F.lit(True).alias("_no_movie"))
    users = users.select("user_id", F.lit(True).alias("_no_user"))
    judged = flagged.join(F.broadcast(movies), "movie_id", "left").join(users.hint("shuffle_hash"), "user_id", "left")
    held_out = F.col("is_holdout")
    no_movie = held_out & (F.coalesce("_no_movie", F.lit(False)) | F.col("movie_id").isNull())
    no_user = held_out & (F.coalesce("_no_user", F.lit(False)) | F.col("user_id").isNull())
    return judged.select(
        *[c for c in flagged.columns if c != "is_holdout"],
        (held_out & ~no_movie & ~no_user).alias("is_holdout"),
        (no_movie | no_user).alias("moved"),
        F.when(no_movie, F.lit("movie")).when(no_user, F.lit("user")).alias("moved_reason"),
    ).select(*flagged.columns, "moved", "moved_reason")


def holdout_level(
    df: DataFrame,
    salt: str,
    seed: int = SEED,
    persist: Callable[[DataFrame, str], DataFrame] = lambda df, name: df,
    bucket: Column | None = None,
) -> DataFrame:
    """One level of the split: stratified hold-out then cold-start repair.

    Adds ``stratum``, ``drawn`` (picked before repair), ``is_holdout`` (final),
    ``moved`` and ``moved_reason``.  ``persist`` is that of :func:`repair_cold_start`
    and ``bucket`` that of :func:`stratified_holdout`.
    """
    flagged = stratified_holdout(df, salt=salt, seed=seed, bucket=bucket).withColumn("drawn", F.col("is_holdout"))
    return repair_cold_start(flagged, persist)


def with_draw_buckets(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add each row's :func:`draw_bucket` of both levels, so that a written table needs no draws when it is split."""
    return df.withColumns({name: draw_bucket(salt, seed) for name, salt in zip(BUCKET_COLUMNS, (OUTER_SALT, INNER_SALT))})


def three_way_split(
    enriched: DataFrame,
    seed: int = SEED,
    persist: Callable[[DataFrame, str], DataFrame] | None = None,
) -> DataFrame:
    """Label each row ``train``, ``test`` or ``validation`` (about 81 / 9 / 10%).

    The outer level holds out validation from all rows; the inner level, with
    quartiles recomputed on the remaining development rows and another salt,
    holds out test from them.  Returns the input columns plus ``split`` and the
    bookkeeping columns ``outer_stratum, outer_drawn, outer_moved,
    outer_reason, inner_stratum, inner_drawn, inner_moved, inner_reason``
    (inner ones null for validation rows).

    ``persist(df, name)`` should write ``df`` and return it read back.  It gets the
    movies and users that each level's training lacks; the levels themselves are
    cheaper to compute again than to write.  Columns that :func:`with_draw_buckets`
    added are used and not returned.
    """
    persist = persist or (lambda df, name: df)
    if not set(BUCKET_COLUMNS) <= set(enriched.columns):
        enriched = with_draw_buckets(enriched, seed)
    base = [c for c in enriched.columns if c not in BUCKET_COLUMNS]
    outer_bucket, inner_bucket = map(F.col, BUCKET_COLUMNS)
    outer = holdout_level(enriched, OUTER_SALT, seed, lambda df, name: persist(df, f"outer_{name}"), outer_bucket).select(
        *base,
        inner_bucket,
        F.col("stratum").alias("outer_stratum"),
        F.col("drawn").alias("outer_drawn"),
        F.col("moved").alias("outer_moved"),
        F.col("moved_reason").alias("outer_reason"),
        F.col("is_holdout").alias("is_validation"),
    )
    outer_cols = ["outer_stratum", "outer_drawn", "outer_moved", "outer_reason"]
    dev = outer.where(~F.col("is_validation")).drop("is_validation")
    inner = holdout_level(dev, INNER_SALT, seed, lambda df, name: persist(df, f"inner_{name}"), inner_bucket).select(
        *base,
        *outer_cols,
        F.col("stratum").alias("inner_stratum"),
        F.col("drawn").alias("inner_drawn"),
        F.col("moved").alias("inner_moved"),
        F.col("moved_reason").alias("inner_reason"),
        F.when(F.col("is_holdout"), F.lit(SPLIT_TEST)).otherwise(F.lit(SPLIT_TRAIN)).alias("split"),
    )
    validation = outer.where(F.col("is_validation")).select(
        *base,
        *outer_cols,
        F.lit(None).cast("int").alias("inner_stratum"),
        F.lit(None).cast("boolean").alias("inner_drawn"),
        F.lit(None).cast("boolean").alias("inner_moved"),
        F.lit(None).cast("string").alias("inner_reason"),
        F.lit(SPLIT_VALIDATION).alias("split"),
    )
    return inner.unionByName(validation)
