"""Current ratings: one rating per user and movie, whatever order events arrive in.

The latest event per ``(user_id, movie_id)`` wins: the greatest
``epoch_seconds``, then the greatest rating.  Winners are chosen with ``max``
over a struct.  Events that are already dealt by user are not shuffled again;
otherwise Spark combines those of a pair before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.time import utc_datetime
from reelrank.operators.common import one_row

PAIR = ["user_id", "movie_id"]
RATING_COLUMNS = ["user_id", "movie_id", "rating", "epoch_seconds"]

# The rating scale: half stars from 0.5 to 5.
RATING_SCALE = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]

# An event more than this many seconds older than an earlier arrival is late.
LATE_TOLERANCE_SECONDS = 3600
# Rows per block when computing running maxima in file order.
FILE_ORDER_BLOCK = 1 << 20


def latest_per_pair(events: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Keep, per pair, the event with the greatest ``(epoch_seconds, rating, *extra)``."""
    extra = extra or []
    return (
        events.groupBy(*PAIR)
        .agg(F.max(F.struct("epoch_seconds", "rating", *extra)).alias("w"))
        .select(
            *PAIR,
            F.col("w.rating").alias("rating"),
            F.col("w.epoch_seconds").alias("epoch_seconds"),
            *[F.col(f"w.{c}").alias(c) for c in extra],
        )
    )


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Current ratings ``R``: null ratings and times dropped, latest event per pair.

    Off-scale ratings and movies missing from the catalog are kept; the result
    does not depend on row order and exact repeats have no effect.
    """
    events = ratings.select(*RATING_COLUMNS).where(
        F.col("rating").isNotNull() & F.col("epoch_seconds").isNotNull()
    )
    return latest_per_pair(events).select(*RATING_COLUMNS)


def with_origin(ratings: DataFrame, stored: int) -> DataFrame:
    """Add ``stored``: 1 for current ratings, 0 for delivered ones."""
    return ratings.withColumn("stored", F.lit(stored))


def upsert_ratings(current: DataFrame, delivered: DataFrame) -> DataFrame:
    """Merge delivered ratings into current ones; the latest rating per pair wins.

    Adds ``source``: ``'stored'`` when the kept row came from ``current`` (also
    when both sides hold the identical winning row), else ``'delivery'``.
    Merging the same delivery again gives the same table.

    Tables may bring the marks of :func:`with_origin`.  If both do and are dealt by
    user alike, nothing is shuffled: Spark loses sight of that if they are marked here.
    """
    current, delivered = (
        df if "stored" in df.columns else with_origin(df, stored) for df, stored in ((current, 1), (delivered, 0))
    )
    columns = [*RATING_COLUMNS, "stored"]
    return latest_per_pair(current.select(columns).unionByName(delivered.select(columns)), ["stored"]).select(
        *RATING_COLUMNS,
        F.when(F.col("stored") == 1, F.lit("stored")).otherwise(F.lit("delivery")).alias("source"),
    )


def enrich_ratings(current: DataFrame, catalog: DataFrame) -> DataFrame:
    """``E``: every current rating with its UTC time and its movie's title and genres.

    A left join: ratings of movies missing from the catalog keep null title and
    genres.  The catalog is one row per id, so the row count equals ``current``'s.
    """
    return current.join(catalog.select("movie_id", "title", "genres"), "movie_id", "left").select(
        "user_id",
        "movie_id",
        "rating",
        utc_datetime(F.col("epoch_seconds")).alias("rated_at"),
        "title",
        "genres",
    )


def orphan_ratings(current: DataFrame, catalog: DataFrame) -> DataFrame:
    """Current ratings whose movie has no catalog row."""
    return current.join(catalog.select("movie_id"), "movie_id", "left_anti").select(
        *RATING_COLUMNS
    )


def late_rows(ratings_in_file_order: DataFrame, order_col: str = "row_order") -> DataFrame:
    """Flag rows older, by more than the tolerance, than some earlier row's time.

    The running maximum over file order is computed in blocks: a maximum per
    block, a prefix maximum over the small table of blocks, then a running
    maximum inside each block.  No task ever holds more than one block, and the
    table of blocks has one row per million input rows.
    """
    blocked = ratings_in_file_order.withColumn(
        "block", F.floor(F.col(order_col) / F.lit(FILE_ORDER_BLOCK))
    )
    earlier_blocks = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        blocked.groupBy("block")
        .agg(F.max("epoch_seconds").alias("block_max"))
        .select("block", F.max("block_max").over(earlier_blocks).alias("max_before_block"))
    )
    earlier_rows = (
        Window.partitionBy("block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = blocked.join(before, "block", "left").select(
        "*",
        F.greatest(F.max("epoch_seconds").over(earlier_rows), F.col("max_before_block")).alias(
            "max_earlier"
        ),
    )
    return flagged.withColumn(
        "is_late",
        F.coalesce(
            F.col("epoch_seconds") < F.col("max_earlier") - LATE_TOLERANCE_SECONDS, F.lit(False)
        ),
    ).drop("block", "max_before_block", "max_earlier")


def ratings_quality_report(ratings_in_file_order: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row of defect counts over the raw ratings table.

    ``ratings_in_file_order`` carries a ``row_order`` column giving each row's
    position in arrival order.
    """
    raw = ratings_in_file_order
    basic = raw.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("rating").isNull()).alias("null_rating"),
        F.count_if(F.col("epoch_seconds").isNull()).alias("null_epoch"),
        F.count_if(
            F.col("rating").isNotNull() & ~F.col("rating").isin(*RATING_SCALE)
        ).alias("off_scale"),
    )
    distinct_rows = raw.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    repeats = distinct_rows.agg(
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("repeated_rows")
    )
    rerated = (
        distinct_rows.groupBy(*PAIR)
        .agg(F.count(F.lit(1)).alias("versions"))
        .agg(F.count_if(F.col("versions") >= 2).alias("rerated_pairs"))
    )
    orphans = (
        raw.select("movie_id")
        .join(catalog.select("movie_id"), "movie_id", "left_anti")
        .agg(F.count(F.lit(1)).alias("orphan_rows"))
    )
    late = late_rows(raw.select("row_order", "epoch_seconds")).agg(
        F.count_if("is_late").alias("late_rows")
    )
    return one_row([basic, repeats, rerated, orphans, late])
