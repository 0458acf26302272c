"""Ingest jobs: parse the catalog and deliveries, keep current ratings, merge drops.

Every function takes ``(spark, folder)`` where ``folder`` holds the raw tables
and returns a DataFrame.  Stages shared with other jobs are written once by the
folder's :class:`~reelrank.plans.project.Project`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.operators import current as current_ops
from reelrank.plans.project import Project, project_for
from reelrank.sources import archives as archive_src
from reelrank.sources import catalog as catalog_src
from reelrank.sources import rating_lines as lines_src


def load_movie_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog: one typed row per movie id; rejected lines are quarantined."""
    p = project_for(spark, folder)
    p.catalog_rejects()
    return p.catalog()


def catalog_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog lines that cannot become rows, with the reason."""
    return project_for(spark, folder).catalog_rejects()


def catalog_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Movie ids listed more than once with a different title or genres."""
    return catalog_src.catalog_conflicts(project_for(spark, folder).raw("movie_lines"))


def clean_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The current rating per user and movie (written as a table)."""
    return project_for(spark, folder).current()


def enrich_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Current ratings with UTC time and the movie's title and genres (written)."""
    return project_for(spark, folder).enriched()


def orphan_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Current ratings whose movie is missing from the catalog."""
    p = project_for(spark, folder)
    return current_ops.orphan_ratings(p.current(), p.catalog())


def ratings_in_file_order(p: Project) -> DataFrame:
    """The raw ratings with ``row_order``, each row's position in arrival order.

    Parquet's hidden ``_metadata.row_index`` gives the position within a file;
    files are taken in name order.
    """
    raw = p.raw("ratings").select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )
    files = raw.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    # one row per input file: a single-partition window over it is cheap
    offsets = files.select(
        "_file",
        (F.sum("_rows").over(Window.orderBy("_file")) - F.col("_rows")).alias("_offset"),
    )
    # One row per file, and the driver lists all files anyway; ratings stay where they were read.
    return raw.join(F.broadcast(offsets), "_file").select(
        "user_id",
        "movie_id",
        "rating",
        "epoch_seconds",
        (F.col("_offset") + F.col("_row")).alias("row_order"),
    )


def ratings_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Defect counts of the raw ratings table, to judge a run before modelling."""
    p = project_for(spark, folder)
    return current_ops.ratings_quality_report(ratings_in_file_order(p), p.catalog())


# -- loose rating deliveries -------------------------------------------------------


def parsed_delivery(p: Project) -> DataFrame:
    """Every delivered rating line with its parse, written once."""
    return p.stored("delivery/parsed", lambda: lines_src.parse_rating_lines(p.raw("rating_lines")))


def delivery_rows(p: Project) -> DataFrame:
    parsed = parsed_delivery(p)
    return parsed.where(F.col("reason").isNull()).select("line_no", *lines_src.TYPED_COLUMNS)


def delivery_quarantine(p: Project) -> DataFrame:
    """Invalid delivered lines, written as the delivery's quarantine table."""
    return p.stored(
        "delivery/quarantine",
        lambda: parsed_delivery(p)
        .where(F.col("reason").isNotNull())
        .select("line_no", "line", "reason"),
    )


def load_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid delivered rating lines as typed rows; invalid ones are quarantined."""
    p = project_for(spark, folder)
    delivery_quarantine(p)
    return p.stored("delivery/typed", lambda: delivery_rows(p))


def quarantine_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered rating lines that fail validation, with the first rule broken."""
    return delivery_quarantine(project_for(spark, folder))


def merged_with_delivery(p: Project) -> DataFrame:
    """Current ratings after this delivery and all earlier ones are merged in, written as a table.

    Of an earlier delivery only the ratings that won are kept, which is all that
    can still win.
    """
    def build(previous) -> dict[str, DataFrame]:
        delivered = p.stored("delivery/typed", lambda: delivery_rows(p)).select(*current_ops.RATING_COLUMNS)
        if previous:
            earlier = previous("ratings").where("source = 'delivery'").select(*current_ops.RATING_COLUMNS)
            delivered = delivered.unionByName(earlier)
        delivered = p.dealt_by_user(current_ops.with_origin(delivered, 0))
        return {"ratings": current_ops.upsert_ratings(p.drawn(), delivered)}

    delivery_quarantine(p)
    return p.continued("merged_deliveries", build)("ratings")


def after_deliveries(p: Project) -> Project:
    """The stages over the ratings of :func:`merged_with_delivery`.

    The ratings that deliveries won are merged into the current ones where those lie,
    so the merged table is not shuffled by user.
    """
    won = merged_with_delivery(p).where("source = 'delivery'").select(*current_ops.RATING_COLUMNS)
    return p.over("with_deliveries", current_ops.latest_per_pair(p.current().unionByName(p.dealt_by_user(won))))


def upsert_rating_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the delivered lines into the current ratings; the latest rating wins."""
    return merged_with_delivery(project_for(spark, folder))


# -- zipped deliveries ---------------------------------------------------------------


def unpacked_archives(p: Project) -> DataFrame:
    """Every archive's status row and member lines, unpacked once and written."""
    return p.stored("archives/unpacked", lambda: archive_src.unpack_archives(p.raw("archives")))


def unreadable_archives(p: Project) -> DataFrame:
    """The record of archives whose content is not a readable zip."""
    return p.stored(
        "archives/unreadable",
        lambda: archive_src.archive_status(unpacked_archives(p))
        .where(~F.col("readable"))
        .join(p.raw("archives").select("archive_id", "file_name", "received_at"), "archive_id")
        .select("archive_id", "file_name", "received_at"),
    )


def archive_quarantine(p: Project) -> DataFrame:
    """Invalid ``ratings.dat`` lines of readable archives, written as their quarantine table."""
    return p.stored("archives/quarantine", lambda: archive_src.archive_rejects(unpacked_archives(p)))


def load_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rating rows from every readable archive's ``ratings.dat``."""
    p = project_for(spark, folder)
    unpacked = unpacked_archives(p)
    unreadable_archives(p)
    archive_quarantine(p)
    return p.stored("archives/ratings", lambda: archive_src.load_archives(unpacked))


def archive_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Archive rating lines that fail validation: archive, line number, raw line, first rule broken."""
    return archive_quarantine(project_for(spark, folder))


def load_archive_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows from every readable archive's ``movies.dat``."""
    p = project_for(spark, folder)
    return p.stored(
        "archives/movies",
        lambda: archive_src.load_archive_movies(unpacked_archives(p), p.raw("archives")),
    )


def archive_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per archive: readable or not, a movies member or not, valid and invalid lines."""
    p = project_for(spark, folder)
    return archive_src.archive_inventory(unpacked_archives(p), p.raw("archives"))


def merge_archive_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every readable archive's ratings and new movies into ratings and catalog.

    The merged ratings and merged catalog are written as tables; the catalog
    keeps the main catalog's row for an id found in both.  A ledger lists the
    archives met so far, readable or not, with a digest of their bytes.  A later run
    unpacks only new archives, and one that came damaged once it is sent again with other bytes.
    """
    p = project_for(spark, folder)

    def build(previous) -> dict[str, DataFrame]:
        archives = p.raw("archives").withColumn("digest", F.md5("content"))
        listed = ["archive_id", "file_name", "received_at", "digest"]
        if previous:
            key = ["archive_id", "file_name"]
            known = previous("ledger")
            archives = archives.join(known.where("readable"), key, "left_anti")
            if "digest" in known.columns:  # ledgers of earlier versions have none
                archives = archives.join(known, [*key, "digest"], "left_anti")
            unpacked = p.stored("archives/unpacked_new", lambda: archive_src.unpack_archives(archives))
        else:
            unpacked = unpacked_archives(p)
        ratings = archive_src.load_archives(unpacked).select(*current_ops.RATING_COLUMNS)
        movies = archive_src.dated_archive_movies(unpacked, archives)
        status = archive_src.archive_status(unpacked).select("archive_id", "readable")
        ledger = archives.select(*listed).join(status, "archive_id", "left").distinct()
        if previous:
            ratings = ratings.unionByName(previous("ratings"))
            movies = movies.unionByName(previous("archive_movies"))
            ledger = ledger.unionByName(known.join(ledger, key, "left_anti"), allowMissingColumns=True)
        latest = p.stored("archives/movies_so_far", lambda: archive_src.latest_archive_movies(movies))
        new_movies = latest.select("movie_id", "title", "genres").join(
            p.catalog().select("movie_id"), "movie_id", "left_anti"
        )
        merged = current_ops.latest_per_pair(p.current().unionByName(p.dealt_by_user(ratings)))
        return {
            "ratings": merged.select(*current_ops.RATING_COLUMNS),
            "catalog": p.catalog().select("movie_id", "title", "genres").unionByName(new_movies),
            "archive_movies": latest,
            "ledger": ledger,
        }

    merged = p.continued("merged_archives", build)
    return merged("ratings").join(merged("catalog"), "movie_id", "left").select(
        "user_id", "movie_id", "rating", "epoch_seconds", "title", "genres"
    )
