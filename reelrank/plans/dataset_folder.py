"""Load a dataset from its original files: ``movies.dat``, ``ratings.dat`` and ``drops/*.zip``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.plans.project import project_for
from reelrank.sources import archives as archive_src
from reelrank.sources import catalog as catalog_src
from reelrank.sources import files
from reelrank.sources import rating_lines as lines_src


def import_dataset_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid rating line of the folder with its movie's title and genres (written).

    ``source`` is ``ratings.dat`` or ``<archive id>.zip`` and ``line_no`` the
    line's position there; repeated ratings stay.  Movies listed only in zips are
    taken from the zip with the greatest id.  Invalid lines and unreadable zips
    are written as tables of their own and affect no other row.
    """
    p = project_for(spark, folder)
    typed = lines_src.TYPED_COLUMNS
    unpacked = p.stored(
        "files/unpacked", lambda: archive_src.unpack_archives(files.read_archives(spark, f"{p.source}/drops"))
    )
    p.stored("files/unreadable", lambda: archive_src.archive_status(unpacked).where("not readable").select("archive_id"))

    def parsed_lines() -> DataFrame:
        loose = files.read_lines(spark, f"{p.source}/ratings.dat", p.persist_as("files/ratings"))
        zipped = archive_src.parse_archive_ratings(unpacked).select(
            F.concat(F.col("archive_id").cast("string"), F.lit(".zip")).alias("source"),
            F.col("member_line").alias("line_no"), "line", *typed, "reason",
        )
        parsed = lines_src.parse_rating_lines(loose)
        return parsed.select(F.lit("ratings.dat").alias("source"), "line_no", "line", *typed, "reason").unionByName(zipped)

    def movies() -> DataFrame:
        listed = catalog_src.load_movie_catalog(
            files.read_lines(spark, f"{p.source}/movies.dat", p.persist_as("files/movies"))
        ).select("movie_id", "title", "genres")
        zipped = catalog_src.latest_by_line(
            archive_src.valid_archive_movie_lines(unpacked), ["archive_id", "member_line"]
        ).select("movie_id", "title", "genres")
        return listed.unionByName(zipped.join(listed.select("movie_id"), "movie_id", "left_anti"))

    parsed = p.stored("files/parsed", parsed_lines)
    p.stored("files/quarantine", lambda: parsed.where("reason is not null").select("source", "line_no", "line", "reason"))
    catalog = p.stored("files/catalog", movies)
    return p.stored(
        "files/loaded",
        lambda: parsed.where("reason is null").join(catalog, "movie_id", "left")
        .select("source", "line_no", *typed, "title", "genres"),
    )
