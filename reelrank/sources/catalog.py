"""The movie catalog: raw ``movie_id::title::genres`` lines into typed rows.

A line is trimmed (trailing carriage returns, leading and trailing spaces and
tabs), split at the first two ``::`` into id, title and genres (missing fields
are empty, further ``::`` stay in genres) and kept when the id is a plain ASCII
decimal integer that fits 64 bits.  Title and genres keep their text exactly.
When an id occurs on several lines the line with the greatest ``line_no`` wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.parsing import is_decimal_integer, split_fixed, strip_line

CATALOG_LINE_SCHEMA = "line_no bigint, line string"


def parse_catalog_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every catalog line with its parse: ``line_no, line, movie_id, title, genres, reason``.

    ``reason`` is null for a valid line, ``'empty'`` when nothing is left after
    trimming and ``'movie_id'`` when the id field is not a plain integer.
    Columns named in ``keep`` (default ``line_no, line``) are passed through.
    """
    keep = keep if keep is not None else ["line_no", "line"]
    text = strip_line(F.col("line"), " \t", " \t\r")
    id_text, title, genres = split_fixed(text, 3)
    return lines.select(
        *keep,
        text.alias("text"),
        id_text.alias("id_text"),
        title.alias("title"),
        genres.alias("genres"),
    ).select(
        *keep,
        F.when(is_decimal_integer(F.col("id_text")), F.col("id_text").cast("bigint")).alias(
            "movie_id"
        ),
        "title",
        "genres",
        F.when(F.col("text") == "", F.lit("empty"))
        .when(~is_decimal_integer(F.col("id_text")), F.lit("movie_id"))
        .alias("reason"),
    )


def valid_catalog_lines(lines: DataFrame) -> DataFrame:
    """Parsed catalog lines that give a row, before repeated ids are resolved."""
    return (
        parse_catalog_lines(lines)
        .where(F.col("reason").isNull())
        .select("line_no", "movie_id", "title", "genres")
    )


def catalog_rejects(lines: DataFrame) -> DataFrame:
    """Catalog lines that cannot become rows: ``line_no, line, reason``."""
    return (
        parse_catalog_lines(lines)
        .where(F.col("reason").isNotNull())
        .select("line_no", "line", "reason")
    )


def latest_by_line(valid: DataFrame, order_cols: list[str]) -> DataFrame:
    """One row per ``movie_id``: the row with the greatest ``order_cols``.

    The winner is picked with ``max`` over a struct, a partial aggregate, so a
    much-repeated id is combined map-side instead of landing in one task.
    """
    keep = [c for c in valid.columns if c != "movie_id"]
    ordered = order_cols + [c for c in keep if c not in order_cols]
    return (
        valid.groupBy("movie_id")
        .agg(F.max(F.struct(*ordered)).alias("w"))
        .select("movie_id", *[F.col(f"w.{c}").alias(c) for c in keep])
    )


def load_movie_catalog(lines: DataFrame) -> DataFrame:
    """Catalog ``M``: one row per distinct valid id, ``movie_id, title, genres``."""
    return latest_by_line(valid_catalog_lines(lines), ["line_no"]).select(
        "movie_id", "title", "genres"
    )


def catalog_conflicts(lines: DataFrame) -> DataFrame:
    """Ids listed with two or more different ``(title, genres)`` pairs.

    Returns ``movie_id, n_lines, n_versions, kept_title, kept_genres`` where the
    kept pair is the one on the line that wins, the greatest ``line_no``.
    """
    return (
        valid_catalog_lines(lines)
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct(F.struct("title", "genres")).alias("n_versions"),
            F.max(F.struct("line_no", "title", "genres")).alias("w"),
        )
        .where(F.col("n_versions") >= 2)
        .select(
            "movie_id",
            "n_lines",
            "n_versions",
            F.col("w.title").alias("kept_title"),
            F.col("w.genres").alias("kept_genres"),
        )
    )
