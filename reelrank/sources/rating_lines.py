"""Raw ``user_id::movie_id::rating::epoch_seconds`` delivery lines into typed ratings.

A line is trimmed (trailing carriage returns and spaces, leading spaces) and is
valid when it splits on ``::`` into exactly four fields which, each stripped of
outer spaces, read as a decimal integer, a decimal integer, a decimal number
with ``.`` as its mark and a decimal integer, all within 64 bits.  The rating
is not checked against a scale.  Invalid lines carry the first rule they break.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.parsing import (
    FIELD_SEP,
    is_decimal_integer,
    is_decimal_number,
    strip_line,
)

RATING_LINE_SCHEMA = "line_no bigint, line string"
TYPED_COLUMNS = ["user_id", "movie_id", "rating", "epoch_seconds"]

# The validation rules in the order they are checked; the first failure is the reason.
REASONS = ["empty", "field_count", "user_id", "movie_id", "rating", "epoch_seconds"]


def parse_rating_text(line: Column) -> list[Column]:
    """Typed fields and the rejection reason of one rating line.

    Returns ``[user_id, movie_id, rating, epoch_seconds, reason]``; the typed
    fields are null unless ``reason`` is null.
    """
    text = strip_line(line, " ", " \r")
    parts = F.split(text, FIELD_SEP, -1)
    fields = [F.trim(F.get(parts, i), F.lit(" ")) for i in range(4)]
    user, movie, rating, epoch = fields
    reason = (
        F.when(text == "", F.lit("empty"))
        .when(F.size(parts) != 4, F.lit("field_count"))
        .when(~is_decimal_integer(user, signed=True), F.lit("user_id"))
        .when(~is_decimal_integer(movie, signed=True), F.lit("movie_id"))
        .when(~is_decimal_number(rating), F.lit("rating"))
        .when(~is_decimal_integer(epoch, signed=True), F.lit("epoch_seconds"))
    )
    ok = reason.isNull()
    return [
        F.when(ok, user.cast("bigint")).alias("user_id"),
        F.when(ok, movie.cast("bigint")).alias("movie_id"),
        F.when(ok, rating.cast("double")).alias("rating"),
        F.when(ok, epoch.cast("bigint")).alias("epoch_seconds"),
        reason.alias("reason"),
    ]


def parse_rating_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every line with its typed fields and ``reason`` (null when valid)."""
    keep = keep if keep is not None else ["line_no", "line"]
    return lines.select(*keep, *parse_rating_text(F.col("line")))


def load_rating_lines(lines: DataFrame) -> DataFrame:
    """Valid lines as ``line_no, user_id, movie_id, rating, epoch_seconds``; repeats kept."""
    return (
        parse_rating_lines(lines)
        .where(F.col("reason").isNull())
        .select("line_no", *TYPED_COLUMNS)
    )


def quarantine_rating_lines(lines: DataFrame) -> DataFrame:
    """Invalid lines as ``line_no, line, reason``, the line unchanged."""
    return (
        parse_rating_lines(lines)
        .where(F.col("reason").isNotNull())
        .select("line_no", "line", "reason")
    )
