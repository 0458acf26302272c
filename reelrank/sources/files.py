"""The original files of a dataset: text files read by line, and folders of zips."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, persist: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``line_no, line`` of a text file, or of a folder of part files in name order.

    Lines end at a line feed alone; ``line_no`` counts from 1 and counts empty
    lines too.  A large file is read in splits: a line's number is its place in
    its split plus the lines of all splits before.  The lines are written through
    ``persist(df, stage)`` first, so both reads see the same splits.
    """
    lines = persist(
        spark.read.text(path, lineSep="\n").select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.monotonically_increasing_id().alias("_at"),
        ),
        "lines",
    )
    splits = lines.groupBy("_file", "_start").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_file", "_start")) - F.col("_rows")
    # One row for each split of the input, of which the driver keeps a list anyway.
    shifts = splits.select("_file", "_start", (before - F.col("_first") + 1).alias("_shift"))
    return lines.join(F.broadcast(shifts), ["_file", "_start"]).select(
        (F.col("_at") + F.col("_shift")).alias("line_no"), "line"
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``archive_id, file_name, received_at, content`` of the zips in a folder.

    The id is the number that ends the file's name; files without one are left out.
    """
    name = F.element_at(F.split("path", "/"), -1)
    return (
        spark.read.format("binaryFile").option("pathGlobFilter", "*[0-9].zip").load(path)
        .select(
            F.regexp_extract(name, r"([0-9]+)\.zip$", 1).cast("long").alias("archive_id"),
            name.alias("file_name"),
            F.col("modificationTime").alias("received_at"),
            "content",
        )
    )
