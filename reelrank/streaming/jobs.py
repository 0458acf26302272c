"""Structured Streaming versions of the ingest and tally jobs.

Every stream keeps its progress in a checkpoint under the project's storage
folder and runs with ``Trigger.AvailableNow``: it processes whatever has
arrived, then stops; the next run resumes from the checkpoint.  Sinks are
idempotent by micro-batch id, so a batch replayed after a failure rewrites the
same output instead of adding it twice:

- append-style outputs write each batch to its own ``batch_id=<n>`` folder
  (overwritten on replay);
- maintained tables (current ratings) write batch ``n``'s rows, reduced to one
  per pair, as that batch's delta and compact them into a new base every few
  batches (:class:`~reelrank.streaming.upsert.CompactedUpsert`), so a batch
  costs its own size rather than the table's.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.time import utc_year
from reelrank.operators import current as current_ops
from reelrank.plans.project import Project, path_exists, project_for
from reelrank.sources import archives as archive_src
from reelrank.sources import rating_lines as lines_src
from reelrank.streaming.upsert import CompactedUpsert

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, epoch_seconds bigint"
LINES_SCHEMA = "line_no bigint, line string"
ARCHIVES_SCHEMA = "archive_id bigint, file_name string, received_at timestamp, content binary"
DAY_LATENESS = "3 days"
CURRENT_SCHEMA = "user_id bigint, movie_id bigint, rating double, epoch_seconds bigint, source string"


def read_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """A Parquet folder, or a single Parquet file, read as a stream of rows.

    A stream source watches a folder; a single file is watched as the only
    file of its folder that matches its name.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def run_to_end(stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None], mode: str = "append") -> None:
    """Process everything available through ``sink`` (a foreachBatch function), then stop."""
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batch_folder_sink(path: str) -> Callable[[DataFrame, int], None]:
    """Write each micro-batch to ``path/batch_id=<n>``; a replay overwrites the same folder."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return sink


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batch folders written by :func:`batch_folder_sink`, without the batch column."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    cols = [f.split()[0] for f in schema.split(",")]
    return spark.read.parquet(path).select(*cols)


def latest_complete(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The output of the last batch folder (for complete-mode aggregates)."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return spark.createDataFrame([], schema)
    ids = [
        int(s.getPath().getName().split("=")[1])
        for s in fs.listStatus(p)
        if s.getPath().getName().startswith("batch_id=")
        and fs.exists(s.getPath().suffix("/_SUCCESS"))
    ]
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{path}/batch_id={max(ids)}")


# -- current ratings -----------------------------------------------------------------------


def _stream_dir(p: Project, name: str) -> str:
    return f"{p.lasting}/streams/{name}"


def stream_ingest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the current-ratings table as rating events arrive.

    Each batch drops events with a null rating or time and keeps the latest
    event per pair; the table is the latest per pair over all batches, the
    same max-by-(time, rating) as the batch job, so it equals the batch result
    whatever the arrival order, and a restart resumes without loss or
    duplicates.
    """
    p = project_for(spark, folder)
    base = _stream_dir(p, "ingest_ratings")
    table = CompactedUpsert(
        spark,
        f"{base}/table",
        lambda rows: current_ops.latest_per_pair(rows).select(*current_ops.RATING_COLUMNS),
        lambda: spark.createDataFrame([], RATINGS_SCHEMA),
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(current_ops.clean_ratings(batch), batch_id)

    stream = read_stream(spark, f"{p.source}/ratings.parquet", RATINGS_SCHEMA)
    run_to_end(stream, f"{base}/checkpoint", sink)
    return table.read()


def stream_rating_lines_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Validate delivered rating lines as they arrive and upsert the valid ones.

    Invalid lines go to a quarantine table (one folder per batch); valid rows
    are merged into the current ratings, which start from the cleaned ratings
    table with ``source = 'stored'``.  On an exact tie of time and rating the
    stored row is kept.
    """
    p = project_for(spark, folder)
    base = _stream_dir(p, "rating_lines_upsert")
    quarantine = f"{base}/quarantine"
    table = CompactedUpsert(
        spark,
        f"{base}/table",
        lambda rows: current_ops.latest_per_pair(rows, ["stored"]).select(
            *current_ops.RATING_COLUMNS, "stored"
        ),
        lambda: p.current().select(*current_ops.RATING_COLUMNS, F.lit(1).alias("stored")),
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = lines_src.parse_rating_lines(batch).cache()
        parsed.where(F.col("reason").isNotNull()).select("line_no", "line", "reason").write.mode(
            "overwrite"
        ).parquet(f"{quarantine}/batch_id={batch_id}")
        valid = parsed.where(F.col("reason").isNull()).select(
            *current_ops.RATING_COLUMNS, F.lit(0).alias("stored")
        )
        table.write_batch(valid, batch_id)
        parsed.unpersist()

    stream = read_stream(spark, f"{p.source}/rating_lines.parquet", LINES_SCHEMA)
    run_to_end(stream, f"{base}/checkpoint", sink)
    return table.read().select(
        *current_ops.RATING_COLUMNS,
        F.when(F.col("stored") == 1, F.lit("stored")).otherwise(F.lit("delivery")).alias("source"),
    )


def stream_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine written by :func:`stream_rating_lines_upsert`."""
    p = project_for(spark, folder)
    return read_batches(
        spark, f"{_stream_dir(p, 'rating_lines_upsert')}/quarantine", "line_no bigint, line string, reason string"
    )


def stream_archive_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Unpack archives as they arrive and append their valid ratings, each archive once.

    Per batch: archives that the ledger lists as readable are skipped (a
    re-delivered archive adds nothing), the rest are unpacked once, also those that came damaged before; valid
    rating lines are appended, invalid ones quarantined and unreadable
    archives recorded, each to the batch's own folder.
    """
    p = project_for(spark, folder)
    base = _stream_dir(p, "archive_ingest")
    ratings_path, ledger_path = f"{base}/ratings", f"{base}/ledger"
    out_schema = (
        "archive_id bigint, member_line bigint, user_id bigint, movie_id bigint, "
        "rating double, epoch_seconds bigint"
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        seen = spark.read.parquet(ledger_path).where(F.col("batch_id") < batch_id) if path_exists(
            spark, ledger_path
        ) else None
        fresh = batch.dropDuplicates(["archive_id", "content"])
        if seen is not None:
            fresh = fresh.join(seen.where("readable").select("archive_id"), "archive_id", "left_anti")
        unpacked = archive_src.unpack_archives(fresh).cache()
        status = archive_src.archive_status(unpacked)
        status.write.mode("overwrite").parquet(f"{ledger_path}/batch_id={batch_id}")
        archive_src.load_archives(unpacked).write.mode("overwrite").parquet(
            f"{ratings_path}/batch_id={batch_id}"
        )
        archive_src.archive_rejects(unpacked).write.mode("overwrite").parquet(
            f"{base}/quarantine/batch_id={batch_id}"
        )
        unpacked.unpersist()

    stream = read_stream(spark, f"{p.source}/archives.parquet", ARCHIVES_SCHEMA)
    run_to_end(stream, f"{base}/checkpoint", sink)
    return read_batches(spark, ratings_path, out_schema)


def stream_unreadable_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archives the streaming ingest found unreadable."""
    p = project_for(spark, folder)
    ledger = read_batches(
        spark, f"{_stream_dir(p, 'archive_ingest')}/ledger", "archive_id bigint, readable boolean, has_movies boolean"
    )
    return ledger.groupBy("archive_id").agg(F.max("readable").alias("readable")).where("not readable").select("archive_id")


# -- running tallies -----------------------------------------------------------------------


def stream_movie_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Running count, rating sum and mean per movie over every rated event."""
    p = project_for(spark, folder)
    base = _stream_dir(p, "movie_stats")
    stream = read_stream(spark, f"{p.source}/ratings.parquet", RATINGS_SCHEMA)
    tally = (
        stream.where(F.col("rating").isNotNull())
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("rating_sum"))
        .select("movie_id", "n", "rating_sum", (F.col("rating_sum") / F.col("n")).alias("mean_rating"))
    )
    run_to_end(tally, f"{base}/checkpoint", batch_folder_sink(f"{base}/out"), mode="complete")
    return latest_complete(
        spark, f"{base}/out", "movie_id bigint, n bigint, rating_sum double, mean_rating double"
    )


def stream_ratings_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of rating events per UTC calendar year, late rows included."""
    p = project_for(spark, folder)
    base = _stream_dir(p, "ratings_per_year")
    stream = read_stream(spark, f"{p.source}/ratings.parquet", RATINGS_SCHEMA)
    tally = (
        stream.where(F.col("epoch_seconds").isNotNull())
        .groupBy(utc_year(F.col("epoch_seconds")).cast("int").alias("year"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    run_to_end(tally, f"{base}/checkpoint", batch_folder_sink(f"{base}/out"), mode="complete")
    return latest_complete(spark, f"{base}/out", "year int, n bigint")


def daily_counts(stream: DataFrame, lateness: str = DAY_LATENESS) -> DataFrame:
    """Ratings per UTC day; a day closes once the watermark passes it, later rows are dropped."""
    return (
        stream.where(F.col("epoch_seconds").isNotNull())
        .select(F.timestamp_seconds("epoch_seconds").alias("event_time"))
        .withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 day"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            # windows are aligned to the epoch, so their starts are UTC midnights
            F.date_from_unix_date(
                F.floor(F.unix_seconds(F.col("window.start")) / 86400).cast("int")
            ).alias("day"),
            "n",
        )
    )


def stream_daily_counts_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Closed days and their rating counts, emitted once each (append mode).

    Event time is the rating's UTC time; a day is final once the watermark
    (latest time seen minus three days) passes its end, and rows arriving for
    a closed day are dropped.  Days still open at the end of the input are not
    reported yet.
    """
    p = project_for(spark, folder)
    base = _stream_dir(p, "daily_counts")
    stream = read_stream(spark, f"{p.source}/ratings.parquet", RATINGS_SCHEMA)
    run_to_end(daily_counts(stream), f"{base}/checkpoint", batch_folder_sink(f"{base}/out"))
    return read_batches(spark, f"{base}/out", "day date, n bigint")
