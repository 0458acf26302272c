"""Streams: restarts resume without loss or duplicates, late days are dropped.

The rating rows are made up for the test.
"""

from __future__ import annotations

import os
import tempfile

from reelrank.operators import current
from reelrank.streaming import jobs

SCHEMA = "user_id bigint, movie_id bigint, rating double, epoch_seconds bigint"
DAY = 86400


def write_part(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "ratings.parquet", name)
    )


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_resumes_after_a_stop(spark):
    folder = tempfile.mkdtemp(prefix="stream-in-")
    first = [(1, 10, 4.0, 100), (1, 10, 3.0, 90), (2, 10, None, 50), (3, 20, 2.0, 70)]
    second = [(1, 10, 5.0, 80), (3, 20, 2.5, 70), (3, 20, 2.5, 70), (4, 30, 1.0, None)]
    write_part(spark, folder, "part=1", first)
    after_first = rows_of(jobs.stream_ingest_ratings(spark, folder))
    assert after_first == [(1, 10, 4.0, 100), (3, 20, 2.0, 70)]
    write_part(spark, folder, "part=2", second)
    final = jobs.stream_ingest_ratings(spark, folder)
    batch = current.clean_ratings(spark.createDataFrame(first + second, SCHEMA))
    assert rows_of(final) == rows_of(batch) == [(1, 10, 4.0, 100), (3, 20, 2.5, 70)]
    again = jobs.stream_ingest_ratings(spark, folder)
    assert rows_of(again) == rows_of(batch)


def test_tallies_count_every_event_once(spark):
    folder = tempfile.mkdtemp(prefix="stream-tally-")
    write_part(spark, folder, "part=1", [(1, 10, 4.0, 0), (1, 10, 4.0, 0), (2, 10, None, DAY)])
    jobs.stream_movie_stats(spark, folder)
    write_part(spark, folder, "part=2", [(3, 10, 2.0, 400 * DAY), (3, 11, 5.0, None)])
    stats = {r["movie_id"]: (r["n"], r["rating_sum"]) for r in jobs.stream_movie_stats(spark, folder).collect()}
    assert stats == {10: (3, 10.0), 11: (1, 5.0)}
    years = {r["year"]: r["n"] for r in jobs.stream_ratings_per_year(spark, folder).collect()}
    assert years == {1970: 3, 1971: 1}


def test_daily_counts_close_days_and_drop_late_rows(spark):
    folder = tempfile.mkdtemp(prefix="stream-days-")
    base = os.path.join(folder, "ratings.parquet")
    write_part(spark, folder, "part=1", [(1, 1, 4.0, 0), (1, 2, 4.0, 10 * DAY)])
    write_part(spark, folder, "part=2", [(1, 3, 4.0, 9 * DAY), (1, 4, 4.0, 20 * DAY)])
    write_part(spark, folder, "part=3", [(1, 5, 4.0, 100), (1, 6, 4.0, 8 * DAY)])
    stream = jobs.read_stream(spark, base, SCHEMA, files_per_batch=1)
    out = os.path.join(folder, "out")
    jobs.run_to_end(jobs.daily_counts(stream), os.path.join(folder, "ckpt"), jobs.batch_folder_sink(out))
    days = {str(r["day"]): r["n"] for r in jobs.read_batches(spark, out, "day date, n bigint").collect()}
    # The watermark trails the latest time by three days and late rows are
    # judged against the previous batch's watermark: the third batch drops the
    # row for day 0 (older than day 7) but keeps day 8; day 20 is still open.
    assert days == {"1970-01-01": 1, "1970-01-09": 1, "1970-01-10": 1, "1970-01-11": 1}


def test_compacted_upsert_equals_latest_over_all_batches(spark):
    from reelrank.streaming.upsert import CompactedUpsert

    folder = tempfile.mkdtemp(prefix="stream-upsert-")
    seed_rows = [(1, 10, 3.0, 50), (2, 20, 4.0, 60)]
    batches = [
        [(1, 10, 4.0, 100), (1, 10, 2.0, 90), (3, 30, 1.0, 10)],
        [(1, 10, 5.0, 80), (2, 20, 4.5, 60), (3, 30, 1.5, 10)],
        [],
        [(2, 20, 1.0, 200), (4, 40, 3.0, 5), (4, 40, 3.0, 5)],
        [(3, 30, 0.5, 11)],
    ]

    def combine(rows):
        return current.latest_per_pair(rows).select(*current.RATING_COLUMNS)

    table = CompactedUpsert(
        spark, os.path.join(folder, "t"), combine,
        lambda: spark.createDataFrame(seed_rows, SCHEMA), compact_every=2,
    )
    for batch_id, rows in enumerate(batches):
        table.write_batch(spark.createDataFrame(rows, SCHEMA), batch_id)
        everything = seed_rows + [r for b in batches[: batch_id + 1] for r in b]
        assert rows_of(table.read()) == rows_of(combine(spark.createDataFrame(everything, SCHEMA)))
    assert table.base.current() == 4
    # A replayed batch rewrites its own delta and finds its compaction committed.
    table.write_batch(spark.createDataFrame(batches[3], SCHEMA), 3)
    everything = seed_rows + [r for b in batches for r in b]
    assert rows_of(table.read()) == rows_of(combine(spark.createDataFrame(everything, SCHEMA)))
    assert rows_of(table.read()) == [(1, 10, 4.0, 100), (2, 20, 1.0, 200), (3, 30, 0.5, 11), (4, 40, 3.0, 5)]


def test_streamed_tables_equal_batch_jobs_on_odd_rows(spark, odd):
    from reelrank.plans import ingest

    assert rows_of(jobs.stream_ingest_ratings(spark, odd)) == rows_of(ingest.clean_ratings(spark, odd))
    assert rows_of(jobs.stream_rating_lines_upsert(spark, odd)) == rows_of(
        ingest.upsert_rating_drop(spark, odd)
    )
