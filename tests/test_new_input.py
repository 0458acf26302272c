"""Files that arrive later, damaged archives and malformed fields."""

from __future__ import annotations

import datetime
import io
import zipfile

import pytest

from reelrank.plans import ingest, models
from reelrank.plans.project import Project, project_for
from reelrank.streaming import jobs as streams

RATINGS = "user_id long, movie_id long, rating double, epoch_seconds long"


def test_a_later_file_is_read_and_streamed(spark, tmp_path):
    table = f"{tmp_path}/ratings.parquet"
    spark.createDataFrame([(1, 1, 4.0, 900000000)], RATINGS).write.parquet(f"{table}/day=1")
    assert ingest.clean_ratings(spark, str(tmp_path)).count() == 1
    assert sum(r["n"] for r in streams.stream_ratings_per_year(spark, str(tmp_path)).collect()) == 1
    spark.createDataFrame([(2, 1, 5.0, 900000001)], RATINGS).write.mode("append").parquet(f"{table}/day=1")
    assert ingest.clean_ratings(spark, str(tmp_path)).count() == 2
    assert sum(r["n"] for r in streams.stream_ratings_per_year(spark, str(tmp_path)).collect()) == 2


def test_a_stage_cannot_contain_itself(spark, tmp_path):
    p = project_for(spark, str(tmp_path))
    with pytest.raises(ValueError):
        p.stored("x", lambda: p.stored("x", lambda: spark.range(1)))
    assert p.stored("x", lambda: spark.range(3)).count() == 3


def test_a_stage_built_twice_at_once_stays_whole(spark, tmp_path):
    first, second, late = (Project(spark, f"{tmp_path}/input", work_dir=f"{tmp_path}/work") for _ in range(3))

    def slower():
        """While this application builds the stage, another one finishes it."""
        second.stored("x", lambda: spark.range(3))
        return spark.range(3)

    rows = first.stored("x", slower)
    assert rows.count() == 3 and second.stored("x", slower).count() == 3
    assert late.stored("x", lambda: spark.range(9)).count() == 3


def test_line_breaks_inside_fields_are_rejected(spark, tmp_path):
    lines = "line_no long, line string"
    spark.createDataFrame([(1, "12\r::A (2000)::Drama"), (2, "13::B (2001)::Drama")], lines).write.parquet(f"{tmp_path}/movie_lines.parquet")
    spark.createDataFrame([(1, "1::10\r::4::978307200"), (2, "1::13::4::978307200")], lines).write.parquet(f"{tmp_path}/rating_lines.parquet")
    assert [r["movie_id"] for r in ingest.load_movie_catalog(spark, str(tmp_path)).collect()] == [13]
    assert [r["line_no"] for r in ingest.catalog_rejects(spark, str(tmp_path)).collect()] == [1]
    assert [r["line_no"] for r in ingest.quarantine_rating_lines(spark, str(tmp_path)).collect()] == [1]


def test_damaged_archive_is_merged_when_sent_again(spark, tmp_path):
    # One invented delivery, first cut short and then whole.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        z.writestr("drop-7/ratings.dat", "5::1::4::1000000000\n")
    spark.createDataFrame([(1, 1, 3.0, 900000000)], RATINGS).write.parquet(f"{tmp_path}/ratings.parquet")
    spark.createDataFrame([(1, "1::A (2000)::Drama")], "line_no long, line string").write.parquet(f"{tmp_path}/movie_lines.parquet")
    for content, pairs in ((buffer.getvalue()[:40], 1), (buffer.getvalue(), 2)):
        row = [(7, "drop-0000000007.zip", datetime.datetime(2002, 1, 1), content)]
        archives = spark.createDataFrame(row, "archive_id long, file_name string, received_at timestamp, content binary")
        archives.write.mode("append").parquet(f"{tmp_path}/archives.parquet")
        assert ingest.merge_archive_drops(spark, str(tmp_path)).count() == pairs
        assert streams.stream_archive_ingest(spark, str(tmp_path)).count() == pairs - 1
        assert streams.stream_unreadable_archives(spark, str(tmp_path)).count() == 2 - pairs


def test_line_break_characters_of_a_field_stay(spark, tmp_path):
    lines = [(1, "12::A (2000)::Drama \u0085"), (2, "13::B (2001)::Drama \r")]
    spark.createDataFrame(lines, "line_no long, line string").write.parquet(f"{tmp_path}/movie_lines.parquet")
    got = {r["movie_id"]: r["genres"] for r in ingest.load_movie_catalog(spark, str(tmp_path)).collect()}
    assert got == {12: "Drama \u0085", 13: "Drama"}


def test_regularized_effects_use_the_chosen_lambda(spark, sf0001):
    lam = project_for(spark, sf0001).lambda3()
    for job in (models.item_effects_reg, models.user_effects_reg):
        assert job(spark, sf0001).exceptAll(job(spark, sf0001, lam)).isEmpty()
    plain = {r["movie_id"]: (r["n"], r["b_i"]) for r in models.item_effects(spark, sf0001).collect()}
    for r in models.item_effects_reg(spark, sf0001, 4.0).collect():
        n, effect = plain[r["movie_id"]]
        assert r["b_i"] == pytest.approx(effect * n / (n + 4.0))
