"""The stored stages of a folder: ratings lie by user, so later jobs don't shuffle them."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from reelrank.operators import bias, current, tuning
from reelrank.plans import ingest
from reelrank.plans.project import Project


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("stages")
    # Made-up ratings and titles.
    ratings = spark.range(4000).select(
        (F.col("id") % 97).alias("user_id"), (F.col("id") % 41).alias("movie_id"),
        (F.col("id") % 5 + 1).cast("double").alias("rating"), (F.col("id") + 10**9).alias("epoch_seconds"),
    )
    ratings.write.parquet(f"{path}/ratings.parquet")
    lines = [(i, f"{i}::Invented Film {i} (1999)::{'Drama' if i % 2 else 'Comedy'}") for i in range(40)]
    spark.createDataFrame(lines, "line_no bigint, line string").write.parquet(f"{path}/movie_lines.parquet")
    return str(path)


def plan(df) -> str:
    with contextlib.redirect_stdout(out := io.StringIO()):
        df.explain()
    return out.getvalue()


def test_fits_do_not_shuffle_ratings_by_user(spark, folder, tmp_path):
    p = Project(spark, folder, str(tmp_path))
    effects = bias.fit_item_user(p.train(), 3.0, 1).effects
    assert "hashpartitioning(user_id" not in plan(effects["user"])
    assert "SortMergeJoin" not in plan(effects["user"])


def test_sweeps_do_not_shuffle_ratings_by_user(spark, folder, tmp_path):
    p = Project(spark, folder, str(tmp_path))
    for curve in (
        tuning.curve_item_user(p.train(), p.test(), 3.0, [0.0, 1.0]),
        tuning.curve_genre_mixed(p.train(), p.test(), 3.0, 1.0, [0.0, 1.0]),
        tuning.curve_genre_sequential(p.train(), p.test(), 3.0, [0.0, 1.0]),
    ):
        assert "hashpartitioning(user_id" not in plan(curve)


def test_titles_are_joined_only_when_used(spark, folder, tmp_path):
    p = Project(spark, folder, str(tmp_path))
    assert "Join" not in plan(p.dev().groupBy("rating").count())
    titles = {r["movie_id"]: r["title"] for r in p.dev().collect()}
    assert titles[7].startswith("Invented Film 7") and titles[40] is None


def test_another_session_reads_the_same_stages(spark, folder, tmp_path):
    p = Project(spark, folder, str(tmp_path))
    rows = p.split().orderBy("user_id", "movie_id").collect()
    for table in spark.catalog.listTables():
        if table.name.startswith("reelrank_"):
            spark.sql(f"DROP TABLE {table.name}")  # external: the files stay
    again = Project(spark, folder, str(tmp_path)).split()
    assert again.orderBy("user_id", "movie_id").collect() == rows
    assert len(again.inputFiles()) == len(set(again.inputFiles())) > 0


def test_deliveries_are_merged_where_ratings_lie(spark, folder, tmp_path, monkeypatch):
    p, merges, latest = Project(spark, folder, str(tmp_path)), [], current.latest_per_pair
    lines = [(1, "5::3::1::1500000000"), (2, "500::3::2::1500000000")]  # made up
    spark.createDataFrame(lines, "line_no bigint, line string").write.parquet(f"{folder}/rating_lines.parquet")
    p.current()
    monkeypatch.setattr(current, "latest_per_pair", lambda *args: merges.append(latest(*args)) or merges[-1])
    after = ingest.after_deliveries(p).current()
    merged = ingest.merged_with_delivery(p).select(after.columns)
    assert sorted(after.collect()) == sorted(merged.collect()) and after.where("epoch_seconds = 1500000000").count() == 2
    # The only rows that are dealt by user are those of the delivery.
    assert len(merges) == 2 and all(plan(m).count("Exchange") == 1 for m in merges)
    data = after.withColumn("genres", F.lit("Drama"))
    for effects in bias.fit_mixed(data, 3.0, 1, 1.0, 1.0).effects.values():
        assert "hashpartitioning(user_id" not in plan(effects)
