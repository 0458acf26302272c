"""Loading a dataset from text files and zips."""

from __future__ import annotations

import zipfile

from reelrank.plans.dataset_folder import import_dataset_folder
from reelrank.sources.files import read_lines


def test_lines_are_numbered_across_splits(spark, tmp_path):
    text = "".join("\n" if i % 7 == 0 else f"line {i}\r\n" if i % 5 == 0 else f"line {i}\n" for i in range(1, 4001))
    (tmp_path / "a.dat").write_text(text, newline="")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        got = read_lines(spark, f"{tmp_path}/a.dat", lambda df, _: df.cache()).orderBy("line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [(r["line_no"], r["line"]) for r in got] == list(enumerate(text.split("\n")[:-1], start=1))


def test_files_and_zips_become_one_table(spark, tmp_path):
    # Invented movies and ratings.
    (tmp_path / "movies.dat").write_text("1::One (2000)::Drama\n\n2::Two (2001)::Comedy\n")
    (tmp_path / "ratings.dat").write_text("7::1::4::978307200\nbroken\n7::3::5::978307201\n7::1::4::978307200\n")
    (tmp_path / "drops").mkdir()
    for i, title in ((11, "Old"), (12, "New")):
        with zipfile.ZipFile(tmp_path / "drops" / f"{i}.zip", "w") as z:
            z.writestr("d/ratings.dat", f"8::3::3::9783072{i}\n")
            z.writestr("d/movies.dat", f"3::{title} (2002)::War\n1::Other (2000)::War\n")
    (tmp_path / "drops" / "13.zip").write_bytes(b"PK not a zip")
    got = import_dataset_folder(spark, str(tmp_path)).orderBy("source", "line_no").collect()
    assert [(r["source"], r["line_no"], r["user_id"], r["movie_id"], r["title"]) for r in got] == [
        ("11.zip", 1, 8, 3, "New (2002)"),
        ("12.zip", 1, 8, 3, "New (2002)"),
        ("ratings.dat", 1, 7, 1, "One (2000)"),
        ("ratings.dat", 3, 7, 3, "New (2002)"),
        ("ratings.dat", 4, 7, 1, "One (2000)"),
    ]
