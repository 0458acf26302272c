"""Catalog and rating-line parsing: field splitting, trimming and rejection reasons.

All lines are made up for the test.
"""

from __future__ import annotations

from reelrank.sources import catalog, rating_lines


def lines(spark, texts):
    return spark.createDataFrame(list(enumerate(texts, start=1)), "line_no bigint, line string")


def test_catalog_fields_and_rejects(spark):
    df = lines(
        spark,
        [
            "3::T::X::extra",
            "4::Short",
            '2::"Q" r (1991)::X',
            "  5::Spaced (2000)::Drama \r",
            "",
            "   \t ",
            "m12::Bad (2001)::Drama",
            "12.0::Bad (2001)::Drama",
            "::No id (2001)::Drama",
            "6",
            "99999999999999999999::Too big (2001)::Drama",
            "7::Kyōto: 東京 (1999)::comedy",
        ],
    )
    rows = {r["movie_id"]: (r["title"], r["genres"]) for r in catalog.load_movie_catalog(df).collect()}
    assert rows[3] == ("T", "X::extra")
    assert rows[4] == ("Short", "")
    assert rows[2] == ('"Q" r (1991)', "X")
    assert rows[5] == ("Spaced (2000)", "Drama")
    assert rows[6] == ("", "")
    assert rows[7] == ("Kyōto: 東京 (1999)", "comedy")
    rejects = {r["line_no"]: r["reason"] for r in catalog.catalog_rejects(df).collect()}
    assert rejects == {5: "empty", 6: "empty", 7: "movie_id", 8: "movie_id", 9: "movie_id", 11: "movie_id"}


def test_catalog_last_line_wins_and_conflicts(spark):
    df = lines(spark, ["1::Old (1990)::Drama", "2::Same (1991)::War", "1::New (1990)::Drama", "2::Same (1991)::War"])
    rows = {r["movie_id"]: r["title"] for r in catalog.load_movie_catalog(df).collect()}
    assert rows == {1: "New (1990)", 2: "Same (1991)"}
    conflicts = catalog.catalog_conflicts(df).collect()
    assert [(r["movie_id"], r["n_lines"], r["n_versions"], r["kept_title"]) for r in conflicts] == [
        (1, 2, 2, "New (1990)")
    ]


def test_rating_line_reasons(spark):
    df = lines(
        spark,
        [
            "1::10::4::978307200",
            " 2 :: 20 :: 4.5 :: 978307201 \r",
            "",
            "1::10::4",
            "1::10::4::5::6",
            "1\t10\t4\t978307200",
            "x1::10::4::978307200",
            "1::10.0::4::978307200",
            "1::10::NA::978307200",
            "1::10::3,5::978307200",
            "1::10::::978307200",
            "1::10::4::12:00",
            "1::10::-2::978307200000",
            "1::10::7::978307200",
        ],
    )
    valid = {r["line_no"]: tuple(r)[1:] for r in rating_lines.load_rating_lines(df).collect()}
    assert valid == {
        1: (1, 10, 4.0, 978307200),
        2: (2, 20, 4.5, 978307201),
        13: (1, 10, -2.0, 978307200000),
        14: (1, 10, 7.0, 978307200),
    }
    reasons = {r["line_no"]: r["reason"] for r in rating_lines.quarantine_rating_lines(df).collect()}
    assert reasons == {
        3: "empty",
        4: "field_count",
        5: "field_count",
        6: "field_count",
        7: "user_id",
        8: "movie_id",
        9: "rating",
        10: "rating",
        11: "rating",
        12: "epoch_seconds",
    }
    raw = {r["line_no"]: r["line"] for r in rating_lines.quarantine_rating_lines(df).collect()}
    assert raw[6] == "1\t10\t4\t978307200"
