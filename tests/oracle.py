"""Compare a Spark job's rows with a DuckDB query over the same raw tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

RAW_TABLES = ("ratings", "movie_lines", "rating_lines", "archives")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with the folder's raw tables as views."""
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value + 1e-9, 6) + 0.0
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=_key)


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    """Whether the Spark rows equal the SQL rows as bags, with a short report."""
    got = normalized(spark_df.collect())
    want = normalized(con.execute(sql).fetchall())
    if got == want:
        return True, f"{len(got)} rows equal"
    missing = [r for r in want if r not in set(got)][:3]
    extra = [r for r in got if r not in set(want)][:3]
    return False, f"spark {len(got)} rows, sql {len(want)} rows; missing {missing}; extra {extra}"
