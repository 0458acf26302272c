"""Join whole texts with a short list of keys, without moving the texts that aren't on it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.storage import written

FILTER_BITS = 24


def split_few(docs: DataFrame, few: DataFrame, on: str) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` whose key may be in ``few``, and those whose key isn't.

    A bitmap of the hashed keys of ``few`` goes to all tasks.  It has at most
    2**18 rows, whatever the number of keys.
    """
    place = F.shiftrightunsigned(F.xxhash64(on), 64 - FILTER_BITS)
    bitmap = (
        few.select(place.alias("_place"))
        .groupBy(F.shiftright("_place", 6).alias("_at"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(_place & 63))")).alias("_bits"))
    )
    marked = docs.withColumn("_place", place)
    marked = marked.join(F.broadcast(bitmap), F.shiftright("_place", 6) == F.col("_at"), "left")
    listed = F.expr("coalesce(_bits, 0L) & shiftleft(1L, int(_place & 63)) != 0")
    return marked.where(listed).select(docs.columns), marked.where(~listed).select(docs.columns)


def join_few(docs: DataFrame, few: DataFrame, on: str, how: str) -> DataFrame:
    """``docs.join(few, on, how)`` for ``left``, ``left_semi`` and ``left_anti``.

    Rows of ``docs`` that the bitmap of ``few`` rules out stay where they are;
    only the others are shuffled for the exact join.  With very many keys it
    rules out less, and the join does the work.
    """
    few = written(few)
    maybe, others = split_few(docs, few, on)
    joined = maybe.join(few, on, how)
    if how == "left_semi":
        return joined.select(docs.columns)
    return others.unionByName(joined, allowMissingColumns=True)


def drop_found(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``find(docs(doc_id, text))``.

    A row without a ``doc_id`` gets one from its text for the search, above
    2**62, so it is judged like any other and comes after those with an id.
    """
    own = F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64("text"), 2)
    keyed = docs.withColumn("_key", F.coalesce(F.col("doc_id").cast("long"), own))
    found = find(keyed.select(F.col("_key").alias("doc_id"), "text"))
    return join_few(keyed, found.select(F.col("doc_id").alias("_key")).distinct(), "_key", "left_anti").drop("_key")
