"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.joins import join_few, split_few
from reelrank.llm.storage import written
from reelrank.llm.text import GAP

PREFIX_CHARS = 256


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), GAP, " ")


def _prefix(text: Column, prefix_chars: int) -> Column:
    """A hash of the normalised text's length and first characters."""
    body = normalised(text)
    return F.xxhash64(F.length(body), F.left(body, F.lit(prefix_chars)))


def _repeated_prefixes(keys: DataFrame) -> DataFrame:
    """The prefixes of ``keys(length, prefix)`` that several rows share."""
    by_length = keys.groupBy("length").count().where("count > 1").select("length")
    shared = keys.join(by_length, "length", "left_semi").groupBy("prefix").count().where("count > 1")
    return written(shared.select("prefix"))


def exact_duplicates(docs: DataFrame, prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """Find documents whose normalised texts are identical.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read.  The
    result has one row for each input row: ``doc_id``, ``keep_id`` (smallest
    ``doc_id`` of its group), ``group_size`` and ``digest`` (SHA-256 of the
    normalised text, null where length and prefix already show that no other
    text is equal).

    Lengths that occur once are settled first, then prefixes that occur once
    within a length.  Only the rest is read again in full.  Null and empty
    texts are equal to each other; repeated rows count as copies; an empty
    table gives an empty result.  Copies of one text meet as grouped partial
    counts, so a text that fills a third of the table stays spread out.
    """
    body = docs.select("doc_id", normalised(F.col("text")).alias("body"))
    body = body.withColumn("length", F.length("body"))
    body = body.withColumn("prefix", F.xxhash64("length", F.left("body", F.lit(prefix_chars))))
    keys = written(body.select("doc_id", "length", "prefix"))
    by_prefix = _repeated_prefixes(keys)
    alone = keys.join(by_prefix, "prefix", "left_anti").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(None).cast("string").alias("digest"),
    )
    full = written(
        join_few(body, by_prefix, "prefix", "left_semi").select("doc_id", F.sha2("body", 256).alias("digest"))
    )
    groups = full.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return full.join(groups, "digest").select("doc_id", "keep_id", "group_size", "digest").unionByName(alone)


def drop_exact_duplicates(docs: DataFrame, prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """``docs`` with one row of each normalised text, the one with the smallest ``doc_id``.

    Repeated rows are copies too.  A row without a ``doc_id`` stays only where no
    copy has one.  Rows whose length and prefix no other row shares don't move.
    """
    keyed = docs.withColumn("_prefix", _prefix(F.col("text"), prefix_chars))
    keys = written(keyed.select(F.length(normalised(F.col("text"))).alias("length"), F.col("_prefix").alias("prefix")))
    shared = _repeated_prefixes(keys).select(F.col("prefix").alias("_prefix"))
    maybe, alone = split_few(keyed, shared, "_prefix")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64(*docs.columns))
    kept = (
        maybe.groupBy(F.sha2(normalised(F.col("text")), 256).alias("_digest"))
        .agg(F.min_by(F.struct(*docs.columns), order).alias("_row")).select("_row.*")
    )
    return alone.select(docs.columns).unionByName(kept)
