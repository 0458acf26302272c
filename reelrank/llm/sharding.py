"""Divide documents into shards that hold equal bytes, words and rows, by vector bin packing.

Equal texts form a group and stay together.  Groups too small to matter by
themselves are packed in bundles of hashed groups, so the number of items to
pack depends on the number of shards only.  Documents don't move between
tasks: each finds its shard by its text's hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.storage import written
from reelrank.llm.text import WORD

ROW_BYTES = 16
PARTS = 512
SIZES = ("bytes", "words", "rows")


def byte_size(text: Column) -> Column:
    """Bytes that a document takes in its shard: its text in UTF-8 and a fixed part for its id."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def pack(items: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item (bytes, words, rows), placed one by one from the largest down.

    An item goes where its dot product with the free space is highest, among the
    shards that still have room for its bytes; without room, where most is free.
    """
    need = items / np.maximum(items.sum(axis=0) / shards, 1e-300)
    free = np.ones((shards, items.shape[1]))
    chosen = np.zeros(len(items), np.int32)
    for i in np.argsort(-need.max(axis=1), kind="stable"):
        room = free[:, 0] >= need[i, 0]
        best = np.argmax(np.where(room, free @ need[i], -np.inf)) if room.any() else np.argmax(free[:, 0])
        chosen[i] = best
        free[best] -= need[i]
    return chosen


def _piece(pieces: Column) -> Column:
    """Which of ``pieces`` a row belongs to, by its place in the table."""
    return F.pmod(F.xxhash64(F.monotonically_increasing_id()), pieces).cast("int")


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Give every row of ``docs`` a ``shard`` from 0 and a ``slot`` in it, gapless from 0.

    All other columns stay; input columns named ``shard`` or ``slot`` are
    replaced.  Only ``text`` is read to choose the shard.  Shards have nearly
    equal bytes, and words and rows as equal as that allows.  Rows with equal texts share
    a shard; null and empty texts are equal.  A text whose copies exceed a shard
    in bytes, words or rows is spread evenly over all shards.  An empty table
    gives an empty result.

    The result is stored with the rows of a file in order of their shards, so
    a slot is a row's place in its file plus the rows in earlier files.
    """
    spark, fields = docs.sparkSession, [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(*fields, F.xxhash64(text).alias("_key"))
    groups = written(docs.groupBy("_key").agg(
        F.sum(byte_size(text)).alias("bytes"), F.sum(F.regexp_count(text, F.lit(WORD))).cast("long").alias("words"),
        F.count("*").alias("rows"),
    ))
    total = groups.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in SIZES]).first()
    share = F.greatest(*[F.col(c) * shards / max(total[c], 1) for c in SIZES])
    # At most 3 * PARTS * shards groups can exceed this share of a shard.
    large = groups.where(share * PARTS > 1).withColumn("pieces", F.when(share > 1, shards).otherwise(1))
    large = written(large)
    bundle = F.pmod("_key", F.lit(PARTS * shards)).cast("int")
    small = groups.where(share * PARTS <= 1).groupBy(bundle.alias("bundle")).agg(*[F.sum(c).alias(c) for c in SIZES])
    small, whole = small.toArrow(), large.where("pieces = 1").toArrow()
    spread = large.where("pieces > 1").select("_key", "pieces")
    pieces = docs.select("_key").withColumn("piece", _piece(F.lit(shards)))
    pieces = pieces.join(F.broadcast(spread), "_key").groupBy("_key", "piece").count()
    pieces = pieces.join(large, "_key").select(
        "_key", "piece", *[(F.col(c) * F.col("count") / F.col("rows")).alias(c) for c in SIZES]
    ).toArrow()

    table = pa.concat_tables(
        [
            pa.table({"key": whole["_key"], "piece": pa.array(np.zeros(len(whole), np.int32))} | {c: whole[c].cast("double") for c in SIZES}),
            pa.table({"key": pieces["_key"], "piece": pieces["piece"]} | {c: pieces[c].cast("double") for c in SIZES}),
            pa.table({"key": small["bundle"].cast("int64"), "piece": pa.array(np.full(len(small), -1, np.int32))} | {c: small[c].cast("double") for c in SIZES}),
        ]
    ).sort_by([("piece", "ascending"), ("key", "ascending")])
    chosen = pack(np.stack([table[c].to_numpy() for c in SIZES], axis=1), shards)
    places = table.select(["key", "piece"]).append_column("shard", pa.array(chosen, pa.int32()))
    places = spark.createDataFrame(places).withColumnsRenamed({"key": "_item", "piece": "_piece"})

    docs = docs.withColumn("_row", _piece(F.lit(shards)))
    docs = docs.join(F.broadcast(large.select("_key", "pieces")), "_key", "left")
    docs = docs.withColumn("_item", F.when(F.col("pieces").isNull(), bundle.cast("long")).otherwise(F.col("_key")))
    docs = docs.withColumn("_piece", F.when(F.col("pieces").isNull(), -1).when(F.col("pieces") > 1, F.col("_row")).otherwise(0))
    placed = docs.join(F.broadcast(places), ["_item", "_piece"]).select(*fields, "shard")
    placed = written(placed.sortWithinPartitions("shard"))

    at = placed.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_index"))
    runs = at.groupBy("shard", "_file").agg(F.min("_index").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("_file")) - F.col("n")
    runs = runs.select("shard", "_file", (before - F.col("first")).alias("_shift"))
    return at.join(runs, ["shard", "_file"]).select(*fields, "shard", (F.col("_index") + F.col("_shift")).alias("slot"))
