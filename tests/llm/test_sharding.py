"""Shards are balanced, gapless and keep equal texts together."""

from __future__ import annotations

import random

import numpy as np
import pyspark.sql.functions as F

from reelrank.llm.sharding import byte_size, pack, shard_documents

SCHEMA = "doc_id long, text string, slot string, bytes long"


def test_pack_balances_all_sizes():
    rng = np.random.default_rng(1)
    items = rng.integers(1, 1000, (5000, 3)).astype(float)
    chosen = pack(items, 7)
    for size in items.T:
        loads = np.bincount(chosen, size, minlength=7)
        assert loads.max() - loads.min() < 0.01 * loads.mean()


def test_shards(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choice("red blue green old".split()) + str(rng.randrange(99)) for _ in range(rng.randrange(1, 80))) for _ in range(3000)]
    texts += texts[:500] + ["copied text " * 3] * 2000 + [None, "", None, "long word " * 400]
    docs = spark.createDataFrame([(i % 4000, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(6)
    placed = shard_documents(docs, 8)
    assert placed.columns == ["doc_id", "text", "bytes", "shard", "slot"]
    rows = placed.withColumn("size", byte_size(F.col("text"))).toPandas()
    assert sorted(rows["text"].fillna("")) == sorted(t or "" for t in texts)
    loads = rows.groupby("shard")["size"].sum()
    assert sorted(loads.index) == list(range(8)) and loads.max() - loads.min() < 0.02 * loads.mean()
    counts = rows.groupby("shard").size()
    assert counts.max() - counts.min() < 0.05 * counts.mean()
    for _, shard in rows.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    split = rows.assign(text=rows["text"].fillna("")).groupby("text")["shard"].nunique()
    assert set(split[split > 1].index) == {"copied text " * 3}


def test_empty_table(spark):
    assert shard_documents(spark.createDataFrame([], SCHEMA), 8).collect() == []
