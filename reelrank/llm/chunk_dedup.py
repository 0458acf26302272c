"""Repeated passages by content-defined chunks.

A gear rolling hash looks at the last 16 bytes.  A chunk ends where that hash is
smallest within 24 bytes on both sides, so cuts depend on nearby text alone: an
insertion moves only the cuts next to it, and a passage is cut alike in every
document.  Equal chunks are found by digest, and neighbours are joined into
spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.storage import written
from reelrank.llm.text import IS_GAP, blocks, mix, powers

REACH = 24
MIN_WORDS = 15
_GEAR = np.random.default_rng(7).integers(0, 2**32, 256, dtype=np.uint32)
_BASE = 0xD6E8FEB86659FD93


def _smallest(values: np.ndarray, reach: int) -> np.ndarray:
    """Smallest of each value and the ``reach`` values after it."""
    values, width = np.append(values, np.full(reach, 2**32 - 1, np.uint32)), 1
    while width <= reach:
        step = min(width, reach + 1 - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Ends of the chunks of one text, the last one included."""
    if not len(data):
        return np.zeros(0, np.int64)
    gear = _GEAR[data]
    for k in (1, 2, 4, 8):
        older = np.zeros_like(gear)
        older[k:] = gear[:-k] << np.uint32(k)
        gear = gear + older
    after = _smallest(gear, REACH)
    # Of equal smallest hashes only the first ends a chunk, so a run of one character stays whole.
    before = np.append(np.uint32(2**32 - 1), _smallest(gear[::-1], REACH - 1)[::-1][:-1])
    cuts = np.flatnonzero((gear == after) & (gear < before)) + 1
    return cuts if len(cuts) and cuts[-1] == len(data) else np.append(cuts, len(data))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    back = pow(_BASE, -1, 2**64)
    for batch in batches:
        ids = batch["doc_id"].to_numpy(zero_copy_only=False)
        for row, data, offsets in blocks(batch["text"]):
            ends = [chunk_ends(data[a:b]) + a for a, b in zip(offsets[:-1], offsets[1:])]
            count = np.array([len(e) for e in ends])
            ends = np.concatenate(ends)
            if not len(ends):
                continue
            starts = np.append(0, ends[:-1])
            sums = np.append(np.uint64(0), np.cumsum((data + np.uint64(1)) * powers(_BASE, len(data)), dtype=np.uint64))
            digest = mix((sums[ends] - sums[starts]) * powers(back, len(data))[starts] + (ends - starts).astype(np.uint64))
            chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
            gap = IS_GAP[data]
            words = np.append(0, np.cumsum(~gap & np.append(True, gap[:-1])))
            text = np.repeat(np.arange(len(count)), count)
            number = np.arange(len(ends)) - np.repeat(np.cumsum(count) - count, count)
            origin = chars[offsets[text]]
            columns = {
                "doc_id": ids[row + text],
                "number": number,
                "start": chars[starts] - origin,
                "end": chars[ends] - origin,
                "words": words[ends] - words[starts],
                "digest": digest.view(np.int64),
            }
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns.values()], list(columns))


def repeated_spans(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Find passages that an earlier document or an earlier place already holds.

    ``docs`` needs ``doc_id`` (integer) and ``text``.  The result has one row for
    each repeated span of at least ``min_words`` words: ``doc_id``, ``start`` and
    ``end`` (characters, end exclusive), ``words`` and ``first_doc_id``, the
    smallest ``doc_id`` that holds the start of the passage.  The first
    occurrence itself is not listed.  A span can miss the part of a chunk at
    either side of a passage.  Null and empty texts have no chunks.  Rows that
    share a ``doc_id`` are read as one document, so only the first of two
    repeated rows has no counterpart to list.
    """
    chunks = written(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
        .mapInArrow(_chunks, "doc_id long, number long, start long, end long, words long, digest long")
    )
    firsts = (
        chunks.groupBy("digest")
        .agg(F.min(F.struct("doc_id", "number")).alias("first"), F.count("*").alias("times"))
        .where("times > 1").drop("times")
    )
    again = chunks.join(firsts, "digest").where("doc_id > first.doc_id or number > first.number")
    run = Window.partitionBy("doc_id").orderBy("number", "start")
    return (
        again.withColumn("run", F.col("number") - F.dense_rank().over(run))
        .groupBy("doc_id", "run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("words").alias("words"),
            F.min_by("first.doc_id", "number").alias("first_doc_id"),
        )
        .where(F.col("words") >= min_words)
        .drop("run")
    )


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with every repeated span cut out of its text; all rows and columns stay."""
    spans = repeated_spans(docs, min_words).groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_spans")
    )
    rest = F.expr(
        "aggregate(_spans, struct('' as text, 0L as at), (kept, span) -> struct("
        "concat(kept.text, substring(text, int(kept.at + 1), int(span.start - kept.at))) as text, span.end as at), "
        "kept -> concat(kept.text, substring(text, int(kept.at + 1))))"
    )
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(rest)
    return docs.join(spans, "doc_id", "left").withColumn("text", text).select(docs.columns)
