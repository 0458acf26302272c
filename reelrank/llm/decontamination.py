"""Benchmark decontamination by canonical templates.

Numbers, names and units become typed placeholders, so a question with other
figures keeps its template.  Windows of templates are joined by hash.  Where
they meet, the replaced values must correspond: one value of the benchmark item
may stand for one value of the document only.  Windows that hold the item's own
values count in any case.  A window of placeholders only, as in a table of
numbers, says nothing about its text and must hold the item's own values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.joins import drop_found
from reelrank.llm.storage import HashFilter, written
from reelrank.llm.text import blocks, windows, word_hashes, word_spans

WINDOW = 8
SHORTEST = 5
COVERED = 0.5
#: Common units of measure and currency.
UNITS = (
    "mm cm m km in inch inches ft foot feet yard yards mile miles mg g kg gram grams kilogram kilograms oz ounce "
    "ounces lb lbs pound pounds ton tons ml l liter liters litre litres gallon gallons s sec second seconds min "
    "minute minutes h hour hours day days week weeks month months year years mph kmh hz khz mhz ghz w kw v a "
    "percent degree degrees celsius fahrenheit dollar dollars euro euros cent cents usd eur"
).split()
NUMBER, NAME, UNIT = np.uint64(11), np.uint64(22), np.uint64(33)
_EDGES = np.zeros(256, dtype=bool)
_EDGES[[ord(c) for c in ".,;:!?\"'()[]"]] = True
_STOPS = np.zeros(256, dtype=bool)
_STOPS[[ord(c) for c in ".!?:"]] = True
_UPPER = np.zeros(256, dtype=bool)
_UPPER[65:91] = True
_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[48:58] = True


def templates(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template words and plain words as hashes, and the first word of each text.

    A number holds a digit first or last and no letters to speak of; a unit
    follows a number; a name starts with A-Z inside a sentence.
    """
    starts, ends, first = word_spans(data, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), first
    closed = _STOPS[data[ends - 1]]
    for _ in range(2):
        starts = starts + ((ends - starts > 1) & _EDGES[data[starts]])
        ends = ends - ((ends - starts > 1) & _EDGES[data[ends - 1]])
    words = word_hashes(data, starts, ends)
    digits = np.append(0, np.cumsum(_DIGIT[data]))
    number = 2 * (digits[ends] - digits[starts]) >= ends - starts
    opening = np.append(True, closed[:-1])
    opening[first[:-1][first[:-1] < len(words)]] = True
    name = _UPPER[data[starts]] & ~opening & ~number
    after = np.append(False, number[:-1])
    unit = after & np.isin(words, _UNIT_HASHES)
    template = np.where(number, NUMBER, np.where(unit, UNIT, np.where(name, NAME, words)))
    return template, words, first


def _hashes(words: list[str]) -> np.ndarray:
    _, data, offsets = next(blocks(pa.array([" ".join(words)])))
    starts, ends, _ = word_spans(data, offsets)
    return word_hashes(data, starts, ends)


_UNIT_HASHES = _hashes(UNITS)


def _windowed(column: pa.Array, sizes: list[int], known: HashFilter | None) -> Iterator[tuple]:
    """Text, place, hash, replaced values and size of each window.

    With ``known``, these are the windows of all ``sizes`` that it may hold, else each
    text's windows of ``WINDOW`` words, or the whole of a shorter text.
    """
    for row, data, offsets in blocks(column):
        template, words, first = templates(data, offsets)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        held = template != words
        kept = np.append(0, np.cumsum(~held))
        for size in sizes:
            runs = windows(template, size)
            if not len(runs):
                continue
            runs = np.where(kept[size:] > kept[:-size], runs, windows(words, size))
            whole = np.flatnonzero(text[: len(runs)] == text[size - 1 :])
            if known is None:
                whole = whole[np.minimum(np.diff(first)[text[whole]], WINDOW) == size]
            else:
                whole = whole[known.may_hold(runs[whole])]
            values = [words[a : a + size][held[a : a + size]].view(np.int64) for a in whole]
            yield row + text[whole], whole - first[text[whole]], runs[whole].view(np.int64), values, np.full(len(whole), size)


def _rows(batches: Iterator[pa.RecordBatch], sizes: list[int], known: HashFilter | None = None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text, place, code, values, size in _windowed(batch["text"], sizes, known):
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(text)), pa.array(place), pa.array(code), pa.array(values, pa.list_(pa.int64())), pa.array(size)],
                ["id", "place", "code", "vals", "size"],
            )


def contaminated(docs: DataFrame, benchmark: DataFrame, covered: float = COVERED) -> DataFrame:
    """Find documents that hold benchmark items, reworded by number, name or unit or not.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; ids are integers.  The result has one row for each document and
    item with at least ``covered`` of the item's windows in the document:
    ``doc_id``, ``item_id``, ``coverage`` and ``same_values`` (whether all
    replaced values are the item's own).

    Where one value of the item stands for several of the document, windows that
    hold that value only count if all their values are the item's own.  An item of
    fewer than ``WINDOW`` words is one window.  Items of fewer than ``SHORTEST`` words
    occur in any text, so they match nothing, as null and empty texts.  Repeated rows give one row.  A filter of fixed size goes to all
    tasks and only lets through windows that the benchmark may have; the join
    then decides, so a large benchmark costs time but no matches.
    """
    spark = docs.sparkSession
    item_rows = benchmark.select(F.col("item_id").cast("long").alias("id"), "text").where("id is not null").distinct()
    schema = "id long, place long, code long, vals array<long>, size long"
    items = written(item_rows.mapInArrow(lambda b: _rows(b, list(range(SHORTEST, WINDOW + 1))), schema))
    sizes = [r["size"] for r in items.select("size").distinct().collect()]
    known = spark.sparkContext.broadcast(HashFilter(items, "code"))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").where("id is not null")
    found = written(texts.mapInArrow(lambda b: _rows(b, sizes, known.value), schema))
    item = items.select(
        F.col("id").alias("item_id"), F.col("place").alias("item_place"), "code", F.col("vals").alias("item_vals")
    )
    total = items.groupBy(F.col("id").alias("item_id")).agg(F.countDistinct("place").alias("windows"))
    met = written(
        found.join(item, "code")
        .select("id", "item_id", "item_place", (F.col("place") - F.col("item_place")).alias("shift"),
                F.arrays_zip(F.col("item_vals").alias("theirs"), F.col("vals").alias("ours")).alias("pairs"))
        .distinct()
    )
    pairs = met.select("id", "item_id", "shift", F.explode("pairs").alias("pair"))
    pairs = pairs.select("id", "item_id", "shift", F.col("pair.theirs").alias("theirs"), F.col("pair.ours").alias("ours")).distinct()
    values = (
        pairs.groupBy("id", "item_id", "shift", "theirs")
        .agg(F.count("*").alias("stands_for"), F.bool_and(F.col("theirs") == F.col("ours")).alias("same"))
        .groupBy("id", "item_id", "shift")
        .agg(F.collect_list(F.when(F.col("stands_for") > 1, F.col("theirs"))).alias("conflicting"), F.bool_and("same").alias("same"))
    )
    verbatim = F.forall("pairs", lambda p: p["theirs"] == p["ours"])
    conflicts = F.exists("pairs", lambda p: F.array_contains("conflicting", p["theirs"]))
    return (
        met.join(values, ["id", "item_id", "shift"], "left")
        .where(verbatim | ~conflicts)
        .groupBy("id", "item_id")
        .agg(F.countDistinct("item_place").alias("matched"), F.bool_and(F.coalesce("same", F.lit(True))).alias("same_values"))
        .join(total, "item_id")
        .select(F.col("id").alias("doc_id"), "item_id", (F.col("matched") / F.col("windows")).alias("coverage"), "same_values")
        .where(F.col("coverage") >= covered)
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, covered: float = COVERED) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    return drop_found(docs, lambda texts: contaminated(texts, benchmark, covered))
