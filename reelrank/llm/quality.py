"""Text quality by ordinal regression on graded ratings.

One set of weights over hashed text features places a document on a scale;
ordered thresholds cut the scale into grades (the cumulative-link, or
proportional-odds, model).  It gives the expected grade and the probability of
the top grade, by which documents are selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.text import LOWER, blocks, mix, word_hashes, word_spans

FEATURE_BITS = 15
#: Rated documents that training reads at most, spread by hash.
TRAINING_DOCUMENTS = 10_000


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse features of each text: row, feature and value, with rows of unit length.

    Each word gives itself, its last two bytes, its case and whether it was also
    one of the two words before.
    """
    rows, features, values = [], [], []
    for row, data, offsets in blocks(column):
        starts, ends, first = word_spans(data, offsets)
        if not len(starts):
            continue
        words = word_hashes(data, starts, ends)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        last = data[ends - 1].astype(np.uint64) * np.uint64(256) + data[np.maximum(ends - 2, starts)]
        upper = np.append(0, np.cumsum(data != LOWER[data]))
        case = (2 * (upper[ends] - upper[starts]) > ends - starts).astype(np.uint64) + np.uint64(1 << 20)
        again = np.zeros(len(words), dtype=bool)
        for k in (1, 2):
            again[k:] |= (words[k:] == words[:-k]) & (text[k:] == text[:-k])
        codes = np.concatenate([words, mix(last), mix(case), mix(again.astype(np.uint64) + np.uint64(1 << 21))])
        cell = np.tile(text, 4) << FEATURE_BITS | (codes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
        cell, count = np.unique(cell, return_counts=True)
        text = cell >> FEATURE_BITS
        share = np.sqrt(count / np.bincount(text, count)[text])
        rows.append(row + text)
        features.append(cell & ((1 << FEATURE_BITS) - 1))
        values.append(share)
    empty = np.zeros(0, np.int64)
    return (np.concatenate([empty, *rows]), np.concatenate([empty, *features]), np.concatenate([np.zeros(0), *values]))


@dataclass
class OrdinalModel:
    """Grades in order, shared weights, and the thresholds between grades."""

    grades: np.ndarray
    weights: np.ndarray
    cuts: np.ndarray

    def tails(self, place: np.ndarray) -> np.ndarray:
        """Probability of more than each grade but the last."""
        return 1 / (1 + np.exp(np.clip(self.cuts - place[:, None], -40, 40)))

    def expected(self, place: np.ndarray) -> np.ndarray:
        return self.grades[0] + self.tails(place) @ np.diff(self.grades)


def fit_ordinal(
    rows: np.ndarray, features: np.ndarray, values: np.ndarray, grade: np.ndarray, steps: int = 300, ridge: float = 1e-4
) -> OrdinalModel:
    """Fit by Adam on the likelihood of all rows; ``grade`` holds one number for each row."""
    grades, level = np.unique(grade, return_inverse=True)
    n, k = len(grade), len(grades) - 1
    shares = np.array([(level > j).mean() for j in range(k)])
    cuts = -np.log(shares / (1 - shares))
    model = OrdinalModel(grades.astype(float), np.zeros(1 << FEATURE_BITS), cuts)
    if not k:
        return model
    first, second = np.zeros(len(model.weights) + k), np.zeros(len(model.weights) + k)
    at = np.arange(n)
    for step in range(1, steps + 1):
        place = np.bincount(rows, values * model.weights[features], n)
        above = np.column_stack([np.ones(n), model.tails(place), np.zeros(n)])
        high, low = above[at, level], above[at, level + 1]
        chance = np.maximum(high - low, 1e-9)
        bend_high, bend_low = high * (1 - high) / chance, low * (1 - low) / chance
        slope_cuts = np.bincount(level, bend_low, k + 1)[:k] - np.bincount(level, bend_high, k + 1)[1:]
        pull = bend_high - bend_low
        slope = np.append(
            np.bincount(features, values * pull[rows], len(model.weights)) / n - ridge * model.weights, slope_cuts / n
        )
        first += 0.1 * (slope - first)
        second += 0.001 * (slope**2 - second)
        move = 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        model.weights += move[:-k]
        model.cuts = np.maximum.accumulate(model.cuts + move[-k:])
    return model


def fit_quality(rated: DataFrame, documents: int = TRAINING_DOCUMENTS) -> OrdinalModel | None:
    """Fit on ``rated(doc_id, text, grade)``; rows without a grade don't count.

    At most about ``documents`` rows are read, chosen by a hash of ``doc_id``.
    Without graded rows there is no model.
    """
    rows = rated.where("grade is not null").select("doc_id", "text", F.col("grade").cast("double").alias("grade"))
    total = rows.count()
    if not total:
        return None
    chosen = F.pmod(F.xxhash64("doc_id", F.lit(4)), F.lit(1_000_000)) < int(1e6 * min(1.0, documents / total)) + 1
    sample = rows.where(chosen).orderBy(F.xxhash64("doc_id"), "doc_id").select("text", "grade").toArrow().combine_chunks()
    if not len(sample):
        sample = rows.select("text", "grade").limit(documents).toArrow().combine_chunks()
    return fit_ordinal(*text_features(sample["text"].combine_chunks()), sample["grade"].to_numpy())


def score_quality(docs: DataFrame, model: OrdinalModel | None) -> DataFrame:
    """Return ``doc_id, expected_grade, top_probability`` for every row of ``docs(doc_id, text)``.

    Null and empty texts have no features and stand at the middle of the scale.
    Without a model both values are null.  Repeated rows each get a row.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = known.value
        for batch in batches:
            expected = top = pa.nulls(len(batch), pa.float64())
            if model is not None:
                rows, features, values = text_features(batch["text"])
                place = np.bincount(rows, values * model.weights[features], len(batch))
                tails = model.tails(place)
                expected = pa.array(model.expected(place))
                top = pa.array(tails[:, -1] if tails.shape[1] else np.ones(len(batch)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], expected, top], ["doc_id", "expected_grade", "top_probability"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {kind}, expected_grade double, top_probability double")
