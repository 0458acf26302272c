"""Language identification with a small byte convolutional network.

Texts are cut into windows of a fixed number of bytes.  Filters of several
widths slide over a window; each keeps its strongest answer (max pooling), and
a softmax layer turns these into language probabilities.  A text's answer is
the mean over all its windows.  The network is trained in numpy on labelled
windows and applied to whole Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.text import LOWER, blocks

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Labelled documents that training reads at most, as many of each language.
TRAINING_DOCUMENTS = 2_000
UNKNOWN = "und"


def text_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased windows that cover every text, padded with zeros, and the text of each."""
    length = np.diff(offsets)
    count = -(-length // WINDOW)
    text = np.repeat(np.arange(len(length)), count)
    number = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    place = (offsets[text] + number * WINDOW)[:, None] + np.arange(WINDOW)
    inside = place < offsets[text + 1][:, None]
    return np.where(inside, LOWER[data[np.minimum(place, max(len(data) - 1, 0))]], 0).astype(np.uint8), text


@dataclass
class ByteConvNet:
    """Filters over bytes by width, one weight for each place, byte value and filter."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], seed: int = 11) -> "ByteConvNet":
        rng = np.random.default_rng(seed)
        filters = {w: rng.normal(0, 0.3 / w, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
        dense = rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)
        return cls(languages, filters, dense, np.zeros(len(languages), np.float32))

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest answer of each filter in each window, and where it starts."""
        best, where = [], []
        for width, weights in self.filters.items():
            span = windows.shape[1] - width + 1
            answer = weights[0][windows[:, :span]]
            for k in range(1, width):
                answer += weights[k][windows[:, k : k + span]]
            at = answer.argmax(1)
            where.append(at)
            best.append(np.take_along_axis(answer, at[:, None], 1)[:, 0])
        return np.maximum(np.concatenate(best, 1), 0), np.concatenate(where, 1)

    def pair_tables(self) -> dict[int, list[np.ndarray]]:
        """For each width, the filters' answers to two bytes at once (the last one alone if it is left over)."""
        tables = {}
        for width, w in self.filters.items():
            pairs = [(w[k][:, None] + w[k + 1][None]).reshape(-1, FILTERS) for k in range(0, width - 1, 2)]
            tables[width] = pairs + ([np.repeat(w[-1], 256, 0)] if width % 2 else [])
        return tables

    def probabilities(self, windows: np.ndarray, tables: dict[int, list[np.ndarray]]) -> np.ndarray:
        """Language probabilities of each window; places come first, so that pooling runs over whole rows."""
        padded = np.concatenate([windows, np.zeros_like(windows[:, :1])], 1).T.astype(np.intp)
        pairs = padded[:-1] * 256 + padded[1:]
        best = []
        for width, parts in tables.items():
            span = windows.shape[1] - width + 1
            answer = np.take(parts[0], pairs[:span], 0)
            for k, part in enumerate(parts[1:], 1):
                answer += np.take(part, pairs[2 * k : 2 * k + span], 0)
            best.append(answer.max(0))
        return softmax(np.maximum(np.concatenate(best, 1), 0) @ self.dense + self.bias)

    def train(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 12, rate: float = 0.02, seed: int = 5) -> None:
        """Adam on the cross entropy; max pooling sends each gradient to one place."""
        rng = np.random.default_rng(seed)
        parts = [*self.filters.values(), self.dense, self.bias]
        first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for batch in np.array_split(order, max(1, len(order) // 128)):
                x, y = windows[batch], labels[batch]
                hidden, where = self.pooled(x)
                error = softmax(hidden @ self.dense + self.bias)
                error[np.arange(len(y)), y] -= 1
                error /= len(y)
                back = (error @ self.dense.T) * (hidden > 0)
                slopes = []
                for i, (width, weights) in enumerate(self.filters.items()):
                    part = slice(i * FILTERS, (i + 1) * FILTERS)
                    slope = np.zeros_like(weights)
                    for k in range(width):
                        seen = np.take_along_axis(x, where[:, part] + k, 1)
                        np.add.at(slope[k], (seen, np.arange(FILTERS)), back[:, part])
                    slopes.append(slope)
                slopes += [hidden.T @ error, error.sum(0)]
                step += 1
                for p, g, m, v in zip(parts, slopes, first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-6)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def fit_language_id(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> ByteConvNet | None:
    """Train on ``labelled(doc_id, text, lang)``; rows without text or language don't count.

    At most about ``documents`` rows are read, chosen by hash, as many of each
    language where there are enough.  The first windows of a document would all
    look alike, so windows are drawn from the whole text.  Without labelled rows
    there is no network.
    """
    rows = labelled.where("lang is not null and length(text) > 0")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    languages = sorted(counts)
    each = documents / len(languages)
    parts = F.create_map(*[x for k in languages for x in (F.lit(k), F.lit(int(1e6 * min(1.0, each / counts[k])) or 1))])
    drawn = rows.where(F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(1_000_000)) < parts[F.col("lang")])
    table = drawn.orderBy(F.xxhash64("doc_id"), "doc_id").select("text", "lang").toArrow().combine_chunks()
    if not len(table):
        table = rows.select("text", "lang").limit(documents).toArrow().combine_chunks()
    windows, labels, rng = [], [], np.random.default_rng(1)
    codes = np.array([languages.index(x) for x in table["lang"].to_pylist()])
    row = 0
    for column in table["text"].chunks:
        for start, data, offsets in blocks(column):
            found, text = text_windows(data, offsets)
            turn = rng.permutation(len(found))
            _, first = np.unique(text[turn], return_index=True)
            second = np.setdiff1d(np.arange(len(found)), turn[first])
            keep = np.concatenate([turn[first], rng.permutation(second)[: len(first)]])
            windows.append(found[keep])
            labels.append(codes[row + start + text[keep]])
        row += len(column)
    net = ByteConvNet.fresh(languages)
    net.train(np.concatenate(windows), np.concatenate(labels))
    return net


def predict_language(docs: DataFrame, net: ByteConvNet | None) -> DataFrame:
    """Return ``doc_id, lang_pred, score`` for every row of ``docs``.

    ``score`` is the probability of ``lang_pred``.  Texts that are null or have
    no letter get ``und`` and 0, as does everything if ``net`` is None.
    Repeated rows each get their own row; other columns are not read.
    """
    known = docs.sparkSession.sparkContext.broadcast(net)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = known.value
        tables = net.pair_tables() if net else {}
        for batch in batches:
            lettered = pc.match_substring_regex(batch["text"], r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
            best, score = np.full(len(batch), -1), np.zeros(len(batch))
            if net is not None:
                for row, data, offsets in blocks(batch["text"], 1 << 18):
                    windows, text = text_windows(data, offsets)
                    if not len(windows):
                        continue
                    total = np.zeros((len(offsets) - 1, len(net.languages)))
                    for a in range(0, len(windows), 64):
                        np.add.at(total, text[a : a + 64], net.probabilities(windows[a : a + 64], tables))
                    total /= np.maximum(total.sum(1, keepdims=True), 1e-12)
                    best[row : row + len(total)] = total.argmax(1)
                    score[row : row + len(total)] = total.max(1)
            names = [net.languages[b] if ok and b >= 0 else UNKNOWN for b, ok in zip(best, lettered)] if net else [UNKNOWN] * len(batch)
            score = np.where(np.array(names) == UNKNOWN, 0.0, np.minimum(score, 1.0))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names, pa.string()), pa.array(score, pa.float64())], ["doc_id", "lang_pred", "score"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predicted, f"doc_id {kind}, lang_pred string, score double")
