"""Align two tokenizers over the same texts through sparse token-byte matrices.

Tokens of tokenizer A and tokenizer B that cover a common byte are linked.  With
one row a token and one column a byte, these links are the non-zero entries of
``A @ B.T``; tokens between two byte offsets where both tokenizers end a token
form a group, and the groups of both sides give the links within groups.  The
matrices are held as compressed sparse rows and multiplied row by row.

Texts are encoded once and their token ids stored; counting id pairs and
aligning then read the ids only.  No token of either vocabulary goes on over a
space that follows a visible character, so texts are cut there and each task
encodes a repeated word once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.storage import written

CUT = re.compile(r"(?<=\S)(?= )")
CROSSES = re.compile(r"\S ")
GAP_SPACE = re.compile(r"\s ")
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RUN = 1 << 19
KEPT_WORDS = 1 << 17
KEPT_CHARS = 1 << 26
FREQUENT_PAIRS = 1 << 19
B_BITS = 24


class Rows(NamedTuple):
    """Compressed sparse rows: row ``i`` holds ``columns[starts[i]:starts[i + 1]]``, as a 0/1 matrix or a list of ids."""

    starts: np.ndarray
    columns: np.ndarray

    @classmethod
    def of_runs(cls, ends: np.ndarray) -> Rows:
        """Row ``i`` covers the columns from the end of row ``i - 1`` to ``ends[i]``."""
        return cls(np.concatenate([[0], ends]), np.arange(ends[-1] if len(ends) else 0))

    def followed_by(self, ends: np.ndarray, columns: np.ndarray) -> Rows:
        """These rows, then others that end at ``ends`` in ``columns``."""
        return Rows(np.concatenate([self.starts, self.starts[-1] + ends]), np.concatenate([self.columns, columns]))

    def take(self, rows: np.ndarray) -> Rows:
        """The named rows, one after another."""
        sizes = np.diff(self.starts)[rows]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[rows] - ends + sizes, sizes)
        return Rows(np.concatenate([[0], ends]), self.columns[places])

    def transposed(self, width: int) -> Rows:
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        counts = np.bincount(self.columns, minlength=width)
        return Rows(np.concatenate([[0], np.cumsum(counts)]), rows[np.argsort(self.columns, kind="stable")])

    def times(self, other: Rows) -> Rows:
        """The non-zero entries of the product: each row gathers the rows of ``other`` that its columns name."""
        taken = other.take(self.columns)
        ends = taken.starts[self.starts]
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(ends))
        width = int(other.columns.max(initial=0)) + 1
        entries = rows * width + taken.columns
        if np.any(np.diff(entries) <= 0):
            entries = np.unique(entries)
        return Rows(np.searchsorted(entries, np.arange(len(self.starts)) * width), entries % width)


def borders(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte offset how many offsets up to it end a token, and the offsets where both tokenizers end one."""
    marks = np.zeros((2, int(max(a_ends[-1], b_ends[-1])) + 1 if len(a_ends) else 1), bool)
    marks[0, a_ends] = marks[1, b_ends] = True
    return np.cumsum(marks[0] | marks[1], dtype=np.int32), np.flatnonzero(marks[0] & marks[1])


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of all A and B tokens that share a byte, given where tokens end and the first result of ``borders``.

    Bytes that no token border divides are equal columns and count as one.
    """
    a, b = Rows.of_runs(before[a_ends]), Rows.of_runs(before[b_ends])
    links = a.times(b.transposed(int(before[-1])))
    return np.repeat(np.arange(len(a_ends)), np.diff(links.starts)), links.columns


class Tokenizers:
    """Both tokenizers, built from the bytes of their files in each Python worker."""

    loaded: dict[int, Tokenizers] = {}

    def __init__(self, a_file: bytes, b_file: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        # Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [x for x in range(256) if x not in shown]
        byte_of = {chr(x): x for x in shown} | {chr(256 + i): x for i, x in enumerate(hidden)}
        model = json.loads(a_file)
        special = {x["content"] for x in model["added_tokens"]}
        vocab = {bytes(map(byte_of.get, x)): i for x, i in model["model"]["vocab"].items() if x not in special}
        self.a = Encoding("a", pat_str=WORDS, mergeable_ranks=vocab, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=b_file)
        self.a_sizes = np.zeros(max(vocab.values()) + 1, np.int64)
        self.a_sizes[list(vocab.values())] = list(map(len, vocab))
        self.b_bytes = [self._piece(i) for i in range(self.b.get_piece_size())]
        self.b_sizes = np.array(list(map(len, self.b_bytes)))
        self.space = self.b.piece_to_id("▁")
        self.divides = not any(CROSSES.search(x.decode("utf-8", "replace")) for x in [*vocab, *self.b_bytes])

    def _piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    @classmethod
    def get(cls, files: tuple[bytes, bytes]) -> Tokenizers:
        key = hash(files)
        if key not in cls.loaded:
            cls.loaded[key] = cls(*files)
        return cls.loaded[key]

    def encode_a(self, words: list[str]) -> list[int]:
        """Ids of a space and each word, one after another.

        Words are encoded as one text, but for those whose white space would
        run on into the next word's.
        """
        alone = [i for i, word in enumerate(words) if not word or word[0].isspace() or word[-1] == " "]
        ids, done = [], 0
        for i in [*alone, len(words)]:
            for run in (words[done:i], words[i : i + 1]):
                if run:
                    ids += self.a.encode_ordinary(" " + " ".join(run))
            done = i + 1
        return ids

    def encode_b(self, words: list[str]) -> list[list[int]]:
        """Ids of a space and each word; none for a word that they don't give back."""
        ids = [x if word else [self.space] for word, x in zip(words, self.b.encode(words, num_threads=1))]
        text = lambda ids: b"".join(map(self.b_bytes.__getitem__, ids))
        if text(chain.from_iterable(ids)) == "".join(f" {word}" for word in words).encode():
            return ids
        return [x if text(x) == f" {word}".encode() else [] for word, x in zip(words, ids)]


class Codes(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = code = len(self)
        return code


class Words:
    """The distinct words that a task has met, each encoded once with the space before it."""

    def __init__(self, tokenizers: Tokenizers):
        self.tokenizers, self.code, self.chars = tokenizers, Codes(), 0
        self.good = np.zeros(0, bool)
        self.a = self.b = Rows(np.zeros(1, np.int64), np.zeros(0, np.int32))

    def full(self) -> bool:
        return len(self.code) > KEPT_WORDS or self.chars > KEPT_CHARS

    def codes(self, words: list[str]) -> np.ndarray:
        """The row of each word in ``a``, ``b`` and ``good``."""
        first = len(self.code)
        codes = np.fromiter(map(self.code.__getitem__, words), np.int64, len(words))
        new = list(islice(self.code, first, None))
        if new:
            self.chars += sum(map(len, new))
            b_ids = self.tokenizers.encode_b(new)
            good = np.fromiter(map(bool, b_ids), bool, len(new))
            a_ids = np.array(self.tokenizers.encode_a(new), np.int32)
            a_ends = np.cumsum(self.tokenizers.a_sizes[a_ids])
            word_ends = np.cumsum([len(x.encode()) + 1 for x in new])
            self.a = self.a.followed_by(np.searchsorted(a_ends, word_ends) + 1, a_ids)
            b_sizes = np.fromiter(map(len, b_ids), np.int64, len(new))
            self.b = self.b.followed_by(np.cumsum(b_sizes), np.fromiter(chain.from_iterable(b_ids), np.int32))
            self.good = np.concatenate([self.good, good])
        return codes


def _runs(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in runs of limited length; a longer row is a run of its own."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        row = 0
        while row < len(batch):
            limit = (ends[row - 1] if row else 0) + RUN
            last = max(row + 1, int(np.searchsorted(ends, limit, "right")))
            yield batch.slice(row, last - row)
            row = last


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values[first[i]:first[i + 1]]`` for each ``i``."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[first[1:]] - total[first[:-1]]


def _id_type(sizes: np.ndarray) -> np.dtype:
    """The narrowest type for the ids of a vocabulary; stored ids are most of what tasks hold."""
    return np.dtype(np.uint16 if len(sizes) <= 1 << 16 else np.int32)


def _packed(ids: np.ndarray, first: np.ndarray, kind: np.dtype) -> pa.Array:
    """The ids ``first[i]`` to ``first[i + 1]`` as one binary value each."""
    offsets = pa.py_buffer((first * kind.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(first) - 1, [None, offsets, pa.py_buffer(ids.astype(kind))])


def _unpacked(column: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all rows, and where each row starts in them."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    first = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] // kind.itemsize
    ids = np.frombuffer(data, kind, first[-1]) if data is not None else np.zeros(0, kind)
    return ids[first[0] :].astype(np.int32), first - first[0]


def _encoded(files: tuple[bytes, bytes]):
    """Task that gives each text's token ids; none where either tokenizer doesn't give the text back."""

    def run(batches):
        tokenizers = Tokenizers.get(files)
        words = Words(tokenizers)
        for rows in _runs(batches, "text"):
            if words.full():
                words = Words(tokenizers)
            parts, first = [], [0]
            for text in rows["text"].to_pylist():
                if text and not tokenizers.divides:
                    parts.append(text)
                elif text and (text[0] == " " or GAP_SPACE.search(text)):
                    parts += [x[1:] for x in CUT.split(" " + text)]
                elif text:
                    parts += text.split(" ")
                first.append(len(parts))
            codes, first = words.codes(parts), np.array(first)
            good = _sums(~words.good[codes], first) == 0
            used = codes[np.repeat(good, np.diff(first))]
            ends = np.concatenate([[0], np.cumsum(np.diff(first) * good)])
            ids = []
            for side, sizes in ((words.a, tokenizers.a_sizes), (words.b, tokenizers.b_sizes)):
                taken = side.take(used)
                ids.append(_packed(taken.columns, taken.starts[ends], _id_type(sizes)))
            yield pa.RecordBatch.from_arrays([rows["doc_id"], *ids], ["doc_id", "a_ids", "b_ids"])

    return run


class Alignment:
    """The links and groups of a run of encoded texts."""

    def __init__(self, rows: pa.RecordBatch, a_sizes: np.ndarray, b_sizes: np.ndarray):
        self.a, self.first_a = _unpacked(rows["a_ids"], _id_type(a_sizes))
        self.b, self.first_b = _unpacked(rows["b_ids"], _id_type(b_sizes))
        self.a_ends, self.b_ends = np.cumsum(a_sizes[self.a]), np.cumsum(b_sizes[self.b])
        before, self.shared = borders(self.a_ends, self.b_ends)
        of_a, of_b = overlaps(self.a_ends, self.b_ends, before)
        self.pairs = self.a[of_a].astype(np.int64) << B_BITS | self.b[of_b]
        self.first_link = np.searchsorted(of_a, self.first_a)

    def groups(self, signs: list[str]) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """For each text the number of groups, the number of links within them, and the groups as text."""
        a_last, b_last = np.searchsorted(self.a_ends, self.shared), np.searchsorted(self.b_ends, self.shared)
        first = np.searchsorted(a_last, self.first_a)
        within = np.diff(a_last, prepend=-1) * np.diff(b_last, prepend=-1)
        return np.diff(first), _sums(within, first), self._spelled(a_last, b_last, signs)

    def _spelled(self, a_last: np.ndarray, b_last: np.ndarray, signs: list[str]) -> list[str]:
        """``a1,a2|b1;a3|b2,b3`` for each text; ``signs`` has each id followed by a comma, a bar and a semicolon."""
        a_sign, b_sign = self.a * 3, self.b * 3
        a_sign[a_last] += 1
        b_sign[b_last] += 2
        a_sizes, b_sizes = np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)
        order = np.zeros(len(a_sign) + len(b_sign), np.int32)
        order[np.arange(len(a_sign)) + np.repeat(np.cumsum(b_sizes) - b_sizes, a_sizes)] = a_sign
        order[np.arange(len(b_sign)) + np.repeat(np.cumsum(a_sizes), b_sizes)] = b_sign
        parts = list(map(signs.__getitem__, order.tolist()))
        ends = (self.first_a + self.first_b).tolist()
        return ["".join(parts[i:j])[:-1] for i, j in zip(ends[:-1], ends[1:])]


def _pair_counts(sizes):
    """Task that counts the linked id pairs of its texts."""

    def run(batches):
        for rows in _runs(batches, "a_ids"):
            pairs = np.sort(Alignment(rows, *sizes).pairs)
            last = np.flatnonzero(np.diff(pairs, append=-1))
            yield pa.RecordBatch.from_pydict({"pair": pairs[last], "count": np.diff(last, prepend=-1)})

    return run


def _frequent(pairs: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs with the highest counts, ``most`` at the most: sorted pairs, their counts and whether each is best."""
    level = F.floor(F.log2("count")).cast("int")
    total, least = 0, 64
    for row in sorted(pairs.groupBy(level.alias("level")).count().collect(), reverse=True):
        total += row["count"]
        if total > most:
            break
        least = row["level"]
    top = pairs.where(level >= least).toArrow().sort_by("pair")
    return tuple(top[c].to_numpy().astype(np.int64) for c in ("pair", "count", "best"))


def _find(pairs: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each pair stands in ``known``, and whether it does."""
    if not len(known):
        return np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
    at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
    return at, known[at] == pairs


def _rare_links(sizes, known: np.ndarray):
    """Task that lists each text's links whose id pair isn't in ``known``."""

    def run(batches):
        for rows in _runs(batches, "a_ids"):
            found = Alignment(rows, *sizes)
            rare = ~_find(found.pairs, known)[1]
            row = np.repeat(rows["row"].to_numpy(), np.diff(found.first_link))
            yield pa.RecordBatch.from_pydict({"row": row[rare], "pair": found.pairs[rare]})

    return run


def _aligned(sizes, frequent):
    """Task that writes each text's groups and counts, links of frequent pairs only in ``n_best`` and ``count_sum``."""
    known, count, best = frequent
    count, best = np.append(count, 0), np.append(best, 0)

    def run(batches):
        signs = [f"{i}{sign}" for i in range(max(map(len, sizes))) for sign in ",|;"]
        for rows in _runs(batches, "a_ids"):
            found = Alignment(rows, *sizes)
            at, hit = _find(found.pairs, known)
            n_groups, n_group_links, groups = found.groups(signs)
            columns = {
                "n_a": np.diff(found.first_a),
                "n_b": np.diff(found.first_b),
                "n_groups": n_groups,
                "n_links": np.diff(found.first_link),
                "n_group_links": n_group_links,
                "n_best": _sums(best[at] * hit, found.first_link),
                "count_sum": _sums(count[at] * hit, found.first_link),
                "groups": groups,
            }
            yield pa.RecordBatch.from_pydict({"row": rows["row"], "doc_id": rows["doc_id"]} | columns)

    return run


def align_tokens(
    docs: DataFrame,
    byte_level_file: str | None = None,
    sentencepiece_file: str | None = None,
    frequent_pairs: int = FREQUENT_PAIRS,
) -> DataFrame:
    """Align the tokens of a byte-level BPE (A) and a SentencePiece model (B) in every text.

    Both encode a space and the text, without special tokens.  The files default
    to ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``.
    One row for each row of ``docs(doc_id, text)``: ``n_a``, ``n_b`` (tokens),
    ``n_groups``, ``n_links`` (A-B pairs that share a byte), ``n_group_links``
    (A-B pairs in one group), ``count_sum`` (over the links, how often the corpus
    links the same two ids), ``n_best`` (links whose count is the highest of their
    B id) and ``groups``, as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that either tokenizer doesn't give back byte
    by byte, have zeros and empty ``groups``.  Repeated rows count each time; an
    empty table gives an empty result.  Other columns are not read.

    Tasks look up the most frequent id pairs, ``frequent_pairs`` at most, in
    memory.  Links of other pairs are joined with the table of all pairs.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    files = []
    for path in (byte_level_file or f"{folder}/byte_bpe_50k.json", sentencepiece_file or f"{folder}/piece_bpe_32k.model"):
        with open(path, "rb") as file:
            files.append(file.read())
    files = tuple(files)
    tokenizers = Tokenizers.get(files)
    sizes = (tokenizers.a_sizes, tokenizers.b_sizes)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    encoded = docs.mapInArrow(_encoded(files), f"doc_id {id_type}, a_ids binary, b_ids binary")
    encoded = written(encoded.withColumn("row", F.monotonically_increasing_id()))

    counts = encoded.select("a_ids", "b_ids").mapInArrow(_pair_counts(sizes), "pair long, count long")
    counts = counts.groupBy("pair").agg(F.sum("count").alias("count"))
    of_b = Window.partitionBy(F.col("pair").bitwiseAND((1 << B_BITS) - 1))
    pairs = written(counts.withColumn("best", F.col("count") == F.max("count").over(of_b)))
    frequent = _frequent(pairs, frequent_pairs)

    names = ("n_a", "n_b", "n_groups", "n_links", "n_group_links", "n_best", "count_sum")
    schema = f"row long, doc_id {id_type}, {', '.join(f'{c} long' for c in names)}, groups string"
    result = encoded.mapInArrow(_aligned(sizes, frequent), schema)
    if pairs.count() > len(frequent[0]):
        links = encoded.mapInArrow(_rare_links(sizes, frequent[0]), "row long, pair long")
        links = links.groupBy("row", "pair").count().withColumnRenamed("count", "links").join(pairs, "pair")
        rare = links.groupBy("row").agg(
            F.sum(F.col("links") * F.col("best").cast("long")).alias("more_best"),
            F.sum(F.col("links") * F.col("count")).alias("more_count"),
        )
        result = result.join(rare, "row", "left").withColumns({
            "n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)),
            "count_sum": F.col("count_sum") + F.coalesce("more_count", F.lit(0)),
        })
    return result.select("doc_id", *names, "groups")
