"""Personal data: fixed patterns, and identifiers learned from their contexts.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
pattern.  These seeds then show which contexts announce an identifier.  Contexts
and values form a graph; Spark scores contexts by the values they hold and
values by their contexts, in turn.  Values that trusted contexts announce are
added, though no fixed pattern fits them.

Words with many digits are values in any context.  Other words and groups of
digits are too many for that: they are values where their context mostly
announces seeds, and identifiers only if they seldom stand anywhere else.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.storage import HashFilter, written
from reelrank.llm.text import blocks, windows, word_hashes, word_spans

KINDS = ("email", "ip", "card", "phone")
#: Each run of characters that can start a match is taken whole, so failed matches cost linear time.
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"[0-9]++((?:\.[0-9]+){3})?"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
ROUNDS = 3
TRUSTED = 0.8
LEAST_SEEDS = 3
#: Words with as many digits are compared in all contexts.
MIN_DIGITS = 5
#: Share of a context's uses that seeds must follow, and of a word's uses that must follow such contexts.
MOSTLY = 0.5
_DIGITS = re.compile(r"[0-9]+")
_GAP = re.compile(r"[\x20\x09-\x0D]")
_TOKEN_END = re.compile(r"[\x20\x09-\x0D]|$")
_LABEL = re.compile(r"^[^0-9=:]*[=:]")
_NUMBER = re.compile(rb"[0-9]+(?:[\x20().-]{1,3}[0-9]+)+(?![^\x20\x09-\x0D.,;:!?\"')\]])")
_OPENING, _CLOSING = b"\"'([{<", b"\"')]}>.,;:!?"


def luhn(digits: str) -> bool:
    """Whether the digits pass the checksum of payment cards."""
    values = [int(c) for c in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _valid(kind: str, match: re.Match) -> bool:
    if kind == "email":
        return match[1] is not None
    if kind == "ip":
        return match[1] is not None and all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in match[0].split("."))
    digits = "".join(_DIGITS.findall(match[0]))
    return 14 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 10 <= len(digits) <= 15


def fixed_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every pattern match, by start, then in the order of ``KINDS``."""
    found = []
    for k, kind in enumerate(KINDS):
        if kind == "email" and "@" not in text or kind == "phone" and "+" not in text:
            continue
        if kind in ("ip", "card") and not _DIGITS.search(text):
            continue
        found += [(m.start(), k, m.end()) for m in PATTERNS[kind].finditer(text) if _valid(kind, m)]
    return [(start, end, KINDS[k]) for start, k, end in sorted(found)]


def _context(text: str, start: int) -> str:
    """The two words before ``start``, with A-Z in lower case; they hold no digit."""
    words = _GAP.split(text[max(0, start - 80) : start].encode().lower().decode().rstrip())
    words = [w for w in words if w][-2:]
    return " ".join(words) if len(words) == 2 and not _DIGITS.search("".join(words)) else ""


def mentions(text: str) -> list[tuple[int, int, str | None, str, str]]:
    """``(start, end, kind, value, context)`` of pattern matches and of other words with digits."""
    seeds = fixed_spans(text)
    found = [(a, b, kind, text[a:b].lower(), _context(text, a)) for a, b, kind in seeds]
    at, nearest = 0, 0
    while digit := _DIGITS.search(text, at):
        a = digit.start()
        while a > at and not _GAP.match(text[a - 1]):
            a -= 1
        b = _TOKEN_END.search(text, digit.end()).start()
        at = b
        while nearest < len(seeds) and seeds[nearest][1] <= a:
            nearest += 1
        if any(s < b and a < e for s, e, _ in seeds[nearest : nearest + 4]):
            continue
        context = _context(text, a)
        if label := _LABEL.match(text[a:b]):
            context, a = label[0].lower(), a + label.end()
        word = text[a:b]
        a, b = a + len(word) - len(word.lstrip("\"'([{<")), a + len(word.rstrip("\"')]}>.,;:!?"))
        if sum(map(len, _DIGITS.findall(text[a:b]))) >= MIN_DIGITS and context:
            found.append((a, b, None, text[a:b].lower(), context))
    return found


def _mentioned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "start", "end", "kind", "value", "context"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
    for batch in batches:
        ids, rows = [], []
        for i, text in enumerate(batch["text"]):
            here = mentions(text.as_py() or "")
            rows += here
            ids += [i] * len(here)
        columns = list(zip(*rows)) or [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].take(pa.array(ids, pa.int64())), *(pa.array(c, k) for c, k in zip(columns, kinds))], names
        )


def _hashes(strings: pa.Array, words: int) -> np.ndarray:
    """The hash of each string of exactly ``words`` words."""
    found = []
    for _, data, offsets in blocks(strings):
        found.append(windows(word_hashes(data, *word_spans(data, offsets)[:2]), words)[::words])
    return np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64)


def _hashed(strings: DataFrame, words: int) -> DataFrame:
    """``strings`` (one column) with the ``hash`` of each."""
    name = strings.columns[0]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch[name], pa.array(_hashes(batch[name], words))], [name, "hash"])

    return strings.mapInArrow(hashed, f"{name} string, hash long")


def _value(text: bytes, start: int, end: int, last: int) -> tuple[int, int]:
    """The word from ``start`` to ``end`` without outer punctuation, or the group of digits that it begins."""
    word = text[start:end]
    start, end = start + len(word) - len(word.lstrip(_OPENING)), start + len(word.rstrip(_CLOSING))
    number = _NUMBER.match(text, start, last)
    return (start, number.end()) if number else (start, end)


def followers(docs: DataFrame, contexts: DataFrame) -> DataFrame:
    """What follows each of ``contexts(context)`` in ``docs``, where ``mentions`` lists nothing.

    The columns are those of ``mentions``, with ``doc_id``.  A filter of fixed
    size finds the places, and a join settles them.
    """
    known = docs.sparkSession.sparkContext.broadcast(HashFilter(_hashed(contexts, 2), "hash"))

    def following(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in blocks(batch["text"]):
                starts, ends, first = word_spans(data, offsets)
                pairs = windows(word_hashes(data, starts, ends), 2)[:-1]
                at = np.flatnonzero(known.value.may_hold(pairs)) + 2
                owner = np.searchsorted(first, at, "right") - 1
                inside = at - first[owner] >= 2
                text = data.tobytes()
                place = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                rows, listed, spans = [], -1, []
                for k, i in zip(at[inside].tolist(), owner[inside].tolist()):
                    if i != listed:
                        listed = i
                        spans = np.array([m[:2] for m in mentions(text[offsets[i] : offsets[i + 1]].decode())]).reshape(-1, 2)
                    a, b = _value(text, int(starts[k]), int(ends[k]), int(offsets[i + 1]))
                    start, end = (int(place[x] - place[offsets[i]]) for x in (a, b))
                    if a < b and not ((spans[:, 0] < end) & (start < spans[:, 1])).any():
                        context = b" ".join(text[starts[j] : ends[j]].lower() for j in (k - 2, k - 1)).decode()
                        rows.append((row + i, start, end, text[a:b].decode().lower(), context))
                ids, a, b, values, before = list(zip(*rows)) or [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].take(pa.array(ids, pa.int64())), pa.array(a, pa.int64()), pa.array(b, pa.int64()),
                        pa.nulls(len(rows), pa.string()), pa.array(values, pa.string()), pa.array(before, pa.string()),
                    ],
                    ["doc_id", "start", "end", "kind", "value", "context"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, end long, kind string, value string, context string"
    return docs.select("doc_id", "text").mapInArrow(following, schema).join(contexts, "context", "left_semi").select(
        "doc_id", "start", "end", "kind", "value", "context"
    )


def count_uses(docs: DataFrame, strings: DataFrame, words: int) -> DataFrame:
    """How often each of ``strings`` (one column), of ``words`` words each, stands in ``docs``, with ``uses``.

    Strings that never stand there as whole words are left out.
    """
    hashes = written(_hashed(strings, words))
    known = docs.sparkSession.sparkContext.broadcast(HashFilter(hashes, "hash"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in blocks(batch["text"], 1 << 22):
                runs = windows(word_hashes(data, *word_spans(data, offsets)[:2]), words)
                runs, uses = np.unique(runs[known.value.may_hold(runs)].view(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(runs), pa.array(uses.astype(np.int64))], ["hash", "uses"])

    uses = docs.select("text").mapInArrow(counted, "hash long, uses long").groupBy("hash").agg(F.sum("uses").alias("uses"))
    return hashes.join(uses, "hash").drop("hash")


def seed_contexts(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The contexts in ``found`` with ``LEAST_SEEDS`` distinct seeds that seeds follow most of the time: ``context``."""
    seeds = found.where("kind is not null and context <> ''").groupBy("context")
    seeds = seeds.agg(F.count_distinct("value").alias("values"), F.count("*").alias("announced"))
    seeds = written(seeds.where(F.col("values") >= LEAST_SEEDS))
    uses = count_uses(docs, seeds.select("context"), 2)
    return seeds.join(uses, "context").where(F.col("announced") >= MOSTLY * F.col("uses")).select("context")


def common_values(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The single words among ``found(value)`` that mostly stand elsewhere in ``docs``: ``value``."""
    values = found.where(~F.col("value").rlike(r"[\x20\x09-\x0D]")).groupBy("value").agg(F.count("*").alias("announced"))
    values = written(values)
    uses = count_uses(docs, values.select("value"), 1)
    return values.join(uses, "value").where(F.col("announced") < MOSTLY * F.col("uses")).select("value")


def trusted_contexts(found: DataFrame, rounds: int = ROUNDS, trusted: float = TRUSTED) -> DataFrame:
    """Score the contexts of ``found(kind, value, context)``: ``context, kind, trust``.

    A context's trust is the mean score of its distinct values, with one unknown
    value added.  A value that a pattern matched scores 1; any other scores as
    its best context of the round before, at first 0.  A context needs
    ``LEAST_SEEDS`` distinct values with a score.  Its kind is the one that most
    of them have.
    """
    edges = written(
        found.where("context <> ''").groupBy("context", "value").agg(F.max("kind").alias("kind"))
    )
    scores = edges.withColumn("score", F.when(F.col("kind").isNotNull(), 1.0).otherwise(0.0))
    for _ in range(rounds):
        kinds = scores.where("score >= 0.5").groupBy("context", "kind").agg(F.sum("score").alias("held"))
        kinds = kinds.groupBy("context").agg(F.max(F.struct("held", "kind")).getField("kind").alias("announces"))
        contexts = scores.groupBy("context").agg(
            (F.sum("score") / (F.count("*") + 1)).alias("trust"), F.count_if(F.col("score") >= 0.5).alias("seeds")
        )
        contexts = written(contexts.where(F.col("seeds") >= LEAST_SEEDS).join(kinds, "context"))
        values = (
            edges.where("kind is null").join(contexts, "context").groupBy("value")
            .agg(F.max(F.struct("trust", "announces")).alias("best"))
        )
        scores = edges.join(values, "value", "left").select(
            "context",
            "value",
            F.coalesce("kind", "best.announces").alias("kind"),
            F.when(F.col("kind").isNotNull(), 1.0).otherwise(F.coalesce("best.trust", F.lit(0.0))).alias("score"),
        )
    return contexts.where(F.col("trust") >= trusted).select("context", F.col("announces").alias("kind"), "trust")


def personal_data(docs: DataFrame) -> DataFrame:
    """List the personal data of ``docs(doc_id, text)``: ``doc_id, start, end, kind, learned``.

    ``start`` and ``end`` are characters, end exclusive.  ``learned`` marks
    values that no fixed pattern matches but a trusted context announces.
    Those with ``MIN_DIGITS`` digits in a word count wherever else they stand,
    the others only after a context that is mostly followed by pattern matches,
    and not if they are common words.  Null and empty texts have none, and neither have
    documents without a match.  Repeated rows list their spans again.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = written(
        docs.select("doc_id", "text")
        .mapInArrow(_mentioned, f"doc_id {kind}, start long, end long, kind string, value string, context string")
    )
    seeded = written(seed_contexts(docs, found))
    others = written(followers(docs, seeded))
    found = found.unionByName(others)
    contexts = written(trusted_contexts(found))
    announced = written(others.join(contexts, "context", "left_semi"))
    common = common_values(docs, announced)
    values = (
        found.where("kind is null").join(contexts.withColumnRenamed("kind", "announced"), "context")
        .groupBy("value").agg(F.max(F.struct("trust", "announced")).getField("announced").alias("announced"))
        .join(common, "value", "left_anti")
    )
    learned = found.where("kind is null").join(values, "value").select(
        "doc_id", "start", "end", F.col("announced").alias("kind"), F.lit(True).alias("learned")
    )
    fixed = found.where("kind is not null").select("doc_id", "start", "end", "kind", F.lit(False).alias("learned"))
    return fixed.unionByName(learned)
