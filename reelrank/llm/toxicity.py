"""Toxicity by weak supervision: voters, a generative label model, a linear classifier.

Words that labelled documents tie to toxicity form lexicons, next to a list of
common insults.  Each lexicon and each writing pattern is a voter.  A latent
class model fitted on the votes of all training documents estimates how often
each voter is right and which voters repeat one another.  Its posteriors, not
the raw labels, train a logistic classifier, which scores every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.storage import written
from reelrank.llm.text import LOWER, blocks, word_hashes, word_spans

#: Common English insults.
INSULTS = (
    "bastard bitch clown coward creep crook cretin damn despicable dirtbag disgusting dumb dumbass fool freak "
    "garbage hate hateful idiot idiotic ignorant imbecile jerk kill liar loser lunatic moron moronic nasty "
    "pathetic pig psycho racist rat retard scum shit shut sick slut stupid terrorist thug trash ugly vermin "
    "vile whore worthless"
).split()
LEXICONS = 6
#: Documents that train the classifier at most, spread by hash.
TRAINING_DOCUMENTS = 20_000
#: Labelled documents that the lexicons and the label model see at most, spread by hash.
LABELLED_DOCUMENTS = 1 << 18
THRESHOLD = 0.7
_EDGES = np.zeros(256, dtype=bool)
_EDGES[[ord(c) for c in ".,;:!?\"'()[]*#$%&|-"]] = True


def _block_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words without punctuation at their ends, their spans, and the first word of each text."""
    starts, ends, first = word_spans(data, offsets)
    for _ in range(3):
        inner = ends - starts > 1
        starts = starts + (inner & _EDGES[data[starts]])
        inner = ends - starts > 1
        ends = ends - (inner & _EDGES[data[ends - 1]])
    return word_hashes(data, starts, ends), starts, ends, first


def _hash_of(words: list[str]) -> np.ndarray:
    column = pa.array([" ".join(words)])
    return np.concatenate([_block_words(data, offsets)[0] for _, data, offsets in blocks(column)])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word, the toxic and the other documents of a block that hold it."""
    for batch in batches:
        toxic = batch["toxic"].to_numpy(zero_copy_only=False).astype(bool)
        for row, data, offsets in blocks(batch["text"]):
            words, _, _, first = _block_words(data, offsets)
            found = [np.unique(words[a:b]) for a, b in zip(first[:-1], first[1:])]
            sign = np.repeat(toxic[row : row + len(found)], [len(x) for x in found])
            words, place = np.unique(np.concatenate(found), return_inverse=True)
            bad = np.bincount(place[sign], minlength=len(words))
            every = np.bincount(place, minlength=len(words))
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.view(np.int64)), pa.array(bad), pa.array(every)], ["word", "toxic", "documents"]
            )


@dataclass
class LabelModel:
    """Two latent classes and independent voters, with repeated voters weighed down."""

    prior: float
    rates: np.ndarray  # [class, voter]: share of the class for which the voter votes
    weights: np.ndarray  # a voter's share of the evidence that it repeats
    scale: np.ndarray = field(default_factory=lambda: np.array([1.0, 0.0]))  # slope and shift of the odds

    def odds(self, votes: np.ndarray) -> np.ndarray:
        yes = np.log(self.rates[1]) - np.log(self.rates[0])
        no = np.log1p(-self.rates[1]) - np.log1p(-self.rates[0])
        return np.log(self.prior / (1 - self.prior)) + (self.weights * np.where(votes, yes, no)).sum(1)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability of the toxic class for rows of 0/1 ``votes``."""
        return 1 / (1 + np.exp(-np.clip(self.odds(votes) * self.scale[0] + self.scale[1], -40, 40)))

    def with_label(self, votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """The posterior where a known label (0 or 1, else -1) is one more voter, as reliable as the others find it."""
        belief, known = self.posterior(votes), labels >= 0
        label, other = labels[known], belief[known]
        for _ in range(10):
            yes = np.array([((1 - other) @ label + 0.5) / ((1 - other).sum() + 1), (other @ label + 0.5) / (other.sum() + 1)])
            ratio = np.where(label == 1, yes[1] / yes[0], (1 - yes[1]) / (1 - yes[0]))
            odds = belief[known] / np.maximum(1 - belief[known], 1e-12) * ratio
            other = odds / (1 + odds)
        belief[known] = other
        return belief


def fit_label_model(votes: np.ndarray, labels: np.ndarray, counts: np.ndarray, rounds: int = 50) -> LabelModel:
    """Fit by expectation maximisation on distinct vote patterns.

    ``labels`` holds 0, 1 or -1 (none) for each pattern and ``counts`` its
    documents.  Known labels start the model and count in part afterwards, as
    they may be wrong too.  The correlation of two voters within a class, beyond
    what the class explains, lowers the weight of both.  In the end, the known
    labels set the scale of the odds, if both of them occur.
    """
    known = labels >= 0
    sure = np.where(known, labels, 0.5).astype(float)
    belief = np.where(known, sure, (votes.sum(1) > 1).astype(float))
    model = None
    for _ in range(rounds):
        w = np.stack([counts * (1 - belief), counts * belief])
        rates = (w @ votes + 0.5) / (w.sum(1)[:, None] + 1.0)
        prior = float(np.clip((w[1].sum() + 1) / (w.sum() + 2), 1e-4, 1 - 1e-4))
        repeated = np.zeros(votes.shape[1])
        for k in (0, 1):
            gap = votes - rates[k]
            cov = (gap * w[k][:, None]).T @ gap / max(w[k].sum(), 1)
            spread = np.sqrt(np.clip(np.diag(cov), 1e-9, None))
            corr = np.clip(cov / spread / spread[:, None], 0, 1) - np.eye(len(cov))
            repeated = np.maximum(repeated, np.clip(corr, 0, 1).sum(1))
        model = LabelModel(prior, np.clip(rates, 1e-5, 1 - 1e-5), 1 / (1 + repeated))
        guess = model.posterior(votes)
        belief = np.where(known, 0.8 * sure + 0.2 * guess, guess)
    if len(np.unique(labels[known])) == 2:
        model.scale = _logistic(model.odds(votes[known])[:, None], labels[known], counts[known])
    return model


@dataclass
class ToxicityModel:
    """Lexicon words with their voters, and the weights of the classifier."""

    words: np.ndarray  # sorted hashes
    groups: np.ndarray  # voter of each word; LEXICONS is the list of insults
    weights: np.ndarray = field(default=None)

    def features(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Votes (0/1) and numeric features of each text."""
        voters = LEXICONS + 4
        votes = np.zeros((len(column), voters), dtype=np.int8)
        hits = np.zeros((len(column), LEXICONS + 1), dtype=np.float32)
        size = np.zeros(len(column), dtype=np.float32)
        for row, data, offsets in blocks(column):
            words, starts, ends, first = _block_words(data, offsets)
            n = len(offsets) - 1
            text = np.repeat(np.arange(row, row + n), np.diff(first))
            place = np.minimum(np.searchsorted(self.words, words), max(len(self.words) - 1, 0))
            found = self.words[place] == words if len(self.words) else np.zeros(len(words), bool)
            np.add.at(hits, (text[found], self.groups[place[found]]), 1)
            size[row : row + n] = np.diff(first)
            shout = np.add.reduceat(np.append(data == 33, False), np.minimum(offsets[:-1], len(data)))
            upper = np.add.reduceat(np.append(data != LOWER[data], False), np.minimum(offsets[:-1], len(data)))
            length = np.maximum(np.diff(offsets), 1)
            votes[row : row + n, LEXICONS + 1] = (shout > 0.02 * length) & (np.diff(offsets) > 0)
            votes[row : row + n, LEXICONS + 2] = (upper > 0.5 * length) & (np.diff(offsets) > 0)
        votes[:, : LEXICONS + 1] = hits > 0
        total = hits.sum(1)
        votes[:, LEXICONS + 3] = total >= 3
        share = total / np.maximum(size, 1)
        numeric = np.column_stack([np.log1p(hits), np.log1p(total), np.minimum(share * 20, 3), votes[:, LEXICONS + 1 :]])
        return votes, numeric.astype(np.float32)

    def score(self, numeric: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(numeric @ self.weights[:-1] + self.weights[-1], -40, 40)))


def _logistic(
    x: np.ndarray, target: np.ndarray, counts: np.ndarray | float = 1.0, rounds: int = 60, ridge: float = 1e-2
) -> np.ndarray:
    """Logistic regression on soft targets by Newton steps; the last weight is the intercept."""
    counts = np.broadcast_to(counts, len(x))
    x = np.column_stack([x, np.ones(len(x))]).astype(float)
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -40, 40)))
        slope = x.T @ (counts * (target - p)) - ridge * w
        bend = (x * (counts * (p * (1 - p) + 1e-6))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(bend, slope)
        w += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return w


def with_labels(docs: DataFrame, labels: DataFrame, most: int = LABELLED_DOCUMENTS) -> DataFrame:
    """``docs`` with ``toxic`` from ``labels(doc_id, toxic)``, null for documents without a label.

    Of more than ``most`` labels about that many are used, chosen by a hash of
    ``doc_id``.  They are small enough to go to every task, so no text moves.
    """
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, most / max(labels.count(), 1))
    used = labels.where(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 30)) < int(share * (1 << 30)))
    return docs.drop("toxic").join(F.broadcast(used), "doc_id", "left")


def fit_toxicity(training: DataFrame) -> ToxicityModel:
    """Fit on ``training(doc_id, text, toxic)``; ``toxic`` is 0, 1 or null.

    Three quarters of the documents, by a hash of ``doc_id``, give the word
    counts and the last quarter gives the votes.  The classifier sees at most
    about ``TRAINING_DOCUMENTS`` of that quarter, again by hash.  Without any labelled document only the list of insults votes.

    Every word that marks toxic documents is in a lexicon.  Tasks hold the lexicons,
    16 bytes for each word; ``with_labels`` bounds the documents that they come from.
    """
    rows = training.select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    # A document that chose the words would look surer than new ones do, so others train the rest.
    mining = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(4)) > 0
    counts = written(
        rows.where("toxic is not null").where(mining).select("text", "toxic")
        .mapInArrow(_word_counts, "word long, toxic long, documents long")
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("documents").alias("documents"))
        .where("toxic >= 3 and documents < 5 * toxic")
    )
    toxic = rows.where(mining).where("toxic = 1").count()
    # Words that mark toxic documents: most of their documents are toxic, and there are enough to tell.
    strength = F.col("toxic") / (F.col("documents") + 2)
    top = counts.where(strength > 0.5).select("word", "toxic").toPandas()
    listed = _hash_of(INSULTS)
    mined = np.setdiff1d(top["word"].to_numpy(np.int64).view(np.uint64), listed)
    words = np.concatenate([mined, np.unique(listed)])
    # Lexicons hold words of like frequency: each is used by a quarter as many toxic documents as the one before.
    used = top.set_index("word")["toxic"].loc[mined.view(np.int64)].to_numpy(float) / max(toxic, 1)
    tiers = np.clip(np.floor(-np.log(np.maximum(used, 1e-9)) / np.log(4)), 0, LEXICONS - 1).astype(int)
    groups = np.concatenate([tiers, np.full(len(words) - len(mined), LEXICONS)])
    order = np.argsort(words)
    model = ToxicityModel(words[order], groups[order])

    def voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes, numeric = model.features(batch["text"])
            packed = votes.astype(np.int64) @ (1 << np.arange(votes.shape[1]))
            arrays = [batch["doc_id"], batch["toxic"], pa.array(packed), pa.array(list(numeric), pa.list_(pa.float32()))]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "toxic", "votes", "numeric"])

    seen = written(rows.where(~mining).mapInArrow(voted, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, toxic int, votes long, numeric array<float>"))
    patterns = seen.groupBy("votes", "toxic").count().toPandas()
    if not len(patterns):
        model.weights = np.zeros(LEXICONS + 1 + 5 + 1)
        return model
    voters = LEXICONS + 4
    unpack = lambda packed: (np.asarray(packed, np.int64)[:, None] >> np.arange(voters)) & 1
    labels = patterns["toxic"].fillna(-1).to_numpy(int)
    labeller = fit_label_model(unpack(patterns["votes"]), labels, patterns["count"].to_numpy(float))
    share = min(1.0, TRAINING_DOCUMENTS / patterns["count"].sum())
    chosen = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1_000_000)) < int(share * 1_000_000)
    sample = seen.where(chosen).orderBy(F.xxhash64("doc_id"), "doc_id").select("votes", "toxic", "numeric").toPandas()
    if not len(sample):
        sample = seen.limit(1000).select("votes", "toxic", "numeric").toPandas()
    belief = labeller.with_label(unpack(sample["votes"]), sample["toxic"].fillna(-1).to_numpy(int))
    # A posterior near one half says little, so it weighs little.
    model.weights = _logistic(np.stack(sample["numeric"].to_list()), belief > 0.5, np.abs(2 * belief - 1) + 1e-3)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher is likelier toxic) to the ``doc_id`` of every row of ``docs``.

    Null and empty texts score as texts without any vote.  Repeated rows each
    get their own row; other columns are not read.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = known.value.score(known.value.features(batch["text"])[1]).astype(float)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(score)], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {kind}, score double")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more, learned from ``labels(doc_id, toxic)``."""
    training = with_labels(docs.select("doc_id", "text"), labels)
    known = docs.sparkSession.sparkContext.broadcast(fit_toxicity(training))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(known.value.score(known.value.features(batch["text"])[1]) < threshold))

    return docs.mapInArrow(kept, docs.schema)
