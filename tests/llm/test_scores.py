"""Classifiers, language-model scores, mixing and personal data on small invented rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.llm.language_id import fit_language_id, predict_language
from reelrank.llm.mixing import mix_sources
from reelrank.llm.personal_data import KINDS, fixed_spans, luhn, personal_data
from reelrank.llm.quality import fit_quality, score_quality
from reelrank.llm.toxicity import _hash_of, fit_toxicity, score_toxicity

PLAIN = "the river runs past old stone houses while people talk about bread weather music and long roads home".split()


def prose(rng, n, words=PLAIN):
    return " ".join(rng.choice(words) for _ in range(n))


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, rng.randrange(1, 40)), rng.choice(["a", "a", "a", "b", "c", None]), 1) for i in range(600)]
    rows += [(1000, None, "a", 1), (1001, "", "d", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, taken long")
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    sizes = Counter()
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    weights = dict(zip(["a", "b", "c", "d", None], (3, 1, 2, 3, 1)))
    left, open_, targets = 1.5 * sum(sizes.values()), set(sizes), {}
    while open_:
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        full = [s for s in open_ if share[s] > 2 * sizes[s]]
        if not full:
            targets |= share
            break
        for s in full:
            targets[s] = 2 * sizes[s]
            left -= targets[s]
            open_.remove(s)
    taken = Counter()
    for r in got:
        assert r["target"] == pytest.approx(targets[r["source"]]) and r["source_size"] == sizes[r["source"]]
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[r["source"]] += r["taken"]
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    assert sorted(got, key=lambda r: r["doc_id"]) == sorted(mix_sources(docs.repartition(5)).collect(), key=lambda r: r["doc_id"])


def test_language_of_unseen_texts(spark):
    words = {
        "en": "the with this which from have there would their about".split(),
        "de": "der und nicht eine schon werden auch zwischen über für".split(),
    }
    rng = random.Random(2)
    rows = [(i, prose(rng, 30, words[lang]), lang) for i, lang in enumerate(["en", "de"] * 60)]
    net = fit_language_id(spark.createDataFrame(rows[:80], "doc_id long, text string, lang string"))
    unseen = [(i, t, None) for i, t, _ in rows[80:]] + [(900, None, None), (901, "12 34!", None), (902, "", None)]
    got = {r["doc_id"]: r for r in predict_language(spark.createDataFrame(unseen, "doc_id long, text string, score string"), net).collect()}
    assert sum(got[i]["lang_pred"] == lang for i, _, lang in rows[80:]) >= 38
    assert all(got[i]["lang_pred"] == "und" and got[i]["score"] == 0 for i in (900, 901, 902))


def test_toxicity_of_unseen_texts(spark):
    # Invented texts; the insult "zorblat" is made up and can only be learned from the labels.
    rng = random.Random(4)
    rows = []
    for i in range(400):
        toxic = i % 4 == 0
        text = prose(rng, 30).split()
        for _ in range(3 * toxic):
            text.insert(rng.randrange(30), rng.choice(["zorblat", "idiot"]))
        rows.append((i, " ".join(text), int(toxic) if i < 300 and i % 5 else None, float(toxic)))
    docs = spark.createDataFrame(rows + [(900, None, None, 0.0), (901, "", 0, 0.0)], "doc_id long, text string, toxic int, score double")
    model = fit_toxicity(docs.where("doc_id < 300"))
    got = {r["doc_id"]: r["score"] for r in score_toxicity(docs, model).collect()}
    assert len(got) == 402 and all(0 <= s <= 1 for s in got.values())
    assert all((got[i] >= 0.7) == (i % 4 == 0) for i in range(300, 400))
    assert got[900] < 0.5 and got[901] < 0.5


def test_every_toxic_word_is_in_a_lexicon(spark):
    # Invented texts; the marker words are made up, and each stands in twenty toxic documents.
    rng = random.Random(14)
    markers = [f"zorb{i}" for i in range(6000)]
    rows = [(i, prose(rng, 30), 0) for i in range(800)]
    rows += [(1000 + i, " ".join(markers[i % 100 :: 100]), 1) for i in range(2000)]
    model = fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert np.isin(_hash_of(markers), model.words).all()


def test_quality_orders_grades(spark):
    rng = random.Random(6)
    rows = []
    for i in range(300):
        grade = i % 3
        junk = [rng.choice(["xx%%", "buy$$$", "CLICK!!"]) for _ in range(12 * (2 - grade))]
        words = prose(rng, 24).split() + junk
        rng.shuffle(words)
        rows.append((i, " ".join(words), grade if i < 200 else None))
    docs = spark.createDataFrame([*rows, (900, None, None)], "doc_id long, text string, grade int")
    got = {r["doc_id"]: r for r in score_quality(docs, fit_quality(docs)).collect()}
    means = [np.mean([got[i]["expected_grade"] for i in range(200, 300) if i % 3 == g]) for g in range(3)]
    assert means[0] < 0.5 < means[1] < 1.5 < means[2] and 900 in got
    assert score_quality(docs, fit_quality(docs.where("grade > 5"))).where("expected_grade is not null").count() == 0


def plain_spans(text):
    """The patterns as written, without the shortcuts."""
    patterns = (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([\x20-]?[0-9])+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
    )
    found = []
    for k, pattern in enumerate(patterns):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            ok = (True, k == 1 and all(int(p) <= 255 for p in m[0].split(".")), 14 <= len(digits) <= 19 and luhn(digits), 10 <= len(digits) <= 15)
            if ok[k]:
                found.append((m.start(), k, m.end()))
    return [(a, b, KINDS[k]) for a, k, b in sorted(found)]


def test_fixed_spans_equal_plain_patterns():
    # Random strings of the characters that matter, made up for this test.
    rng = random.Random(9)
    for _ in range(3000):
        text = "".join(rng.choice("ab1234567890..@@-_+ () é") for _ in range(rng.randrange(60)))
        assert fixed_spans(text) == plain_spans(text)
    assert fixed_spans("card 4111 1111 1111 1111.") == [(5, 24, "card")]


def test_contexts_find_new_identifiers(spark):
    # Phone numbers and names are invented.
    seeds = [f"please call me at +1 555 0{i} 41{i} today" for i in range(10, 22)]
    texts = [*seeds, "please call me at 555-0199-77 today", "it has 1234567 parts", "again 555-0199-77 here", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("kind", F.lit("x"))
    rows = personal_data(docs).collect()
    learned = {(r["doc_id"], texts[r["doc_id"]][r["start"] : r["end"]], r["kind"]) for r in rows if r["learned"]}
    assert (12, "555-0199-77", "phone") in learned and not any(i == 13 for i, _, _ in learned)
    assert sum(not r["learned"] for r in rows) == len(seeds)


def test_contexts_find_identifiers_of_any_form(spark):
    # Names, addresses and numbers are invented.
    seeds = [f"Please reach me at jo{i}@example.com today" for i in range(32)]
    seeds += [f"then ring us on +1 555 0{i} 41{i} today" for i in range(10, 42)]
    new = ["é reach me at jane(at)example.com, or not", "ring us on 020 7946 0958.", "reach me at home", "it has 020 7946 0958 parts"]
    texts = [*seeds, *new, "we are at home", "back home again", "home 12 and 7", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = personal_data(docs).collect()
    learned = {(texts[r["doc_id"]][r["start"] : r["end"]], r["kind"]) for r in rows if r["learned"]}
    assert learned == {("jane(at)example.com", "email"), ("020 7946 0958", "phone")}
    assert {r["doc_id"] for r in rows if r["learned"]} == {64, 65}
    assert sum(not r["learned"] for r in rows) == len(seeds)
    assert personal_data(docs.limit(0)).count() == 0
