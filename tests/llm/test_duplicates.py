"""Exact copies, near copies, repeated passages and leaks against plain Python."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from reelrank.llm.chunk_dedup import chunk_ends, remove_repeats, repeated_spans
from reelrank.llm.decontamination import contaminated, drop_contaminated
from reelrank.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from reelrank.llm.jaccard_join import drop_near_duplicates, jaccard_components

DOCS = "doc_id long, text string, component string, count long, body string"


def frame(spark, texts, first=1):
    """Documents with extra columns whose names the operators also use."""
    rows = [(first + i, t, "x", i, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def sentence(rng, n):
    return [rng.choice("red blue green old new cold warm tall").strip() + str(rng.randrange(900)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    found = [None, "", " \t ", "one two", "ONE  two", "a b c d", "a b c d", "long " * 3000]
    line = sentence(rng, 12)
    for n in (8, 20, 60, 200):
        base = sentence(rng, n)
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(0, max(2, n // 20))):
                copy[rng.randrange(n)] = "edit" + str(rng.randrange(5))
            found.append(" ".join(copy))
        found += [" ".join(line + sentence(rng, n)) for _ in range(6)]
    return found


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_components_equal_all_pairs(spark, texts):
    sets = [shingles(t) for t in texts]
    parent = list(range(len(sets)))

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((top(i), top(j)))
                parent[b] = a
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_components(frame(spark, texts)).collect()}
    assert got == {i + 1: (len(sets[i]), top(i) + 1) for i in range(len(sets))}
    kept = {r["doc_id"] for r in drop_near_duplicates(frame(spark, texts)).collect()}
    assert kept == {i + 1 for i in range(len(sets)) if top(i) == i}


def test_exact_groups(spark, texts):
    got = {r["doc_id"]: r for r in exact_duplicates(frame(spark, texts)).collect()}
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    for i, text in enumerate(plain):
        same = [j + 1 for j, other in enumerate(plain) if other == text]
        assert (got[i + 1]["keep_id"], got[i + 1]["group_size"]) == (same[0], len(same))
        if len(same) > 1:
            assert got[i + 1]["digest"] == hashlib.sha256(text.encode()).hexdigest()
    kept = drop_exact_duplicates(frame(spark, texts))
    assert kept.columns == frame(spark, texts).columns and kept.count() == len(set(plain))


def test_repeated_passage_is_found_and_cut(spark):
    rng = random.Random(5)
    passage = " ".join(sentence(rng, 60))
    texts = [" ".join(sentence(rng, 80)) for _ in range(8)] + [None, ""]
    texts[2] += " é " + passage + " " + " ".join(sentence(rng, 40))
    texts[6] = " ".join(sentence(rng, 33)) + " ö " + passage
    docs = frame(spark, texts)
    (span,) = repeated_spans(docs).collect()
    assert (span["doc_id"], span["first_doc_id"]) == (7, 3)
    found = texts[6][span["start"] : span["end"]]
    assert found in texts[2] and len(found) > 0.7 * len(passage)
    cut = {r["doc_id"]: r["text"] for r in remove_repeats(docs).collect()}
    assert cut == {i + 1: t for i, t in enumerate(texts)} | {7: texts[6].replace(found, "")}


def test_leaks_with_other_numbers_and_names(spark):
    item = "On Monday a farmer called Peter sells 12 kg of apples to Maria and 12 more to her brother for 3 euros each"
    other = item.replace("12", "45").replace("Peter", "Oskar").replace("kg", "tons")
    mixed = item.replace("12 kg", "45 kg").replace("12 more", "99 more")
    texts = ["So. " + item, "So. " + other + " indeed", "So. " + mixed, "nothing of the kind stands in this clean text", None, ""]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (1, item)], "item_id long, text string")
    got = {r["doc_id"]: (r["item_id"], r["same_values"]) for r in contaminated(frame(spark, texts), benchmark).collect()}
    assert got == {1: (1, True), 2: (1, False)}
    assert {r["doc_id"] for r in drop_contaminated(frame(spark, texts), benchmark).collect()} == {3, 4, 5, 6}


def test_leak_with_one_of_two_equal_values_edited(spark):
    item = (
        "a farmer keeps 12 goats and sells them at the market in the old town before noon while the neighbour "
        "next door looks after the sheep and the cows until the evening and then gets 12 eggs"
    )
    edited = item.replace("12 eggs", "99 eggs")
    other = item.replace("12 goats", "45 goats").replace("12 eggs", "99 eggs")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    got = {r["doc_id"]: r for r in contaminated(frame(spark, [item, edited, other]), benchmark).collect()}
    assert {k: r["same_values"] for k, r in got.items()} == {1: True, 2: False, 3: False}
    assert got[1]["coverage"] == 1 and got[3]["coverage"] < got[2]["coverage"] < 1


def test_empty_tables(spark):
    none = frame(spark, ["x"]).where("false")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (jaccard_components(none), exact_duplicates(none), repeated_spans(none), contaminated(none, benchmark)):
        assert result.count() == 0


def test_short_items_and_tables_of_numbers(spark):
    table = " ".join(str(n) for n in range(100, 130))
    items = [(1, "which rivers meet near Koblenz"), (2, "too short here"), (3, table)]
    texts = [
        "He asked which rivers meet near Koblenz and why", "too short here", "which rivers meet the sea",
        " ".join(str(n) for n in range(500, 560)), "seen before: " + table, "which rivers meet near Passau",
    ]
    found = contaminated(frame(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(1, 1), (6, 1), (5, 3)}


def test_a_run_of_one_character_is_few_chunks():
    run = np.full(10_000, 97, np.uint8)
    assert len(chunk_ends(run)) < 5
    words = np.frombuffer(" ".join(sentence(random.Random(6), 3000)).encode(), np.uint8)
    both = np.concatenate([words[:7000], run, words[7000:]])
    assert len(chunk_ends(words)) - 5 < len(chunk_ends(both)) < len(chunk_ends(words)) + 5
