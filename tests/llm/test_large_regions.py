"""Near copies that don't fit one task are grouped as all pairs are, without meeting one another."""

from __future__ import annotations

import random

import pytest

from reelrank.llm import jaccard_join


def copies(n, edits):
    """Texts made up from one page by repeated random edits; some end up too far from all others."""
    rng = random.Random(8)
    page = [f"word{rng.randrange(5000)}" for _ in range(150)]
    found = []
    for i in range(n):
        text = list(page)
        for _ in range(rng.randrange(edits + 1)):
            text[rng.randrange(len(text))] = f"edit{rng.randrange(10**6)}"
        found.append(" ".join(text))
    return found


def classes_of_all_pairs(texts):
    words = [t.split() for t in texts]
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in words]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if group[i] != group[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


@pytest.fixture
def sent(monkeypatch):
    """Sets that go to tasks, counted while regions are cut into small blocks."""
    found, plain = [], jaccard_join._links_in

    def counted(tasks, sets):
        found.append(tasks.count())
        return plain(tasks, sets)

    monkeypatch.setattr(jaccard_join, "_links_in", counted)
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 12)
    monkeypatch.setattr(jaccard_join, "VISITORS", 5)
    return found


@pytest.mark.parametrize("edits", [4, 14, 25])
def test_equals_all_pairs(spark, sent, edits):
    texts = copies(150, edits)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in jaccard_join.jaccard_components(docs).collect()}
    assert got == dict(enumerate(classes_of_all_pairs(texts)))


def test_work_grows_with_the_number_of_copies(spark, sent):
    work = []
    for n in (60, 600):
        sent.clear()
        docs = spark.createDataFrame(list(enumerate(copies(n, 3))), "doc_id long, text string")
        assert jaccard_join.jaccard_components(docs).select("component_id").distinct().count() == 1
        work.append(sum(sent))
    assert work[1] < 15 * work[0]
