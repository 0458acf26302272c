"""The corpus jobs on a folder of invented tables: columns, folds and digests, recomputed row by row."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import pytest

from reelrank.llm import jobs

WORDS = "the river runs past old stone houses while people talk about bread weather music and long roads home".split()
GERMAN = "der und nicht eine schon werden auch zwischen noch immer unter wieder".split()
DOCUMENTS = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Invented documents with labels; the insult "zorblat" is made up, and so are all addresses."""
    rng = random.Random(3)
    path = str(tmp_path_factory.mktemp("corpus"))
    rows, labels = [], []
    for i in range(300):
        words = [rng.choice(GERMAN if i % 2 else WORDS) for _ in range(30)]
        toxic = i % 5 == 0
        for _ in range(3 * toxic):
            words.insert(rng.randrange(30), "zorblat")
        rows.append((i, " ".join(words), "de" if i % 2 else "en", "ab"[i % 3 == 0]))
        labels.append((i, int(toxic), int(i % 7 > 0)))
    rows += [
        (1000, rows[8][1].replace(" ", " \n"), "en", None),
        (1001, None, None, "a"),
        (1002, "", "en", "a"),
        (1003, "é mail jo@example.com or 10.0.0.1", "en", "b"),
        (1004, "w " * 200_000, None, "b"),
    ]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{path}/labels.parquet")
    return path, {r[0]: r[1] or "" for r in rows}


def by_id(frame, texts):
    rows = frame.collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    return {r["doc_id"]: r for r in rows}


def remainder(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def test_exact_duplicates(spark, folder):
    path, texts = folder
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t) for i, t in texts.items()}
    for i, r in by_id(jobs.find_exact_duplicates(spark, path), texts).items():
        group = [j for j in plain if plain[j] == plain[i]]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (min(group), len(group), i == min(group))
        assert r["text_sha256"] == hashlib.sha256(plain[i].encode()).hexdigest()


def test_near_duplicates(spark, folder):
    path, texts = folder
    got = by_id(jobs.near_duplicates(spark, path), texts)
    assert got[1000]["component_id"] == 8 and got[8]["component_id"] == 8
    assert got[1001]["n_shingles"] == 0 and got[1004]["n_shingles"] == 1
    assert sum(r["component_id"] != i for i, r in got.items()) == 1


def test_personal_data_digests(spark, folder):
    path, texts = folder
    got = by_id(jobs.find_personal_data(spark, path), texts)
    assert all(r["base_sha256"] == hashlib.sha256(b"").hexdigest() for i, r in got.items() if i != 1003)
    r = got[1003]
    assert r["spans"] == "email:7:21,ip:25:33" and (r["n_email"], r["n_ip"], r["n_card"], r["n_phone"]) == (1, 1, 0, 0)
    assert r["base_sha256"] == hashlib.sha256(r["spans"].encode()).hexdigest()


def test_folds_and_answers_of_the_models(spark, folder):
    path, texts = folder
    language = by_id(jobs.identify_language(spark, path), texts)
    toxicity = by_id(jobs.rate_toxicity(spark, path), texts)
    scores = by_id(jobs.score_language_model(spark, path), texts)
    for i, text in texts.items():
        assert language[i]["held_out"] == (remainder(i, 5) == 0)
        assert toxicity[i]["held_out"] == (remainder(i, 3) == 1)
        assert scores[i]["held_out"] == (remainder(i, 7) == 2)
        assert toxicity[i]["predicted"] == (toxicity[i]["score"] >= 0.7) and 0 <= toxicity[i]["score"] <= 1
        assert scores[i]["n_tokens"] == len(text.split()) + 1
    held = [i for i in range(300) if remainder(i, 5) == 0]
    assert sum(language[i]["lang_pred"] == ("de" if i % 2 else "en") for i in held) >= 0.95 * len(held)
    held = [i for i in range(300) if remainder(i, 3) == 1]
    assert sum(toxicity[i]["predicted"] == (i % 5 == 0) for i in held) >= 0.95 * len(held)
    trained = sum(len(t.split()) + 1 for i, t in texts.items() if remainder(i, 7) != 2)
    assert {r["train_tokens"] for r in scores.values()} == {trained}


def test_mixing_quality_and_shards(spark, folder):
    path, texts = folder
    mixed = by_id(jobs.mix_documents(spark, path), texts)
    assert all(r["size"] == len(texts[i].split()) and 0 <= r["taken"] <= 2 * r["size"] for i, r in mixed.items())
    assert len(by_id(jobs.rate_quality(spark, path), texts)) == len(texts)
    shards = by_id(jobs.place_in_shards(spark, path), texts)
    assert all(r["size"] == len(texts[i].encode()) + 16 for i, r in shards.items())
    assert all(r["text_crc32"] == zlib.crc32(texts[i].encode()) and 0 <= r["shard"] < 40 for i, r in shards.items())


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for job in (
        jobs.near_duplicates, jobs.rate_quality, jobs.find_exact_duplicates, jobs.find_repeated_passages,
        jobs.mix_documents, jobs.find_personal_data, jobs.identify_language, jobs.rate_toxicity,
        jobs.score_language_model, jobs.place_in_shards,
    ):
        assert job(spark, str(tmp_path)).isEmpty(), job.__name__
