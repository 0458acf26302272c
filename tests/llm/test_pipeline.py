"""The whole preparation of a corpus on small invented rows."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from reelrank.llm.mixing import mix_sources


def test_repeated_rows_and_rows_without_id(spark, tmp_path):
    # Invented texts; "idiot" marks the toxic ones.
    rng = random.Random(12)
    text = lambda: " ".join(f"word{rng.randrange(5000)}" for _ in range(30))
    item = "a farmer sells twelve apples to her brother for three euros and keeps the others in a box"
    plain = [(i, text(), "en", "ab"[i % 2]) for i in range(200)]
    toxic = [(1000 + i, f"{text()} idiot moron {text()} idiot scum", "en", "a") for i in range(60)]
    lost = [(None, text(), "en", "a"), (None, text(), "en", "b")]
    copies = [(None, plain[3][1], "en", "a"), (None, plain[4][1] + " more", "en", "a"), (None, item, "en", "a")]
    copies += [(None, f"{text()} idiot moron {text()} idiot scum", "en", "a"), lost[0]]
    docs = plain + plain[:20] * 2 + toxic + lost + copies
    for name, rows, schema in (
        ("documents", docs, "doc_id long, text string, lang string, source string"),
        ("labels", [(i, int(i >= 1000)) for i, *_ in plain + toxic], "doc_id long, toxic int"),
        ("benchmark", [(1, item)], "item_id long, text string"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    got = Counter(r["text"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect())
    docs = spark.createDataFrame(plain + lost, "doc_id long, text string, lang string, source string")
    want = Counter(r["text"] for r in mix_sources(docs, keep=["text"]).where("taken > 0").collect())
    assert got == want and max(got.values()) == 1 and all(t in got for _, t, _, s in lost if s == "a")
