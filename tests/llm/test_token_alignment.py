"""Overlap links and groups of two tokenizers against a plain recount from byte spans."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelrank.llm.token_alignment import align_tokens

FOLDER = os.environ["TOKENIZER_DIR"]


def spans(tokens):
    ends, done = [], 0
    for token in tokens:
        ends.append((done, done + len(token)))
        done += len(token)
    return ends


def recount(text, a, b, byte_of):
    """Ids, links and groups of one text; nothing where the tokens don't spell it."""
    if not text:
        return None
    a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    a_tokens = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in a_ids]
    names = [b.id_to_piece(i) for i in b_ids]
    b_tokens = [bytes([int(x[3:5], 16)]) if b.is_byte(i) else x.replace("▁", " ").encode() for i, x in zip(b_ids, names)]
    if {b"".join(a_tokens), b"".join(b_tokens)} != {(" " + text).encode()}:
        return None
    at, bt = spans(a_tokens), spans(b_tokens)
    links = [(i, j) for i, (s, e) in zip(a_ids, at) for j, (s2, e2) in zip(b_ids, bt) if s < e2 and s2 < e]
    groups, within, start = [], 0, 0
    for end in sorted({e for _, e in at} & {e for _, e in bt}):
        sides = [[str(i) for i, (_, e) in zip(ids, ends) if start < e <= end] for ids, ends in ((a_ids, at), (b_ids, bt))]
        groups.append("|".join(map(",".join, sides)))
        within += len(sides[0]) * len(sides[1])
        start = end
    return len(a_ids), len(b_ids), links, within, groups


@pytest.mark.parametrize("frequent_pairs", [1 << 19, 50, 0])
def test_equals_plain_recount(spark, frequent_pairs):
    a, b = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    a.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [x for x in range(256) if x not in shown]
    byte_of = {chr(x): x for x in shown} | {chr(256 + i): x for i, x in enumerate(hidden)}
    rng = random.Random(7)
    signs = [*"ab Z  \n\t.,!'s12é漢🙂\x1c　", "<|endoftext|>", "</s>", "<0x41>", "  ", "the ", "\n ", " \n", "don't "]
    texts = [None, "", " ", "  ", "a ", " a", "\n", "x" * 5000, "odd ▁ sign", "the end", "the end"]
    texts += ["".join(rng.choice(signs) for _ in range(rng.randrange(1, 30))) for _ in range(300)]
    plain = [recount(t, a, b, byte_of) for t in texts]
    count = Counter(link for p in plain if p for link in p[2])
    highest = Counter()
    for (_, j), n in count.items():
        highest[j] = max(highest[j], n)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_a long")
    found = {r["doc_id"]: r for r in align_tokens(docs.repartition(3), frequent_pairs=frequent_pairs).collect()}
    assert len(found) == len(texts) and sum(p is None for p in plain) >= 3
    for i, p in enumerate(plain):
        expected = (0,) * 7 + ("",)
        if p:
            best = sum(count[x] == highest[x[1]] for x in p[2])
            expected = (p[0], p[1], len(p[4]), len(p[2]), p[3], best, sum(count[x] for x in p[2]), ";".join(p[4]))
        assert tuple(found[i])[1:] == expected, texts[i]


def test_empty_table(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string")).collect() == []
