"""Groups of similar documents against a plain all-pairs comparison."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

import corpus_pipeline
from namefold.llm import ngram_join


def plain_groups(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, min(len(words), 1)))}
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            both = len(sets[a] & sets[b])
            if sets[a] and 100 * both >= 80 * len(sets[a] | sets[b]) and sets[b]:
                x, y = sorted((top(a), top(b)))
                group[y] = x
    return {i: (len(sets[i]), top(i)) for i in ids}


def edited(chance, words, share):
    return [chance.choice("abcdefgh") * 3 if chance.random() < share else w for w in words]


@pytest.mark.parametrize("tile_rows", [ngram_join.TILE_ROWS, 16])
def test_groups_equal_plain_comparison(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(ngram_join, "TILE_ROWS", tile_rows)
    chance = random.Random(11)
    make = lambda n: [f"w{chance.randint(0, 5000)}" for _ in range(n)]
    texts = [None, "", "  \n", "one", "ONE", "one two three", "one two three ", "é é é é é é é é"]
    for size in (8, 40, 150, 400):
        seed = make(size)
        texts += [" ".join(edited(chance, seed, chance.choice([0, 0.005, 0.01, 0.02, 0.04]))) for _ in range(60)]
    passage = make(60)
    texts += [" ".join(make(chance.randint(5, 60)) + passage) for _ in range(60)]
    texts += [" ".join(make(30000))] * 2
    chance.shuffle(texts)
    rows = {7 * i - 50: t for i, t in enumerate(texts)}
    df = spark.createDataFrame([(i, t, 1) for i, t in rows.items()], "doc_id long, text string, n int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.document_groups(df).collect()}
    assert got == plain_groups(rows)


def test_bitmaps_never_underrate_the_overlap():
    chance = random.Random(2)
    for _ in range(200):
        pool = [chance.getrandbits(64) for _ in range(3000)]
        x, y = (np.array(sorted(chance.sample(pool, chance.randint(1, 2500))), "u8") for _ in range(2))
        apart = int(ngram_join.bits_apart(ngram_join.bitmap(x), ngram_join.bitmap(y)))
        assert (len(x) + len(y) - apart) // 2 >= len(set(x.tolist()) & set(y.tolist()))


def test_empty_table(spark):
    assert ngram_join.document_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents_that_share_an_id_are_judged_apart(spark):
    # Made-up documents: a copy and a text of its own under one id, and a row that stands twice.
    copied, own, repeated = ("the old bridge over the river was closed", "seven people walk home under bright stars",
                             "bread is baked here early every morning")
    rows = [(1, copied), (2, copied), (2, own), (3, repeated), (3, repeated), (4, repeated), (5, ""), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_similar_documents(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=repr) == [(1, copied), (2, own), (3, repeated), (5, ""), (6, None)]
