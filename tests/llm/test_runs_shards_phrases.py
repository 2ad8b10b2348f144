"""Periodic runs, sharding and collocations against plain Python on small and odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from namefold.llm.collocations import collocations
from namefold.llm.periodic_runs import collapse_runs, find_runs
from namefold.llm.shards import assign_shards, write_shards


def plain_runs(words):
    """Every stretch that keeps a period, tried one by one."""
    found, n = [], len(words)
    for period in range(1, n // 3 + 1):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            length = j - i + period
            smaller = any(all(words[k] == words[k + p] for k in range(i, i + length - p)) for p in range(1, period))
            if j > i and length >= max(24, 3 * period) and not smaller:
                found.append((i, length, period))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_plain_search():
    chance = random.Random(3)
    seen = 0
    for _ in range(400):
        words, size = [], chance.choice([10, 24, 60, 200])
        while len(words) < size:
            alphabet = "abcdefgh"[:chance.randint(1, 8)]
            words += [chance.choice(alphabet).encode() for _ in range(chance.randint(1, 12))] * chance.randint(1, 9)
        assert find_runs(words) == plain_runs(words)
        seen += len(find_runs(words))
    assert seen > 300


def test_collapsed_texts(spark):
    long_text = " ".join(["x"] * 50_000 + ["end"])
    rows = [(1, None, "a"), (2, "", "b"), (3, " \t\n", "c"), (4, "Só  uma vez", "d"), (5, "go on\n" * 12 + "stop", "e"),
            (5, "go on\n" * 12 + "stop", "e"), (6, long_text, "f"), (7, "no\x85break " * 24, "g")]
    df = spark.createDataFrame(rows, "doc_id long, text string, `runs` string")
    got = sorted((r.doc_id, [tuple(x) for x in r.runs], r.strongest and tuple(r.strongest), r.collapsed)
                 for r in collapse_runs(df).collect())
    once = (5, [(0, 24, 2)], (0, 24, 2), "go on stop")
    assert got == [(1, [], None, ""), (2, [], None, ""), (3, [], None, ""), (4, [], None, "Só uma vez"), once, once,
                   (6, [(0, 50_000, 1)], (0, 50_000, 1), "x end"), (7, [(0, 24, 1)], (0, 24, 1), "no\x85break")]
    assert collapse_runs(df.limit(0)).count() == 0


def test_shards_hold_the_same_mixture(spark, tmp_path):
    rows = [(i, f"s{i % 9 if i % 3 else 0}" if i % 50 else None, "x") for i in range(3000)] + [(7, "s7", "x")] * 20
    df = spark.createDataFrame(rows, "doc_id long, source string, shard string")
    dealt = assign_shards(df, 7, seed=5)
    assert dealt.columns == ["doc_id", "source", "shard", "slot"]
    got = dealt.collect()
    assert Counter((r.doc_id, r.source) for r in got) == Counter((i, s) for i, s, _ in rows)
    sizes, sources = Counter(r.shard for r in got), Counter(s for _, s, _ in rows)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(n)) for s, n in sizes.items())
    mixed = Counter((r.shard, r.source) for r in got)
    assert all(abs(mixed[shard, source] - n / 7) <= 2 for shard in sizes for source, n in sources.items())
    again = assign_shards(df.repartition(5), 7, seed=5)
    assert sorted(map(tuple, again.select("doc_id", "shard", "slot").collect())) == sorted((r.doc_id, r.shard, r.slot) for r in got)

    write_shards(dealt, str(tmp_path / "shards"))
    first = spark.read.parquet(str(tmp_path / "shards" / "shard=0")).select("slot").collect()
    assert sorted(r.slot for r in first) == list(range(sizes[0]))


@pytest.mark.parametrize("n", [0, 1, 3])
def test_fewer_rows_than_shards(spark, n):
    df = spark.createDataFrame([(i, "a") for i in range(n)], "doc_id long, source string")
    got = assign_shards(df, 5).collect()
    assert len(got) == n == len({r.shard for r in got}) and all(r.slot == 0 for r in got)


def plain_collocations(rows, least, top):
    counts, words_of = {}, Counter()
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang or "und"] += len(words)
            for size in range(1, 6):
                own.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= frequent[p[i:j]]}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, cut = min((1000 * a * words_of[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), own[p[:cut]], own[p[cut:]]))
        result += [(lang, i, p.decode(), -a, left, right, words_of[lang], -score)
                   for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


def test_collocations_equal_plain_counts(spark):
    chance = random.Random(8)
    words = ["the", "The", "of", "New", "york", "ÉTÉ", "été", "\x85", "city", "a\xa0b", "x" * 300, *"abcdefghij"]
    phrases = ["new York city hall", "once upon a time there", "go go go go go go", "of the"]
    texts = []
    for _ in range(300):
        parts = [chance.choice(phrases) if chance.random() < 0.3 else chance.choice(words) for _ in range(chance.randint(0, 40))]
        texts.append("".join(p + chance.choice([" ", "  ", "\t", " ", ", ", "\n", ".", "\x0b"]) for p in parts))
    rows = [(chance.choice(["en", "de", None, "und"]), t) for t in texts + [None, "", "one", "a b " * 5000]]
    df = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int")
    for least, top in ((8, 2000), (3, 15)):
        got = sorted(map(tuple, collocations(df, least, top).collect()))
        assert got == plain_collocations(rows, least, top) and len(got) > 30
    assert collocations(df.limit(0)).count() == 0
