"""Repeated lines and document fingerprints against plain Python versions."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from namefold.llm import lines, spot_signatures

BASE = "the committee met on monday to discuss the new bridge over the river and its costs for the whole town, which had waited for it"
NEAR = BASE.replace("waited", "hoped")


def _cleaned(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string, line string")
    return sorted((tuple(r) for r in lines.drop_repeated_lines(df).collect()), key=repr)


def test_equal_and_similar_lines_stay_once(spark):
    long_word = "x" * 5000
    rows = [(1, f"alpha one\n{BASE}\n\nend", "a"), (2, f"{NEAR}\nbeta two", "b"), (3, BASE.upper(), "c"), (4, None, "d"), (5, "", "e"),
            (6, "!!!\n???\n!!!", "f"), (7, "new text\n\n", "g"), (8, "alpha one\nALPHA ONE\nonly here", None), (9, long_word, "h"), (10, long_word, "h")]
    want = [(1, f"alpha one\n{BASE}\n\nend", "a"), (2, "beta two", "b"), (3, "", "c"), (4, None, "d"), (5, "", "e"),
            (6, "!!!\n???", "f"), (7, "new text\n\n", "g"), (8, "only here", None), (9, long_word, "h"), (10, "", "h")]
    assert _cleaned(spark, rows) == sorted(want, key=repr)


def test_rows_that_share_a_key_keep_their_own_lines(spark):
    rows = [(1, "first\nsecond", "a"), (1, "other\nfirst", "b"), (1, "first\nsecond", "a"), (None, "first\nlast", "c")]
    texts = [t for _, t, _ in _cleaned(spark, rows)]
    assert len(texts) == 4
    assert set("\n".join(t for t in texts if t).split("\n")) == {"first", "second", "other", "last"}


def _check_groups(spark, made, folder):
    """Lines joined by the library are joined by a plain comparison of all pairs, and nearly all of those are found."""
    df = spark.createDataFrame(list(enumerate(made)), "id long, line string")
    sets = {i: {line[k:k + 5] for k in range(max(1, len(line) - 4))} for i, line in enumerate(made)}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    got = {r.id: r.component for r in lines.similar_lines(df, folder).collect()}
    together = lambda g: {(a, b) for a, b in itertools.combinations(sorted(g), 2) if g[a] == g[b]}
    assert together(got) <= together(group)
    assert len(together(got)) >= 0.95 * len(together(group))


def test_similar_lines_equal_plain_comparison(spark, tmp_path):
    chance = random.Random(5)
    made = []
    for _ in range(25):
        seed = [f"w{chance.randint(0, 900)}" for _ in range(40)]
        made += [" ".join(w if chance.random() > 0.02 else "edit" for w in seed) for _ in range(6)]
    _check_groups(spark, sorted(set(made)), str(tmp_path))


def test_short_lines_with_one_changed_letter_are_similar(spark, tmp_path):
    # Made-up boilerplate of 10 to 14 words, each line also with one letter changed.
    chance = random.Random(13)
    made = []
    for _ in range(150):
        line = " ".join("".join(chance.choices("abcdefghijklmnopqrstuvwxyz", k=chance.randint(4, 7))) for _ in range(chance.randint(10, 14)))
        place = chance.randrange(len(line))
        made += [line, line[:place] + "#" + line[place + 1:]]
    _check_groups(spark, made, str(tmp_path))
    df = spark.createDataFrame(list(enumerate(made)), "id long, line string")
    got = {r.id: r.component for r in lines.similar_lines(df, str(tmp_path / "again")).collect()}
    assert sum(i in got and got[i] == got.get(i + 1) for i in range(0, 300, 2)) >= 0.95 * 150


def test_very_short_lines_with_an_added_letter_are_similar(spark, tmp_path):
    # Made-up lines of 8 to 12 characters, each also with one letter more at its end.
    chance = random.Random(17)
    made = []
    for _ in range(300):
        line = "".join(chance.choices("abcdefghijklmnopqrstuvwxyz", k=chance.randint(8, 12)))
        made += [line, line + "é"]
    _check_groups(spark, made, str(tmp_path))


def test_groups_that_share_buckets_are_told_apart(spark, tmp_path):
    # Twelve versions of one line, too far apart to match, each in four variants that do match.
    seed = [f"word{i}" for i in range(60)]
    made = []
    for variant in range(4):
        for version in range(12):
            words = list(seed)
            words[5 * version:5 * version + 5] = [f"own{version}x{i}" for i in range(5)]
            words[(5 * version + 20 + variant) % 60] = f"edit{variant}"
            made.append(" ".join(words))
    _check_groups(spark, made, str(tmp_path))


def test_empty_table_keeps_its_columns(spark):
    assert _cleaned(spark, []) == []


def test_signature_chains_follow_common_words(spark):
    df = spark.createDataFrame([("The quick, brown fox is in the old barn",), ("the QUICK -- brown",), (None,), ("",), ("no",)], "text string")
    hashed = lambda *chains: sorted(r[0] for r in spark.createDataFrame([(c,) for c in chains], "c string").select(F.hash("c")).collect())
    got = [r[0] for r in df.select(spot_signatures.fingerprint(F.col("text"))).collect()]
    assert got[0] == hashed("quickbrown", "oldbarn")
    assert got[1] == hashed("quickbrown")
    assert got[2] == got[3] != got[4]


def test_similar_fingerprints_equal_plain_comparison(spark):
    chance = random.Random(9)
    sets = []
    for size in (1, 3, 10, 30, 60):
        seed = chance.sample(range(500), size)
        sets += [sorted({x if chance.random() > 0.06 else chance.randint(0, 500) for x in seed}) for _ in range(25)]
    df = spark.createDataFrame(list(enumerate(sets)), "doc_id long, signatures array<int>")
    got = {(r.a, r.b) for r in spot_signatures.similar_pairs(df).collect()}
    first = {}
    for i, s in enumerate(sets):
        first.setdefault(tuple(s), i)
    alike = lambda x, y: len(set(x) & set(y)) / len(set(x) | set(y)) >= 0.8
    assert got == {(a, b) for (x, a), (y, b) in itertools.product(first.items(), repeat=2) if a < b and alike(x, y)}
