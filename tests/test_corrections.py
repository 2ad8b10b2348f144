"""Names corrected as a whole, profiles after both repairs, and the spellings of each school."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import normalize_rows
from namefold.functions import text
from namefold.operators import lexicon, readings, repair, survey, wordpairs
from namefold.operators.resolve import school_spellings
from namefold.plans import resolution_jobs as rj


def one_edit(a, b):
    """One letter added, dropped, changed or swapped with its neighbour."""
    if a == b or any(c.isdigit() for c in a + b):
        return False
    if len(a) == len(b):
        at = [i for i in range(len(a)) if a[i] != b[i]]
        return len(at) == 1 or len(at) == 2 and at[1] == at[0] + 1 and a[at[0]] == b[at[1]] and a[at[1]] == b[at[0]]
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_readings(words, freq, known):
    """Every reading of a name with its cost, one after another."""
    if not words:
        yield [], 0
        return
    settled = lambda w: w in known or w.isdigit() or len(w) == 1
    fits = lambda new, old: len(new) >= 2 and freq[new] > max([freq[w] for w in old if not settled(w)], default=0)
    w = words[0]
    steps = [([w], 0 if settled(w) else 2, 1)]
    if not settled(w):
        steps += [([v], 1, 1) for v in freq if one_edit(w, v) and fits(v, [w])]
        cuts = [(w[:i], w[i:]) for i in range(1, len(w))]
        steps += [([*c], 1, 1) for c in cuts if all(p.isdigit() or fits(p, [w]) for p in c)]
    if len(words) > 1 and not (settled(w) and settled(words[1])):
        whole = w + words[1]
        steps += [([whole], 1, 2)] if fits(whole, words[:2]) else []
        steps += [([v], 2, 2) for v in freq if one_edit(whole, v) and fits(v, words[:2])]
    for new, cost, size in steps:
        for rest, more in plain_readings(words[size:], freq, known):
            yield new + rest, cost + more


def test_readings_equal_plain_search(spark, tmp_path):
    """Made-up names over few letters, so that many readings cost the same."""
    chance = random.Random(4)
    vocabulary = ["".join(chance.choice("ABÑ") for _ in range(chance.randint(1, 5))) for _ in range(25)] + ["7", "12", "A7"]
    names = {(area, " ".join(chance.choice(vocabulary) for _ in range(chance.randint(1, 5)))): chance.randint(1, 9)
             for area in "12" for _ in range(60)}
    names["1", "AB" * 30] = 1
    known = set(vocabulary[:6])
    groups = spark.createDataFrame([(a, n, c) for (a, n), c in names.items()], "area string, normalized_name string, occurrences long")
    profiles = groups.select("area", text.word_profile("normalized_name").alias("profile")).distinct()
    known_words = spark.createDataFrame([(w,) for w in known], "word string")
    got = {(r.area, r.normalized_name): (r.corrected_name, r.cost)
           for r in readings.correct_names(groups, known_words, wordpairs.word_cooccurrence(profiles), str(tmp_path)).collect()}
    want, together = {}, {a: Counter() for a in "12"}
    for area, profile in {(a, frozenset(n.split())) for a, n in names}:
        together[area].update((x, y) for x in profile for y in profile if x != y)
    for area, name in names:
        freq = Counter()
        for (a, n), c in names.items():
            freq.update(dict.fromkeys(set(n.split()) if a == area else (), c))
        cost, _, best = min((cost, -sum(together[area][p] for p in zip(r, r[1:])), " ".join(r))
                            for r, cost in plain_readings(name.split(), freq, known))
        want[area, name] = best, cost
    assert got == want and sum(n != c for (_, n), (c, _) in got.items()) > 20


@pytest.mark.parametrize("which", ["small_dir"])
def test_corrected_profiles_keep_all_counts(spark, request, which, tmp_path):
    stages = rj.Stages(spark, request.getfixturevalue(which))
    groups = stages.groups
    got = repair.corrected_profiles(groups, stages.known, rj.EDIT_RATIO, str(tmp_path))
    totals = lambda df, rows: normalize_rows(df.groupBy("area").agg(rows, F.sum("name_count"), F.sum("occurrences")).collect())
    assert totals(got, F.sum("normalized_count")) == totals(groups, F.count(F.lit(1)))
    assert got.count() < survey.group_profiles(groups).count()


def test_spellings_of_each_school(spark):
    mapping = spark.createDataFrame([("1", "SOL", 3, "c", "a"), ("2", "SOL", 1, "d", "a"), ("1", "ZOL", 4, "c", "a"), ("1", "LUNA", 2, "e", None),
                                     ("1", "S", 9, "f", None), ("1", "AOL", 4, "c", "a")], "area string, name string, occurrences long, cluster string, code string")
    moved = spark.createDataFrame([("1", "e", "a"), ("1", "f", None)], "area string, cluster string, code string")
    register = spark.createDataFrame([("a",), ("a",), ("b",)], "code string")
    got = {tuple(map(str, r)) for r in school_spellings(mapping, moved, register).collect()}
    assert got == {("a", "14", "2", "['AOL', 'SOL', 'ZOL', 'LUNA']"), ("b", "0", "0", "[]")}


def plain_abbreviations(names):
    """All pairs of names of one code, cut in every way."""
    found = {}
    for code in {c for c, _ in names}:
        own = {tuple(n.split()) for c, n in names if c == code}
        for a in own:
            for b in own:
                for i in range(len(a) if len(a) > 1 else 0):
                    size = len(b) - len(a) + 1
                    short, full = a[i], b[i:i + size]
                    if size < 1 or a[:i] != b[:i] or a[i + 1:] != b[i + size:] or not (short + "".join(full)).isalpha():
                        continue
                    if size == 1:
                        rest = iter(full[0])
                        fits = full[0][0] == short[0] and all(c in rest for c in short) and len(full[0]) >= len(short) + 2
                    else:
                        inner = "".join(w[0] + "?" * (len(w) < 4) for w in full[1:-1])
                        fits = re.fullmatch(full[0][0] + inner + full[-1][0], short)
                    if fits:
                        found.setdefault((short, " ".join(full)), set()).add(code)
    return {(*pair, len(codes)) for pair, codes in found.items() if len(codes) > 1}


def test_abbreviations_equal_plain_search(spark):
    """Made-up names of a few schools."""
    chance = random.Random(6)
    words = ["ESCUELA", "ESC", "E", "UNIDAD", "EDUCATIVA", "DE", "LA", "UE", "UDE", "12", "SOL", "SOLAR", "S0L", "DEL", "ÑANDU", "ÑU"]
    names = [(str(chance.randint(1, 4)), " ".join(chance.choice(words) for _ in range(chance.randint(1, 4)))) for _ in range(1500)]
    got = {tuple(r) for r in lexicon.mine_abbreviations(spark.createDataFrame(names, "code string, name string")).collect()}
    assert got == plain_abbreviations(names) and len(got) > 10
    dotted = [(c, n) for c in "ab" for n in ("U.E. Sol", "'Unidad Educativa' Sól")] + [(None, "U. SOL"), ("a", None), ("a", "")]
    found = lexicon.mine_abbreviations(spark.createDataFrame(dotted, "code string, name string")).collect()
    assert [tuple(r) for r in found] == [("UE", "UNIDAD EDUCATIVA", 2)]
