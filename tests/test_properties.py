"""Properties: normalization is idempotent, profiles ignore word order and repeats,
and results do not depend on the number of shuffle partitions."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from conftest import normalize_rows
from namefold.functions import text
from namefold.operators import graph, setjoin
from namefold.plans import resolution_jobs as rj

# Typed-name alphabet: letters with and without accents, digits, signs, spaces, a no-break space.
ALPHABET = "ABCÑÁÉabcñº°#.-'\"  12"


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=25), min_size=1, max_size=20))
def test_normalize_idempotent_and_profile_invariant(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "name string")
    once = df.select(text.normalize_name("name").alias("n"))
    twice = once.select("n", text.normalize_name("n").alias("nn")).collect()
    assert all(r.n == r.nn for r in twice)
    rows = [r.n for r in twice if r.n is not None]
    if not rows:
        return
    shuffled = []
    for n in rows:
        words = n.split(" ")
        random.Random(len(n)).shuffle(words)
        shuffled.append(" ".join(words + words[:1]))
    pairs = spark.createDataFrame(list(zip(rows, shuffled)), "a string, b string")
    got = pairs.select(text.word_profile("a").alias("pa"), text.word_profile("b").alias("pb")).collect()
    assert all(list(r.pa) == list(r.pb) for r in got)


def test_results_do_not_depend_on_partitions(spark, mid_dir):
    stages = rj.Stages(spark, mid_dir)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            pairs = setjoin.jaccard_pairs(stages.profiles, 0.5)
            clusters = graph.dbscan(stages.profiles, pairs)
            results.append((normalize_rows(pairs.collect()), normalize_rows(clusters.collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
