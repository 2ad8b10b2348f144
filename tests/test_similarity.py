"""Pair joins and clusters equal brute force over every pair."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import brute
from namefold.operators import graph, setjoin, survey, wordpairs
from namefold.plans import resolution_jobs as rj


@pytest.fixture(scope="module", params=["mid_dir", "odd_dir"])
def stages(request, spark):
    base = request.getfixturevalue(request.param)
    return rj.Stages(spark, base)


def _profiles(stages):
    return [(r.area, r.key, list(r.profile)) for r in stages.profiles.select("area", "key", "profile").collect()]


def _as_dict(df, keys, value):
    return {tuple(r[k] for k in keys): r[value] for r in df.collect()}


def _close(got: dict, exp: dict):
    assert set(got) == set(exp), (sorted(set(got) - set(exp))[:5], sorted(set(exp) - set(got))[:5])
    for k in exp:
        assert abs(got[k] - exp[k]) < 1e-9, (k, got[k], exp[k])


def test_jaccard_pairs(stages):
    got = _as_dict(stages.pairs, ["area", "a", "b"], "sim")
    _close(got, brute.jaccard_pairs(_profiles(stages), 0.5))


@pytest.mark.parametrize("threshold", [0.3, 0.8])
def test_jaccard_other_thresholds(stages, threshold):
    got = _as_dict(setjoin.jaccard_pairs(stages.profiles, threshold), ["area", "a", "b"], "sim")
    _close(got, brute.jaccard_pairs(_profiles(stages), threshold))


def test_cosine_pairs(stages):
    idf = {(r.area, r.word): r.idf for r in stages.idf.collect()}
    got = _as_dict(stages.tfidf_pairs, ["area", "a", "b"], "sim")
    _close(got, brute.cosine_pairs(_profiles(stages), idf, 0.5))


def test_edit_distance_pairs(stages):
    words = [(r.area, r.word) for r in stages.words.collect()]
    got = _as_dict(stages.edit_pairs, ["area", "a", "b"], "distance")
    expected = brute.edit_pairs(words, 0.34)
    _close(got, expected)
    salted = setjoin.edit_distance_pairs(stages.words, 0.34, salt_target=2)
    _close(_as_dict(salted, ["area", "a", "b"], "distance"), expected)


def test_one_edit_pairs(stages):
    words = [(r.area, r.word) for r in stages.words.collect()]
    got = _as_dict(stages.transposed, ["area", "a", "b"], "edit")
    assert got == brute.one_edit_pairs(words)


def test_minhash_subset_and_recall(stages):
    exact = brute.jaccard_pairs(_profiles(stages), 0.5)
    got = _as_dict(setjoin.minhash_pairs(stages.profiles, 0.5), ["area", "a", "b"], "sim")
    assert set(got) <= set(exact)
    high = [k for k, s in exact.items() if s >= 0.7]
    assert sum(k in got for k in high) >= 0.9 * len(high)
    assert len(got) >= 0.7 * len(exact)


def test_cooccurrence_and_variants(stages):
    profiles = _profiles(stages)
    counts = {}
    nbrs = {}
    for area, _, words in profiles:
        for a in words:
            for b in words:
                if a < b:
                    counts[(area, a, b)] = counts.get((area, a, b), 0) + 1
                if a != b:
                    nbrs.setdefault((area, a), set()).add(b)
    assert _as_dict(stages.cooccurrence, ["area", "a", "b"], "profile_count") == counts
    expected = {}
    for (area, a, b), d in _as_dict(stages.edit_pairs, ["area", "a", "b"], "distance").items():
        na, nb = nbrs.get((area, a), set()), nbrs.get((area, b), set())
        if na & nb:
            expected[(area, a, b)] = len(na & nb) / len(na | nb)
    _close(_as_dict(stages.variants, ["area", "a", "b"], "context_sim"), expected)


def test_dbscan_and_components(stages):
    nodes = [(a, k) for a, k, _ in _profiles(stages)]
    edges = [(r.area, r.a, r.b) for r in stages.pairs.collect()]
    expected = brute.dbscan(nodes, edges)
    got = {(r.area, r.key): (r.cluster, r.role) for r in stages.clusters.collect()}
    assert got == expected
    tf_edges = [(r.area, r.a, r.b) for r in stages.tfidf_pairs.collect()]
    comp = graph.connected_components(stages.profiles, stages.tfidf_pairs)
    assert {(r.area, r.key): r.component for r in comp.collect()} == brute.components(nodes, tf_edges)


def test_components_long_chain(spark):
    n = 300
    nodes = spark.createDataFrame([("x", f"{i:04d}") for i in range(n)], "area string, key string")
    edges = spark.createDataFrame([("x", f"{i:04d}", f"{i + 1:04d}") for i in range(n - 1)],
                                  "area string, a string, b string")
    got = {r.key: r.component for r in graph.connected_components(nodes, edges).collect()}
    assert set(got.values()) == {"0000"} and len(got) == n


def test_published_families_never_merge(spark):
    # Two families of invented variant spellings placed in one area.
    fam1 = ["3 DE NOVIEMBRE ESC", "3 DE NOVIEMBRE", "3 DE NAVIEMBRE ESC", "TRES DE NOVIEMBRE ESC"]
    fam2 = ["12 DE ABRIL ESC", "ESC 12 DE ABRIL", "12 DE ABRIL", "DOCE DE ABRIL ESC"]
    corpus = spark.createDataFrame([("010101", n, 5) for n in fam1 + fam2],
                                   "area string, name string, occurrences bigint")
    profiles = survey.with_key(survey.group_profiles(survey.group_normalized(
        survey.normalized_with_occurrences(corpus))))
    pairs = setjoin.jaccard_pairs(profiles, 0.5)
    clusters = {r.key: r.cluster for r in graph.dbscan(profiles, pairs).collect()}
    c1 = {clusters[k] for k in clusters if "NOVIEMBRE" in k or "NAVIEMBRE" in k}
    c2 = {clusters[k] for k in clusters if "ABRIL" in k}
    assert not (c1 & c2)


def test_word_pairs_examples(spark):
    words = spark.createDataFrame([("a", "NOVIEMBRE"), ("a", "NAVIEMBRE"), ("a", "AÑO"), ("a", "ANO"),
                                   ("a", "ESC"), ("a", "ECS"), ("b", "NOVIEMBRE")], "area string, word string")
    got = _as_dict(setjoin.edit_distance_pairs(words, 0.34), ["area", "a", "b"], "distance")
    assert abs(got[("a", "NAVIEMBRE", "NOVIEMBRE")] - 1 / 9) < 1e-12
    assert abs(got[("a", "ANO", "AÑO")] - 1 / 3) < 1e-12
    assert not any(k[0] == "b" for k in got)
    edits = _as_dict(setjoin.one_edit_pairs(words), ["area", "a", "b"], "edit")
    assert edits[("a", "ECS", "ESC")] == "transposition"
    assert edits[("a", "ANO", "AÑO")] == "substitution"


def test_plans_do_not_cross_join(stages):
    vectors = setjoin.weighted_vectors(stages.profiles, stages.idf)
    plans = [setjoin.jaccard_pairs(stages.profiles, 0.5), setjoin.cosine_pairs(vectors, 0.5),
             setjoin.edit_distance_pairs(stages.words, 0.34), setjoin.one_edit_pairs(stages.words),
             wordpairs.word_variants(stages.edit_pairs, stages.cooccurrence)]
    for df in plans:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_salted_joins_equal_brute_force(stages):
    """With a tiny salt target every word is split over many buckets; results must not change."""
    profiles = _profiles(stages)
    got = _as_dict(setjoin.jaccard_pairs(stages.profiles, 0.5, salt_target=2), ["area", "a", "b"], "sim")
    _close(got, brute.jaccard_pairs(profiles, 0.5))
    idf = {(r.area, r.word): r.idf for r in stages.idf.collect()}
    vectors = setjoin.weighted_vectors(stages.profiles, stages.idf)
    got = _as_dict(setjoin.cosine_pairs(vectors, 0.5, salt_target=3), ["area", "a", "b"], "sim")
    _close(got, brute.cosine_pairs(profiles, idf, 0.5))
    sets = stages.profiles.select("area", "key", F.col("profile").alias("words"))
    joined = setjoin.jaccard_join(sets, sets.withColumnRenamed("key", "other"), 0.5, "area", "key", "other",
                                  salt_target=2).where("key < other")
    _close(_as_dict(joined, ["area", "key", "other"], "sim"), brute.jaccard_pairs(profiles, 0.5))


def test_edit_distance_join_two_sides(spark, stages):
    words = [(r.area, r.word) for r in stages.words.collect()]
    left = [w for i, w in enumerate(words) if i % 2 == 0] + [("x", "AÑO"), ("x", "ESC")]
    right = [w for i, w in enumerate(words) if i % 3 == 0] + [("x", "ANO"), ("x", "ESC"), ("x", "E")]
    ldf = spark.createDataFrame(left, "area string, word string")
    rdf = spark.createDataFrame(right, "area string, word string")
    got = _as_dict(setjoin.edit_distance_join(ldf, rdf, 0.34, salt_target=2), ["area", "a", "b"], "distance")
    expected = {}
    for area, a in set(left):
        for area2, b in set(right):
            if area != area2:
                continue
            d = brute.levenshtein(a, b) / max(len(a), len(b))
            if d <= 0.34:
                expected[(area, a, b)] = d
    _close(got, expected)


def test_components_leaf_with_two_centres(spark):
    """Shapes where one node is reached through two smaller nodes, and a star of chains."""
    edges = [("x", "c2", "x1"), ("x", "c1", "x1"), ("x", "c2", "y"), ("x", "a5", "z9"), ("x", "a5", "z1"),
             ("x", "b", "z9"), ("x", "q", "r"), ("x", "r", "s"), ("x", "p", "s"), ("x", "m", "n")]
    nodes = sorted({(a, n) for a, u, v in edges for n in (u, v)} | {("x", "lonely")})
    nd = spark.createDataFrame(nodes, "area string, key string")
    ed = spark.createDataFrame(edges, "area string, a string, b string")
    got = {(r.area, r.key): r.component for r in graph.connected_components(nd, ed).collect()}
    assert got == brute.components(nodes, edges)


def test_components_random_graphs(spark):
    import random
    rng = random.Random(7)
    edges, nodes = [], set()
    for a in range(200):
        names = [f"{rng.randint(0, 99):02d}{chr(65 + i)}" for i in range(rng.randint(3, 14))]
        nodes.update((f"a{a}", n) for n in names)
        for _ in range(rng.randint(1, 2 * len(names))):
            u, v = rng.sample(names, 2)
            edges.append((f"a{a}", u, v))
    nodes = sorted(nodes)
    nd = spark.createDataFrame(nodes, "area string, key string")
    ed = spark.createDataFrame(edges, "area string, a string, b string")
    got = {(r.area, r.key): r.component for r in graph.connected_components(nd, ed).collect()}
    assert got == brute.components(nodes, edges)


def test_pairs_and_clusters_are_kept_as_numbers_in_the_order_of_names(stages):
    assert stages.links.dtypes == [("u", "bigint"), ("v", "bigint"), ("sim", "double")]
    assert stages.grouped.dtypes == [("n", "bigint"), ("cluster", "bigint"), ("role", "string")]
    names = {r.n: (r.area or "", r.key.encode()) for r in stages.profiles.collect()}
    assert [names[n] for n in sorted(names)] == sorted(names.values())
    assert all(r.u < r.v for r in stages.links.collect())
