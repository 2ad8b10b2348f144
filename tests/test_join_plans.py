"""Joins of tables that grow with the survey never gather a side on the driver, however small its files look."""

from __future__ import annotations

import pytest

from namefold.operators import graph, readings, repair, resolve, setjoin
from namefold.sources.text_files import save_stage
from namefold.streaming import survey_streams


@pytest.fixture
def stored(spark, tmp_path):
    """Stores rows, since Spark judges only stored tables by their files."""
    return lambda rows, schema: save_stage(spark.createDataFrame(rows, schema), f"{tmp_path}/{abs(hash(schema))}")


@pytest.fixture
def profiles(stored):
    return stored([("010101", ["LUZ", "SOL"], "LUZ SOL", 3), ("010101", ["LUZ", "MAR", "SOL"], "LUZ MAR SOL", 1)],
                  "area string, profile array<string>, key string, occurrences long")


@pytest.fixture
def words(stored):
    return stored([("010101", "ANDINA", 9, False), ("010101", "ANDNA", 1, False)], "area string, word string, freq long, settled boolean")


def broadcasts(df, capsys) -> int:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.count("BroadcastHashJoin")


def test_minhash_pairs(profiles, capsys):
    pairs = setjoin.minhash_pairs(profiles)
    assert broadcasts(pairs, capsys) == 0
    assert [(r.a, r.b) for r in pairs.collect()] == [("LUZ MAR SOL", "LUZ SOL")]


def test_one_edit_pairs(words, capsys):
    pairs = setjoin.one_edit_pairs(words)
    assert broadcasts(pairs, capsys) == 0
    assert [tuple(r) for r in pairs.collect()] == [("010101", "ANDINA", "ANDNA", "indel")]


def test_steps_of_whole_names(stored, words, capsys):
    pairs = stored([("010101", "AND", "INA")], "area string, word string, next string")
    vocabulary = words.unionByName(stored([("010101", "AND", 1, False), ("010101", "INA", 1, False)], "area string, word string, freq int, settled boolean"))
    single, joined = readings.single_word_steps(vocabulary), readings.joined_word_steps(pairs, vocabulary)
    assert broadcasts(single, capsys) == broadcasts(joined, capsys) == 0
    assert [(r.word, r.new) for r in single.collect()] == [("ANDNA", ["ANDINA"])]
    assert [(r.word, r.next, r.new, r.cost) for r in joined.collect()] == [("AND", "INA", ["ANDINA"], 1)]


def test_spelling_correction(stored, words, capsys):
    groups = stored([("010101", "ANDINA", 9), ("010101", "ANDNA", 1)], "area string, normalized_name string, occurrences long")
    variants = stored([("010101", "ANDINA", "ANDNA", 0.2)], "area string, a string, b string, distance double")
    corrected = repair.correct_spelling(groups, stored([("LUZ",)], "word string"), variants, setjoin.one_edit_pairs(words))
    assert broadcasts(corrected, capsys) == 0
    assert {r.normalized_name: r.corrected_name for r in corrected.collect()} == {"ANDINA": "ANDINA", "ANDNA": "ANDINA"}


def test_corrected_profiles(stored, tmp_path, capsys):
    groups = stored([("010101", "ANDINA LUZ", 1, 9), ("010101", "ANDNA LUZ", 1, 1)],
                    "area string, normalized_name string, name_count long, occurrences long")
    corrected = repair.corrected_profiles(groups, stored([("LUZ",)], "word string"), 0.34, f"{tmp_path}/steps")
    assert broadcasts(corrected, capsys) == 0
    assert [(r.profile, r.normalized_count, r.occurrences) for r in corrected.collect()] == [(["ANDINA", "LUZ"], 2, 10)]


def test_finished_days(stored, capsys):
    done = stored([("010101", 1, 5), ("010101", 2, 7)], "area string, day int, forms long")
    new = survey_streams.not_yet_finished(done, stored([("010101", 1, 0)], "area string, day int, batch_id long"))
    assert broadcasts(new, capsys) == 0
    assert [tuple(r) for r in new.collect()] == [("010101", 2, 7)]


def test_medoids_and_mapping(stored, profiles, capsys):
    pairs = stored([("010101", "LUZ MAR SOL", "LUZ SOL", 0.7)], "area string, a string, b string, sim double")
    clusters = graph.dbscan(profiles, pairs, min_pts=2)
    named = stored([("010101", "Luz, Sol", 3, "LUZ SOL")], "area string, name string, occurrences long, normalized_name string")
    medoids = resolve.cluster_medoids(clusters, pairs, profiles, resolve.commonest_spelling(named))
    linked = stored([("010101", "LUZ MAR SOL", "LUZ SOL", "17H1")], "area string, cluster string, medoid string, code string")
    mapping = resolve.name_mapping(named, clusters, linked)
    assert broadcasts(clusters, capsys) == broadcasts(medoids, capsys) == broadcasts(mapping, capsys) == 0
    assert [(r.cluster, r.medoid, r.name, r.occurrences) for r in medoids.collect()] == [("LUZ MAR SOL", "LUZ SOL", "Luz, Sol", 4)]
    assert [(r.name, r.code) for r in mapping.collect()] == [("Luz, Sol", "17H1")]


def test_set_pairs_shuffle_their_sets_once(profiles):
    pairs = setjoin.jaccard_pairs(profiles, 0.5)
    assert [(r.a, r.b) for r in pairs.collect()] == [("LUZ MAR SOL", "LUZ SOL")]
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in plan[plan.index("cell"):]


def test_component_rounds_move_numbers_only(stored, monkeypatch):
    pairs = stored([("010101", "LUZ", "MAR"), ("010101", "MAR", "SOL"), ("020202", "LUZ", "SOL")], "area string, a string, b string")
    nodes = pairs.selectExpr("area", "explode(array(a, b)) as key")
    rounds = []

    def store(df, path):
        if "/round-" in path:
            rounds.append({kind for _, kind in df.dtypes})
        return save_stage(df, path)

    monkeypatch.setattr(graph, "save_stage", store)
    expected = {("010101", "LUZ"): "LUZ", ("010101", "MAR"): "LUZ", ("010101", "SOL"): "LUZ", ("020202", "LUZ"): "LUZ", ("020202", "SOL"): "LUZ"}
    assert {(r.area, r.key): r.component for r in graph.connected_components(nodes, pairs).collect()} == expected
    assert {(r.area, r.key): r.cluster for r in graph.dbscan(nodes, pairs, min_pts=2).collect()} == expected
    assert rounds and all(kinds == {"bigint"} for kinds in rounds)
