"""Lexicons, unknown words, constraint audits and row validation."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from conftest import assert_same_rows
from namefold.operators import lexicon as lx
from namefold.plans import audit_jobs as aj
from namefold.plans import lexicon_jobs as lj

CASES = [
    (lj.reduced_dictionary, lj.REDUCED_DICTIONARY_SQL),
    (aj.corpus_constraint_audit, aj.CORPUS_AUDIT_SQL),
    (aj.exported_corpus_audit, aj.CORPUS_AUDIT_SQL),
    (aj.register_constraint_audit, aj.REGISTER_AUDIT_SQL),
    (aj.lexicon_constraint_audit, aj.LEXICON_AUDIT_SQL),
    (aj.survey_row_validation, aj.ROW_VALIDATION_SQL),
    (aj.area_code_census, aj.AREA_CODE_CENSUS_SQL),
    (aj.repeated_survey_rows, aj.REPEATED_ROWS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(query(spark, base), base, sql)


def test_unknown_word_example(spark):
    names = ["GRAL. PEDRO ZUMBA", "GRAL INTI RAYMI", "RAYMI INTI #2", "ESCUELA PUCA PUCA", "PEDAG. SOL", "PEDAG ÑAN"]
    rows = [(n, i + 1, w) for n in names for i, w in enumerate(n.split(" "))]
    words = spark.createDataFrame(rows, "name string, position bigint, word string")
    dictionary = spark.createDataFrame([("ESCUELA",), ("SOL",)], "word string")
    people = spark.createDataFrame([("PEDRO",)], "word string")
    known = lx.known_words(dictionary, people)
    unknown = lx.unknown_words(words, known)
    assert sorted(r.word for r in unknown.collect()) == ["GRAL", "INTI", "PEDAG", "PUCA", "RAYMI", "ZUMBA", "ÑAN"]
    abbreviations = lx.undotted_abbreviations(unknown, words)
    assert [r.word for r in abbreviations.collect()] == ["GRAL"]
    groups = lx.unknown_word_groups(lx.unknown_words_by_name(lx.suspect_words(words, unknown, abbreviations)))
    got = {tuple(r.words): list(r.names) for r in groups.collect()}
    assert got == {
        ("INTI", "RAYMI"): ["GRAL INTI RAYMI", "RAYMI INTI #2"],
        ("PEDAG", "ÑAN"): ["PEDAG ÑAN"],
        ("PUCA", "PUCA"): ["ESCUELA PUCA PUCA"],
    }


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_lexicon_jobs_equal_plain_sets(spark, request, which):
    base = request.getfixturevalue(which)
    words = [tuple(r) for r in lj.official_jobs.official_name_words(spark, base).collect()]
    one = lambda job: {r[0] for r in job(spark, base).collect()}
    known = one(lj.reduced_dictionary) | {w for w in one(lj.personal_names) if w is not None}
    assert one(lj.known_words) == known
    unknown = {w for _, _, w in words if re.fullmatch("[A-ZÑ]+", w)} - known
    assert one(lj.unknown_words) == unknown
    vocabulary = {w for _, _, w in words}
    short = {w for w in unknown if f"{w}." in vocabulary and len(w) < 5}
    assert one(lj.undotted_abbreviations) == short
    suspects = [(n, i, w) for n, i, w in words if w in unknown - short]
    assert sorted(tuple(r) for r in lj.suspect_word_occurrences(spark, base).collect()) == sorted(suspects)
    by_name, groups = defaultdict(list), defaultdict(list)
    for name, _, word in suspects:
        by_name[name].append(word)
    for name, own in by_name.items():
        groups[tuple(sorted(own))].append(name)
    report = {tuple(r.words): list(r.names) for r in lj.unknown_words_report(spark, base).collect()}
    assert report == {k: sorted(v) for k, v in groups.items() if len(k) > 1}
    table = [(r.abbreviation, r.expansion) for r in lj.tables.load(spark, base, "abbreviations").collect()]
    full = {(w, w) for w in vocabulary if w} | {(e, w) for w in vocabulary if w for a, e in table if a in (w, f"{w}.")}
    assert {tuple(r) for r in lj.abbreviation_expansion(spark, base).collect()} == full


def test_abbreviations_match_with_or_without_their_dot(spark):
    words = spark.createDataFrame([("DR.",), ("GRAL",), ("U.E.",), (".",)], "word string")
    mapping = spark.createDataFrame([("DR", "DOCTOR"), ("GRAL.", "GENERAL"), ("U.E", "UNIDAD EDUCATIVA")], "abbreviation string, expansion string")
    got = {tuple(r) for r in lx.expand_abbreviations(words, mapping).collect()}
    assert got == {(w, w) for w in ("DR.", "GRAL", "U.E.", ".")} | {
        ("DOCTOR", "DR."), ("GENERAL", "GRAL"), ("UNIDAD EDUCATIVA", "U.E.")}
