"""Survey chain: corpus, normalized names, groups, profiles, idf, reports."""

from __future__ import annotations

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck_rows
from namefold.functions import text
from namefold.operators import survey
from namefold.plans import survey_jobs as sj

CASES = [
    (sj.corpus, sj.CORPUS_SQL),
    (sj.normalized_survey_names, sj.NORMALIZED_SURVEY_NAMES_SQL),
    (sj.normalized_name_groups, sj.NORMALIZED_NAME_GROUPS_SQL),
    (sj.normalized_groups_word_weighted, sj.WORD_WEIGHTED_GROUPS_SQL),
    (sj.profiles, sj.PROFILE_GROUPS_SQL),
    (sj.area_profile_stats, sj.AREA_PROFILE_COUNTS_SQL),
    (sj.word_idf, sj.AREA_WORD_IDF_SQL),
    (sj.reduction_report, sj.NAME_REDUCTION_SQL),
    (sj.profile_ranking, sj.TOP_PROFILES_SQL),
    (sj.survey_name_drift, sj.NAME_DRIFT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(query(spark, base), base, sql)


def test_stored_jobs_match(spark, mid_dir):
    assert_same_rows(sj.survey_corpus_build(spark, mid_dir), mid_dir, sj.CORPUS_SQL)
    assert_same_rows(sj.survey_idf_job(spark, mid_dir), mid_dir, sj.AREA_WORD_IDF_SQL)


def test_published_example(spark):
    rows = [("010101", n, k) for n, k in [
        ("12 DE ABRIL ESC", 3), ("12 DE ABRIL ESC.", 2), ("13 DE ABRIL ESC", 1),
        ("2CARLOS CRESPI ESC", 1), ("3 DE NAVIEMBRE ESC", 1), ("3 DE NO VIEMBRE ESC", 1),
        ("3 DE NOVIEMBRE", 1), ("3 DE NOVIEMBRE (ESC)", 9), ("3 DE NOVIEMBRE /ESC", 1),
        ("3 DE NOVIEMBRE ESC", 20)]]
    corpus = spark.createDataFrame(rows, "area string, name string, occurrences bigint")
    named = survey.normalized_with_occurrences(corpus)
    groups = {r.normalized_name: (r.name_count, r.occurrences) for r in survey.group_normalized(named).collect()}
    assert groups["12 DE ABRIL ESC"] == (2, 5)
    assert groups["3 DE NOVIEMBRE ESC"] == (3, 30)
    weighted = {r.normalized_name: (r.name_count, r.occurrences)
                for r in survey.group_normalized_by_words(named).collect()}
    assert weighted["12 DE ABRIL ESC"] == (4, 20)
    assert weighted["3 DE NOVIEMBRE ESC"] == (4, 120)
    profiles = survey.group_profiles(survey.group_normalized(named))
    assert profiles.count() == 7
    idf = {r.word: (r.profile_count, round(r.idf, 6)) for r in survey.word_idf(profiles).collect()}
    assert idf["DE"] == (6, 0.066947)
    assert idf["3"] == (4, 0.243038)
    assert idf["ABRIL"] == (2, 0.544068)
    assert idf["CRESPI"] == (1, 0.845098)
    assert survey.reduction_report(named).first() == Row(raw_names=10, normalized_names=7, profiles=7)
    # Reordered words share a profile; a name without letters or digits is dropped.
    more = corpus.union(spark.createDataFrame([("010101", "ESC 12 DE ABRIL", 1), ("010101", "#.-", 4)],
                                              corpus.schema))
    named2 = survey.normalized_with_occurrences(more)
    assert survey.group_profiles(survey.group_normalized(named2)).count() == 7
    assert named2.count() == 11


def test_area_code_rules(spark):
    df = spark.createDataFrame(
        [("17", " 1", "50"), ("9A", "4-", "117"), (None, "", "x"), ("'07", '"3"', "0099")],
        "p string, c string, q string")
    got = [r.a for r in df.select(text.area_code("p", "c", "q").alias("a")).collect()]
    assert got == ["170150", "0904117", "000000", "070399"]


def test_normalize_is_idempotent(spark, odd_dir):
    named = sj.normalized_survey_names(spark, odd_dir)
    again = named.where(text.normalize_name("normalized_name") != F.col("normalized_name"))
    assert again.count() == 0


def test_occurrences_conserved(spark, odd_dir):
    corpus = sj.corpus(spark, odd_dir)
    total = corpus.agg(F.sum("occurrences")).first()[0]
    _, rows = duck_rows(odd_dir, "SELECT count(*) FROM survey_responses WHERE "
                                 "nullif(trim(regexp_replace(replace(replace(school_name,'\"',''),'''',''), ' +', ' ', 'g'), ' '), '') IS NOT NULL")
    assert total == rows[0][0]
    named_total = sj.named(spark, odd_dir).agg(F.sum("occurrences")).first()[0]
    prof_total = sj.profiles(spark, odd_dir).agg(F.sum("occurrences")).first()[0]
    assert named_total == prof_total


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_approx_counts_within_bound(spark, request, which):
    base = request.getfixturevalue(which)
    approx = {r.area: r for r in sj.approx_reduction_by_area(spark, base).collect()}
    named = sj.named(spark, base)
    exact = named.groupBy("area").agg(
        F.count_distinct("name").alias("r"), F.count_distinct("normalized_name").alias("n"),
        F.count_distinct(text.profile_key(text.word_profile("normalized_name"))).alias("p")).collect()
    assert set(approx) == {r.area for r in exact}
    for r in exact:
        a = approx[r.area]
        for est, real in ((a.raw_names, r.r), (a.normalized_names, r.n), (a.profiles, r.p)):
            assert abs(est - real) <= 0.05 * real


def test_scan_reads_only_needed_columns(spark, mid_dir):
    plan = sj.corpus(spark, mid_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<province:string,canton:string,parish:string,school_name:string>" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    words = sj.profile_ranking(spark, mid_dir)._jdf.queryExecution().executedPlan().toString()
    assert "collected_at" not in words and "received_at" not in words


def test_ranking_comes_in_order(spark, mid_dir):
    got = [(r.area, r.rank) for r in sj.profile_ranking(spark, mid_dir).collect()]
    assert got == sorted(got) and len(got) > 100
