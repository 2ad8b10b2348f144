"""Sources and sinks round-trip through fresh temporary folders."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import normalize_rows
from namefold.operators import survey
from namefold.plans import resolution_jobs
from namefold.sources import tables, text_files


def test_tsv_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="tsv-")
    schema = T.StructType([T.StructField("area", T.StringType()), T.StructField("name", T.StringType()),
                           T.StructField("occurrences", T.LongType())])
    df = spark.createDataFrame([("010101", "ESC SOL", 3), ("170150", None, 1), ("000001", "Ñ \"X\"", 2),
                                ("000002", "A\tB\nC\\tD\\N\r", 4), ("000003", "\\N", 5)], schema)
    for codec in (None, "gzip"):
        path = os.path.join(folder, f"out-{codec}")
        text_files.write_tsv(df, path, compression=codec)
        back = text_files.read_tsv(spark, path, schema)
        assert normalize_rows(back.collect()) == normalize_rows(df.collect())


def test_word_list_and_stage(spark):
    folder = tempfile.mkdtemp(prefix="words-")
    words = spark.createDataFrame([("SOL",), ("PEÑA",), ("SOL ",)], "word string")
    text_files.write_word_list(words, os.path.join(folder, "w"))
    back = text_files.read_word_list(spark, os.path.join(folder, "w"))
    assert sorted(r.word for r in back.collect()) == ["PEÑA", "SOL", "SOL "]
    stored = text_files.save_stage(words, os.path.join(folder, "stage"))
    assert stored.count() == 3


def test_raw_extract(spark):
    folder = tempfile.mkdtemp(prefix="raw-")
    # Made-up extract lines for the test: header, then province, canton, parish, grade, name.
    lines = ["prov\tcant\tparr\tgrado\tnombre", "17\t1\t50\t3\tESC  SOL", "9A\t4-\t117\t2\t\"3 DE NOVIEMBRE\"",
             "1\t1\t1\t1\t#.-"]
    with open(os.path.join(folder, "a.tsv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    fields = {"province": 1, "canton": 2, "parish": 3, "school_name": 5}
    corpus = survey.build_corpus(text_files.read_raw_extract(spark, os.path.join(folder, "a.tsv"), fields))
    got = {(r.area, r.name): r.occurrences for r in corpus.collect()}
    assert got == {("170150", "ESC SOL"): 1, ("0904117", "3 DE NOVIEMBRE"): 1, ("010101", "#.-"): 1}


def test_ordered_report(spark):
    df = spark.createDataFrame([("a", 1), ("b", 3), ("c", 3)], "k string, n long")
    got = [r.k for r in survey.ordered_report(df, [F.col("n").desc(), F.col("k")], limit=2).collect()]
    assert got == ["b", "c"]


def test_edit_distance_function(spark):
    from namefold.functions import text
    text.register_sql_functions(spark)
    got = spark.sql("SELECT edit_distance('NOVIEMBRE', 'NAVIEMBRE') AS a, edit_distance('AÑO', 'ANO') AS b,"
                    " edit_distance('', '') AS c, edit_distance(NULL, 'X') AS d").first()
    assert abs(got.a - 1 / 9) < 1e-12 and abs(got.b - 1 / 3) < 1e-12 and got.c == 0.0 and got.d is None
    df = spark.createDataFrame([("NOVIEMBRE", "NAVIEMBRE")], "a string, b string")
    assert abs(df.select(text.edit_distance("a", "b")).first()[0] - 1 / 9) < 1e-12


def test_command_line_runs_a_job(spark, small_dir):
    from namefold.__main__ import find_job, main
    out = tempfile.mkdtemp(prefix="cli-") + "/out"
    assert find_job("reduction_report").__name__ == "reduction_report"
    main(["reduction_report", small_dir, out])
    assert spark.read.parquet(out).count() == 1


def test_tsv_bad_row_fails_the_load(spark):
    import pytest
    folder = tempfile.mkdtemp(prefix="bad-")
    # Made-up corpus lines for the test; the second has text where a count belongs.
    with open(os.path.join(folder, "corpus.tsv"), "w", encoding="utf-8") as fh:
        fh.write("010101\tESC SOL\t3\n010101\tESC LUNA\tmany\n")
    schema = T.StructType([T.StructField("area", T.StringType()), T.StructField("name", T.StringType()),
                           T.StructField("occurrences", T.IntegerType())])
    with pytest.raises(Exception):
        text_files.read_tsv(spark, os.path.join(folder, "corpus.tsv"), schema).collect()


def test_jobs_share_stored_tables_until_the_input_changes(spark, small_dir, tmp_path):
    base, store = str(tmp_path / "input"), str(tmp_path / "store")
    rows = tables.load(spark, small_dir, "survey_responses")
    rows.where("xxhash64(form_id) % 2 = 0").write.parquet(f"{base}/survey_responses.parquet")
    builds = lambda name: len(list(tmp_path.glob(f"store/*/Stages/{name}/*/_SUCCESS")))
    resolution_jobs.jaccard_profile_pairs(spark, base, store)
    shared = resolution_jobs.minhash_profile_pairs(spark, base, store)
    assert (builds("profiles"), builds("jaccard_pairs")) == (1, 1)
    assert normalize_rows(shared.collect()) == normalize_rows(resolution_jobs.minhash_profile_pairs(spark, base).collect())
    rows.where("xxhash64(form_id) % 2 <> 0").write.mode("append").parquet(f"{base}/survey_responses.parquet")
    pairs = resolution_jobs.jaccard_profile_pairs(spark, base, store)
    assert builds("profiles") == 2
    assert normalize_rows(pairs.collect()) == normalize_rows(resolution_jobs.jaccard_profile_pairs(spark, small_dir).collect())
