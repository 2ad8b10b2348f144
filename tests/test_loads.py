"""Loads that set bad lines apart, and the store of named tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import normalize_rows
from namefold.plans import load_jobs, survey_jobs
from namefold.sources import tables
from namefold.sources.store import NamedStore, Recipe
from namefold.sources.text_files import load_raw_lines, load_tsv, write_tsv


def test_text_keeps_every_character_and_sets_bad_lines_apart(spark, tmp_path):
    """Names made up to look like the marks of the file format."""
    names = ["\\N", "NULL", "007", "a\tb", "x\ny\r", "\\", "\\\\t", "t\\", "\0", " Ñ ", "ß" * 48, "é" * 49]
    rows = [("010101", n, i) for i, n in enumerate(names)] + [("0101017", "SOL", 1), (None, "LUNA", 2)]
    df = spark.createDataFrame(rows, "area string, name string, occurrences long")
    write_tsv(df, str(tmp_path / "text"))
    (tmp_path / "text" / "part-more.txt").write_text("010101\tone field too few\n010101\tSOL\tmany\n\n")
    got = load_tsv(spark, str(tmp_path / "text"), tables.CORPUS, {"area": 6, "name": 48}).collect()
    assert {tuple(r)[:3] for r in got if r.reason in (None, "length")} == set(rows)
    assert {r.name for r in got if r.reason == "length"} == {"é" * 49, "SOL"}
    assert {(r.name, r.line): r.reason for r in got if r.reason not in (None, "length")} == {
        (None, "010101\tone field too few"): "fields", ("SOL", "010101\tSOL\tmany"): "type", (None, ""): "fields"}


def test_corpus_comes_back_from_text(spark, odd_dir):
    got = load_jobs.corpus_text_load(spark, odd_dir)
    assert normalize_rows(got.drop("accepted").collect()) == normalize_rows(survey_jobs.corpus(spark, odd_dir).collect())
    assert got.where(F.col("accepted") != ((F.length("area") <= 6) & (F.length("name") <= 48))).count() == 0
    assert 0 < got.where("accepted").count() < got.count()


def test_raw_lines_with_their_file(spark, tmp_path):
    """Daily files made up for the test: torn lines, a carriage return, and a row that reads like the header."""
    texts = {"01": "a\tb\n1\t2\n1\t2\na\tb\n\t\n7", "02": "a\tb\n x\t\r\n1\t2\t3\n\n", "03": "a\tb\n"}
    for name, text in texts.items():
        (tmp_path / f"source_file={name}").mkdir()
        (tmp_path / f"source_file={name}" / "part.txt").write_text(text, newline="")
    got = sorted(map(tuple, load_raw_lines(spark, str(tmp_path), ["a", "b"]).collect()), key=repr)
    assert got == sorted([("01", "1", "2", None), ("01", "1", "2", None), ("01", "a", "b", None), ("01", None, None, None),
                          ("01", None, None, "7"), ("02", " x", "\r", None), ("02", None, None, "1\t2\t3"), ("02", None, None, "")], key=repr)


def test_store_builds_only_what_changed(spark, tmp_path):
    write = lambda name, n: spark.range(n).write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")
    write("left", 3)
    write("right", 4)
    load = lambda name: spark.read.parquet(f"{tmp_path}/{name}.parquet")
    stop = []

    def both(a, b):
        if stop:
            raise RuntimeError("stopped")
        return a.union(b)

    recipes = {"a": Recipe(("left",), (), lambda x: x.where("id > 0")), "b": Recipe(("right",), (), lambda x: x),
               "all": Recipe((), ("a", "b"), both)}
    store = NamedStore(spark, str(tmp_path / "store"))
    assert store.catalogue() == {}
    assert store.refresh(recipes, str(tmp_path), load) == ["a", "b", "all"]
    assert store.refresh(recipes, str(tmp_path), load) == [] and store.table("all").count() == 6
    write("right", 9)
    stop.append(True)
    with pytest.raises(RuntimeError):
        store.refresh(recipes, str(tmp_path), load)
    assert (store.table("b").count(), store.table("all").count()) == (4, 6)
    stop.clear()
    assert store.refresh(recipes, str(tmp_path), load) == ["all"]
    assert (store.table("b").count(), store.table("all").count()) == (9, 11)


def test_shared_tables(spark, small_dir, tmp_path):
    got = {r.table: r.rows for r in load_jobs.shared_tables_job(spark, small_dir, str(tmp_path)).collect()}
    assert set(got) == set(load_jobs.SHARED_TABLES) and len(got) == 11
    assert got["profiles"] == survey_jobs.profiles(spark, small_dir).count()
