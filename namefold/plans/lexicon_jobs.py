"""Lexicon jobs: reduced dictionary, known and unknown words, and the unknown-word report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namefold.operators import lexicon as lx
from namefold.operators import register as reg
from namefold.plans import official_jobs
from namefold.session import new_run_dir
from namefold.sources import tables
from namefold.sources.text_files import save_stage, write_word_list


def reduced_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    return lx.reduce_dictionary(tables.load(spark, base_dir, "dictionary_words"))


def personal_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.load(spark, base_dir, "personal_names").select("word")


def known(spark: SparkSession, base_dir: str) -> DataFrame:
    return lx.known_words(reduced_dictionary(spark, base_dir), personal_names(spark, base_dir))


def dictionary_reduction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reduce the dictionary and write it as a one-word-per-line file."""
    run_dir = new_run_dir(spark, "dictionary")
    stored = save_stage(reduced_dictionary(spark, base_dir), f"{run_dir}/reduced")
    write_word_list(stored, f"{run_dir}/reduced_txt")
    return stored


def known_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return known(spark, base_dir)


def _name_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return official_jobs.official_name_words(spark, base_dir)


def unknown_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return lx.unknown_words(_name_words(spark, base_dir), known(spark, base_dir))


def _suspects(spark: SparkSession, base_dir: str, name_words: DataFrame | None = None) -> DataFrame:
    words = name_words if name_words is not None else _name_words(spark, base_dir)
    unknown = lx.unknown_words(words, known(spark, base_dir))
    abbreviations = lx.undotted_abbreviations(unknown, words)
    return lx.suspect_words(words, unknown, abbreviations)


def undotted_abbreviations(spark: SparkSession, base_dir: str) -> DataFrame:
    words = _name_words(spark, base_dir)
    return lx.undotted_abbreviations(lx.unknown_words(words, known(spark, base_dir)), words)


def suspect_word_occurrences(spark: SparkSession, base_dir: str) -> DataFrame:
    return _suspects(spark, base_dir)


def unknown_words_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    return lx.unknown_words_by_name(_suspects(spark, base_dir))


def unknown_words_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load both lexicons and the word table, group names by their unknown
    words, and write the report ordered by the word lists."""
    run_dir = new_run_dir(spark, "unknown_words_report")
    words = save_stage(_name_words(spark, base_dir), f"{run_dir}/name_words")
    report = lx.unknown_word_groups(lx.unknown_words_by_name(_suspects(spark, base_dir, words)))
    report.orderBy("words").write.mode("overwrite").parquet(f"{run_dir}/report")
    return spark.read.parquet(f"{run_dir}/report").orderBy("words")


def abbreviation_expansion(spark: SparkSession, base_dir: str) -> DataFrame:
    vocabulary = reg.word_counts(official_jobs.official_names(spark, base_dir))
    return lx.expand_abbreviations(vocabulary, tables.load(spark, base_dir, "abbreviations"))


# ---------------------------------------------------------------------------
# The reduced dictionary in plain SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

REDUCED_DICTIONARY_SQL = """
SELECT DISTINCT translate(upper(word), 'ÁÉÈÍÓÚÜ', 'AEEIOUU') AS word FROM dictionary_words WHERE word IS NOT NULL
"""
