"""Loads from text files, and the store of tables that the other jobs share."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namefold.functions import text
from namefold.operators import lexicon, register, survey
from namefold.plans import lexicon_jobs, survey_jobs
from namefold.session import checkpoint_root, new_run_dir
from namefold.sources import tables
from namefold.sources.store import NamedStore, Recipe
from namefold.sources.text_files import load_raw_lines, load_tsv, read_word_list, save_stage, write_tsv, write_word_list

#: The tables that several jobs read, each after those that it is made from.
SHARED_TABLES = {
    "survey_names": Recipe(("survey_responses",), (), lambda raw: survey.normalized_with_occurrences(survey.build_corpus(raw))),
    "normalized_names": Recipe((), ("survey_names",), survey.group_normalized),
    "profiles": Recipe((), ("normalized_names",), survey.group_profiles),
    "area_stats": Recipe((), ("profiles",), survey.area_stats),
    "area_words": Recipe((), ("profiles", "area_stats"), lambda profiles, stats: survey.area_idf(survey.area_words(profiles), stats)),
    "register": Recipe(("register_extract",), (), register.build_register),
    "official_names": Recipe((), ("register",), register.standardize_official),
    "vocabulary": Recipe((), ("official_names",), lambda names: register.word_relevance(register.word_counts(names))),
    "name_words": Recipe((), ("official_names",), register.name_words),
    "dictionary": Recipe(("dictionary_words",), (), lexicon.reduce_dictionary),
    "personal_names": Recipe(("personal_names",), (), lambda words: words.select("word").distinct()),
}


def shared_store(spark: SparkSession, base_dir: str, store: str | None = None) -> NamedStore:
    """The store of the tables made from ``base_dir``; by default a fixed folder beside the stored stages."""
    own = spark.range(1).select(F.sha2(F.lit(base_dir.rstrip("/")), 256)).first()[0][:16]
    return NamedStore(spark, store or f"{checkpoint_root(spark)}/shared_tables/{own}")


def shared_table(spark: SparkSession, base_dir: str, name: str, store: str | None = None) -> DataFrame:
    """One shared table, up to date; others are built only if it is made from them."""
    needed = {name}
    for other in reversed(SHARED_TABLES):
        if other in needed:
            needed.update(SHARED_TABLES[other].named)
    shared = shared_store(spark, base_dir, store)
    shared.refresh({n: r for n, r in SHARED_TABLES.items() if n in needed}, base_dir, lambda raw: tables.load(spark, base_dir, raw))
    return shared.table(name)


def shared_tables_job(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """(table, rows): bring the shared tables up to date and count what is stored.

    Tables whose input is unchanged are not built again."""
    shared = shared_store(spark, base_dir, store)
    shared.refresh(SHARED_TABLES, base_dir, lambda name: tables.load(spark, base_dir, name))
    versions = shared.catalogue()
    counts = [shared.table(name, versions[name]).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
              for name in SHARED_TABLES]
    return reduce(DataFrame.unionByName, counts)


MAX_AREA, MAX_NAME = 6, 48


def corpus_text_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """(area, name, occurrences, accepted): export the corpus as text and load it into the survey table.

    The run folder keeps ``survey_names`` (rows within the limits), ``rejected`` (the others, with
    the reason) and both word lists, which also pass through text files."""
    folder = new_run_dir(spark, "text_load")
    for name, words in (("dictionary", lexicon_jobs.reduced_dictionary), ("personal_names", lexicon_jobs.personal_names)):
        write_word_list(words(spark, base_dir), f"{folder}/text/{name}")
        save_stage(read_word_list(spark, f"{folder}/text/{name}"), f"{folder}/{name}")
    write_tsv(survey_jobs.corpus(spark, base_dir).select("area", "name", "occurrences"), f"{folder}/text/corpus")
    loaded = load_tsv(spark, f"{folder}/text/corpus", tables.CORPUS, {"area": MAX_AREA, "name": MAX_NAME})
    corpus = save_stage(loaded, f"{folder}/loaded")
    save_stage(corpus.where("reason is null").select("area", "name", "occurrences"), f"{folder}/survey_names")
    save_stage(corpus.where("reason is not null"), f"{folder}/rejected")
    return corpus.select("area", "name", "occurrences", F.col("reason").isNull().alias("accepted"))


RAW_FIELDS = ["province", "canton", "parish", "grade", "school_name"]


def load_raw_survey(spark: SparkSession, path: str) -> DataFrame:
    """(source_file, area, name, broken_line): load the survey from its raw daily text files in ``path``.

    The run folder keeps ``quarantine`` (broken lines with their file) and ``corpus``, the
    counted names of all other lines."""
    folder = new_run_dir(spark, "raw_load")
    rows = save_stage(load_raw_lines(spark, path, RAW_FIELDS), f"{folder}/rows")
    whole = F.col("broken_line").isNull()
    save_stage(rows.where(~whole).select("source_file", "broken_line"), f"{folder}/quarantine")
    save_stage(survey.build_corpus(rows.where(whole)), f"{folder}/corpus")
    return rows.select("source_file", F.when(whole, text.area_code("province", "canton", "parish")).alias("area"),
                       text.clean_survey_name("school_name").alias("name"), "broken_line")
