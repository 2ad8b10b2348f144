"""Register jobs: build the register, standardize official names, vocabulary and reports.

Each public function takes ``(spark, base_dir)`` and returns a DataFrame. The
``*_SQL`` constants state some of the results in SQL (DuckDB dialect) over the
raw tables, for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namefold.operators import register as reg
from namefold.session import new_run_dir
from namefold.sources import tables
from namefold.sources.text_files import save_stage, write_tsv


def register(spark: SparkSession, base_dir: str, extract: str = "register_extract") -> DataFrame:
    return reg.build_register(tables.load(spark, base_dir, extract))


def official_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return reg.standardize_official(register(spark, base_dir))


def register_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw extract -> stored register table, exported as tab-separated text."""
    run_dir = new_run_dir(spark, "register")
    stored = save_stage(register(spark, base_dir), f"{run_dir}/register")
    write_tsv(stored.select("area", "name", "code"), f"{run_dir}/register_tsv")
    return stored


def official_names_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw extract -> stored register, official names, vocabulary with relevance and word table."""
    run_dir = new_run_dir(spark, "official_names")
    stored_register = save_stage(register(spark, base_dir), f"{run_dir}/register")
    names = save_stage(reg.standardize_official(stored_register), f"{run_dir}/official_names")
    save_stage(reg.word_relevance(reg.word_counts(names)), f"{run_dir}/vocabulary")
    save_stage(reg.name_words(names), f"{run_dir}/name_words")
    return names


def official_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    return reg.standardize_official(register(spark, base_dir), repaired=True)


def official_name_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return reg.name_words(official_names(spark, base_dir))


def official_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reg.word_counts(official_names(spark, base_dir))


def word_relevance(spark: SparkSession, base_dir: str) -> DataFrame:
    return reg.word_relevance(reg.word_counts(official_names(spark, base_dir)))


def punctuation_census(spark: SparkSession, base_dir: str) -> DataFrame:
    return reg.punctuation_census(register(spark, base_dir))


def punctuation_alphabet(spark: SparkSession, base_dir: str) -> DataFrame:
    return reg.punctuation_alphabet(reg.punctuation_census(register(spark, base_dir)))


def sign_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reg.sign_word_counts(register(spark, base_dir))


def numbered_official_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return reg.numbered_names(register(spark, base_dir))


def dotted_official_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return reg.dotted_names(register(spark, base_dir))


def register_code_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reg.code_conflicts(register(spark, base_dir))


def register_name_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    reg_ = register(spark, base_dir)
    return reg.name_collisions(reg.standardize_official(reg_), reg_)


def register_name_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Official codes whose name changed between the two register extracts."""
    later = reg.build_register(tables.load(spark, base_dir, "register_extract_later"))
    return reg.name_history(register(spark, base_dir), later)


# ---------------------------------------------------------------------------
# The same results in plain SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

_REGISTER_CTE = r"""
reg_parts AS (
    SELECT regexp_replace(coalesce(regexp_extract(province, '^\s*([0-9]*)', 1), ''), '^0+', '') AS n1,
           regexp_replace(coalesce(regexp_extract(canton,   '^\s*([0-9]*)', 1), ''), '^0+', '') AS n2,
           regexp_replace(coalesce(regexp_extract(parish,   '^\s*([0-9]*)', 1), ''), '^0+', '') AS n3,
           regexp_replace(regexp_replace(official_name, ' {2,}', ' ', 'g'), '^ | $', '', 'g') AS name,
           regexp_replace(regexp_replace(school_code, ' {2,}', ' ', 'g'), '^ | $', '', 'g') AS code
    FROM register_extract
), reg AS (
    SELECT DISTINCT
           CASE WHEN length(n1) < 2 THEN lpad(n1, 2, '0') ELSE n1 END
        || CASE WHEN length(n2) < 2 THEN lpad(n2, 2, '0') ELSE n2 END
        || CASE WHEN length(n3) < 2 THEN lpad(n3, 2, '0') ELSE n3 END AS area,
           name, code
    FROM reg_parts
)
"""

REGISTER_SQL = "WITH " + _REGISTER_CTE + "SELECT area, name, code FROM reg"

PUNCTUATION_CENSUS_SQL = "WITH " + _REGISTER_CTE + r"""
SELECT sign, count(*)::BIGINT AS occurrences
FROM (SELECT unnest(regexp_extract_all(translate(name, 'ÁÉÍÓÚÜ', 'AEIOUU'), '[^\p{L}\p{Nd} #.°'']')) AS sign FROM reg)
GROUP BY sign
"""

PUNCTUATION_ALPHABET_SQL = "WITH " + _REGISTER_CTE + r"""
SELECT coalesce(string_agg(sign, '' ORDER BY sign), '') AS signs
FROM (SELECT DISTINCT unnest(regexp_extract_all(translate(name, 'ÁÉÍÓÚÜ', 'AEIOUU'), '[^\p{L}\p{Nd} #.°'']')) AS sign FROM reg)
"""

SIGN_WORD_COUNTS_SQL = "WITH " + _REGISTER_CTE + r"""
, words AS (SELECT unnest(string_split_regex(name, '\s+')) AS word FROM reg)
SELECT s.sign, w.word, count(*)::BIGINT AS occurrences
FROM words w JOIN (VALUES ('''') , ('°')) s(sign) ON contains(w.word, s.sign)
WHERE w.word <> ''
GROUP BY s.sign, w.word
"""

NUMBERED_NAMES_SQL = "WITH " + _REGISTER_CTE + r"SELECT DISTINCT name FROM reg WHERE regexp_matches(name, '#\s*[0-9]')"

DOTTED_NAMES_SQL = "WITH " + _REGISTER_CTE + "SELECT DISTINCT name FROM reg WHERE contains(name, '.')"

CODE_CONFLICTS_SQL = "WITH " + _REGISTER_CTE + """
SELECT code, count(*)::BIGINT AS rows, list_sort(list(name)) AS names, count(DISTINCT area)::BIGINT AS areas
FROM reg GROUP BY code HAVING count(*) >= 2
"""
