"""Audit jobs: constraint checks of the corpus, register and lexicons, row validation, area census."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namefold.operators import audit, survey
from namefold.plans import lexicon_jobs, official_jobs, survey_jobs
from namefold.session import new_run_dir
from namefold.sources import tables
from namefold.sources.text_files import read_tsv, save_stage, write_tsv


def corpus_constraint_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.corpus_audit(survey_jobs.corpus(spark, base_dir))


def exported_corpus_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the corpus as tab-separated text, load the files and check what was loaded."""
    path = f"{new_run_dir(spark, 'corpus_export')}/corpus_tsv"
    write_tsv(survey_jobs.corpus(spark, base_dir).select(tables.CORPUS.names), path, compression="gzip")
    return audit.corpus_audit(read_tsv(spark, path, tables.CORPUS))


def register_constraint_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.register_audit(official_jobs.register(spark, base_dir))


def lexicon_constraint_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    dictionary = audit.lexicon_audit(lexicon_jobs.reduced_dictionary(spark, base_dir), "dictionary")
    names = audit.lexicon_audit(lexicon_jobs.personal_names(spark, base_dir), "personal_names")
    return dictionary.unionByName(names)


def survey_row_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write failing rows with their reasons to a quarantine table, build the
    corpus from the passing rows, and report the number of rows per rule.

    The summary is read from the quarantine table, which holds every failing
    row, so the raw extract is scanned once for each stored output."""
    run_dir = new_run_dir(spark, "survey_validation")
    flagged = audit.validation_reasons(tables.load(spark, base_dir, "survey_responses"))
    quarantine = save_stage(flagged.where("size(reasons) > 0"), f"{run_dir}/quarantine")
    passing = flagged.where("size(reasons) = 0").drop("area", "name", "reasons")
    save_stage(survey.build_corpus(passing), f"{run_dir}/corpus")
    return audit.validation_summary(quarantine)


def area_code_census(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.area_code_census(tables.load(spark, base_dir, "survey_responses"),
                                  tables.load(spark, base_dir, "area_neighbors"))


def repeated_survey_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.repeated_rows(tables.load(spark, base_dir, "survey_responses"))


# ---------------------------------------------------------------------------
# The same results in plain SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

CORPUS_AUDIT_SQL = "WITH " + survey_jobs._CORPUS_CTE + """
SELECT * FROM (VALUES
  ('not_null', 'area', (SELECT count(*) FROM corpus WHERE area IS NULL)),
  ('not_null', 'name', (SELECT count(*) FROM corpus WHERE name IS NULL)),
  ('not_null', 'occurrences', (SELECT count(*) FROM corpus WHERE occurrences IS NULL)),
  ('max_length', 'area', (SELECT count(*) FROM corpus WHERE length(area) > 6)),
  ('max_length', 'name', (SELECT count(*) FROM corpus WHERE length(name) > 48)),
  ('unique', 'area,name', (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT area, name FROM corpus)) FROM corpus))
) t(rule, columns, violations)
"""

REGISTER_AUDIT_SQL = "WITH " + official_jobs._REGISTER_CTE + """
SELECT rule, columns, violations::BIGINT AS violations FROM (VALUES
  ('not_null', 'area', (SELECT count(*) FROM reg WHERE area IS NULL)),
  ('not_null', 'name', (SELECT count(*) FROM reg WHERE name IS NULL)),
  ('not_null', 'code', (SELECT count(*) FROM reg WHERE code IS NULL)),
  ('max_length', 'area', (SELECT count(*) FROM reg WHERE length(area) > 6)),
  ('max_length', 'name', (SELECT count(*) FROM reg WHERE length(name) > 48)),
  ('max_length', 'code', (SELECT count(*) FROM reg WHERE length(code) > 5)),
  ('unique', 'code', (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT code FROM reg)) FROM reg))
) t(rule, columns, violations)
"""

LEXICON_AUDIT_SQL = """
WITH reduced AS (
    SELECT DISTINCT translate(upper(word), 'ÁÉÈÍÓÚÜ', 'AEEIOUU') AS word FROM dictionary_words WHERE word IS NOT NULL
)
SELECT lexicon, rule, violations::BIGINT AS violations FROM (VALUES
  ('dictionary', 'not_null', (SELECT count(*) FROM reduced WHERE word IS NULL)),
  ('dictionary', 'max_length', (SELECT count(*) FROM reduced WHERE length(word) > 48)),
  ('dictionary', 'unique', (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT word FROM reduced)) FROM reduced)),
  ('personal_names', 'not_null', (SELECT count(*) FROM personal_names WHERE word IS NULL)),
  ('personal_names', 'max_length', (SELECT count(*) FROM personal_names WHERE length(word) > 48)),
  ('personal_names', 'unique', (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT word FROM personal_names)) FROM personal_names))
) t(lexicon, rule, violations)
"""

_ROW_CTE = r"""
parts AS (
    SELECT replace(replace(province, '"', ''), '''', '') AS p1,
           replace(replace(canton,   '"', ''), '''', '') AS p2,
           replace(replace(parish,   '"', ''), '''', '') AS p3,
           nullif(regexp_replace(regexp_replace(replace(replace(school_name, '"', ''), '''', ''), ' {2,}', ' ', 'g'), '^ | $', '', 'g'), '') AS name
    FROM survey_responses
), nums AS (
    SELECT *,
           regexp_replace(coalesce(regexp_extract(p1, '^\s*([0-9]*)', 1), ''), '^0+', '') AS n1,
           regexp_replace(coalesce(regexp_extract(p2, '^\s*([0-9]*)', 1), ''), '^0+', '') AS n2,
           regexp_replace(coalesce(regexp_extract(p3, '^\s*([0-9]*)', 1), ''), '^0+', '') AS n3
    FROM parts
), rows AS (
    SELECT *,
           CASE WHEN length(n1) < 2 THEN lpad(n1, 2, '0') ELSE n1 END
        || CASE WHEN length(n2) < 2 THEN lpad(n2, 2, '0') ELSE n2 END
        || CASE WHEN length(n3) < 2 THEN lpad(n3, 2, '0') ELSE n3 END AS area
    FROM nums
)
"""

ROW_VALIDATION_SQL = "WITH " + _ROW_CTE + r"""
SELECT * FROM (VALUES
  ('missing_name', (SELECT count(*) FROM rows WHERE name IS NULL OR NOT regexp_matches(name, '[\p{L}\p{Nd}]'))),
  ('bad_area', (SELECT count(*) FROM rows WHERE length(area) <> 6
        OR NOT coalesce(regexp_full_match(trim(p1, ' '), '[0-9]{1,2}'), false)
        OR NOT coalesce(regexp_full_match(trim(p2, ' '), '[0-9]{1,2}'), false)
        OR NOT coalesce(regexp_full_match(trim(p3, ' '), '[0-9]{1,2}'), false))),
  ('long_name', (SELECT count(*) FROM rows WHERE length(name) > 48))
) t(reason, rows)
"""

AREA_CODE_CENSUS_SQL = "WITH " + _ROW_CTE + """
, codes AS (SELECT area AS code FROM area_neighbors UNION SELECT neighbor FROM area_neighbors)
SELECT area, count(*)::BIGINT AS responses, length(area) = 6 AS well_formed,
       bool_or(code IS NOT NULL) AS known
FROM rows LEFT JOIN codes ON rows.area = codes.code
GROUP BY area
"""

REPEATED_ROWS_SQL = """
WITH identical AS (
    SELECT source_file, count(*) AS n FROM survey_responses
    GROUP BY form_id, province, canton, parish, grade, school_name, collected_at, received_at, source_file
)
SELECT source_file, sum(n)::BIGINT AS rows, sum(n - 1)::BIGINT AS repeated_rows FROM identical GROUP BY source_file
"""
