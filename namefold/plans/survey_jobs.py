"""Survey jobs: from the raw extract to the corpus, normalized names, profiles and idf.

Each public function takes ``(spark, base_dir)``, where ``base_dir`` holds the
input tables as Parquet, and returns a DataFrame. Jobs that keep stored
tables write them under a fresh run folder inside the session's shared
checkpoint folder and return the stored result.

The ``*_SQL`` constants state the same results in plain SQL over the raw
tables (DuckDB dialect); the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namefold.operators import survey
from namefold.session import new_run_dir
from namefold.sources import tables
from namefold.sources.text_files import save_stage, write_tsv


def corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    return survey.build_corpus(tables.load(spark, base_dir, "survey_responses"))


def named(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corpus rows that normalize, with occurrences and normalized name."""
    return survey.normalized_with_occurrences(corpus(spark, base_dir))


def groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return survey.group_normalized(named(spark, base_dir))


def profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return survey.group_profiles(groups(spark, base_dir))


def stored_profiles(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Profiles written once as a table, the shared input of the similarity jobs."""
    run_dir = run_dir or new_run_dir(spark, "profiles")
    return save_stage(profiles(spark, base_dir), f"{run_dir}/profiles")


def survey_corpus_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw extract -> stored corpus table, plus a gzip TSV export of it."""
    run_dir = new_run_dir(spark, "survey_corpus")
    stored = save_stage(corpus(spark, base_dir), f"{run_dir}/corpus")
    write_tsv(stored.select("area", "name", "occurrences"), f"{run_dir}/corpus_tsv", compression="gzip")
    return stored


def normalized_survey_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return survey.normalize_names(corpus(spark, base_dir))


def normalized_name_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return groups(spark, base_dir)


def normalized_groups_word_weighted(spark: SparkSession, base_dir: str) -> DataFrame:
    return survey.group_normalized_by_words(named(spark, base_dir))


def profile_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored_profiles(spark, base_dir)


def area_profile_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return survey.area_stats(profiles(spark, base_dir))


def survey_idf_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole survey chain, storing each stage: corpus, normalized names,
    profiles, area words with idf and per-area profile counts."""
    run_dir = new_run_dir(spark, "survey_idf")
    stored_corpus = save_stage(corpus(spark, base_dir), f"{run_dir}/corpus")
    stored_named = save_stage(survey.normalized_with_occurrences(stored_corpus), f"{run_dir}/normalized_names")
    stored_profiles_ = save_stage(survey.group_profiles(survey.group_normalized(stored_named)), f"{run_dir}/profiles")
    stats = save_stage(survey.area_stats(stored_profiles_), f"{run_dir}/area_stats")
    return save_stage(survey.area_idf(survey.area_words(stored_profiles_), stats), f"{run_dir}/area_words")


def word_idf(spark: SparkSession, base_dir: str) -> DataFrame:
    """(area, word, profile_count, idf) without storing the stages."""
    return survey.word_idf(profiles(spark, base_dir))


def reduction_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return survey.reduction_report(named(spark, base_dir))


def approx_reduction_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    return survey.approx_reduction_by_area(named(spark, base_dir))


def profile_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return survey.profile_ranking(profiles(spark, base_dir))


def survey_name_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per area and collection week: forms, new spellings and new word profiles."""
    return survey.name_drift(tables.load(spark, base_dir, "survey_responses"))


# ---------------------------------------------------------------------------
# The same results in plain SQL (DuckDB dialect) over the raw tables, registered as views by name.
# ---------------------------------------------------------------------------

_CORPUS_CTE = r"""
parts AS (
    SELECT replace(replace(province, '"', ''), '''', '') AS p1,
           replace(replace(canton,   '"', ''), '''', '') AS p2,
           replace(replace(parish,   '"', ''), '''', '') AS p3,
           replace(replace(school_name, '"', ''), '''', '') AS raw_name
    FROM survey_responses
), numbers AS (
    SELECT regexp_replace(coalesce(regexp_extract(p1, '^\s*([0-9]*)', 1), ''), '^0+', '') AS n1,
           regexp_replace(coalesce(regexp_extract(p2, '^\s*([0-9]*)', 1), ''), '^0+', '') AS n2,
           regexp_replace(coalesce(regexp_extract(p3, '^\s*([0-9]*)', 1), ''), '^0+', '') AS n3,
           nullif(regexp_replace(regexp_replace(raw_name, ' {2,}', ' ', 'g'), '^ | $', '', 'g'), '') AS name
    FROM parts
), corpus AS (
    SELECT CASE WHEN length(n1) < 2 THEN lpad(n1, 2, '0') ELSE n1 END
        || CASE WHEN length(n2) < 2 THEN lpad(n2, 2, '0') ELSE n2 END
        || CASE WHEN length(n3) < 2 THEN lpad(n3, 2, '0') ELSE n3 END AS area,
           name,
           count(*)::BIGINT AS occurrences
    FROM numbers
    WHERE name IS NOT NULL
    GROUP BY ALL
), named AS (
    SELECT area, name, occurrences,
           nullif(array_to_string(regexp_extract_all(name, '[\p{L}\p{Nd}]+'), ' '), '') AS normalized_name
    FROM corpus
    WHERE nullif(array_to_string(regexp_extract_all(name, '[\p{L}\p{Nd}]+'), ' '), '') IS NOT NULL
), groups AS (
    SELECT area, normalized_name, count(*)::BIGINT AS name_count, sum(occurrences)::BIGINT AS occurrences,
           list_sort(list_distinct(string_split(normalized_name, ' '))) AS profile
    FROM named
    GROUP BY area, normalized_name
), profiles AS (
    SELECT area, profile, count(*)::BIGINT AS normalized_count, sum(name_count)::BIGINT AS name_count,
           sum(occurrences)::BIGINT AS occurrences
    FROM groups
    GROUP BY area, profile
)
"""

CORPUS_SQL = "WITH " + _CORPUS_CTE + "SELECT area, name, occurrences FROM corpus"

NORMALIZED_SURVEY_NAMES_SQL = "WITH " + _CORPUS_CTE + "SELECT area, name, normalized_name FROM named"

NORMALIZED_NAME_GROUPS_SQL = "WITH " + _CORPUS_CTE + "SELECT * FROM groups"

WORD_WEIGHTED_GROUPS_SQL = "WITH " + _CORPUS_CTE + """
SELECT area, normalized_name,
       len(string_split(normalized_name, ' '))::BIGINT AS name_count,
       (sum(occurrences) * len(string_split(normalized_name, ' ')))::BIGINT AS occurrences,
       list_sort(list_distinct(string_split(normalized_name, ' '))) AS profile
FROM named GROUP BY area, normalized_name
"""

PROFILE_GROUPS_SQL = "WITH " + _CORPUS_CTE + "SELECT * FROM profiles"

AREA_PROFILE_COUNTS_SQL = "WITH " + _CORPUS_CTE + "SELECT area, count(*)::BIGINT AS profile_count FROM profiles GROUP BY area"

AREA_WORD_IDF_SQL = "WITH " + _CORPUS_CTE + """
, words AS (
    SELECT area, unnest(profile) AS word FROM profiles
), df AS (
    SELECT area, word, count(*)::BIGINT AS profile_count FROM words GROUP BY area, word
), stats AS (
    SELECT area, count(*) AS n FROM profiles GROUP BY area
)
SELECT df.area, df.word, df.profile_count, log10(stats.n / df.profile_count) AS idf
FROM df JOIN stats USING (area)
"""

NAME_REDUCTION_SQL = "WITH " + _CORPUS_CTE + """
SELECT count(DISTINCT name)::BIGINT AS raw_names,
       count(DISTINCT normalized_name)::BIGINT AS normalized_names,
       count(DISTINCT array_to_string(list_sort(list_distinct(string_split(normalized_name, ' '))), ' '))::BIGINT AS profiles
FROM named
"""

TOP_PROFILES_SQL = "WITH " + _CORPUS_CTE + """
, ranked AS (
    SELECT area, array_to_string(profile, ' ') AS profile_key, occurrences,
           row_number() OVER (PARTITION BY area ORDER BY occurrences DESC, array_to_string(profile, ' ')) AS rank
    FROM profiles
)
SELECT area, rank::INTEGER AS rank, profile_key, occurrences FROM ranked WHERE rank <= 10
"""

NAME_DRIFT_SQL = r"""
WITH parts AS (
    SELECT replace(replace(province, '"', ''), '''', '') AS p1,
           replace(replace(canton,   '"', ''), '''', '') AS p2,
           replace(replace(parish,   '"', ''), '''', '') AS p3,
           nullif(regexp_replace(regexp_replace(replace(replace(school_name, '"', ''), '''', ''), ' {2,}', ' ', 'g'), '^ | $', '', 'g'), '') AS name,
           collected_at
    FROM survey_responses
), numbers AS (
    SELECT regexp_replace(coalesce(regexp_extract(p1, '^\s*([0-9]*)', 1), ''), '^0+', '') AS n1,
           regexp_replace(coalesce(regexp_extract(p2, '^\s*([0-9]*)', 1), ''), '^0+', '') AS n2,
           regexp_replace(coalesce(regexp_extract(p3, '^\s*([0-9]*)', 1), ''), '^0+', '') AS n3,
           name, collected_at
    FROM parts WHERE name IS NOT NULL AND collected_at IS NOT NULL
), rows AS (
    SELECT CASE WHEN length(n1) < 2 THEN lpad(n1, 2, '0') ELSE n1 END
        || CASE WHEN length(n2) < 2 THEN lpad(n2, 2, '0') ELSE n2 END
        || CASE WHEN length(n3) < 2 THEN lpad(n3, 2, '0') ELSE n3 END AS area,
           name, date_trunc('week', collected_at::DATE)::DATE AS week
    FROM numbers
), firsts AS (
    SELECT area, name, min(week) AS week FROM rows GROUP BY area, name
), profiles AS (
    SELECT area, array_to_string(list_sort(list_distinct(regexp_extract_all(name, '[\p{L}\p{Nd}]+'))), ' ') AS key,
           min(week) AS week
    FROM firsts WHERE regexp_matches(name, '[\p{L}\p{Nd}]') GROUP BY ALL
), forms AS (SELECT area, week, count(*) AS forms FROM rows GROUP BY ALL),
new_names AS (SELECT area, week, count(*) AS n FROM firsts GROUP BY ALL),
new_profiles AS (SELECT area, week, count(*) AS n FROM profiles GROUP BY ALL)
SELECT f.area, f.week, f.forms::BIGINT AS forms, coalesce(nn.n, 0)::BIGINT AS new_names,
       coalesce(np.n, 0)::BIGINT AS new_profiles
FROM forms f LEFT JOIN new_names nn USING (area, week) LEFT JOIN new_profiles np USING (area, week)
"""
