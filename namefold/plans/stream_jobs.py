"""Incremental jobs over the survey extract: streams and per-file merges.

Each function runs its job to completion over the extract table in
``base_dir`` (every file available now), with fresh store and checkpoint
folders under the session's shared checkpoint folder, and returns the stored
result. Deployed, the same library functions are pointed at the landing
folder of the daily extract files and at long-lived store and checkpoint
folders, and re-run (or scheduled) as files arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namefold.session import new_run_dir
from namefold.sources import tables
from namefold.streaming import incremental, survey_streams


def survey_stream_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    run = new_run_dir(spark, "survey_stream_corpus")
    return survey_streams.stream_corpus(spark, tables.stream_pattern(base_dir, "survey_responses"),
                                        f"{run}/corpus", f"{run}/checkpoint")


def stream_new_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_new_spellings")
    return survey_streams.stream_new_spellings(spark, tables.stream_pattern(base_dir, "survey_responses"),
                                               f"{run}/spellings", f"{run}/checkpoint")


def daily_collection_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    run = new_run_dir(spark, "daily_collection_counts")
    return survey_streams.stream_daily_counts(spark, tables.stream_pattern(base_dir, "survey_responses"),
                                              f"{run}/daily", f"{run}/checkpoint")


def corpus_incremental_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge every extract file of the table into a stored corpus."""
    run = new_run_dir(spark, "corpus_merge")
    raw = tables.load(spark, base_dir, "survey_responses")
    return incremental.merge_new_files(raw, f"{run}/store")
