"""Batch merge of newly delivered extract files into the stored corpus.

The store keeps the corpus and the list of extract files it already holds,
both as merge-on-read tables (see :mod:`namefold.streaming.snapshots`). A run
merges only files not listed yet: their rows are counted per (area, name) and
added as one new layer of the corpus, and the file list grows by the same
version. Merging a file twice therefore changes nothing, and a run stopped
half way is finished under the same version. All pending files are merged by
one Spark job; since counts add, this equals merging them one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namefold.operators import survey
from namefold.streaming.snapshots import SnapshotTable


def _files_table(spark: SparkSession, store: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{store}/files", ["source_file"], lambda: [F.min("merged_in").alias("merged_in")])


def _corpus_table(spark: SparkSession, store: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{store}/corpus", ["area", "name"],
                         lambda: [F.sum("occurrences").cast("bigint").alias("occurrences")])


def merge_new_files(raw: DataFrame, store: str) -> DataFrame:
    """Merge the rows of extract files not merged before; return the stored corpus.

    The list of files to merge is stored first. If a run stops, the next one
    finishes exactly that list and then takes the files that arrived since."""
    spark = raw.sparkSession
    files, corpus = _files_table(spark, store), _corpus_table(spark, store)
    while True:
        done_version = files.latest()
        version = 0 if done_version is None else done_version + 1
        staged = SnapshotTable(spark, f"{store}/pending-{version:012d}", ["source_file"],
                               lambda: [F.min("merged_in").alias("merged_in")])
        unfinished = staged.latest() is not None
        if not unfinished:
            pending = raw.select("source_file").distinct()
            if done_version is not None:
                pending = pending.join(files.read(done_version).select("source_file"), "source_file", "left_anti")
            if pending.isEmpty():
                stored = corpus.read()
                return survey.build_corpus(raw.limit(0)) if stored is None else stored
            staged.upsert(pending.withColumn("merged_in", F.lit(version)), 0)
        listed = staged.read()
        new_rows = raw.join(listed.select("source_file"), "source_file", "left_semi")
        corpus.upsert(survey.build_corpus(new_rows), version)
        files.upsert(listed, version)
        if not unfinished:
            return corpus.read(version)
