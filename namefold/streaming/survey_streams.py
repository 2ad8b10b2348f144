"""Structured Streaming jobs over survey extract files as they arrive.

Every job reads the extract folder as a file stream with the declared
schema, keeps its progress in a checkpoint folder, and upserts each
micro-batch into a :class:`SnapshotTable` keyed by the batch id. Restarting
from the same checkpoint resumes after the last committed batch; a batch
that was running when the job stopped is replayed and overwrites its own
snapshot, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namefold.functions import text
from namefold.operators.setjoin import shuffled
from namefold.session import file_system
from namefold.sources.tables import SURVEY_RESPONSES
from namefold.streaming.snapshots import SnapshotTable

LATE_LIMIT_DAYS = 30
# Every batch has fixed costs, so small files that wait together are taken in one batch up to this size.
BATCH_BYTES = 1 << 30

CORPUS_SCHEMA = "area string, name string, occurrences bigint"
SPELLINGS_SCHEMA = "area string, name string, first_received_at timestamp, first_form_id bigint, responses bigint"
DAILY_SCHEMA = "area string, day date, forms bigint, dropped bigint"


def _current(spark: SparkSession, table: SnapshotTable, schema: str) -> DataFrame:
    """The table's newest content, or an empty table when no batch was committed yet."""
    current = table.read()
    return current if current is not None else spark.createDataFrame([], schema)


def read_extracts(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The survey extract files under ``source`` (a folder or glob) as a stream.

    A batch takes the waiting files up to ``BATCH_BYTES``, or ``files_per_batch`` of them if that is given."""
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(SURVEY_RESPONSES).option(*limit).parquet(source)


def _keyed(rows: DataFrame) -> DataFrame:
    return rows.select(
        text.area_code("province", "canton", "parish").alias("area"),
        text.clean_survey_name("school_name").alias("name"),
        "form_id", "received_at", "collected_at")


def corpus_table(spark: SparkSession, store: str) -> SnapshotTable:
    """The stored corpus: occurrences summed per (area, name)."""
    return SnapshotTable(spark, store, ["area", "name"],
                         lambda: [F.sum("occurrences").cast("bigint").alias("occurrences")])


def spellings_table(spark: SparkSession, store: str) -> SnapshotTable:
    """First sighting and count per (area, name): earliest (time, form) kept, responses summed."""
    def merge():
        first = F.min(F.struct("first_received_at", "first_form_id"))
        return [first["first_received_at"].alias("first_received_at"),
                first["first_form_id"].alias("first_form_id"),
                F.sum("responses").cast("bigint").alias("responses")]
    return SnapshotTable(spark, store, ["area", "name"], merge)


def daily_table(spark: SparkSession, store: str) -> SnapshotTable:
    """Forms and late rows summed per (area, collection day)."""
    return SnapshotTable(spark, store, ["area", "day"],
                         lambda: [F.sum("forms").cast("bigint").alias("forms"),
                                  F.sum("dropped").cast("bigint").alias("dropped")])


def corpus_counts(batch: DataFrame) -> DataFrame:
    """One batch of raw rows -> (area, name, occurrences)."""
    rows = _keyed(batch).where(F.col("name").isNotNull())
    return rows.groupBy("area", "name").agg(F.count(F.lit(1)).alias("occurrences"))


def spelling_firsts(batch: DataFrame) -> DataFrame:
    """One batch -> (area, name, first_received_at, first_form_id, responses)."""
    rows = _keyed(batch).where(F.col("name").isNotNull())
    first = F.min(F.struct("received_at", "form_id"))
    return rows.groupBy("area", "name").agg(
        first["received_at"].alias("first_received_at"),
        first["form_id"].alias("first_form_id"),
        F.count(F.lit(1)).alias("responses"))


def daily_counts(batch: DataFrame, late_days: int = LATE_LIMIT_DAYS) -> DataFrame:
    """One batch -> (area, day, forms, dropped). A row is late when it arrives
    more than ``late_days`` days after the end of its collection day (UTC)."""
    rows = _keyed(batch).where(F.col("collected_at").isNotNull())
    # Calendar days in UTC from epoch seconds, whatever the session time zone.
    day_number = F.floor(F.unix_micros("collected_at") / F.lit(86_400_000_000))
    deadline_micros = (day_number + 1 + late_days) * F.lit(86_400_000_000)
    late = F.unix_micros("received_at") > deadline_micros
    return (rows.select("area", F.date_from_unix_date(day_number.cast("int")).alias("day"), late.alias("late"))
            .groupBy("area", "day")
            .agg(F.count_if(~F.col("late")).alias("forms"), F.count_if(F.col("late")).alias("dropped")))


def not_yet_finished(done: DataFrame, finished: DataFrame) -> DataFrame:
    """The rows of ``done`` whose (area, day) is not among the ``finished`` ones.

    All finished days are compared in every batch, so they are kept off the driver."""
    return done.join(shuffled(finished.select("area", "day")), ["area", "day"], "left_anti")


def _run(stream: DataFrame, table: SnapshotTable, to_rows, checkpoint: str, after_batch=None):
    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.upsert(to_rows(batch), batch_id)
        if after_batch is not None:
            after_batch(batch, batch_id)

    query = (stream.writeStream.foreachBatch(upsert)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return table


def stream_corpus(spark: SparkSession, source: str, store: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep the counted corpus up to date from arriving extract files; returns the current corpus."""
    table = _run(read_extracts(spark, source, files_per_batch), corpus_table(spark, store), corpus_counts, checkpoint)
    return _current(spark, table, CORPUS_SCHEMA)


def stream_new_spellings(spark: SparkSession, source: str, store: str, checkpoint: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Record when each spelling was first seen per area and how often; returns the current table."""
    table = _run(read_extracts(spark, source, files_per_batch), spellings_table(spark, store),
                 spelling_firsts, checkpoint)
    return _current(spark, table, SPELLINGS_SCHEMA)


def stream_daily_counts(spark: SparkSession, source: str, store: str, checkpoint: str,
                        files_per_batch: int | None = None, late_days: int = LATE_LIMIT_DAYS) -> DataFrame:
    """Daily forms per area and collection day, late rows counted apart.

    After each batch, days whose deadline (end of day + ``late_days``) is
    before the newest arrival seen so far can gain no more counted forms;
    they are appended to ``store``/finished under the batch id (a replayed
    batch rewrites its own part). Returns the current counts of every day."""
    table = daily_table(spark, f"{store}/counts")
    finished_root = f"{store}/finished"

    def append_finished(batch: DataFrame, batch_id: int) -> None:
        newest = batch.agg(F.max("received_at")).first()[0]
        current = table.read(batch_id)
        if newest is None or current is None:
            return
        cutoff = (F.unix_date("day") + 1 + late_days).cast("long") * F.lit(86_400_000_000)
        done = current.where(cutoff < F.unix_micros(F.lit(newest)))
        fs, root = file_system(spark, finished_root)
        if fs.exists(root):
            done = not_yet_finished(done, spark.read.parquet(finished_root).where(F.col("batch_id") < batch_id))
        done.select("area", "day", "forms").write.mode("overwrite").parquet(f"{finished_root}/batch_id={batch_id}")

    _run(read_extracts(spark, source, files_per_batch), table,
         lambda b: daily_counts(b, late_days), checkpoint, after_batch=append_finished)
    return _current(spark, table, DAILY_SCHEMA)
