"""Text-file sources and sinks: typed TSV, word lists, stored stages.

Line files are tab-separated, headerless and positional. Reads use an
explicit schema and fail on a malformed row; writes go through Spark's
text writer so they are split over tasks and may be compressed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_tsv(spark: SparkSession, path: str, schema: T.StructType, header: bool = False) -> DataFrame:
    """Load a headerless typed TSV as ``write_tsv`` makes it; ``\\N`` is NULL and a bad row fails the load."""
    rows = (spark.read.schema(schema)
            .option("sep", "\t").option("quote", "").option("escape", "")
            .option("nullValue", "\\N").option("header", str(header).lower())
            .option("mode", "FAILFAST")
            .csv(path))
    strings = {f.name: _unescape(F.col(f"`{f.name}`")) for f in schema if isinstance(f.dataType, T.StringType)}
    return rows.withColumns(strings) if strings else rows


def _escape(value: Column) -> Column:
    """Backslash, tab and line ends as two characters each."""
    for plain, written in (("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")):
        value = F.replace(value, F.lit(plain), F.lit(written))
    return value


def _unescape(value: Column) -> Column:
    """Inverse of :func:`_escape`, read between the escaped backslashes."""
    def between(part: Column) -> Column:
        for written, plain in (("\\t", "\t"), ("\\n", "\n"), ("\\r", "\r")):
            part = F.replace(part, F.lit(written), F.lit(plain))
        return part

    return F.array_join(F.transform(F.split(value, r"\\\\"), between), "\\")


def load_tsv(spark: SparkSession, path: str, schema: T.StructType, max_length: dict[str, int] | None = None) -> DataFrame:
    """Load text files made by :func:`write_tsv`, setting bad lines apart instead of failing.

    Returns the columns of ``schema``, ``line`` (the text as read) and ``reason``, null for
    a good row: ``fields`` (another number of fields; all columns are null), ``type`` (a
    value that its column can't hold; it is null) or ``length`` (more characters than
    ``max_length`` allows for the column; the value stays whole)."""
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"), F.split("value", "\t", -1).alias("fields"))
    complete = F.size("fields") == len(schema)
    value = {f.name: F.when(complete & (F.get("fields", F.lit(i)) != "\\N"), _unescape(F.get("fields", F.lit(i))))
             for i, f in enumerate(schema)}
    typed = {f.name: value[f.name].try_cast(f.dataType) for f in schema}
    any_of = lambda tests: F.coalesce(F.array_contains(F.array(*tests), True), F.lit(False)) if tests else F.lit(False)
    reason = (F.when(~complete, "fields")
              .when(any_of([value[f.name].isNotNull() & typed[f.name].isNull() for f in schema]), "type")
              .when(any_of([F.length(value[c]) > n for c, n in (max_length or {}).items()]), "length"))
    return lines.select(*[typed[f.name].alias(f.name) for f in schema], "line", reason.alias("reason"))


def load_raw_lines(spark: SparkSession, path: str, fields: list[str]) -> DataFrame:
    """Read raw tab-separated daily files, with the file of each row, setting broken lines apart.

    The files of one delivery lie in ``path``/source_file=<name>. Each starts with a line of
    the field names. Only a line feed ends a line, and nothing is quoted or escaped.
    Returns ``source_file``, the ``fields`` (an empty field is null) and ``broken_line``: the
    text of a line with another number of fields, null for all others."""
    schema = T.StructType([T.StructField("value", T.StringType()), T.StructField("source_file", T.StringType())])
    lines = spark.read.schema(schema).option("lineSep", "\n").text(path)
    header = F.lit("\t".join(fields))
    # A data line may read like the header: of such lines each file loses one.
    alike = lines.where(F.col("value") == header).groupBy("source_file").agg((F.count(F.lit(1)) - 1).cast("int").alias("n"))
    repeated = alike.where("n > 0").select(F.explode(F.array_repeat(header, F.col("n"))).alias("value"), "source_file")
    rows = lines.where(F.col("value") != header).unionByName(repeated).withColumn("cells", F.split("value", "\t", -1))
    whole = F.size("cells") == len(fields)
    cells = [F.when(whole, F.nullif(F.get("cells", F.lit(i)), F.lit(""))).alias(name) for i, name in enumerate(fields)]
    return rows.select("source_file", *cells, F.when(~whole, F.col("value")).alias("broken_line"))


def write_tsv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write every column as tab-separated text (NULL as ``\\N``), one line per row.

    Tabs, line ends and backslashes inside values are escaped with a backslash.

    ``compression`` is any codec of Spark's text writer (gzip, bzip2, zstd ...)."""
    fields = [F.coalesce(_escape(F.col(c).cast("string")), F.lit("\\N")) for c in df.columns]
    writer = df.select(F.concat_ws("\t", *fields).alias("value")).write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """One word per line -> (word)."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "word")


def write_word_list(words: DataFrame, path: str, column: str = "word") -> None:
    """Write one word per line."""
    words.select(F.col(column).alias("value")).write.mode("overwrite").text(path)


def save_stage(df: DataFrame, path: str) -> DataFrame:
    """Replace a stored stage with ``df`` and return the stored table.

    Reading the written table back cuts the lineage, so later stages restart
    from this table rather than recomputing it after a lost executor."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_raw_extract(spark: SparkSession, path: str, fields: dict[str, int], header: bool = True) -> DataFrame:
    """Read raw tab-separated extract files (plain, gzip or bzip2) and pick fields by 1-based position."""
    raw = (spark.read.option("sep", "\t").option("header", str(header).lower())
           .option("quote", "").option("escape", "").csv(path))
    return raw.select(*[F.col(f"`{raw.columns[at - 1]}`").alias(name) for name, at in fields.items()])
