"""Declared schemas of the raw inputs and a loader for a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SURVEY_RESPONSES = T.StructType([
    T.StructField("form_id", T.LongType()),
    T.StructField("province", T.StringType()),
    T.StructField("canton", T.StringType()),
    T.StructField("parish", T.StringType()),
    T.StructField("grade", T.StringType()),
    T.StructField("school_name", T.StringType()),
    T.StructField("collected_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
])

REGISTER_EXTRACT = T.StructType([
    T.StructField("school_code", T.StringType()),
    T.StructField("official_name", T.StringType()),
    T.StructField("regime", T.StringType()),
    T.StructField("province", T.StringType()),
    T.StructField("canton", T.StringType()),
    T.StructField("parish", T.StringType()),
])

WORD_LIST = T.StructType([T.StructField("word", T.StringType())])

AREA_NEIGHBORS = T.StructType([
    T.StructField("area", T.StringType()),
    T.StructField("neighbor", T.StringType()),
])

ABBREVIATIONS = T.StructType([
    T.StructField("abbreviation", T.StringType()),
    T.StructField("expansion", T.StringType()),
])

REVIEWED_PAIRS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("area", T.StringType()),
    T.StructField("name_a", T.StringType()),
    T.StructField("name_b", T.StringType()),
    T.StructField("same_school", T.BooleanType()),
    T.StructField("reviewer", T.StringType()),
    T.StructField("reviewed_at", T.TimestampType()),
])

CORPUS = T.StructType([
    T.StructField("area", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("occurrences", T.LongType()),
])

SCHEMAS = {
    "survey_responses": SURVEY_RESPONSES,
    "register_extract": REGISTER_EXTRACT,
    "register_extract_later": REGISTER_EXTRACT,
    "dictionary_words": WORD_LIST,
    "personal_names": WORD_LIST,
    "area_neighbors": AREA_NEIGHBORS,
    "abbreviations": ABBREVIATIONS,
    "reviewed_pairs": REVIEWED_PAIRS,
}


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def stream_pattern(base_dir: str, name: str) -> str:
    """A glob naming table ``name`` in ``base_dir``, for file stream sources,
    which accept a folder or a glob but not a bare file path."""
    return f"{base_dir.rstrip('/')}/{name}.parque[t]"


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``, with its declared schema when it has one."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))
