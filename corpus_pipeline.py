"""Clean a corpus and encode it for training.

Each stage takes what the one before it kept; results are written and read back
in between, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namefold.llm import byte_bpe, decontaminate, lines, ngram_join, toxicity
from namefold.llm.jobs import toxicity_model
from namefold.session import new_run_dir
from namefold.sources.tables import load
from namefold.sources.text_files import save_stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects (score 0.5 or more)."""
    scored = toxicity.score_texts(docs.withColumn("score", F.lit(0.0)), toxicity_model(docs, load(spark, sf_dir, "labels")))
    return scored.where("score < 0.5").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all equal or similar lines, and drop documents of which nothing is left.

    Documents that had no text before stay as they are."""
    has_text = F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    cleaned = lines.drop_repeated_lines(docs.withColumn("had text", has_text)).where(has_text | ~F.col("had text"))
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_similar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of similar ones.

    Id and text together name a document, so texts that share an id are judged
    apart, and of repeated rows one stays."""
    named = docs.withColumn("document", F.xxhash64("doc_id", "text"))
    groups = ngram_join.document_groups(named, "document").select("document", "component_id").distinct()
    first = (named.select("document", "doc_id").join(groups, "document").groupBy("component_id")
             .agg(F.min(F.struct("doc_id", "document")).alias("first")).select("first.document"))
    return named.join(first, "document", "left_semi").dropDuplicates(["document"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    windows = decontaminate.benchmark_windows(load(spark, sf_dir, "benchmark"))
    return decontaminate.find_benchmark(docs, windows).where("n_hit = 0").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, packed as little-endian unsigned 32-bit integers."""
    ranks = byte_bpe.load_ranks(byte_bpe.multilingual_rank_file())
    return byte_bpe.encode_texts(docs, ranks).select(
        "doc_id", "lang", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("similar documents", drop_similar_documents),
    ("benchmark decontamination", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    folder = new_run_dir(spark, "corpus-pipeline")
    docs = load(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = save_stage(stage(spark, docs, sf_dir), f"{folder}/stage-{number}")
    return docs
