"""Jobs over a folder of corpus tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namefold.llm import (byte_bpe, chat, collocations, decontaminate, html_text, langid, lines, ngram_join, periodic_runs,
                          shards, toxicity, urls)
from namefold.sources.tables import load


def _fold(folds: int):
    """A document's fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def tokenized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document with the multilingual byte-level vocabulary and decode it again."""
    ranks = byte_bpe.load_ranks(byte_bpe.multilingual_rank_file())
    encoded = byte_bpe.encode_texts(load(spark, sf_dir, "documents").select("doc_id", "text"), ranks)
    return byte_bpe.decode_ids(encoded.select("doc_id", "ids"), ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how many of their words."""
    windows = decontaminate.benchmark_windows(load(spark, sf_dir, "benchmark"))
    found = decontaminate.find_benchmark(load(spark, sf_dir, "documents").select("doc_id", "text"), windows)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model learnt from three of four folds."""
    held_out = F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out")
    documents = load(spark, sf_dir, "documents").select("doc_id", "text", "lang", held_out)
    model = langid.fit(documents.where("not held_out"))
    return langid.predict(documents.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score")


URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
             ("org", "/fr/", "allow")]


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages the URL rules allow, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return urls.judge_urls(load(spark, sf_dir, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations and check them by what can be read back from the result."""
    return chat.conversation_digests(chat.format_conversations(turns))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = load(spark, sf_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Learn characters from all documents and toxic words from labelled ones outside the held-out fold."""
    characters = toxicity.learn_characters(documents)
    sample = toxicity.labelled_sample(documents.select("doc_id", "text"), labels.where(_fold(5) != 0))
    return toxicity.fit(sample, characters)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a model learnt from four of five folds of the labels."""
    documents = load(spark, sf_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_texts(documents, toxicity_model(documents, load(spark, sf_dir, "labels")))
    return scored.select("doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def similar_document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all documents that are linked by similar sets of five-word shingles."""
    return ngram_join.document_groups(load(spark, sf_dir, "documents").select("doc_id", "text"))


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, each without the lines that stand in an earlier one."""
    return lines.drop_repeated_lines(load(spark, sf_dir, "documents"))


def repeated_stretches(documents: DataFrame) -> DataFrame:
    """How often each text repeats itself, its strongest run, and digests of all runs and of the text without them."""
    found = periodic_runs.collapse_runs(documents.select("doc_id", "text"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.*",
        F.call_function("div", 1000 * F.col("strongest.length"), F.col("strongest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


SHARDS = 40


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deal all documents to shards that hold every source in the same share.

    Shards have equal numbers of rows, so one more shard would move most of them."""
    text = F.coalesce("text", F.lit(""))
    documents = load(spark, sf_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shards.assign_shards(documents, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest phrases of each language."""
    return collocations.collocations(load(spark, sf_dir, "documents"))
