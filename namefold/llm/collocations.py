"""Phrases whose words occur together far more often than apart, by counting stripes.

A stripe belongs to a prefix of words and counts each word that follows it. Tasks
count whole stripes; Spark then merges them element by element, so the stripe of a
very common prefix is spread over many tasks. The merged stripes hold all that
scoring needs: the count of each phrase, the total of each prefix, and the most
frequent extension of a phrase, which makes the phrase itself redundant.

Long phrases are rare and there are very many of them. A phrase can only be
frequent if each pair of its words is, so pairs are counted first and longer
phrases only where all their pairs may be frequent. The frequent pairs reach the
tasks as a bitmap of fixed size; pairs that share a bit cost time, not exactness.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from namefold.llm.batches import quoted, slices
from namefold.session import new_run_dir
from namefold.sources.text_files import save_stage

MAX_WORDS = 5
UNKNOWN = "und"
BITMAP_BITS = 27
MAX_ELEMENTS = 400_000

_ENDS = b".,;:!?\n\x0b\x0c\r"
_NORMAL = bytes(10 if b in _ENDS else b + 32 if 65 <= b <= 90 else b for b in range(256))

#: An element of a stripe. Without a next word it is the total of the prefix.
ELEMENT = T.StructType([T.StructField("lang", T.StringType()), T.StructField("prefix", T.StringType()),
                        T.StructField("next", T.StringType()), T.StructField("n", T.LongType())])


def pieces(text: bytes) -> Iterator[list[bytes]]:
    """The words of each stretch without punctuation or line end, A-Z in lower case."""
    return map(bytes.split, text.translate(_NORMAL).split(b"\n"))


def count_pairs(words: list[bytes], stripes: Counter) -> None:
    """Stripes of the empty prefix (its total only) and of each word."""
    if words:
        stripes[b"", b""] += len(words)
        stripes.update([(w, b"") for w in words])
        stripes.update(zip(words, words[1:]))


def long_phrase_counter(bitmap: np.ndarray) -> Callable[[list[bytes], Counter], None]:
    """Counts stripes of two words and more where the bitmap has all pairs."""
    mask = (1 << BITMAP_BITS) - 1

    def count(words: list[bytes], stripes: Counter) -> None:
        if len(words) < 3:
            return
        begin = 0
        for i, pair in enumerate(zip(words, words[1:], strict=False), 1):
            bit = crc32(b" ".join(pair)) & mask
            if not bitmap[bit >> 3] >> (bit & 7) & 1:
                add(words[begin:i], stripes)
                begin = i
        add(words[begin:], stripes)

    def add(words: list[bytes], stripes: Counter) -> None:
        for size in range(3, min(len(words), MAX_WORDS) + 1):
            stripes.update((b" ".join(words[i:i + size - 1]), words[i + size - 1]) for i in range(len(words) - size + 1))

    return count


def merged_stripes(rows: DataFrame, counter: Callable[[], Callable[[list[bytes], Counter], None]], least: int) -> DataFrame:
    """Elements (lang, prefix, next, n) of all stripes of ``rows`` (lang, text) with n of at least ``least``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, by_lang = counter(), {}

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, stripes in by_lang.items():
                if stripes:
                    prefix, following = zip(*stripes, strict=True)
                    text = [pa.array(x, pa.binary()).cast(pa.string()) for x in (prefix, following)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(stripes)), *text, pa.array(stripes.values(), pa.int64())], ELEMENT.names)
                stripes.clear()

        for batch in batches:
            for part in slices(batch, 1):
                for lang, text in zip(part.column(0).to_pylist(), part.column(1).cast(pa.binary()), strict=True):
                    stripes = by_lang.setdefault(lang, Counter())
                    for words in pieces(memoryview(text.as_buffer()).tobytes()):
                        count(words, stripes)
                        if len(stripes) > MAX_ELEMENTS:
                            yield from flush()
                if sum(map(len, by_lang.values())) > MAX_ELEMENTS:
                    yield from flush()
        yield from flush()

    elements = rows.mapInArrow(run, ELEMENT)
    return elements.groupBy("lang", "prefix", "next").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def pair_bitmap(pairs: DataFrame) -> np.ndarray:
    """A bit for the checksum of each pair of words; at most 2**BITMAP_BITS bits reach the driver."""
    bit = F.crc32(F.concat_ws(" ", "prefix", "next").cast("binary")).bitwiseAND((1 << BITMAP_BITS) - 1)
    words = (pairs.select(F.shiftright(bit, 5).alias("at"), F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(31).cast("int")).alias("bit"))
             .groupBy("at").agg(F.bit_or("bit").alias("bits")).toPandas())
    bitmap = np.zeros(1 << BITMAP_BITS - 5, "<u4")
    bitmap[words["at"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return bitmap.view(np.uint8)


def frequent_phrases(df: DataFrame, least: int, lang: str = "lang", text: str = "text") -> DataFrame:
    """(lang, prefix, next, n): stripes of all phrases of up to MAX_WORDS words that occur
    ``least`` times or more within a piece of text, and the number of all words as the
    total of the empty prefix. Rows with a null language count as ``und``."""
    spark = df.sparkSession
    folder = new_run_dir(spark, "phrases")
    rows = df.select(F.coalesce(F.col(quoted(lang)).cast("string"), F.lit(UNKNOWN)).alias("lang"),
                     F.col(quoted(text)).alias("text")).where("text is not null")
    pairs = save_stage(merged_stripes(rows, lambda: count_pairs, least), f"{folder}/pairs")
    bitmap = spark.sparkContext.broadcast(pair_bitmap(pairs.where("next != ''")))
    longer = merged_stripes(rows, lambda: long_phrase_counter(bitmap.value), least)
    return pairs.unionByName(save_stage(longer, f"{folder}/longer"))


def collocations(df: DataFrame, least: int = 100, top: int = 2000, lang: str = "lang", text: str = "text") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts where it is cut, and ``n``
    all words of the language. The score is the whole part of 1000 * a * n / (l * r), for
    the cut that gives the lowest one. A phrase that never occurs outside a longer
    one of at most MAX_WORDS words is left out. Ties go to the more frequent and then
    to the smaller phrase. Null and empty texts hold no phrase."""
    stripes = frequent_phrases(df, least, lang, text)
    phrase = F.concat_ws(" ", F.nullif("prefix", F.lit("")), F.nullif("next", F.lit("")))
    counts = stripes.where("prefix != ''").select("lang", phrase.alias("phrase"), "n")
    totals = stripes.where("prefix = ''").select("lang", F.col("n").alias("all_words"))

    words = F.split("phrase", " ")
    candidates = counts.where(F.size(words) > 1)
    # A phrase that is as frequent as a longer one is as frequent as one with a single word more.
    inner = F.array(F.array_join(F.slice(words, 1, F.size(words) - 1), " "), F.array_join(F.slice(words, 2, F.size(words) - 1), " "))
    extended = (candidates.select("lang", F.explode(inner).alias("phrase"), "n")
                .groupBy("lang", "phrase").agg(F.max("n").alias("longest")))
    kept = candidates.join(extended, ["lang", "phrase"], "left").where("longest is null or longest < n")

    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("cut"))
    part = lambda first, size: F.array_join(F.slice(words, first, size), " ")
    cuts = cuts.withColumns({"left": part(1, F.col("cut")), "right": part(F.col("cut") + 1, F.size(words) - F.col("cut"))})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    exact = lambda c: F.col(c).cast("decimal(18,0)")
    score = F.call_function("div", exact("a") * (exact("all_words") * F.lit(1000).cast("decimal(4,0)")).cast("decimal(19,0)"), exact("l") * exact("r"))
    scored = (cuts.join(totals, "lang").withColumn("score", score)
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r", "all_words")).alias("lowest")))
    order = Window.partitionBy("lang").orderBy(F.desc("lowest.score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "lowest.l", "lowest.r",
                    F.col("lowest.all_words").alias("n"), "lowest.score"))
