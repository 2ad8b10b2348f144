"""Language identification: multinomial naive Bayes over hashed character trigrams.

Training counts every trigram of every labelled text, once per task as dense
vectors and then summed by Spark. The table of log-probabilities (buckets x
languages) is small whatever the corpus holds, and is broadcast. Scoring looks up
only the trigrams that a text has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from namefold.llm.batches import add_text_columns, quoted, slices

BUCKET_BITS = 15
UNKNOWN = "und"
_HAS_LETTER = regex.compile(r"\p{L}").search


@dataclass
class LanguageModel:
    """Languages in alphabetical order, their log-priors, and log-probabilities by trigram bucket."""

    languages: list[str]
    priors: np.ndarray
    table: np.ndarray


def trigram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all trigrams of the lower-cased texts, and where each text's begin.

    Two spaces follow each text, so no trigram mixes two texts."""
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer(("  " + "  ".join(lowered) + "   ").encode("utf-32-le"), np.uint32)
    hashed = codes[:-2] * np.uint32(0x9E3779B1)
    hashed += codes[1:-1]
    hashed *= np.uint32(0x85EBCA6B)
    hashed += codes[2:]
    hashed *= np.uint32(0xC2B2AE35)
    lengths = np.fromiter(map(len, lowered), np.int64, len(lowered))
    return hashed >> np.uint32(32 - BUCKET_BITS), np.concatenate([[0], np.cumsum(lengths + 2)])


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from all rows whose text and language are not null.

    What reaches the driver is one count for each language and bucket at most."""
    rows = labelled.select(F.col(quoted(lang)).cast("string").alias("lang"), F.col(quoted(text)).alias("text")).dropna()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        texts_of: dict[str, int] = {}
        for batch in batches:
            for part in slices(batch, 1):
                names, texts = np.array(part.column(0).to_pylist(), object), np.array(part.column(1).to_pylist(), object)
                for name in set(names):
                    own = list(texts[names == name])
                    found = np.bincount(trigram_buckets(own)[0], minlength=1 << BUCKET_BITS)
                    totals[name] = totals.get(name, 0) + found
                    texts_of[name] = texts_of.get(name, 0) + len(own)
        for name, total in totals.items():
            used = np.flatnonzero(total)
            buckets, counts = np.append(used, -1), np.append(total[used], texts_of[name])
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(buckets)), pa.array(buckets), pa.array(counts)],
                                             ["lang", "bucket", "n"])

    found = rows.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    counts = found.toPandas()
    languages = sorted(set(counts["lang"]))
    table, texts = np.full((1 << BUCKET_BITS, len(languages)), 0.5), np.zeros(len(languages))
    for k, name in enumerate(languages):
        own = counts[counts["lang"] == name]
        own_buckets, n = own["bucket"].to_numpy(), own["n"].to_numpy()
        table[own_buckets[own_buckets >= 0], k] += n[own_buckets >= 0]
        texts[k] = n[own_buckets < 0].sum()
    return LanguageModel(languages, np.log(texts / max(texts.sum(), 1)), np.log(table / table.sum(axis=0)))


def predict(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``df`` with ``lang_pred`` and ``score``, the posterior probability of that language.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when the model knows no language. Ties go to the first language by
    name. Existing columns of these two names are replaced."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    made = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def start():
        model = shared.value

        def judge(column: pa.Array) -> list:
            texts = [t or "" for t in column.to_pylist()]
            if not model.languages:
                return [[UNKNOWN] * len(texts), [0.0] * len(texts)]
            buckets, begins = trigram_buckets(texts)
            sums = np.stack([np.add.reduceat(own[buckets], begins[:-1]) for own in model.table.T], axis=1) + model.priors
            best = sums.argmax(axis=1)
            scores = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
            known = [_HAS_LETTER(t) is not None for t in texts]
            return [[model.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)],
                    np.where(known, scores, 0.0)]

        return judge

    return add_text_columns(df, text, made, start)
