"""Word-level relations inside an area: co-occurrence and context-confirmed variants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namefold.functions import text
from namefold.operators.setjoin import shuffled


def word_cooccurrence(profiles: DataFrame, by: str = "area") -> DataFrame:
    """(by, a, b, profile_count): profiles of the block holding both words, a < b.

    Pairs come from within one profile (a short word set) and are counted
    with partial aggregation, so common pairs collapse before the shuffle."""
    pairs = profiles.select(by, F.explode(text.ordered_pairs("profile")).alias("p"))
    return (pairs.select(by, F.col("p.a").alias("a"), F.col("p.b").alias("b"))
            .groupBy(by, "a", "b").agg(F.count(F.lit(1)).alias("profile_count")))


def neighbours(cooccurrence: DataFrame, by: str = "area") -> DataFrame:
    """(by, word, other): each co-occurring pair in both directions."""
    return (cooccurrence.select(by, F.col("a").alias("word"), F.col("b").alias("other"))
            .unionByName(cooccurrence.select(by, F.col("b").alias("word"), F.col("a").alias("other"))))


def word_variants(edit_pairs: DataFrame, cooccurrence: DataFrame, by: str = "area") -> DataFrame:
    """Edit-distance pairs whose words share at least one neighbour, with the
    Jaccard similarity of their neighbour sets as context_sim.

    The shared neighbours are counted relationally (pair x neighbour rows, then a
    semi-join), so no neighbour set is ever collected into one row. Only the word
    with fewer neighbours brings its own, so a misspelling of a very common word is cheap."""
    nb = neighbours(cooccurrence, by)
    degree = nb.groupBy(by, "word").agg(F.count(F.lit(1)).alias("deg"))
    da = degree.select(by, F.col("word").alias("a"), F.col("deg").alias("da"))
    db = degree.select(by, F.col("word").alias("b"), F.col("deg").alias("db"))
    a_first = F.col("da") <= F.col("db")
    pairs = edit_pairs.join(shuffled(da), [by, "a"]).join(shuffled(db), [by, "b"]).withColumns({
        "fewer": F.when(a_first, F.col("a")).otherwise(F.col("b")), "more": F.when(a_first, F.col("b")).otherwise(F.col("a"))})
    own = pairs.select(by, "a", "b", "fewer", "more").join(
        shuffled(nb.select(by, F.col("word").alias("fewer"), "other")), [by, "fewer"])
    shared = (own.join(shuffled(nb.select(by, F.col("word").alias("more"), "other")), [by, "more", "other"], "left_semi")
              .groupBy(by, "a", "b").agg(F.count(F.lit(1)).alias("shared")))
    union = F.col("da") + F.col("db") - F.col("shared")
    return pairs.join(shuffled(shared), [by, "a", "b"]).select(by, "a", "b", "distance", (F.col("shared") / union).alias("context_sim"))


def variant_similarities(variants: DataFrame, transposed: DataFrame, by: str = "area") -> DataFrame:
    """(by, w, v, s, distance) for every variant pair in both directions.

    Edit-distance variants score 1 - distance; one-edit pairs score
    1 - 1/length of the longer word. When both list a pair the higher
    similarity (smaller distance) is kept."""
    ev = variants.select(by, "a", "b", F.col("distance").cast("double").alias("distance"))
    tv = transposed.select(by, "a", "b",
                           (F.lit(1.0) / F.greatest(F.length("a"), F.length("b"))).alias("distance"))
    both = ev.unionByName(tv)
    directed = (both.select(by, F.col("a").alias("w"), F.col("b").alias("v"), "distance")
                .unionByName(both.select(by, F.col("b").alias("w"), F.col("a").alias("v"), "distance")))
    return (directed.groupBy(by, "w", "v").agg(F.min("distance").alias("distance"))
            .withColumn("s", 1.0 - F.col("distance")))
