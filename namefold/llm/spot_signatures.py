"""Document fingerprints from spot signatures.

A spot signature is a chain of two content words that follows a common word.
Prose is full of such spots while menus and lists have few, so the set of a
document's signatures describes its running text. Fingerprints are compared by
the Jaccard measure. To find similar documents, sets are partitioned by length
and only compared where their lengths and rarest signatures allow a match. All
steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Common words of English, German, French and Spanish.
COMMON_WORDS = """a an and are as at be by for from in is it of on or that the this to was with
das dem den der des die ein eine im ist mit nicht sich und von zu
au dans de des du en est et la le les par pas pour que qui sur un une
al con del el las los no para por se su y""".split()

_LETTERS = r"\p{L}\p{M}\p{N}"
_COMMON = f" (?:{'|'.join(sorted(set(COMMON_WORDS)))})(?= )"
# An asterisk stands for a common word.
_SPOT = r"\*(?=((?: \*)*+ [^ *]++(?: \*)*+ [^ *]++))"


def fingerprint(text: Column) -> Column:
    """The sorted distinct 32-bit hashes of a text's spot signatures.

    A text without any has the hash of its words as its only one; null counts as empty."""
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), f"[^{_LETTERS}]+", " "), F.lit(" "))
    spots = F.regexp_extract_all(F.regexp_replace(words, _COMMON, " *"), F.lit(_SPOT), F.lit(1))
    found = F.array_sort(F.array_distinct(F.transform(spots, lambda s: F.hash(F.translate(s, " *", "")))))
    return F.when(F.size(found) > 0, found).otherwise(F.array(F.hash(words)))


def fingerprint_text(signatures: Column) -> Column:
    """A fingerprint as a string of numbers."""
    return F.array_join(signatures.cast("array<string>"), " ")


def likeness(left: Column, right: Column) -> Column:
    """The Jaccard measure of two fingerprints."""
    shared = F.size(F.array_intersect(left, right))
    return shared / (F.size(left) + F.size(right) - shared)


def similar_pairs(df: DataFrame, key: str = "doc_id", signatures: str = "signatures", least: float = 0.8) -> DataFrame:
    """Pairs (a, b, likeness) of different fingerprints that are at least ``least`` alike.

    ``a`` and ``b`` are the smallest keys that have these fingerprints; documents with
    equal fingerprints are one. Each set is indexed by its rarest signatures, as
    many as a partner must share one of, in the partition of its length and the next."""
    sets = df.groupBy(F.col(signatures).alias("set")).agg(F.min(key).alias("id")).withColumn("n", F.size("set"))
    counts = sets.select(F.explode("set").alias("s")).groupBy("s").agg(F.count(F.lit(1)).alias("holders"))
    # A partner shares more than n - ceil(least * n) signatures short of all.
    ranked = (sets.select("id", "n", F.explode("set").alias("s")).join(counts.hint("rebalance"), "s").groupBy("id", "n")
              .agg(F.array_sort(F.collect_list(F.struct("holders", "s"))).alias("by_rarity")))
    needed = (F.col("n") - F.ceil(F.col("n") * least - 1e-9) + 1).cast("int")
    length = F.floor(F.log(F.col("n")) / -F.log(F.lit(least)) + 1e-9)
    index = (ranked.withColumn("length", length)
             .select("id", "n", "length", F.explode(F.slice("by_rarity", 1, needed)["s"]).alias("s")))
    near = index.select("id", "n", F.explode(F.array("length", F.col("length") + 1)).alias("partition"), "length", "s")
    left, right = (near.select([F.col(c).alias(c + side) if c not in ("partition", "s") else c for c in near.columns])
                   for side in ("_a", "_b"))
    found = (left.join(right, ["partition", "s"])
             .where("id_a < id_b and greatest(length_a, length_b) = partition")
             .where(F.least("n_a", "n_b") >= least * F.greatest("n_a", "n_b") - 1e-9)
             .select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct())
    return (found.join(sets.select(F.col("id").alias("a"), F.col("set").alias("left")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("set").alias("right")), "b")
            .select("a", "b", likeness(F.col("left"), F.col("right")).alias("likeness")).where(F.col("likeness") >= least))
