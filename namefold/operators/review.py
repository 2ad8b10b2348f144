"""Reviewed name pairs: conflicting verdicts, cluster quality and threshold tuning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namefold.functions import text


def pair_verdicts(reviews: DataFrame) -> DataFrame:
    """(area, name_1, name_2, reviews, yes, no, first_reviewed) with name_1 <= name_2."""
    return (reviews.select("area", F.least("name_a", "name_b").alias("name_1"),
                           F.greatest("name_a", "name_b").alias("name_2"), "same_school", "reviewed_at")
            .groupBy("area", "name_1", "name_2")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count_if(F.col("same_school") == F.lit(True)).alias("yes"),
                 F.count_if(F.col("same_school") == F.lit(False)).alias("no"),
                 F.min("reviewed_at").alias("first_reviewed")))


def conflicts(verdicts: DataFrame) -> DataFrame:
    """Pairs judged both the same school and different schools."""
    return verdicts.where((F.col("yes") > 0) & (F.col("no") > 0)).drop("first_reviewed")


def labelled_pairs(verdicts: DataFrame) -> DataFrame:
    """Majority label per pair; ties and all-null pairs are dropped."""
    return (verdicts.where(F.col("yes") != F.col("no"))
            .select("area", "name_1", "name_2", (F.col("yes") > F.col("no")).alias("label")))


def _profile_key(name: str):
    return text.profile_key(text.word_profile(text.normalize_name(text.clean_survey_name(name))))


def cluster_quality(labels: DataFrame, clusters: DataFrame) -> DataFrame:
    """(pairs, true_pos, false_pos, false_neg, precision, recall) of the clusters
    against labelled pairs whose two names both map to a clustered profile."""
    keyed = labels.select("area", "label", _profile_key("name_1").alias("k1"), _profile_key("name_2").alias("k2"))
    c1 = clusters.select("area", F.col("key").alias("k1"), F.col("cluster").alias("c1"))
    c2 = clusters.select("area", F.col("key").alias("k2"), F.col("cluster").alias("c2"))
    mapped = keyed.join(c1, ["area", "k1"]).join(c2, ["area", "k2"])
    same = F.col("c1") == F.col("c2")
    counts = mapped.agg(F.count(F.lit(1)).alias("pairs"),
                        F.count_if(F.col("label") & same).alias("true_pos"),
                        F.count_if(~F.col("label") & same).alias("false_pos"),
                        F.count_if(F.col("label") & ~same).alias("false_neg"))
    tp, fp, fn = F.col("true_pos"), F.col("false_pos"), F.col("false_neg")
    return counts.select("pairs", "true_pos", "false_pos", "false_neg",
                         F.try_divide(tp.cast("double"), tp + fp).alias("precision"),
                         F.try_divide(tp.cast("double"), tp + fn).alias("recall"))


def tune_threshold(labels: DataFrame, thresholds_pct: list[int] | None = None) -> DataFrame:
    """The Jaccard threshold with the best F1 (ties to the higher threshold).

    Every threshold is scored in one aggregation pass over the pairs; the
    comparison is exact in integers (100 * shared >= t * union)."""
    ts = thresholds_pct or list(range(30, 100, 5))
    p1 = text.word_profile(text.normalize_name(text.clean_survey_name("name_1")))
    p2 = text.word_profile(text.normalize_name(text.clean_survey_name("name_2")))
    pairs = (labels.select("label", text.normalize_name(text.clean_survey_name("name_1")).alias("n1"),
                           text.normalize_name(text.clean_survey_name("name_2")).alias("n2"), p1.alias("a"),
                           p2.alias("b"))
             .where(F.col("n1").isNotNull() & F.col("n2").isNotNull()))
    inter = F.size(F.array_intersect("a", "b"))
    union = F.size("a") + F.size("b") - inter
    scored = pairs.select("label", inter.alias("i"), union.alias("u"))
    stats = []
    for t in ts:
        pred = F.col("i") * 100 >= F.col("u") * t
        stats.append(F.struct(F.lit(t).alias("t"),
                              F.count_if(F.col("label") & pred).alias("tp"),
                              F.count_if(~F.col("label") & pred).alias("fp"),
                              F.count_if(F.col("label") & ~pred).alias("fn")))
    one = scored.agg(F.count(F.lit(1)).alias("pairs"), F.array(*stats).alias("s"))
    rows = one.select("pairs", F.explode("s").alias("s")).select("pairs", "s.*")
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    measured = rows.select(
        (F.col("t") / 100.0).alias("threshold"),
        F.try_divide((2 * tp).cast("double"), 2 * tp + fp + fn).alias("f1"),
        F.try_divide(tp.cast("double"), tp + fp).alias("precision"),
        F.try_divide(tp.cast("double"), tp + fn).alias("recall"),
        "pairs")
    order = F.struct(F.coalesce("f1", F.lit(-1.0)).alias("f"), F.col("threshold").alias("t"))
    best = measured.agg(F.max_by(F.struct("threshold", "f1", "precision", "recall", "pairs"), order).alias("b"))
    return best.select("b.*")


def link_accuracy(reviews: DataFrame, mapping: DataFrame) -> DataFrame:
    """One row: how many reviewed names are mapped to the code most reviewers gave.

    ``mapping`` has (area, name, code). No code is an answer like any other. Names
    whose reviews tie, and names that the mapping lacks, are left out."""
    votes = (reviews.select("area", text.clean_survey_name("name").alias("name"), "school_code")
             .groupBy("area", "name", "school_code").agg(F.count(F.lit(1)).alias("votes")))
    answers = (votes.groupBy("area", "name")
               .agg(F.max("votes").alias("most"), F.max_by(F.struct("school_code"), "votes").alias("verdict"),
                    F.sort_array(F.collect_list("votes"), asc=False).alias("all")))
    clear = answers.where((F.size("all") == 1) | (F.get("all", F.lit(0)) > F.get("all", F.lit(1))))
    judged = clear.join(mapping.select("area", "name", "code"), ["area", "name"])
    given, code = F.col("verdict.school_code"), F.col("code")
    count = lambda condition: F.count_if(F.coalesce(condition, F.lit(False)))
    return judged.agg(
        count(given.isNotNull()).alias("names"), count(given == code).alias("correct"), count(given != code).alias("wrong"),
        count(given.isNotNull() & code.isNull()).alias("unlinked"), count(given.isNull()).alias("no_school"),
        count(given.isNull() & code.isNotNull()).alias("false_links")).select(
        "names", "correct", "wrong", "unlinked", F.try_divide(F.col("correct").cast("double"), F.col("names")).alias("accuracy"),
        "no_school", "false_links")
