"""Name resolution: representatives of clusters, links to the register, misfiled areas.

Choices ("the best row, ties to the smallest code") are ``min_by`` / ``max_by``
aggregations over an ordering struct rather than windows, so a very large
group is reduced with partial aggregation instead of being sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namefold.functions import text
from namefold.operators import setjoin

_SEP = "\u0000"


def commonest_spelling(named: DataFrame) -> DataFrame:
    """(area, key, name): per profile key, the corpus name with the most occurrences, ties to the smallest."""
    keyed = named.select("area", "name", "occurrences",
                         text.profile_key(text.word_profile("normalized_name")).alias("key"))
    return keyed.groupBy("area", "key").agg(
        F.min_by("name", F.struct((-F.col("occurrences")).alias("o"), F.col("name").alias("n"))).alias("name"))


def central_members(members: DataFrame, links: DataFrame) -> DataFrame:
    """(cluster, medoid, occurrences) from members (n, cluster, occurrences) and similarity links (u, v, sim) between them.

    score(m) = occurrences(m) + sum over linked members x of occurrences(x) * sim(m, x);
    the medoid has the highest score (ties to the smallest n); occurrences are the
    cluster's total."""
    def end(n: str) -> DataFrame:
        return setjoin.shuffled(members.select(F.col("n").alias(n), F.col("cluster").alias(f"{n} cluster"), F.col("occurrences").alias(f"{n} forms")))

    inside = links.select("u", "v", "sim").join(end("u"), "u").join(end("v"), "v").where("`u cluster` = `v cluster`")
    gain = (inside.select(F.explode(F.array(F.struct(F.col("u").alias("n"), (F.col("v forms") * F.col("sim")).alias("gain")),
                                            F.struct(F.col("v").alias("n"), (F.col("u forms") * F.col("sim")).alias("gain")))).alias("x"))
            .groupBy("x.n").agg(F.sum("x.gain").alias("gain")))
    scored = (members.join(setjoin.shuffled(gain), "n", "left")
              .withColumn("score", F.round(F.col("occurrences") + F.coalesce("gain", F.lit(0.0)), 9)))
    return scored.groupBy("cluster").agg(F.min_by("n", F.struct((-F.col("score")).alias("s"), F.col("n").alias("k"))).alias("medoid"),
                                         F.sum("occurrences").cast("bigint").alias("occurrences"))


def show_spelling(medoids: DataFrame, spellings: DataFrame) -> DataFrame:
    """(area, cluster, medoid, name, occurrences): each medoid with its commonest spelling."""
    shown = spellings.select("area", F.col("key").alias("medoid"), "name")
    return medoids.join(setjoin.shuffled(shown), ["area", "medoid"], "left").select("area", "cluster", "medoid", "name", "occurrences")


def cluster_medoids(clusters: DataFrame, pairs: DataFrame, profiles: DataFrame, spellings: DataFrame) -> DataFrame:
    """(area, cluster, medoid, name, occurrences): the member that :func:`central_members` finds
    for each cluster, shown by its commonest spelling."""
    def within(name: str) -> Column:
        return F.struct("area", F.col(name).alias("key"))

    members = clusters.select("area", "key", "cluster").join(
        setjoin.shuffled(profiles.select("area", "key", "occurrences")), ["area", "key"])
    best = central_members(members.select(within("key").alias("n"), within("cluster").alias("cluster"), "occurrences"),
                           pairs.select(within("a").alias("u"), within("b").alias("v"), "sim"))
    return show_spelling(best.select("cluster.area", F.col("cluster.key").alias("cluster"), F.col("medoid.key").alias("medoid"), "occurrences"),
                         spellings)


def number_words(words) -> Column:
    """The distinct numbers among a name's words, without leading zeros, as one string."""
    numbers = F.filter(words, lambda w: w.rlike("^#?[0-9]+$"))
    return F.array_join(F.array_sort(F.array_distinct(F.transform(
        numbers, lambda w: F.regexp_replace(w, "^#?0*(?=[0-9])", "")))), " ")


def link_to_register(medoids: DataFrame, register: DataFrame, min_sim: float = 0.5,
                     keep_numbers: bool = False) -> DataFrame:
    """(area, cluster, medoid, code, sim): the register row of the same area whose
    comparison words are most similar (Jaccard) to the medoid's spelling.

    Only pairs reaching ``min_sim`` matter, so a prefix-filtered join finds
    them without pairing every cluster with every register row of its area. With
    ``keep_numbers``, a name is never linked to a school with another number."""
    left = medoids.select("area", "cluster", text.comparison_words("name").alias("words"))
    right = (register.select("area", "code", text.comparison_set("name").alias("words"))
             .where(F.size("words") > 0).distinct()
             .withColumn("rid", F.concat_ws(_SEP, "code", F.array_join("words", " "))))
    matches = setjoin.jaccard_join(left.where(F.size("words") > 0), right, min_sim, "area", "cluster", "rid")
    if keep_numbers:
        own = left.select("area", "cluster", number_words(F.col("words")).alias("numbers"))
        theirs = number_words(F.split(F.substring_index("rid", _SEP, -1), " "))
        matches = (matches.withColumn("theirs", theirs).join(own, ["area", "cluster"])
                   .where((F.col("numbers") == F.col("theirs")) | (F.col("numbers") == "") | (F.col("theirs") == "")))
    best = (matches.withColumn("code", F.substring_index("rid", _SEP, 1))
            .groupBy("area", "cluster").agg(
                F.min_by(F.struct("code", "sim"), F.struct((-F.col("sim")).alias("s"), F.col("code").alias("c")))
                .alias("best")))
    return (medoids.select("area", "cluster", "medoid").join(best, ["area", "cluster"], "left")
            .select("area", "cluster", "medoid", F.col("best.code").alias("code"), F.col("best.sim").alias("sim")))


def changed_links(linked: DataFrame, medoids: DataFrame, old: DataFrame, new: DataFrame, min_sim: float = 0.5) -> DataFrame:
    """(area, cluster, occurrences, old_code, new_code): clusters whose official school is another one
    in the ``new`` register than in the ``old`` one, with which they were ``linked``.

    A link depends on the register rows of its area alone, so only areas whose rows
    changed are linked anew."""
    rows = ["area", "name", "code"]
    changed = old.select(rows).exceptAll(new.select(rows)).union(new.select(rows).exceptAll(old.select(rows))).select("area").distinct()
    relinked = link_to_register(medoids.join(changed, "area", "left_semi"), new.join(changed, "area", "left_semi"), min_sim)
    return (relinked.select("area", "cluster", F.col("code").alias("new_code"))
            .join(linked.select("area", "cluster", F.col("code").alias("old_code")), ["area", "cluster"])
            .where(~F.col("old_code").eqNullSafe(F.col("new_code")))
            .join(medoids.select("area", "cluster", "occurrences"), ["area", "cluster"])
            .select("area", "cluster", "occurrences", "old_code", "new_code"))


def reassign_areas(linked: DataFrame, medoids: DataFrame, neighbors: DataFrame, min_sim: float = 0.8) -> DataFrame:
    """(area, cluster, assigned_area, assigned_cluster): an unlinked cluster moves one hop to the
    adjacent area holding an equivalent cluster (medoid profiles with Jaccard >=
    ``min_sim``) that is linked, or unlinked with more occurrences. Preference:
    linked, higher sim, more occurrences, smaller area, smaller cluster.
    ``assigned_cluster`` is null for clusters that keep their area."""
    clusters = (linked.select("area", "cluster", "medoid", "code")
                .join(medoids.select("area", "cluster", "occurrences"), ["area", "cluster"]))
    adj = neighbors.select("area", "neighbor").distinct()
    unlinked = (clusters.where(F.col("code").isNull())
                .join(adj, "area")
                .select(F.col("neighbor").alias("block"),
                        F.concat_ws(_SEP, "area", "cluster").alias("uid"),
                        text.key_words("medoid").alias("words")))
    targets = clusters.select(F.col("area").alias("block"), F.col("cluster").alias("cid"),
                              text.key_words("medoid").alias("words"))
    matches = setjoin.jaccard_join(unlinked, targets, min_sim, "block", "uid", "cid")
    own = clusters.select(F.concat_ws(_SEP, "area", "cluster").alias("uid"), F.col("occurrences").alias("own_occ"))
    cand = clusters.select(F.col("area").alias("block"), F.col("cluster").alias("cid"),
                           F.col("code").isNotNull().alias("linked"), F.col("occurrences").alias("occ"))
    eligible = (matches.join(own, "uid").join(cand, ["block", "cid"])
                .where(F.col("linked") | (F.col("occ") > F.col("own_occ"))))
    order = F.struct((~F.col("linked")).alias("l"), (-F.col("sim")).alias("s"), (-F.col("occ")).alias("o"),
                     F.col("block").alias("b"), F.col("cid").alias("c"))
    chosen = eligible.groupBy("uid").agg(F.min_by(F.struct("block", "cid"), order).alias("to"))
    return (linked.select("area", "cluster", F.concat_ws(_SEP, "area", "cluster").alias("uid"))
            .join(chosen, "uid", "left")
            .select("area", "cluster", F.coalesce("to.block", "area").alias("assigned_area"),
                    F.col("to.cid").alias("assigned_cluster")))


def moved_links(reassigned: DataFrame, linked: DataFrame) -> DataFrame:
    """(area, cluster, assigned_area, assigned_cluster, code) of the clusters that move:
    the official code of the cluster they belong to, null if that has none."""
    target = linked.select(F.col("area").alias("assigned_area"), F.col("cluster").alias("assigned_cluster"), "code")
    return reassigned.where("assigned_cluster is not null").join(target, ["assigned_area", "assigned_cluster"], "left").select(
        "area", "cluster", "assigned_area", "assigned_cluster", "code")


def name_mapping(named: DataFrame, clusters: DataFrame, linked: DataFrame) -> DataFrame:
    """(area, name, occurrences, cluster, medoid, code) for every corpus name that normalizes."""
    keyed = named.select("area", "name", "occurrences",
                         text.profile_key(text.word_profile("normalized_name")).alias("key"))
    return (keyed.join(setjoin.shuffled(clusters.select("area", "key", "cluster")), ["area", "key"], "left")
            .join(setjoin.shuffled(linked.select("area", "cluster", "medoid", "code")), ["area", "cluster"], "left")
            .select("area", "name", "occurrences", "cluster", "medoid", "code"))


def school_spellings(mapping: DataFrame, moved: DataFrame, register: DataFrame) -> DataFrame:
    """(code, forms, misfiled, spellings) for each code of ``register``.

    A typed name of ``mapping`` belongs to its own code, or else to the code that ``moved`` gives its
    cluster; the latter are also counted as ``misfiled``. Spellings are listed from the
    most frequent one on. A code that no form names has none."""
    named = (mapping.join(moved.select("area", "cluster", F.col("code").alias("moved_code")), ["area", "cluster"], "left")
             .select(F.coalesce("code", "moved_code").alias("code"), "name", "occurrences",
                     F.when(F.col("code").isNull(), F.col("occurrences")).otherwise(0).alias("misfiled"))
             .where("code is not null")
             .groupBy("code", "name").agg(F.sum("occurrences").alias("occurrences"), F.sum("misfiled").alias("misfiled")))
    found = named.groupBy("code").agg(
        F.sum("occurrences").alias("forms"), F.sum("misfiled").alias("misfiled"),
        F.array_sort(F.collect_list(F.struct((-F.col("occurrences")).alias("order"), "name"))).alias("spellings"))
    return register.select("code").distinct().join(found, "code", "left").select(
        "code", F.coalesce("forms", F.lit(0)).cast("bigint").alias("forms"), F.coalesce("misfiled", F.lit(0)).cast("bigint").alias("misfiled"),
        F.coalesce(F.transform("spellings", lambda s: s["name"]), F.array().cast("array<string>")).alias("spellings"))


def link_coverage(mapping: DataFrame) -> DataFrame:
    """Per area: occurrences, linked occurrences, their share and the number of clusters."""
    return (mapping.groupBy("area").agg(
        F.sum("occurrences").cast("bigint").alias("occurrences"),
        F.coalesce(F.sum(F.when(F.col("code").isNotNull(), F.col("occurrences"))), F.lit(0)).cast("bigint")
        .alias("linked_occurrences"),
        F.count_distinct("cluster").alias("clusters"))
        .select("area", "occurrences", "linked_occurrences",
                (F.col("linked_occurrences") / F.col("occurrences")).alias("linked_share"), "clusters"))


def unlisted_candidates(linked: DataFrame, medoids: DataFrame, reassigned: DataFrame,
                        min_occurrences: int = 20) -> DataFrame:
    """Unlinked clusters kept in their own area with at least ``min_occurrences``."""
    kept = reassigned.where(F.col("assigned_area") == F.col("area")).select("area", "cluster")
    return (linked.where(F.col("code").isNull()).select("area", "cluster")
            .join(kept, ["area", "cluster"], "left_semi")
            .join(medoids.select("area", "cluster", "name", "occurrences"), ["area", "cluster"])
            .where(F.col("occurrences") >= min_occurrences)
            .select("area", "cluster", "name", "occurrences"))


def unseen_schools(register: DataFrame, linked: DataFrame) -> DataFrame:
    """Register rows whose code no cluster was linked to (in any area)."""
    seen = linked.where(F.col("code").isNotNull()).select("code").distinct()
    return register.select("area", "name", "code").join(seen, "code", "left_anti").select("area", "name", "code")


def exact_matches(groups: DataFrame, register: DataFrame) -> DataFrame:
    """(area, normalized_name, code) where both comparison-word sets are equal and non-empty."""
    left = (groups.select("area", "normalized_name", text.comparison_set("normalized_name").alias("w"))
            .where(F.size("w") > 0).select("area", "normalized_name", F.array_join("w", " ").alias("k")))
    right = (register.select("area", "code", text.comparison_set("name").alias("w"))
             .where(F.size("w") > 0).select("area", "code", F.array_join("w", " ").alias("k")))
    return left.join(right, ["area", "k"]).select("area", "normalized_name", "code").distinct()


def adjacent_duplicates(profiles: DataFrame, neighbors: DataFrame) -> DataFrame:
    """(area, neighbor, profile_key, occurrences, neighbor_occurrences) for profiles
    present in an area and in an adjacent one."""
    keyed = profiles.select("area", text.profile_key("profile").alias("profile_key"), "occurrences")
    adj = neighbors.select("area", "neighbor").distinct()
    other = keyed.select(F.col("area").alias("neighbor"), "profile_key",
                         F.col("occurrences").alias("neighbor_occurrences"))
    return (keyed.join(adj, "area").join(other, ["neighbor", "profile_key"])
            .select("area", "neighbor", "profile_key", "occurrences", "neighbor_occurrences"))
