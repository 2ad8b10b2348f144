"""Correct a name as a whole: the cheapest way to read it, over splits, joins and misspellings.

A name is a row of places. Each way to read one word, or two neighbours together, is a
step from one place to a later one, with a cost. The steps come from joins over the
area's vocabulary; each name then needs only the cheapest way through its own few steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from namefold.functions import text
from namefold.operators.repair import word_frequencies
from namefold.operators.setjoin import one_edit_join, shuffled, spread
from namefold.sources.text_files import save_stage

STEP = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("size", T.IntegerType()),
                     T.StructField("words", T.ArrayType(T.StringType())), T.StructField("cost", T.IntegerType())])
KEPT_UNSETTLED = 2
_HAS_DIGIT = r"\p{Nd}"


def vocabulary(groups: DataFrame, known: DataFrame) -> DataFrame:
    """(area, word, freq, settled): settled words are known, all digits or one letter."""
    words = word_frequencies(groups).join(shuffled(spread(known.select("word").distinct().withColumn("known", F.lit(True)))), "word", "left")
    settled = F.coalesce("known", F.lit(False)) | text.all_digits("word") | F.col("word").rlike(r"^\p{L}\z")
    return words.select("area", "word", "freq", settled.alias("settled"))


def _better(words: DataFrame, name: str) -> DataFrame:
    """Vocabulary words of two or more characters, which may replace less frequent ones."""
    return words.where(F.length("word") >= 2).select("area", F.col("word").alias(name), F.col("freq").alias(f"{name}_freq"))


def single_word_steps(words: DataFrame) -> DataFrame:
    """(area, word, new, cost): respellings by one edit, and cuts in two, of each unsettled word."""
    open_words = words.where(~F.col("settled")).select("area", "word", "freq")
    letters = lambda df: df.where(~F.col("word").rlike(_HAS_DIGIT))
    respelled = (one_edit_join(letters(open_words), letters(words.where(F.length("word") >= 2)))
                 .select("area", F.col("a").alias("word"), F.col("b").alias("b"))
                 .join(shuffled(open_words), ["area", "word"]).join(shuffled(_better(words, "b")), ["area", "b"]).where("b_freq > freq")
                 .select("area", "word", F.array("b").alias("new")))
    cuts = open_words.where(F.length("word") >= 2).select("*", F.explode(F.expr("sequence(1, length(word) - 1)")).alias("at"))
    cuts = cuts.withColumns({"left": F.expr("left(word, at)"), "right": F.expr("substring(word, at + 1)")})
    for part in ("left", "right"):
        cuts = (cuts.join(shuffled(spread(_better(words, part))), ["area", part], "left")
                .where(text.all_digits(part) | (F.col(f"{part}_freq") > F.col("freq"))))
    return respelled.unionByName(cuts.select("area", "word", F.array("left", "right").alias("new"))).withColumn("cost", F.lit(1))


def joined_word_steps(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """(area, word, next, new, cost): neighbours read as one word, as they stand or with one edit."""
    of = lambda name: spread(words.select("area", F.col("word").alias(name), F.col("settled").alias(f"{name}_settled"),
                                          F.when(~F.col("settled"), F.col("freq")).otherwise(0).alias(f"{name}_freq")))
    pairs = (pairs.join(shuffled(of("word")), ["area", "word"]).join(shuffled(of("next")), ["area", "next"])
             .where("not (word_settled and next_settled)")
             .select("area", "word", "next", F.concat("word", "next").alias("whole"), F.greatest("word_freq", "next_freq").alias("freq")))
    as_is = pairs.join(shuffled(_better(words, "whole")), ["area", "whole"]).where("whole_freq > freq").select(
        "area", "word", "next", F.array("whole").alias("new"), F.lit(1).alias("cost"))
    letters = lambda df, c: df.select("area", F.col(c).alias("word")).where(~F.col("word").rlike(_HAS_DIGIT))
    edited = one_edit_join(letters(pairs, "whole"), letters(words.where(F.length("word") >= 2), "word")).select(
        "area", F.col("a").alias("whole"), "b")
    edited = pairs.join(shuffled(edited), ["area", "whole"]).join(shuffled(_better(words, "b")), ["area", "b"]).where("b_freq > freq").select(
        "area", "word", "next", F.array("b").alias("new"), F.lit(2).alias("cost"))
    return as_is.unionByName(edited)


def cheapest_steps(steps: list) -> list:
    """The steps that lie on a cheapest way through the name."""
    end = max(s.start + s.size for s in steps)
    ahead, behind = {0: 0}, {end: 0}
    for s in sorted(steps, key=lambda s: s.start):
        ahead[s.start + s.size] = min(ahead.get(s.start + s.size, s.cost + ahead[s.start]), s.cost + ahead[s.start])
    for s in sorted(steps, key=lambda s: -s.start):
        behind[s.start] = min(behind.get(s.start, s.cost + behind[s.start + s.size]), s.cost + behind[s.start + s.size])
    return [s for s in steps if ahead[s.start] + s.cost + behind[s.start + s.size] == ahead[end]]


def best_reading(steps: list, together: dict[str, int]) -> tuple[str, int]:
    """Text and cost of the best of all ways through ``steps``, which cost the same: the text whose neighbouring words occur together most often; ties
    go to the smallest text. It is built from the end, so that equal beginnings never change an order."""
    count = lambda a, b: together.get(f"{min(a, b)} {max(a, b)}", 0)
    end = max(s.start + s.size for s in steps)
    best: dict[int, dict[str, tuple[int, str]]] = {end: {"": (0, "")}}
    for s in sorted(steps, key=lambda s: -s.start):
        inside = sum(map(count, s.words, s.words[1:]))
        for following, (score, rest) in best[s.start + s.size].items():
            joint = count(s.words[-1], following) if following else 0
            found = -(score + inside + joint), " ".join([*s.words, rest] if rest else s.words)
            own = best.setdefault(s.start, {})
            if s.words[0] not in own or found < (-own[s.words[0]][0], own[s.words[0]][1]):
                own[s.words[0]] = -found[0], found[1]
    cost, at, step_at = 0, 0, {s.start: s for s in steps}
    while at < end:
        cost, at = cost + step_at[at].cost, at + step_at[at].size
    return min((-score, found) for score, found in best[0].values())[1], cost


def correct_names(groups: DataFrame, known: DataFrame, cooccurrence: DataFrame, folder: str) -> DataFrame:
    """(area, normalized_name, corrected_name, cost) for each row of ``groups``.

    An unsettled word costs 2 if it stays, 1 if it is respelled by one edit or cut in
    two; neighbours that are not both settled cost 1 joined, 2 joined and respelled. New
    words must be more frequent in the area than the unsettled words they replace. The
    vocabulary and the steps are stored in new folders under ``folder``, since several joins read them."""
    words = save_stage(vocabulary(groups, known), f"{folder}/vocabulary")
    places = groups.select("area", "normalized_name", F.split("normalized_name", " ").alias("w")).select(
        "area", "normalized_name", "w", F.posexplode("w").alias("start", "word")).select(
        "area", "normalized_name", "start", "word", F.get("w", F.col("start") + 1).alias("next"))
    step = lambda size, new, cost: F.struct("start", F.lit(size).alias("size"), new.alias("words"), cost.cast("int").alias("cost")).alias("step")
    name = ["area", "normalized_name"]
    kept = places.join(shuffled(spread(words)), ["area", "word"]).select(
        *name, step(1, F.array("word"), F.when(F.col("settled"), 0).otherwise(KEPT_UNSETTLED)))
    single = places.join(shuffled(spread(save_stage(single_word_steps(words), f"{folder}/single_steps"))), ["area", "word"]).select(*name, step(1, F.col("new"), F.col("cost")))
    pairs = save_stage(places.where("next is not null").select("area", "word", "next").distinct(), f"{folder}/pairs")
    joined = places.join(shuffled(spread(save_stage(joined_word_steps(pairs, words), f"{folder}/joined_steps"))), ["area", "word", "next"]).select(*name, step(2, F.col("new"), F.col("cost")))
    cheapest = F.udf(cheapest_steps, T.ArrayType(STEP), useArrow=True)
    ways = save_stage(kept.unionByName(single).unionByName(joined).groupBy(*name).agg(F.collect_set("step").alias("steps"))
                      .withColumn("steps", cheapest("steps")), f"{folder}/cheapest_steps")

    # Words that may stand side by side: in a cut, or at the end of one step and the start of the next.
    inside = F.transform(F.filter("steps", lambda s: F.size(s.words) == 2), lambda s: _pair(s.words[0], s.words[1]))
    across = F.flatten(F.transform("steps", lambda s: F.transform(
        F.filter("steps", lambda t: t.start == s.start + s.size), lambda t: _pair(F.element_at(s.words, -1), t.words[0]))))
    counts = cooccurrence.select("area", F.concat_ws(" ", "a", "b").alias("pair"), "profile_count")
    several = F.size("steps") > F.size(F.array_distinct(F.transform("steps", lambda s: s.start)))
    together = (ways.where(several).select(*name, F.explode(F.array_distinct(F.concat(inside, across))).alias("pair"))
                .join(shuffled(spread(counts)), ["area", "pair"]).groupBy(*name)
                .agg(F.map_from_entries(F.collect_list(F.struct("pair", "profile_count"))).alias("together")))
    best = F.udf(lambda steps, counts: best_reading(steps, dict(counts or {})), "corrected_name string, cost long", useArrow=True)
    return ways.join(shuffled(together), name, "left").select(*name, best("steps", "together").alias("best")).select(*name, "best.*")


def _pair(a: Column, b: Column) -> Column:
    return F.concat_ws(" ", F.least(a, b), F.greatest(a, b))
