"""Spelling repairs of survey names: variant correction, word breaks, unknown-word counts.

Per-word facts (known or not, best variant, best cut) are computed once per
distinct word and joined back; only the rebuilding of one name's words is
done per name, inside a single aggregation keyed by the name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namefold.functions import text
from namefold.operators import survey
from namefold.operators.setjoin import edit_distance_pairs, one_edit_pairs, shuffled, spread
from namefold.operators.wordpairs import variant_similarities, word_cooccurrence, word_variants
from namefold.sources.text_files import save_stage


def word_frequencies(groups: DataFrame) -> DataFrame:
    """(area, word, freq): occurrences of the area's normalized names holding the word."""
    words = groups.select("area", "occurrences",
                          F.explode(F.array_distinct(F.split("normalized_name", " "))).alias("word"))
    return words.groupBy("area", "word").agg(F.sum("occurrences").cast("bigint").alias("freq"))


def unknown_word_counts(groups: DataFrame, known: DataFrame) -> DataFrame:
    """(area, word, names, occurrences) for words with a letter that no lexicon knows."""
    words = groups.select("area", "occurrences",
                          F.explode(F.array_distinct(F.split("normalized_name", " "))).alias("word"))
    # Counted before the join, so a word brings one row for each area however often it was typed.
    counted = (words.where(text.has_letter("word"))
               .groupBy("area", "word").agg(F.count(F.lit(1)).alias("names"),
                                            F.sum("occurrences").cast("bigint").alias("occurrences")))
    return counted.join(known.select("word"), "word", "left_anti").select("area", "word", "names", "occurrences")


def _rebuild(words: DataFrame, keys: list[str], pos: str, word: str, out: str) -> DataFrame:
    """Reassemble words into a name in position order, one aggregation per name."""
    return (words.groupBy(*keys)
            .agg(F.sort_array(F.collect_list(F.struct(pos, word))).alias("_w"))
            .select(*keys, F.array_join(F.transform("_w", lambda s: s[word]), " ").alias(out)))


def correct_spelling(groups: DataFrame, known: DataFrame, variants: DataFrame, transposed: DataFrame) -> DataFrame:
    """(area, normalized_name, corrected_name).

    An unknown, non-numeric word is replaced by its best variant in the area
    that is known or strictly more frequent: known first, then smaller
    distance, then larger frequency, then the smaller word. One pass."""
    freq = word_frequencies(groups)
    known_flag = known.select("word").distinct().withColumn("is_known", F.lit(True))
    cands = variant_similarities(variants, transposed)
    wf = freq.select("area", F.col("word").alias("w"), F.col("freq").alias("fw"))
    vf = freq.select("area", F.col("word").alias("v"), F.col("freq").alias("fv"))
    wk = known_flag.select(F.col("word").alias("w"), F.col("is_known").alias("wk"))
    vk = known_flag.select(F.col("word").alias("v"), F.col("is_known").alias("vk"))
    scored = (cands.join(shuffled(wf), ["area", "w"]).join(shuffled(vf), ["area", "v"])
              .join(shuffled(wk), "w", "left").join(shuffled(vk), "v", "left")
              .where(F.col("wk").isNull() & ~text.all_digits("w"))
              .withColumn("vk", F.coalesce("vk", F.lit(False)))
              .where(F.col("vk") | (F.col("fv") > F.col("fw"))))
    order = F.struct((~F.col("vk")).alias("k"), F.col("distance").alias("d"), (-F.col("fv")).alias("f"),
                     F.col("v").alias("v"))
    best = scored.groupBy("area", "w").agg(F.min_by("v", order).alias("replacement"))
    words = groups.select("area", "normalized_name",
                          F.posexplode(F.split("normalized_name", " ")).alias("pos", "w"))
    fixed = (words.join(shuffled(best), ["area", "w"], "left")
             .select("area", "normalized_name", "pos", F.coalesce("replacement", "w").alias("word")))
    return _rebuild(fixed, ["area", "normalized_name"], "pos", "word", "corrected_name")


_SCAN = """
aggregate(sequence(1, size(items)),
  named_struct('skip', false, 'out', cast(array() as array<string>)),
  (acc, i) -> CASE
    WHEN acc.skip THEN named_struct('skip', false, 'out', acc.out)
    WHEN i < size(items) AND coalesce(items[i - 1].pair_known, false)
         AND NOT (items[i - 1].known AND items[i].known)
      THEN named_struct('skip', true, 'out', concat(acc.out, array(concat(items[i - 1].w, items[i].w))))
    WHEN NOT items[i - 1].known AND items[i - 1].cut IS NOT NULL
      THEN named_struct('skip', false, 'out', concat(acc.out, array(
             substring(items[i - 1].w, 1, items[i - 1].cut), substring(items[i - 1].w, items[i - 1].cut + 1))))
    ELSE named_struct('skip', false, 'out', concat(acc.out, array(items[i - 1].w)))
  END,
  acc -> array_join(acc.out, ' '))
"""


def repair_word_breaks(groups: DataFrame, known: DataFrame) -> DataFrame:
    """(area, normalized_name, repaired_name).

    Left to right: two neighbours that are not both known but form a known
    word are joined; otherwise an unknown word that splits into two known
    words at some cut is split at the leftmost such cut."""
    lexicon = known.select("word").distinct()
    names = groups.select("normalized_name").distinct()
    tokens = names.select("normalized_name", F.posexplode(F.split("normalized_name", " ")).alias("pos", "w"))
    vocab = tokens.select("w").distinct()
    is_known = vocab.join(lexicon.select(F.col("word").alias("w")), "w", "left_semi").withColumn("known", F.lit(True))
    cuts = (vocab.select("w", F.explode(F.expr("filter(sequence(1, length(w) - 1), c -> c >= 1 AND c < length(w))"))
                         .alias("cut"))
            .select("w", "cut", F.expr("substring(w, 1, cut)").alias("l"), F.expr("substring(w, cut + 1)").alias("r"))
            .join(lexicon.select(F.col("word").alias("l")), "l", "left_semi")
            .join(lexicon.select(F.col("word").alias("r")), "r", "left_semi")
            .groupBy("w").agg(F.min("cut").alias("cut")))
    pairs = names.select("normalized_name", F.posexplode(F.expr(
        "transform(sequence(1, greatest(size(split(normalized_name, ' ')) - 1, 1)),"
        " i -> IF(i < size(split(normalized_name, ' ')),"
        " concat(split(normalized_name, ' ')[i - 1], split(normalized_name, ' ')[i]), NULL))")).alias("pos", "pw"))
    pair_known = (pairs.where(F.col("pw").isNotNull())
                  .join(lexicon.select(F.col("word").alias("pw")), "pw", "left_semi")
                  .select("normalized_name", "pos", F.lit(True).alias("pair_known")))
    # One table of facts for each word, so a word of very many names is split once, in one join.
    facts = spread(is_known.join(cuts, "w", "full"))
    items = (tokens.join(shuffled(facts), "w", "left")
             .join(shuffled(pair_known), ["normalized_name", "pos"], "left")
             .select("normalized_name", "pos", "w", F.coalesce("known", F.lit(False)).alias("known"), "cut",
                     "pair_known"))
    per_name = (items.groupBy("normalized_name")
                .agg(F.sort_array(F.collect_list(F.struct("pos", "w", "known", "cut", "pair_known"))).alias("items"))
                .select("normalized_name", F.expr(_SCAN).alias("repaired_name")))
    return groups.select("area", "normalized_name").join(shuffled(per_name), "normalized_name").select(
        "area", "normalized_name", "repaired_name")


def expand_short_words(names: DataFrame, abbreviations: DataFrame, name: str = "repaired_name") -> DataFrame:
    """(area, normalized_name, full_name): words that stand for exactly one longer form are written out.

    Survey names have no dots, so an abbreviation is looked up without its own."""
    mapping = (abbreviations.select(F.replace("abbreviation", F.lit("."), F.lit("")).alias("w"),
                                    text.fold_accents("expansion").alias("expansion"))
               .groupBy("w").agg(F.count_distinct("expansion").alias("n"), F.min("expansion").alias("expansion"))
               .where("n = 1").select("w", "expansion"))
    words = names.select("area", "normalized_name", F.posexplode(F.split(name, " ")).alias("pos", "w"))
    full = words.join(spread(mapping), "w", "left").select("area", "normalized_name", "pos", F.coalesce("expansion", "w").alias("word"))
    return _rebuild(full, ["area", "normalized_name"], "pos", "word", "full_name")


def corrected_profiles(groups: DataFrame, known: DataFrame, edit_ratio: float, folder: str) -> DataFrame:
    """(area, profile, normalized_count, name_count, occurrences) after both repairs.

    Broken words are mended first. Names that have become equal merge, and spelling
    is corrected by what the mended names hold. ``normalized_count`` counts rows of
    ``groups``. Stored steps go into new folders under ``folder``."""
    counts = [F.sum(c).cast("bigint").alias(c) for c in ("normalized_count", "name_count", "occurrences")]
    whole = (groups.withColumn("normalized_count", F.lit(1)).join(shuffled(repair_word_breaks(groups, known)), ["area", "normalized_name"])
             .groupBy("area", F.col("repaired_name").alias("normalized_name")).agg(*counts))
    whole = save_stage(whole, f"{folder}/whole_words")
    profiles = survey.group_profiles(whole.withColumn("profile", text.word_profile("normalized_name")))
    words = save_stage(profiles.select("area", F.explode("profile").alias("word")).distinct(), f"{folder}/words")
    variants = save_stage(word_variants(edit_distance_pairs(words, edit_ratio), word_cooccurrence(profiles)), f"{folder}/variants")
    spelled = correct_spelling(whole, known, variants, one_edit_pairs(words))
    return (whole.join(shuffled(spelled), ["area", "normalized_name"])
            .groupBy("area", text.word_profile("corrected_name").alias("profile")).agg(*counts))
