"""Lexicons and unknown words: which words of official names no word list knows.

Set operations are semi and anti joins on exact strings; none of them
collects a word list to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namefold.functions import text

# Alphabetic word of an official name: only A-Z and Ñ.
ALPHABETIC = r"^[A-ZÑ]+\z"


def reduce_dictionary(words: DataFrame, column: str = "word") -> DataFrame:
    """Upper-case, fold ÁÉÈÍÓÚÜ, keep each resulting word once (spaces are not trimmed)."""
    return words.select(text.reduce_word(column).alias("word")).where(F.col("word").isNotNull()).distinct()


def known_words(*lexicons: DataFrame) -> DataFrame:
    """Distinct union of word lists, exact strings."""
    union = lexicons[0].select("word")
    for other in lexicons[1:]:
        union = union.unionByName(other.select("word"))
    return union.where(F.col("word").isNotNull()).distinct()


def alphabetic_words(name_words: DataFrame) -> DataFrame:
    """Rows of the word table whose word is made of A-Z and Ñ only."""
    return name_words.where(F.col("word").rlike(ALPHABETIC))


def unknown_words(name_words: DataFrame, known: DataFrame) -> DataFrame:
    """Distinct alphabetic words found in no lexicon."""
    return (alphabetic_words(name_words).select("word").distinct()
            .join(known.select("word"), "word", "left_anti"))


def undotted_abbreviations(unknown: DataFrame, name_words: DataFrame, max_length: int = 4) -> DataFrame:
    """Unknown words of at most ``max_length`` characters that also occur with a final dot."""
    dotted = name_words.select(F.col("word").alias("dotted")).distinct()
    short = unknown.where(F.length("word") <= max_length)
    return short.join(dotted, F.concat(short["word"], F.lit(".")) == dotted["dotted"], "left_semi")


def suspect_words(name_words: DataFrame, unknown: DataFrame, abbreviations: DataFrame) -> DataFrame:
    """Each occurrence of an unknown word that is not an undotted abbreviation."""
    return (name_words.join(unknown.select("word"), "word", "left_semi")
            .join(abbreviations.select("word"), "word", "left_anti")
            .select("name", "position", "word"))


def unknown_words_by_name(suspects: DataFrame) -> DataFrame:
    """Per name, its suspect words sorted, repeats kept (bounded by the name's length)."""
    return suspects.groupBy("name").agg(F.sort_array(F.collect_list("word")).alias("words"))


def unknown_word_groups(by_name: DataFrame, min_words: int = 2) -> DataFrame:
    """Lists of ``min_words``+ unknown words, with the sorted names sharing each list."""
    return (by_name.where(F.size("words") >= min_words)
            .groupBy("words").agg(F.sort_array(F.collect_list("name")).alias("names")))


def expand_abbreviations(vocabulary: DataFrame, mapping: DataFrame) -> DataFrame:
    """Vocabulary words with their own origin, plus the expansion of each
    abbreviation that equals the word, whether or not one of them ends with a dot more."""
    words = vocabulary.select("word").distinct()
    undotted = F.when(F.col("word").endswith("."), F.expr("left(word, length(word) - 1)"))
    probes = words.select(F.col("word").alias("origin"),
                          F.explode(F.array(F.col("word"), F.concat("word", F.lit(".")), undotted)).alias("abbreviation"))
    expanded = (probes.join(mapping.select("abbreviation", "expansion").distinct(), "abbreviation")
                .select(F.col("expansion").alias("word"), "origin"))
    itself = words.select("word", F.col("word").alias("origin"))
    return itself.unionByName(expanded).distinct()


def mine_abbreviations(names: DataFrame, min_schools: int = 2) -> DataFrame:
    """(short, full, schools): words that stand for longer ones, learned from the names (code, name) of each school.

    At one code, a name of two or more words becomes another one when ``short`` is replaced by ``full``.
    A single full word starts like the short one and holds its letters in order, with two or more
    besides; of several words the short one has the initials, where inner words of up to three letters may
    be left out. Names meet through what stands around the replaced words, so no two names are
    compared that differ elsewhere. Pairs found at fewer than ``min_schools`` codes are left out."""
    # U.E. is one word: dots between single letters go.
    initials = r"(?<=(?<![\p{L}\p{Nd}])\p{L})\.+(?=\p{L}(?![\p{L}\p{Nd}]))"
    plain = F.regexp_replace(text.fold_accents(F.upper(text.delete_quotes("name"))), initials, "")
    words = F.regexp_extract_all(plain, F.lit(text.WORD_RUN), 0)
    spelled = names.where("code is not null").select("code", words.alias("words")).distinct().where(F.size("words") > 1)
    around = lambda size: F.xxhash64(F.array_join(F.slice("words", F.lit(1), F.col("at") - 1), " "), F.lit("|"),
                                     F.array_join(F.slice("words", F.col("at") + size, F.size("words")), " "))
    places = spelled.select("*", F.explode(F.sequence(F.lit(1), F.size("words"))).alias("at"))
    letters = r"^\p{L}+\z"
    short = places.select("code", around(1).alias("around"), F.element_at("words", F.col("at")).alias("short")).where(F.col("short").rlike(letters))
    full = (places.select("*", F.explode(F.expr("sequence(1, size(words) - at + 1)")).alias("size"))
            .select("code", around(F.col("size")).alias("around"), F.slice("words", F.col("at"), F.col("size")).alias("own"))
            .where(F.forall("own", lambda w: w.rlike(letters))))
    first = F.left(F.col("own")[0], F.lit(1))
    met = short.withColumn("first", F.left("short", F.lit(1))).join(full.withColumn("first", first), ["code", "around", "first"])
    holds = F.concat(F.lit("^"), F.regexp_replace("short", r"(\p{L})", "$1.*"))
    one_word = (F.size("own") == 1) & (F.length(F.col("own")[0]) >= F.length("short") + 2) & F.rlike(F.col("own")[0], holds)
    inner = F.transform(F.slice("own", F.lit(2), F.greatest(F.size("own") - 2, F.lit(0))),
                        lambda w: F.concat(F.left(w, F.lit(1)), F.when(F.length(w) <= 3, "?").otherwise("")))
    pattern = F.concat(F.lit("^"), F.col("first"), F.array_join(inner, ""), F.left(F.element_at("own", -1), F.lit(1)), F.lit(r"\z"))
    several = (F.size("own") > 1) & F.rlike(F.col("short"), pattern)
    return (met.where(one_word | several).select("code", "short", F.array_join("own", " ").alias("full")).distinct()
            .groupBy("short", "full").agg(F.count(F.lit(1)).alias("schools")).where(F.col("schools") >= min_schools))
