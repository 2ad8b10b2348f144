"""Official register: build, standardize, vocabulary, word positions and sign reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namefold.functions import official, text


def build_register(raw: DataFrame, code: str = "school_code", name: str = "official_name",
                   province: str = "province", canton: str = "canton", parish: str = "parish") -> DataFrame:
    """Raw register lines -> distinct (area, name, code).

    Quotes are kept; name and code lose edge spaces and runs of spaces."""
    return raw.select(
        text.area_code(province, canton, parish, strip_quotes=False).alias("area"),
        text.squeeze_spaces(name).alias("name"),
        text.squeeze_spaces(code).alias("code"),
    ).distinct()


def standardize_official(register: DataFrame, repaired: bool = False) -> DataFrame:
    """Register -> (area, name, normalized_name), one row per distinct (area, name)."""
    rule = official.repair if repaired else official.standardize
    return register.select("area", "name").distinct().withColumn("normalized_name", rule("name"))


def name_words(official_names: DataFrame) -> DataFrame:
    """Positional word table over the distinct normalized names.

    Names are split on single spaces, so empty words keep their positions."""
    names = official_names.select(F.col("normalized_name").alias("name")).distinct()
    return names.select(
        "name",
        F.posexplode(F.split("name", " ")).alias("pos", "word"),
    ).select("name", (F.col("pos") + 1).cast("bigint").alias("position"), "word")


def word_counts(official_names: DataFrame) -> DataFrame:
    """Non-empty words over all (area, name) rows, repeats counted."""
    return (official_names.select(F.explode(F.split("normalized_name", " ")).alias("word"))
            .where(F.col("word") != "")
            .groupBy("word").agg(F.count(F.lit(1)).alias("occurrences")))


def word_relevance(counts: DataFrame) -> DataFrame:
    """relevance = 1 - (n - min) / (max - min); 1.0 for every word when all counts are equal.

    The bounds are one aggregated row, joined back through a constant key;
    a one-row table is always broadcast."""
    bounds = counts.agg(F.min("occurrences").alias("mn"), F.max("occurrences").alias("mx"))
    joined = counts.withColumn("_one", F.lit(1)).join(F.broadcast(bounds.withColumn("_one", F.lit(1))), "_one")
    spread = (F.col("mx") - F.col("mn")).cast("double")
    relevance = F.when(spread == 0, F.lit(1.0)).otherwise(
        1.0 - (F.col("occurrences") - F.col("mn")).cast("double") / spread)
    return joined.select("word", "occurrences", relevance.alias("relevance"))


def punctuation_census(register: DataFrame) -> DataFrame:
    """Each blanked sign of the accent-folded names with its number of occurrences."""
    folded = text.fold_accents("name")
    return (register.select(F.explode(official.punctuation_signs(folded)).alias("sign"))
            .groupBy("sign").agg(F.count(F.lit(1)).alias("occurrences")))


def punctuation_alphabet(census: DataFrame) -> DataFrame:
    """The census signs, each once, sorted and concatenated ('' when there are none).

    The census has one row per distinct character, so the set is small."""
    return census.agg(F.array_join(F.sort_array(F.collect_set("sign")), "").alias("signs"))


def sign_word_counts(register: DataFrame, signs: tuple[str, ...] = ("'", "°")) -> DataFrame:
    """Raw register words (split on white space) containing each sign, with occurrences."""
    words = (register.select(F.explode(F.split("name", r"\s+")).alias("word"))
             .where(F.col("word") != ""))
    sign_list = F.array(*[F.lit(s) for s in signs])
    return (words.select(F.explode(F.filter(sign_list, lambda s: F.col("word").contains(s))).alias("sign"), "word")
            .groupBy("sign", "word").agg(F.count(F.lit(1)).alias("occurrences")))


def find_names(register: DataFrame, pattern: str) -> DataFrame:
    """Distinct register names matching a regular expression (found anywhere in the name)."""
    return register.where(F.col("name").rlike(pattern)).select("name").distinct()


def numbered_names(register: DataFrame) -> DataFrame:
    """Names with a ``#`` then optional white space then an ASCII digit."""
    return find_names(register, r"#\s*[0-9]")


def dotted_names(register: DataFrame) -> DataFrame:
    """Names containing a dot."""
    return find_names(register, r"\.")


def code_conflicts(register: DataFrame) -> DataFrame:
    """Codes given to two or more register rows, with their names and number of areas."""
    return (register.groupBy("code")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sort_array(F.collect_list("name")).alias("names"),
                 F.count_distinct("area").alias("areas"))
            .where(F.col("rows") >= 2))


def words_containing(register: DataFrame, sign: str) -> DataFrame:
    """Raw words containing one sign, with occurrences."""
    return (sign_word_counts(register, (sign,)).drop("sign"))


def name_collisions(official_names: DataFrame, register: DataFrame) -> DataFrame:
    """(area, normalized_name, codes, code_list): standardized names that two or
    more different school codes share within one area.

    Such schools cannot be told apart by name, so linking by name alone would
    always pick the same one of them. The code list per name is short (codes
    of one area sharing one name), so collecting it is bounded."""
    coded = (register.select("area", "name", "code").distinct()
             .join(official_names.select("area", "name", "normalized_name"), ["area", "name"]))
    return (coded.groupBy("area", "normalized_name")
            .agg(F.count_distinct("code").alias("codes"), F.sort_array(F.collect_set("code")).alias("code_list"))
            .where(F.col("codes") >= 2))


def name_history(old: DataFrame, new: DataFrame) -> DataFrame:
    """(code, old_names, new_names, standard_changed) for codes whose names differ between two
    registers (area, name, code); ``standard_changed`` is false for a mere respelling."""
    def names(register: DataFrame, side: str) -> DataFrame:
        standard = standardize_official(register, repaired=True)
        return (register.join(standard, ["area", "name"]).groupBy("code")
                .agg(F.sort_array(F.collect_set("name")).alias(f"{side}_names"),
                     F.sort_array(F.collect_set("normalized_name")).alias(f"{side}_standard")))

    return (names(old, "old").join(names(new, "new"), "code").where("old_names <> new_names")
            .select("code", "old_names", "new_names", (F.col("old_standard") != F.col("new_standard")).alias("standard_changed")))
