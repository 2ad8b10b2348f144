"""Survey names: counted corpus, normalized names, word profiles and per-area word weights.

The chain is ``build_corpus -> normalize_names -> group_normalized ->
group_profiles -> (area_words, area_stats) -> area_idf``. Each step is one
aggregation keyed by ``area`` plus a finer key, so every shuffle is spread
over many keys even when one area is very large, and partial (map-side)
aggregation shrinks repeated keys before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namefold.functions import text


def build_corpus(raw: DataFrame, province: str = "province", canton: str = "canton",
                 parish: str = "parish", name: str = "school_name") -> DataFrame:
    """Raw survey rows -> (area, name, occurrences).

    Quotes are deleted, the area code is built from its three parts, spaces
    are squeezed, rows without a name are dropped and the rest are counted.
    Repeated rows each count."""
    # A cleaned name is empty exactly when the raw value holds only quotes and
    # spaces; testing the raw value keeps the cleaning out of the filter.
    rows = raw.where(text.has_survey_name(name)).select(
        text.area_code(province, canton, parish).alias("area"),
        text.squeeze_spaces(text.delete_quotes(name)).alias("name"),
    )
    return rows.groupBy("area", "name").agg(F.count(F.lit(1)).alias("occurrences"))


def normalize_names(corpus: DataFrame) -> DataFrame:
    """Corpus -> (area, name, normalized_name), dropping names with no letter or digit."""
    return normalized_with_occurrences(corpus).select("area", "name", "normalized_name")


def normalized_with_occurrences(corpus: DataFrame) -> DataFrame:
    """Corpus rows that normalize, with their occurrences (no join needed: one pass).

    A name normalizes to nothing exactly when it has no letter or digit, so
    that cheap test filters the rows and the normalization runs once."""
    return (corpus.where(text.has_letter_or_digit("name"))
            .select("area", "name", "occurrences", text.join_word_runs("name").alias("normalized_name")))


def group_normalized(named: DataFrame) -> DataFrame:
    """(area, name, occurrences, normalized_name) -> one row per (area, normalized_name)
    with the number of spellings, their summed occurrences and the word profile."""
    return (named.groupBy("area", "normalized_name")
            .agg(F.count(F.lit(1)).alias("name_count"), F.sum("occurrences").cast("bigint").alias("occurrences"))
            .withColumn("profile", text.word_profile("normalized_name")))


def group_normalized_by_words(named: DataFrame) -> DataFrame:
    """The survey script's own grouping: name_count is the word count w of the
    normalized name (repeats included) and occurrences are multiplied by w."""
    grouped = named.groupBy("area", "normalized_name").agg(F.sum("occurrences").alias("s"))
    words = F.size(F.split("normalized_name", " ")).cast("bigint")
    return grouped.select(
        "area", "normalized_name",
        words.alias("name_count"),
        (F.col("s") * words).cast("bigint").alias("occurrences"),
        text.word_profile("normalized_name").alias("profile"),
    )


def group_profiles(groups: DataFrame) -> DataFrame:
    """Normalized-name groups -> one row per (area, profile)."""
    return groups.groupBy("area", "profile").agg(
        F.count(F.lit(1)).alias("normalized_count"),
        F.sum("name_count").cast("bigint").alias("name_count"),
        F.sum("occurrences").cast("bigint").alias("occurrences"),
    )


def with_key(profiles: DataFrame) -> DataFrame:
    """Add ``key``: the profile's words joined by one space."""
    return profiles.withColumn("key", text.profile_key("profile"))


def area_words(profiles: DataFrame) -> DataFrame:
    """Document frequency per area: how many of the area's profiles hold each word.

    Profiles are unique per area, so a plain count is exact."""
    return (profiles.select("area", F.explode("profile").alias("word"))
            .groupBy("area", "word").agg(F.count(F.lit(1)).alias("profile_count")))


def area_stats(profiles: DataFrame) -> DataFrame:
    """Number of distinct profiles per area."""
    return profiles.groupBy("area").agg(F.count(F.lit(1)).alias("profile_count"))


def area_idf(words: DataFrame, stats: DataFrame) -> DataFrame:
    """idf = log10(profiles in area / profiles in area holding the word).

    ``stats`` has one row per area, far fewer rows than ``words``; adaptive
    execution broadcasts it when its measured size allows."""
    s = stats.select("area", F.col("profile_count").alias("area_profiles"))
    return (words.join(s, "area")
            .select("area", "word", "profile_count",
                    F.log10(F.col("area_profiles") / F.col("profile_count")).alias("idf")))


def word_idf(profiles: DataFrame) -> DataFrame:
    """(area, word, profile_count, idf) straight from the profiles table."""
    return area_idf(area_words(profiles), area_stats(profiles))


def reduction_report(named: DataFrame) -> DataFrame:
    """Distinct raw names, normalized names and profiles over all areas."""
    profile = text.profile_key(text.word_profile("normalized_name"))
    return named.agg(
        F.count_distinct("name").alias("raw_names"),
        F.count_distinct("normalized_name").alias("normalized_names"),
        F.count_distinct(profile).alias("profiles"),
    )


def approx_reduction_by_area(named: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per-area distinct counts estimated with HLL sketches (DataSketches).

    Sketches merge map-side, so a huge area costs one small sketch per task
    instead of a shuffle of its distinct values. A sketch keeps small sets as
    a list of 26-bit hash coupons, so small areas come out essentially exact;
    large ones have a relative standard error near 1.04 / sqrt(2^14) = 0.8%."""
    profile = text.profile_key(text.word_profile("normalized_name"))

    def estimate(c):
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k)).cast("double")

    return named.groupBy("area").agg(
        estimate(F.col("name")).alias("raw_names"),
        estimate(F.col("normalized_name")).alias("normalized_names"),
        estimate(profile).alias("profiles"),
    )


def profile_ranking(profiles: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` most frequent profiles of each area (occurrences desc, key asc).

    A ``row_number() <= k`` filter lets Spark insert a partial per-group limit
    before the shuffle, so a hot area sends only k rows per task."""
    keyed = profiles.select("area", text.profile_key("profile").alias("profile_key"), "occurrences")
    w = Window.partitionBy("area").orderBy(F.col("occurrences").desc(), F.col("profile_key").asc())
    ranked = keyed.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)
    return ordered_report(ranked.select("area", "rank", "profile_key", "occurrences"), ["area", "rank"])


def ordered_report(df: DataFrame, by: list, limit: int | None = None) -> DataFrame:
    """Order a result for reading (columns or expressions, e.g. ``F.col('n').desc()``),
    optionally keeping the first ``limit`` rows as an excerpt."""
    out = df.orderBy(*by)
    return out.limit(limit) if limit else out


def name_drift(raw: DataFrame, province: str = "province", canton: str = "canton", parish: str = "parish",
               name: str = "school_name", collected: str = "collected_at") -> DataFrame:
    """(area, week, forms, new_names, new_profiles): per area and collection week
    (Monday start, UTC), the forms collected and how many typed spellings and
    word profiles were seen there for the first time.

    Rows without a collection time or a name are left out. Each spelling's
    first week is one aggregation over (area, name); profiles take the first
    week of their earliest spelling; every step aggregates partially first."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(collected) / F.lit(86_400_000_000)).cast("int"))
    rows = (raw.where(text.has_survey_name(name) & F.col(collected).isNotNull())
            .select(text.area_code(province, canton, parish).alias("area"),
                    text.squeeze_spaces(text.delete_quotes(name)).alias("name"),
                    F.date_trunc("week", day).cast("date").alias("week")))
    firsts = rows.groupBy("area", "name").agg(F.min("week").alias("week"))
    forms = rows.groupBy("area", "week").agg(F.count(F.lit(1)).alias("forms"))
    new_names = firsts.groupBy("area", "week").agg(F.count(F.lit(1)).alias("new_names"))
    keyed = firsts.where(text.has_letter_or_digit("name")).select(
        "area", "week", text.profile_key(text.word_profile(text.join_word_runs("name"))).alias("key"))
    new_profiles = (keyed.groupBy("area", "key").agg(F.min("week").alias("week"))
                    .groupBy("area", "week").agg(F.count(F.lit(1)).alias("new_profiles")))
    return (forms.join(new_names, ["area", "week"], "left").join(new_profiles, ["area", "week"], "left")
            .select("area", "week", "forms",
                    F.coalesce("new_names", F.lit(0)).alias("new_names"),
                    F.coalesce("new_profiles", F.lit(0)).alias("new_profiles")))
