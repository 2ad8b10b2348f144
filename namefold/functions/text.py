"""Column expressions for cleaning and normalizing typed names.

All of these are native Spark expressions, so they run inside whole-stage
code generation (the ``transform``-based ones are interpreted lambdas, but
still JVM-side and per batch, never per-row Python).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word of a normalized name: a maximal run of Unicode letters and decimal digits.
WORD_RUN = r"[\p{L}\p{Nd}]+"

# Quote characters the survey ingest deletes: double quote and apostrophe.
QUOTES = "\"'"

# Accent folding of official names: these upper-case vowels lose their accent; Ñ and È stay.
OFFICIAL_ACCENTS_FROM = "ÁÉÍÓÚÜ"
OFFICIAL_ACCENTS_TO = "AEIOUU"

# Accent folding of the dictionary: as above, plus È.
DICTIONARY_ACCENTS_FROM = "ÁÉÈÍÓÚÜ"
DICTIONARY_ACCENTS_TO = "AEEIOUU"


def col(c: Column | str) -> Column:
    """A column from a name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


def delete_quotes(c: Column | str) -> Column:
    """Delete every double quote and apostrophe."""
    return F.translate(col(c), QUOTES, "")


def area_part(c: Column | str, strip_quotes: bool = True) -> Column:
    """One part of an area code: the number formed by the leading ASCII digits
    after leading white space (0 when there are none, or the value is null or
    empty), written with at least two digits and never truncated."""
    value = delete_quotes(c) if strip_quotes else col(c)
    number = F.coalesce(F.regexp_extract(value, r"^\s*0*([0-9]*)", 1), F.lit(""))
    return F.when(F.length(number) < 2, F.lpad(number, 2, "0")).otherwise(number)


def area_code(province: Column | str, canton: Column | str, parish: Column | str, strip_quotes: bool = True) -> Column:
    """Six-digit area code from its three parts (longer when a part exceeds 99)."""
    return F.concat(
        area_part(province, strip_quotes),
        area_part(canton, strip_quotes),
        area_part(parish, strip_quotes),
    )


def squeeze_spaces(c: Column | str) -> Column:
    """Collapse runs of ASCII spaces to one and drop leading and trailing ones.

    Tabs, no-break spaces and every other character are kept."""
    collapsed = F.regexp_replace(col(c), " {2,}", " ")
    return F.btrim(collapsed, F.lit(" "))


def clean_survey_name(c: Column | str) -> Column:
    """Survey ingest of a typed name: quotes deleted, spaces squeezed; NULL if nothing is left."""
    return F.nullif(squeeze_spaces(delete_quotes(c)), F.lit(""))


def has_survey_name(c: Column | str) -> Column:
    """True when a raw typed name keeps some character after survey cleaning."""
    return F.coalesce(col(c).rlike("[^\"' ]"), F.lit(False))


def join_word_runs(c: Column | str) -> Column:
    """The runs of letters and decimal digits, in order, joined by one space ('' if none)."""
    return F.btrim(F.regexp_replace(col(c), r"[^\p{L}\p{Nd}]+", " "), F.lit(" "))


def normalize_name(c: Column | str) -> Column:
    """The runs of letters and decimal digits, in order, joined by one space.

    Case and accents are kept; NULL when the name has no letter or digit."""
    return F.nullif(join_word_runs(c), F.lit(""))


def word_profile(normalized: Column | str) -> Column:
    """Sorted (code-point order) distinct words of a normalized name."""
    return F.sort_array(F.array_distinct(F.split(col(normalized), " ")))


def profile_key(profile: Column | str) -> Column:
    """A profile written as one string: its words joined by one space."""
    return F.array_join(col(profile), " ")


def key_words(key: Column | str) -> Column:
    """Inverse of :func:`profile_key`."""
    return F.split(col(key), " ")


def fold_accents(c: Column | str, source: str = OFFICIAL_ACCENTS_FROM, target: str = OFFICIAL_ACCENTS_TO) -> Column:
    """Map accented letters character by character (default: official-name folding)."""
    return F.translate(col(c), source, target)


def comparison_words(c: Column | str) -> Column:
    """The distinct words used to compare a survey name with an official one.

    Quotes are deleted, the name is upper-cased, ÁÉÍÓÚÜ are folded, and the
    distinct runs of letters and digits are kept (in order of appearance)."""
    folded = fold_accents(F.upper(delete_quotes(c)))
    return F.array_distinct(F.regexp_extract_all(folded, F.lit(WORD_RUN), 0))


def comparison_set(c: Column | str) -> Column:
    """:func:`comparison_words` sorted, so equal sets compare equal."""
    return F.sort_array(comparison_words(c))


def reduce_word(c: Column | str) -> Column:
    """Dictionary reduction of one word: upper-cased, then ÁÉÈÍÓÚÜ folded; spaces kept."""
    return F.translate(F.upper(col(c)), DICTIONARY_ACCENTS_FROM, DICTIONARY_ACCENTS_TO)


def edit_distance(a: Column | str, b: Column | str) -> Column:
    """Levenshtein distance in characters divided by the longer length (0.0 for two empty strings)."""
    longer = F.greatest(F.length(col(a)), F.length(col(b)))
    return F.when(longer == 0, F.lit(0.0)).otherwise(F.levenshtein(col(a), col(b)) / longer)


EDIT_DISTANCE_SQL_FUNCTION = (
    "CREATE OR REPLACE TEMPORARY FUNCTION edit_distance(a STRING, b STRING) RETURNS DOUBLE "
    "RETURN CASE WHEN greatest(length(a), length(b)) = 0 THEN 0.0D "
    "ELSE levenshtein(a, b) / greatest(length(a), length(b)) END")


def register_sql_functions(spark) -> None:
    """Make ``edit_distance(a, b)`` callable from Spark SQL in this session."""
    spark.sql(EDIT_DISTANCE_SQL_FUNCTION)


def all_digits(c: Column | str) -> Column:
    """True for a non-empty word of decimal digits only."""
    return col(c).rlike(r"^\p{Nd}+\z")


def has_letter(c: Column | str) -> Column:
    """True when the value holds at least one Unicode letter."""
    return col(c).rlike(r"\p{L}")


def has_letter_or_digit(c: Column | str) -> Column:
    """True when the value holds a Unicode letter or decimal digit (so it normalizes)."""
    return col(c).rlike(r"[\p{L}\p{Nd}]")


def ordered_pairs(words: Column | str) -> Column:
    """All pairs (a, b) of a sorted word array with a before b, as structs.

    Used for co-occurrence counts, where the pairs of one profile are the
    result itself; profiles are short, so this stays linear in the data."""
    arr = col(words)
    n = F.size(arr)
    return F.when(
        n >= 2,
        F.flatten(F.transform(
            F.sequence(F.lit(1), n - 1),
            lambda i: F.transform(
                F.slice(arr, i + 1, n),
                lambda b: F.struct(F.element_at(arr, i).alias("a"), b.alias("b")),
            ),
        )),
    ).otherwise(F.array().cast("array<struct<a:string,b:string>>"))
