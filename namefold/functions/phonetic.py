"""Phonetic keys: American Soundex per word, built on Spark's native ``soundex``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from namefold.functions.text import col


def soundex_word(word: Column) -> Column:
    """Soundex of an upper-cased word; characters other than A-Z after the first
    are dropped before coding, so they neither code nor separate equal codes.
    A word not starting with A-Z is its own code."""
    up = F.upper(word)
    first = F.substring(up, 1, 1)
    rest = F.regexp_replace(F.substring(up, 2, 1 << 30), "[^A-Z]", "")
    return F.when(first.rlike("^[A-Z]\\z"), F.soundex(F.concat(first, rest))).otherwise(up)


def phonetic_key(normalized: Column | str) -> Column:
    """Distinct Soundex codes of the words, sorted and joined by one space."""
    codes = F.transform(F.split(col(normalized), " "), soundex_word)
    return F.array_join(F.sort_array(F.array_distinct(codes)), " ")
