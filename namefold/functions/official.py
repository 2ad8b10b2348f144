"""Column expressions that standardize official register names.

The register rules run in this order: fold accents, blank punctuation, mark
school numbers with ``#``, split into words, fix dotted abbreviations, fix
apostrophes, rejoin. :func:`standardize` keeps the rules exactly as the
register script has them, quirks included; :func:`repair` adds the repairs
the rules are known to lack (zero typed for O, markers inside words, stray
degree signs, ``EE.UU`` without its final dot, doubled and edge spaces).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from namefold.functions.text import col, fold_accents

# Characters kept by the punctuation blanking besides letters, digits and spaces.
KEPT_SIGNS = "#.°'"

# Any single character that is blanked: not a letter, decimal digit, space or kept sign.
BLANKED_SIGN = r"[^\p{L}\p{Nd} #.°']"

# A school-number marker (#, or N with optional R and optional O, 0 or °),
# plus spaces and dots after it, followed by a digit.
NUMBER_MARKER = r"(#|NR?[O0°]?)[ .]*([0-9])"

# The same marker, only where it starts a word.
NUMBER_MARKER_AT_WORD_START = r"(?<![^ ])(#|NR?[O0°]?)[ .]*([0-9])"

# A zero touching a letter, read as the letter O.
ZERO_FOR_O = r"(?<=\p{L})0|0(?=\p{L})"


def _lit(s: str) -> Column:
    return F.lit(s)


def blank_punctuation(c: Column | str) -> Column:
    """Turn each blanked sign into one space, then trim spaces (no collapsing)."""
    blanked = F.regexp_replace(col(c), BLANKED_SIGN, " ")
    return F.regexp_replace(blanked, "^ +| +$", "")


def mark_numbers(c: Column | str, word_start_only: bool = False) -> Column:
    """Rewrite a number marker before a digit to ``#``: ``N°7``, ``NRO. 7`` -> ``#7``."""
    pattern = NUMBER_MARKER_AT_WORD_START if word_start_only else NUMBER_MARKER
    return F.regexp_replace(col(c), pattern, "#$2")


def split_words(c: Column | str) -> Column:
    """Put a space before each ``#`` and split on white space (a leading empty word stays)."""
    return F.split(F.replace(col(c), _lit("#"), _lit(" #")), r"\s+")


def fix_dots(w: Column) -> Column:
    """The eight dot rules for one word; the first that matches wins.

    1 no dot: unchanged; 2 letters and one final dot: unchanged; 3 dotted
    initials then one bare letter: dot appended; 4 dotted initials: unchanged;
    5 dotted initials then 2+ letters: space after the initials; 6 two dotted
    letter pairs: unchanged; 7 two dotted pairs then 2+ letters: space after
    the pairs when only letters follow; 8 otherwise a space after every dot."""
    return (F.when(~w.contains("."), w)
            .when(w.rlike(r"^[A-Z]+\.\z"), w)
            .when(w.rlike(r"^([A-Z]\.)+[A-Z]\z"), F.concat(w, _lit(".")))
            .when(w.rlike(r"^([A-Z]\.)+\z"), w)
            .when(w.rlike(r"^([A-Z]\.)+[A-Z]{2,}\z"),
                  F.regexp_replace(w, r"^((?:[A-Z]\.)+)([A-Z]{2,})\z", "$1 $2"))
            .when(w.rlike(r"^([A-Z]{2}\.){2}\z"), w)
            .when(w.rlike(r"^([A-Z]{2}\.){2}[A-Z]{2,}"),
                  F.regexp_replace(w, r"^((?:[A-Z]{2}\.){2})([A-Z]{2,})\z", "$1 $2"))
            .otherwise(F.replace(w, _lit("."), _lit(". "))))


def fix_apostrophes(w: Column) -> Column:
    """The five apostrophe rules for one word; the first that matches wins.

    1 no apostrophe: unchanged; 2 ``D'LA`` -> ``DE LA``; 3 ``P'LA`` ->
    ``PARA LA``; 4 ``D'`` before a vowel or ``O'`` before a letter: unchanged;
    5 otherwise each apostrophe becomes a space."""
    return (F.when(~w.contains("'"), w)
            .when(w.contains("D'LA"), F.replace(w, _lit("D'LA"), _lit("DE LA")))
            .when(w.contains("P'LA"), F.replace(w, _lit("P'LA"), _lit("PARA LA")))
            .when(w.rlike("D'[AEIOU]") | w.rlike("O'[A-Z]"), w)
            .otherwise(F.replace(w, _lit("'"), _lit(" "))))


def complete_dotted_pairs(w: Column) -> Column:
    """``EE.UU`` -> ``EE.UU.``: two dotted letter pairs missing the final dot."""
    return F.when(w.rlike(r"^[A-Z]{2}\.[A-Z]{2}\z"), F.concat(w, _lit("."))).otherwise(w)


def standardize(name: Column | str) -> Column:
    """Official-name standardization exactly as the register rules define it."""
    reduced = blank_punctuation(fold_accents(name))
    words = split_words(mark_numbers(reduced))
    return F.array_join(F.transform(words, lambda w: fix_apostrophes(fix_dots(w))), " ")


def repair(name: Column | str) -> Column:
    """Standardization plus the missing repairs; the result has single spaces and no edge spaces."""
    reduced = blank_punctuation(fold_accents(name))
    zero_fixed = F.regexp_replace(reduced, ZERO_FOR_O, "O")
    numbered = mark_numbers(zero_fixed, word_start_only=True)
    no_degree = F.replace(numbered, _lit("°"), _lit(" "))
    words = split_words(no_degree)
    fixed = F.transform(words, lambda w: fix_apostrophes(fix_dots(complete_dotted_pairs(w))))
    joined = F.regexp_replace(F.array_join(fixed, " "), " {2,}", " ")
    return F.regexp_replace(joined, "^ | $", "")


def punctuation_signs(folded: Column | str) -> Column:
    """Every blanked sign of a (folded) name, repeats included, as an array."""
    return F.regexp_extract_all(col(folded), F.lit(BLANKED_SIGN), 0)
