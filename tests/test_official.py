"""Official register chain: standardization rules, vocabulary, word table and reports."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
import regex

from conftest import assert_same_rows, normalize_rows
from namefold.functions import official
from namefold.operators import register
from namefold.plans import official_jobs as oj

CASES = [
    (oj.register, oj.REGISTER_SQL),
    (oj.punctuation_census, oj.PUNCTUATION_CENSUS_SQL),
    (oj.punctuation_alphabet, oj.PUNCTUATION_ALPHABET_SQL),
    (oj.sign_word_counts, oj.SIGN_WORD_COUNTS_SQL),
    (oj.numbered_official_names, oj.NUMBERED_NAMES_SQL),
    (oj.dotted_official_names, oj.DOTTED_NAMES_SQL),
    (oj.register_code_conflicts, oj.CODE_CONFLICTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(query(spark, base), base, sql)


def test_stored_jobs(spark, mid_dir):
    assert normalize_rows(oj.official_names_job(spark, mid_dir).collect()) == normalize_rows(
        oj.official_names(spark, mid_dir).collect())
    assert_same_rows(oj.register_build(spark, mid_dir), mid_dir, oj.REGISTER_SQL)


STANDARD = [
    ("CABO CARLOS MEJIA, FAE-3  # 1", "CABO CARLOS MEJIA FAE 3 #1"),
    ("HECTOR LARA ZAMBRAN0", "HECTOR LARA ZAMBRA #0"),
    ("J0SÉ DE ANTEPARA", "J0SE DE ANTEPARA"),
    ("PEÑA <RÍO>AZUL", "PEÑA RIO AZUL"),
    ("SOL N°7", "SOL #7"), ("SOL NRO. 7", "SOL #7"), ("SOL (# 7)", "SOL #7"),
    ("SAN JUAN 2", "SAN JUA #2"),
    ("# 4 SOL", " #4 SOL"),
    ("GRAL. SOL", "GRAL. SOL"), ("F.A.E.", "F.A.E."), ("EE.UU.", "EE.UU."),
    ("I.T.S SOL", "I.T.S. SOL"),
    ("J.M.PEREZ", "J.M. PEREZ"),
    ("EE.UU.DE", "EE.UU. DE"),
    ("EE.UU.DE.", "EE.UU.DE."),
    ("J.M.NUÑEZ", "J. M. NUÑEZ"),
    ("EE.UU", "EE. UU"),
    ("INST.TEC. SOL", "INST. TEC.  SOL"),
    ("SOL D'LA PAZ", "SOL DE LA PAZ"),
    ("SOL P'LA PAZ", "SOL PARA LA PAZ"),
    ("O'NEIL", "O'NEIL"), ("D'ARCO", "D'ARCO"),
    ("L'ECOLE", "L ECOLE"),
    ("SOL°", "SOL°"),
]

REPAIRED = [
    ("HECTOR LARA ZAMBRAN0", "HECTOR LARA ZAMBRANO"),
    ("J0SÉ DE ANTEPARA", "JOSE DE ANTEPARA"),
    ("SAN JUAN 2", "SAN JUAN 2"),
    ("SOL°", "SOL"),
    ("EE.UU", "EE.UU."),
    ("# 4 SOL", "#4 SOL"),
    ("INST.TEC. SOL", "INST. TEC. SOL"),
    ("SOL N°7", "SOL #7"),
]


def _apply(spark, fn, pairs):
    df = spark.createDataFrame([(a,) for a, _ in pairs], "name string")
    return [r.out for r in df.select(fn("name").alias("out")).collect()]


def test_standardize_cases(spark):
    assert _apply(spark, official.standardize, STANDARD) == [b for _, b in STANDARD]


def test_repair_cases(spark):
    assert _apply(spark, official.repair, REPAIRED) == [b for _, b in REPAIRED]


def test_relevance_bounds(spark):
    from namefold.operators import register as reg
    counts = spark.createDataFrame([("A", 1), ("B", 2), ("C", 5)], "word string, occurrences bigint")
    got = {r.word: r.relevance for r in reg.word_relevance(counts).collect()}
    assert got == {"A": 1.0, "B": 0.75, "C": 0.0}
    same = spark.createDataFrame([("A", 3), ("B", 3)], "word string, occurrences bigint")
    assert {r.relevance for r in reg.word_relevance(same).collect()} == {1.0}


def _py_dots(w: str) -> str:
    full = regex.fullmatch
    if "." not in w:
        return w
    if full(r"[A-Z]+\.", w):
        return w
    if full(r"([A-Z]\.)+[A-Z]", w):
        return w + "."
    if full(r"([A-Z]\.)+", w):
        return w
    m = full(r"((?:[A-Z]\.)+)([A-Z]{2,})", w)
    if m:
        return m.group(1) + " " + m.group(2)
    if full(r"([A-Z]{2}\.){2}", w):
        return w
    if regex.match(r"([A-Z]{2}\.){2}[A-Z]{2,}", w):
        m = full(r"((?:[A-Z]{2}\.){2})([A-Z]{2,})", w)
        return m.group(1) + " " + m.group(2) if m else w
    return w.replace(".", ". ")


def _py_apostrophes(w: str) -> str:
    if "'" not in w:
        return w
    if "D'LA" in w:
        return w.replace("D'LA", "DE LA")
    if "P'LA" in w:
        return w.replace("P'LA", "PARA LA")
    if regex.search(r"D'[AEIOU]", w) or regex.search(r"O'[A-Z]", w):
        return w
    return w.replace("'", " ")


def py_official(name: str, repaired: bool = False) -> str:
    s = name.translate(str.maketrans("ÁÉÍÓÚÜ", "AEIOUU"))
    s = regex.sub(r"[^\p{L}\p{Nd} #.°']", " ", s)
    s = s.strip(" ")
    if repaired:
        s = regex.sub(r"(?<=\p{L})0|0(?=\p{L})", "O", s)
        s = regex.sub(r"(?<![^ ])(#|NR?[O0°]?)[ .]*([0-9])", r"#\2", s)
        s = s.replace("°", " ")
    else:
        s = regex.sub(r"(#|NR?[O0°]?)[ .]*([0-9])", r"#\2", s)
    words = regex.split(r"[ \t\n\x0b\f\r]+", s.replace("#", " #"))
    out = []
    for w in words:
        if repaired and regex.fullmatch(r"[A-Z]{2}\.[A-Z]{2}", w):
            w = w + "."
        out.append(_py_apostrophes(_py_dots(w)))
    joined = " ".join(out)
    return regex.sub(" {2,}", " ", joined).strip(" ") if repaired else joined


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("repaired", [False, True])
def test_rules_match_plain_python(spark, request, which, repaired):
    base = request.getfixturevalue(which)
    df = oj.official_repair(spark, base) if repaired else oj.official_names(spark, base)
    rows = df.collect()
    assert rows
    for r in rows:
        assert r.normalized_name == py_official(r.name, repaired), r.name


def test_words_containing(spark):
    from namefold.operators import register as reg
    # Made-up register names for the test.
    df = spark.createDataFrame([("a", "SOL D'LA PAZ N°7", "1"), ("b", "O'NEIL  O'NEIL°", "2")],
                               "area string, name string, code string")
    got = {(r.word, r.occurrences) for r in reg.words_containing(df, "'").collect()}
    assert got == {("D'LA", 1), ("O'NEIL", 1), ("O'NEIL°", 1)}
    degree = {(r.word, r.occurrences) for r in reg.words_containing(df, "°").collect()}
    assert degree == {("N°7", 1), ("O'NEIL°", 1)}


def test_words_and_collisions_follow_from_the_names(spark, mid_dir):
    names = [tuple(r) for r in oj.official_names(spark, mid_dir).collect()]
    words = {(n, i + 1, w) for _, _, n in names for i, w in enumerate(n.split(" "))}
    assert {tuple(r) for r in oj.official_name_words(spark, mid_dir).collect()} == words
    counts = Counter(w for _, _, n in names for w in n.split(" ") if w)
    assert {r.word: r.occurrences for r in oj.official_word_counts(spark, mid_dir).collect()} == counts
    codes = defaultdict(set)
    standard = {(a, n): s for a, n, s in names}
    for r in oj.register(spark, mid_dir).collect():
        codes[r.area, standard[r.area, r.name]].add(r.code)
    got = {(r.area, r.normalized_name): set(r.code_list) for r in oj.register_name_collisions(spark, mid_dir).collect()}
    assert got == {k: v for k, v in codes.items() if len(v) > 1}


def test_name_history_lists_changed_codes_only(spark):
    schema = "area string, name string, code string"
    old = spark.createDataFrame([("1", "SOL # 5", "a"), ("1", "LUNA", "b"), ("1", "MAR", "c"), ("1", "RIO", "d")], schema)
    new = spark.createDataFrame([("1", "SOL N° 5", "a"), ("2", "LUNA", "b"), ("1", "MAR AZUL", "c"), ("1", "RIO", "e")], schema)
    got = {r.code: (r.old_names, r.new_names, r.standard_changed) for r in register.name_history(old, new).collect()}
    assert got == {"a": (["SOL # 5"], ["SOL N° 5"], False), "c": (["MAR"], ["MAR AZUL"], True)}
