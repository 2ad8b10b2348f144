"""Resolution, repairs and reviews against plain-Python recomputation of their definitions."""

from __future__ import annotations

import pytest
import regex

from conftest import assert_same_rows
from namefold.plans import resolution_jobs as rj

SQL_CASES = [
    (rj.exact_register_matches, rj.EXACT_MATCHES_SQL),
    (rj.adjacent_area_duplicates, rj.ADJACENT_DUPLICATES_SQL),
    (rj.word_cooccurrence, rj.WORD_COOCCURRENCE_SQL),
    (rj.survey_unknown_word_counts, rj.UNKNOWN_WORD_COUNTS_SQL),
    (rj.reviewed_pair_conflicts, rj.PAIR_CONFLICTS_SQL),
    (rj.match_threshold_tuning, rj.THRESHOLD_TUNING_SQL),
    (rj.jaccard_profile_pairs, rj.JACCARD_PAIRS_SQL),
    (rj.tfidf_cosine_pairs, rj.TFIDF_PAIRS_SQL),
]


@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), odd_dir, sql)


@pytest.fixture(scope="module", params=["mid_dir", "odd_dir"])
def st(request, spark):
    return rj.Stages(spark, request.getfixturevalue(request.param))


WORD = regex.compile(r"[\p{L}\p{Nd}]+")


def comparison_words(name: str) -> set:
    folded = name.replace('"', "").replace("'", "").upper().translate(str.maketrans("ÁÉÍÓÚÜ", "AEIOUU"))
    return set(WORD.findall(folded))


def profile_key(normalized: str) -> str:
    return " ".join(sorted(set(normalized.split(" "))))


def _medoids(st):
    occ = {(r.area, r.key): r.occurrences for r in st.profiles.collect()}
    sim = {}
    for r in st.pairs.collect():
        sim[(r.area, r.a, r.b)] = sim[(r.area, r.b, r.a)] = r.sim
    members = {}
    for r in st.clusters.collect():
        members.setdefault((r.area, r.cluster), []).append(r.key)
    spelling = {}
    for r in st.named.collect():
        k = (r.area, profile_key(r.normalized_name))
        cand = (-r.occurrences, r.name)
        spelling[k] = min(spelling.get(k, cand), cand)
    out = {}
    for (area, cluster), keys in members.items():
        scored = []
        for m in keys:
            score = sum(occ[(area, x)] * (1.0 if x == m else sim.get((area, m, x), 0.0)) for x in keys)
            scored.append((-round(score, 9), m))
        medoid = min(scored)[1]
        out[(area, cluster)] = (medoid, spelling[(area, medoid)][1], sum(occ[(area, k)] for k in keys))
    return out


def test_medoids(st):
    got = {(r.area, r.cluster): (r.medoid, r.name, r.occurrences) for r in st.medoids.collect()}
    assert got == _medoids(st)


def _links(st):
    reg = {}
    for r in st.register.collect():
        reg.setdefault(r.area, []).append((r.code, comparison_words(r.name)))
    out = {}
    for r in st.medoids.collect():
        words = comparison_words(r.name)
        best = None
        for code, rw in reg.get(r.area, []):
            if not rw or not words:
                continue
            s = len(words & rw) / len(words | rw)
            if best is None or (-s, code) < (-best[1], best[0]):
                best = (code, s)
        out[(r.area, r.cluster)] = best if best and best[1] >= 0.5 else (None, None)
    return out


def test_register_linking(st):
    got = {(r.area, r.cluster): (r.code, r.sim) for r in st.linked.collect()}
    exp = _links(st)
    assert set(got) == set(exp)
    for k, (code, s) in exp.items():
        assert got[k][0] == code, k
        assert (s is None and got[k][1] is None) or abs(got[k][1] - s) < 1e-12


def test_area_reassignment_and_reports(st):
    linked = {(r.area, r.cluster): (r.medoid, r.code) for r in st.linked.collect()}
    occ = {(r.area, r.cluster): r.occurrences for r in st.medoids.collect()}
    adj = {}
    for r in st.neighbors.collect():
        adj.setdefault(r.area, set()).add(r.neighbor)
    by_area = {}
    for (area, cluster), (medoid, code) in linked.items():
        by_area.setdefault(area, []).append((cluster, set(medoid.split(" ")), code))
    exp = {}
    for (area, cluster), (medoid, code) in linked.items():
        exp[(area, cluster)] = area
        if code is not None:
            continue
        own = set(medoid.split(" "))
        best = None
        for nb in sorted(adj.get(area, ())):
            for c2, words, code2 in by_area.get(nb, []):
                s = len(own & words) / len(own | words)
                if s < 0.8 - 1e-9:
                    continue
                if code2 is None and occ[(nb, c2)] <= occ[(area, cluster)]:
                    continue
                rank = (code2 is None, -s, -occ[(nb, c2)], nb, c2)
                best = min(best, rank) if best else rank
        if best:
            exp[(area, cluster)] = best[3]
    got = {(r.area, r.cluster): r.assigned_area for r in st.reassigned.collect()}
    assert got == exp
    # Unlisted candidates and unseen register rows follow from the tables above.
    med = {(r.area, r.cluster): (r.name, r.occurrences) for r in st.medoids.collect()}
    unlisted = {k: med[k] for k, (_, code) in linked.items()
                if code is None and exp[k] == k[0] and med[k][1] >= 20}
    got_unlisted = {(r.area, r.cluster): (r.name, r.occurrences)
                    for r in rj.resolve.unlisted_candidates(st.linked, st.medoids, st.reassigned).collect()}
    assert got_unlisted == unlisted
    seen = {code for _, code in linked.values() if code}
    unseen = {(r.area, r.name, r.code) for r in st.register.collect() if r.code not in seen}
    got_unseen = {tuple(r) for r in rj.resolve.unseen_schools(st.register, st.linked).collect()}
    assert got_unseen == unseen


def test_mapping_and_coverage(st):
    clusters = {(r.area, r.key): r.cluster for r in st.clusters.collect()}
    linked = {(r.area, r.cluster): (r.medoid, r.code) for r in st.linked.collect()}
    exp = {}
    for r in st.named.collect():
        c = clusters[(r.area, profile_key(r.normalized_name))]
        exp[(r.area, r.name)] = (r.occurrences, c) + linked[(r.area, c)]
    got = {(r.area, r.name): (r.occurrences, r.cluster, r.medoid, r.code) for r in st.mapping.collect()}
    assert got == exp
    cov = {}
    for (area, _), (o, c, _, code) in exp.items():
        total, linked_o, cs = cov.get(area, (0, 0, set()))
        cov[area] = (total + o, linked_o + (o if code else 0), cs | {c})
    got_cov = {r.area: (r.occurrences, r.linked_occurrences, r.linked_share, r.clusters)
               for r in rj.resolve.link_coverage(st.mapping).collect()}
    assert got_cov == {a: (t, lo, lo / t, len(cs)) for a, (t, lo, cs) in cov.items()}


def soundex(word: str) -> str:
    codes = {**dict.fromkeys("BFPV", "1"), **dict.fromkeys("CGJKQSXZ", "2"), **dict.fromkeys("DT", "3"),
             "L": "4", **dict.fromkeys("MN", "5"), "R": "6"}
    up = word.upper()
    if not up or not ("A" <= up[0] <= "Z"):
        return up
    out, last = up[0], codes.get(up[0], "")
    for ch in up[1:]:
        if not ("A" <= ch <= "Z"):
            continue
        if ch in "HW":
            continue
        code = codes.get(ch, "")
        if code and code != last:
            out += code
        last = code
        if len(out) == 4:
            break
    return out.ljust(4, "0")


def test_phonetic_groups(spark, st):
    exp = {}
    for r in st.groups.collect():
        key = " ".join(sorted({soundex(w) for w in r.normalized_name.split(" ")}))
        n, o = exp.get((r.area, key), (0, 0))
        exp[(r.area, key)] = (n + 1, o + r.occurrences)
    got = {(r.area, r.phonetic_key): (r.name_count, r.occurrences)
           for r in rj.phonetic_groups(spark, st.base_dir).collect()}
    assert got == exp
    assert [soundex(w) for w in ("ROBERT", "RUPERT", "ASHCRAFT", "TYMCZAK", "PFISTER")] == \
        ["R163", "R163", "A261", "T522", "P236"]


def test_spelling_correction(st):
    known = {r.word for r in st.known.collect()}
    freq = {}
    groups = st.groups.collect()
    for r in groups:
        for w in set(r.normalized_name.split(" ")):
            freq[(r.area, w)] = freq.get((r.area, w), 0) + r.occurrences
    cands = {}
    for r in st.variants.collect():
        for w, v in ((r.a, r.b), (r.b, r.a)):
            cands[(r.area, w, v)] = min(cands.get((r.area, w, v), 9.0), r.distance)
    for r in st.transposed.collect():
        d = 1.0 / max(len(r.a), len(r.b))
        for w, v in ((r.a, r.b), (r.b, r.a)):
            cands[(r.area, w, v)] = min(cands.get((r.area, w, v), 9.0), d)
    best = {}
    for (area, w, v), d in cands.items():
        if w in known or w.isdigit() or (area, v) not in freq:
            continue
        if not (v in known or freq[(area, v)] > freq[(area, w)]):
            continue
        rank = (v not in known, d, -freq[(area, v)], v)
        if (area, w) not in best or rank < best[(area, w)]:
            best[(area, w)] = rank
    exp = {(r.area, r.normalized_name): " ".join(best[(r.area, w)][3] if (r.area, w) in best else w
                                                 for w in r.normalized_name.split(" ")) for r in groups}
    got = {(r.area, r.normalized_name): r.corrected_name
           for r in rj.repair.correct_spelling(st.groups, st.known, st.variants, st.transposed).collect()}
    assert got == exp


def word_breaks(words: list, known: set) -> str:
    out, i = [], 0
    while i < len(words):
        w = words[i]
        if i + 1 < len(words) and not (w in known and words[i + 1] in known) and w + words[i + 1] in known:
            out.append(w + words[i + 1])
            i += 2
            continue
        if w not in known:
            cut = next((c for c in range(1, len(w)) if w[:c] in known and w[c:] in known), None)
            if cut:
                out += [w[:cut], w[cut:]]
                i += 1
                continue
        out.append(w)
        i += 1
    return " ".join(out)


def test_word_break_repair(spark, st):
    known = {r.word for r in st.known.collect()}
    exp = {(r.area, r.normalized_name): word_breaks(r.normalized_name.split(" "), known) for r in st.groups.collect()}
    got = {(r.area, r.normalized_name): r.repaired_name for r in rj.repair.repair_word_breaks(st.groups, st.known).collect()}
    assert got == exp
    examples = spark.createDataFrame([("a", "3 DE NO VIEMBRE ESC", 1), ("a", "3 DENOVIEMBRE", 1)],
                                     "area string, normalized_name string, occurrences long")
    lexicon = spark.createDataFrame([("DE",), ("NOVIEMBRE",)], "word string")
    got = {r.normalized_name: r.repaired_name for r in rj.repair.repair_word_breaks(examples, lexicon).collect()}
    assert got == {"3 DE NO VIEMBRE ESC": "3 DE NOVIEMBRE ESC", "3 DENOVIEMBRE": "3 DE NOVIEMBRE"}


def test_cluster_quality(st):
    clusters = {(r.area, r.key): r.cluster for r in st.clusters.collect()}

    def key(name):
        cleaned = regex.sub(r"^ | $", "", regex.sub(" {2,}", " ", name.replace('"', "").replace("'", "")))
        runs = WORD.findall(cleaned)
        return " ".join(sorted(set(runs))) if runs else None

    tp = fp = fn = used = 0
    for r in st.labels.collect():
        c1, c2 = clusters.get((r.area, key(r.name_1))), clusters.get((r.area, key(r.name_2)))
        if c1 is None or c2 is None:
            continue
        used += 1
        same = c1 == c2
        tp += r.label and same
        fp += (not r.label) and same
        fn += r.label and not same
    row = rj.review.cluster_quality(st.labels, st.clusters).first()
    assert (row.pairs, row.true_pos, row.false_pos, row.false_neg) == (used, tp, fp, fn)


def test_cluster_stability(spark, st):
    import brute
    nodes = [(r.area, r.key) for r in st.profiles.collect()]
    pairs = [(r.area, r.a, r.b, r.sim) for r in st.pairs.collect()]
    loose = brute.dbscan(nodes, [(a, x, y) for a, x, y, _ in pairs])
    strict = brute.dbscan(nodes, [(a, x, y) for a, x, y, s in pairs if s >= 0.6 - 1e-9])
    groups = {}
    for n, (cluster, _) in loose.items():
        groups.setdefault((n[0], cluster), []).append(strict[n][0])
    exp = {k: (len(v), len(set(v))) for k, v in groups.items() if len(set(v)) > 1}
    got = {(r.area, r.cluster): (r.members, r.strict_clusters)
           for r in rj.cluster_stability(spark, st.base_dir).collect()}
    assert got == exp


def test_end_job_keeps_numbers_apart_and_links_misfiled_names(spark, tmp_path):
    """Made-up schools: two that differ in their number, and one whose forms were partly filed next door."""
    typed = [("1", "12 DE ABRIL", 9), ("1", "ESC 12 DE ABRIL", 5), ("1", "13 DE ABRIL", 8), ("1", "ESC 13 DE ABRIL", 4),
             ("2", "LUIS CORDERO VEGA", 9), ("2", "ESC LUIS CORDERO VEGA", 5), ("1", "LUIS CORDERO VEGA", 2)]
    forms = [(str(parish), name) for parish, name, n in typed for _ in range(n)]
    stamp = "timestamp '2003-04-01 10:00:00'"
    write = lambda df, name: df.write.parquet(f"{tmp_path}/{name}.parquet")
    write(spark.createDataFrame(forms, "parish string, school_name string").selectExpr(
        "monotonically_increasing_id() form_id", "'1' province", "'1' canton", "parish", "'1' grade", "school_name",
        f"{stamp} collected_at", f"{stamp} received_at", "'a' source_file"), "survey_responses")
    schools = [("00012", "12 DE ABRIL", "1"), ("00013", "13 DE ABRIL", "1"), ("00020", "LUIS CORDERO VEGA", "2")]
    write(spark.createDataFrame(schools, "school_code string, official_name string, parish string").selectExpr(
        "school_code", "official_name", "'' regime", "'1' province", "'1' canton", "parish"), "register_extract")
    write(spark.createDataFrame([("de",), ("abril",)], "word string"), "dictionary_words")
    write(spark.createDataFrame([("LUIS",), ("CORDERO",), ("VEGA",)], "word string"), "personal_names")
    write(spark.createDataFrame([("010101", "010102"), ("010102", "010101")], "area string, neighbor string"), "area_neighbors")
    write(spark.createDataFrame([("ESC.", "ESCUELA")], "abbreviation string, expansion string"), "abbreviations")
    got = {(r.area, r.name): r for r in rj.name_resolution_job(spark, str(tmp_path)).collect()}
    assert len(got) == len(typed)
    assert got["010101", "12 DE ABRIL"].cluster != got["010101", "13 DE ABRIL"].cluster
    assert [got["010101", f"{n} DE ABRIL"].code for n in (12, 13)] == ["00012", "00013"]
    moved = got["010101", "LUIS CORDERO VEGA"]
    assert (moved.assigned_area, moved.code) == ("010102", "00020")


def test_link_accuracy_counts_clear_verdicts(spark):
    reviews = spark.createDataFrame([("1", "A", "x"), ("1", "A", "x"), ("1", "A", None), ("1", "B", "y"), ("1", "B", "x"), ("1", "C", None),
                                     ("1", "D", "z"), ("1", "E", "e"), ("1", "F", "f")], "area string, name string, school_code string")
    mapping = spark.createDataFrame([("1", "A", "x"), ("1", "B", "y"), ("1", "C", "c"), ("1", "D", None), ("1", "E", "w")],
                                    "area string, name string, code string")
    assert tuple(rj.review.link_accuracy(reviews, mapping).first()) == (3, 1, 1, 1, 1 / 3, 1, 1)
