"""Brute-force references in plain Python: every pair is tried, nothing is filtered."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import combinations


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def by_area(rows):
    out = defaultdict(list)
    for area, *rest in rows:
        out[area].append(rest if len(rest) > 1 else rest[0])
    return out


def jaccard_pairs(profiles, threshold):
    """profiles: [(area, key, words)] -> {(area, a, b): sim}."""
    out = {}
    for area, items in by_area(profiles).items():
        for (ka, wa), (kb, wb) in combinations(sorted(items), 2):
            sa, sb = set(wa), set(wb)
            inter = len(sa & sb)
            union = len(sa | sb)
            if inter >= threshold * union - 1e-9:
                out[(area, ka, kb)] = inter / union
    return out


def cosine_pairs(profiles, idf, threshold):
    """profiles: [(area, key, words)], idf: {(area, word): w} -> {(area, a, b): sim}."""
    out = {}
    for area, items in by_area(profiles).items():
        vec = {}
        for k, ws in items:
            vec[k] = {w: idf[(area, w)] for w in ws}
        for ka, kb in combinations(sorted(vec), 2):
            na = math.sqrt(sum(v * v for v in vec[ka].values()))
            nb = math.sqrt(sum(v * v for v in vec[kb].values()))
            if na == 0 or nb == 0:
                continue
            dot = sum(vec[ka][w] * vec[kb][w] for w in vec[ka].keys() & vec[kb].keys())
            sim = dot / (na * nb)
            if sim >= threshold - 1e-9:
                out[(area, ka, kb)] = sim
    return out


def edit_pairs(words, ratio):
    """words: [(area, word)] -> {(area, a, b): distance}."""
    out = {}
    for area, items in by_area(words).items():
        for a, b in combinations(sorted(set(items)), 2):
            longer = max(len(a), len(b))
            if abs(len(a) - len(b)) > ratio * longer + 1e-9:
                continue
            d = levenshtein(a, b) / longer
            if d <= ratio:
                out[(area, a, b)] = d
    return out


def one_edit_kind(a: str, b: str):
    if len(a) == len(b):
        diff = [i for i in range(len(a)) if a[i] != b[i]]
        if len(diff) == 1:
            return "substitution"
        if len(diff) == 2 and diff[1] == diff[0] + 1 and a[diff[0]] == b[diff[1]] and a[diff[1]] == b[diff[0]]:
            return "transposition"
        return None
    if abs(len(a) - len(b)) == 1:
        s, t = (a, b) if len(a) < len(b) else (b, a)
        for i in range(len(t)):
            if t[:i] + t[i + 1:] == s:
                return "indel"
    return None


def one_edit_pairs(words):
    out = {}
    for area, items in by_area(words).items():
        for a, b in combinations(sorted(set(items)), 2):
            kind = one_edit_kind(a, b)
            if kind:
                out[(area, a, b)] = kind
    return out


def components(nodes, edges):
    """nodes: [(area, key)], edges: [(area, a, b)] -> {(area, key): smallest key of its component}."""
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for area, a, b in edges:
        ra, rb = find((area, a)), find((area, b))
        if ra != rb:
            if ra[1] < rb[1]:
                parent[rb] = ra
            else:
                parent[ra] = rb
    return {n: find(n)[1] for n in nodes}


def dbscan(nodes, edges, min_pts=3):
    """-> {(area, key): (cluster, role)}."""
    nbrs = defaultdict(set)
    for area, a, b in edges:
        nbrs[(area, a)].add((area, b))
        nbrs[(area, b)].add((area, a))
    core = {n for n in nodes if len(nbrs[n]) >= min_pts - 1}
    core_edges = [(area, a, b) for area, a, b in edges if (area, a) in core and (area, b) in core]
    comp = components(sorted(core), core_edges)
    out = {}
    for n in nodes:
        if n in core:
            out[n] = (comp[n], "core")
        else:
            cs = [comp[m] for m in nbrs[n] if m in core]
            out[n] = (min(cs), "border") if cs else (n[1], "noise")
    return out


def soft_tfidf(profiles, idf, variants, threshold):
    """variants: {(area, w): {v: s}} -> {(area, a, b): sim}."""
    out = {}
    for area, items in by_area(profiles).items():
        vec = {k: {w: idf[(area, w)] for w in ws} for k, ws in items}
        norms = {k: math.sqrt(sum(x * x for x in v.values())) for k, v in vec.items()}

        def score(x, y):
            total = 0.0
            for w, wt in vec[x].items():
                if w in vec[y]:
                    total += wt * wt
                    continue
                if w.isdigit():
                    continue
                best = 0.0
                for v, s in variants.get((area, w), {}).items():
                    if v in vec[y] and not v.isdigit():
                        best = max(best, vec[y][v] * s)
                total += wt * best
            return total / (norms[x] * norms[y])

        for a, b in combinations(sorted(vec), 2):
            if norms[a] == 0 or norms[b] == 0:
                continue
            sim = min(1.0, (score(a, b) + score(b, a)) / 2)
            if sim >= threshold - 1e-9:
                out[(area, a, b)] = sim
    return out


def nearest(profiles, k=3):
    """-> {(area, key): [(neighbor, sim), ...]} top k by sim desc, neighbour asc."""
    out = {}
    for area, items in by_area(profiles).items():
        sets = {key: set(ws) for key, ws in items}
        for p, sp in sets.items():
            cands = []
            for q, sq in sets.items():
                if q != p and sp & sq:
                    cands.append((-(len(sp & sq) / len(sp | sq)), q))
            cands.sort()
            if cands:
                out[(area, p)] = [(q, -s) for s, q in cands[:k]]
    return out
