"""Find benchmark passages in documents with one Aho-Corasick automaton.

Questions and answers are cut into windows of ten words. All windows go into
one automaton over normalised text (lower-case words, one space between them),
which each document passes through once. Matches are mapped back to words and
to character offsets of the original text.
"""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from namefold.llm.batches import add_text_columns

WINDOW_WORDS = 10
MAX_BENCHMARK_BYTES = 64 << 20

# Words hold ASCII letters and digits and all characters beyond ASCII.
_SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_NORMAL = _NORMAL.translate(bytes(0x20 if b in _SEPARATORS else b for b in range(256)))
_WORD = re.compile(rb"[^ ]+")

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("spans", T.ArrayType(T.StructType([
        T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
])


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_NORMAL).split()


def benchmark_windows(benchmark: DataFrame, item_id: str = "item_id", text: str = "text") -> dict[str, tuple[int, list[str]]]:
    """Each window of the benchmark as normalised text, its number of words, and the items that hold it.

    An item of one to nine words is one window; an item without words has none.
    The benchmark is collected to build the automaton, after a check that it
    has at most MAX_BENCHMARK_BYTES of text."""
    rows = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; one automaton takes {MAX_BENCHMARK_BYTES} at most")
    windows: dict[str, tuple[int, set]] = {}
    for item, body in rows.collect():
        words = _words(body)
        for i in range(max(min(len(words), 1), len(words) - WINDOW_WORDS + 1)):
            part = words[i:i + WINDOW_WORDS]
            key = f" {b' '.join(part).decode('latin-1')} "
            windows.setdefault(key, (len(part), set()))[1].add(item)
    return {k: (n, sorted(x for x in items if x is not None)) for k, (n, items) in windows.items()}


def find_benchmark(df: DataFrame, windows: dict[str, tuple[int, list[str]]], text: str = "text") -> DataFrame:
    """``df`` with ``n_words``, ``n_hit`` (words inside any occurrence of a window),
    ``items`` (ids of the items found, sorted) and ``spans`` (character ranges of the
    original text that hold runs of hit words).

    Null and empty texts have no words. Existing columns of these names are replaced."""
    shared = df.sparkSession.sparkContext.broadcast(windows)

    def start():
        automaton = ahocorasick.Automaton()
        for key, value in shared.value.items():
            automaton.add_word(key, value)
        if shared.value:
            automaton.make_automaton()

        def scan(raw: bytes) -> tuple[int, int, list[str], list]:
            normal = raw.translate(_NORMAL)
            words = normal.split()
            found = list(automaton.iter(f" {b' '.join(words).decode('latin-1')} ")) if shared.value and words else []
            if not found:
                return len(words), 0, [], []
            gaps = np.cumsum([0, *(len(w) + 1 for w in words)])
            change = np.zeros(len(words) + 1, np.int64)
            for end, (size, _) in found:
                last = int(np.searchsorted(gaps, end))
                change[last - size] += 1
                change[last] -= 1
            hit = np.cumsum(change[:-1]) > 0
            return len(words), int(hit.sum()), sorted({i for _, (_, items) in found for i in items}), _spans(raw, normal, hit)

        def judge(column: pa.Array) -> list:
            rows = [scan(memoryview(x.as_buffer()).tobytes() if x.is_valid else b"") for x in column.cast(pa.binary())]
            return [list(c) for c in zip(*rows, strict=True)]

        return judge

    return add_text_columns(df, text, FOUND, start)


def _spans(raw: bytes, normal: bytes, hit: np.ndarray) -> list[dict[str, int]]:
    """Character ranges of the runs of hit words."""
    places = np.array([m.span() for m in _WORD.finditer(normal)])
    edges = np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
    starts, ends = places[edges[:-1] == 1, 0], places[np.flatnonzero(edges == -1) - 1, 1]
    characters = np.concatenate([[0], np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)])
    return [{"start": int(characters[s]), "end": int(characters[e])} for s, e in zip(starts, ends, strict=True)]
