"""Stretches of text that repeat themselves, found with a dictionary of basic factors.

Every stretch of 1, 2, 4, 8 ... words gets a number, equal stretches the same one;
the numbers of one length follow from pairs of those of half the length. Where a
stretch of w words has its next occurrence at most w words on, that distance is a
period. Equal distances at neighbouring places belong to one run, so each run is
found whole, once, and at one length only.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from namefold.llm.batches import add_text_columns

MIN_WORDS = 24
MIN_REPEATS = 3

_RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
FOUND = T.StructType([
    T.StructField("runs", T.ArrayType(_RUN)),
    T.StructField("strongest", _RUN),
    T.StructField("collapsed", T.StringType()),
])


def _pair_up(names: np.ndarray, width: int) -> np.ndarray:
    """Numbers of the stretches of twice ``width`` words, from those of ``width``.

    A stretch that occurs only once gets -1, as does each longer one that holds it."""
    left, right = names[:-width], names[width:]
    at = np.flatnonzero((left >= 0) & (right >= 0))
    _, number, count = np.unique(left[at] * len(names) + right[at], return_inverse=True, return_counts=True)
    repeated = count[number] > 1
    longer = np.full(len(left), -1)
    longer[at[repeated]] = number[repeated]
    return longer


def _next_occurrence(names: np.ndarray) -> np.ndarray:
    """How many words on each stretch occurs again; 0 where it does not."""
    at = np.flatnonzero(names >= 0)
    at = at[np.argsort(names[at], kind="stable")]
    again = names[at[1:]] == names[at[:-1]]
    distance = np.zeros(len(names), np.int64)
    distance[at[:-1][again]] = np.diff(at)[again]
    return distance


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, by start and period.

    A run is as long as its period allows, at least MIN_WORDS words and
    MIN_REPEATS periods; its period is the smallest one."""
    number = {w: i for i, w in enumerate(dict.fromkeys(words))}
    names = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    runs, width, shortest = [], 1, 1
    while MIN_REPEATS * shortest <= len(words) and MIN_WORDS <= len(words) and len(names) > width:
        names, width = _pair_up(names, width), 2 * width
        if (names < 0).all():
            break
        if 4 * width <= MIN_WORDS:  # the next width still fits twice into the shortest run
            continue
        # A run holds a stretch of this width and its next occurrence when the period is at most the width.
        distance = _next_occurrence(names)
        at = np.flatnonzero((distance >= shortest) & (distance <= width))
        cut = np.flatnonzero((np.diff(at) > 1) | (np.diff(distance[at]) != 0)) + 1
        edges = np.concatenate([[0], cut, [len(at)]]) if len(at) else np.zeros(0, np.int64)
        first, last = at[edges[:-1]], at[edges[1:] - 1]
        period = distance[first]
        length = last - first + period + width
        long = length >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
        runs += zip(first[long].tolist(), length[long].tolist(), period[long].tolist(), strict=True)
        shortest = width + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _read(text: bytes) -> tuple[list[tuple], tuple | None, str]:
    words = text.split()  # at ASCII white space, since these are bytes
    runs = find_runs(words)
    if not runs:
        return [], None, b" ".join(words).decode()
    repeated = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        repeated[start + period] += 1
        repeated[start + length] -= 1
    kept = b" ".join(w for w, n in zip(words, np.cumsum(repeated), strict=False) if not n).decode()
    return runs, min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2])), kept


def collapse_runs(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with ``runs`` (in words, by start and period), ``strongest`` (the run with
    the most periods; ties go to the first and then to the shorter period) and
    ``collapsed``, the text with one space between words and only the first period of
    each run.

    Null and empty texts have no runs, a null ``strongest`` and an empty ``collapsed``.
    A text is read whole in one task. Existing columns of these names are replaced."""

    def start():
        def judge(column: pa.Array) -> list:
            rows = [_read(memoryview(x.as_buffer()).tobytes() if x.is_valid else b"") for x in column.cast(pa.binary())]
            runs, strongest, collapsed = (list(c) for c in zip(*rows, strict=True))
            as_row = lambda r: r and dict(zip(_RUN.names, r, strict=True))
            return [[[as_row(r) for r in own] for own in runs], [as_row(r) for r in strongest], collapsed]

        return judge

    return add_text_columns(df, text, FOUND, start)
