"""Words of whole texts as 64-bit hashes, computed in numpy over Arrow batches.

The functions work on UTF-8 bytes. A 256-entry table maps each byte to the
byte it counts as, or to 0 when it separates words, so a word pattern made of
single-byte classes needs no regular expression. Hashes depend only on the
words, never on their position, batch or machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_WORD_STEP = 0xD6E8FEB86659FD93


def byte_table(separators: bytes) -> np.ndarray:
    """A table that lower-cases A-Z and maps ``separators`` to 0."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[list(separators)] = 0
    return table


SPACES = bytes([0x20, *range(0x09, 0x0E)])
NON_SPACE_WORDS = byte_table(SPACES)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTE_VALUES[0] = 0
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < size:
        made = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        if size > 4 * CHUNK_BYTES:  # one very long text: do not keep its tables
            return made[0], made[1]
        _powers = made[0], made[1]
    return _powers


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; null texts are empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]] if len(column) else raw[:0], ends - ends[0] if len(column) else np.zeros(1, np.int64)


def word_hashes(data: np.ndarray, offsets: np.ndarray, table: np.ndarray,
                beginnings: tuple[int, ...] = ()) -> tuple[np.ndarray, ...]:
    """Hashes of all words in order, and for each text the range of its words:
    text i holds ``hashes[ranges[i]:ranges[i + 1]]``.

    For each number in ``beginnings`` follows an array with the hashes of the
    words' first so many bytes."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), *[np.zeros(0, np.uint64) for _ in beginnings]
    mapped = table[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = mapped != 0
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    up, down = _power_tables(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[mapped] * up[:len(data)], out=total[1:])
    scale, base = down[starts], total[starts]
    parts = [mix((total[np.minimum(starts + n, ends)] - base) * scale) for n in beginnings]
    return mix((total[ends] - base) * scale), np.searchsorted(starts, offsets), *parts


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    ordered = np.sort(values)
    return ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])] if len(ordered) else ordered


def shingle_sets(column: pa.Array, table: np.ndarray = NON_SPACE_WORDS,
                 size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For each text, its distinct shingles of ``size`` words as sorted hashes.

    A text of fewer words has its whole sequence as one shingle; a text
    without words, or a null, has none."""
    data, offsets = text_bytes(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        words, ranges = word_hashes(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], table)
        padded = np.concatenate([words, np.zeros(size, np.uint64)])
        sums = words.copy()
        for k in range(1, size):
            sums += padded[k:k + len(words)] * np.uint64(pow(_WORD_STEP, k, 1 << 64))
        hashes = mix(sums)
        for i in range(last - first):
            low, high = int(ranges[i]), int(ranges[i + 1])
            if high - low >= size:
                yield distinct(hashes[low:high - size + 1])
            elif high > low:
                steps = np.multiply.accumulate(np.full(high - low, _WORD_STEP))
                yield mix(np.sum(words[low:high] * steps, keepdims=True) + np.uint64(high - low))
            else:
                yield words[:0]
        first = last
