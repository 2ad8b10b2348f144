"""Byte-level BPE encoding and decoding of whole texts with a public rank file.

Merges inside one pre-token are driven by a rank queue: one bucket per merge
rank holds the linked-list positions where that merge applies, and a
two-level bitmap over the buckets finds the lowest rank in use with two
find-first-set steps. Entries that an earlier merge made invalid are skipped
when they come up. A pre-token of n bytes costs about n queue operations, so a
text of one million characters without a space is no problem.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from array import array
from collections.abc import Callable
from heapq import heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from namefold.llm.batches import add_text_columns, quoted

# The split pattern that goes with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PIECES = 500_000
SHORT_BYTES = 64
MERGED_PIECES = 150_000
SLICE_BYTES = 16 << 20
NONE = 1 << 31


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file (base64 token, space, rank per line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def multilingual_rank_file(folder: str | None = None) -> str:
    """The rank file for many languages in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _ranges(characters: list[str]) -> str:
    """A character class body of the given characters, as code point ranges."""
    codes, parts = sorted(map(ord, characters)), []
    for code in codes:
        if parts and parts[-1][1] == code - 1:
            parts[-1][1] = code
        else:
            parts.append([code, code])
    return "".join(f"\\u{a:04x}-\\u{b:04x}" for a, b in parts)


def splitter() -> Callable[[str], list[str]]:
    """Cut a text into pre-tokens by PATTERN.

    Python's own ``re`` does this several times faster than ``regex`` but lacks
    the letter and number classes. They are spelt out for the 65,536 most common
    code points; texts with others (such as emoji) go to ``regex``."""
    plane = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    letters, numbers, spaces = (_ranges(regex.findall(kind, plane)) for kind in (r"\p{L}", r"\p{N}", r"\s"))
    quick = re.compile(f"'(?:[stmd]|re|ve|ll)| ?[{letters}]+| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+"
                       f"|[{spaces}]+(?![^{spaces}])|[{spaces}]+").findall
    full = regex.compile(PATTERN).findall
    return lambda text: quick(text) if text.isascii() or max(text) < "\U00010000" else full(text)


class RankQueue:
    """Positions by merge rank; ``pop`` gives the lowest rank's leftmost position.

    ``low`` has a bit for each rank, 256 ranks to a word; ``top`` has a bit for
    each word in use."""

    def __init__(self, ranks: int):
        self.buckets: dict[int, list[int]] = {}
        self.low = [0] * ((ranks >> 8) + 1)
        self.top = 0

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket is None:
            self.buckets[rank] = [position]
            self.low[rank >> 8] |= 1 << (rank & 255)
            self.top |= 1 << (rank >> 8)
        else:
            heappush(bucket, position)

    def pop(self) -> tuple[int, int]:
        """The next rank and position; the queue must not be empty (``top`` is 0 when it is)."""
        word = (self.top & -self.top).bit_length() - 1
        bits = self.low[word]
        rank = (word << 8) + (bits & -bits).bit_length() - 1
        bucket = self.buckets[rank]
        if len(bucket) > 1:
            return rank, heappop(bucket)
        del self.buckets[rank]
        self.low[word] = bits = bits & (bits - 1)
        if not bits:
            self.top &= self.top - 1
        return rank, bucket[0]

    def push_places(self, rank: int, places: np.ndarray) -> None:
        """Add many positions of one rank."""
        bucket = self.buckets.get(rank)
        if bucket is None:
            self.buckets[rank] = [places]
            self.low[rank >> 8] |= 1 << (rank & 255)
            self.top |= 1 << (rank >> 8)
        else:
            bucket.append(places)

    def pop_places(self) -> tuple[int, np.ndarray]:
        """The next rank with all its positions in ascending order, for those that came as arrays."""
        word = (self.top & -self.top).bit_length() - 1
        bits = self.low[word]
        rank = (word << 8) + (bits & -bits).bit_length() - 1
        bucket = self.buckets.pop(rank)
        self.low[word] = bits = bits & (bits - 1)
        if not bits:
            self.top &= self.top - 1
        return rank, bucket[0] if len(bucket) == 1 else np.sort(np.concatenate(bucket))


class Encoder(dict):
    """Encodes texts; as a dictionary it numbers the pre-tokens seen so far.

    A slice of texts is cut first, then its new pre-tokens are merged together,
    and the texts are put together from the packed ids of their pre-tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.queue = RankQueue(max(ranks.values(), default=0) + 1)
        self.split = splitter()
        self.packed: list[bytes] = []
        pairs = {(ranks[t[:i]] << 32) + ranks[t[i:]]: rank for t, rank in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pairs.tolist()], np.int64)
        self.bytes = np.array([ranks.get(bytes([b]), NONE) for b in range(256)], np.int64)

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        return number

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The packed ids of each text."""
        if len(self) > CACHED_PIECES:
            self.clear()
            self.packed = []
        numbers = [array("I", map(self.__getitem__, self.split(t))) if t else () for t in texts]
        new = [piece.encode() for piece in islice(self, len(self.packed), None)]
        self.packed += self.merge_many(new)
        return [b"".join(map(self.packed.__getitem__, own)) for own in numbers]

    def rank_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which two neighbouring tokens merge, or NONE."""
        keys = (left << 32) + right
        places = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[places] == keys, self.pair_ranks[places], NONE)

    def merge_many(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of many pre-tokens, laid end to end in one queue.

        Each step takes the lowest rank in use and merges its leftmost place in
        every short pre-token at once. Long ones are merged one by one."""
        known = [self.ranks.get(p) for p in pieces]
        short = [i for i, p in enumerate(pieces) if known[i] is None and len(p) <= SHORT_BYTES]
        made = [b"" if r is None else r.to_bytes(4, "little") for r in known]
        for i, piece in enumerate(pieces):
            if known[i] is None and len(piece) > SHORT_BYTES:
                ids = self.merge(piece)
                made[i] = struct.pack(f"<{len(ids)}I", *ids)
        for first in range(0, len(short), MERGED_PIECES):
            part = short[first:first + MERGED_PIECES]
            for i, packed in zip(part, self._merge_short([pieces[i] for i in part]), strict=True):
                made[i] = packed
        return made

    def _merge_short(self, pieces: list[bytes]) -> list[bytes]:
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        gaps = np.concatenate([[0], np.cumsum(lengths + 1)])  # a place without a token before, between and after
        size = int(gaps[-1]) + 1
        inside = np.ones(size, bool)
        inside[gaps] = False
        ids = np.full(size, NONE, np.int64)
        ids[inside] = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces) + 1, dtype=np.int32), np.append(lengths + 1, 1))
        after, before = np.arange(1, size + 1, dtype=np.int32), np.arange(-1, size - 1, dtype=np.int32)
        waiting = np.append(self.rank_pairs(ids[:-1], ids[1:]), NONE)
        queue = self.queue

        def push(ranks: np.ndarray, places: np.ndarray) -> None:
            valid = np.flatnonzero(ranks != NONE)
            order = valid[np.argsort(ranks[valid], kind="stable")]
            ranks, places = ranks[order], places[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
            for low, high, rank in zip(cuts, cuts[1:], ranks[cuts[:-1]].tolist() if len(ranks) else (), strict=False):
                queue.push_places(rank, places[low:high])

        push(waiting, np.arange(size, dtype=np.int32))
        while queue.top:
            rank, places = queue.pop_places()
            places = places[waiting[places] == rank]
            if len(places) > 1:
                own = owner[places]
                leftmost = np.append(True, own[1:] != own[:-1])
                if not leftmost.all():
                    queue.push_places(rank, places[~leftmost])
                    places = places[leftmost]
            elif not len(places):
                continue
            gone = after[places]
            second, first = after[gone], before[places]
            waiting[gone], ids[gone], ids[places] = NONE, NONE, rank
            after[places], before[second] = second, places
            ranks = self.rank_pairs(np.append(ids[places], ids[first]), np.append(ids[second], ids[places]))
            changed = np.append(places, first)
            waiting[changed] = ranks
            push(ranks, changed)
        kept = np.flatnonzero(ids != NONE)
        packed, ends = ids[kept].astype("<u4").tobytes(), (4 * np.searchsorted(kept, gaps)).tolist()
        return [packed[a:b] for a, b in zip(ends, ends[1:], strict=False)]

    def merge(self, raw: bytes) -> list[int]:
        """The token ids of one pre-token."""
        rank_of, queue = self.ranks.get, self.queue
        if (whole := rank_of(raw)) is not None:
            return [whole]
        push, pop, size = queue.push, queue.pop, len(raw)
        # A linked list of the parts by their first byte; ``size`` ends it.
        after, before = list(range(1, size + 3)), list(range(-1, size + 1))
        # The rank of the merge that starts at each part; None: no merge, or the part is gone.
        waiting = [rank_of(raw[at:at + 2]) for at in range(size - 1)] + [None] * 3
        for at, rank in enumerate(waiting):
            if rank is not None:
                push(rank, at)
        while queue.top:
            rank, at = pop()
            if waiting[at] != rank:
                continue
            gone = after[at]
            waiting[gone] = None
            after[at] = second = after[gone]
            before[second] = at
            waiting[at] = rank = rank_of(raw[at:after[second]]) if second < size else None
            if rank is not None:
                push(rank, at)
            if at:
                first = before[at]
                waiting[first] = rank = rank_of(raw[first:second])
                if rank is not None:
                    push(rank, first)
        ids, at = [], 0
        while at < size:
            ids.append(rank_of(raw[at:after[at]]))
            at = after[at]
        return ids


def encode_texts(df: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "ids") -> DataFrame:
    """``df`` with a binary column ``ids``: the token ids of the whole text, packed as
    little-endian unsigned 32-bit integers.

    Null and empty texts have no ids. No special tokens are recognised. All
    other columns stay; an existing column named ``ids`` is replaced. The rank
    table is fixed in size (about 50,000 entries), so it is broadcast."""
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def start():
        encode = Encoder(shared.value).encode
        return lambda texts: [encode(texts.to_pylist())]

    return add_text_columns(df, text, T.StructType([T.StructField(ids, T.BinaryType())]), start, SLICE_BYTES)


def decode_ids(df: DataFrame, ranks: dict[bytes, int], ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``df`` with a binary column ``decoded``: the bytes that the packed ids stand for (null: none)."""
    shared = df.sparkSession.sparkContext.broadcast(ranks)
    kept = [f for f in df.schema if f.name.lower() != decoded.lower()]
    schema = T.StructType([*kept, T.StructField(decoded, T.BinaryType())])
    place = [f.name for f in kept].index(ids)

    def run(batches):
        tokens = {rank: token for token, rank in shared.value.items()}
        for batch in batches:
            texts = [b"".join(map(tokens.__getitem__, memoryview(x.as_buffer()).cast("I"))) if x.is_valid else b""
                     for x in batch.column(place)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], schema.names)

    return df.select(*[quoted(f.name) for f in kept]).mapInArrow(run, schema)
