"""Toxicity scores that see through disguised spelling.

Disguised text is treated as the output of a noisy channel: letters swapped for
look-alike signs, letters spaced out, letters repeated. Each suspicious stretch
becomes a lattice of the characters it may stand for, and a Viterbi search under
a character language model of the corpus picks the likeliest reading. The
restored text is scored by words and word beginnings that set toxic documents
apart.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from namefold.llm.batches import add_text_columns, quoted, slices
from namefold.llm.wordhash import byte_table, distinct, text_bytes, word_hashes

MAX_LABELLED = 30_000
LEAST_CONTEXTS = 5
LEAST_WEIGHT = 4.2
BEGINNINGS = (4, 5, 6)

# Signs and the letters they replace.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s",
               "!": "il", "|": "il", "+": "t", "*": "aeiou"}
_SIGNS = "".join(map(re.escape, LOOK_ALIKES))
_DISGUISE = re.compile(
    rf"[^\W\d_][{_SIGNS}]+[^\W\d_]"  # signs between letters
    rf"|(?<!\S)[{_SIGNS}]{{1,2}}[^\W\d_]{{2}}"  # a sign before letters
    r"|([^\W\d_])\1\1")  # repeated letters
_SPACED_LETTERS = r"(?<![^\W_])[^\W_](?:[ ._*-][^\W_]){%s,}(?![^\W_])"
_SPACED = re.compile(_SPACED_LETTERS % 3)
# Inside a suspicious stretch, two letters are enough.
_SPACED_PART = re.compile(_SPACED_LETTERS % 1)
_LETTERS = byte_table(bytes(b for b in range(128) if not chr(b).isalpha()))


@dataclass
class CharacterModel:
    """The character trigrams of a corpus in ascending order, and how often each occurs."""

    trigrams: np.ndarray
    counts: np.ndarray
    known: dict = field(default_factory=dict)

    def score(self, before: str, character: str) -> float:
        """Log-probability of a character after the two before it."""
        key = before + character
        value = self.known.get(key)
        if value is None:
            code = int(_trigrams(np.array([*map(ord, key)]))[0])
            pair = code >> 21 << 21
            first, place, last = np.searchsorted(self.trigrams, [pair, code, pair + (1 << 21)])
            seen = self.counts[place] if place < last and self.trigrams[place] == code else 0
            value = math.log((seen + 0.1) / (self.counts[first:last].sum() + 10))
            self.known[key] = value
        return value


def _trigrams(codes: np.ndarray) -> np.ndarray:
    """Each three successive characters as one number, 21 bits for each."""
    codes = codes.astype(np.int64)
    return codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:]


def learn_characters(df: DataFrame, text: str = "text") -> CharacterModel:
    """Count the character trigrams of all texts. The driver gets one row for each different trigram."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0, 1 << 20):
                joined = "  ".join(t.lower() for t in part.column(0).to_pylist() if t)
                codes = np.frombuffer(f"  {joined}  ".encode("utf-32-le"), np.uint32)
                trigrams, n = np.unique(_trigrams(codes), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(trigrams), pa.array(n)], ["trigram", "n"])

    found = (df.select(F.col(quoted(text)).cast("string")).mapInArrow(count, "trigram long, n long")
             .groupBy("trigram").agg(F.sum("n").alias("n")).toPandas().sort_values("trigram"))
    return CharacterModel(found["trigram"].to_numpy(np.int64), found["n"].to_numpy(np.int64))


def _next_span(matches: Iterator[re.Match]) -> tuple[float, float]:
    found = next(matches, None)
    return found.span() if found else (math.inf, math.inf)


def lattice(stretch: str) -> Iterator[list[tuple[str, float]]]:
    """What each part of a disguised stretch may stand for, with the log-cost of each reading.

    Separators may go wherever letters are spaced out. Signs that touch a
    spaced-out word are punctuation and stay."""
    parts = _SPACED_PART.finditer(stretch)
    start, end = _next_span(parts)
    word_end = -1
    for run in re.finditer(r"(.)\1*", stretch, re.S):
        sign, length = run[1], len(run[0])
        while run.start() >= end:
            word_end = end if end - start >= 7 else -1
            start, end = _next_span(parts)
        if run.start() > start and sign in " ._*-":
            yield [("", 0.0), (" ", -1.0)]
            continue
        if run.start() == word_end or (run.end() == start and end - start >= 7):
            yield [(run[0], 0.0)]
            continue
        letters = LOOK_ALIKES.get(sign, "")
        readings = [(letter, -0.5) for letter in letters] + [(sign, -3.0 if letters else 0.0)]
        if length == 1:
            yield readings
        else:
            yield [(r * n, cost - 0.5 * (min(length, 3) - n)) for r, cost in readings for n in (1, 2)]


def restore_stretch(stretch: str, model: CharacterModel) -> str:
    """The likeliest reading of a stretch. A search state is the last two characters read.

    What all states agree on is set aside from time to time, so the cost grows
    with the length of the stretch only."""
    states, agreed = {"  ": (0.0, "")}, []
    for place, readings in enumerate(chain(lattice(stretch), [[(" ", 0.0)]])):
        if place % 64 == 63:
            agreed.append(commonprefix([so_far for _, so_far in states.values()]))
            states = {last: (score, so_far[len(agreed[-1]):]) for last, (score, so_far) in states.items()}
        reached: dict[str, tuple[float, str]] = {}
        for before, (score, so_far) in states.items():
            for reading, cost in readings:
                total, last = score + cost, before
                for character in reading:
                    total += model.score(last, character)
                    last = last[1] + character
                if last not in reached or total > reached[last][0]:
                    reached[last] = total, so_far + reading
        states = reached
    return ("".join(agreed) + max(states.values())[1])[:-1]


def _stretches(text: str) -> list[list[int]]:
    """Where disguised words stand, each stretch widened to the next white space."""
    found: list[list[int]] = []
    for start, end in sorted(m.span() for m in chain(_SPACED.finditer(text), _DISGUISE.finditer(text))):
        if found and end <= found[-1][1]:
            continue
        least = found[-1][1] if found else 0
        while start > least and not text[start - 1].isspace():
            start -= 1
        while end < len(text) and not text[end].isspace():
            end += 1
        if found and start < least:
            found[-1][1] = end
        else:
            found.append([start, end])
    return found


def restore(text: str, model: CharacterModel, known: dict[str, str]) -> str:
    """The text in lower case with disguised words restored. ``known`` keeps readings for later calls."""
    text = text.lower()
    parts, last = [], 0
    for start, end in _stretches(text):
        stretch = text[start:end]
        found = known.get(stretch)
        if found is None:
            found = restore_stretch(stretch, model)
            if len(known) < 100_000 and len(stretch) <= 50:
                known[stretch] = found
        parts += [text[last:start], found]
        last = end
    return "".join([*parts, text[last:]]) if parts else text


@dataclass
class ToxicityModel:
    """Hashed words and word beginnings (ascending) with their weights, and the log-odds of a text without any."""

    characters: CharacterModel
    features: np.ndarray
    weights: np.ndarray
    base: float


def _text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words x kinds) features, the word before each, and the range of each text's words."""
    data, offsets = text_bytes(texts)
    words, ranges, *parts = word_hashes(data, offsets, _LETTERS, BEGINNINGS)
    features = np.stack([words, *(p + np.uint64(n) for p, n in zip(parts, BEGINNINGS, strict=True))], axis=1)
    return features, np.concatenate([np.zeros(1, np.uint64), words[:-1]])[:len(words)], ranges


def fit(labelled: DataFrame, characters: CharacterModel, text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """Learn from rows with a text and a label of 0 or 1; other rows are left out.

    The caller bounds their number (see ``labelled_sample``). A feature counts as
    often as it stands after different words in toxic texts, at least
    LEAST_CONTEXTS times, so copies of one toxic text do not make its harmless
    words suspicious."""
    rows = labelled.select(F.col(quoted(text)).alias("text"), F.col(quoted(toxic)).cast("int").alias("toxic"))
    rows = rows.where("text is not null and toxic in (0, 1)")
    shared = labelled.sparkSession.sparkContext.broadcast(characters)

    def restored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, pa.Array]]:
        known: dict[str, str] = {}
        for batch in batches:
            for part in slices(batch, 0, 1 << 20):
                texts = [restore(t, shared.value, known) for t in part.column(0).to_pylist()]
                yield part.column(1).to_numpy(zero_copy_only=False), pa.array(texts, pa.large_string())

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in restored(batches):
            features, before, _ = _text_features(texts)
            if len(features):
                bits = np.repeat(np.uint64(1) << (before & np.uint64(63)), features.shape[1])
                order = np.argsort(features.ravel())
                ordered = features.ravel()[order]
                first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
                yield pa.RecordBatch.from_arrays([pa.array(ordered[first].view(np.int64)), pa.array(
                    np.bitwise_or.reduceat(bits[order], first).view(np.int64))], ["feature", "contexts"])

    varied = (rows.where("toxic = 1").mapInArrow(contexts, "feature long, contexts long").groupBy("feature")
              .agg(F.bit_count(F.bit_or("contexts")).alias("n")).where(F.col("n") >= LEAST_CONTEXTS)).toPandas()
    candidates = varied["feature"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(candidates)
    candidates, different = candidates[order], varied["n"].to_numpy()[order]
    wanted = labelled.sparkSession.sparkContext.broadcast(candidates)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, len(wanted.value) + 1), np.int64)  # the last place counts the texts
        for labels, texts in restored(batches):
            features, _, ranges = _text_features(texts)
            for i, label in enumerate(labels):
                own = distinct(features[ranges[i]:ranges[i + 1]].ravel())
                totals[label, _places(wanted.value, own)[1]] += 1
                totals[label, -1] += 1
        for label, total in enumerate(totals):
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(used), label)), pa.array(used), pa.array(total[used])],
                                             ["label", "place", "n"])

    found = (rows.mapInArrow(documents, "label long, place long, n long").groupBy("label", "place")
             .agg(F.sum("n").alias("n")).toPandas())
    totals = np.zeros((2, len(candidates) + 1))
    totals[found["label"], found["place"]] = found["n"]
    clean, bad = totals[:, -1]
    # 64 bits tell up to about 48 contexts apart.
    counted = np.where(different < 48, np.minimum(totals[1, :-1], different), totals[1, :-1])
    weights = np.log((counted + 0.5) / (bad + 1)) - np.log((totals[0, :-1] + 0.5) / (clean + 1))
    strong = weights >= LEAST_WEIGHT
    return ToxicityModel(characters, candidates[strong], weights[strong], math.log((bad + 0.01) / (clean + 1)))


def _places(ordered: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur in an ascending array, and where in it."""
    if not len(ordered) or not len(values):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    places = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    found = np.flatnonzero(ordered[places] == values)
    return found, places[found]


def labelled_sample(documents: DataFrame, labels: DataFrame, key: str = "doc_id", most: int = MAX_LABELLED) -> DataFrame:
    """About ``most`` labelled documents at most, chosen by a hash of their key.

    ``labels`` has the columns ``key`` and toxic. The same rule thins both tables before they are joined;
    the thinned labels are small, so they go to the texts and no text is shuffled."""
    known = labels.where("toxic is not null").select(key, "toxic")
    total = known.count()
    chosen = F.pmod(F.xxhash64(F.col(key)), F.lit(max(total, most))) < most
    return documents.where(chosen).join(F.broadcast(known.where(chosen)), key)


def score_texts(df: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``df`` with ``score`` (0 to 1, the estimated probability that the text is toxic).

    Null and empty texts get the score of a text without any toxic word. An
    existing column ``score`` is replaced."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def start():
        model, known = shared.value, {}

        def judge(column: pa.Array) -> list:
            texts = pa.array([restore(t, model.characters, known) if t else "" for t in column.to_pylist()], pa.large_string())
            features, _, ranges = _text_features(texts)
            odds = np.full(len(texts), model.base)
            if len(features) and len(model.features):
                found, places = _places(model.features, features.ravel())
                words = found // features.shape[1]
                best = np.zeros(len(features))
                np.maximum.at(best, words, model.weights[places])
                hit = distinct(words)
                owners = np.searchsorted(ranges, hit, "right") - 1
                for owner in distinct(owners):
                    own = hit[owners == owner]
                    _, first = np.unique(features[own, 0], return_index=True)
                    odds[owner] += best[own[first]].sum()
            return [1 / (1 + np.exp(-np.clip(odds, -50, 50)))]

        return judge

    return add_text_columns(df, text, T.StructType([T.StructField("score", T.DoubleType())]), start, 1 << 20)
