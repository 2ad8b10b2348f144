"""URL filtering with host and path rules held in cascades of Bloom filters.

A rule list is encoded against all keys that occur in the corpus. The first
filter holds the listed keys; each next one holds the keys that the filter
before it lets through by mistake, taken in turn from the unlisted and the
listed keys, until no mistake is left. For every key of the corpus the answer is
exact, and looking a key up takes a few bit tests and no join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namefold.session import new_run_dir
from namefold.sources.text_files import save_stage

MAX_LISTED_KEYS = 5_000_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and the path of a URL; both empty without ``://`` or when null."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def url_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """All keys under which a rule could match: the host and its parent domains,
    each followed by the path's beginnings of the given lengths."""
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    begins = F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in path_lengths])
    return F.flatten(F.transform(hosts, lambda h: F.transform(
        F.filter(begins, lambda b: b.isNotNull()), lambda b: F.concat(h, b))))


@dataclass
class Level:
    """One Bloom filter: its bits in 64-bit words and the number of hashes."""

    words: list[int]
    hashes: int
    seed: int

    def positions(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(self.seed), F.lit(i)), F.lit(64 * len(self.words)))
                for i in range(self.hashes)]

    def has(self, key: Column) -> Column:
        # A constant: Spark folds the cast once when it plans the query.
        bits = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        return reduce(Column.__and__, [
            F.getbit(F.get(bits, (p / 64).cast("int")), F.pmod(p, F.lit(64)).cast("int")) == 1 for p in self.positions(key)])


@dataclass
class Cascade:
    """Exact membership for every key of the universe it was built over."""

    levels: list[Level] = field(default_factory=list)

    def has(self, key: Column) -> Column:
        answer = F.lit(len(self.levels) % 2 == 1)
        for depth in range(len(self.levels) - 1, -1, -1):
            answer = F.when(~self.levels[depth].has(key), F.lit(depth % 2 == 1)).otherwise(answer)
        return answer


def _fill(keys: DataFrame, count: int, wrong: float, seed: int) -> Level:
    """A filter over ``keys`` that lets other keys through at the rate ``wrong``."""
    hashes = max(1, round(-math.log2(wrong)))
    level = Level([0] * (1 + int(1.4427 * hashes * count) // 64), hashes, seed)
    place = F.explode(F.array(*level.positions(F.col("key")))).alias("p")
    words = (keys.select(place).groupBy((F.col("p") / 64).cast("int").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(p % 64 as int))")).alias("bits")))
    for word, bits in words.collect():
        level.words[word] = bits
    return level


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """Encode the column ``key`` of ``listed`` against all keys in ``universe``.

    The filters take about 1.44 * log2(universe / listed) + 5 bits for each
    listed key, and only they reach the driver. Lists of more than
    MAX_LISTED_KEYS keys are refused."""
    run = new_run_dir(universe.sparkSession, "url-cascade")
    listed = save_stage(listed.select("key").dropna().distinct(), f"{run}/listed")
    others = save_stage(universe.select("key").dropna().distinct().join(listed, "key", "left_anti"), f"{run}/others")
    count, rest = listed.count(), others.count()
    if count > MAX_LISTED_KEYS:
        raise ValueError(f"{count} listed keys; a cascade takes {MAX_LISTED_KEYS} at most")
    cascade, inside, outside = Cascade(), listed, others
    wrong = min(0.5, count / max(rest, 1))
    while count:
        cascade.levels.append(_fill(inside, count, wrong, len(cascade.levels)))
        inside, outside = outside.where(cascade.levels[-1].has(F.col("key"))), inside
        count, wrong = inside.count(), 0.5
    return cascade


def judge_urls(df: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``df`` with ``host``, ``path``, ``rule`` and ``verdict`` for each URL.

    ``rules`` has the columns host, path and action (``block`` or ``allow``). A
    rule fits its host and all subdomains of it when the URL's path starts with
    the rule's path; the longest fitting rule decides, at equal length the one
    with the longer host, and ``block`` if both actions list the same rule. URLs
    that no rule fits, and null URLs, have no rule and the default verdict.
    Existing columns of these names are replaced."""
    key = F.concat(F.coalesce("host", F.lit("")), F.coalesce("path", F.lit(""))).alias("key")
    lengths = sorted((r[0] for r in rules.select(F.coalesce(F.length("path"), F.lit(0))).distinct().collect()), reverse=True)
    host, path = host_and_path(F.col(url))
    judged = df.withColumns({"host": host, "path": path})
    keys = url_keys(F.col("host"), F.col("path"), lengths)
    universe = judged.select("host", "path").distinct().select(F.explode(keys).alias("key"))
    blocked, allowed = (build_cascade(rules.where(F.col("action") == action).select(key), universe)
                        for action in ("block", "allow"))
    fitting = F.filter(keys, lambda k: blocked.has(k) | allowed.has(k))
    longest = F.array_max(F.transform(fitting, lambda k: F.struct(
        F.length(k).alias("length"), F.length(F.substring_index(k, "/", 1)).alias("host"), k.alias("key"))))
    return (judged.withColumn("rule", longest["key"])
            .withColumn("verdict", F.when(F.col("rule").isNull(), default)
                        .when(blocked.has(F.col("rule")), "block").otherwise("allow")))
