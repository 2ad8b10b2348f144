"""Groups of documents whose word n-gram sets are alike.

Documents with equal sets are one class. Classes that agree in a band of
min-hashes share a bucket; 32 bands of four miss a pair at the threshold with a
probability below one in ten million. Each class is first compared with the most
central class it shares buckets with, which joins most copies of a text at a
linear cost. Only buckets that still hold several groups are then searched in
tiles: classes of neighbouring size bands are compared by hashed bitmaps, whose bit
counts bound the overlap from above. Pairs that pass are settled by an exact
intersection of their sorted sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namefold.llm.batches import quoted, slices
from namefold.llm.wordhash import mix, shingle_sets
from namefold.operators.graph import joined_numbers
from namefold.session import new_run_dir
from namefold.sources.text_files import save_stage

PERCENT = 80
BANDS, BAND_ROWS = 32, 4
BITMAP_WORDS = 16
TILE_ROWS = 1024
_FACTORS = mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
_BAND_FACTORS = mix(np.arange(1000, 1000 + BAND_ROWS, dtype=np.uint64)) | np.uint64(1)

SIGNATURE = "id long, n long, same_a long, same_b long, bits array<long>, bands array<long>"


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """1024 bits; each shingle flips one, so two bitmaps differ in no more bits than their sets have unshared shingles."""
    flips = np.bincount((shingles >> np.uint64(54)).astype(np.int64), minlength=64 * BITMAP_WORDS) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.int64)


def bits_apart(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """In how many bits the rows of two bitmap arrays differ."""
    return np.bitwise_count((left ^ right).view(np.uint64)).sum(axis=-1, dtype=np.int64)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key for each band, from the least values of the set under the band's hash functions."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for first in range(0, len(shingles), 512):
        np.minimum(least, np.multiply.outer(_FACTORS, shingles[first:first + 512]).min(axis=1), out=least)
    return mix((least.reshape(BANDS, BAND_ROWS) * _BAND_FACTORS).sum(axis=1)).view(np.int64)


def signatures(df: DataFrame, key: str, text: str) -> DataFrame:
    """For each document: set size, two hashes that name its set, bitmap and band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                rows = []
                for own in shingle_sets(part.column(1)):
                    if len(own):
                        rows.append((len(own), int(own.sum().view(np.int64)), int(mix(own).sum().view(np.int64)),
                                     bitmap(own), band_keys(own)))
                    else:
                        rows.append((0, 0, 0, [], []))
                n, same_a, same_b, bits, bands = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(n, pa.int64()), pa.array(same_a, pa.int64()), pa.array(same_b, pa.int64()),
                     pa.array(bits, pa.list_(pa.int64())), pa.array(bands, pa.list_(pa.int64()))],
                    ["id", "n", "same_a", "same_b", "bits", "bands"])

    return _texts(df, key, text).mapInArrow(run, SIGNATURE)


def _texts(df: DataFrame, key: str, text: str) -> DataFrame:
    return df.select(F.col(quoted(key)).cast("long").alias("id"), F.col(quoted(text)).cast("string").alias("text"))


def sorted_sets(texts: DataFrame) -> DataFrame:
    """The sets of (id, text) rows as packed ascending 64-bit hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                sets = [own.tobytes() for own in shingle_sets(part.column(1))]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.binary())], ["id", "shingles"])

    return texts.mapInArrow(run, "id long, shingles binary")


def alike(shared: Column | np.ndarray, sizes: Column | np.ndarray, percent: int):
    """Whether an overlap is large enough; ``sizes`` is the sum of both set sizes."""
    return 100 * shared >= percent * (sizes - shared)


def stored_set(shingles: bytes | pa.Buffer) -> np.ndarray:
    """A set as ``sorted_sets`` packs it."""
    return np.frombuffer(shingles, np.uint64)


def linked_pairs(pairs: DataFrame, sets: DataFrame, percent: int, read: Callable = stored_set) -> DataFrame:
    """The pairs (a, b) whose sets are alike, by exact intersection. ``read`` turns the
    column ``shingles`` into a sorted array."""
    both = (pairs.select("a", "b").join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
            .select("a", "b", "left", "right"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for left, right in zip(batch.column(2), batch.column(3), strict=True):
                x, y = read(left.as_buffer()), read(right.as_buffer())
                merged = np.sort(np.concatenate([x, y]), kind="stable")
                shared = int(np.count_nonzero(merged[1:] == merged[:-1]))
                kept.append(alike(shared, len(x) + len(y), percent))
            yield batch.select([0, 1]).filter(pa.array(kept, pa.bool_()))

    return both.mapInArrow(run, "a long, b long")


def _tile_pairs(tiles: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b, bound) of different groups that share a tile and whose bitmaps
    leave enough room for overlap. A pair is given in the first band it agrees in."""

    def search(rows: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        band, size_band = rows.column(2)[0].as_py(), rows.column(3)[0].as_py()
        one_block = rows.column(1)[0].as_py() == rows.column(4)[0].as_py()
        ids, group, n, own_band, block = (rows.column(i).to_numpy() for i in range(5, 10))
        bits, bands = (rows.column(i).flatten().to_numpy().reshape(len(ids), -1) for i in (10, 11))
        found = [(ids[:0], ids[:0], n[:0])]
        for first in range(0, len(ids), 256):
            i = slice(first, first + 256)
            small, large = np.minimum.outer(n[i], n), np.maximum.outer(n[i], n)
            fits = (group[i, None] != group) & (ids[i, None] < ids) & (100 * small >= percent * large)
            fits &= (own_band[i, None] == size_band) | (own_band == size_band)
            if not one_block:
                fits &= block[i, None] != block
            x, y = np.nonzero(fits)
            x += first
            for part in range(0, len(x), 1 << 16):
                a, b = x[part:part + (1 << 16)], y[part:part + (1 << 16)]
                apart = bits_apart(bits[a], bits[b])
                sizes = n[a] + n[b]
                bound = (sizes - apart) // 2
                kept = np.flatnonzero(alike(bound, sizes, percent))
                kept = kept[(bands[a[kept]] == bands[b[kept]]).argmax(axis=1) == band]
                found.append((ids[a[kept]], ids[b[kept]], 100 * bound[kept] // sizes[kept]))
        return tuple(np.concatenate(c) for c in zip(*found, strict=True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if rest is not None:
                batch = pa.concat_batches([rest, batch])
            keys = np.stack([batch.column(i).to_numpy() for i in range(5)])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist()]
            for first, last in zip(cuts, cuts[1:], strict=False):
                yield _pairs_batch(search(batch.slice(first, last - first)))
            rest = batch.slice(cuts[-1])
        if rest is not None and rest.num_rows:
            yield _pairs_batch(search(rest))

    order = ["key", "tile", "band", "size_band", "salt"]
    return (tiles.repartition(*order).sortWithinPartitions(*order)
            .select(*order, "id", "group", "n", "own_band", "block", "bits", "bands").mapInArrow(run, "a long, b long, bound long"))


def _pairs_batch(columns: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "bound"])


def merged_groups(groups: DataFrame, links: DataFrame, folder: str) -> DataFrame:
    """Groups (id, group) after joining those that a link (a, b) connects."""
    if links.isEmpty():
        return groups
    ends = (links.join(groups.select(F.col("id").alias("a"), F.col("group").alias("x")), "a")
            .join(groups.select(F.col("id").alias("b"), F.col("group").alias("y")), "b").where("x <> y")
            .select(F.col("x").alias("u"), F.col("y").alias("v")))
    found = joined_numbers(ends).withColumnRenamed("n", "group")
    return save_stage(groups.join(found, "group", "left").select("id", F.coalesce("component", "group").alias("group")), folder)


def bucket_groups(bands: DataFrame, sets_of: Callable[[DataFrame], DataFrame], folder: str, percent: int = PERCENT,
                  signed: DataFrame | None = None, read: Callable = stored_set) -> DataFrame:
    """Groups (id, group) of similar sets, for all sets that share a bucket.

    ``bands`` has the buckets of each set (id, band, key), and ``sets_of`` gives the sets
    (id, shingles) of a table's ids. Their sizes, bitmaps and band keys (n, bits, bands)
    are read from ``signed``, or from the sets where that is not given."""
    shared = bands.groupBy("band", "key").agg(F.count(F.lit(1)).alias("size")).where("size > 1").hint("rebalance")
    buckets = save_stage(bands.join(shared, ["band", "key"]), f"{folder}/buckets")
    weights = save_stage(buckets.groupBy("id").agg(F.sum("size").alias("weight")), f"{folder}/weights")
    sets = save_stage(sets_of(weights), f"{folder}/sets")

    # Each class meets the centre that it shares most buckets with.
    centres = (buckets.join(weights, "id").groupBy("band", "key")
               .agg(F.max(F.struct("weight", (-F.col("id")).alias("id"))).alias("top"))
               .select("band", "key", (-F.col("top.id")).alias("centre")).hint("rebalance"))
    nearest = (buckets.join(centres, ["band", "key"]).where("id <> centre").groupBy("id", "centre")
               .agg(F.count(F.lit(1)).alias("n")).groupBy("id").agg(F.max(F.struct("n", "centre")).alias("top")))
    links = save_stage(linked_pairs(nearest.select(F.col("id").alias("a"), F.col("top.centre").alias("b")), sets, percent, read),
                       f"{folder}/links-0")
    groups = merged_groups(weights.select("id", F.col("id").alias("group")), links, f"{folder}/groups-0")

    # Buckets that still hold several groups are searched in tiles.
    grouped = buckets.join(groups, "id")
    mixed = (grouped.groupBy("band", "key").agg(F.min("group").alias("low"), F.max("group").alias("high"))
             .where("low < high").select("band", "key").hint("rebalance"))
    size_band = F.floor(F.log(F.col("n")) / float(np.log(100 / percent)) + 1e-9).cast("int")
    blocks = F.ceil(F.col("size") / TILE_ROWS).cast("int")
    block = F.pmod(F.xxhash64("id"), blocks).cast("int")
    tiles = (grouped.join(mixed, ["band", "key"])
             .join((sets if signed is None else signed).select("id", "n", "bits", "bands"), "id")
             .withColumns({"own_band": size_band, "block": block, "blocks": blocks})
             .withColumn("size_band", F.explode(F.array("own_band", F.col("own_band") + 1)))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"tile": F.least("block", "other"), "salt": F.greatest("block", "other")}))
    found = save_stage(_tile_pairs(tiles, percent), f"{folder}/candidates")
    best = found.groupBy("a").agg(F.max(F.struct("bound", "b")).alias("top")).select("a", F.col("top.b").alias("b"))
    best = save_stage(best, f"{folder}/best")
    links = save_stage(linked_pairs(best, sets, percent, read), f"{folder}/links-1")
    groups = merged_groups(groups, links, f"{folder}/groups-1")
    rest = (found.join(best, ["a", "b"], "left_anti")
            .join(groups.select(F.col("id").alias("a"), F.col("group").alias("x")), "a")
            .join(groups.select(F.col("id").alias("b"), F.col("group").alias("y")), "b").where("x <> y"))
    links = save_stage(linked_pairs(rest, sets, percent, read), f"{folder}/links-2")
    return merged_groups(groups, links, f"{folder}/groups-2")


def document_groups(df: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """Group documents by similar sets of five-word shingles: (key, n_shingles, component_id).

    Two documents are linked when their sets overlap by ``percent`` of their union
    or more; ``component_id`` is the smallest key reachable over links. A text of one
    to four words has its whole sequence as its only shingle. Null texts and texts
    without words have no shingles and are alone. Keys are integers; rows without
    a key are left out, and a repeated key stands for each of its texts."""
    run = new_run_dir(df.sparkSession, "ngram-join")
    df = df.where(F.col(quoted(key)).isNotNull())
    all_signed = save_stage(signatures(df, key, text), f"{run}/signatures")
    signed = all_signed.where("n > 0")
    same = ["n", "same_a", "same_b"]
    classes = save_stage(signed.groupBy(*same).agg(F.min("id").alias("first")), f"{run}/classes")
    firsts = signed.join(classes.withColumnRenamed("first", "id"), ["id", *same], "left_semi").dropDuplicates(["id", *same])

    bands = firsts.select("id", F.posexplode("bands").alias("band", "key"))
    groups = bucket_groups(bands, lambda ids: sorted_sets(_texts(df, key, text).join(ids, "id", "left_semi")), run, percent, firsts)
    named = classes.join(groups.withColumnRenamed("id", "first"), "first", "left").select(
        *same, F.coalesce("group", "first").alias("component_id")).hint("rebalance")
    return (all_signed.select("id", *same).join(named, same, "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")))
