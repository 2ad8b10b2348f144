"""Drop lines that repeat across documents, also when they differ in a few characters.

Lines are compared by character shingles. Min-hash signatures of the distinct lines
are cut into bands, and lines that agree in a band share a bucket. Lines that share
buckets are grouped like similar documents: each is first compared with the most
central line near it, and only buckets that still hold several groups are searched
further, so a large group of variants costs no more than its size. Of each group only
the first line in the corpus stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namefold.llm.batches import quoted, slices
from namefold.llm.ngram_join import bitmap, bucket_groups
from namefold.llm.wordhash import distinct, mix
from namefold.session import new_run_dir
from namefold.sources.text_files import save_stage

LEAST_PERCENT = 80
SHINGLE_CHARACTERS = 5
# Buckets are made from longer shingles, which unrelated lines of one language rarely share. Lines just alike
# enough still share about 70 % of these, and miss each other in all bands with a probability of 1 %.
BUCKET_CHARACTERS = 8
BANDS, BAND_ROWS = 12, 3
# Short lines have few long shingles, so they also get buckets made from the short ones.
SHORT_LINE, SHORT_BANDS = 24, 6
SLICE_BYTES = 1 << 18
_FACTORS = (mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_BAND_FACTORS = mix(np.arange(1000, 1000 + BAND_ROWS, dtype=np.uint64)) | np.uint64(1)


def shingle_hashes(lines: list[str], characters: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of the lines in order, and where each line's begin.

    A shingle starts at each character that has enough characters after it; a
    shorter line is its own only shingle."""
    lines = [line if len(line) >= characters else line.ljust(characters, "\0") for line in lines]
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    ends = np.cumsum([len(line) for line in lines])
    total = len(codes) - characters + 1
    sums = np.zeros(total, np.uint64)
    for k in range(characters):
        sums *= np.uint64(0x9E3779B97F4A7C15)
        sums += codes[k:k + total]
    whole = np.ones(len(codes), bool)
    for k in range(1, characters):
        whole[ends - k] = False
    counts = np.diff(ends, prepend=0) - characters + 1
    return mix(sums[whole[:total]]), np.cumsum(counts) - counts


def _keys(lines: list[str], characters: int, bands: int) -> np.ndarray:
    """The band keys of each line, one column for each band."""
    hashes, starts = shingle_hashes(lines, characters)
    hashes = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.stack([np.minimum.reduceat(hashes * f, starts) for f in _FACTORS[:bands * BAND_ROWS]], axis=1)
    sums = (least.reshape(len(lines), bands, BAND_ROWS) * _BAND_FACTORS).sum(axis=2, dtype=np.uint64)
    return mix(sums + np.uint64(characters)).view(np.int64)


def band_keys(lines: list[str]) -> np.ndarray:
    """One row of band keys for each line. The last ones are 0 unless the line is short."""
    keys = np.zeros((len(lines), BANDS + SHORT_BANDS), np.int64)
    keys[:, :BANDS] = _keys(lines, BUCKET_CHARACTERS, BANDS)
    short = [i for i, line in enumerate(lines) if len(line) <= SHORT_LINE]
    if short:
        keys[short, BANDS:] = _keys([lines[i] for i in short], SHINGLE_CHARACTERS, SHORT_BANDS)
    return keys


def line_set(line: bytes | pa.Buffer) -> np.ndarray:
    """The distinct shingles of a line in UTF-8, sorted."""
    return distinct(shingle_hashes([bytes(line).decode()], SHINGLE_CHARACTERS)[0])


def _signatures(lines: DataFrame) -> DataFrame:
    """(id, bands) for each distinct id of the lines (id, line)."""
    names = [f"k{i}" for i in range(BANDS + SHORT_BANDS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pa.array(np.unique(batch.column(0).to_numpy(), return_index=True)[1]))
            for part in slices(batch, 1, SLICE_BYTES):
                keys = band_keys(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, np.ascontiguousarray(keys.T))], ["id", *names])

    made = lines.mapInArrow(run, ", ".join(f"{c} long" for c in ["id", *names]))
    # Equal lines have equal keys; minima of numbers are combined before the shuffle.
    return made.groupBy("id").agg(*[F.min(c).alias(c) for c in names]).select("id", F.array(*names).alias("bands"))


def _described(lines: DataFrame) -> DataFrame:
    """The lines (id, line) with all that a comparison needs; a line stands for its own shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, SLICE_BYTES):
                own = part.column(1).to_pylist()
                sets = [line_set(line.encode()) for line in own]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([bitmap(s) for s in sets], pa.list_(pa.int64())),
                     pa.array(list(band_keys(own)), pa.list_(pa.int64())), part.column(1).cast(pa.binary())],
                    ["id", "n", "bits", "bands", "shingles"])

    return lines.mapInArrow(run, "id long, n long, bits array<long>, bands array<long>, shingles binary")


def _document_lines(df: DataFrame, key: str, text: str) -> DataFrame:
    """One row for each line that is not blank. Two hashes name the line's lower-cased text."""
    line = F.lower("line")
    # The version is made before the text is cut, so that it isn't made again for each line.
    documents = df.select(F.col(quoted(key)).alias("doc"), F.xxhash64(quoted(text)).alias("version"), F.col(quoted(text)).alias("text"))
    return (documents.select("doc", "version", F.posexplode(F.split("text", "\n")).alias("place", "line"))
            .where(F.btrim("line") != "")
            .select("doc", "version", "place", F.xxhash64(line).alias("id"), F.xxhash64(F.lit(1), line).alias("check"),
                    line.alias("line")))


def similar_lines(lines: DataFrame, folder: str) -> DataFrame:
    """(id, component) for lines (id, line) that share a bucket with another one.

    Lines without letters or digits are left out."""
    lines = lines.where(F.col("line").rlike(r"\p{javaLetterOrDigit}"))
    signatures = save_stage(_signatures(lines), f"{folder}/signatures")
    bands = signatures.select("id", F.posexplode("bands").alias("band", "key")).where("key <> 0")
    # Repeated lines go before the join, so that a very common one is not gathered in one task.
    once = lines.dropDuplicates(["id"])
    groups = bucket_groups(bands, lambda ids: _described(once.join(ids, "id", "left_semi")), folder, LEAST_PERCENT, read=line_set)
    return groups.select("id", F.col("group").alias("component"))


def drop_repeated_lines(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with a cleaned ``text``: of all lines that are equal or similar (ignoring
    case; four fifths of their shingles shared), only the one in the document with the
    smallest key, and there the first, stays.

    Blank lines, null and empty texts stay as they are; a text of which nothing
    is left is empty. Lines without letters or digits are compared for equality
    only. All rows and other columns stay; repeated rows count as one document."""
    run = new_run_dir(df.sparkSession, "line-dedup")
    lines = _document_lines(df, key, text)
    components = save_stage(similar_lines(lines.select("id", "line"), run), f"{run}/components")
    placed = save_stage(lines.select("doc", "version", "place", "id", "check"), f"{run}/places")
    placed = (placed.join(components, "id", "left")
              .select(F.struct("doc", "version", "place").alias("at"), F.coalesce("component", "id").alias("component"),
                      F.when(F.col("component").isNull(), F.col("check")).otherwise(0).alias("check")))
    first = (placed.groupBy("component", "check").agg(F.min("at").alias("first"), F.max("at").alias("last"))
             .where("first < last").select("component", "check", "first").hint("rebalance"))
    dropped = (placed.join(first, ["component", "check"]).where("at > first")
               .groupBy(F.col("at.doc").alias("doc to clean"), F.col("at.version").alias("version to clean"))
               .agg(F.collect_set("at.place").alias("lines to drop")).hint("rebalance"))
    # The lines are a column of their own, so that the text isn't cut again for each line.
    split = F.when(F.col("`lines to drop`").isNotNull(), F.split(F.col(quoted(text)), "\n"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("all lines") - 1), F.col("`lines to drop`"))
    cleaned = F.when(F.col("`lines to drop`").isNull(), F.col(quoted(text))).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get("all lines", i)), "\n"))
    joined = df.join(dropped, F.col(quoted(key)).eqNullSafe(F.col("`doc to clean`"))
                     & (F.xxhash64(F.col(quoted(text))) == F.col("`version to clean`")), "left").withColumn("all lines", split)
    return joined.select(*[cleaned.alias(c) if c == text else F.col(quoted(c)) for c in df.columns])
