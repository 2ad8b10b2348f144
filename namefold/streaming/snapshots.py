"""A keyed table updated by idempotent, numbered upserts (merge on read).

Each upsert writes only its own rows, aggregated by key, as layer ``version``;
the table's content at a version is the newest compacted base at or before
it merged with every later layer up to it, using the table's aggregations
(which must be associative: sums, minima). Every ``compact_every`` layers a
new base is written, so reads stay short while an upsert costs only the
size of its batch, not of the whole table.

A version stands for one fixed set of rows. When it comes again (a replayed
micro-batch after a restart), its committed layer stays as it is, so a batch is
never counted twice and a base that already holds it stays right. A layer or base counts only once its commit marker exists, so a stop
in the middle of a write leaves the table as it was. Paths go through
Hadoop's file system API, so the folder may live on any shared file system.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from namefold.session import file_system

COMMIT_MARKER = "_COMMITTED"
LAYER = "layer-v"
BASE = "base-v"


class SnapshotTable:
    """Layers and bases under ``root``; ``keys`` identify a row and ``merge``
    gives the aggregations that combine rows with equal keys."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str],
                 merge: Callable[[], list[Column]], compact_every: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys
        self.merge = merge
        self.compact_every = compact_every

    def _dir(self, kind: str, version: int) -> str:
        return f"{self.root}/{kind}{version:012d}"

    def _committed(self, kind: str) -> list[int]:
        fs, root = file_system(self.spark, self.root)
        if not fs.exists(root):
            return []
        jvm = self.spark.sparkContext._jvm
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            digits = name[len(kind):]
            if name.startswith(kind) and digits.isdigit():
                if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), COMMIT_MARKER)):
                    found.append(int(digits))
        return sorted(found)

    def versions(self) -> list[int]:
        return sorted(set(self._committed(LAYER)) | set(self._committed(BASE)))

    def latest(self, before: int | None = None) -> int | None:
        vs = [v for v in self.versions() if before is None or v < before]
        return vs[-1] if vs else None

    def _parts(self, version: int) -> list[str]:
        bases = [b for b in self._committed(BASE) if b <= version]
        base = bases[-1] if bases else None
        layers = [v for v in self._committed(LAYER) if v <= version and (base is None or v > base)]
        return ([self._dir(BASE, base)] if base is not None else []) + [self._dir(LAYER, v) for v in layers]

    def read(self, version: int | None = None) -> DataFrame | None:
        """The table as of ``version`` (default: the newest committed one)."""
        v = self.latest() if version is None else version
        if v is None:
            return None
        parts = self._parts(v)
        if not parts:
            return None
        rows = self.spark.read.parquet(*parts)
        if len(parts) == 1 and parts[0].startswith(f"{self.root}/{BASE}"):
            return rows
        return rows.groupBy(*self.keys).agg(*self.merge())

    def _write(self, df: DataFrame, kind: str, version: int) -> None:
        out = self._dir(kind, version)
        fs, marker = file_system(self.spark, f"{out}/{COMMIT_MARKER}")
        if fs.exists(marker):
            return
        df.write.mode("overwrite").parquet(out)
        fs.create(marker).close()

    def upsert(self, rows: DataFrame, version: int) -> None:
        """Add ``rows`` as layer ``version``; compact into a new base when enough layers piled up."""
        self._write(rows.groupBy(*self.keys).agg(*self.merge()), LAYER, version)
        bases = [b for b in self._committed(BASE) if b <= version]
        since = [v for v in self._committed(LAYER) if v <= version and (not bases or v > bases[-1])]
        if len(since) >= self.compact_every:
            self._write(self.read(version), BASE, version)
