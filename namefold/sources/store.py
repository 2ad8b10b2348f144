"""Tables that jobs share: built once for the present input files, then found by later jobs."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namefold.session import file_system
from namefold.sources.text_files import save_stage


def input_version(spark: SparkSession, base_dir: str, names: Iterable[str]) -> str:
    """A name for the files of the given tables as they are now.

    It changes when a file is added, removed or rewritten. Only the file listing is read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(f"{base_dir.rstrip('/')}/{{{','.join(names)}}}.parquet"))
    count, mixed = files.select(F.xxhash64("path", "length", "modificationTime").alias("file")).agg(
        F.count(F.lit(1)), F.bit_xor("file")).first()
    return f"{count}-{(mixed or 0) & (1 << 64) - 1:016x}"


def _finished(spark: SparkSession, folder: str) -> list[str]:
    """The finished tables in ``folder``, by name."""
    fs, finished = file_system(spark, f"{folder}/*/_SUCCESS")
    return sorted(str(f.getPath().getParent()) for f in fs.globStatus(finished) or [])


def shared_table(spark: SparkSession, folder: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The finished table in ``folder``, or else the result of ``build``, stored there.

    Each build has a subfolder of its own, so a build that stopped half-way or ran
    at the same time does no harm; all readers take the first finished one."""
    found = _finished(spark, folder)
    return spark.read.parquet(found[0]) if found else save_stage(build(), f"{folder}/{uuid.uuid4().hex}")


@dataclass(frozen=True)
class Recipe:
    """How a named table is made: the raw tables and the named tables that it is made
    from, and a function that takes these, in that order, and returns it."""

    raw: tuple[str, ...]
    named: tuple[str, ...]
    build: Callable[..., DataFrame]


class NamedStore:
    """Tables under fixed names in ``root``, for jobs that would else start from raw data.

    A catalogue says which version of each table is current. :meth:`refresh` builds
    the tables whose input changed and then adds a new catalogue in one step, so
    readers see all the old tables or all the new ones; a run that stops before
    that leaves the old ones. Old versions stay on disk."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def catalogue(self) -> dict[str, str]:
        """The current version of each table, by name; empty before the first refresh."""
        found = _finished(self.spark, f"{self.root}/catalogue")
        return {r.table: r.version for r in self.spark.read.parquet(found[-1]).collect()} if found else {}

    def table(self, name: str, version: str | None = None) -> DataFrame:
        """The table stored under ``name``."""
        version = version or self.catalogue()[name]
        return self.spark.read.parquet(_finished(self.spark, f"{self.root}/tables/{name}/{version}")[0])

    def refresh(self, recipes: Mapping[str, Recipe], base_dir: str, load: Callable[[str], DataFrame]) -> list[str]:
        """Bring the tables of ``recipes`` up to date and return the names of those that were built.

        ``recipes`` lists each table after those that it is made from. ``load`` gives a
        raw table of ``base_dir`` by name."""
        raw = {name: input_version(self.spark, base_dir, [name]) for name in sorted({r for x in recipes.values() for r in x.raw})}
        versions: dict[str, str] = {}
        built = []
        for name, recipe in recipes.items():
            inputs = [*(f"{r} {raw[r]}" for r in recipe.raw), *(f"{n} {versions[n]}" for n in recipe.named)]
            versions[name] = hashlib.sha256("\n".join([name, *inputs]).encode()).hexdigest()[:32]

            def build(name: str = name, recipe: Recipe = recipe) -> DataFrame:
                built.append(name)
                return recipe.build(*map(load, recipe.raw), *(self.table(n, versions[n]) for n in recipe.named))

            shared_table(self.spark, f"{self.root}/tables/{name}/{versions[name]}", build)
        before = self.catalogue()
        if before | versions != before:
            number = len(_finished(self.spark, f"{self.root}/catalogue"))
            save_stage(self.spark.createDataFrame(list((before | versions).items()), "table string, version string").coalesce(1),
                       f"{self.root}/catalogue/{number:012d}-{uuid.uuid4().hex}")
        return built
