"""Training shards that all hold the same mixture of sources.

Rows are shuffled within their source by a seeded hash and ranked there. A row's
rank as a share of its source is its place in the whole order: each source is
spread evenly over it, so equal cuts of the order hold equal parts of each source.

No task sorts a whole source. Both orders are dealt to about as many parts as the
square root of the number of rows; each part is sorted by itself and starts at the
number of rows before it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from namefold.llm.batches import quoted


def _numbered(rows: DataFrame, within: list[str], part: str, order: list[str], name: str) -> DataFrame:
    """``rows`` with their number (from 1) by part and order, counted apart for each ``within``,
    and the number of rows there as ``name`` and ``name``_of."""
    parts = rows.groupBy(*within, part).agg(F.count(F.lit(1)).alias("size"))
    whole = Window.partitionBy(*within)
    before = whole.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*within, part, F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"),
                         F.sum("size").over(whole).alias(f"{name}_of"))
    number = F.row_number().over(Window.partitionBy(*within, part).orderBy(*order))
    return rows.join(parts, [*within, part]).withColumn(name, F.col("before") + number).drop("before", part)


def assign_shards(df: DataFrame, shards: int, source: str = "source", seed: int = 0) -> DataFrame:
    """``df`` with ``shard`` (int, from 0) and ``slot`` (long), the row's place in its shard from 0.

    Shards differ by one row at most, and by about one row of each source. Null is
    a source of its own. Equal rows may stand in different shards. The order depends
    on the rows' values (maps aside) and the seed, not on how the rows are partitioned.
    Existing columns of these two names are replaced."""
    total = max(df.count(), 1)
    parts = F.lit(max(1, math.isqrt(total)))
    hashed = [F.col(quoted(f.name)) for f in df.schema if "map<" not in f.dataType.simpleString()]
    kept = [c for c in df.columns if c.lower() not in ("shard", "slot")]
    stratum = F.coalesce(F.concat(F.lit("="), F.col(quoted(source)).cast("string")), F.lit(""))
    rows = df.select(F.struct(*[F.col(quoted(c)) for c in kept]).alias("row"), stratum.alias("stratum"),
                     F.xxhash64(F.lit(seed), *hashed).alias("shuffled"))
    ranked = _numbered(rows.withColumn("part", F.pmod("shuffled", parts)), ["stratum"], "part", ["shuffled"], "rank")
    share = (2 * F.col("rank") - 1, 2 * F.col("rank_of"))
    ranked = ranked.withColumns({"share": share[0] / share[1], "part": _whole(share[0] * parts, share[1])})
    placed = _numbered(ranked, [], "part", ["share", "stratum", "shuffled"], "place")
    place = F.col("place") - 1
    shard = _whole(place * shards, F.lit(total))
    first = _whole(shard * total + shards - 1, F.lit(shards))
    return placed.select("row.*", shard.cast("int").alias("shard"), (place - first).alias("slot"))


def _whole(a: Column, b: Column) -> Column:
    """The whole part of a / b for whole numbers."""
    return F.call_function("div", a, b)


def write_shards(df: DataFrame, path: str) -> None:
    """Write each shard as a folder of Parquet files whose names follow the order of the slots."""
    (df.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
