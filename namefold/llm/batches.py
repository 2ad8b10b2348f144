"""Apply a numpy or Python function to a text column in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 4 << 20


def quoted(name: str) -> str:
    """A column name that keeps its dots and backticks when used in an expression."""
    return "`" + name.replace("`", "``") + "`"


def slices(batch: pa.RecordBatch, column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``limit`` bytes of the given text
    column at most; a longer text is a part of its own."""
    texts = batch.column(column).cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last


def add_text_columns(df: DataFrame, text: str, made: T.StructType,
                     start: Callable[[], Callable[[pa.Array], list]], slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``df`` with the columns ``made``, computed from column ``text``.

    ``start`` runs once per task and returns the function that turns a slice of
    texts into one list or Arrow array per made column. A made column replaces
    an existing column of the same name; all other columns stay."""
    names = {f.name.lower() for f in made}
    kept = [f for f in df.schema if f.name.lower() not in names]
    schema = T.StructType([*kept, *made])
    # A text that is passed on anyway is sent once: texts fill most of the memory that a batch takes.
    place = next((i for i, f in enumerate(kept) if f.name == text and isinstance(f.dataType, T.StringType)), len(kept))
    read = [] if place < len(kept) else [F.col(quoted(text)).cast("string").alias("text to read")]
    rows = df.select(*[F.col(quoted(f.name)) for f in kept], *read)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = arrow_types(made)
        function = start()
        for batch in batches:
            for part in slices(batch, place, slice_bytes):
                new = function(part.column(place))
                arrays = [x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(new, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:len(kept)], *arrays], schema.names)

    return rows.mapInArrow(run, schema)


def arrow_types(fields: T.StructType) -> list[pa.DataType]:
    """Arrow types of simple Spark fields, arrays and structs."""
    simple = {T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.DoubleType: pa.float64(), T.StringType: pa.string(),
              T.BinaryType: pa.binary(), T.BooleanType: pa.bool_()}

    def of(kind: T.DataType) -> pa.DataType:
        if isinstance(kind, T.ArrayType):
            return pa.list_(of(kind.elementType))
        if isinstance(kind, T.StructType):
            return pa.struct([pa.field(f.name, of(f.dataType)) for f in kind])
        return simple[type(kind)]

    return [of(f.dataType) for f in fields]
