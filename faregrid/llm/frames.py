"""Small DataFrame helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregrid.session import run_folder, ship_package

SLICE_CHARS = 1 << 20


def table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """One Parquet table of a folder."""
    return spark.read.parquet(f"{location}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    Later steps start from the files, also when executors are lost.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def content_key(*columns: Column) -> list[Column]:
    """A 128-bit key of some columns, as two longs, safe for billions of rows."""
    return [F.xxhash64(*columns), F.xxhash64(F.lit("second"), *columns)]


def free_names(df: DataFrame, *wanted: str) -> list[str]:
    """Names for helper columns that no column of ``df`` has, in any case."""
    taken = {c.lower() for c in df.columns}
    names = []
    for name in wanted:
        while name.lower() in taken:
            name = "_" + name
        taken.add(name.lower())
        names.append(name)
    return names


def slices(batch: pa.RecordBatch, text: pa.Array,
           chars: int = SLICE_CHARS) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut a batch into runs of rows with about ``chars`` bytes of text each.

    Numeric work arrays are many times larger than the text they come from;
    slices keep them small. A single longer text makes a slice of its own.
    """
    start, size = 0, 0
    length = pc.list_value_length if pa.types.is_list(text.type) else pc.binary_length
    for i, n in enumerate(length(text).fill_null(0).to_pylist()):
        if i > start and size + n > chars:
            yield batch.slice(start, i - start), text.slice(start, i - start)
            start, size = i, 0
        size += n
    if start < batch.num_rows:
        yield batch.slice(start), text.slice(start)


def add_columns(df: DataFrame, text: str, added: str,
                compute: Callable[[pa.Array], list]) -> DataFrame:
    """Add columns computed from one text column, in Arrow batches.

    ``added`` is the DDL of the new columns; ``compute`` takes the texts of
    some rows (null as empty) and returns one list or array for each new
    column. A column of ``df`` that has a new column's name gives way to it.
    """
    new = T._parse_datatype_string(added)
    gone = {c.lower() for c in new.names}
    kept = [f for f in df.schema.fields if f.name.lower() not in gone]
    places = [i for i, f in enumerate(df.schema.fields) if f.name.lower() not in gone]
    at = [c.lower() for c in df.columns].index(text.lower())
    from pyspark.sql.pandas.types import to_arrow_type
    kinds = [to_arrow_type(f.dataType) for f in new.fields]
    names = [f.name for f in kept] + new.names

    def run(batches):
        for batch in batches:
            column = batch.column(at)
            if not pa.types.is_list(column.type):
                column = column.fill_null("")
            for part, texts in slices(batch, column):
                out = compute(texts)
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in places]
                    + [x.cast(k) if isinstance(x, pa.Array) else pa.array(x, k)
                       for x, k in zip(out, kinds)], names=names)

    ship_package(df.sparkSession)
    return df.mapInArrow(run, T.StructType(kept + new.fields))
