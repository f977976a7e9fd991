"""Reading, saving and mapping tables for the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.llm.wordhash import slices
from tollgate.session import fresh_dir


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared work folder and read it back, so that later steps do not compute it again."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_columns(schema: T.StructType, added: T.StructType, without: tuple[str, ...] = ()) -> T.StructType:
    """A schema with further columns; an added column replaces one of the same name."""
    gone = {*added.names, *without}
    return T.StructType([f for f in schema if f.name not in gone] + list(added))


def unused_name(df: DataFrame, name: str) -> str:
    """A column name that a table doesn't have yet."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def draws(seed: int, id: str, count: int) -> Column:
    """Repeatable random numbers below 2**32 for a row: the first groups of eight digits of a hash of seed and id.

    A null id counts as an empty text.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id).cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(count)])


def map_texts(
    df: DataFrame, text: str, added: T.StructType, compute: Callable[[pa.RecordBatch], dict[str, object]], keep_text: bool = True
) -> DataFrame:
    """Add columns that ``compute`` derives from batches with a few megabytes of text each.

    ``compute`` gets all columns and returns the new ones as arrays or lists.
    A new column replaces an input column of the same name.
    """
    schema = with_columns(df.schema, added, () if keep_text else (text,))
    kept = [name for name in schema.names if name not in added.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = to_arrow_schema(added)
        for batch in batches:
            for part in slices(batch, text):
                new = compute(part)
                arrays = [new[f.name] if isinstance(new[f.name], pa.Array) else pa.array(new[f.name], f.type) for f in types]
                yield pa.RecordBatch.from_arrays([part.column(n) for n in kept] + [a.cast(f.type) for a, f in zip(arrays, types)], kept + types.names)

    return df.mapInArrow(run, schema)


def marked_places(places: DataFrame, bits: int) -> np.ndarray:
    """Bytes of 2**bits places; the bit of every number in the column ``place`` is set, the lowest first."""
    marks = places.groupBy(F.shiftright("place", 15).alias("part"))
    marks = marks.agg(F.bitmap_construct_agg(F.col("place").bitwiseAND((1 << 15) - 1)).alias("bits")).toArrow()
    found = np.zeros((1 << (bits - 15), 1 << 12), np.uint8)
    for part, row in zip(marks["part"].to_pylist(), marks["bits"].to_pylist()):
        found[part] = np.frombuffer(row, np.uint8)
    return found.reshape(-1)


def is_marked(marks: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (marks[places >> 3] >> (places & 7)) & 1 > 0


def perhaps_in(ids: DataFrame, column: str) -> Callable[[str], Column]:
    """A test for other tables: true for every id of this one, and for few others.

    It marks 2**26 places by hash, so it takes 8 MB however many ids there are.
    Rows that it excludes need not be shuffled for a join; the more ids, the
    fewer rows it excludes.
    """
    place = lambda name: F.pmod(F.xxhash64(name), F.lit(1 << 26))
    shared = ids.sparkSession.sparkContext.broadcast(marked_places(ids.select(place(column).alias("place")), 26))

    @F.pandas_udf("boolean")
    def marked(places):
        import pandas as pd

        return pd.Series(is_marked(shared.value, places.to_numpy()))

    return lambda name: marked(place(name))
