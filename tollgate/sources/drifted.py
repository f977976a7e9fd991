"""Reading monthly trip files whose physical schemas drift between months.

Delivered months differ in integer widths, timestamp precision (micro- or
nanoseconds) and column sets, so one merged schema cannot read them all.
The reader therefore:

1. lists the files with Spark's ``binaryFile`` source (content not read);
2. reads every file's footer schema in parallel on the executors;
3. groups files with the same physical schema and reads each group with its
   own schema, converting to the canonical columns by name;
4. unions the groups.

A file whose schema cannot be converted raises an error naming it; no file
is skipped.  Nanosecond timestamps are read as integers
(``spark.sql.legacy.parquet.nanosAsLong``) and converted to microseconds.
"""

from __future__ import annotations

from typing import Iterator

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.sources.schemas import EIGHT, TIME_PREFIX

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# The footer reader runs in Python workers; ship its code with the task so
# executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Raw columns that carry each canonical column.
_SOURCES = {
    "pickup_loc": "PULocationID",
    "dropoff_loc": "DOLocationID",
    "trip_distance": "trip_distance",
    "fare": "fare_amount",
    "total_amount": "total_amount",
    "congestion_surcharge": "congestion_surcharge",
}


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """``(path, length)`` of every ``*.parquet`` file under ``root``."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(root)
        .select("path", "length")
    )


def file_system(path: str):
    """The pyarrow file system of a path or URI, and the path within it."""
    import pyarrow.fs as pafs

    if path.startswith("file:"):
        return pafs.LocalFileSystem(), path[len("file:"):].replace("///", "/", 1) if path.startswith("file:///") else path[len("file:"):]
    fs, p = pafs.FileSystem.from_uri(path)
    return fs, p


def _footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import pyarrow.parquet as pq

    for batch in batches:
        sigs = []
        for path in batch["path"]:
            fs, p = file_system(path)
            with fs.open_input_file(p) as f:
                schema = pq.read_schema(f)
            sigs.append(";".join(f"{fld.name}:{fld.type}" for fld in schema))
        yield pd.DataFrame({"path": batch["path"], "signature": sigs})


def footer_signatures(files: DataFrame) -> DataFrame:
    """Each file's physical schema as a signature string, read on the executors."""
    return files.select("path").mapInPandas(_footers, "path string, signature string")


def _timestamp(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.LongType):  # nanoseconds since the epoch
        return F.expr(f"timestampadd(MICROSECOND, div(`{name}`, 1000), {_EPOCH})")
    if isinstance(dtype, T.TimestampType):  # an instant: keep its UTC reading
        return F.expr(f"timestampadd(MICROSECOND, unix_micros(`{name}`), {_EPOCH})")
    return F.col(name).cast("timestamp_ntz")


def canonical_from_file_scan(df: DataFrame) -> DataFrame:
    """Canonical columns of a raw scan, with fleet and year from each file's folder.

    Files sit at ``.../{year}/{fleet}/{fleet}_tripdata_{year}-{MM}.parquet``.
    """
    # Not by a pattern: trying one at every place of a long path takes longer than reading the row.
    rel = F.substring_index(F.col("_metadata.file_path"), "/", -3)
    df = df.withColumn("_rel", rel).withColumn("_fleet", F.split(F.col("_rel"), "/")[1])
    cols = set(df.columns)
    exprs = [
        F.col("_fleet").alias("taxi_type"),
        F.substring_index(F.col("_rel"), "/", 1).cast("int").alias("source_year"),
    ]
    pre = [p for p in TIME_PREFIX.values() if f"{p}_pickup_datetime" in cols]
    if len(pre) != 1:
        raise ValueError(f"cannot tell the fleet's timestamp columns among {sorted(cols)}")
    exprs += [
        _timestamp(df, f"{pre[0]}_pickup_datetime").alias("pickup_time"),
        _timestamp(df, f"{pre[0]}_dropoff_datetime").alias("dropoff_time"),
    ]
    for out in EIGHT[2:]:
        src = _SOURCES[out]
        if src in cols:
            c = F.col(src).cast("bigint" if out.endswith("_loc") else "double")
        elif out == "congestion_surcharge":
            c = F.lit(None).cast("double")
        else:
            raise ValueError(f"column {src} missing from a trip file")
        if out == "congestion_surcharge":
            c = F.coalesce(c, F.lit(0.0))
        exprs.append(c.alias(out))
    return df.select(*exprs)


def read_drifted(spark: SparkSession, root: str) -> DataFrame:
    """All trip files under ``root`` in canonical form, whatever their drift.

    The session keeps reading nanosecond times as integers from then on, since
    Spark looks at that setting again when the rows are read.
    """
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    sigs = footer_signatures(list_files(spark, root))
    groups: dict[str, list[str]] = {}
    for row in sigs.collect():  # one row per file: metadata, not trip data
        groups.setdefault(row["signature"], []).append(row["path"])
    out = None
    for paths in groups.values():
        part = canonical_from_file_scan(spark.read.parquet(*sorted(paths)))
        out = part if out is None else out.unionByName(part)
    if out is None:
        raise FileNotFoundError(f"no Parquet trip files under {root}")
    return out
