"""Result sinks.

Timestamps are written with all six fraction digits so that a CSV round trip
loses nothing; NULL is an empty field, an empty string is quoted, and blanks
around a text stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tollgate.session import settings

TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Files that one task keeps open while it writes to several folders.
OPEN_FILES = 64

# Options shared by CSV writing and reading, so both sides agree.
CSV_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": TS_FORMAT,
    "timestampFormat": TS_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "",
    "emptyValue": '""',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False, rows_per_file: int = 0) -> None:
    """Write ``df`` as header CSV into ``path``, replacing earlier output.

    ``single_file`` gathers the rows into one file; use it only for results
    known to be small (aggregates), never for trip-level tables.  Files of
    texts with line breaks cannot be split when they are read; give such
    tables ``rows_per_file`` so that many tasks can read them.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).option("maxRecordsPerFile", rows_per_file).csv(path)


def write_partitioned(df: DataFrame, path: str, columns: list[str], replace: str = "static") -> None:
    """Write ``df`` as Parquet with a folder for each value of ``columns``.

    It replaces all earlier output, or with ``replace="dynamic"`` only the
    folders that ``df`` has rows for.  A task keeps one file open per folder
    rather than sort its rows by folder, which would hold them all in memory;
    only what comes after its first ``OPEN_FILES`` folders is sorted.
    """
    with settings(df.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES)}):
        df.write.mode("overwrite").option("partitionOverwriteMode", replace).partitionBy(*columns).parquet(path)


def write_csv_split(df: DataFrame, column: str, paths: dict, order: list[str]) -> None:
    """Write the rows of each ``column`` value to its own single-file CSV.

    ``paths`` maps each value to its target folder; the written rows drop
    ``column`` and are sorted by ``order``.  ``df`` must be a small result
    (an aggregate): it is computed once, kept in memory for the writes and
    then released, so the input behind it is scanned once.
    """
    small = df.cache()
    try:
        for value, path in paths.items():
            one = small.filter(F.col(column) == value).drop(column).orderBy(*order)
            write_csv(one, path, single_file=True)
    finally:
        small.unpersist()


def write_json_record(df: DataFrame, path: str) -> None:
    """Write a one-row (or few-row) result as JSON lines in a single file."""
    df.coalesce(1).write.mode("overwrite").option("timestampNTZFormat", TS_FORMAT).json(path)


def write_lines(lines: DataFrame, path: str) -> bool:
    """Write a few rows of text, one per line; no rows write no file.  True if written."""
    if not lines.limit(1).count():
        return False
    lines.coalesce(1).write.mode("overwrite").text(path)
    return True


def unfinished(spark: SparkSession, path: str) -> bool:
    """Whether a stopped write has left its temporary folder in ``path``."""
    left = spark._jvm.org.apache.hadoop.fs.Path(path, "_temporary")
    return left.getFileSystem(spark._jsc.hadoopConfiguration()).exists(left)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a finished, readable Parquet table."""
    if unfinished(spark, path):
        return False
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def write_parquet_if_absent(df: DataFrame, path: str) -> bool:
    """Write ``df`` to ``path`` unless a finished target is there; True if written.

    What a stopped write has left is written anew.  Without rows there is
    nothing to write, and the target stays free for a later run.
    """
    spark = df.sparkSession
    if exists(spark, path):
        return False
    if not df.limit(1).count():
        return False
    df.write.mode("overwrite" if unfinished(spark, path) else "ignore").parquet(path)
    return True
