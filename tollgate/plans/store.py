"""The canonical trip store: all trips written once, by filing year, fleet and file.

The store is partitioned by ``source_year``, ``taxi_type`` and ``source_file``,
so later jobs prune to the years and fleets they read, and a re-delivered
file replaces exactly its own partition.  Writes use dynamic partition
overwrite: a rerun, or a run after a stop at any point, rewrites the same
partitions from the same input and leaves the same store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.config import DEFAULT_CONFIG
from tollgate.session import lasting_dir, table_version
from tollgate.sinks.files import write_partitioned
from tollgate.sources.schemas import CANONICAL
from tollgate.sources.tables import TripTables, table_path

PARTITIONS = ["source_year", "taxi_type", "source_file"]
STORE_COLUMNS = [f.name for f in CANONICAL.fields]


def write_store(trips: DataFrame, path: str) -> None:
    """Replace, in the store at ``path``, every file partition present in ``trips``.

    No shuffle is added: raw rows arrive file by file, so each write task
    touches only the one or two file partitions of its input split.
    """
    write_partitioned(trips.select(*STORE_COLUMNS), path, PARTITIONS, replace="dynamic")


def finished(spark: SparkSession, path: str) -> bool:
    """Whether a whole store was written to ``path`` to its end."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)


def shared_store(spark: SparkSession, root: str) -> str:
    """The path of the store that holds all trips of a tables folder, for every job that reads them.

    It is written when first asked for and again once the trip tables change.
    What a stopped write has left is written anew.
    """
    version = table_version(spark, [table_path(root, f"{fleet}_trips") for fleet in DEFAULT_CONFIG.fleets])
    path = lasting_dir(spark, "trip_store", version)
    if not finished(spark, path):
        write_partitioned(TripTables.load(spark, root).trips().select(*STORE_COLUMNS), path, PARTITIONS)
    return path


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The store's rows with the canonical schema (partition columns included)."""
    return spark.read.schema(CANONICAL).option("basePath", path).parquet(path).select(*STORE_COLUMNS)


def file_counts(store: DataFrame) -> DataFrame:
    """Rows per stored file, with its fleet and filing year."""
    return store.groupBy("source_file", "taxi_type", "source_year").agg(F.count(F.lit(1)).alias("rows"))


def load_files(trips: DataFrame, path: str, delivered: list[str] | None = None) -> None:
    """Merge newly delivered or re-delivered files into the store at ``path``.

    ``delivered`` names the files (as in ``source_file``) to load; no other is
    read or written.  Without it, all files in ``trips`` are loaded.

    Each file present in ``trips`` replaces its own partition whole, so a
    re-delivered file never double-counts and files not in ``trips`` keep
    their stored rows.  Running it again, or after a stop, gives the same
    store.
    """
    if delivered is not None:
        trips = trips.filter(F.col("source_file").isin(delivered))
    write_store(trips, path)
