"""Late arrivals in a table's delivery order.

A record is late when its pickup is more than the allowance earlier than the
newest pickup among all records delivered before it.  "Delivered before" is
the table's own order: earlier micro-batches first, then file name, then row
position inside the file.

Within a batch the running maximum is a parallel prefix scan rather than one
window over the whole batch: rows are cut into fixed-size chunks of
consecutive positions; each chunk's maximum is taken, the chunk maxima (a
table of rows / chunk size) get their own running maximum, and each row
combines the maximum of all earlier chunks with the running maximum inside
its own chunk.  No task ever holds more than one chunk.  Across batches only
one value is carried: the newest pickup seen so far.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.streaming.sources import trip_stream

CHUNK_ROWS = 1 << 20


def ordered_pickups(raw: DataFrame, pickup_col: str) -> DataFrame:
    """``source_file``, pickup ``t`` and the delivery order ``(_f, _i)`` of a file scan."""
    return raw.select(
        "source_file",
        F.col(pickup_col).alias("t"),
        F.col("_metadata.file_name").alias("_f"),
        F.col("_metadata.row_index").alias("_i"),
    )


def with_newest_before(rows: DataFrame, carried: Optional[Column] = None, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add ``_newest``: the largest ``t`` among earlier rows (and ``carried``)."""
    rows = rows.withColumn("_c", F.floor(F.col("_i") / F.lit(chunk_rows)))
    chunks = rows.groupBy("_f", "_c").agg(F.max("t").alias("_cmax"))
    before = Window.orderBy("_f", "_c").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_prior", F.max("_cmax").over(before)).select("_f", "_c", "_prior")
    inside = Window.partitionBy("_f", "_c").orderBy("_i").rowsBetween(Window.unboundedPreceding, -1)
    scanned = rows.withColumn("_run", F.max("t").over(inside)).join(chunks, ["_f", "_c"], "left")
    parts = [F.col("_prior"), F.col("_run")] + ([carried] if carried is not None else [])
    return scanned.withColumn("_newest", F.greatest(*parts))


def late_counts(scanned: DataFrame, allowance_hours: float = 24.0) -> DataFrame:
    """Per file: rows, late rows and the largest lateness in hours (NULL if none)."""
    gap = F.expr("timestampdiff(MICROSECOND, t, _newest)") / F.lit(3.6e9)
    late = gap > F.lit(allowance_hours)
    return scanned.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, gap)).alias("max_lateness_hours"),
    )


def lateness(raw: DataFrame, pickup_col: str, allowance_hours: float = 24.0, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Late-arrival counts of a whole table read as one batch (a file scan)."""
    return late_counts(with_newest_before(ordered_pickups(raw, pickup_col), None, chunk_rows), allowance_hours)


def track_late_arrivals(
    spark: SparkSession,
    path: str,
    fleet: str,
    pickup_col: str,
    out: str,
    checkpoint: str,
    allowance_hours: float = 24.0,
    max_files_per_trigger: Optional[int] = None,
) -> None:
    """Stream one table and keep per-batch late counts under ``out``.

    Each micro-batch writes ``out/counts/batch_id=N`` and its newest pickup to
    ``out/newest/batch_id=N``, both replaced if the batch is replayed after a
    restart; a batch reads only the newest pickups of batches before it.
    """
    stream = ordered_pickups(trip_stream(spark, path, fleet, max_files_per_trigger), pickup_col)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        prior = None
        try:
            seen = spark.read.parquet(f"{out}/newest").filter(F.col("batch_id") < batch_id)
            prior = seen.agg(F.max("newest")).collect()[0][0]
        except Exception as err:  # no earlier batch has written yet
            if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
        carried = F.lit(prior).cast("timestamp_ntz") if prior is not None else None
        scanned = with_newest_before(batch, carried)
        late_counts(scanned, allowance_hours).write.mode("overwrite").parquet(f"{out}/counts/batch_id={batch_id}")
        batch.agg(F.max("t").alias("newest")).write.mode("overwrite").parquet(f"{out}/newest/batch_id={batch_id}")

    q = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def read_late_counts(spark: SparkSession, out: str) -> DataFrame:
    """Per-file totals over all batches written by ``track_late_arrivals``."""
    return (
        spark.read.parquet(f"{out}/counts")
        .groupBy("source_file")
        .agg(
            F.sum("rows").cast("bigint").alias("rows"),
            F.sum("late_rows").cast("bigint").alias("late_rows"),
            F.max("max_lateness_hours").alias("max_lateness_hours"),
        )
    )
