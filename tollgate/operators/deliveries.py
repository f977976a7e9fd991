"""Reports on delivered files: a profile of every column, and charges that don't add up."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.sources.schemas import RAW_SCHEMAS

# Column values are counted in Python workers; ship the code with the task, so
# that executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COUNTS = "source_file string, column_name string, value binary, rows long, total double"


def _as_bytes(values: pa.Array) -> pa.Array:
    """Different values as different bytes; 0.0 and -0.0 are one value, and so is every NaN."""
    if pa.types.is_floating(values.type):
        numbers = values.fill_null(0.0).to_numpy(zero_copy_only=False) + 0.0
        numbers = np.where(np.isnan(numbers), np.nan, numbers)
    elif pa.types.is_string(values.type) or pa.types.is_large_string(values.type):
        return values.cast(pa.binary())
    else:
        numbers = values.cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False)
    data = np.ascontiguousarray(numbers)
    fixed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(8), len(data), [None, pa.py_buffer(data.tobytes())])
    return pc.if_else(values.is_valid(), fixed.cast(pa.binary()), pa.scalar(None, pa.binary()))


def _count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        files = batch.column("source_file")
        for file in pc.unique(files):
            part = batch.filter(pc.equal(files, file))
            for name in part.schema.names:
                if name == "source_file":
                    continue
                counted = pc.value_counts(part.column(name))
                values, rows = counted.field("values"), counted.field("counts")
                number = pa.types.is_floating(values.type) or pa.types.is_integer(values.type)
                total = pc.multiply(values.cast(pa.float64()), rows.cast(pa.float64())) if number else pa.nulls(len(values), pa.float64())
                same = [pa.repeat(file.cast(pa.string()), len(values)), pa.repeat(name, len(values))]
                yield pa.RecordBatch.from_arrays([*same, _as_bytes(values), rows, total], ["source_file", "column_name", "value", "rows", "total"])


def column_profile(raw: DataFrame, fleet: str) -> DataFrame:
    """Per delivered file and raw column: rows, nulls, exact distinct values and the mean of numbers.

    The table is read once.  Each batch sends every column's different values
    with their counts, so a row isn't repeated for each column, and columns
    with few values shrink to a few rows before anything is shuffled.
    """
    counts = raw.mapInArrow(_count_values, _COUNTS).groupBy("source_file", "column_name", "value").agg(F.sum("rows").alias("rows"), F.sum("total").alias("total"))
    filled = F.sum(F.when(F.col("value").isNotNull(), F.col("rows")))
    return counts.groupBy("source_file", "column_name").agg(
        F.sum("rows").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct_values"),
        (F.sum("total") / filled).alias("mean_value"),
    ).select(F.lit(fleet).alias("taxi_type"), "*")


def with_previous_file(profile: DataFrame) -> DataFrame:
    """Add each column's null share and mean in the fleet's file before; null for its first file."""
    earlier = Window.partitionBy("taxi_type", "column_name").orderBy("source_file")
    return profile.withColumns({
        "previous_null_share": F.lag(F.col("nulls") / F.col("rows")).over(earlier),
        "previous_mean": F.lag("mean_value").over(earlier),
    })


_CHARGES = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "congestion_surcharge"]
_FEE = {"yellow": "Airport_fee", "green": "ehail_fee"}
#: Smaller gaps are rounding noise.
_LEAST_GAP = 0.005


def with_gap(raw: DataFrame, fleet: str) -> DataFrame:
    """Add ``gap``: what a trip's total holds beyond its charges.  0.0 for rounding noise, null without a total."""
    charges = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in (*_CHARGES, _FEE[fleet])), F.lit(0.0))
    gap = F.col("total_amount") - charges
    return raw.withColumn("gap", F.when(F.abs(gap) < _LEAST_GAP, F.lit(0.0)).otherwise(gap))


def reconciled(with_gaps: DataFrame, fleet: str) -> DataFrame:
    """Per delivered file, and by whether the surcharge was recorded: how many totals don't match, and by how much."""
    gap = F.col("gap")
    return with_gaps.groupBy("source_file", F.col("congestion_surcharge").isNotNull().alias("surcharge_recorded")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(gap.isNull()).alias("no_total"),
        F.count_if(gap != 0).alias("mismatched"),
        F.sum(F.when(gap > 0, gap).otherwise(0.0)).alias("over_amount"),
        F.sum(F.when(gap < 0, -gap).otherwise(0.0)).alias("under_amount"),
    ).select(F.lit(fleet).alias("taxi_type"), "*")


_NUMBERS = (T.IntegerType, T.LongType, T.DoubleType)
_PROFILES = "\nUNION ALL\n".join(
    f"""SELECT '{fleet}' AS taxi_type, source_file, '{f.name}' AS column_name, count(*) AS rows, count(*) - count({f.name}) AS nulls,
       count(DISTINCT {f.name}) AS distinct_values, {f"avg({f.name})" if isinstance(f.dataType, _NUMBERS) else "CAST(NULL AS DOUBLE)"} AS mean_value
FROM {fleet}_trips GROUP BY source_file"""
    for fleet, schema in RAW_SCHEMAS.items() for f in schema if f.name != "source_file")

# Reference SQL: one aggregation for each raw column, beside the file before.
DELIVERY_PROFILE_SQL = f"""SELECT *, lag(nulls / rows) OVER w AS previous_null_share, lag(mean_value) OVER w AS previous_mean
FROM ({_PROFILES}) p WINDOW w AS (PARTITION BY taxi_type, column_name ORDER BY source_file)"""

# Reference SQL: totals against the sum of charges, per file.
CHARGE_RECONCILIATION_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{fleet}' AS taxi_type, source_file, congestion_surcharge IS NOT NULL AS surcharge_recorded, count(*) AS trips,
       count(*) FILTER (WHERE total_amount IS NULL) AS no_total, count(*) FILTER (WHERE abs(gap) >= 0.005) AS mismatched,
       coalesce(sum(gap) FILTER (WHERE gap >= 0.005), 0.0) AS over_amount, coalesce(-sum(gap) FILTER (WHERE gap <= -0.005), 0.0) AS under_amount
FROM (SELECT *, total_amount - ({" + ".join(f"coalesce({c}, 0)" for c in (*_CHARGES, fee))}) AS gap FROM {fleet}_trips) g GROUP BY ALL"""
    for fleet, fee in _FEE.items())
