"""Data-quality reports over the raw delivered rows: repeats, misfiling, shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.functions.timefn import file_year_month
from tollgate.sources.schemas import RAW_SCHEMAS, TIME_PREFIX
from tollgate.sources.zones import ZoneSet


def duplicate_report(raw: DataFrame, fleet: str) -> DataFrame:
    """Per delivered file: rows, distinct rows, repeated rows and the largest copy count.

    Rows are grouped by every raw column (NULL equal to NULL, floating values
    compared by value).  The first aggregation is keyed by the whole row:
    copies of one row, however many, are counted map-side, so each task sends
    at most one partial count per distinct row to the shuffle.  The second is
    keyed by file and is likewise absorbed map-side.
    """
    copies = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    per = copies.groupBy("source_file").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.max("_n").cast("bigint").alias("max_copies"),
    )
    return per.select(
        F.lit(fleet).alias("taxi_type"),
        "source_file",
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "max_copies",
    )


def misfiled_report(raw: DataFrame, fleet: str) -> DataFrame:
    """Per delivered file: rows picked up before, after or far from the file's month."""
    pickup = F.col(f"{TIME_PREFIX[fleet]}_pickup_datetime")
    year, month = file_year_month(F.col("source_file"))
    start = F.make_timestamp_ntz(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    nxt = start + F.make_ym_interval(F.lit(0), F.lit(1))
    far = (pickup < start - F.expr("INTERVAL 365 DAYS")) | (pickup > start + F.expr("INTERVAL 365 DAYS"))
    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(pickup < start).alias("before_month"),
        F.count_if(pickup >= nxt).alias("after_month"),
        F.count_if(far).alias("far_off"),
    ).select(F.lit(fleet).alias("taxi_type"), "source_file", "rows", "before_month", "after_month", "far_off")


def validation_reason(raw: DataFrame, fleet: str, known: ZoneSet) -> DataFrame:
    """Each raw row with the first failing shape rule, or 'valid'."""
    p = TIME_PREFIX[fleet]
    pu, do = F.col(f"{p}_pickup_datetime"), F.col(f"{p}_dropoff_datetime")
    t = known.tag(raw, _pu_known="PULocationID", _do_known="DOLocationID")
    reason = (
        F.when(do.isNull(), F.lit("null_dropoff"))
        .when(~F.col("_pu_known") | ~F.col("_do_known"), F.lit("unknown_location"))
        .when(do < pu, F.lit("dropoff_before_pickup"))
        .when(F.col("total_amount").isNull(), F.lit("null_total"))
        .otherwise(F.lit("valid"))
    )
    return t.withColumn("reason", reason).select(*raw.columns, "reason")


def validation_counts(checked: DataFrame, fleet: str) -> DataFrame:
    return checked.groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(fleet).alias("taxi_type"), "source_file", "reason", "rows"
    )


# Reference SQL: repeats per delivered file.
DUPLICATE_TRIP_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS taxi_type, source_file, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows, max(n) AS max_copies
FROM (SELECT source_file, count(*) AS n FROM {f}_trips GROUP BY {", ".join(RAW_SCHEMAS[f].names)}) c
GROUP BY source_file"""
    for f in ("yellow", "green")
)

MISFILED_TRIPS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS taxi_type, source_file, count(*) AS rows,
       count(*) FILTER (WHERE {p}_pickup_datetime < s) AS before_month,
       count(*) FILTER (WHERE {p}_pickup_datetime >= s + INTERVAL 1 MONTH) AS after_month,
       count(*) FILTER (WHERE {p}_pickup_datetime < s - INTERVAL 365 DAY OR {p}_pickup_datetime > s + INTERVAL 365 DAY) AS far_off
FROM (SELECT *, make_timestamp(CAST(regexp_extract(source_file, '_tripdata_(\\d{{4}})-(\\d{{2}})\\.parquet$', 1) AS BIGINT),
                               CAST(regexp_extract(source_file, '_tripdata_(\\d{{4}})-(\\d{{2}})\\.parquet$', 2) AS BIGINT), 1, 0, 0, 0) AS s
      FROM {f}_trips) t GROUP BY source_file"""
    for f, p in (("yellow", "tpep"), ("green", "lpep"))
)

VALIDATE_TRIPS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS taxi_type, source_file,
       CASE WHEN {p}_dropoff_datetime IS NULL THEN 'null_dropoff'
            WHEN PULocationID IS NULL OR DOLocationID IS NULL
                 OR PULocationID NOT IN (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL)
                 OR DOLocationID NOT IN (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL) THEN 'unknown_location'
            WHEN {p}_dropoff_datetime < {p}_pickup_datetime THEN 'dropoff_before_pickup'
            WHEN total_amount IS NULL THEN 'null_total' ELSE 'valid' END AS reason,
       count(*) AS rows
FROM {f}_trips GROUP BY ALL"""
    for f, p in (("yellow", "tpep"), ("green", "lpep"))
)
