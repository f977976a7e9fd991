"""Declared schemas of the raw inputs and of the canonical trip table."""

from __future__ import annotations

from pyspark.sql import types as T

YELLOW_RAW = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.LongType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("Airport_fee", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
    ]
)

GREEN_RAW = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("lpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("lpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("RatecodeID", T.LongType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("ehail_fee", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("trip_type", T.LongType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
    ]
)

RAW_SCHEMAS = {"yellow": YELLOW_RAW, "green": GREEN_RAW}

# Fleet-specific timestamp column prefixes.
TIME_PREFIX = {"yellow": "tpep", "green": "lpep"}

ZONES = T.StructType(
    [
        T.StructField("LocationID", T.IntegerType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
        T.StructField("in_toll_zone", T.BooleanType()),
    ]
)

TRIP_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("fleet", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("listed_at", T.TimestampNTZType()),
    ]
)

WEATHER_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField(
            "daily",
            T.StructType(
                [
                    T.StructField("time", T.ArrayType(T.DateType())),
                    T.StructField("precipitation_sum", T.ArrayType(T.DoubleType())),
                ]
            ),
        ),
        T.StructField("error", T.StringType()),
    ]
)

# The eight standardized trip columns, in their canonical order.
CANONICAL_EIGHT = [
    ("pickup_time", T.TimestampNTZType()),
    ("dropoff_time", T.TimestampNTZType()),
    ("pickup_loc", T.LongType()),
    ("dropoff_loc", T.LongType()),
    ("trip_distance", T.DoubleType()),
    ("fare", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
]
EIGHT = [name for name, _ in CANONICAL_EIGHT]

# Canonical trip table: every analysis reads these columns.
CANONICAL = T.StructType(
    [
        T.StructField("source_year", T.IntegerType()),
        T.StructField("taxi_type", T.StringType()),
        T.StructField("vendor_id", T.LongType()),
        *[T.StructField(n, t) for n, t in CANONICAL_EIGHT],
        T.StructField("source_file", T.StringType()),
        T.StructField("is_imputed", T.BooleanType()),
    ]
)

# The ghost audit log, as written and read back.
AUDIT_LOG = T.StructType(
    [
        T.StructField("vendor_id", T.LongType()),
        T.StructField("taxi_type", T.StringType()),
        *[T.StructField(n, t) for n, t in CANONICAL_EIGHT],
        T.StructField("duration_min", T.LongType()),
        T.StructField("speed_mph", T.DoubleType()),
        T.StructField("fraud_flag", T.StringType()),
    ]
)

# Daily trip series as written by the audit.
DAILY_TRIPS = T.StructType([T.StructField("date", T.DateType()), T.StructField("trips", T.LongType())])

SUMMARY = T.StructType(
    [
        T.StructField("revenue_2025", T.DoubleType()),
        T.StructField("q1_2024_vol", T.LongType()),
        T.StructField("q1_2025_vol", T.LongType()),
        T.StructField("q1_pct_change", T.DoubleType()),
        T.StructField("ghost_count", T.LongType()),
        T.StructField(
            "suspicious_vendors",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("vendor_id", T.LongType()),
                        T.StructField("ghost_count", T.LongType()),
                    ]
                )
            ),
        ),
    ]
)
