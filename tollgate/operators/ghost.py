"""Trip metrics and the ghost-trip audit.

A trip is "ghost" (physically implausible) when the first of three ordered
rules holds:

1. ``Impossible Physics`` - distance * 60 / max(minutes, 0.1) exceeds 65 mph
   (a NULL duration counts as 0.1 minutes);
2. ``Teleporter`` - under one whole minute with a fare above 20;
3. ``Stationary Ride`` - zero distance with a positive fare.

Flagged trips are reported, never removed: the other analyses read all trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgate.config import DEFAULT_CONFIG, AuditConfig
from tollgate.functions.timefn import minutes_between
from tollgate.operators.oracle_sql import AUDIT_METRICS_SQL, FLAG_SQL, METRICS_SQL, canonical_trips_sql
from tollgate.sources.schemas import EIGHT

IMPOSSIBLE = "Impossible Physics"
TELEPORTER = "Teleporter"
STATIONARY = "Stationary Ride"
OK = "OK"

AUDIT_COLUMNS = ["vendor_id", "taxi_type", *EIGHT, "duration_min", "speed_mph"]


def with_metrics(trips: DataFrame) -> DataFrame:
    """Add ``duration_min`` (whole wall-clock minutes) and ``speed_mph``.

    Speed is distance * 60 / minutes when minutes > 0, else 0, and NULL
    when the duration or the distance is NULL.
    """
    dur = minutes_between(F.col("pickup_time"), F.col("dropoff_time"))
    trips = trips.withColumn("duration_min", dur)
    m, d = F.col("duration_min"), F.col("trip_distance")
    speed = (
        F.when(m.isNull() | d.isNull(), F.lit(None).cast("double"))
        .when(m > 0, d * F.lit(60) / m)
        .otherwise(F.lit(0.0))
    )
    return trips.withColumn("speed_mph", speed)


def fraud_flag(config: AuditConfig = DEFAULT_CONFIG):
    """The first matching ghost rule of a trip with metrics, else 'OK'."""
    m, d, fare = F.col("duration_min"), F.col("trip_distance"), F.col("fare")
    floored = F.greatest(m.cast("double"), F.lit(config.ghost_min_minutes_floor))
    rule_speed = d * F.lit(60) / floored > F.lit(config.ghost_max_speed_mph)
    rule_teleport = (m < F.lit(config.teleporter_max_minutes)) & (fare > F.lit(config.teleporter_min_fare))
    rule_stationary = (d == F.lit(0.0)) & (fare > F.lit(0.0))
    return (
        F.when(rule_speed, F.lit(IMPOSSIBLE))
        .when(rule_teleport, F.lit(TELEPORTER))
        .when(rule_stationary, F.lit(STATIONARY))
        .otherwise(F.lit(OK))
    )


def classify(trips: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every trip with its metrics and ``fraud_flag`` (possibly 'OK').

    Here a trip of no whole minute has speed 0 even if its distance is unknown.
    """
    speed = F.when(F.col("duration_min") <= 0, F.lit(0.0)).otherwise(F.col("speed_mph"))
    return with_metrics(trips).withColumn("speed_mph", speed).withColumn("fraud_flag", fraud_flag(config))


def audit_log(trips: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Flagged trips only, in the audit-log columns."""
    return (
        classify(trips, config)
        .filter(F.col("fraud_flag") != OK)
        .select(*AUDIT_COLUMNS, "fraud_flag")
    )


def clean(trips: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Trips that pass every rule, without the label."""
    return classify(trips, config).filter(F.col("fraud_flag") == OK).select(*AUDIT_COLUMNS)


def vendor_counts(log: DataFrame) -> DataFrame:
    """Flagged trips per vendor (NULL vendor its own group)."""
    return log.groupBy("vendor_id").agg(F.count(F.lit(1)).alias("ghost_count"))


def count_flagged(log: DataFrame) -> DataFrame:
    return log.agg(F.count(F.lit(1)).alias("ghost_count"))


def ranked(df: DataFrame, k: int, *order) -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..k.

    The limit runs first (a top-k, no full sort), so the final window sees at
    most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_vendors(log: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    counts = vendor_counts(log)
    return ranked(
        counts,
        config.vendor_top_k,
        F.col("ghost_count").desc(),
        F.col("vendor_id").asc_nulls_last(),
    ).select("rank", "vendor_id", "ghost_count")


def rule_counts(trips: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Trips per (fleet, pickup month, label) and their share of the fleet-month."""
    grouped = (
        classify(trips, config)
        .groupBy("taxi_type", F.month("pickup_time").cast("int").alias("month"), "fraud_flag")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    total = F.sum("trips").over(Window.partitionBy("taxi_type", "month"))
    return grouped.withColumn("share", F.col("trips") / total)


def vendor_month_flags(trips: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per fleet, vendor and pickup month: trips, flagged trips by rule and the flagged share.

    A vendor whose meter drifts shows as a month where its share jumps while
    the other vendors' does not.  One pass with conditional counts.
    """
    label = F.col("fraud_flag")
    return (
        classify(trips, config)
        .groupBy("taxi_type", "vendor_id", F.month("pickup_time").cast("int").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(label != OK).alias("flagged"),
            F.count_if(label == IMPOSSIBLE).alias("impossible_physics"),
            F.count_if(label == TELEPORTER).alias("teleporter"),
            F.count_if(label == STATIONARY).alias("stationary_ride"),
        )
        .withColumn("flagged_rate", F.col("flagged").cast("double") / F.col("trips").cast("double"))
    )


def rate_by_vendor(trips: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per vendor: trips, flagged trips and the flagged share."""
    return (
        classify(trips, config)
        .groupBy("vendor_id")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(F.col("fraud_flag") != OK).alias("flagged"),
        )
        .withColumn("rate", F.col("flagged") / F.col("trips"))
        .orderBy(F.col("rate").desc(), F.col("vendor_id").asc_nulls_last())
    )


_TRIPS_2025 = canonical_trips_sql("source_file LIKE '2025/%'")
_ALL_TRIPS = canonical_trips_sql()

# Reference SQL: metrics of every trip, all filing years.
TRIP_METRICS_SQL = f"""SELECT source_year, vendor_id, taxi_type, pickup_time, dropoff_time, pickup_loc, dropoff_loc,
       trip_distance, fare, total_amount, congestion_surcharge, {METRICS_SQL}
FROM ({_ALL_TRIPS}) t"""

# Reference SQL: every 2025 trip with its ghost label.
GHOST_CLASSIFY_SQL = f"""SELECT vendor_id, taxi_type, pickup_time, dropoff_time, pickup_loc, dropoff_loc,
       trip_distance, fare, total_amount, congestion_surcharge, {AUDIT_METRICS_SQL}, {FLAG_SQL}
FROM ({_TRIPS_2025}) t"""

# Reference SQL: the audit log of flagged 2025 trips.
GHOST_AUDIT_SQL = f"SELECT * FROM ({GHOST_CLASSIFY_SQL}) c WHERE fraud_flag <> 'OK'"

GHOST_COUNT_SQL = f"SELECT count(*) AS ghost_count FROM ({GHOST_AUDIT_SQL}) a"

TOP_GHOST_VENDORS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY ghost_count DESC, vendor_id ASC NULLS LAST) AS INTEGER) AS rank,
       vendor_id, ghost_count
FROM (SELECT vendor_id, count(*) AS ghost_count FROM ({GHOST_AUDIT_SQL}) a GROUP BY vendor_id) v
ORDER BY rank LIMIT 5"""

CLEAN_TRIPS_SQL = f"""SELECT vendor_id, taxi_type, pickup_time, dropoff_time, pickup_loc, dropoff_loc,
       trip_distance, fare, total_amount, congestion_surcharge, duration_min, speed_mph
FROM ({GHOST_CLASSIFY_SQL}) c WHERE fraud_flag = 'OK'"""

GHOST_RULE_COUNTS_SQL = f"""SELECT taxi_type, month, fraud_flag, trips,
       trips / sum(trips) OVER (PARTITION BY taxi_type, month) AS share
FROM (SELECT taxi_type, CAST(month(pickup_time) AS INTEGER) AS month, fraud_flag, count(*) AS trips
      FROM ({GHOST_CLASSIFY_SQL}) c GROUP BY ALL) g"""

GHOST_RATE_BY_VENDOR_SQL = f"""SELECT vendor_id, count(*) AS trips, count(*) FILTER (WHERE fraud_flag <> 'OK') AS flagged,
       count(*) FILTER (WHERE fraud_flag <> 'OK') / count(*) AS rate
FROM ({GHOST_CLASSIFY_SQL}) c GROUP BY vendor_id ORDER BY rate DESC, vendor_id ASC NULLS LAST"""

# Reference SQL: flagged trips per fleet, vendor and pickup month of 2025 filings.
GHOST_TRIPS_BY_VENDOR_MONTH_SQL = f"""SELECT taxi_type, vendor_id, CAST(month(pickup_time) AS INTEGER) AS month, count(*) AS trips,
       count(*) FILTER (WHERE fraud_flag <> 'OK') AS flagged,
       count(*) FILTER (WHERE fraud_flag = 'Impossible Physics') AS impossible_physics,
       count(*) FILTER (WHERE fraud_flag = 'Teleporter') AS teleporter,
       count(*) FILTER (WHERE fraud_flag = 'Stationary Ride') AS stationary_ride,
       CAST(count(*) FILTER (WHERE fraud_flag <> 'OK') AS DOUBLE) / count(*) AS flagged_rate
FROM ({GHOST_CLASSIFY_SQL}) c GROUP BY ALL"""
