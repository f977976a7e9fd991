"""How many taxis are under way at once: a sweep over the starts and ends of trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgate.functions.timefn import seconds_between
from tollgate.operators.oracle_sql import METRICS_SQL, TOLL_ZONE_SQL, canonical_trips_sql


def peak_taxis(trips: DataFrame) -> DataFrame:
    """Per calendar date: the most trips under way at one instant, the first such instant, and taxi hours.

    A trip is under way from ``pickup_time`` until just before
    ``dropoff_time``, which must be later.  It is cut at midnight, so each date
    stands for itself.  Starts and ends are added up by instant before they are
    shuffled: a date has at most as many rows to sweep as it has different
    instants, however many trips there are.
    """
    last = F.to_date(F.col("dropoff_time") - F.expr("INTERVAL '0.000001' SECOND"))
    parts = trips.select("pickup_time", "dropoff_time", F.explode(F.sequence(F.to_date("pickup_time"), last)).alias("date"))
    start = F.greatest("pickup_time", F.col("date").cast("timestamp_ntz"))
    end = F.least("dropoff_time", F.date_add("date", 1).cast("timestamp_ntz"))
    events = F.array(
        F.struct(start.alias("instant"), F.lit(1).alias("change"), seconds_between(start, end).alias("seconds")),
        F.struct(end.alias("instant"), F.lit(-1).alias("change"), F.lit(0).cast("decimal(18,6)").alias("seconds")),
    )
    changes = parts.select("date", F.inline(events)).groupBy("date", "instant").agg(F.sum("change").alias("change"), F.sum("seconds").alias("seconds"))
    under_way = F.sum("change").over(Window.partitionBy("date").orderBy("instant"))
    return (
        changes.withColumn("taxis", under_way)
        .groupBy("date")
        .agg(
            F.max("taxis").alias("peak_taxis"),
            # Of equal counts, the earliest instant has the greatest distance to the end of the date.
            F.max_by("instant", F.struct("taxis", F.date_add("date", 1).cast("timestamp_ntz") - F.col("instant"))).alias("peak_time"),
            (F.sum("seconds").cast("double") / 3600).alias("taxi_hours"),
        )
    )


# Reference SQL: trips inside the toll zone, counted anew at every instant at which one begins.
PEAK_TAXIS_IN_ZONE_SQL = f"""WITH trips AS (
  SELECT pickup_time, dropoff_time FROM (SELECT *, {METRICS_SQL} FROM ({canonical_trips_sql(repeats=False)}) t) m
  WHERE duration_min > 1 AND trip_distance > 0.1 AND trip_distance * 60 / duration_min < 100
    AND pickup_loc IN ({TOLL_ZONE_SQL}) AND dropoff_loc IN ({TOLL_ZONE_SQL})),
days AS (
  SELECT *, CAST(unnest(generate_series(CAST(CAST(pickup_time AS DATE) AS TIMESTAMP), dropoff_time - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS DATE) AS date
  FROM trips),
hours AS (
  SELECT date, sum(epoch_us(least(dropoff_time, CAST(date + 1 AS TIMESTAMP))) - epoch_us(greatest(pickup_time, CAST(date AS TIMESTAMP)))) / 3.6e9 AS taxi_hours
  FROM days GROUP BY date),
loads AS (
  SELECT i.date, i.instant, count(*) AS taxis
  FROM (SELECT DISTINCT date, greatest(pickup_time, CAST(date AS TIMESTAMP)) AS instant FROM days) i
  JOIN days d ON d.date = i.date AND d.pickup_time <= i.instant AND i.instant < d.dropoff_time GROUP BY ALL),
peaks AS (SELECT date, max(taxis) AS peak_taxis FROM loads GROUP BY date)
SELECT p.date, p.peak_taxis, min(l.instant) AS peak_time, any_value(h.taxi_hours) AS taxi_hours
FROM peaks p JOIN loads l ON l.date = p.date AND l.taxis = p.peak_taxis JOIN hours h ON h.date = p.date GROUP BY ALL"""
