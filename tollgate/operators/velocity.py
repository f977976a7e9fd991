"""Speed into the toll zone: plausible trips, weekday-hour grids and changes.

The speed population is yellow trips filed under a compared year, picked up in
a first-quarter month (of any calendar year), ending in the zone, and
plausible: more than 1 whole minute, more than 0.1 miles and under 100 mph.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.config import DEFAULT_CONFIG, AuditConfig
from tollgate.functions.timefn import weekday0
from tollgate.operators.ghost import TRIP_METRICS_SQL, with_metrics
from tollgate.operators.oracle_sql import METRICS_SQL, TOLL_ZONE_SQL, canonical_trips_sql
from tollgate.sources.zones import ZoneSet

DAY_LABELS = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]


def is_plausible(config: AuditConfig = DEFAULT_CONFIG) -> Column:
    """Whether a trip with metrics has minutes > 1, distance > 0.1 and speed < 100 (all strict)."""
    m, d = F.col("duration_min"), F.col("trip_distance")
    long_enough = (m > config.plausible_min_minutes) & (d > config.plausible_min_miles)
    return long_enough & (F.try_divide(d * F.lit(60), m) < config.plausible_max_speed_mph)


def plausible(trips_with_metrics: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """The plausible trips."""
    return trips_with_metrics.filter(is_plausible(config))


def speed_population(trips: DataFrame, zone: ZoneSet, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """The trips every speed analysis averages, with ``year`` and ``speed``."""
    years = (config.baseline_year, config.toll_year)
    t = trips.filter(
        (F.col("taxi_type") == "yellow")
        & F.col("source_year").isin(*years)
        & F.month("pickup_time").isin(*config.quarter_months)
    )
    t = zone.tag(t, do_in="dropoff_loc").filter(F.col("do_in"))
    t = plausible(with_metrics(t), config)
    return t.withColumn("year", F.col("source_year")).withColumn(
        "speed", F.col("trip_distance") * F.lit(60) / F.col("duration_min")
    )


def velocity_grid(population: DataFrame) -> DataFrame:
    """Mean speed per (year, weekday with Sunday 0, hour)."""
    return population.groupBy(
        "year", weekday0(F.col("pickup_time")).alias("dow"), F.hour("pickup_time").cast("bigint").alias("hour")
    ).agg(F.avg("speed").alias("avg_speed"))


def velocity_pivot(grid: DataFrame, year: int) -> DataFrame:
    """Weekday x hour matrix of one year, columns h0..h23, labelled Sun..Sat."""
    one = grid.filter(F.col("year") == year)
    wide = one.groupBy("year", "dow").pivot("hour", list(range(24))).agg(F.first("avg_speed"))
    labels = F.array(*[F.lit(x) for x in DAY_LABELS])
    return wide.select(
        F.col("year").cast("int"),
        "dow",
        F.element_at(labels, (F.col("dow") + 1).cast("int")).alias("day"),
        *[F.col(str(h)).cast("double").alias(f"h{h}") for h in range(24)],
    )


def speed_change(grid: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Unweighted mean of each year's cells, their difference and percent change."""
    b, t = config.baseline_year, config.toll_year
    one = grid.agg(
        F.avg(F.when(F.col("year") == b, F.col("avg_speed"))).alias(f"avg_{b}"),
        F.avg(F.when(F.col("year") == t, F.col("avg_speed"))).alias(f"avg_{t}"),
    )
    delta = F.col(f"avg_{t}") - F.col(f"avg_{b}")
    return one.withColumn("delta", delta).withColumn(
        "pct",
        F.when(F.col(f"avg_{b}") == 0, F.lit(0.0)).otherwise(F.col("delta") * F.lit(100.0) / F.col(f"avg_{b}")),
    )


def peak_hour_speeds(population: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Weekday 8-10 AM speed beside the all-hours speed, per compared year."""
    years = (config.baseline_year, config.toll_year)
    dow = weekday0(F.col("pickup_time"))
    peak = dow.between(1, 5) & F.hour("pickup_time").isin(8, 9)
    aggs = []
    for y in years:
        in_y = F.col("year") == y
        aggs += [
            F.avg(F.when(in_y & peak, F.col("speed"))).alias(f"p{y}"),
            F.avg(F.when(in_y, F.col("speed"))).alias(f"a{y}"),
            F.count_if(in_y & peak).alias(f"pn{y}"),
            F.count_if(in_y).alias(f"an{y}"),
        ]
    one = population.agg(*aggs)
    stack = ", ".join(f"{y}, p{y}, a{y}, pn{y}, an{y}" for y in years)
    return one.selectExpr(
        f"stack({len(years)}, {stack}) AS (year, peak_speed, all_speed, peak_trips, all_trips)"
    ).select(
        F.col("year").cast("int"),
        F.col("peak_speed").cast("double"),
        F.col("all_speed").cast("double"),
        F.col("peak_trips").cast("bigint"),
        F.col("all_trips").cast("bigint"),
    )


def location_speed_change(population: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    b, t = config.baseline_year, config.toll_year
    agg = population.groupBy(F.col("dropoff_loc").alias("location_id")).agg(
        F.avg(F.when(F.col("year") == b, F.col("speed"))).alias(f"speed_{b}"),
        F.avg(F.when(F.col("year") == t, F.col("speed"))).alias(f"speed_{t}"),
        F.count_if(F.col("year") == b).alias(f"trips_{b}"),
        F.count_if(F.col("year") == t).alias(f"trips_{t}"),
    )
    return agg.withColumn("change", F.col(f"speed_{t}") - F.col(f"speed_{b}"))


def speed_quantiles(population: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile speed per (year, pickup hour).

    ``percentile_approx`` keeps a bounded sketch per group, so the rank error
    stays within 1/accuracy of the group size however large the group is.
    """
    q = F.percentile_approx("speed", [0.5, 0.9], accuracy)
    return (
        population.groupBy(F.col("year").cast("int").alias("year"), F.hour("pickup_time").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
        .select("year", "hour", "trips", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


_T = canonical_trips_sql("(source_file LIKE '2024/%' OR source_file LIKE '2025/%')")

# Reference SQL: the speed population with its speed.
SPEED_POPULATION_SQL = f"""SELECT source_year AS year, pickup_time, dropoff_loc, trip_distance * 60 / duration_min AS speed
FROM (SELECT *, {METRICS_SQL} FROM ({_T}) t
      WHERE taxi_type = 'yellow' AND month(pickup_time) IN (1, 2, 3) AND dropoff_loc IN ({TOLL_ZONE_SQL})) m
WHERE duration_min > 1 AND trip_distance > 0.1 AND trip_distance * 60 / duration_min < 100"""

VELOCITY_GRID_SQL = f"""SELECT year, CAST(dayofweek(pickup_time) AS BIGINT) AS dow, CAST(hour(pickup_time) AS BIGINT) AS hour,
       avg(speed) AS avg_speed
FROM ({SPEED_POPULATION_SQL}) p GROUP BY ALL"""

SPEED_CHANGE_SQL = f"""WITH g AS ({VELOCITY_GRID_SQL}),
s AS (SELECT avg(avg_speed) FILTER (WHERE year = 2024) AS avg_2024, avg(avg_speed) FILTER (WHERE year = 2025) AS avg_2025 FROM g)
SELECT avg_2024, avg_2025, avg_2025 - avg_2024 AS delta,
       CASE WHEN avg_2024 = 0 THEN 0.0 ELSE (avg_2025 - avg_2024) * 100.0 / avg_2024 END AS pct
FROM s"""

PEAK_HOUR_SPEEDS_SQL = f"""SELECT y.year,
       avg(p.speed) FILTER (WHERE dayofweek(p.pickup_time) BETWEEN 1 AND 5 AND hour(p.pickup_time) IN (8, 9)) AS peak_speed,
       avg(p.speed) AS all_speed,
       count(p.speed) FILTER (WHERE dayofweek(p.pickup_time) BETWEEN 1 AND 5 AND hour(p.pickup_time) IN (8, 9)) AS peak_trips,
       count(p.speed) AS all_trips
FROM (VALUES (2024), (2025)) y(year) LEFT JOIN ({SPEED_POPULATION_SQL}) p ON p.year = y.year GROUP BY y.year"""

LOCATION_SPEED_CHANGE_SQL = f"""SELECT dropoff_loc AS location_id,
       avg(speed) FILTER (WHERE year = 2024) AS speed_2024, avg(speed) FILTER (WHERE year = 2025) AS speed_2025,
       count(*) FILTER (WHERE year = 2024) AS trips_2024, count(*) FILTER (WHERE year = 2025) AS trips_2025,
       avg(speed) FILTER (WHERE year = 2025) - avg(speed) FILTER (WHERE year = 2024) AS change
FROM ({SPEED_POPULATION_SQL}) p GROUP BY dropoff_loc"""

VELOCITY_PIVOT_SQL = f"""SELECT CAST(year AS INTEGER) AS year, dow,
       ['Sun', 'Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat'][dow + 1] AS day,
       {", ".join(f"max(avg_speed) FILTER (WHERE hour = {h}) AS h{h}" for h in range(24))}
FROM ({VELOCITY_GRID_SQL}) g WHERE year = 2025 GROUP BY year, dow"""

# Reference SQL: every trip with metrics that passes the three plausibility limits.
PLAUSIBLE_TRIPS_SQL = f"""SELECT * FROM ({TRIP_METRICS_SQL}) m
WHERE duration_min > 1 AND trip_distance > 0.1 AND trip_distance * 60 / duration_min < 100"""
