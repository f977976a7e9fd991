"""What the toll changed: trips into the zone against the trend elsewhere, and when zones shifted for good."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.config import DEFAULT_CONFIG, AuditConfig
from tollgate.functions.timefn import ntz
from tollgate.operators.ghost import with_metrics
from tollgate.operators.oracle_sql import METRICS_SQL, TOLL_ZONE_SQL, canonical_trips_sql
from tollgate.operators.velocity import is_plausible
from tollgate.sources.zones import ZoneSet

# Change points are searched in Python workers; ship the code with the task, so
# that executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The months and days of each year that are compared.
SEASON = ("01-05", "12-01")


def toll_effect(trips: DataFrame, zone: ZoneSet, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per fleet and pickup month: how trips into the zone changed beyond the change elsewhere.

    A difference in differences on the ratio scale, with a 95 % confidence
    interval from the four counts, and the same ratio for mean speeds.  Month 0
    pools a fleet's months whose four counts are all positive.
    """
    years = (config.baseline_year, config.toll_year)
    cells = [(where, year) for where in ("zone", "outside") for year in years]
    picked = F.col("pickup_time")
    season = [(picked >= ntz(f"{y}-{SEASON[0]} 00:00:00")) & (picked < ntz(f"{y}-{SEASON[1]} 00:00:00")) for y in years]
    t = zone.tag(with_metrics(trips.where((season[0] | season[1]) & F.col("dropoff_loc").isNotNull())), ends_in="dropoff_loc")
    t = t.withColumn("speed", F.when(is_plausible(config), F.col("speed_mph")))
    cell = lambda where, year: (F.col("ends_in") == (where == "zone")) & (F.year("pickup_time") == year)
    months = t.groupBy("taxi_type", F.month("pickup_time").alias("month")).agg(
        *[F.count_if(cell(*c)).alias("{}_{}".format(*c)) for c in cells],
        *[F.sum(F.when(cell(*c), F.col("speed"))).alias("speed_{}_{}".format(*c)) for c in cells],
        *[F.count(F.when(cell(*c), F.col("speed"))).alias("timed_{}_{}".format(*c)) for c in cells])
    sums = [c for c in months.columns if c not in ("taxi_type", "month")]
    counts = ["{}_{}".format(*c) for c in cells]
    # A month's row counts for itself and, if complete, for the fleet's pooled row.
    complete = F.least(*counts) > 0
    months = months.withColumn("month", F.explode(F.when(complete, F.array("month", F.lit(0))).otherwise(F.array("month"))))
    rows = months.groupBy("taxi_type", "month").agg(*[F.sum(c).alias(c) for c in sums])

    def change(value: Callable[[str], Column]) -> Column:
        (zb, zt, ob, ot) = (value("{}_{}".format(*c)) for c in cells)
        return F.try_divide(F.try_divide(zt, zb), F.try_divide(ot, ob))

    spread = F.sqrt(sum((F.try_divide(F.lit(1.0), F.col(c)) for c in counts), F.lit(0.0)))
    ratio = F.when(F.least(*counts) > 0, change(lambda c: F.col(c).cast("double")))
    return rows.select(
        "taxi_type", F.col("month").cast("int").alias("month"), *counts, ratio.alias("volume_ratio"),
        (ratio * F.exp(-1.96 * spread)).alias("ci_low"), (ratio * F.exp(1.96 * spread)).alias("ci_high"),
        change(lambda c: F.try_divide(F.col(f"speed_{c}"), F.col(f"timed_{c}"))).alias("speed_ratio"))


def cheapest_runs(x: np.ndarray, least_days: int, cost_per_run: np.ndarray) -> list[list[int]]:
    """Where the runs begin that leave each row the smallest squared deviations from their means, plus a cost for each run."""
    rows, n = x.shape
    x = x - x.mean(axis=1, keepdims=True)
    sums, squares = (np.concatenate([np.zeros((rows, 1)), np.cumsum(v, axis=1)], axis=1) for v in (x, x * x))
    best, before = np.full((rows, n + 1), np.inf), np.zeros((rows, n + 1), int)
    best[:, 0] = 0.0
    for end in range(least_days, n + 1):
        starts = np.arange(end - least_days + 1)
        spread = squares[:, end, None] - squares[:, starts] - (sums[:, end, None] - sums[:, starts]) ** 2 / (end - starts)
        total = best[:, starts] + spread
        before[:, end] = total.argmin(axis=1)
        best[:, end] = total.min(axis=1) + cost_per_run
    found = []
    for row in before.tolist():
        starts, end = [], n
        while end:
            end = row[end]
            starts.append(end)
        found.append(starts[::-1])
    return found


def change_points(dropoffs: DataFrame, first: str, last: str, least_days: int = 14) -> DataFrame:
    """Per zone, the runs of dates between which its share of all dropoffs shifted.

    ``dropoffs`` has the columns location_id and date.  They are counted by
    zone and date first, so each zone is one short series, whatever the number
    of trips.  The series is what the zone has beyond its usual share of the
    date; a new run must pay for itself against the series' week-to-week noise.
    """
    dates = F.explode(F.sequence(F.to_date(F.lit(first)), F.to_date(F.lit(last)))).alias("date")
    daily = dropoffs.where(F.col("date").between(F.lit(first), F.lit(last)) & F.col("location_id").isNotNull())
    daily = daily.groupBy("location_id", "date").agg(F.count(F.lit(1)).alias("own")).checkpoint()
    totals = daily.groupBy("date").agg(F.sum("own").alias("all"))
    grid = daily.select("location_id").distinct().select("location_id", dates).join(daily, ["location_id", "date"], "left").join(totals, "date", "left")
    day = F.struct("date", F.coalesce("own", F.lit(0)).alias("own"), F.coalesce("all", F.lit(0)).alias("all"))
    series = grid.groupBy("location_id").agg(F.sort_array(F.collect_list(day)).alias("days"))

    @F.pandas_udf("array<int>")
    def run_starts(own: pd.Series, everywhere: pd.Series) -> pd.Series:
        own, everywhere = (np.array(s.tolist(), float) for s in (own, everywhere))
        x = own - own.sum(axis=1, keepdims=True) / everywhere.sum(axis=1, keepdims=True) * everywhere
        noise = np.mean((x[:, 7:] - x[:, :-7]) ** 2, axis=1) / 2
        return pd.Series(cheapest_runs(x, least_days, 3 * noise * math.log(x.shape[1])))

    series = series.withColumn("starts", run_starts(F.col("days.own"), F.col("days.all")))
    runs = F.expr("transform(starts, (s, i) -> slice(days, s + 1, coalesce(get(starts, i + 1), size(days)) - s))")
    total = lambda name: F.aggregate(F.col(f"run.{name}"), F.lit(0).cast("long"), lambda a, b: a + b)
    found = series.select("location_id", F.explode(runs).alias("run")).select(
        "location_id", F.col("run")[0]["date"].alias("first_date"), F.element_at("run", -1)["date"].alias("last_date"), total("own").alias("dropoffs"),
        F.try_divide(total("own"), total("all")).alias("share"))
    earlier = Window.partitionBy("location_id").orderBy("first_date")
    return found.withColumn("previous_share", F.lag("share").over(earlier))


_CELLS = [("zone", 2024), ("zone", 2025), ("outside", 2024), ("outside", 2025)]

# Reference SQL: the double ratio of trips and speeds per month, and pooled.
TOLL_EFFECT_ESTIMATE_SQL = f"""WITH t AS (
  SELECT taxi_type, month(pickup_time) AS month, year(pickup_time) AS y, dropoff_loc IN ({TOLL_ZONE_SQL}) AS inside,
         CASE WHEN duration_min > 1 AND trip_distance > 0.1 AND speed_mph < 100 THEN speed_mph END AS speed
  FROM (SELECT *, {METRICS_SQL} FROM ({canonical_trips_sql()}) c) m
  WHERE dropoff_loc IS NOT NULL AND (pickup_time >= '2024-01-05' AND pickup_time < '2024-12-01' OR pickup_time >= '2025-01-05' AND pickup_time < '2025-12-01')),
complete AS (SELECT taxi_type, month FROM t GROUP BY ALL HAVING count(DISTINCT (y, inside)) = 4),
wide AS (SELECT * FROM t UNION ALL SELECT t.taxi_type, 0, t.y, t.inside, t.speed FROM t SEMI JOIN complete c ON t.taxi_type = c.taxi_type AND t.month = c.month),
g AS (SELECT taxi_type, month, {", ".join(f"count(*) FILTER (WHERE {'' if w == 'zone' else 'NOT '}inside AND y = {y}) AS {w}_{y}, avg(speed) FILTER (WHERE {'' if w == 'zone' else 'NOT '}inside AND y = {y}) AS s_{w}_{y}" for w, y in _CELLS)}
  FROM wide GROUP BY ALL),
r AS (SELECT *, CASE WHEN least(zone_2024, zone_2025, outside_2024, outside_2025) > 0 THEN (zone_2025 / zone_2024) / (outside_2025 / outside_2024) END AS ratio,
  CASE WHEN least(zone_2024, zone_2025, outside_2024, outside_2025) > 0 THEN 1.96 * sqrt(1 / zone_2024 + 1 / zone_2025 + 1 / outside_2024 + 1 / outside_2025) END AS s FROM g)
SELECT taxi_type, CAST(month AS INTEGER) AS month, zone_2024, zone_2025, outside_2024, outside_2025, ratio AS volume_ratio, ratio * exp(-s) AS ci_low, ratio * exp(s) AS ci_high,
       (s_zone_2025 / s_zone_2024) / (s_outside_2025 / s_outside_2024) AS speed_ratio FROM r"""
