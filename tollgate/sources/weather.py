"""Daily rainfall from stored weather-archive responses.

Each usable response holds two parallel arrays, days and readings.  They are
paired by position (a day past the end of the reading array reads NULL), and
where responses overlap the one requested last decides, ties going to the
larger response id - even when its reading is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_rainfall(responses: DataFrame) -> DataFrame:
    """``(date, precipitation)``: one reading per day found in any usable response."""
    ok = responses.filter(F.col("daily").isNotNull())
    days = ok.select(
        "response_id",
        "requested_at",
        F.col("daily.precipitation_sum").alias("readings"),
        F.posexplode("daily.time").alias("pos", "date"),
    ).filter(F.col("date").isNotNull())
    reading = F.try_element_at(F.col("readings"), (F.col("pos") + 1).cast("int"))
    days = days.select("date", "requested_at", "response_id", reading.alias("precipitation"))
    latest = F.max(F.struct("requested_at", "response_id", "precipitation"))
    return days.groupBy("date").agg(latest.alias("w")).select("date", F.col("w.precipitation").alias("precipitation"))


# Reference SQL: rainfall per day, latest response wins.
WEATHER_FROM_JSON_SQL = """WITH d AS (
  SELECT response_id, requested_at, daily.time[u.i] AS date,
         CASE WHEN u.i <= len(daily.precipitation_sum) THEN daily.precipitation_sum[u.i] END AS precipitation
  FROM weather_responses, LATERAL (SELECT unnest(range(1, len(daily.time) + 1)) AS i) u
  WHERE daily IS NOT NULL)
SELECT date, precipitation
FROM (SELECT date, precipitation,
             row_number() OVER (PARTITION BY date ORDER BY requested_at DESC, response_id DESC) AS rn
      FROM d WHERE date IS NOT NULL) x
WHERE rn = 1"""
