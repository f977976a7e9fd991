"""Whether a vendor's meters record more than others do on the same routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgate.operators.velocity import PLAUSIBLE_TRIPS_SQL

_ROUTE = ["taxi_type", "pickup_loc", "dropoff_loc"]


def vendor_bias(trips: DataFrame) -> DataFrame:
    """Per fleet and vendor: recorded miles and fares beside what other vendors' trips lead to expect.

    Each trip is compared with the mean of all other vendors' trips on its
    route: the route's total less the vendor's own share.  Trips are first
    added up by route and vendor, so a hot route is a few rows from then on.
    Routes that only one vendor drives are left out, as are trips without
    vendor, location or fare.
    """
    known = trips.dropna(subset=["vendor_id", "pickup_loc", "dropoff_loc", "fare"])
    own = known.groupBy(*_ROUTE, "vendor_id").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("trip_distance").alias("miles"), F.sum("fare").alias("fares"))
    route = Window.partitionBy(*_ROUTE)
    others = {f"other_{c}": F.sum(c).over(route) - F.col(c) for c in ("trips", "miles", "fares")}
    compared = own.withColumns(others).where("other_trips > 0")
    expected = {f"expected_{c}": F.sum(F.col("trips") * F.col(f"other_{c}") / F.col("other_trips")) for c in ("miles", "fares")}
    totals = compared.groupBy("taxi_type", "vendor_id").agg(
        *[F.sum(c).alias(c) for c in ("trips", "miles", "fares")], *[total.alias(name) for name, total in expected.items()])
    return totals.select(
        "taxi_type", "vendor_id", "trips", "miles", "expected_miles", (F.col("miles") / F.col("expected_miles")).alias("miles_ratio"),
        "fares", "expected_fares", F.when(F.col("expected_fares") > 0, F.try_divide("fares", "expected_fares")).alias("fare_ratio"))


# Reference SQL: every vendor's trips of a route beside the mean of each other vendor's trips there.
VENDOR_METER_BIAS_SQL = f"""WITH own AS (
  SELECT taxi_type, pickup_loc, dropoff_loc, vendor_id, count(*) AS trips, sum(trip_distance) AS miles, sum(fare) AS fares
  FROM ({PLAUSIBLE_TRIPS_SQL}) p
  WHERE source_year = 2025 AND vendor_id IS NOT NULL AND pickup_loc IS NOT NULL AND dropoff_loc IS NOT NULL AND fare IS NOT NULL GROUP BY ALL),
others AS (
  SELECT a.taxi_type, a.pickup_loc, a.dropoff_loc, a.vendor_id, a.trips, a.miles, a.fares,
         a.trips * sum(b.miles) / sum(b.trips) AS expected_miles, a.trips * sum(b.fares) / sum(b.trips) AS expected_fares
  FROM own a JOIN own b ON a.taxi_type = b.taxi_type AND a.pickup_loc = b.pickup_loc AND a.dropoff_loc = b.dropoff_loc AND a.vendor_id <> b.vendor_id
  GROUP BY a.taxi_type, a.pickup_loc, a.dropoff_loc, a.vendor_id, a.trips, a.miles, a.fares)
SELECT taxi_type, vendor_id, CAST(sum(trips) AS BIGINT) AS trips, sum(miles) AS miles, sum(expected_miles) AS expected_miles,
       sum(miles) / sum(expected_miles) AS miles_ratio, sum(fares) AS fares, sum(expected_fares) AS expected_fares,
       CASE WHEN sum(expected_fares) > 0 THEN sum(fares) / sum(expected_fares) END AS fare_ratio
FROM others GROUP BY taxi_type, vendor_id"""
