"""One small summary per delivered file, from which whole years are answered.

A summary holds the file's number of rows, a sketch of its different routes and
one of its fares.  Sketches of several files merge into one as if their rows
had been read together, so a redelivered file costs the reading of that file
alone.  Their sizes are set by the two accuracies below, not by the rows.  Fare
sketches drop values at random, so answers may differ within that accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTITIONS = ["taxi_type", "source_year", "source_file"]
SUMMARY = "trips long, routes binary, fares binary, taxi_type string, source_year int, source_file string"
#: Logarithm of the number of places for routes: a standard error of 0.8 %.
ROUTE_PLACES = 14
#: Fares kept by the finest level of a sketch: ranks are within 0.2 % of all fares.
FARE_LEVEL = 1600


def write_sketches(trips: DataFrame, path: str) -> None:
    """Summarise each file in ``trips``; its new summary replaces an earlier one, and those of other files stay."""
    route = F.concat_ws(":", "pickup_loc", "dropoff_loc")
    summaries = trips.groupBy(*PARTITIONS).agg(
        F.count(F.lit(1)).alias("trips"),
        F.hll_sketch_agg(F.when(F.col("pickup_loc").isNotNull() & F.col("dropoff_loc").isNotNull(), route), ROUTE_PLACES).alias("routes"),
        F.kll_sketch_agg_double("fare", FARE_LEVEL).alias("fares"))
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITIONS).parquet(path)


def yearly_figures(spark: SparkSession, path: str) -> DataFrame:
    """Per fleet and filing year, from the summaries alone: files, trips, different routes, median and 90th-percentile fare."""
    merged = spark.read.schema(SUMMARY).parquet(path).groupBy("taxi_type", "source_year").agg(
        F.count(F.lit(1)).alias("files"), F.sum("trips").alias("trips"),
        F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("routes"), F.kll_merge_agg_double("fares", FARE_LEVEL).alias("fares"))
    fare = lambda rank: F.when(F.kll_sketch_get_n_double("fares") > 0, F.kll_sketch_get_quantile_double("fares", F.lit(rank)))
    return merged.select("taxi_type", "source_year", "files", "trips", "routes", fare(0.5).alias("fare_p50"), fare(0.9).alias("fare_p90"))
