"""The fastest taxi connection between any two zones, changing taxis on the way."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.functions.timefn import seconds_between
from tollgate.sources.zones import ZoneSet


def direct_links(trips: DataFrame, places: ZoneSet, least_trips: int = 10) -> DataFrame:
    """(source_year, from_loc, to_loc, seconds): the median time of the trips between two different places.

    The lower middle one for an even number of trips.  Fewer than
    ``least_trips`` make no link, so that no odd trip makes a shortcut.
    """
    seconds = F.floor(seconds_between(F.col("pickup_time"), F.col("dropoff_time"))).cast("long")
    t = places.tag(trips, pu_known="pickup_loc", do_known="dropoff_loc").where("pu_known AND do_known AND pickup_loc <> dropoff_loc")
    t = t.select("source_year", F.col("pickup_loc").alias("from_loc"), F.col("dropoff_loc").alias("to_loc"), seconds.alias("seconds"))
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY seconds)").cast("long")
    links = t.groupBy("source_year", "from_loc", "to_loc").agg(median.alias("seconds"), F.count(F.lit(1)).alias("trips"))
    return links.where(F.col("trips") >= least_trips).drop("trips")


def fastest_connections(links: DataFrame) -> DataFrame:
    """Every two zones that a chain of links joins: its least time, the fewest links for that time, and the direct time.

    Each round joins the best chains so far end to end, which doubles their
    length, and keeps the best for each two zones.  It ends when a round
    changes nothing.  A round works on pairs of zones, not on trips.
    """
    pair = ["source_year", "from_loc", "to_loc"]
    chain = F.struct("seconds", "links")
    best = links.withColumn("links", F.lit(1)).select(*pair, "seconds", "links").checkpoint()
    before = None
    while before != (state := tuple(best.agg(F.count("seconds"), F.sum("seconds"), F.sum("links")).first())):
        before = state
        first, then = best.alias("a"), best.alias("b")
        joined = first.join(then, F.expr("a.source_year = b.source_year AND a.to_loc = b.from_loc AND a.from_loc <> b.to_loc"))
        joined = joined.selectExpr("a.source_year", "a.from_loc", "b.to_loc", "a.seconds + b.seconds AS seconds", "a.links + b.links AS links")
        best = best.unionByName(joined).groupBy(*pair).agg(F.min(chain).alias("chain")).select(*pair, "chain.*").checkpoint()
    return best.join(links.withColumnRenamed("seconds", "direct_seconds"), pair, "left").select(*pair, "seconds", "links", "direct_seconds")
