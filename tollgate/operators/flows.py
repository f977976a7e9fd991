"""Origin-destination flows between zones and boroughs, and zone importance.

Flows are aggregated by zone pair first; the hot pickup zone spreads over its
many destinations and is absorbed by map-side partial aggregation, so no
single task receives its raw rows.  Lookups are joined only after that
aggregation, when at most one row per zone pair remains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgate.operators.oracle_sql import TOLL_ZONE_SQL, canonical_trips_sql
from tollgate.sources.zones import ZoneSet


def od_flows(trips: DataFrame, zone: ZoneSet) -> DataFrame:
    agg = trips.groupBy("source_year", "taxi_type", "pickup_loc", "dropoff_loc").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("trip_distance").alias("avg_distance")
    )
    t = zone.tag(agg, _pu="pickup_loc", _do="dropoff_loc")
    return t.withColumn("in_zone_pair", F.col("_pu") & F.col("_do")).drop("_pu", "_do")


def borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and mean fare between boroughs, named from the zone lookup.

    The joins carry no hint, so Spark broadcasts the lookup as long as it is
    small; the aggregation holds one group per borough pair, year and fleet.
    """
    look = zones.select(F.col("LocationID").cast("bigint").alias("_id"), F.col("Borough").alias("_b"))
    pu = look.select(F.col("_id").alias("pickup_loc"), F.col("_b").alias("pickup_borough"))
    do = look.select(F.col("_id").alias("dropoff_loc"), F.col("_b").alias("dropoff_borough"))
    keys = ["source_year", "taxi_type", "pickup_borough", "dropoff_borough"]
    named = trips.join(pu, "pickup_loc", "left").join(do, "dropoff_loc", "left")
    return named.groupBy(*keys).agg(F.count(F.lit(1)).alias("trips"), F.avg("fare").alias("avg_fare"))


def heavy_hitter_routes(trips: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest known zone pairs per filing year, with exact counts.

    Pair counts are exact (a partial + final aggregation); the per-year
    ranking then sees one row per zone pair, a table bounded by the square of
    the number of zones, not by the number of trips.
    """
    known = trips.filter(F.col("pickup_loc").isNotNull() & F.col("dropoff_loc").isNotNull())
    pairs = known.groupBy("source_year", "pickup_loc", "dropoff_loc").agg(F.count(F.lit(1)).alias("trips"))
    w = Window.partitionBy("source_year").orderBy(F.col("trips").desc(), "pickup_loc", "dropoff_loc")
    return (
        pairs.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("source_year", "rank", "pickup_loc", "dropoff_loc", "trips")
    )


def approx_distinct_routes(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact trips and HyperLogLog++ distinct zone pairs per fleet and pickup month."""
    both = F.col("pickup_loc").isNotNull() & F.col("dropoff_loc").isNotNull()
    pair = F.when(both, F.col("pickup_loc") * F.lit(4294967296) + F.col("dropoff_loc"))
    return trips.groupBy(
        "taxi_type", F.year("pickup_time").cast("int").alias("year"), F.month("pickup_time").cast("int").alias("month")
    ).agg(F.count(F.lit(1)).alias("trips"), F.approx_count_distinct(pair, rsd).alias("routes"))


def zone_flow_rank(
    trips: DataFrame,
    zones: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 500,
    check_every: int = 10,
) -> DataFrame:
    """PageRank of zones in the trip-flow graph (edges weighted by trips).

    Every lookup zone is a node; zones without outgoing trips spread their
    score evenly.  The iteration is a join of the score vector with the edge
    table and an aggregation by destination.  Both tables are bounded by the
    zone lookup (nodes, and at most nodes squared edges), so each step is
    small however many trips built the edges.  Lineage is cut with
    ``checkpoint()`` every ``check_every`` steps, where convergence is tested.
    """
    nodes = zones.select(F.col("LocationID").cast("bigint").alias("node")).filter(F.col("node").isNotNull()).distinct()
    nodes = nodes.checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("location_id"), F.lit(0.0).alias("score"), F.lit(1).alias("rank"))
    known = trips.join(nodes.withColumnRenamed("node", "pickup_loc"), "pickup_loc", "left_semi").join(
        nodes.withColumnRenamed("node", "dropoff_loc"), "dropoff_loc", "left_semi"
    )
    edges = known.groupBy(F.col("pickup_loc").alias("src"), F.col("dropoff_loc").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("w")
    )
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    edges = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")).checkpoint()

    ranks = nodes.select("node", F.lit(1.0 / n).alias("score")).checkpoint()
    base = (1.0 - damping) / n
    everything = Window.partitionBy()

    def step(cur: DataFrame) -> DataFrame:
        # Score that leaves along edges; what does not (dangling zones) is
        # spread evenly, so one pass over the edges gives both parts.
        flow = cur.join(edges, cur.node == edges.src).groupBy(F.col("dst").alias("node")).agg(
            F.sum(F.col("score") * F.col("p")).alias("inflow")
        )
        total = F.sum(F.col("inflow")).over(everything)
        return (
            nodes.join(flow, "node", "left")
            .withColumn("inflow", F.coalesce(F.col("inflow"), F.lit(0.0)))
            .select(
                "node",
                (F.lit(base) + F.lit(damping) * (F.col("inflow") + (F.lit(1.0) - total) / F.lit(float(n)))).alias(
                    "score"
                ),
            )
        )

    it = 0
    while it < max_iter:
        prev = ranks
        for _ in range(check_every - 1):
            prev = step(prev)
            it += 1
        prev = prev.checkpoint()
        cur = step(prev).checkpoint()
        it += 1
        # The last step of the block decides convergence.
        change = (
            prev.withColumnRenamed("score", "old")
            .join(cur, "node")
            .agg(F.sum(F.abs(F.col("score") - F.col("old"))).alias("c"))
            .collect()[0]["c"]
        )
        ranks = cur
        if change is not None and change < tol:
            break
    else:
        raise RuntimeError(f"zone scores still change by {change} after {it} steps")
    w = Window.orderBy(F.col("score").desc(), F.col("node"))
    return ranks.select(
        F.col("node").alias("location_id"), "score", F.row_number().over(w).cast("int").alias("rank")
    )


_ALL = canonical_trips_sql()
_T25 = canonical_trips_sql("source_file LIKE '2025/%'")

# Reference SQL: trips and mean distance per zone pair.
OD_FLOWS_SQL = f"""SELECT source_year, taxi_type, pickup_loc, dropoff_loc, count(*) AS trips, avg(trip_distance) AS avg_distance,
       COALESCE(pickup_loc IN ({TOLL_ZONE_SQL}) AND dropoff_loc IN ({TOLL_ZONE_SQL}), FALSE) AS in_zone_pair
FROM ({_ALL}) t GROUP BY ALL"""

BOROUGH_FLOWS_SQL = f"""SELECT source_year, taxi_type, p.Borough AS pickup_borough, d.Borough AS dropoff_borough,
       count(*) AS trips, avg(fare) AS avg_fare
FROM ({_ALL}) t LEFT JOIN taxi_zones p ON t.pickup_loc = p.LocationID LEFT JOIN taxi_zones d ON t.dropoff_loc = d.LocationID
GROUP BY ALL"""

HEAVY_HITTER_ROUTES_SQL = f"""SELECT source_year, CAST(rank AS INTEGER) AS rank, pickup_loc, dropoff_loc, trips FROM (
  SELECT *, row_number() OVER (PARTITION BY source_year ORDER BY trips DESC, pickup_loc, dropoff_loc) AS rank
  FROM (SELECT source_year, pickup_loc, dropoff_loc, count(*) AS trips FROM ({_ALL}) t
        WHERE pickup_loc IS NOT NULL AND dropoff_loc IS NOT NULL GROUP BY ALL) p) r
WHERE rank <= 20"""
