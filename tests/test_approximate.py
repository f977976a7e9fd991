"""Approximate and learned queries against brute-force answers computed here."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tollgate.operators import impact
from tollgate.plans import jobs


def test_distinct_routes_within_five_percent(spark):
    root = data_dir("odd")
    got = {(r.taxi_type, r.year, r.month): (r.trips, r.routes) for r in jobs.approx_distinct_routes(spark, root).collect()}
    t = jobs._load(spark, root).trips()
    pair = F.when(F.col("pickup_loc").isNotNull() & F.col("dropoff_loc").isNotNull(),
                  F.struct("pickup_loc", "dropoff_loc"))
    exact = t.groupBy("taxi_type", F.year("pickup_time").alias("y"), F.month("pickup_time").alias("m")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct(pair).alias("d")).collect()
    assert len(exact) == len(got)
    for r in exact:
        trips, routes = got[(r.taxi_type, r.y, r.m)]
        assert trips == r.n
        assert abs(routes - r.d) <= 0.05 * r.d


def test_speed_quantiles_rank_error(spark):
    root = data_dir("sf0.01")
    pop = jobs._population(spark, root).select(F.col("year").cast("int").alias("year"),
                                               F.hour("pickup_time").alias("hour"), "speed")
    speeds: dict = {}
    for r in pop.collect():
        speeds.setdefault((r.year, r.hour), []).append(r.speed)
    for r in jobs.approx_speed_quantiles(spark, root).collect():
        s = sorted(speeds[(r.year, r.hour)])
        n = len(s)
        assert r.trips == n
        tol = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(s) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_fare_scores_cover_every_trip(spark):
    root = data_dir("sf0.001")
    scored = jobs.fare_anomaly_model(spark, root)
    assert scored.count() == jobs._load(spark, root).trips().count()
    assert scored.filter(F.col("anomaly_score") < 0).count() == 0


def test_demand_clusters_label_each_profile_once(spark):
    z = jobs.zone_demand_clusters(spark, data_dir("sf0.01"))
    assert z.groupBy("location_id", "period").count().filter("count > 1").count() == 0
    assert z.filter((F.col("peak_hour") < 0) | (F.col("peak_hour") > 23)).count() == 0


def test_entry_distance_quantiles_rank_error(spark):
    root = data_dir("odd")
    t = jobs._load(spark, root)
    tagged = impact.tag_zone(t.trips(years=[2024, 2025]), jobs._zone(t)).filter(F.col("enters"))
    groups: dict = {}
    for r in tagged.select("source_year", "taxi_type", "trip_distance").collect():
        groups.setdefault((r.source_year, r.taxi_type), []).append(r.trip_distance)
    got = jobs.entry_distance_quantiles(spark, root).collect()
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r.year, r.taxi_type)]
        known = sorted(v for v in values if v is not None)
        n = len(known)
        assert r.trips == len(values)
        assert abs(r.short_share - sum(v < 1.0 for v in known) / n) < 1e-12
        tol = max(1, math.floor(0.01 * n))
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(known) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol
