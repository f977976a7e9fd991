"""File summaries and the restated year: redeliveries, restarts and accuracy."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.helpers import same_bag, spark_rows
from tollgate.functions.timefn import ntz
from tollgate.operators import ghost
from tollgate.plans import jobs, restatement, sketches, store
from tollgate.plans.refresh import refresh_audit
from tollgate.sources.results import read_csv
from tollgate.sources.zones import toll_zone

LAST = "2025/{0}/{0}_tripdata_2025-{1}.parquet"


def check_figures(got, trips):
    """Every answer lies within the accuracy that the sketches promise."""
    assert len(got) == trips.select("taxi_type", "source_year").distinct().count()
    for r in got:
        rows = trips.where((F.col("taxi_type") == r.taxi_type) & (F.col("source_year") == r.source_year))
        routes = rows.dropna(subset=["pickup_loc", "dropoff_loc"]).select("pickup_loc", "dropoff_loc").distinct().count()
        assert (r.files, r.trips) == (rows.select("source_file").distinct().count(), rows.count())
        assert abs(r.routes - routes) <= 0.05 * routes
        fares = sorted(x.fare for x in rows.dropna(subset=["fare"]).select("fare").collect())
        for value, share in ((r.fare_p50, .5), (r.fare_p90, .9)):
            ranks = [k + 1 for k, fare in enumerate(fares) if fare == value]
            slack = max(1, 0.01 * len(fares))
            assert ranks and ranks[0] - slack <= -(-share * len(fares) // 1) <= ranks[-1] + slack


def test_sketches_answer_for_the_files_held(spark, tmp_out):
    trips = jobs._load(spark, data_dir("sf0.01")).trips()
    sketches.write_sketches(trips, tmp_out)
    check_figures(sketches.yearly_figures(spark, tmp_out).collect(), trips)
    file = LAST.format("yellow", "11")
    corrected = trips.where((F.col("source_file") == file) & (F.col("fare") > 20))
    sketches.write_sketches(corrected, tmp_out)
    now = trips.where(F.col("source_file") != file).unionByName(corrected)
    for _ in range(2):
        check_figures(sketches.yearly_figures(spark, tmp_out).collect(), now)
        sketches.write_sketches(corrected, tmp_out)


def test_sketches_of_files_without_fares_or_routes(spark, tmp_out):
    rows = [("yellow", 2025, "a", None, 1, None), ("yellow", 2025, "b", 2, None, None)]
    sketches.write_sketches(spark.createDataFrame(rows, "taxi_type string, source_year int, source_file string, pickup_loc long, dropoff_loc long, fare double"), tmp_out)
    assert [tuple(r) for r in sketches.yearly_figures(spark, tmp_out).collect()] == [("yellow", 2025, 2, 2, 0, None, None)]


def results(spark, out):
    """The text of all result files of an audit."""
    names = ("ghost_trip_audit", "leakage_analysis", "velocity_2024", "velocity_2025", "border_effect", "daily_trips_2025", "tips_economics", "elasticity", "impact_stats")
    number = re.compile(r"-?\d+\.\d+(?:[eE]-?\d+)?")
    rounded = lambda line: number.sub(lambda m: f"{float(m[0]):.6g}", line)
    return {name: sorted(rounded(r.value) for r in spark.read.text(f"{out}/{name}").distinct().collect()) for name in names}


def test_refreshed_audit_equals_one_from_scratch(spark, tmp_out):
    t = jobs._load(spark, data_dir("sf0.001"))
    zone, trips = toll_zone(t.zones), t.trips()
    late, corrected = LAST.format("yellow", "11"), LAST.format("yellow", "01")
    is_file = lambda name: F.col("source_file") == name
    # Made up: the correction keeps short trips only, none of which is flagged.
    january = trips.where(is_file(corrected) & (F.col("trip_distance").between(1, 2)) & (F.col("fare") < 20)).where("dropoff_time > pickup_time + INTERVAL 5 MINUTES")
    refresh_audit(trips.where(~is_file(late)), t.weather, zone, f"{tmp_out}/a")
    for delivered in (january, trips.where(is_file(late)), january):
        refresh_audit(delivered, t.weather, zone, f"{tmp_out}/a")
    refresh_audit(trips.where(~is_file(corrected)).unionByName(january), t.weather, zone, f"{tmp_out}/b")
    assert results(spark, f"{tmp_out}/a") == results(spark, f"{tmp_out}/b")


def test_first_refresh_equals_the_queries(spark, tmp_out):
    root = data_dir("sf0.01")
    t = jobs._load(spark, root)
    zone = toll_zone(t.zones)
    assert spark_rows(refresh_audit(t.trips(), t.weather, zone, tmp_out)) == spark_rows(jobs.impact_summary(spark, root))
    for name, query in (("ghost_trip_audit", jobs.ghost_audit), ("leakage_analysis", jobs.top_leakage), ("border_effect", jobs.border_effect),
                        ("daily_trips_2025", jobs.daily_trips), ("tips_economics", jobs.monthly_tips)):
        want = query(spark, root)
        assert same_bag(spark_rows(read_csv(spark, f"{tmp_out}/{name}", want.schema)), spark_rows(want))[0], name
    grid = jobs.velocity_grid(spark, root).where("year = 2024").drop("year")
    assert same_bag(spark_rows(read_csv(spark, f"{tmp_out}/velocity_2024", grid.schema)), spark_rows(grid))[0]


def test_year_is_restated_once_per_delivery(spark, tmp_out):
    t = jobs._load(spark, data_dir("sf0.001"))
    zone = toll_zone(t.zones)
    held = t.trips(years=[2024, 2025])
    # A month made up for both fleets; only the yellow one arrives.
    november = {fleet: held.where(F.col("source_file") == LAST.format(fleet, "11")) for fleet in ("yellow", "green")}
    december = {fleet: rows.withColumn("source_file", F.lit(LAST.format(fleet, "12"))) for fleet, rows in november.items()}
    made_up = december["yellow"].limit(5).unionByName(december["green"]).withColumn("is_imputed", F.lit(True))
    arrived = december["yellow"]
    path, report = f"{tmp_out}/store", f"{tmp_out}/before"
    store.write_store(held.unionByName(made_up), path)
    first = restatement.restate_year(path, report, arrived, zone).orderBy("taxi_type").collect()
    again = restatement.restate_year(path, report, arrived, zone).orderBy("taxi_type").collect()
    assert first == again
    now = store.read_store(spark, path)
    want = held.unionByName(arrived).unionByName(made_up.where("taxi_type = 'green'")).select(*now.columns)
    assert now.exceptAll(want).count() == want.exceptAll(now).count() == 0

    green, yellow = first
    assert (green.delivered_rows, green.trips_before, green.revenue_before, green.ghosts_before) == (0, green.trips_after, green.revenue_after, green.ghosts_after)
    own = now.where("taxi_type = 'yellow' AND source_year = 2025")
    flagged = ghost.audit_log(own).count()
    inside = zone.tag(own, a="pickup_loc", b="dropoff_loc").where((F.col("a") | F.col("b")) & (F.col("pickup_time") >= ntz("2025-01-05 00:00:00")))
    revenue = inside.agg(F.sum("congestion_surcharge")).first()[0]
    assert (yellow.delivered_rows, yellow.trips_after, yellow.ghosts_after) == (arrived.count(), own.count(), flagged)
    assert abs(yellow.revenue_after - revenue) < 1e-6 and yellow.trips_before == own.count() - arrived.count() + 5
