"""Laws the results obey whatever the data, and the shape of the physical plans.

Invariants tie results together (the labels partition the trips, daily counts
add up to the trip count, compliance and leakage add to one) and must not move
when the input is split differently.  Plan checks confirm that filters reach
the Parquet scan, that no Python runs in the hot path and that top-k reports
do not sort the whole input.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.helpers import same_bag, spark_rows
from tollgate.operators import economics, ghost, impact
from tollgate.plans import jobs


def plan_text(df) -> str:
    """The physical plan with scan details untruncated."""
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_labels_partition_the_trips(spark):
    root = data_dir("odd")
    trips = jobs._load(spark, root).trips(years=[2025])
    labelled = ghost.classify(trips)
    by_label = {r.fraud_flag: r["count"] for r in labelled.groupBy("fraud_flag").count().collect()}
    assert sum(by_label.values()) == trips.count()
    assert by_label.get(ghost.OK, 0) == jobs.clean_trips(spark, root).count()
    assert sum(v for k, v in by_label.items() if k != ghost.OK) == jobs.ghost_count(spark, root).first().ghost_count


def test_daily_counts_add_up_to_the_trips(spark):
    root = data_dir("odd")
    trips = jobs._load(spark, root).trips(years=[2025])
    daily = economics.daily_trips(trips)
    with_time = trips.filter(F.col("pickup_time").isNotNull()).count()
    assert daily.filter(F.col("date").isNotNull()).agg(F.sum("trips")).first()[0] == with_time


def test_border_columns_match_location_counts(spark):
    root = data_dir("odd")
    border = jobs.border_effect(spark, root)
    drops = jobs.dropoffs_by_location(spark, root)
    per_year = {r.year: r.trips for r in drops.groupBy("year").agg(F.sum("trips").alias("trips")).collect()}
    sums = border.agg(F.sum("count_2024").alias("a"), F.sum("count_2025").alias("b")).first()
    assert (sums.a, sums.b) == (per_year.get(2024, 0), per_year.get(2025, 0))
    assert border.filter(F.col("diff") != F.col("count_2025") - F.col("count_2024")).count() == 0


def test_compliance_and_leakage_add_to_one(spark):
    rows = jobs.leakage_by_origin(spark, data_dir("sf0.01")).collect()
    assert rows
    assert all(abs(r.compliance_rate + r.leakage_rate - 1.0) < 1e-12 for r in rows)


def test_results_survive_repartitioning(spark):
    root = data_dir("odd")
    t = jobs._load(spark, root)
    zone = jobs._zone(t)
    trips = t.trips(years=[2024, 2025])
    split = trips.repartition(17, "pickup_loc")
    for fn in (
        lambda x: impact.leakage_by_origin(x, zone),
        lambda x: impact.quarter_zone_volume(x, zone),
        lambda x: ghost.vendor_month_flags(x),
        lambda x: economics.monthly_tips(x),
    ):
        ok, msg = same_bag(spark_rows(fn(trips)), spark_rows(fn(split)))
        assert ok, msg


def test_filing_year_reaches_the_scan(spark):
    plan = plan_text(jobs.zone_revenue(spark, data_dir("sf0.01")))
    pushed = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(pushed) == 2
    assert all("StringStartsWith(source_file,2025/)" in line.split("PushedFilters:")[1] for line in pushed)


def test_scans_read_only_the_needed_columns(spark):
    plan = plan_text(jobs.ghost_count(spark, data_dir("sf0.01")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans
    for line in scans:
        assert "passenger_count" not in line and "tip_amount" not in line and "store_and_fwd_flag" not in line


def test_no_python_in_the_headline_queries(spark):
    root = data_dir("sf0.01")
    for job in (jobs.ghost_audit, jobs.leakage_by_origin, jobs.velocity_pivot, jobs.border_effect,
                jobs.monthly_tips, jobs.rain_regression, jobs.impact_summary, jobs.borough_flows):
        plan = plan_text(job(spark, root))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_top_k_reports_do_not_sort_everything(spark):
    plan = plan_text(jobs.top_ghost_vendors(spark, data_dir("sf0.01")))
    assert "TakeOrderedAndProject" in plan


def test_results_do_not_depend_on_the_session_time_zone(spark):
    root = data_dir("odd")
    queries = (jobs.ghost_rule_counts, jobs.velocity_pivot, jobs.quarter_zone_volume, jobs.daily_zone_entries,
               jobs.zone_entry_hours, jobs.monthly_zone_revenue, jobs.airport_fee_compliance,
               jobs.entry_distance_quantiles, jobs.ghost_trips_by_vendor_month)
    old = spark.conf.get("spark.sql.session.timeZone")
    results = {}
    try:
        for zone in ("UTC", "America/New_York", "Australia/Lord_Howe"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results[zone] = [spark_rows(q(spark, root)) for q in queries]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    base = results["UTC"]
    for zone, got in results.items():
        for q, a, b in zip(queries, base, got):
            ok, msg = same_bag(a, b)
            assert ok, (zone, q.__name__, msg)
