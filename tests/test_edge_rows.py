"""Hand-built trips with hand-computed answers for the rules that are easy to get wrong.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tollgate.operators import economics, ghost, impact, rain, velocity
from tollgate.sources.schemas import CANONICAL
from tollgate.sources.zones import ZoneSet


def ts(hms: str, day: str = "2025-03-10") -> dt.datetime:
    return dt.datetime.fromisoformat(f"{day} {hms}")


def trips(spark, rows):
    """Canonical trips from (pickup, dropoff, miles, fare) and optional overrides."""
    out = []
    for r in rows:
        pu, do, miles, fare = r[:4]
        extra = r[4] if len(r) > 4 else {}
        base = dict(
            source_year=2025, taxi_type="yellow", vendor_id=1, pickup_time=pu, dropoff_time=do,
            pickup_loc=1, dropoff_loc=2, trip_distance=miles, fare=fare, total_amount=fare,
            congestion_surcharge=0.0, source_file="2025/yellow/yellow_tripdata_2025-03.parquet", is_imputed=False,
        )
        base.update(extra)
        out.append(tuple(base[f.name] for f in CANONICAL.fields))
    return spark.createDataFrame(out, CANONICAL)


GHOST_CASES = [
    ("10:00:00", "10:15:00", 3.0, 15.0, 15, 12.0, "OK"),
    ("10:00:00", "10:10:00", 20.0, 50.0, 10, 120.0, "Impossible Physics"),
    ("10:00:00", "11:00:00", 65.0, 150.0, 60, 65.0, "OK"),
    ("10:00:05", "10:00:50", 0.1, 35.0, 0, 0.0, "Teleporter"),
    ("10:00:05", "10:00:50", 0.2, 35.0, 0, 0.0, "Impossible Physics"),
    ("10:00:59", "10:01:01", 0.1, 35.0, 1, 6.0, "OK"),
    ("10:00:05", "10:00:50", 0.1, 20.0, 0, 0.0, "OK"),
    ("10:00:00", "10:05:00", 0.0, 8.0, 5, 0.0, "Stationary Ride"),
    ("10:00:05", "10:00:50", 0.0, 35.0, 0, 0.0, "Teleporter"),
    ("10:05:00", "10:00:00", 1.0, 10.0, -5, 0.0, "Impossible Physics"),
    ("10:00:00", None, 1.0, 10.0, None, None, "Impossible Physics"),
    ("10:00:00", "10:05:00", 0.0, 0.0, 5, 0.0, "OK"),
]


def test_ghost_rules_in_order(spark):
    rows = [(ts(a), ts(b) if b else None, m, f) for a, b, m, f, *_ in GHOST_CASES]
    got = ghost.classify(trips(spark, rows)).select("duration_min", "speed_mph", "fraud_flag").collect()
    for (_, _, _, _, dur, speed, flag), r in zip(GHOST_CASES, got):
        assert r["duration_min"] == dur
        assert (speed is None and r["speed_mph"] is None) or r["speed_mph"] == pytest.approx(speed)
        assert r["fraud_flag"] == flag


def test_minutes_ignore_session_time_zone(spark):
    rows = [(ts("01:59:00", "2025-03-09"), ts("03:01:00", "2025-03-09"), 1.0, 10.0)]
    df = trips(spark, rows)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ["UTC", "America/New_York", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(ghost.with_metrics(df).select("duration_min").collect()[0][0])
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert results == [62, 62, 62]


def zone_of(spark, ids):
    return ZoneSet(spark.createDataFrame([(i,) for i in ids], "zone_id bigint"), sorted(ids))


def test_revenue_starts_at_toll_start_and_is_zero_when_empty(spark):
    zone = zone_of(spark, [2])
    rows = [
        (ts("23:59:59", "2025-01-04"), ts("23:59:59", "2025-01-05"), 1.0, 10.0, {"congestion_surcharge": 2.5}),
        (ts("00:00:00", "2025-01-05"), ts("00:10:00", "2025-01-05"), 1.0, 10.0, {"congestion_surcharge": 2.5}),
    ]
    assert impact.zone_revenue(trips(spark, rows), zone).collect()[0][0] == 2.5
    empty = trips(spark, rows).limit(0)
    assert impact.zone_revenue(empty, zone).collect()[0][0] == 0.0


def test_leakage_needs_more_than_100_trips_and_drops_null_origin(spark):
    zone = zone_of(spark, [2])
    t0, t1 = ts("10:00:00"), ts("10:20:00")
    rows = [(t0, t1, 1.0, 10.0, {"pickup_loc": 5}) for _ in range(100)]
    rows += [(t0, t1, 1.0, 10.0, {"pickup_loc": 6, "congestion_surcharge": s}) for s in [2.5, 0.0, -2.5] + [0.0] * 98]
    rows += [(t0, t1, 1.0, 10.0, {"pickup_loc": None}) for _ in range(200)]
    got = impact.leakage_by_origin(trips(spark, rows), zone).collect()
    assert [(r.pickup_loc, r.total_trips, r.compliant_trips) for r in got] == [(6, 101, 1)]
    assert got[0].leakage_rate == pytest.approx(100 / 101)


def test_border_keeps_null_location_per_year_and_zero_baseline(spark):
    y24 = {"source_year": 2024}
    rows = [(ts("10:00:00", "2024-02-01"), ts("10:10:00", "2024-02-01"), 1.0, 10.0, {**y24, "dropoff_loc": 7})] * 4
    rows += [(ts("10:00:00"), ts("10:10:00"), 1.0, 10.0, {"dropoff_loc": 8})] * 5
    rows += [(ts("10:00:00", "2024-02-01"), ts("10:10:00", "2024-02-01"), 1.0, 10.0, {**y24, "dropoff_loc": None})]
    rows += [(ts("10:00:00"), ts("10:10:00"), 1.0, 10.0, {"dropoff_loc": None})]
    got = sorted(
        (tuple(r) for r in impact.border_effect(trips(spark, rows)).collect()),
        key=lambda r: (r[0] is None, r[0] or 0, r[1]),
    )
    assert got == [(7, 4, 0, -4, -100.0), (8, 0, 5, 5, 0.0), (None, 0, 1, 1, 0.0), (None, 1, 0, -1, -100.0)]


def test_tip_percent_is_a_mean_of_ratios(spark):
    rows = [
        (ts("10:00:00"), ts("10:10:00"), 1.0, 10.0, {"total_amount": 15.0}),
        (ts("10:00:00"), ts("10:10:00"), 1.0, 0.0, {"total_amount": 5.0}),
        (ts("10:00:00"), ts("10:10:00"), 1.0, 10.0, {"total_amount": None}),
    ]
    got = economics.monthly_tips(trips(spark, rows)).collect()[0]
    assert got.avg_tip_pct == pytest.approx(25.0)


def test_overall_speed_is_a_mean_of_cells(spark):
    grid = spark.createDataFrame([(2025, 0, 1, 10.0), (2025, 0, 2, 20.0), (2024, 0, 1, 10.0)],
                                 "year int, dow bigint, hour bigint, avg_speed double")
    got = velocity.speed_change(grid).collect()[0]
    assert got.avg_2025 == 15.0 and got.delta == 5.0 and got.pct == 50.0


def test_constant_series_give_null_statistics(spark):
    days = spark.createDataFrame([(dt.date(2025, 1, d), 100, 1.0) for d in range(1, 16)],
                                 "date date, trips bigint, precipitation double")
    assert rain.rain_corr(days).collect()[0].r is None
    assert rain.rain_corr(days).collect()[0].verdict is None
    reg = rain.rain_regression(days).collect()[0]
    assert reg.slope is None and reg.intercept is None and reg.r2 is None


def test_regression_needs_more_than_ten_days(spark):
    ten = spark.createDataFrame([(dt.date(2025, 1, d), 100 - 2 * d, float(d)) for d in range(1, 11)],
                                "date date, trips bigint, precipitation double")
    assert rain.rain_regression(ten).count() == 0
    eleven = spark.createDataFrame([(dt.date(2025, 1, d), 100 - 2 * d, float(d)) for d in range(1, 12)],
                                   "date date, trips bigint, precipitation double")
    r = rain.rain_regression(eleven).collect()[0]
    assert r.slope == pytest.approx(-2.0) and r.intercept == pytest.approx(100.0) and r.n_days == 11


def test_weather_latest_response_wins_even_when_null(spark):
    from tollgate.sources.schemas import WEATHER_RESPONSES
    from tollgate.sources.weather import daily_rainfall

    d1, d2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    rows = [
        (1, dt.datetime(2025, 2, 1), 0.0, 0.0, "UTC", d1, d2, {"time": [d1, d2], "precipitation_sum": [1.0, 2.0]}, None),
        (2, dt.datetime(2025, 3, 1), 0.0, 0.0, "UTC", d1, d2, {"time": [d1, d2], "precipitation_sum": [None]}, None),
        (3, dt.datetime(2025, 4, 1), 0.0, 0.0, "UTC", d1, d2, None, "timeout"),
    ]
    got = dict(daily_rainfall(spark.createDataFrame(rows, WEATHER_RESPONSES)).collect())
    assert got == {d1: None, d2: None}


def test_payment_type_leakage_labels_and_unlisted_codes(spark):
    zone = ZoneSet(spark.createDataFrame([(2,)], "zone_id bigint"), [2])
    rows = [
        (ts("10:00:00", "2025-02-01"), ts("10:20:00", "2025-02-01"), 2.0, 10.0, {"congestion_surcharge": 2.5}),
        (ts("11:00:00", "2025-02-01"), ts("11:20:00", "2025-02-01"), 2.0, 10.0, {}),
        (ts("12:00:00", "2025-02-01"), ts("12:20:00", "2025-02-01"), 2.0, 10.0, {}),
        # Before the toll start: not counted.
        (ts("12:00:00", "2025-01-02"), ts("12:20:00", "2025-01-02"), 2.0, 10.0, {}),
    ]
    t = trips(spark, rows)
    payment = F.when(F.col("pickup_time") < F.lit(ts("10:30:00", "2025-02-01")), F.lit(2)).when(
        F.col("pickup_time") < F.lit(ts("11:30:00", "2025-02-01")), F.lit(9)
    )
    t = t.withColumn("payment_type", payment.cast("bigint"))
    got = {
        r.payment_type: (r.payment_label, r.total_trips, r.compliant_trips, r.leakage_rate)
        for r in impact.leakage_by_payment_type(t, zone).collect()
    }
    assert got == {2: ("Cash", 1, 1, 0.0), 9: (None, 1, 0, 1.0), None: (None, 1, 0, 1.0)}


def test_vendor_month_flags_count_each_rule(spark):
    rows = [
        (ts("10:00:00"), ts("10:10:00"), 20.0, 50.0),
        (ts("10:00:00"), ts("10:00:30"), 0.05, 25.0),
        (ts("10:00:00"), ts("10:15:00"), 0.0, 8.0),
        (ts("10:00:00"), ts("10:15:00"), 3.0, 15.0),
        (ts("10:00:00"), ts("10:15:00"), 3.0, 15.0, {"vendor_id": None}),
    ]
    got = {r.vendor_id: r for r in ghost.vendor_month_flags(trips(spark, rows)).collect()}
    v1 = got[1]
    assert (v1.trips, v1.flagged, v1.impossible_physics, v1.teleporter, v1.stationary_ride) == (4, 3, 1, 1, 1)
    assert v1.flagged_rate == 0.75 and v1.month == 3
    assert (got[None].trips, got[None].flagged) == (1, 0)


def test_duplicate_report_counts_copies_exactly(spark):
    from tollgate.operators import quality

    # Made-up raw records: -0.0 equals 0.0, NULL equals NULL, one row has many copies.
    f1, f2 = "2025/yellow/a.parquet", "2025/yellow/b.parquet"
    rows = [(1, 0.0, f1), (1, -0.0, f1), (None, None, f1), (None, None, f1), (2, 5.0, f1)]
    rows += [(3, 1.5, f2)] * 40 + [(4, 1.5, f2)]
    raw = spark.createDataFrame(rows, "VendorID int, fare_amount double, source_file string")
    got = {r.source_file: (r.rows, r.distinct_rows, r.repeated_rows, r.max_copies)
           for r in quality.duplicate_report(raw.repartition(3), "yellow").collect()}
    assert got == {f1: (5, 3, 2, 2), f2: (41, 2, 39, 40)}


def test_duplicate_report_is_worked_out_in_small_tasks(spark, monkeypatch):
    from tests.conftest import data_dir
    from tollgate.operators import quality
    from tollgate.plans import jobs
    from tollgate.session import SMALL_TASKS

    seen, earlier, report = [], {key: spark.conf.get(key) for key in SMALL_TASKS}, quality.duplicate_report
    monkeypatch.setattr(quality, "duplicate_report", lambda *given: seen.append({key: spark.conf.get(key) for key in SMALL_TASKS}) or report(*given))
    jobs.duplicate_trip_report(spark, data_dir("sf0.001"))
    assert seen == [SMALL_TASKS] * 2 and {key: spark.conf.get(key) for key in SMALL_TASKS} == earlier
