"""Streams against their batch equivalents; models against their requirements."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tollgate.operators import flows
from tollgate.plans import jobs


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_dedup_equals_distinct_rows(spark):
    root = data_dir("odd")
    got = jobs.stream_dedup_trips(spark, root).count()
    want = jobs.duplicate_trip_report(spark, root).agg(F.sum("distinct_rows")).collect()[0][0]
    assert got == want


def test_stream_revenue_adds_up_to_zone_revenue(spark):
    root = data_dir("odd")
    total = jobs.stream_daily_revenue(spark, root).agg(F.sum("revenue")).collect()[0][0]
    assert abs(total - jobs.zone_revenue(spark, root).collect()[0][0]) < 1e-6


def test_late_arrivals_match_a_sequential_scan(spark):
    import pyarrow.parquet as pq

    root = data_dir("odd")
    got = {r.source_file: (r.rows, r.late_rows) for r in jobs.stream_late_arrivals(spark, root).filter("taxi_type = 'green'").collect()}
    table = pq.read_table(f"{root}/green_trips.parquet", columns=["lpep_pickup_datetime", "source_file"]).to_pandas()
    newest, want = None, {}
    for t, f in zip(table["lpep_pickup_datetime"], table["source_file"]):
        rows, late = want.get(f, (0, 0))
        is_late = newest is not None and (newest - t).total_seconds() > 24 * 3600
        want[f] = (rows + 1, late + int(is_late))
        newest = t if newest is None or t > newest else newest
    assert got == want


def test_pagerank_matches_power_iteration(spark):
    zones = spark.createDataFrame([(i,) for i in range(1, 6)], "LocationID int")
    edges = [(1, 2)] * 3 + [(2, 3)] * 2 + [(3, 1)] + [(3, 2)] * 4 + [(4, 4)]
    trips = spark.createDataFrame(edges, "pickup_loc bigint, dropoff_loc bigint")
    got = {r.location_id: r.score for r in flows.zone_flow_rank(trips, zones).collect()}
    n = 5
    m = np.zeros((n, n))
    for s, d in edges:
        m[d - 1, s - 1] += 1
    out = m.sum(axis=0)
    p = np.where(out > 0, m / np.where(out > 0, out, 1), 0)
    r = np.full(n, 1 / n)
    for _ in range(1000):
        nr = 0.15 / n + 0.85 * (p @ r + r[out == 0].sum() / n)
        if np.abs(nr - r).sum() < 1e-12:
            break
        r = nr
    for i in range(n):
        assert abs(got[i + 1] - r[i]) < 1e-8
    assert abs(sum(got.values()) - 1) < 1e-8


def test_duration_model_beats_the_median(spark):
    r = jobs.trip_duration_model(spark, data_dir("sf0.01")).collect()[0]
    assert r.n_test > 0 and r.mae_model <= 0.8 * r.mae_baseline


def test_forecast_covers_the_month_and_beats_naive(spark):
    f = jobs.daily_demand_forecast(spark, data_dir("sf0.01"))
    rows = f.collect()
    assert len(rows) == 30
    mape = np.mean([abs(r.forecast - r.actual) / r.actual for r in rows])
    naive = np.mean([abs(r.naive - r.actual) / r.actual for r in rows])
    assert mape <= naive


def test_late_arrivals_carry_the_newest_pickup_across_batches(spark, tmp_out):
    import os

    import pyarrow.parquet as pq

    from tollgate.streaming.lateness import read_late_counts, track_late_arrivals

    table = pq.read_table(f"{data_dir('odd')}/green_trips.parquet")
    n = table.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    folder = f"{tmp_out}/green"
    os.makedirs(folder)
    for k in range(3):
        path = f"{folder}/part-{k}.parquet"
        pq.write_table(table.slice(cuts[k], cuts[k + 1] - cuts[k]), path)
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))
    track_late_arrivals(spark, folder, "green", "lpep_pickup_datetime", f"{tmp_out}/out", f"{tmp_out}/ck",
                        max_files_per_trigger=1)
    assert len(os.listdir(f"{tmp_out}/out/counts")) >= 3
    got = {r.source_file: (r.rows, r.late_rows) for r in read_late_counts(spark, f"{tmp_out}/out").collect()}
    frame = table.select(["lpep_pickup_datetime", "source_file"]).to_pandas()
    newest, want = None, {}
    for t, f in zip(frame["lpep_pickup_datetime"], frame["source_file"]):
        rows, late = want.get(f, (0, 0))
        is_late = newest is not None and (newest - t).total_seconds() > 24 * 3600
        want[f] = (rows + 1, late + int(is_late))
        newest = t if newest is None or t > newest else newest
    assert got == want
