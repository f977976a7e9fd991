"""Repeatable sampling and the imputed month: laws instead of fixed outputs."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tollgate.plans import jobs
from tollgate.sources.tables import canonical, read_raw_trips, table_path


def test_imputed_rows_are_shifted_source_rows(spark):
    root = data_dir("sf0.01")
    imputed = jobs.impute_month(spark, root).cache()
    assert imputed.filter(~F.col("is_imputed") | (F.col("source_year") != 2025)).count() == 0
    for fleet in ("yellow", "green"):
        raw = read_raw_trips(spark, table_path(root, f"{fleet}_trips"), fleet)
        for year, p, shift in ((2023, 0.3, 2), (2024, 0.7, 1)):
            src = canonical(raw.filter(F.col("source_file").endswith(f"_{year}-12.parquet")), fleet)
            shifted = src.select(
                (F.col("pickup_time") + F.make_ym_interval(F.lit(shift), F.lit(0))).alias("pickup_time"),
                (F.col("dropoff_time") + F.make_ym_interval(F.lit(shift), F.lit(0))).alias("dropoff_time"),
                "pickup_loc", "dropoff_loc", "trip_distance", "fare", "total_amount", "congestion_surcharge",
            )
            got = imputed.filter((F.col("taxi_type") == fleet) & (F.col("from_year") == year)).select(*shifted.columns)
            assert got.exceptAll(shifted).count() == 0  # a sub-bag of the shifted source
            n, k = src.count(), got.count()
            assert abs(k / n - p) <= 4 / math.sqrt(n)
    again = jobs.impute_month(spark, root)
    assert again.exceptAll(imputed).count() == 0 and imputed.exceptAll(again).count() == 0


def test_uncertainty_of_trip_counts(spark):
    root = data_dir("sf0.01")
    rows = {(r.taxi_type, r.figure): r for r in jobs.imputation_uncertainty(spark, root).collect()}
    assert len(rows) == 6
    trips = jobs._load(spark, root).trips()
    for fleet in ("yellow", "green"):
        sources = trips.where((F.col("taxi_type") == fleet) & F.col("source_file").rlike("202[34]-12")).count()
        r = rows[fleet, "trips"]
        assert math.isclose(r.imputed_sd, math.sqrt(0.21 * sources))
        assert r.delivered == trips.where((F.col("taxi_type") == fleet) & (F.col("source_year") == 2025)).count()
