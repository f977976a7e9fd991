"""Round trips through the sinks and readers, the trip store and the drifted reader."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tollgate.operators import ghost
from tollgate.plans import jobs, store
from tollgate.sinks.files import write_csv, write_json_record, write_parquet_if_absent, write_partitioned
from tollgate.sources.drifted import read_drifted
from tollgate.sources.results import read_csv, read_json_record
from tollgate.sources.schemas import AUDIT_LOG, SUMMARY


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_round_trip_is_exact(spark, tmp_out):
    log = ghost.audit_log(jobs._load(spark, data_dir("odd")).trips(years=[2025]))
    write_csv(log, f"{tmp_out}/log")
    back = read_csv(spark, f"{tmp_out}/log", AUDIT_LOG)
    assert same(log, back)


def test_csv_reader_follows_header_order(spark, tmp_out):
    df = spark.createDataFrame([(1, "a", None)], "n bigint, s string, d double")
    write_csv(df.select("d", "s", "n"), f"{tmp_out}/t")
    back = read_csv(spark, f"{tmp_out}/t", df.schema)
    assert back.collect() == df.collect()


def test_csv_sink_replaces_older_output(spark, tmp_out):
    spark.createDataFrame([("old",)], "x string").write.csv(f"{tmp_out}/t")
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 1, 2, 3, 456789),)], "t timestamp_ntz")
    write_csv(df, f"{tmp_out}/t")
    assert read_csv(spark, f"{tmp_out}/t", df.schema).collect() == df.collect()


def test_summary_json_round_trip(spark, tmp_out):
    s = jobs.impact_summary(spark, data_dir("sf0.01"))
    write_json_record(s, f"{tmp_out}/s")
    assert read_json_record(spark, f"{tmp_out}/s", SUMMARY).collect() == s.collect()


def test_write_if_absent_never_touches_an_existing_target(spark, tmp_out):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2,), (3,)], "x int")
    assert write_parquet_if_absent(a, f"{tmp_out}/m") is True
    assert write_parquet_if_absent(b, f"{tmp_out}/m") is False
    assert [r.x for r in spark.read.parquet(f"{tmp_out}/m").collect()] == [1]


def test_store_reload_replaces_whole_files(spark, tmp_out):
    t = jobs._load(spark, data_dir("sf0.001"))
    trips = t.trips()
    path = f"{tmp_out}/store"
    half = trips.filter(F.col("source_file").startswith("2024/")).limit(100)
    store.write_store(half, path)
    store.load_files(trips, path)
    store.load_files(trips, path)
    back = store.read_store(spark, path)
    assert same(back, trips.select(*store.STORE_COLUMNS))


def test_drifted_files_read_into_one_schema(spark, tmp_out):
    us = pa.timestamp("us")
    ns = pa.timestamp("ns")
    t1 = dt.datetime(2025, 1, 1, 10, 0, 0, 123456)
    t2 = dt.datetime(2025, 1, 1, 10, 30, 0)
    base = {"VendorID": [1], "PULocationID": [4], "DOLocationID": [5], "trip_distance": [1.5],
            "fare_amount": [10.0], "total_amount": [12.5]}
    files = {
        "2025/yellow/yellow_tripdata_2025-01.parquet": pa.table(
            {**base, "tpep_pickup_datetime": pa.array([t1], us), "tpep_dropoff_datetime": pa.array([t2], us),
             "PULocationID": pa.array([4], pa.int32()), "DOLocationID": pa.array([5], pa.int32()),
             "congestion_surcharge": [2.5]}),
        "2025/yellow/yellow_tripdata_2025-02.parquet": pa.table(
            {"tpep_dropoff_datetime": pa.array([t2], ns), "tpep_pickup_datetime": pa.array([t1], ns), **base,
             "PULocationID": pa.array([4], pa.int64()), "DOLocationID": pa.array([5], pa.int64()), "note": ["x"]}),
    }
    for rel, table in files.items():
        os.makedirs(os.path.dirname(f"{tmp_out}/{rel}"), exist_ok=True)
        pq.write_table(table, f"{tmp_out}/{rel}")
    rows = sorted(read_drifted(spark, tmp_out).collect(), key=lambda r: r.congestion_surcharge)
    assert [(r.taxi_type, r.source_year, r.pickup_time, r.dropoff_time, r.pickup_loc, r.congestion_surcharge)
            for r in rows] == [("yellow", 2025, t1, t2, 4, 0.0), ("yellow", 2025, t1, t2, 4, 2.5)]
    # No pattern is matched against each row's file path: that took most of the reading time.
    assert "regexp" not in read_drifted(spark, tmp_out)._jdf.queryExecution().executedPlan().toString()


def test_text_sink_writes_the_two_labelled_lines(spark):
    from tollgate.operators import rain

    root = data_dir("sf0.01")
    report = rain.elasticity(jobs._days(spark, root)).collect()
    lines = [r.value for r in jobs.sink_text(spark, root).collect()]
    assert len(report) == 1
    # Sums are combined in task order, so the last digit may differ between runs.
    got = dict(line.split(": ") for line in lines)
    assert set(got) == {"Correlation", "Slope"}
    assert abs(float(got["Correlation"]) - report[0].correlation) < 1e-9
    assert abs(float(got["Slope"]) - report[0].slope) < 1e-9 * max(1.0, abs(report[0].slope))


def test_text_sink_writes_nothing_without_enough_days(spark):
    from tollgate.operators import rain

    days = jobs._days(spark, data_dir("odd")).orderBy("date").limit(5)
    assert rain.elasticity(days).count() == 0
    assert rain.elasticity_lines(rain.elasticity(days)).count() == 0


def test_canonical_steps_skip_absent_columns(spark):
    from tollgate.sources.tables import rename_canonical, with_default_surcharge

    # Made-up record of an older file layout without a surcharge column.
    raw = spark.createDataFrame(
        [(2, 10.0, "2019/yellow/yellow_tripdata_2019-01.parquet")], "VendorID int, fare_amount double, source_file string"
    )
    out = with_default_surcharge(rename_canonical(raw, "yellow"))
    assert out.columns == ["vendor_id", "fare", "source_file", "congestion_surcharge"]
    assert out.collect()[0].congestion_surcharge == 0.0


def test_scale_settings_leave_launch_settings_alone(spark):
    from tollgate.session import SCALE_SETTINGS, apply_scale_settings

    before = {k: spark.conf.get(k, None) for k in SCALE_SETTINGS}
    try:
        applied = apply_scale_settings(spark)
        assert "spark.sql.shuffle.partitions" not in applied
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") in ("256m", str(256 * 1024 * 1024))
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_reruns_replace_their_output(spark):
    """Each job has one folder; a second audit writes into the first one's and imputes nothing."""
    import glob

    from tollgate.session import checkpoint_root

    root, work = data_dir("sf0.001"), f"{checkpoint_root(spark).removeprefix('file:')}/tollgate"
    folders = lambda: {f for job in ("unify_files", "trip_store", "audit_run") for f in glob.glob(f"{work}/{job}/*")}
    imputed = lambda: {f: os.path.getmtime(f) for f in glob.glob(f"{work}/audit_run/*/imputed/**/*.parquet", recursive=True)}
    runs = []
    for _ in range(2):
        results = [jobs.unify_files(spark, root), jobs.canonical_trip_store(spark, root), jobs.audit_run(spark, root)]
        runs.append(([df.count() for df in results], results[2].collect(), folders(), imputed()))
    assert runs[0] == runs[1] and len(runs[0][3]) > 0
    assert same(jobs.canonical_trip_store(spark, root), jobs._load(spark, root).trips().select(*store.STORE_COLUMNS))


def test_unfinished_shared_store_is_written_anew(spark):
    root = data_dir("sf0.001")
    path = store.shared_store(spark, root)
    marked = os.path.join(path.removeprefix("file:"), "_SUCCESS")
    os.remove(marked)
    spark.read.parquet(path).limit(3).write.mode("append").parquet(path)
    os.remove(marked)
    assert store.shared_store(spark, root) == path and os.path.exists(marked)
    assert store.read_store(spark, path).count() == jobs._load(spark, root).trips().count()


def test_partitioned_write_keeps_all_rows_and_sorts_none(spark, tmp_out):
    rows = spark.range(1000).selectExpr("id", "id % 7 AS part")
    write_partitioned(rows, f"{tmp_out}/t", ["part"])
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    plan = runs.apply(runs.size() - 1).physicalPlanDescription()
    assert "InsertIntoHadoopFsRelationCommand" in plan and "Sort" not in plan
    assert same(spark.read.parquet(f"{tmp_out}/t").selectExpr("id", "CAST(part AS long) AS part"), rows)
    write_partitioned(rows.where("part = 3 AND id < 100"), f"{tmp_out}/t", ["part"], replace="dynamic")
    assert spark.read.parquet(f"{tmp_out}/t").count() == rows.where("part != 3 OR id < 100").count()
