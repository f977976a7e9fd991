"""Named jobs of the toll audit, each a function of (spark, tables folder).

Each job loads the raw tables lazily, applies the operators and returns the
result DataFrame.  Jobs that also write a result write it under a fresh folder
inside the session's shared work folder (``spark.checkpoint.dir``) and return
what was written, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.config import DEFAULT_CONFIG
from tollgate.operators import deliveries, economics, effect, flows, ghost, impact, meters, occupancy, quality, rain, summary, transfers, velocity, waiting
from tollgate.session import SMALL_TASKS, checkpoint_root, fresh_dir, lasting_dir, settings, table_version
from tollgate.sinks.files import write_csv, write_csv_split, write_json_record, write_lines, write_partitioned
from tollgate.sources import files as file_src
from tollgate.sources import weather as weather_src
from tollgate.sources.results import read_csv, read_json_record
from tollgate.sources.schemas import AUDIT_LOG, EIGHT, SUMMARY
from tollgate.sources.tables import TripTables, filed_in, rename_canonical, table_path, with_default_surcharge
from tollgate.sources.zones import ZoneSet, known_zones, toll_zone

C = DEFAULT_CONFIG
TOLL_YEAR = (C.toll_year,)
COMPARED = (C.baseline_year, C.toll_year)


def _load(spark: SparkSession, root: str) -> TripTables:
    return TripTables.load(spark, root)


# Canonical views -----------------------------------------------------------


def unify_fleets(spark: SparkSession, root: str, year: int = C.toll_year) -> DataFrame:
    """Both fleets' trips filed under ``year`` in canonical form, tagged by fleet."""
    t = _load(spark, root).trips(years=[year])
    return t.select("vendor_id", "taxi_type", *EIGHT)


def trip_metrics(spark: SparkSession, root: str) -> DataFrame:
    t = ghost.with_metrics(_load(spark, root).trips())
    return t.select("source_year", "vendor_id", "taxi_type", *EIGHT, "duration_min", "speed_mph")


def plausible_trips(spark: SparkSession, root: str) -> DataFrame:
    return velocity.plausible(trip_metrics(spark, root))


# Steps of the canonical form ------------------------------------------------


def scan_parquet_by_name(spark: SparkSession, root: str, fleet: str = "yellow", year: int = C.toll_year) -> DataFrame:
    """One fleet's raw records filed under ``year``, every column matched by name.

    The declared schema aligns files whose columns differ in order or
    presence; the filing-year test reaches the scan as a pushed filter.
    """
    return filed_in(_load(spark, root).raw(fleet), [year])


def _renamed(t: TripTables) -> DataFrame:
    out = None
    for fleet in C.fleets:
        df = rename_canonical(t.raw(fleet), fleet)
        df = df.select(F.lit(fleet).alias("taxi_type"), *df.columns)
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out


def rename_columns(spark: SparkSession, root: str) -> DataFrame:
    """Both fleets' raw records under canonical names, stacked by name.

    Columns only one fleet has are NULL for the other fleet.
    """
    return _renamed(_load(spark, root))


def default_surcharge(spark: SparkSession, root: str) -> DataFrame:
    """The renamed records with a missing or NULL surcharge read as 0.0."""
    return with_default_surcharge(_renamed(_load(spark, root)))


def cast_canonical(spark: SparkSession, root: str) -> DataFrame:
    """Every trip in the canonical schema (strict casts), with filing year and fleet."""
    return _load(spark, root).trips().drop("is_imputed")


def shift_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Baseline-year trips moved onto the toll year's calendar by whole years."""
    from tollgate.operators.sampling import shift_timestamps as shift

    trips = _load(spark, root).trips(years=[C.baseline_year]).drop("is_imputed")
    return shift(trips, C.toll_year - C.baseline_year)


_FLAG_BASE = ["source_year", "taxi_type", "vendor_id", "pickup_time", "dropoff_time", "pickup_loc", "dropoff_loc"]


def zone_filter(spark: SparkSession, root: str) -> DataFrame:
    """Toll-year trips with the touches / enters / ends-in zone tests."""
    t = _load(spark, root)
    flagged = impact.zone_flags(t.trips(years=TOLL_YEAR), _zone(t))
    return flagged.select(*_FLAG_BASE, "touches_zone", "enters_zone", "ends_in_zone")


def period_filter(spark: SparkSession, root: str) -> DataFrame:
    """Compared years' trips with the toll-start, quarter-window and quarter-month tests."""
    flagged = impact.period_flags(_load(spark, root).trips(years=COMPARED))
    return flagged.select(*_FLAG_BASE, "after_toll_start", "dropoff_in_quarter", "pickup_month_in_quarter")


# Ghost audit ---------------------------------------------------------------


def _trips_2025(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root).trips(years=TOLL_YEAR)


def ghost_classify(spark: SparkSession, root: str) -> DataFrame:
    return ghost.classify(_trips_2025(spark, root)).select(*ghost.AUDIT_COLUMNS, "fraud_flag")


def ghost_audit(spark: SparkSession, root: str) -> DataFrame:
    """Write the audit log as header CSV and return it as read back."""
    out = fresh_dir(spark, "ghost_audit")
    write_csv(ghost.audit_log(_trips_2025(spark, root)), out)
    return read_csv(spark, out, AUDIT_LOG)


def ghost_count(spark: SparkSession, root: str) -> DataFrame:
    return ghost.count_flagged(ghost.audit_log(_trips_2025(spark, root)))


def top_ghost_vendors(spark: SparkSession, root: str) -> DataFrame:
    return ghost.top_vendors(ghost.audit_log(_trips_2025(spark, root)))


def ghost_rule_counts(spark: SparkSession, root: str) -> DataFrame:
    return ghost.rule_counts(_trips_2025(spark, root))


def ghost_rate_by_vendor(spark: SparkSession, root: str) -> DataFrame:
    return ghost.rate_by_vendor(_trips_2025(spark, root))


def ghost_trips_by_vendor_month(spark: SparkSession, root: str) -> DataFrame:
    return ghost.vendor_month_flags(_trips_2025(spark, root))


def clean_trips(spark: SparkSession, root: str) -> DataFrame:
    """Write the cleaned 2025 trips as Parquet and return them as read back."""
    out = fresh_dir(spark, "clean_trips")
    ghost.clean(_trips_2025(spark, root)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# Impact --------------------------------------------------------------------


def _zone(t: TripTables):
    return toll_zone(t.zones)


def zone_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = _load(spark, root)
    return impact.zone_revenue(t.trips(years=TOLL_YEAR), _zone(t))


def leakage_by_origin(spark: SparkSession, root: str) -> DataFrame:
    t = _load(spark, root)
    return impact.leakage_by_origin(t.trips(years=TOLL_YEAR), _zone(t))


def surcharge_by_payment_type(spark: SparkSession, root: str) -> DataFrame:
    t = _load(spark, root)
    return impact.leakage_by_payment_type(t.trips(years=TOLL_YEAR, keep=["payment_type"]), _zone(t))


def airport_fee_compliance(spark: SparkSession, root: str) -> DataFrame:
    t = _load(spark, root)
    trips = t.trips(years=COMPARED, fleets=["yellow"], keep=["Airport_fee"])
    return impact.airport_fee_compliance(trips, t.zones)


def top_leakage(spark: SparkSession, root: str) -> DataFrame:
    """Write the leakage table as header CSV and return it as read back."""
    from pyspark.sql import types as T

    t = _load(spark, root)
    top = impact.top_leakage(impact.leakage_by_origin(t.trips(years=TOLL_YEAR), _zone(t)))
    out = fresh_dir(spark, "top_leakage")
    write_csv(top, out, single_file=True)
    schema = T.StructType(
        [
            T.StructField("rank", T.IntegerType()),
            T.StructField("pickup_loc", T.LongType()),
            T.StructField("total_trips", T.LongType()),
            T.StructField("compliant_trips", T.LongType()),
            T.StructField("compliance_rate", T.DoubleType()),
            T.StructField("leakage_rate", T.DoubleType()),
        ]
    )
    return read_csv(spark, out, schema)


def overall_leakage(spark: SparkSession, root: str) -> DataFrame:
    t = _load(spark, root)
    return impact.overall_leakage(t.trips(years=TOLL_YEAR), _zone(t))


def quarter_zone_volume(spark: SparkSession, root: str) -> DataFrame:
    t = _load(spark, root)
    return impact.quarter_zone_volume(t.trips(years=COMPARED), _zone(t))


def quarter_volume_change(spark: SparkSession, root: str) -> DataFrame:
    return impact.quarter_volume_change(quarter_zone_volume(spark, root))


def dropoffs_by_location(spark: SparkSession, root: str) -> DataFrame:
    t = _load(spark, root)
    return impact.dropoffs_by_location(t.trips(years=COMPARED, fleets=["yellow"]))


def border_effect(spark: SparkSession, root: str) -> DataFrame:
    """Write the border table as header CSV and return it as read back."""
    from pyspark.sql import types as T

    t = _load(spark, root)
    border = impact.border_effect(t.trips(years=COMPARED, fleets=["yellow"]))
    out = fresh_dir(spark, "border_effect")
    write_csv(border, out, single_file=True)
    schema = T.StructType(
        [
            T.StructField("location_id", T.LongType()),
            T.StructField("count_2024", T.LongType()),
            T.StructField("count_2025", T.LongType()),
            T.StructField("diff", T.LongType()),
            T.StructField("pct_change", T.DoubleType()),
        ]
    )
    return read_csv(spark, out, schema)


def top_border_movers(spark: SparkSession, root: str) -> DataFrame:
    t = _load(spark, root)
    return impact.top_border_movers(impact.border_effect(t.trips(years=COMPARED, fleets=["yellow"])))


def monthly_zone_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = _load(spark, root)
    return impact.monthly_zone_revenue(t.trips(years=TOLL_YEAR), _zone(t))


def daily_zone_entries(spark: SparkSession, root: str) -> DataFrame:
    t = _load(spark, root)
    return impact.daily_zone_entries(t.trips(years=COMPARED), _zone(t))


def zone_entry_hours(spark: SparkSession, root: str) -> DataFrame:
    t = _load(spark, root)
    return impact.zone_entry_hours(t.trips(years=COMPARED), _zone(t))


def entry_distance_quantiles(spark: SparkSession, root: str) -> DataFrame:
    t = _load(spark, root)
    return impact.entry_distance_quantiles(t.trips(years=COMPARED), _zone(t))


def zone_trip_classes(spark: SparkSession, root: str) -> DataFrame:
    t = _load(spark, root)
    return impact.zone_trip_classes(t.trips(), _zone(t))


def impact_summary(spark: SparkSession, root: str) -> DataFrame:
    """Write the summary record as JSON and return it as read back."""
    checkpoint_root(spark)
    t = _load(spark, root)
    out = fresh_dir(spark, "impact_summary")
    write_json_record(summary.impact_summary(t.trips(years=COMPARED), _zone(t)), out)
    return read_json_record(spark, out, SUMMARY)


# Speed ---------------------------------------------------------------------


def _population(spark: SparkSession, root: str) -> DataFrame:
    t = _load(spark, root)
    return velocity.speed_population(t.trips(years=COMPARED, fleets=["yellow"]), _zone(t))


def velocity_grid(spark: SparkSession, root: str) -> DataFrame:
    """Write one velocity table per year as header CSV; return the grid."""
    grid = velocity.velocity_grid(_population(spark, root)).select(
        F.col("year").cast("int"), "dow", "hour", "avg_speed"
    )
    out = fresh_dir(spark, "velocity_grid")
    write_csv_split(grid, "year", {y: f"{out}/velocity_{y}" for y in COMPARED}, ["dow", "hour"])
    cells = T.StructType(
        [T.StructField("dow", T.LongType()), T.StructField("hour", T.LongType()), T.StructField("avg_speed", T.DoubleType())]
    )
    parts = [read_csv(spark, f"{out}/velocity_{y}", cells).select(F.lit(y).alias("year"), "*") for y in COMPARED]
    return parts[0].unionByName(parts[1])


def velocity_pivot(spark: SparkSession, root: str, year: int = C.toll_year) -> DataFrame:
    return velocity.velocity_pivot(velocity.velocity_grid(_population(spark, root)), year)


def speed_change(spark: SparkSession, root: str) -> DataFrame:
    return velocity.speed_change(velocity.velocity_grid(_population(spark, root)))


def peak_hour_speeds(spark: SparkSession, root: str) -> DataFrame:
    return velocity.peak_hour_speeds(_population(spark, root))


def location_speed_change(spark: SparkSession, root: str) -> DataFrame:
    return velocity.location_speed_change(_population(spark, root))


def approx_speed_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return velocity.speed_quantiles(_population(spark, root))


# Occupancy, meters and the toll's own effect --------------------------------


def peak_taxis_in_zone(spark: SparkSession, root: str) -> DataFrame:
    """The most taxis carrying passengers inside the toll zone at one moment of each day."""
    t = _load(spark, root)
    inside = _zone(t).tag(t.without_repeats().trips(), pu_in="pickup_loc", do_in="dropoff_loc").where("pu_in AND do_in")
    return occupancy.peak_taxis(velocity.plausible(ghost.with_metrics(inside)))


def idle_time_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """How long taxis wait in each zone for their next passenger, and how many leave empty."""
    checkpoint_root(spark)
    trips = _load(spark, root).without_repeats().trips()
    with settings(spark, SMALL_TASKS):
        return waiting.idle_times(velocity.plausible(ghost.with_metrics(trips))).checkpoint()


def fastest_transfers(spark: SparkSession, root: str) -> DataFrame:
    """The fastest taxi connection between any two zones in each compared year, direct or through others."""
    checkpoint_root(spark)
    t = _load(spark, root)
    places = ZoneSet.from_lookup(t.zones.where(~F.col("Borough").isin("Unknown", "N/A")), toll_only=False)
    links = transfers.direct_links(velocity.plausible(ghost.with_metrics(t.trips(years=COMPARED))), places)
    return transfers.fastest_connections(links.checkpoint())


def vendor_meter_bias(spark: SparkSession, root: str) -> DataFrame:
    """Miles and fares of each vendor's toll-year trips against other vendors' on the same routes."""
    return meters.vendor_bias(velocity.plausible(ghost.with_metrics(_trips_2025(spark, root))))


def toll_effect_estimate(spark: SparkSession, root: str) -> DataFrame:
    """How far the toll changed trips and speeds into the zone, net of the trend elsewhere."""
    t = _load(spark, root)
    return effect.toll_effect(t.trips(), _zone(t))


def zone_change_points(spark: SparkSession, root: str) -> DataFrame:
    """When each zone's share of yellow dropoffs shifted for good, found without the toll date."""
    checkpoint_root(spark)
    trips = _load(spark, root).trips(fleets=["yellow"])
    return effect.change_points(trips.select(F.col("dropoff_loc").alias("location_id"), F.to_date("dropoff_time").alias("date")), "2023-12-04", "2025-11-30")


# Demand, tips, rain --------------------------------------------------------


def daily_trips(spark: SparkSession, root: str) -> DataFrame:
    """Write the daily series ordered by date and return what was written."""
    d = economics.daily_trips(_trips_2025(spark, root)).orderBy("date")
    out = fresh_dir(spark, "daily_trips")
    write_csv(d, out, single_file=True)
    return read_csv(spark, out, d.schema).orderBy("date")


def monthly_tips(spark: SparkSession, root: str) -> DataFrame:
    """Write the monthly tips table ordered by month and return what was written."""
    m = economics.monthly_tips(_trips_2025(spark, root)).orderBy("month")
    out = fresh_dir(spark, "monthly_tips")
    write_csv(m, out, single_file=True)
    return read_csv(spark, out, m.schema).orderBy("month")


def ordered_series(spark: SparkSession, root: str) -> DataFrame:
    """The daily series with its month's surcharge and tip figures, in date order."""
    trips = _trips_2025(spark, root)
    return economics.ordered_series(economics.daily_trips(trips), economics.monthly_tips(trips))


def surcharge_tip_corr(spark: SparkSession, root: str) -> DataFrame:
    return economics.surcharge_tip_corr(economics.monthly_tips(_trips_2025(spark, root)))


def tips_by_distance_band(spark: SparkSession, root: str) -> DataFrame:
    return economics.tips_by_distance_band(_load(spark, root).trips(years=COMPARED))


def fleet_month_volume(spark: SparkSession, root: str) -> DataFrame:
    return economics.fleet_month_volume(_load(spark, root).trips(years=COMPARED))


def weather_from_json(spark: SparkSession, root: str) -> DataFrame:
    return weather_src.daily_rainfall(_load(spark, root).weather)


def _days(spark: SparkSession, root: str) -> DataFrame:
    t = _load(spark, root)
    return rain.trips_with_weather(
        economics.daily_trips(t.trips(years=TOLL_YEAR)), weather_src.daily_rainfall(t.weather)
    )


def trips_with_weather(spark: SparkSession, root: str) -> DataFrame:
    return _days(spark, root)


def rain_corr(spark: SparkSession, root: str) -> DataFrame:
    return rain.rain_corr(_days(spark, root))


def rain_regression(spark: SparkSession, root: str) -> DataFrame:
    return rain.rain_regression(_days(spark, root))


def rain_trendline(spark: SparkSession, root: str) -> DataFrame:
    return rain.rain_trendline(_days(spark, root))


def elasticity_report(spark: SparkSession, root: str) -> DataFrame:
    """Write 'Correlation:' and 'Slope:' lines (when enough days exist); return the row."""
    rep = rain.elasticity(_days(spark, root))
    out = fresh_dir(spark, "elasticity_report")
    rep = rep.checkpoint()
    write_lines(rain.elasticity_lines(rep), out)
    return rep


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Days of the trip or rainfall series, keeping only those with both values."""
    t = _load(spark, root)
    return rain.complete_days(
        economics.daily_trips(t.trips(years=TOLL_YEAR)), weather_src.daily_rainfall(t.weather)
    )


def sink_text(spark: SparkSession, root: str) -> DataFrame:
    """Write the labelled correlation and slope lines; return the lines read back.

    No file is written when too few complete days exist for a fit.
    """
    lines = rain.elasticity_lines(rain.elasticity(_days(spark, root)))
    out = fresh_dir(spark, "sink_text")
    return spark.read.schema("value string").text(out) if write_lines(lines, out) else spark.createDataFrame([], "value string")


def monthly_rain_and_trips(spark: SparkSession, root: str) -> DataFrame:
    t = _load(spark, root)
    return rain.monthly_rain_and_trips(
        economics.daily_trips(t.trips(years=TOLL_YEAR)), weather_src.daily_rainfall(t.weather)
    )


# Files and data quality ----------------------------------------------------


def partition_coverage(spark: SparkSession, root: str) -> DataFrame:
    return file_src.partition_coverage(_load(spark, root).files)


def _per_fleet(t: TripTables, fn) -> DataFrame:
    out = None
    for fleet in C.fleets:
        df = fn(t.raw(fleet), fleet)
        out = df if out is None else out.unionByName(df)
    return out


def duplicate_trip_report(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    with settings(spark, SMALL_TASKS):
        return _per_fleet(_load(spark, root), quality.duplicate_report).checkpoint()


def misfiled_trips(spark: SparkSession, root: str) -> DataFrame:
    return _per_fleet(_load(spark, root), quality.misfiled_report)


def validate_trips(spark: SparkSession, root: str) -> DataFrame:
    """Write the raw rows once, split by outcome, and count per file what was written.

    A fleet's folder ``reason=valid`` holds the good rows unchanged; its other
    folders are the quarantine, each named for the rule that its rows fail.
    """
    t = _load(spark, root)
    known = known_zones(t.zones)
    out = fresh_dir(spark, "validate_trips")

    def written(raw: DataFrame, fleet: str) -> DataFrame:
        checked = quality.validation_reason(raw, fleet, known)
        write_partitioned(checked, f"{out}/{fleet}", ["reason"])
        return quality.validation_counts(spark.read.schema(checked.schema).parquet(f"{out}/{fleet}"), fleet)

    return _per_fleet(t, written)


def delivery_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every column of each delivered file beside the fleet's previous file."""
    return deliveries.with_previous_file(_per_fleet(_load(spark, root), deliveries.column_profile))


def charge_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Write the trips whose total isn't the sum of their charges, with the gap; size the gaps per file."""
    t = _load(spark, root)
    out = fresh_dir(spark, "charge_reconciliation")
    for fleet in C.fleets:
        deliveries.with_gap(t.raw(fleet), fleet).where("gap != 0").write.parquet(f"{out}/mismatched/{fleet}")
    return _per_fleet(t, lambda raw, fleet: deliveries.reconciled(deliveries.with_gap(raw, fleet), fleet))


# Flows ---------------------------------------------------------------------


def od_flows(spark: SparkSession, root: str) -> DataFrame:
    t = _load(spark, root)
    return flows.od_flows(t.trips(), _zone(t))


def borough_flows(spark: SparkSession, root: str) -> DataFrame:
    t = _load(spark, root)
    return flows.borough_flows(t.trips(), t.zones)


def heavy_hitter_routes(spark: SparkSession, root: str) -> DataFrame:
    return flows.heavy_hitter_routes(_load(spark, root).trips())


def approx_distinct_routes(spark: SparkSession, root: str) -> DataFrame:
    return flows.approx_distinct_routes(_load(spark, root).trips())


def zone_flow_rank(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    t = _load(spark, root)
    return flows.zone_flow_rank(t.trips(years=TOLL_YEAR), t.zones)


# Sampling, imputation, stores and the whole audit --------------------------


def sample_rows(spark: SparkSession, root: str, p: float = 0.3, seed: int = 7) -> DataFrame:
    """Repeatable Bernoulli sample of the yellow trip records."""
    from tollgate.operators.sampling import bernoulli_sample

    raw = _load(spark, root).yellow
    cols = [
        "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "PULocationID",
        "DOLocationID", "fare_amount", "total_amount", "congestion_surcharge", "source_file",
    ]
    return bernoulli_sample(raw, p, seed).select(*cols)


def impute_month(spark: SparkSession, root: str) -> DataFrame:
    """Write the imputed December 2025 of each fleet, if absent, and return its rows as read back."""
    from tollgate.operators import sampling
    from tollgate.plans.audit import impute_missing_months, read_imputed

    out = fresh_dir(spark, "impute_month")
    impute_missing_months(spark, root, _load(spark, root), out)
    return read_imputed(spark, out, columns="from_year int").select(*sampling.IMPUTED_COLUMNS)


def imputation_uncertainty(spark: SparkSession, root: str) -> DataFrame:
    """How much of the toll year's figures rests on the imputed month, and how far its sampling moves them."""
    from tollgate.operators import sampling

    t = _load(spark, root)
    fleets = [(f, not sampling.target_delivered(t.files, f)) for f in C.fleets]
    paid = impact.after_toll() & (F.col("pu_in") | F.col("do_in"))
    shares = {"trips": F.lit(1.0), "revenue": F.when(paid, F.col("congestion_surcharge")).otherwise(0.0), "ghosts": (ghost.fraud_flag() != ghost.OK).cast("int")}
    zone = _zone(t)
    judge = lambda trips: ghost.with_metrics(impact.tag_zone(trips, zone))
    delivered = judge(t.trips(years=TOLL_YEAR)).groupBy("taxi_type").agg(*[F.sum(x).cast("double").alias(name) for name, x in shares.items()])
    rows = spark.createDataFrame(fleets, "taxi_type string, missing boolean").join(delivered, "taxi_type", "left").na.fill(0.0)
    rows = rows.select("taxi_type", "missing", F.inline(F.array(*[F.struct(F.lit(name).alias("figure"), F.col(name).alias("delivered")) for name in shares])))
    added = sampling.imputed_moments(t.trips(), judge, shares)
    rows = rows.join(added.withColumn("missing", F.lit(True)), ["taxi_type", "figure", "missing"], "left").na.fill(0.0)
    share = F.try_divide("imputed_mean", F.col("delivered") + F.col("imputed_mean"))
    return rows.select("taxi_type", "figure", "delivered", "imputed_mean", "imputed_sd", share.alias("imputed_share"))


def unify_files(spark: SparkSession, root: str) -> DataFrame:
    """Write one unified canonical table per fleet and filing year; return them read back.

    Outputs are Parquet folders by fleet and year in one lasting folder per
    tables folder, so a rerun replaces them; their row counts go to
    ``row_counts`` beside them.
    """
    from tollgate.sources.schemas import CANONICAL_EIGHT

    out = lasting_dir(spark, "unify_files", root)
    trips = _load(spark, root).trips().select("taxi_type", "source_year", *EIGHT)
    write_partitioned(trips, f"{out}/unified", ["taxi_type", "source_year"])
    schema = T.StructType(
        [T.StructField("taxi_type", T.StringType()), T.StructField("source_year", T.IntegerType())]
        + [T.StructField(n, t) for n, t in CANONICAL_EIGHT]
    )
    back = spark.read.schema(schema).parquet(f"{out}/unified").select("taxi_type", "source_year", *EIGHT)
    counts = back.groupBy("taxi_type", "source_year").agg(F.count(F.lit(1)).alias("rows"))
    write_csv(counts.orderBy("taxi_type", "source_year"), f"{out}/row_counts", single_file=True)
    return back


def canonical_trip_store(spark: SparkSession, root: str) -> DataFrame:
    """All trips from the shared canonical store, which is written first if the trip tables have changed."""
    from tollgate.plans import store

    return store.read_store(spark, store.shared_store(spark, root))


def audit_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole audit; returns the summary record.

    Results go to one lasting folder for each state of the input tables: a
    rerun over unchanged tables writes them again from the same imputed month.
    """
    from tollgate.plans.audit import run_audit

    inputs = ("yellow_trips", "green_trips", "taxi_zones", "trip_files", "weather_responses")
    return run_audit(spark, root, lasting_dir(spark, "audit_run", table_version(spark, [table_path(root, name) for name in inputs])))


# Streams ------------------------------------------------------------------


def stream_ghost_flags(spark: SparkSession, root: str) -> DataFrame:
    """Flag 2025 trips as they stream in; return the appended audit log."""
    from tollgate.streaming import jobs as sj

    run = fresh_dir(spark, "stream_ghost_flags")
    sj.append_ghost_flags(spark, root, f"{run}/log", f"{run}/checkpoint")
    return spark.read.schema(AUDIT_LOG).parquet(f"{run}/log")


def stream_hourly_zone_entries(spark: SparkSession, root: str) -> DataFrame:
    from tollgate.streaming import jobs as sj

    run = fresh_dir(spark, "stream_hourly_zone_entries")
    t = _load(spark, root)
    agg = sj.hourly_zone_entries(sj.canonical_streams(spark, root), _zone(t))
    sj.maintain(agg, f"{run}/entries", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/entries").select("window_start", "taxi_type", "entries", "after_toll")


def stream_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    from tollgate.streaming import jobs as sj

    run = fresh_dir(spark, "stream_daily_revenue")
    t = _load(spark, root)
    agg = sj.daily_zone_revenue(sj.canonical_streams(spark, root, years=TOLL_YEAR), _zone(t))
    sj.maintain(agg, f"{run}/daily", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/daily").select("date", "trips", "revenue")


def stream_dedup_trips(spark: SparkSession, root: str) -> DataFrame:
    from tollgate.streaming import jobs as sj

    run = fresh_dir(spark, "stream_dedup_trips")
    sj.append_distinct(spark, root, f"{run}/distinct", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/distinct").select("source_year", "vendor_id", "taxi_type", *EIGHT)


def stream_watermarked_daily_trips(spark: SparkSession, root: str) -> DataFrame:
    from tollgate.streaming import jobs as sj

    run = fresh_dir(spark, "stream_watermarked_daily_trips")
    sj.append_final_days(spark, root, run, f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/days").select("date", "trips")


def stream_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Late records per delivered file, each table streamed in delivery order."""
    from tollgate.sources.schemas import TIME_PREFIX
    from tollgate.streaming.lateness import read_late_counts, track_late_arrivals

    run = fresh_dir(spark, "stream_late_arrivals")
    out = None
    for fleet in C.fleets:
        path = table_path(root, f"{fleet}_trips")
        pickup = f"{TIME_PREFIX[fleet]}_pickup_datetime"
        track_late_arrivals(spark, path, fleet, pickup, f"{run}/{fleet}", f"{run}/{fleet}-checkpoint")
        df = read_late_counts(spark, f"{run}/{fleet}").select(
            F.lit(fleet).alias("taxi_type"), "source_file", "rows", "late_rows", "max_lateness_hours"
        )
        out = df if out is None else out.unionByName(df)
    return out


# Models -------------------------------------------------------------------


def trip_duration_model(spark: SparkSession, root: str) -> DataFrame:
    from tollgate.operators.models import duration_model

    checkpoint_root(spark)
    return duration_model(plausible_trips(spark, root), "2025-11-01 00:00:00", "2025-12-01 00:00:00")


def daily_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    from tollgate.operators.models import demand_forecast

    t = _load(spark, root)
    trips = t.trips()
    daily = trips.groupBy(F.to_date("pickup_time").alias("date")).agg(F.count(F.lit(1)).alias("trips")).filter(
        F.col("date").between(F.to_date(F.lit("2023-12-01")), F.to_date(F.lit("2025-11-30")))
    )
    return demand_forecast(daily, weather_src.daily_rainfall(t.weather), "2025-11-01", "2025-12-01", "2025-10-25")


def fare_anomaly_model(spark: SparkSession, root: str) -> DataFrame:
    from tollgate.operators.models import fare_anomalies

    return fare_anomalies(_load(spark, root).trips())


def zone_demand_clusters(spark: SparkSession, root: str) -> DataFrame:
    from tollgate.operators.models import demand_shapes
    checkpoint_root(spark)
    t = _load(spark, root)
    return demand_shapes(t.trips(), t.zones)
