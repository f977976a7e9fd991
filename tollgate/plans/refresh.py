"""Bring every audit result up to date when monthly files arrive or are corrected.

The audit keeps each file's part of every result: counts and sums that add up
over files, and the file's flagged trips.  A delivered file replaces its own
parts; results are then put together from the parts of all files, so the trips
of other months aren't read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.config import DEFAULT_CONFIG, AuditConfig
from tollgate.operators import economics, ghost, impact, summary, velocity
from tollgate.plans.audit import write_tables
from tollgate.sinks.files import write_csv, write_json_record, write_partitioned
from tollgate.sources.results import read_json_record
from tollgate.sources.schemas import SUMMARY
from tollgate.sources.zones import ZoneSet

_FILE = ("source_file",)


def file_parts(trips: DataFrame, zone: ZoneSet, config: AuditConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """What each file in ``trips`` adds to every result."""
    years = (config.baseline_year, config.toll_year)
    both = trips.where(F.col("source_year").isin(*years))
    toll = both.where(F.col("source_year") == config.toll_year)
    yellow = both.where(F.col("taxi_type") == "yellow")
    speeds = velocity.speed_population(yellow, zone, config)
    ratio = economics.tip_ratio()
    return {
        "flagged": ghost.classify(toll, config).where(F.col("fraud_flag") != ghost.OK).select(*_FILE, *ghost.AUDIT_COLUMNS, "fraud_flag"),
        "origins": impact.origin_counts(impact.entering_after_toll(toll, zone, config), _FILE),
        "speeds": speeds.groupBy(*_FILE, "year", velocity.weekday0(F.col("pickup_time")).alias("dow"), F.hour("pickup_time").cast("bigint").alias("hour")).agg(
            F.sum("speed").alias("speeds"), F.count("speed").alias("timed")),
        "dropoffs": yellow.where(F.month("dropoff_time").isin(*config.quarter_months)).groupBy(*_FILE, "source_year", F.col("dropoff_loc").alias("location_id")).agg(
            F.count(F.lit(1)).alias("trips")),
        "days": toll.groupBy(*_FILE, F.to_date("pickup_time").alias("date")).agg(F.count(F.lit(1)).alias("trips")),
        "tips": toll.groupBy(*_FILE, F.month("pickup_time").cast("bigint").alias("month")).agg(
            F.sum("congestion_surcharge").alias("surcharges"), F.count("congestion_surcharge").alias("charged"),
            F.sum(ratio).alias("ratios"), F.count(ratio).alias("rated")),
        "vendors": summary.vendor_figures(both, zone, _FILE, config),
    }


def _replace_parts(parts: DataFrame, files: DataFrame, path: str) -> DataFrame:
    """Store the parts of the given files in place of their earlier ones; return those of all files.

    A file without any part is stored as one row of nulls, so that it replaces
    its earlier parts too.
    """
    rows = files.join(parts.withColumn("filled", F.lit(True)), "source_file", "left")
    if "pickup_time" not in parts.columns:
        rows = rows.repartition("source_file")  # sums are few: one small file each
    write_partitioned(rows, path, ["source_file"], replace="dynamic")
    return parts.sparkSession.read.schema(rows.schema).parquet(path).where("filled").drop("filled")


def refresh_audit(delivered: DataFrame, weather: DataFrame, zone: ZoneSet, out_dir: str, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Take the delivered files into the audit in ``out_dir`` and write all results anew; returns the summary record.

    ``delivered`` holds the canonical trips of whole files; the first call may
    hold all files there are.  A file replaces its earlier version, so the
    order of deliveries doesn't matter, and delivering again, or running again
    after a stop, changes nothing.
    """
    b, t = config.baseline_year, config.toll_year
    files = delivered.select("source_file").distinct().checkpoint()
    held = {name: _replace_parts(parts, files, f"{out_dir}/parts/{name}") for name, parts in file_parts(delivered, zone, config).items()}
    total = lambda name, keys, *sums: held[name].groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])

    write_csv(held["flagged"].drop("source_file"), f"{out_dir}/ghost_trip_audit")
    # The years' unknown locations stay apart, as in the table of border effects.
    unknown = F.when(F.col("location_id").isNull(), F.col("source_year"))
    border = held["dropoffs"].groupBy("location_id", unknown.alias("unknown_in")).agg(
        *[F.coalesce(F.sum(F.when(F.col("source_year") == y, F.col("trips"))), F.lit(0)).alias(f"count_{y}") for y in (b, t)])
    tips = total("tips", ["month"], "surcharges", "charged", "ratios", "rated")
    write_tables(
        out_dir, impact.leakage_rates(total("origins", ["pickup_loc"], "total_trips", "compliant_trips"), config),
        total("speeds", ["year", "dow", "hour"], "speeds", "timed").select("year", "dow", "hour", (F.col("speeds") / F.col("timed")).alias("avg_speed")),
        impact.border_change(border, config), total("days", ["date"], "trips"),
        tips.select("month", F.try_divide("surcharges", "charged").alias("avg_surcharge"), (F.try_divide("ratios", "rated") * 100.0).alias("avg_tip_pct")),
        weather, config)
    per_vendor = total("vendors", ["vendor_id"], "_rev", "_q_base", "_q_toll", "ghost_count").checkpoint()
    write_json_record(summary.summary_record(per_vendor, config), f"{out_dir}/impact_stats")
    return read_json_record(delivered.sparkSession, f"{out_dir}/impact_stats", SUMMARY)
