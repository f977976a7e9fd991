"""Replace an imputed month in the trip store by its real file, and restate the year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.config import DEFAULT_CONFIG, AuditConfig
from tollgate.operators import ghost
from tollgate.operators.impact import after_toll, tag_zone
from tollgate.plans.store import load_files, read_store
from tollgate.sinks.files import write_parquet_if_absent
from tollgate.sources.zones import ZoneSet

FIGURES = ("trips", "revenue", "ghosts")


def fleet_figures(trips: DataFrame, zone: ZoneSet, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per fleet: trips filed under the toll year, their surcharge revenue in the zone, and how many are flagged."""
    t = tag_zone(ghost.classify(trips.where(F.col("source_year") == config.toll_year), config), zone)
    paid = after_toll(config) & (F.col("pu_in") | F.col("do_in"))
    return t.groupBy("taxi_type").agg(
        F.count(F.lit(1)).alias("trips"), F.sum(F.when(paid, F.col("congestion_surcharge")).otherwise(0.0)).alias("revenue"),
        F.count_if(F.col("fraud_flag") != ghost.OK).alias("ghosts"))


def restate_year(store: str, report: str, delivered: DataFrame, zone: ZoneSet, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Load the delivered files into the store and return each fleet's figures before and after.

    A delivered file takes the place of all rows stored for it, imputed or
    delivered earlier; a fleet without one keeps its imputed rows.  The figures
    from before are written to ``report`` once and then kept, so that another
    delivery of the same files, or a run after a stop, leaves store and report
    as they are.
    """
    spark = delivered.sparkSession
    write_parquet_if_absent(fleet_figures(read_store(spark, store), zone, config), report)
    load_files(delivered, store)
    before = spark.read.schema("taxi_type string, trips long, revenue double, ghosts long").parquet(report)
    rows = spark.createDataFrame([(f,) for f in config.fleets], "taxi_type string")
    rows = rows.join(delivered.groupBy("taxi_type").agg(F.count(F.lit(1)).alias("delivered_rows")), "taxi_type", "left")
    for figures, when in ((before, "before"), (fleet_figures(read_store(spark, store), zone, config), "after")):
        rows = rows.join(figures.withColumnsRenamed({c: f"{c}_{when}" for c in FIGURES}), "taxi_type", "left")
    figures = [f"{c}_{when}" for c in FIGURES for when in ("before", "after")]
    return rows.na.fill(0).select("taxi_type", "delivered_rows", *figures)
