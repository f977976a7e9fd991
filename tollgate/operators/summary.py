"""The one-row summary record of the audit."""

from __future__ import annotations

from typing import Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.config import DEFAULT_CONFIG, AuditConfig
from tollgate.functions.stats import pct_change
from tollgate.operators import ghost, impact
from tollgate.operators.ghost import GHOST_AUDIT_SQL, GHOST_COUNT_SQL
from tollgate.operators.impact import QUARTER_VOLUME_CHANGE_SQL, ZONE_REVENUE_SQL
from tollgate.sources.zones import ZoneSet


def impact_summary(
    trips: DataFrame, zone: ZoneSet, config: AuditConfig = DEFAULT_CONFIG, log: Optional[DataFrame] = None
) -> DataFrame:
    """Revenue, first-quarter volumes and change, ghost count and top vendors.

    All figures come from one pass over the compared years' trips: a single
    aggregation per vendor holds the vendor's part of the zone revenue, of
    each year's first-quarter zone dropoffs and of the toll year's ghost
    trips.  The totals and the top vendors are both read from that one
    per-vendor table, which is checkpointed (one row per vendor, written to
    the session's checkpoint folder) so that the trips are scanned once;
    building the summary therefore runs that one job.  ``log`` is the toll
    year's ghost audit log when
    it has already been written; the ghost figures are then counted from it
    instead of classifying trips.
    """
    b, ty = config.baseline_year, config.toll_year
    t = impact.tag_zone(trips.filter(F.col("source_year").isin(b, ty)), zone)
    parts = _zone_figures(config)
    if log is None:
        per_vendor = ghost.with_metrics(t).groupBy("vendor_id").agg(*parts, F.count_if(_flagged(config)).alias("ghost_count"))
    else:
        counted = t.groupBy("vendor_id").agg(*parts, F.lit(0).cast("bigint").alias("ghost_count"))
        logged = ghost.vendor_counts(log).select(
            "vendor_id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in counted.schema.fields[1:4]], "ghost_count"
        )
        per_vendor = counted.unionByName(logged).groupBy("vendor_id").agg(
            F.sum("_rev").alias("_rev"),
            F.sum("_q_base").cast("bigint").alias("_q_base"),
            F.sum("_q_toll").cast("bigint").alias("_q_toll"),
            F.sum("ghost_count").cast("bigint").alias("ghost_count"),
        )
    return summary_record(per_vendor.checkpoint(), config)


def vendor_figures(trips: DataFrame, zone: ZoneSet, by: tuple[str, ...] = (), config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each vendor's part of the summary's figures, further split by the columns in ``by``.

    Parts of several files add up to those of all their trips.
    """
    t = ghost.with_metrics(impact.tag_zone(trips, zone))
    return t.groupBy(*by, "vendor_id").agg(*_zone_figures(config), F.count_if(_flagged(config)).alias("ghost_count"))


def _flagged(config: AuditConfig) -> Column:
    return (F.col("source_year") == config.toll_year) & (ghost.fraud_flag(config) != ghost.OK)


def _zone_figures(config: AuditConfig) -> list[Column]:
    year = F.col("source_year")
    in_quarter = F.col("do_in") & impact.quarter_window(year, F.col("dropoff_time"), config)
    touches_after = (year == config.toll_year) & impact.after_toll(config) & (F.col("pu_in") | F.col("do_in"))
    return [
        F.sum(F.when(touches_after, F.col("congestion_surcharge"))).alias("_rev"),
        F.count_if(in_quarter & (year == config.baseline_year)).alias("_q_base"),
        F.count_if(in_quarter & (year == config.toll_year)).alias("_q_toll"),
    ]


def summary_record(per_vendor: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """The summary record from each vendor's figures, one row per vendor."""
    totals = per_vendor.agg(
        F.coalesce(F.sum("_rev"), F.lit(0.0)).alias("revenue_2025"),
        F.coalesce(F.sum("_q_base"), F.lit(0)).cast("bigint").alias("q1_2024_vol"),
        F.coalesce(F.sum("_q_toll"), F.lit(0)).cast("bigint").alias("q1_2025_vol"),
        F.coalesce(F.sum("ghost_count"), F.lit(0)).cast("bigint").alias("ghost_count"),
    ).withColumn("q1_pct_change", pct_change(F.col("q1_2025_vol"), F.col("q1_2024_vol")))
    top = ghost.ranked(
        per_vendor.filter(F.col("ghost_count") > 0),
        config.vendor_top_k,
        F.col("ghost_count").desc(),
        F.col("vendor_id").asc_nulls_last(),
    )
    vendors = top.agg(
        F.array_sort(F.collect_list(F.struct("rank", "vendor_id", "ghost_count"))).alias("_v")
    ).select(
        F.transform("_v", lambda s: F.struct(s["vendor_id"].alias("vendor_id"), s["ghost_count"].alias("ghost_count")))
        .alias("suspicious_vendors")
    )
    return totals.crossJoin(vendors).select(
        "revenue_2025", "q1_2024_vol", "q1_2025_vol", "q1_pct_change", "ghost_count", "suspicious_vendors"
    )


_VENDORS = f"""SELECT vendor_id, count(*) AS ghost_count FROM ({GHOST_AUDIT_SQL}) a GROUP BY vendor_id
ORDER BY ghost_count DESC, vendor_id ASC NULLS LAST LIMIT 5"""

# Reference SQL: the summary record with its vendor list.
IMPACT_SUMMARY_SQL = f"""SELECT r.revenue_2025, q.q1_2024_vol, q.q1_2025_vol, q.q1_pct_change, g.ghost_count,
       COALESCE((SELECT list({{'vendor_id': vendor_id, 'ghost_count': ghost_count}} ORDER BY ghost_count DESC, vendor_id ASC NULLS LAST)
                 FROM ({_VENDORS}) v), []) AS suspicious_vendors
FROM ({ZONE_REVENUE_SQL}) r, ({QUARTER_VOLUME_CHANGE_SQL}) q, ({GHOST_COUNT_SQL}) g"""
