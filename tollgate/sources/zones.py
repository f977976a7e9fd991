"""Toll-zone membership from the zone lookup.

The lookup has one row per zone id.  When it is small (it has 265 rows) the
ids of the tolled area become a literal set, which Spark evaluates as a hash
set inside generated code and can push into Parquet scans.  A lookup larger
than the configured bound is joined instead, so no unbounded list is ever
pulled to the driver.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.config import DEFAULT_CONFIG, AuditConfig


class ZoneSet:
    """A set of zone ids that can tag trip columns with membership flags."""

    def __init__(self, ids_df: DataFrame, ids: Optional[list[int]]):
        self._ids_df = ids_df
        self.ids = ids

    @classmethod
    def from_lookup(
        cls, zones: DataFrame, config: AuditConfig = DEFAULT_CONFIG, toll_only: bool = True
    ) -> "ZoneSet":
        sel = zones.filter(F.col("in_toll_zone")) if toll_only else zones
        ids_df = sel.select(F.col("LocationID").cast("bigint").alias("zone_id")).distinct()
        bound = config.max_literal_lookup_rows
        rows = ids_df.limit(bound + 1).collect()
        ids = sorted(r[0] for r in rows if r[0] is not None) if len(rows) <= bound else None
        return cls(ids_df, ids)

    def contains(self, col: Column) -> Column:
        """True when ``col`` is one of the ids; False (never NULL) otherwise."""
        if self.ids is None:
            raise ValueError("zone set too large for a literal test; use tag()")
        return F.coalesce(col.isin(self.ids), F.lit(False))

    def tag(self, df: DataFrame, **flags: str) -> DataFrame:
        """Add boolean columns: ``tag(df, pu_in="pickup_loc")`` flags pickup_loc."""
        if self.ids is not None:
            return df.withColumns({out: self.contains(F.col(c)) for out, c in flags.items()})
        for out, c in flags.items():
            ids = self._ids_df.select(F.col("zone_id").alias(c), F.lit(True).alias(out))
            df = df.join(ids, on=c, how="left").withColumn(out, F.coalesce(F.col(out), F.lit(False)))
        return df


def toll_zone(zones: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> ZoneSet:
    """The tolled area: zones whose ``in_toll_zone`` is true."""
    return ZoneSet.from_lookup(zones, config, toll_only=True)


def known_zones(zones: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> ZoneSet:
    """Every zone id of the lookup."""
    return ZoneSet.from_lookup(zones, config, toll_only=False)
