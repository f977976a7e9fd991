"""Load the audit's raw tables and bring trips into the canonical schema.

Raw trip tables keep each fleet's own column names; ``canonical`` renames,
tags and casts them into one schema shared by every analysis.  Filing-year
filters are applied to the raw ``source_file`` column as prefix tests, which
Spark pushes into the Parquet scan as row-group filters.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Iterable, Optional

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.functions.timefn import filing_year
from tollgate.operators.oracle_sql import canonical_trips_sql
from tollgate.sources import schemas as S


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw_trips(spark: SparkSession, path: str, fleet: str) -> DataFrame:
    """One fleet's raw trip records, read with the declared raw schema."""
    return spark.read.schema(S.RAW_SCHEMAS[fleet]).parquet(path)


def filed_in(raw: DataFrame, years: Optional[Iterable[int]]) -> DataFrame:
    """Keep raw rows whose file sits in one of ``years`` (all rows if None)."""
    if years is None:
        return raw
    cond: Optional[Column] = None
    for y in sorted(set(years)):
        c = F.col("source_file").startswith(f"{y}/")
        cond = c if cond is None else (cond | c)
    return raw.filter(cond)


def canonical_names(fleet: str) -> dict[str, str]:
    """Fleet-specific raw column names and the canonical names they map to."""
    p = S.TIME_PREFIX[fleet]
    return {
        "VendorID": "vendor_id",
        f"{p}_pickup_datetime": "pickup_time",
        f"{p}_dropoff_datetime": "dropoff_time",
        "PULocationID": "pickup_loc",
        "DOLocationID": "dropoff_loc",
        "fare_amount": "fare",
    }


def rename_canonical(raw: DataFrame, fleet: str) -> DataFrame:
    """Rename the fleet-specific columns to canonical names, skipping absent ones.

    Every other column is kept under its delivered name.
    """
    present = set(raw.columns)
    return raw.withColumnsRenamed({a: b for a, b in canonical_names(fleet).items() if a in present})


def with_default_surcharge(df: DataFrame) -> DataFrame:
    """``congestion_surcharge`` as a double that is 0.0 when absent or NULL."""
    if "congestion_surcharge" in set(df.columns):
        value = F.coalesce(F.col("congestion_surcharge").cast("double"), F.lit(0.0))
    else:
        value = F.lit(0.0)
    return df.withColumn("congestion_surcharge", value)


def cast_canonical(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Keep the canonical trip columns of a renamed frame, cast to their types.

    Casts are strict under ANSI mode: a value that does not fit fails the job
    instead of silently becoming NULL.  Raw columns named in ``keep`` follow
    unchanged.
    """
    return df.select(
        F.col("vendor_id").cast("bigint").alias("vendor_id"),
        F.col("pickup_time").cast("timestamp_ntz").alias("pickup_time"),
        F.col("dropoff_time").cast("timestamp_ntz").alias("dropoff_time"),
        F.col("pickup_loc").cast("bigint").alias("pickup_loc"),
        F.col("dropoff_loc").cast("bigint").alias("dropoff_loc"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        F.col("fare").cast("double").alias("fare"),
        F.col("total_amount").cast("double").alias("total_amount"),
        F.col("congestion_surcharge").cast("double").alias("congestion_surcharge"),
        F.col("source_file"),
        *[F.col(c) for c in keep],
    )


def canonical(raw: DataFrame, fleet: str, keep: Iterable[str] = ()) -> DataFrame:
    """Raw rows of one fleet in the canonical trip schema.

    Columns are taken by name (``rename_canonical``); a missing surcharge
    column or a NULL surcharge becomes 0.0 (``with_default_surcharge``);
    every other value is kept as delivered, cast to its canonical type
    (``cast_canonical``).  The filing year and fleet tag come first; raw
    columns named in ``keep`` come after ``source_file``.
    """
    trips = cast_canonical(with_default_surcharge(rename_canonical(raw, fleet)), keep)
    return trips.select(
        filing_year(F.col("source_file")).alias("source_year"),
        F.lit(fleet).alias("taxi_type"),
        *trips.columns,
        F.lit(False).alias("is_imputed"),
    )


@dataclass
class TripTables:
    """The raw inputs of one audit, as lazily read DataFrames."""

    yellow: DataFrame
    green: DataFrame
    zones: DataFrame
    files: DataFrame
    weather: DataFrame
    # Canonical rows added to the delivered ones, e.g. an imputed month.
    extra: Optional[DataFrame] = None

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "TripTables":
        return cls(
            yellow=read_raw_trips(spark, table_path(root, "yellow_trips"), "yellow"),
            green=read_raw_trips(spark, table_path(root, "green_trips"), "green"),
            zones=spark.read.schema(S.ZONES).parquet(table_path(root, "taxi_zones")),
            files=spark.read.schema(S.TRIP_FILES).parquet(table_path(root, "trip_files")),
            weather=spark.read.schema(S.WEATHER_RESPONSES).parquet(
                table_path(root, "weather_responses")
            ),
        )

    def without_repeats(self) -> "TripTables":
        """The same tables with one row for each set of raw trip records that agree in every column."""
        return replace(self, yellow=self.yellow.distinct(), green=self.green.distinct())

    def raw(self, fleet: str) -> DataFrame:
        return self.yellow if fleet == "yellow" else self.green

    def trips(
        self,
        years: Optional[Iterable[int]] = None,
        fleets: Iterable[str] = ("yellow", "green"),
        keep: Iterable[str] = (),
    ) -> DataFrame:
        """Canonical trips of the given fleets filed in ``years`` (None = all).

        ``keep`` names raw columns both fleets have, carried along unchanged;
        added rows that lack one (an imputed month) hold NULL there.
        """
        years = None if years is None else sorted(set(years))
        fleets, keep = list(fleets), list(keep)
        out: Optional[DataFrame] = None
        for fleet in fleets:
            df = canonical(filed_in(self.raw(fleet), years), fleet, keep)
            out = df if out is None else out.unionByName(df)
        if self.extra is not None:
            extra = self.extra.filter(F.col("taxi_type").isin(fleets))
            if years is not None:
                extra = extra.filter(F.col("source_year").isin(years))
            types = dict((f.name, f.dataType) for f in out.schema.fields)
            cols = [F.col(c) if c in extra.columns else F.lit(None).cast(types[c]).alias(c) for c in out.columns]
            out = out.unionByName(extra.select(*cols))
        return out


# Reference SQL: yellow records filed under 2025, every raw column by name.
SCAN_PARQUET_BY_NAME_SQL = "SELECT * FROM yellow_trips WHERE source_file LIKE '2025/%'"

_RENAMED = {
    "yellow": """'yellow' AS taxi_type, * RENAME (VendorID AS vendor_id, tpep_pickup_datetime AS pickup_time,
       tpep_dropoff_datetime AS dropoff_time, PULocationID AS pickup_loc, DOLocationID AS dropoff_loc,
       fare_amount AS fare)""",
    "green": """'green' AS taxi_type, * RENAME (VendorID AS vendor_id, lpep_pickup_datetime AS pickup_time,
       lpep_dropoff_datetime AS dropoff_time, PULocationID AS pickup_loc, DOLocationID AS dropoff_loc,
       fare_amount AS fare)""",
}

# Reference SQL: both fleets' raw records under canonical names, stacked by name.
RENAME_COLUMNS_SQL = (
    f"SELECT {_RENAMED['yellow']} FROM yellow_trips\nUNION ALL BY NAME\nSELECT {_RENAMED['green']} FROM green_trips"
)

# Reference SQL: the renamed records with a NULL surcharge read as 0.0.
DEFAULT_SURCHARGE_SQL = f"""SELECT * REPLACE (COALESCE(CAST(congestion_surcharge AS DOUBLE), 0.0) AS congestion_surcharge)
FROM ({RENAME_COLUMNS_SQL}) r"""

# Reference SQL: every trip in canonical form with its filing year and fleet.
CAST_CANONICAL_SQL = canonical_trips_sql()

# Reference SQL: both fleets' 2025 filings in canonical form, tagged by fleet.
UNIFY_FLEETS_SQL = f"""SELECT vendor_id, taxi_type, pickup_time, dropoff_time, pickup_loc, dropoff_loc,
       trip_distance, fare, total_amount, congestion_surcharge
FROM ({canonical_trips_sql("source_file LIKE '2025/%'")}) t"""
