"""Toll impact: surcharge revenue, leakage, first-quarter volume and border shifts.

Zone tests come in three forms: a trip *touches* the zone when either end is
inside, *enters* it when the pickup is known and outside while the dropoff is
inside, and *ends in* it when the dropoff is inside.  NULL locations are never
inside the zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgate.config import DEFAULT_CONFIG, AuditConfig
from tollgate.functions.stats import pct_change, ratio
from tollgate.functions.timefn import ntz
from tollgate.operators.ghost import ranked
from tollgate.operators.oracle_sql import TOLL_ZONE_SQL, canonical_trips_sql
from tollgate.sources.zones import ZoneSet


def tag_zone(trips: DataFrame, zone: ZoneSet) -> DataFrame:
    """Add ``pu_in`` / ``do_in`` membership flags and the ``enters`` flag."""
    t = zone.tag(trips, pu_in="pickup_loc", do_in="dropoff_loc")
    return t.withColumn(
        "enters", F.col("pickup_loc").isNotNull() & ~F.col("pu_in") & F.col("do_in")
    )


def after_toll(config: AuditConfig = DEFAULT_CONFIG):
    return F.col("pickup_time") >= ntz(config.toll_start)


def zone_revenue(trips: DataFrame, zone: ZoneSet, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Surcharge sum of toll-year trips touching the zone from the toll start on."""
    t = tag_zone(trips.filter(F.col("source_year") == config.toll_year), zone)
    t = t.filter(after_toll(config) & (F.col("pu_in") | F.col("do_in")))
    return t.agg(F.coalesce(F.sum("congestion_surcharge"), F.lit(0.0)).alias("revenue_2025"))


def entering_after_toll(trips: DataFrame, zone: ZoneSet, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    t = tag_zone(trips.filter(F.col("source_year") == config.toll_year), zone)
    return t.filter(after_toll(config) & F.col("enters"))


def leakage_by_origin(trips: DataFrame, zone: ZoneSet, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per outside origin with more than the minimum trips: surcharge compliance.

    Zero, NULL and negative surcharges do not comply.
    """
    return leakage_rates(origin_counts(entering_after_toll(trips, zone, config)), config)


def origin_counts(entering: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Trips per origin and how many of them paid, further split by the columns in ``by``."""
    return entering.groupBy(*by, "pickup_loc").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.count_if(F.col("congestion_surcharge") > 0).alias("compliant_trips"),
    )


def leakage_rates(agg: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """The rates of origins with more than the minimum trips."""
    agg = agg.filter(F.col("total_trips") > config.leakage_min_trips)
    rate = F.col("compliant_trips").cast("double") / F.col("total_trips").cast("double")
    return agg.withColumn("compliance_rate", rate).withColumn(
        "leakage_rate", F.lit(1.0) - F.col("compliance_rate")
    )


# Payment type codes of the trip records, as the public data dictionary names them.
PAYMENT_LABELS = {
    0: "Flex Fare trip",
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}


def leakage_by_payment_type(trips: DataFrame, zone: ZoneSet, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Surcharge compliance of zone-entering trips per fleet and payment type.

    ``trips`` must carry the raw ``payment_type``.  Cash trips are settled
    without the meter's card flow, so a surcharge left off shows here first.
    Every payment type is reported, however few its trips; an unlisted code
    has a NULL label.
    """
    t = entering_after_toll(trips, zone, config)
    agg = t.groupBy("taxi_type", "payment_type").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.count_if(F.col("congestion_surcharge") > 0).alias("compliant_trips"),
        F.avg("congestion_surcharge").alias("avg_surcharge"),
    )
    labels = F.create_map(*[x for k, v in PAYMENT_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return agg.select(
        "taxi_type",
        "payment_type",
        labels[F.col("payment_type")].alias("payment_label"),
        "total_trips",
        "compliant_trips",
        "avg_surcharge",
        (F.lit(1.0) - ratio(F.col("compliant_trips"), F.col("total_trips"))).alias("leakage_rate"),
    )


def airport_fee_compliance(trips: DataFrame, zones: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per compared filing year and pickup month: airport pickups and the share charged the airport fee.

    ``trips`` must carry the raw ``Airport_fee`` (yellow records have it).
    Airport zones are those whose service zone is "Airports" in the lookup.
    A zero, negative or NULL fee counts as not charged, as the surcharge does
    in the leakage figures.
    """
    years = (config.baseline_year, config.toll_year)
    airports = ZoneSet.from_lookup(zones.filter(F.col("service_zone") == "Airports"), config, toll_only=False)
    t = airports.tag(trips.filter(F.col("source_year").isin(*years)), at_airport="pickup_loc")
    agg = t.filter(F.col("at_airport")).groupBy(
        F.col("source_year").alias("year"), F.month("pickup_time").cast("int").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("airport_pickups"),
        F.count_if(F.col("Airport_fee") > 0).alias("charged"),
        F.count_if(after_toll(config)).alias("after_toll_pickups"),
    )
    return agg.withColumn("charge_rate", ratio(F.col("charged"), F.col("airport_pickups")))


def top_leakage(leakage: DataFrame, config: AuditConfig = DEFAULT_CONFIG, k: int | None = None) -> DataFrame:
    k = config.leakage_top_k if k is None else k
    return ranked(leakage, k, F.col("leakage_rate").desc(), F.col("pickup_loc").asc()).select(
        "rank", "pickup_loc", "total_trips", "compliant_trips", "compliance_rate", "leakage_rate"
    )


def overall_leakage(trips: DataFrame, zone: ZoneSet, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Leakage of all zone-entering trips after the toll, per fleet and overall."""
    t = entering_after_toll(trips, zone, config)
    per = t.groupBy("taxi_type").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.count_if(F.col("congestion_surcharge") > 0).alias("compliant_trips"),
    )
    fleets = trips.sparkSession.createDataFrame([(f,) for f in config.fleets], "taxi_type string")
    per = fleets.join(per, "taxi_type", "left").fillna(0, ["total_trips", "compliant_trips"])
    both = per.agg(
        F.lit("all").alias("taxi_type"),
        F.sum("total_trips").cast("bigint").alias("total_trips"),
        F.sum("compliant_trips").cast("bigint").alias("compliant_trips"),
    )
    out = per.unionByName(both)
    return out.withColumn(
        "leakage_rate", F.lit(1.0) - ratio(F.col("compliant_trips"), F.col("total_trips"))
    )


def quarter_window(year_col, ts, config: AuditConfig = DEFAULT_CONFIG):
    """``ts`` within [Y-01-01, Y-(last quarter month + 1)-01) of the row's year."""
    start = F.make_timestamp_ntz(year_col, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    end = F.make_timestamp_ntz(
        year_col, F.lit(max(config.quarter_months) + 1), F.lit(1), F.lit(0), F.lit(0), F.lit(0)
    )
    return (ts >= start) & (ts < end)


def quarter_zone_volume(trips: DataFrame, zone: ZoneSet, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """First-quarter zone dropoffs per compared year, both years always present.

    Counted in one pass with conditional aggregates, then unpivoted.
    """
    years = (config.baseline_year, config.toll_year)
    t = zone.tag(trips.filter(F.col("source_year").isin(*years)), do_in="dropoff_loc")
    hit = F.col("do_in") & quarter_window(F.col("source_year"), F.col("dropoff_time"), config)
    counts = t.agg(
        *[F.count_if(hit & (F.col("source_year") == y)).alias(f"y{y}") for y in years]
    )
    stack = ", ".join(f"{y}, y{y}" for y in years)
    return counts.selectExpr(f"stack({len(years)}, {stack}) AS (year, trips)").select(
        F.col("year").cast("int"), F.col("trips").cast("bigint")
    )


def quarter_volume_change(volume: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    b, t = config.baseline_year, config.toll_year
    one = volume.agg(
        F.coalesce(F.sum(F.when(F.col("year") == b, F.col("trips"))), F.lit(0)).cast("bigint").alias(f"q1_{b}_vol"),
        F.coalesce(F.sum(F.when(F.col("year") == t, F.col("trips"))), F.lit(0)).cast("bigint").alias(f"q1_{t}_vol"),
    )
    return one.withColumn("q1_pct_change", pct_change(F.col(f"q1_{t}_vol"), F.col(f"q1_{b}_vol")))


def dropoffs_by_location(trips: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Yellow dropoffs per (year, location) with dropoff month in the quarter.

    The month test ignores the calendar year, so a misdated dropoff filed under
    a compared year still counts there.
    """
    years = (config.baseline_year, config.toll_year)
    t = trips.filter(
        (F.col("taxi_type") == "yellow")
        & F.col("source_year").isin(*years)
        & F.month("dropoff_time").isin(*config.quarter_months)
    )
    return t.groupBy(F.col("source_year").alias("year"), F.col("dropoff_loc").alias("location_id")).agg(
        F.count(F.lit(1)).alias("trips")
    )


def border_effect(trips: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per location: baseline and toll-year quarter dropoffs, change and percent.

    Locations are matched by equality, so a NULL location never matches and
    each year's NULL group stays its own row.  This is computed in one
    aggregation: the grouping key carries the year only for the NULL location.
    """
    b, t = config.baseline_year, config.toll_year
    years = (b, t)
    rows = trips.filter(
        (F.col("taxi_type") == "yellow")
        & F.col("source_year").isin(*years)
        & F.month("dropoff_time").isin(*config.quarter_months)
    )
    null_year = F.when(F.col("dropoff_loc").isNull(), F.col("source_year"))
    agg = rows.groupBy(F.col("dropoff_loc").alias("location_id"), null_year.alias("_null_year")).agg(
        F.count_if(F.col("source_year") == b).alias(f"count_{b}"),
        F.count_if(F.col("source_year") == t).alias(f"count_{t}"),
    )
    return border_change(agg, config)


def border_change(agg: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Both years' dropoffs per location with their difference and percent change."""
    b, t = config.baseline_year, config.toll_year
    diff = F.col(f"count_{t}") - F.col(f"count_{b}")
    return agg.select(
        "location_id",
        f"count_{b}",
        f"count_{t}",
        diff.alias("diff"),
        F.when(F.col(f"count_{b}") == 0, F.lit(0.0))
        .otherwise(diff.cast("double") * F.lit(100.0) / F.col(f"count_{b}").cast("double"))
        .alias("pct_change"),
    )


def top_border_movers(border: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    b, t = config.baseline_year, config.toll_year
    busy = border.filter(F.col(f"count_{b}") > config.border_min_baseline)
    return ranked(
        busy, config.border_top_k, F.col("pct_change").desc(), F.col("location_id").asc_nulls_last()
    ).select("rank", "location_id", f"count_{b}", f"count_{t}", "pct_change")


def monthly_zone_revenue(trips: DataFrame, zone: ZoneSet, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    t = tag_zone(trips.filter(F.col("source_year") == config.toll_year), zone)
    t = t.filter(after_toll(config) & (F.col("pu_in") | F.col("do_in")))
    return t.groupBy(
        "taxi_type",
        F.year("pickup_time").cast("int").alias("year"),
        F.month("pickup_time").cast("int").alias("month"),
    ).agg(F.count(F.lit(1)).alias("trips"), F.sum("congestion_surcharge").alias("revenue"))


def daily_zone_entries(trips: DataFrame, zone: ZoneSet, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    years = (config.baseline_year, config.toll_year)
    t = tag_zone(trips.filter(F.col("source_year").isin(*years)), zone)
    return t.groupBy(F.to_date("pickup_time").alias("date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("do_in")).alias("ends_in_zone"),
        F.count_if(F.col("enters")).alias("enters_zone"),
    )


def zone_flags(trips: DataFrame, zone: ZoneSet) -> DataFrame:
    """The three zone tests as boolean columns, never NULL.

    ``touches_zone``: either end inside; ``enters_zone``: a known pickup
    outside and the dropoff inside; ``ends_in_zone``: the dropoff inside.  A
    filter on one of them is the corresponding zone filter of the audit.
    """
    t = tag_zone(trips, zone)
    return t.withColumns(
        {
            "touches_zone": F.col("pu_in") | F.col("do_in"),
            "enters_zone": F.col("enters"),
            "ends_in_zone": F.col("do_in"),
        }
    ).drop("pu_in", "do_in", "enters")


def period_flags(trips: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """The three period tests as boolean columns (NULL when the time is NULL).

    ``after_toll_start``: pickup on or after the toll start;
    ``dropoff_in_quarter``: dropoff in the half-open first quarter of the
    trip's filing year; ``pickup_month_in_quarter``: pickup month among the
    quarter's months, whatever the year.
    """
    return trips.withColumns(
        {
            "after_toll_start": after_toll(config),
            "dropoff_in_quarter": quarter_window(F.col("source_year"), F.col("dropoff_time"), config),
            "pickup_month_in_quarter": F.month("pickup_time").isin(*config.quarter_months),
        }
    )


def zone_entry_hours(trips: DataFrame, zone: ZoneSet, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Zone-entering trips per compared year, day type and pickup hour.

    ``share`` is the hour's part of its year's entering trips, so the two
    years' profiles can be laid over each other to see whether entries moved
    to other hours once the toll began.  The share's window runs over the
    aggregated rows (at most 2 x 24 per year plus unknown times), never over
    trips.
    """
    years = (config.baseline_year, config.toll_year)
    t = tag_zone(trips.filter(F.col("source_year").isin(*years)), zone).filter(F.col("enters"))
    dow = F.dayofweek("pickup_time")
    day_type = F.when(dow.isin(1, 7), F.lit("weekend")).when(dow.isNotNull(), F.lit("weekday"))
    agg = t.groupBy(
        F.col("source_year").alias("year"), day_type.alias("day_type"), F.hour("pickup_time").cast("int").alias("hour")
    ).agg(F.count(F.lit(1)).alias("trips"))
    total = F.sum("trips").over(Window.partitionBy("year"))
    return agg.withColumn("share", F.col("trips").cast("double") / total.cast("double"))


def entry_distance_quantiles(
    trips: DataFrame, zone: ZoneSet, config: AuditConfig = DEFAULT_CONFIG, accuracy: int = 10_000
) -> DataFrame:
    """Distance profile of zone-entering trips per compared year and fleet.

    Quartiles and the 90th percentile of ``trip_distance`` (approximate: a
    bounded sketch per group, rank error within 1/accuracy of the group
    size), and the exact share of entries shorter than one mile, to see
    whether short trips into the zone fell away once the toll began.  Trips
    with a NULL distance count in ``trips`` but in neither figure.
    """
    years = (config.baseline_year, config.toll_year)
    t = tag_zone(trips.filter(F.col("source_year").isin(*years)), zone).filter(F.col("enters"))
    d = F.col("trip_distance")
    q = F.percentile_approx(d, [0.25, 0.5, 0.75, 0.9], accuracy)
    agg = t.groupBy(F.col("source_year").alias("year"), "taxi_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(d).alias("with_distance"),
        F.count_if(d < 1.0).alias("_short"),
        q.alias("_q"),
    )
    return agg.select(
        "year",
        "taxi_type",
        "trips",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
        F.col("_q")[3].alias("p90"),
        ratio(F.col("_short"), F.col("with_distance")).alias("short_share"),
    )


def zone_trip_classes(trips: DataFrame, zone: ZoneSet, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    t = zone.tag(trips, pu_in="pickup_loc", do_in="dropoff_loc")
    cls = (
        F.when(F.col("pickup_loc").isNull() | F.col("dropoff_loc").isNull(), F.lit("unknown"))
        .when(~F.col("pu_in") & F.col("do_in"), F.lit("enters"))
        .when(F.col("pu_in") & F.col("do_in"), F.lit("within"))
        .when(F.col("pu_in") & ~F.col("do_in"), F.lit("leaves"))
        .otherwise(F.lit("outside"))
    )
    return t.groupBy(
        "source_year", "taxi_type", F.month("pickup_time").cast("int").alias("month"), cls.alias("zone_class")
    ).agg(F.count(F.lit(1)).alias("trips"), F.count_if(after_toll(config)).alias("after_toll_trips"))


_T25 = canonical_trips_sql("source_file LIKE '2025/%'")
_T2425 = canonical_trips_sql("source_file LIKE '2024/%' OR source_file LIKE '2025/%'")
_ALL = canonical_trips_sql()
_Z = f"({TOLL_ZONE_SQL})"

# Reference SQL: surcharge revenue of zone-touching trips after the toll start.
ZONE_REVENUE_SQL = f"""SELECT COALESCE(sum(congestion_surcharge), 0.0) AS revenue_2025 FROM ({_T25}) t
WHERE pickup_time >= TIMESTAMP '2025-01-05 00:00:00'
  AND (pickup_loc IN {_Z} OR dropoff_loc IN {_Z})"""

_ENTERING = f"""SELECT * FROM ({_T25}) t
WHERE pickup_time >= TIMESTAMP '2025-01-05 00:00:00' AND pickup_loc IS NOT NULL
  AND pickup_loc NOT IN {_Z} AND dropoff_loc IN {_Z}"""

# Reference SQL: surcharge compliance per busy outside origin.
LEAKAGE_BY_ORIGIN_SQL = f"""SELECT pickup_loc, count(*) AS total_trips,
       count(*) FILTER (WHERE congestion_surcharge > 0) AS compliant_trips,
       CAST(count(*) FILTER (WHERE congestion_surcharge > 0) AS DOUBLE) / count(*) AS compliance_rate,
       1.0 - CAST(count(*) FILTER (WHERE congestion_surcharge > 0) AS DOUBLE) / count(*) AS leakage_rate
FROM ({_ENTERING}) e GROUP BY pickup_loc HAVING count(*) > 100"""

TOP_LEAKAGE_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY leakage_rate DESC, pickup_loc) AS INTEGER) AS rank, *
FROM ({LEAKAGE_BY_ORIGIN_SQL}) l ORDER BY rank LIMIT 20"""

OVERALL_LEAKAGE_SQL = f"""WITH f AS (SELECT * FROM (VALUES ('yellow'), ('green')) v(taxi_type)),
per AS (SELECT f.taxi_type, count(e.taxi_type) AS total_trips,
               count(*) FILTER (WHERE e.congestion_surcharge > 0) AS compliant_trips
        FROM f LEFT JOIN ({_ENTERING}) e ON e.taxi_type = f.taxi_type GROUP BY f.taxi_type),
u AS (SELECT * FROM per UNION ALL SELECT 'all', sum(total_trips), sum(compliant_trips) FROM per)
SELECT taxi_type, CAST(total_trips AS BIGINT) AS total_trips, CAST(compliant_trips AS BIGINT) AS compliant_trips,
       CASE WHEN total_trips = 0 THEN NULL ELSE 1.0 - CAST(compliant_trips AS DOUBLE) / total_trips END AS leakage_rate
FROM u"""

# Reference SQL: first-quarter dropoffs in the zone per compared year.
QUARTER_ZONE_VOLUME_SQL = f"""SELECT y.year, count(t.source_year) AS trips
FROM (VALUES (2024), (2025)) y(year)
LEFT JOIN ({_T2425}) t ON t.source_year = y.year
     AND t.dropoff_time >= make_timestamp(y.year, 1, 1, 0, 0, 0)
     AND t.dropoff_time < make_timestamp(y.year, 4, 1, 0, 0, 0)
     AND t.dropoff_loc IN {_Z}
GROUP BY y.year"""

QUARTER_VOLUME_CHANGE_SQL = f"""WITH v AS ({QUARTER_ZONE_VOLUME_SQL})
SELECT CAST(sum(trips) FILTER (WHERE year = 2024) AS BIGINT) AS q1_2024_vol,
       CAST(sum(trips) FILTER (WHERE year = 2025) AS BIGINT) AS q1_2025_vol,
       CASE WHEN sum(trips) FILTER (WHERE year = 2024) = 0 THEN 0.0
            ELSE (sum(trips) FILTER (WHERE year = 2025) - sum(trips) FILTER (WHERE year = 2024)) * 100.0
                 / sum(trips) FILTER (WHERE year = 2024) END AS q1_pct_change
FROM v"""

DROPOFFS_BY_LOCATION_SQL = f"""SELECT source_year AS year, dropoff_loc AS location_id, count(*) AS trips
FROM ({_T2425}) t WHERE taxi_type = 'yellow' AND month(dropoff_time) IN (1, 2, 3) GROUP BY ALL"""

# Reference SQL: full outer join of the two years' location counts.
BORDER_EFFECT_SQL = f"""WITH d AS ({DROPOFFS_BY_LOCATION_SQL}),
a AS (SELECT location_id, trips FROM d WHERE year = 2024),
b AS (SELECT location_id, trips FROM d WHERE year = 2025)
SELECT COALESCE(a.location_id, b.location_id) AS location_id,
       COALESCE(a.trips, 0) AS count_2024, COALESCE(b.trips, 0) AS count_2025,
       COALESCE(b.trips, 0) - COALESCE(a.trips, 0) AS diff,
       CASE WHEN COALESCE(a.trips, 0) = 0 THEN 0.0
            ELSE (COALESCE(b.trips, 0) - COALESCE(a.trips, 0)) * 100.0 / a.trips END AS pct_change
FROM a FULL OUTER JOIN b ON a.location_id = b.location_id"""

TOP_BORDER_MOVERS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY pct_change DESC, location_id ASC NULLS LAST) AS INTEGER) AS rank,
       location_id, count_2024, count_2025, pct_change
FROM ({BORDER_EFFECT_SQL}) b WHERE count_2024 > 100 ORDER BY rank LIMIT 15"""

MONTHLY_ZONE_REVENUE_SQL = f"""SELECT taxi_type, CAST(year(pickup_time) AS INTEGER) AS year, CAST(month(pickup_time) AS INTEGER) AS month,
       count(*) AS trips, sum(congestion_surcharge) AS revenue
FROM ({_T25}) t WHERE pickup_time >= TIMESTAMP '2025-01-05 00:00:00'
  AND (pickup_loc IN {_Z} OR dropoff_loc IN {_Z}) GROUP BY ALL"""

DAILY_ZONE_ENTRIES_SQL = f"""SELECT CAST(pickup_time AS DATE) AS date, count(*) AS trips,
       count(*) FILTER (WHERE dropoff_loc IN {_Z}) AS ends_in_zone,
       count(*) FILTER (WHERE dropoff_loc IN {_Z} AND pickup_loc IS NOT NULL AND pickup_loc NOT IN {_Z}) AS enters_zone
FROM ({_T2425}) t GROUP BY ALL"""

ZONE_TRIP_CLASSES_SQL = f"""SELECT source_year, taxi_type, CAST(month(pickup_time) AS INTEGER) AS month,
       CASE WHEN pickup_loc IS NULL OR dropoff_loc IS NULL THEN 'unknown'
            WHEN pickup_loc NOT IN {_Z} AND dropoff_loc IN {_Z} THEN 'enters'
            WHEN pickup_loc IN {_Z} AND dropoff_loc IN {_Z} THEN 'within'
            WHEN pickup_loc IN {_Z} THEN 'leaves' ELSE 'outside' END AS zone_class,
       count(*) AS trips,
       count(*) FILTER (WHERE pickup_time >= TIMESTAMP '2025-01-05 00:00:00') AS after_toll_trips
FROM ({_ALL}) t GROUP BY ALL"""

_FLAG_COLUMNS = "source_year, taxi_type, vendor_id, pickup_time, dropoff_time, pickup_loc, dropoff_loc"

# Reference SQL: 2025 trips with the three zone tests.
ZONE_FILTER_SQL = f"""SELECT {_FLAG_COLUMNS},
       COALESCE(pickup_loc IN {_Z}, FALSE) OR COALESCE(dropoff_loc IN {_Z}, FALSE) AS touches_zone,
       pickup_loc IS NOT NULL AND NOT COALESCE(pickup_loc IN {_Z}, FALSE) AND COALESCE(dropoff_loc IN {_Z}, FALSE) AS enters_zone,
       COALESCE(dropoff_loc IN {_Z}, FALSE) AS ends_in_zone
FROM ({_T25}) t"""

# Reference SQL: 2024 and 2025 trips with the three period tests.
PERIOD_FILTER_SQL = f"""SELECT {_FLAG_COLUMNS},
       pickup_time >= TIMESTAMP '2025-01-05 00:00:00' AS after_toll_start,
       dropoff_time >= make_timestamp(source_year, 1, 1, 0, 0, 0)
           AND dropoff_time < make_timestamp(source_year, 4, 1, 0, 0, 0) AS dropoff_in_quarter,
       month(pickup_time) IN (1, 2, 3) AS pickup_month_in_quarter
FROM ({_T2425}) t"""

_T25_PAY = canonical_trips_sql("source_file LIKE '2025/%'", keep=("payment_type",))

# Reference SQL: compliance of zone-entering trips per fleet and payment type.
LEAKAGE_BY_PAYMENT_TYPE_SQL = f"""SELECT taxi_type, payment_type,
       CASE payment_type WHEN 0 THEN 'Flex Fare trip' WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash'
            WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' END AS payment_label,
       count(*) AS total_trips, count(*) FILTER (WHERE congestion_surcharge > 0) AS compliant_trips,
       avg(congestion_surcharge) AS avg_surcharge,
       1.0 - CAST(count(*) FILTER (WHERE congestion_surcharge > 0) AS DOUBLE) / count(*) AS leakage_rate
FROM ({_T25_PAY}) t
WHERE pickup_time >= TIMESTAMP '2025-01-05 00:00:00' AND pickup_loc IS NOT NULL
  AND pickup_loc NOT IN {_Z} AND dropoff_loc IN {_Z}
GROUP BY ALL"""

# Reference SQL: zone-entering trips per year, day type and pickup hour, with shares.
ZONE_ENTRY_HOURS_SQL = f"""WITH e AS (
  SELECT source_year AS year,
         CASE WHEN dayofweek(pickup_time) IN (0, 6) THEN 'weekend' WHEN pickup_time IS NOT NULL THEN 'weekday' END AS day_type,
         CAST(hour(pickup_time) AS INTEGER) AS hour
  FROM ({_T2425}) t
  WHERE pickup_loc IS NOT NULL AND pickup_loc NOT IN {_Z} AND dropoff_loc IN {_Z}),
g AS (SELECT year, day_type, hour, count(*) AS trips FROM e GROUP BY ALL)
SELECT year, day_type, hour, trips, CAST(trips AS DOUBLE) / sum(trips) OVER (PARTITION BY year) AS share FROM g"""

_AIRPORTS = "(SELECT CAST(LocationID AS BIGINT) FROM taxi_zones WHERE service_zone = 'Airports')"

# Reference SQL: yellow airport pickups per year and month and the share charged the fee.
AIRPORT_FEE_COMPLIANCE_SQL = f"""SELECT source_year AS year, CAST(month(pickup_time) AS INTEGER) AS month,
       count(*) AS airport_pickups, count(*) FILTER (WHERE Airport_fee > 0) AS charged,
       count(*) FILTER (WHERE pickup_time >= TIMESTAMP '2025-01-05 00:00:00') AS after_toll_pickups,
       CAST(count(*) FILTER (WHERE Airport_fee > 0) AS DOUBLE) / count(*) AS charge_rate
FROM (SELECT CAST(split_part(source_file, '/', 1) AS INTEGER) AS source_year, tpep_pickup_datetime AS pickup_time,
             CAST(PULocationID AS BIGINT) AS pickup_loc, Airport_fee
      FROM yellow_trips WHERE source_file LIKE '2024/%' OR source_file LIKE '2025/%') t
WHERE pickup_loc IN {_AIRPORTS}
GROUP BY ALL"""
