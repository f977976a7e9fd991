"""Daily demand, tipping and fleet volume series.

"Tip" here follows the audit's definition: everything paid above the fare,
``(total_amount - fare) / fare``, averaged per trip (a mean of ratios).  A
fare that is NULL or not positive contributes 0; a positive fare with a NULL
total is left out of that mean only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.config import DEFAULT_CONFIG, AuditConfig
from tollgate.functions.stats import pearson
from tollgate.operators.oracle_sql import canonical_trips_sql


def tip_ratio():
    fare, total = F.col("fare"), F.col("total_amount")
    return F.when(fare > 0, (total - fare) / fare).otherwise(F.lit(0.0))


def daily_trips(trips: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Trips per pickup date of toll-year filings; misdated pickups keep their date."""
    t = trips.filter(F.col("source_year") == config.toll_year)
    return t.groupBy(F.to_date("pickup_time").alias("date")).agg(F.count(F.lit(1)).alias("trips"))


def monthly_tips(trips: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    t = trips.filter(F.col("source_year") == config.toll_year)
    return t.groupBy(F.month("pickup_time").cast("bigint").alias("month")).agg(
        F.avg("congestion_surcharge").alias("avg_surcharge"),
        (F.avg(tip_ratio()) * F.lit(100.0)).alias("avg_tip_pct"),
    )


def surcharge_tip_corr(monthly: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    one = monthly.agg(
        F.count(F.lit(1)).alias("n_months"), pearson(F.col("avg_surcharge"), F.col("avg_tip_pct")).alias("r")
    )
    verdict = (
        F.when(F.col("r").isNull(), F.lit(None).cast("string"))
        .when(F.col("r") < config.crowding_out_r, F.lit("crowding out"))
        .otherwise(F.lit("no evidence"))
    )
    return one.withColumn("verdict", verdict)


def tips_by_distance_band(trips: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    years = (config.baseline_year, config.toll_year)
    d = F.col("trip_distance")
    band = (
        F.when(d < 1, F.lit("0-1")).when(d < 3, F.lit("1-3")).when(d < 5, F.lit("3-5")).otherwise(F.lit("5+"))
    )
    t = trips.filter(F.col("source_year").isin(*years) & (d >= 0))
    return t.groupBy("source_year", "taxi_type", band.alias("band")).agg(
        F.count(F.lit(1)).alias("trips"), (F.avg(tip_ratio()) * F.lit(100.0)).alias("avg_tip_pct")
    )


def fleet_month_volume(trips: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    b, t = config.baseline_year, config.toll_year
    rows = trips.filter(F.col("source_year").isin(b, t))
    agg = rows.groupBy("taxi_type", F.month("pickup_time").cast("int").alias("month")).agg(
        F.count_if(F.col("source_year") == b).alias(f"trips_{b}"),
        F.count_if(F.col("source_year") == t).alias(f"trips_{t}"),
    )
    pct = F.try_divide(
        (F.col(f"trips_{t}") - F.col(f"trips_{b}")).cast("double") * F.lit(100.0), F.col(f"trips_{b}").cast("double")
    )
    return agg.withColumn("pct_change", pct)


def ordered_series(daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """The daily trip series beside its month's tip figures, in date order.

    ``monthly`` holds at most one row per calendar month (twelve), so it is
    broadcast; the final sort is a range-partitioned shuffle, never a gather.
    """
    m = monthly.select(
        F.col("month").cast("int").alias("month"), "avg_surcharge", "avg_tip_pct"
    )
    d = daily.withColumn("month", F.month("date").cast("int"))
    return (
        d.join(F.broadcast(m), "month", "left")
        .select("date", "trips", "month", "avg_surcharge", "avg_tip_pct")
        .orderBy("date")
    )


_T25 = canonical_trips_sql("source_file LIKE '2025/%'")
_T2425 = canonical_trips_sql("source_file LIKE '2024/%' OR source_file LIKE '2025/%'")
_TIP = "CASE WHEN fare > 0 THEN (total_amount - fare) / fare ELSE 0.0 END"

# Reference SQL: trips per pickup date of 2025 filings.
DAILY_TRIPS_SQL = f"SELECT CAST(pickup_time AS DATE) AS date, count(*) AS trips FROM ({_T25}) t GROUP BY ALL ORDER BY date"

MONTHLY_TIPS_SQL = f"""SELECT CAST(month(pickup_time) AS BIGINT) AS month, avg(congestion_surcharge) AS avg_surcharge,
       avg({_TIP}) * 100.0 AS avg_tip_pct FROM ({_T25}) t GROUP BY ALL ORDER BY month"""

SURCHARGE_TIP_CORR_SQL = f"""WITH m AS ({MONTHLY_TIPS_SQL}),
s AS (SELECT count(*) AS n_months,
             CASE WHEN stddev_samp(avg_surcharge) = 0 OR stddev_samp(avg_tip_pct) = 0 THEN NULL
                  ELSE covar_samp(avg_surcharge, avg_tip_pct) / (stddev_samp(avg_surcharge) * stddev_samp(avg_tip_pct)) END AS r
      FROM m)
SELECT n_months, r, CASE WHEN r IS NULL THEN NULL WHEN r < -0.3 THEN 'crowding out' ELSE 'no evidence' END AS verdict FROM s"""

TIPS_BY_DISTANCE_BAND_SQL = f"""SELECT source_year, taxi_type,
       CASE WHEN trip_distance < 1 THEN '0-1' WHEN trip_distance < 3 THEN '1-3' WHEN trip_distance < 5 THEN '3-5' ELSE '5+' END AS band,
       count(*) AS trips, avg({_TIP}) * 100.0 AS avg_tip_pct
FROM ({_T2425}) t WHERE trip_distance >= 0 GROUP BY ALL"""

FLEET_MONTH_VOLUME_SQL = f"""SELECT taxi_type, CAST(month(pickup_time) AS INTEGER) AS month,
       count(*) FILTER (WHERE source_year = 2024) AS trips_2024, count(*) FILTER (WHERE source_year = 2025) AS trips_2025,
       CASE WHEN count(*) FILTER (WHERE source_year = 2024) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE source_year = 2025) - count(*) FILTER (WHERE source_year = 2024)) * 100.0
                 / count(*) FILTER (WHERE source_year = 2024) END AS pct_change
FROM ({_T2425}) t GROUP BY ALL"""

# Reference SQL: daily trips with their month's surcharge and tip means, by date.
ORDERED_SERIES_SQL = f"""SELECT d.date, d.trips, CAST(month(d.date) AS INTEGER) AS month, m.avg_surcharge, m.avg_tip_pct
FROM ({DAILY_TRIPS_SQL}) d LEFT JOIN ({MONTHLY_TIPS_SQL}) m ON month(d.date) = m.month ORDER BY d.date"""
