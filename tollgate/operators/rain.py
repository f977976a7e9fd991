"""Sensitivity of daily demand to rainfall.

"Elasticity" in the audit is the Pearson correlation and the least-squares
slope of daily trips on daily rainfall (not a log-log fit).  Undefined
statistics (fewer than two days, or a constant series) are NULL, and so is
the verdict drawn from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.config import DEFAULT_CONFIG, AuditConfig
from tollgate.functions.stats import pearson
from tollgate.operators.economics import DAILY_TRIPS_SQL
from tollgate.sources.weather import WEATHER_FROM_JSON_SQL


def trips_with_weather(daily: DataFrame, rain: DataFrame) -> DataFrame:
    """Days present on both sides with a known reading.

    Both sides hold one row per date, so the join never multiplies rows.
    """
    known = rain.filter(F.col("precipitation").isNotNull())
    return daily.join(known, "date", "inner").select("date", "trips", "precipitation")


def complete_days(daily: DataFrame, rain: DataFrame) -> DataFrame:
    """Every date of either side, then only the days with no missing value.

    The outer join keeps a day missing on one side visible until ``dropna``
    removes it; the optimizer turns the pair into an inner join.
    """
    joined = daily.join(rain, "date", "full")
    return joined.select("date", "trips", "precipitation").dropna()


def _fit(days: DataFrame) -> DataFrame:
    """One row of n, r, slope and intercept over the joined days."""
    x, y = F.col("precipitation").cast("double"), F.col("trips").cast("double")
    return days.agg(
        F.count(F.lit(1)).alias("n_days"),
        pearson(y, x).alias("r"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
    )


def rain_corr(days: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    one = days.agg(F.count(F.lit(1)).alias("n_days"), pearson(F.col("trips"), F.col("precipitation")).alias("r"))
    verdict = (
        F.when(F.col("r").isNull(), F.lit(None).cast("string"))
        .when(F.abs(F.col("r")) < config.inelastic_abs_r, F.lit("inelastic"))
        .otherwise(F.lit("elastic"))
    )
    return one.withColumn("verdict", verdict)


def rain_regression(days: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """OLS of trips on rainfall; no row unless more than the minimum days exist."""
    fit = _fit(days).filter(F.col("n_days") > config.regression_min_days)
    x_const = F.col("slope").isNull()
    return fit.select(
        F.col("slope"),
        F.when(~x_const, F.col("intercept")).alias("intercept"),
        F.when(~x_const, F.col("r") * F.col("r")).alias("r2"),
        F.col("n_days"),
    )


def rain_trendline(days: DataFrame) -> DataFrame:
    """Each day with the fitted trips of the least-squares line over all days.

    The fit is a one-row aggregate, so joining it back is a broadcast of a
    single row.
    """
    fit = _fit(days).select("slope", "intercept")
    fitted = F.col("intercept") + F.col("slope") * F.col("precipitation")
    return days.crossJoin(F.broadcast(fit)).select("date", "trips", "precipitation", fitted.alias("fitted"))


def elasticity(days: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Correlation and slope, when more than the minimum days exist."""
    fit = _fit(days).filter(F.col("n_days") > config.regression_min_days)
    defined = F.col("r").isNotNull()
    return fit.select(
        F.col("r").alias("correlation"), F.when(defined, F.col("slope")).alias("slope"), "n_days"
    )


def elasticity_lines(report: DataFrame) -> DataFrame:
    """The two labelled text lines of an elasticity report row."""
    def show(c):
        return F.coalesce(F.col(c).cast("string"), F.lit("NULL"))

    return report.select(
        F.explode(
            F.array(
                F.concat(F.lit("Correlation: "), show("correlation")),
                F.concat(F.lit("Slope: "), show("slope")),
            )
        ).alias("value")
    )


def monthly_rain_and_trips(daily: DataFrame, rain: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per month of the toll year: rainfall total, trips and the wettest month."""
    y = config.toll_year
    spark = daily.sparkSession
    months = spark.range(1, 13).select(F.col("id").cast("int").alias("month"))
    r = (
        rain.filter(F.year("date") == y)
        .groupBy(F.month("date").cast("int").alias("month"))
        .agg(F.sum("precipitation").alias("precipitation_mm"))
    )
    d = (
        daily.filter(F.year("date") == y)
        .groupBy(F.month("date").cast("int").alias("month"))
        .agg(F.sum("trips").cast("bigint").alias("trips"), F.count(F.lit(1)).alias("days"))
    )
    out = months.join(r, "month", "left").join(d, "month", "left")
    out = out.select(
        "month",
        "precipitation_mm",
        F.coalesce(F.col("trips"), F.lit(0)).cast("bigint").alias("trips"),
        F.try_divide(F.col("trips").cast("double"), F.col("days").cast("double")).alias("avg_daily_trips"),
    )
    wettest = out.orderBy(F.col("precipitation_mm").desc_nulls_last(), F.col("month")).limit(1).select(
        F.col("month").alias("_wet"), F.lit(True).alias("_is")
    )
    return out.join(F.broadcast(wettest), F.col("month") == F.col("_wet"), "left").select(
        "month", "precipitation_mm", "trips", "avg_daily_trips", F.coalesce(F.col("_is"), F.lit(False)).alias("is_wettest")
    )


_DAYS = f"""SELECT d.date, d.trips, w.precipitation FROM ({DAILY_TRIPS_SQL}) d
JOIN ({WEATHER_FROM_JSON_SQL}) w ON d.date = w.date WHERE w.precipitation IS NOT NULL"""

# Reference SQL: daily 2025 trips beside that day's rainfall.
TRIPS_WITH_WEATHER_SQL = _DAYS

# Reference SQL: the days of either side that have trips and a rainfall reading.
DROP_INCOMPLETE_SQL = f"""SELECT COALESCE(d.date, w.date) AS date, d.trips, w.precipitation
FROM ({DAILY_TRIPS_SQL}) d FULL OUTER JOIN ({WEATHER_FROM_JSON_SQL}) w ON d.date = w.date
WHERE COALESCE(d.date, w.date) IS NOT NULL AND d.trips IS NOT NULL AND w.precipitation IS NOT NULL"""

_R = """CASE WHEN stddev_samp(precipitation) = 0 OR stddev_samp(trips) = 0 THEN NULL
            ELSE covar_samp(trips, precipitation) / (stddev_samp(trips) * stddev_samp(precipitation)) END"""

RAIN_CORR_SQL = f"""WITH s AS (SELECT count(*) AS n_days, {_R} AS r FROM ({_DAYS}) j)
SELECT n_days, r, CASE WHEN r IS NULL THEN NULL WHEN abs(r) < 0.3 THEN 'inelastic' ELSE 'elastic' END AS verdict FROM s"""

RAIN_REGRESSION_SQL = f"""WITH s AS (SELECT count(*) AS n_days, {_R} AS r,
       CASE WHEN var_pop(precipitation) = 0 THEN NULL ELSE regr_slope(trips, precipitation) END AS slope,
       CASE WHEN var_pop(precipitation) = 0 THEN NULL ELSE regr_intercept(trips, precipitation) END AS intercept
FROM ({_DAYS}) j)
SELECT slope, intercept, CASE WHEN slope IS NULL THEN NULL ELSE r * r END AS r2, n_days FROM s WHERE n_days > 10"""

RAIN_TRENDLINE_SQL = f"""WITH j AS ({_DAYS}),
f AS (SELECT CASE WHEN var_pop(precipitation) = 0 THEN NULL ELSE regr_slope(trips, precipitation) END AS slope,
             CASE WHEN var_pop(precipitation) = 0 THEN NULL ELSE regr_intercept(trips, precipitation) END AS intercept FROM j)
SELECT j.date, j.trips, j.precipitation, f.intercept + f.slope * j.precipitation AS fitted FROM j, f"""

ELASTICITY_REPORT_SQL = f"""WITH s AS (SELECT count(*) AS n_days, {_R} AS r, regr_slope(trips, precipitation) AS slope FROM ({_DAYS}) j)
SELECT r AS correlation, CASE WHEN r IS NULL THEN NULL ELSE slope END AS slope, n_days FROM s WHERE n_days > 10"""

MONTHLY_RAIN_AND_TRIPS_SQL = f"""WITH m AS (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13)),
r AS (SELECT CAST(month(date) AS INTEGER) AS month, sum(precipitation) AS p FROM ({WEATHER_FROM_JSON_SQL}) w
      WHERE year(date) = 2025 GROUP BY ALL),
d AS (SELECT CAST(month(date) AS INTEGER) AS month, sum(trips) AS t, count(*) AS n FROM ({DAILY_TRIPS_SQL}) x
      WHERE year(date) = 2025 GROUP BY ALL),
o AS (SELECT m.month, r.p AS precipitation_mm, CAST(COALESCE(d.t, 0) AS BIGINT) AS trips,
             CAST(d.t AS DOUBLE) / d.n AS avg_daily_trips,
             row_number() OVER (ORDER BY r.p DESC NULLS LAST, m.month) AS rk
      FROM m LEFT JOIN r ON r.month = m.month LEFT JOIN d ON d.month = m.month)
SELECT month, precipitation_mm, trips, avg_daily_trips, rk = 1 AS is_wettest FROM o"""
