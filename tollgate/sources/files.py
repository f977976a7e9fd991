"""Coverage of the delivered monthly trip files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.config import DEFAULT_CONFIG, AuditConfig


def expected_files(spark: SparkSession, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every (year, month, fleet) of the delivery window with its expected path."""
    (y0, m0), (y1, m1) = config.coverage_first, config.coverage_last
    months = spark.range(1).select(
        F.explode(
            F.sequence(F.make_date(F.lit(y0), F.lit(m0), F.lit(1)), F.make_date(F.lit(y1), F.lit(m1), F.lit(1)),
                       F.expr("INTERVAL 1 MONTH"))
        ).alias("d")
    )
    fleets = spark.createDataFrame([(f,) for f in config.fleets], "fleet string")
    exp = months.crossJoin(F.broadcast(fleets)).select(
        F.year("d").cast("int").alias("year"), F.month("d").cast("int").alias("month"), "fleet"
    )
    path = F.format_string("%d/%s/%s_tripdata_%d-%02d.parquet", "year", "fleet", "fleet", "year", "month")
    return exp.withColumn("path", path)


def partition_coverage(files: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Expected inputs that are missing from the listing or too small to be real."""
    exp = expected_files(files.sparkSession, config)
    listed = files.select("path", "size_bytes")
    j = exp.join(listed, "path", "left")
    status = F.when(F.col("size_bytes").isNull(), F.lit("missing")).when(
        F.col("size_bytes") <= config.min_file_bytes, F.lit("too_small")
    )
    return j.select("year", "month", "fleet", status.alias("status")).filter(F.col("status").isNotNull())


# Reference SQL: expected monthly files absent or too small.
PARTITION_COVERAGE_SQL = """WITH m AS (SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, f.fleet
           FROM (SELECT unnest(generate_series(DATE '2023-12-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS d) s,
                (VALUES ('yellow'), ('green')) f(fleet)),
e AS (SELECT *, format('{}/{}/{}_tripdata_{}-{:02d}.parquet', year, fleet, fleet, year, month) AS path FROM m)
SELECT e.year, e.month, e.fleet, CASE WHEN f.path IS NULL THEN 'missing' ELSE 'too_small' END AS status
FROM e LEFT JOIN trip_files f ON f.path = e.path
WHERE f.path IS NULL OR f.size_bytes <= 1024"""
