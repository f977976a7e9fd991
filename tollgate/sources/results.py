"""Readers of written results: header CSV tables and the stored summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tollgate.sinks.files import CSV_OPTIONS, TS_FORMAT


# What the parser reports for a quoted empty text, so that it differs from NULL.
_EMPTY = "\x01empty\x01"


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False) -> DataFrame:
    """Read a header CSV table with a declared schema.

    Columns are matched to the header by name, so a file whose columns come in
    another order still reads correctly; the result is in ``schema`` order.
    ``multi_line`` reads texts with line breaks; each file is then one task.
    """
    first = spark.read.text(path).limit(1).collect()
    if not first:
        return spark.createDataFrame([], schema)
    header = [h.strip().strip('"') for h in first[0][0].split(",")]
    by_name = {f.name: f for f in schema.fields}
    missing = [h for h in header if h not in by_name]
    if missing:
        raise ValueError(f"columns not in the declared schema: {missing}")
    file_schema = T.StructType([by_name[h] for h in header])
    options = CSV_OPTIONS | {"enforceSchema": "false", "mode": "FAILFAST", "emptyValue": _EMPTY, "multiLine": str(multi_line).lower()}
    df = spark.read.schema(file_schema).options(**options).csv(path)

    def value(field: T.StructField):
        c = F.col(field.name)
        return F.when(c == _EMPTY, "").otherwise(c).alias(field.name) if isinstance(field.dataType, T.StringType) else c

    return df.select(*[value(f) for f in schema.fields if f.name in header])


def read_json_record(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("timestampNTZFormat", TS_FORMAT).json(path)


def read_labelled_lines(spark: SparkSession, path: str) -> DataFrame:
    """``label: value`` text lines as one row of doubles keyed by lower-case label."""
    lines = spark.read.text(path)
    kv = lines.select(
        F.lower(F.trim(F.substring_index("value", ":", 1))).alias("k"),
        F.trim(F.substring_index("value", ":", -1)).try_cast("double").alias("v"),
    )
    return kv.groupBy().pivot("k").agg(F.first("v"))


def report_figures(
    spark: SparkSession, summary_path: str, elasticity_path: str, summary_schema: T.StructType
) -> DataFrame:
    """The stored summary and elasticity figures in one row; missing figures read 0.

    Only a text file that is not there counts as missing; any other failure is raised.
    """
    summary = read_json_record(spark, summary_path, summary_schema)
    try:
        lines = read_labelled_lines(spark, elasticity_path)
        cols = set(lines.columns)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        lines, cols = spark.range(1).drop("id"), set()
    corr = F.col("correlation") if "correlation" in cols else F.lit(None).cast("double")
    slope = F.col("slope") if "slope" in cols else F.lit(None).cast("double")
    fig = lines.select(corr.cast("double").alias("correlation"), slope.cast("double").alias("slope"))
    one = summary.crossJoin(fig) if summary.limit(1).count() else spark.createDataFrame(
        [], summary_schema
    ).unionByName(spark.createDataFrame([(None,) * len(summary_schema)], summary_schema)).crossJoin(fig)
    numeric = ["revenue_2025", "q1_2024_vol", "q1_2025_vol", "q1_pct_change", "ghost_count", "correlation", "slope"]
    return one.fillna(0, subset=numeric).withColumn(
        "suspicious_vendors", F.coalesce(F.col("suspicious_vendors"), F.array().cast(summary_schema["suspicious_vendors"].dataType))
    )
