"""Late deliveries, stopped writes, misdated records and other input that arrives in an awkward order.

All trips and texts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from tests.test_edge_rows import trips, ts
from tollgate.operators import ghost
from tollgate.sinks.files import write_csv, write_lines, write_parquet_if_absent
from tollgate.sources.results import read_csv, report_figures
from tollgate.sources.schemas import RAW_SCHEMAS, SUMMARY


def test_texts_survive_csv(spark, tmp_out):
    rows = [(i, t) for i, t in enumerate([None, "", " a ", '"', 'a "b", c', "back\\", "two\nlines", "\t"])]
    df = spark.createDataFrame(rows, "n int, text string")
    write_csv(df, tmp_out + "/t", rows_per_file=3)
    assert sorted(map(tuple, read_csv(spark, tmp_out + "/t", df.schema, multi_line=True).collect())) == rows


def test_a_stopped_or_empty_write_does_not_block_the_target(spark, tmp_out):
    one = spark.createDataFrame([(1,)], "x int")
    target = f"{tmp_out}/m"
    assert not write_parquet_if_absent(one.limit(0), target) and not os.path.exists(target)
    os.makedirs(f"{target}/_temporary/0")
    assert write_parquet_if_absent(one, target) and not write_parquet_if_absent(one, target)
    assert spark.read.parquet(target).count() == 1


def test_text_lines_and_missing_figures(spark, tmp_out):
    assert not write_lines(spark.createDataFrame([], "value string"), f"{tmp_out}/none")
    assert not os.path.exists(f"{tmp_out}/none")
    summary = spark.createDataFrame([], SUMMARY)
    summary.write.json(f"{tmp_out}/s")
    assert report_figures(spark, f"{tmp_out}/s", f"{tmp_out}/none", SUMMARY).first().slope == 0
    assert write_lines(spark.createDataFrame([("Correlation: -0.5",), ("Slope: 2.25",)], "value string"), f"{tmp_out}/fit")
    figures = report_figures(spark, f"{tmp_out}/s", f"{tmp_out}/fit", SUMMARY).first()
    assert (figures.correlation, figures.slope) == (-0.5, 2.25)
    os.makedirs(f"{tmp_out}/bad")
    with open(f"{tmp_out}/bad/part-0.txt.gz", "wb") as f:
        f.write(b"not compressed")
    with pytest.raises(Exception, match="(?i)gzip|read"):
        report_figures(spark, f"{tmp_out}/s", f"{tmp_out}/bad", SUMMARY).collect()


def test_speed_of_a_trip_without_distance(spark):
    one = trips(spark, [(ts("10:00:05"), ts("10:00:50"), None, 35.0)])
    flagged = ghost.classify(one).first()
    assert (flagged.speed_mph, flagged.fraud_flag) == (0.0, "Teleporter")
    assert ghost.with_metrics(one).first().speed_mph is None
