"""Export ingest, streaming restarts and incremental features on small built inputs."""

import datetime as dt
import os

import pytest
from tillwise.streaming.monthly_revenue import current_months, run_monthly_stream

T = dt.datetime


# Invented export lines: good rows, each kind of defect, and a resent file.
GOOD = [
    '1,A,"MUG, ""BLUE""",2,2011-03-01 10:00:00,1.5,13085.0,UK',
    "C2,B,,-1,2011-03-01 11:00:00,2.0,,France",
]
BAD = [
    "3,A,X,12x,2011-03-01 10:00:00,1.5,1.0,UK",
    "4,A,X,1,2011-03-01 10:00:00,N/A,1.0,UK",
    "5,A,X,1,01/03/2011 10:00,1.5,1.0,UK",
    "6,A,X,1,2011-03-01 10:00:00",
    "7,A,X,1,2011-03-01 10:00:00,1.5,1.5,UK",
]


def test_monthly_stream_updates_late_months(spark, tmp_path):
    from tillwise.sources.tables import INVOICE_LINES_SCHEMA

    landing = str(tmp_path / "lines")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    first = [("1", "A", None, 2, T(2011, 1, 10), 5.0, 1.0, "UK", T(2011, 1, 11))]
    late = [("2", "A", None, 1, T(2011, 1, 20), 4.0, 1.0, "UK", T(2011, 3, 1))]
    for batch in (first, late):
        spark.createDataFrame(batch, INVOICE_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        run_monthly_stream(spark, landing, out, ckpt)
    rows = current_months(spark, out).collect()
    assert len(rows) == 1
    assert rows[0]["revenue"] == 14.0 and rows[0]["lines"] == 2 and rows[0]["late_lines"] == 1
