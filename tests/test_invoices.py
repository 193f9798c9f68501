"""Cleaning, features and targets on a small hand-built set of invoice lines."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tillwise.operators.cleaning import cancellation_counts, clean_lines, temporal_split
from tillwise.operators.features import customer_features, future_spend, join_target, with_targets
from tillwise.operators.profiling import log_histogram, monthly_revenue, null_profile
from tillwise.sources.tables import INVOICE_LINES_SCHEMA, read_transactions_csv, write_transactions_csv

T = dt.datetime
LOADED = T(2012, 1, 1)
# Invented lines: three returning customers, one past-only, one future-only, and odd rows.
ROWS = [
    ("1001", "A", None, 2, T(2011, 1, 10, 9), 5.0, 1.0, "UK", LOADED),
    ("1001", "B", None, 1, T(2011, 1, 10, 9), 10.0, 1.0, "UK", LOADED),
    ("1002", "A", None, 4, T(2011, 3, 5, 12), 3.0, 1.0, "UK", LOADED),
    ("1003", "B", None, 3, T(2011, 3, 20, 10), 10.0, 2.0, "France", LOADED),
    ("1004", "A", None, 1, T(2011, 5, 2, 8), 5.0, 4.0, "Spain", LOADED),
    ("1005", "C", None, 1, T(2011, 5, 31, 23, 59, 59), 8.0, 3.0, "UK", LOADED),
    ("1006", "A", None, 2, T(2011, 6, 1), 5.0, 1.0, "UK", LOADED),
    ("1007", "B", None, 2, T(2011, 7, 4, 10), 10.0, 2.0, "France", LOADED),
    ("1008", "C", None, 5, T(2011, 7, 9, 10), 8.0, 3.0, "UK", LOADED),
    ("1009", "A", None, 1, T(2011, 7, 11, 10), 5.0, 5.0, "Spain", LOADED),
    ("C1010", "A", None, -2, T(2011, 3, 6, 10), 5.0, 1.0, "UK", LOADED),
    ("C1011", "A", None, -1, T(2011, 3, 7, 10), 5.0, None, "UK", LOADED),
    ("1012", "B", None, 0, T(2011, 3, 8, 10), 10.0, 2.0, "France", LOADED),
    ("1013", "B", None, 1, T(2011, 3, 9, 10), 0.0, 2.0, "France", LOADED),
    ("c1014", "A", None, 1, T(2011, 3, 9, 11), float("nan"), 2.0, "France", LOADED),
    ("1015", "A", None, 1, T(2011, 3, 9, 11), 5.0, float("nan"), "France", LOADED),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, INVOICE_LINES_SCHEMA)


def test_cleaning_counts(raw):
    row = cancellation_counts(raw).first()
    assert row["lines_with_customer"] == 14
    assert row["cancelled_lines"] == 1
    clean = clean_lines(raw)
    assert clean.count() == 10
    assert clean.select("customer_id").distinct().count() == 5


def test_features_and_targets(raw):
    past, later = temporal_split(clean_lines(raw), "2011-06-01 00:00:00")
    cohort = join_target(customer_features(past), future_spend(later))
    labelled, median = with_targets(cohort)
    assert median == 20.0
    rows = {r["customer_id"]: r for r in labelled.collect()}
    assert set(rows) == {1, 2, 3}
    c1 = rows[1]
    assert c1["frequency"] == 2 and c1["total_quantity"] == 7 and c1["total_spent"] == 32.0
    assert c1["avg_order_value"] == pytest.approx(10.6667, abs=1e-4)
    assert c1["avg_price"] == pytest.approx(6.0)
    assert c1["std_price"] == pytest.approx(3.6056, abs=1e-4)
    assert c1["spent_per_transaction"] == 16.0 and c1["products_per_transaction"] == 1.0
    assert rows[2]["std_price"] == 0.0
    assert [rows[c]["high_value"] for c in (1, 2, 3)] == [0, 0, 1]
    assert rows[3]["log_future_spent"] == pytest.approx(3.7136, abs=1e-4)


def test_cohort_is_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def spent(customer):
        computed.add(1)
        return float(customer)

    cohort = spark.range(5).select(F.col("id").alias("customer_id"), spent("id").alias("future_spent"))
    labelled, median = with_targets(cohort)
    assert median == 2.0
    assert sorted((r["future_spent"], r["high_value"]) for r in labelled.collect()) == [(0.0, 0), (1.0, 0), (2.0, 0), (3.0, 1), (4.0, 1)]
    assert computed.value == 5


def test_distinct_counts_do_not_copy_lines(raw):
    unnamed = clean_lines(raw).withColumn("stock_code", F.when(F.col("stock_code") != "B", F.col("stock_code")))
    features = customer_features(unnamed)
    assert "Expand" not in features._jdf.queryExecution().optimizedPlan().toString()
    found = {r["customer_id"]: (r["frequency"], r["unique_products"]) for r in features.collect()}
    assert found == {1: (3, 1), 2: (2, 0), 3: (2, 1), 4: (1, 1), 5: (1, 1)}


def test_monthly_revenue_fills_gaps(raw):
    got = [(r["month_end"].month, r["revenue"]) for r in monthly_revenue(clean_lines(raw)).orderBy("month_end").collect()]
    assert got == [(1, 20.0), (2, 0.0), (3, 42.0), (4, 0.0), (5, 13.0), (6, 10.0), (7, 65.0)]


def test_null_profile_counts_nan(raw):
    prof = {r["column_name"]: r for r in null_profile(raw).collect()}
    assert prof["customer_id"]["null_count"] == 2
    assert prof["price"]["null_count"] == 1
    assert prof["invoice"]["data_type"] == "string"


def test_histogram_constant_values(spark):
    df = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    rows = log_histogram(df, "x", 10).orderBy("bin").collect()
    assert len(rows) == 10 and rows[0]["lines"] == 2 and sum(r["lines"] for r in rows) == 2
    assert rows[3]["lower"] == rows[3]["upper"] == pytest.approx(5.0)


def test_histogram_maximum_in_last_bin(spark):
    df = spark.createDataFrame([(1.0,), (10.0,), (100.0,)], "x double")
    rows = log_histogram(df, "x", 2).orderBy("bin").collect()
    assert [r["lines"] for r in rows] == [1, 2]


def test_csv_round_trip(spark, tmp_path):
    # Invented export text with a quoted comma, doubled quotes and an empty customer.
    text = (
        "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\n"
        '1,A,"BOX, ""RED""",2,2011-01-10 09:00:00,1.5,13085.0,UK\n'
        "2,B,,1,2011-01-11 10:00:00,2.0,,France\n"
    )
    path = os.path.join(tmp_path, "in.csv")
    with open(path, "w") as fh:
        fh.write(text)
    df = read_transactions_csv(spark, path)
    rows = {r["invoice"]: r for r in df.collect()}
    assert rows["1"]["description"] == 'BOX, "RED"'
    assert rows["1"]["customer_id"] == 13085.0 and rows["1"]["quantity"] == 2
    assert rows["2"]["customer_id"] is None
    out = os.path.join(tmp_path, "out")
    write_transactions_csv(df, out)
    back = read_transactions_csv(spark, out)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
