"""Cancelled invoice lines and the sales they reverse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.columns import customer_key, is_anonymous, is_cancellation
from tillwise.operators.asof import latest_before
from tillwise.operators.cleaning import clean_lines
from tillwise.plans.common import VALID_LINES_SQL
from tillwise.sources.tables import read_invoice_lines


def match_cancellations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cancelled line with the latest earlier sale of that product to that customer.

    Takes returns off the customer and month that were credited. Lines whose
    sale lies before the data stay, with nulls.
    """
    raw = read_invoice_lines(spark, tables_dir)
    cancelled = raw.filter(~is_anonymous() & is_cancellation()).withColumn("customer_id", customer_key())
    lines = cancelled.select("invoice", "stock_code", "customer_id", "quantity", "price", "invoice_ts")
    matched = latest_before(lines, clean_lines(raw), ["customer_id", "stock_code"], "invoice_ts", F.col("invoice"))
    days = F.datediff(F.to_date("invoice_ts"), F.to_date("found_at"))
    return matched.select(*lines.columns, F.col("found").alias("original_invoice"), F.col("found_at").alias("original_ts"), days.alias("days_to_cancel"))


MATCH_CANCELLATIONS_SQL = f"""
WITH {VALID_LINES_SQL},
sales AS (SELECT customer_id, stock_code, invoice_ts, min(invoice) AS invoice FROM valid GROUP BY ALL),
cancelled AS (
  SELECT invoice, stock_code, CAST(floor(customer_id) AS BIGINT) AS customer_id, quantity, price, invoice_ts
  FROM invoice_lines WHERE customer_id IS NOT NULL AND NOT isnan(customer_id) AND starts_with(invoice, 'C')
)
SELECT c.*, s.invoice AS original_invoice, s.invoice_ts AS original_ts,
       CAST(date_diff('day', CAST(s.invoice_ts AS DATE), CAST(c.invoice_ts AS DATE)) AS INTEGER) AS days_to_cancel
FROM cancelled c ASOF LEFT JOIN sales s
  ON c.customer_id = s.customer_id AND c.stock_code = s.stock_code AND c.invoice_ts >= s.invoice_ts
"""
