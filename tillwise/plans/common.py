"""Shared parameters and SQL fragments of the invoice jobs."""

from __future__ import annotations

# First instant of the target period; lines before it describe the customer.
SPLIT_TS = "2011-06-01 00:00:00"

# Seed of every seeded step (splits, folds, samples, model fits).
SEED = 42

# Valid sales lines in DuckDB SQL, used by the reference SQL of the queries.
VALID_LINES_SQL = """
valid AS (
  SELECT invoice, stock_code, description, quantity, invoice_ts, price,
         CAST(floor(customer_id) AS BIGINT) AS customer_id, country,
         CAST(CAST(quantity AS DECIMAL(18,0)) * CAST(price AS DECIMAL(18,4)) AS DECIMAL(18,4)) AS line_total
  FROM invoice_lines
  WHERE customer_id IS NOT NULL AND NOT isnan(customer_id)
    AND NOT starts_with(invoice, 'C')
    AND quantity > 0 AND price > 0 AND NOT isnan(price)
)"""

FEATURES_SQL = """
features AS (
  SELECT customer_id,
         CAST(count(DISTINCT invoice) AS BIGINT) AS frequency,
         CAST(sum(quantity) AS BIGINT) AS total_quantity,
         CAST(sum(line_total) AS DOUBLE) AS total_spent,
         CAST(sum(line_total) AS DOUBLE) / count(*) AS avg_order_value,
         avg(price) AS avg_price,
         coalesce(stddev_samp(price), 0.0) AS std_price,
         CAST(count(DISTINCT stock_code) AS BIGINT) AS unique_products,
         sum(quantity) / count(DISTINCT invoice) AS avg_quantity_per_order,
         CAST(sum(line_total) AS DOUBLE) / count(DISTINCT invoice) AS spent_per_transaction,
         count(DISTINCT stock_code) / count(DISTINCT invoice) AS products_per_transaction
  FROM valid WHERE invoice_ts < TIMESTAMP '2011-06-01 00:00:00'
  GROUP BY customer_id
),
target AS (
  SELECT customer_id, CAST(sum(line_total) AS DOUBLE) AS future_spent, count(*) AS lines
  FROM valid WHERE invoice_ts >= TIMESTAMP '2011-06-01 00:00:00'
  GROUP BY customer_id
),
cohort AS (
  SELECT f.*, t.future_spent FROM features f JOIN target t USING (customer_id)
),
labelled AS (
  SELECT c.*, ln(1 + c.future_spent) AS log_future_spent,
         CAST(c.future_spent > (SELECT median(future_spent) FROM cohort) AS INTEGER) AS high_value
  FROM cohort c
)"""
