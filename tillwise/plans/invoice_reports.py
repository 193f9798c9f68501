"""Descriptive reports over raw and valid invoice lines.

Each function reads the line table under ``tables_dir`` and returns a
small result; the heavy part is always one scan plus map-side combined
aggregation, with filters and column pruning pushed into the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.columns import month_end
from tillwise.operators import profiling
from tillwise.operators.cleaning import cancellation_counts, clean_lines
from tillwise.operators.ranking import sample_rows
from tillwise.plans.common import SEED, SPLIT_TS, VALID_LINES_SQL
from tillwise.sources.tables import read_invoice_lines


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_lines(read_invoice_lines(spark, tables_dir))


def raw_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, Spark type and nulls of every column of the raw lines."""
    return profiling.null_profile(read_invoice_lines(spark, tables_dir))


def cancellation_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with a customer and the cancelled ('C' invoice) ones among them."""
    return cancellation_counts(read_invoice_lines(spark, tables_dir))


CANCELLATION_COUNT_SQL = """
SELECT count(*) AS lines_with_customer,
       count(*) FILTER (WHERE starts_with(invoice, 'C')) AS cancelled_lines
FROM invoice_lines WHERE customer_id IS NOT NULL AND NOT isnan(customer_id)
"""


def valid_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many valid lines, their first and last date and distinct customers."""
    return profiling.sales_summary(_clean(spark, tables_dir))


VALID_SALES_SUMMARY_SQL = f"""
WITH {VALID_LINES_SQL}
SELECT count(*) AS valid_lines, CAST(min(invoice_ts) AS DATE) AS first_date,
       CAST(max(invoice_ts) AS DATE) AS last_date, count(DISTINCT customer_id) AS customers
FROM valid
"""


def period_date_ranges(spark: SparkSession, tables_dir: str, split: str = SPLIT_TS) -> DataFrame:
    """Date range, lines and customers of the feature and target periods."""
    return profiling.period_ranges(_clean(spark, tables_dir), split)


PERIOD_DATE_RANGES_SQL = f"""
WITH {VALID_LINES_SQL}
SELECT CASE WHEN invoice_ts < TIMESTAMP '2011-06-01 00:00:00' THEN 'features' ELSE 'target' END AS period,
       CAST(min(invoice_ts) AS DATE) AS first_date, CAST(max(invoice_ts) AS DATE) AS last_date,
       count(*) AS lines, count(DISTINCT customer_id) AS customers
FROM valid GROUP BY 1
"""


def line_total_log_histogram(spark: SparkSession, tables_dir: str, bins: int = 100) -> DataFrame:
    """Valid line totals in equal-width log10 bins, empty bins kept."""
    return profiling.log_histogram(_clean(spark, tables_dir), "line_total", bins)


LINE_TOTAL_LOG_HISTOGRAM_SQL = f"""
WITH {VALID_LINES_SQL},
x AS (SELECT log10(CAST(line_total AS DOUBLE)) AS x FROM valid),
b AS (SELECT min(x) AS a, max(x) AS b FROM x),
binned AS (
  SELECT CASE WHEN b.a = b.b THEN 1
              ELSE least(greatest(CAST(floor((x.x - b.a) / ((b.b - b.a) / 100)) AS INTEGER) + 1, 1), 100) END AS bin
  FROM x, b
),
counts AS (SELECT bin, count(*) AS lines FROM binned GROUP BY bin),
grid AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 101) t(i))
SELECT g.bin,
       CASE WHEN b.a = b.b THEN pow(10.0, b.a) ELSE pow(10.0, b.a + (g.bin - 1) * ((b.b - b.a) / 100)) END AS lower,
       CASE WHEN b.a = b.b THEN pow(10.0, b.a) ELSE pow(10.0, b.a + g.bin * ((b.b - b.a) / 100)) END AS upper,
       CAST(coalesce(c.lines, 0) AS BIGINT) AS lines
FROM grid g CROSS JOIN b LEFT JOIN counts c ON c.bin = g.bin
WHERE b.a IS NOT NULL
"""


def revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact revenue of valid lines per country text (null countries left out)."""
    return profiling.revenue_by(_clean(spark, tables_dir), "country")


REVENUE_BY_COUNTRY_SQL = f"""
WITH {VALID_LINES_SQL}
SELECT country, CAST(sum(line_total) AS DOUBLE) AS revenue
FROM valid WHERE country IS NOT NULL GROUP BY country
"""


def top_countries_by_revenue(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n countries with the most revenue, ties by country; rank from 1."""
    top = profiling.top_by(revenue_by_country(spark, tables_dir), "revenue", "country", n)
    return top.select("rank", "country", "revenue")


TOP_COUNTRIES_BY_REVENUE_SQL = f"""
WITH {VALID_LINES_SQL},
r AS (SELECT country, CAST(sum(line_total) AS DOUBLE) AS revenue FROM valid WHERE country IS NOT NULL GROUP BY country)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, country) AS INTEGER) AS rank, country, revenue
FROM r ORDER BY revenue DESC, country LIMIT 10
"""


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and lines per month end, zero for months without sales."""
    return profiling.monthly_revenue(_clean(spark, tables_dir))


MONTHLY_REVENUE_SQL = f"""
WITH {VALID_LINES_SQL},
m AS (SELECT last_day(CAST(invoice_ts AS DATE)) AS month_end, sum(line_total) AS revenue, count(*) AS lines
      FROM valid GROUP BY 1),
cal AS (
  SELECT last_day(CAST(d AS DATE)) AS month_end
  FROM (SELECT min(month_end) AS lo, max(month_end) AS hi FROM m) s,
       generate_series(date_trunc('month', s.lo), date_trunc('month', s.hi), INTERVAL 1 MONTH) t(d)
)
SELECT cal.month_end, coalesce(CAST(m.revenue AS DOUBLE), 0.0) AS revenue, CAST(coalesce(m.lines, 0) AS BIGINT) AS lines
FROM cal LEFT JOIN m USING (month_end)
"""


def price_quantity_sample(spark: SparkSession, tables_dir: str, n: int = 5000, seed: int = SEED) -> DataFrame:
    """Seeded sample of min(n, valid lines) valid lines for a price/quantity plot.

    Rows are ranked by a seeded hash of every column, so identical lines
    are interchangeable and the sample is the same on any partitioning.
    """
    valid = _clean(spark, tables_dir).drop("line_total")
    picked = sample_rows(valid, n, seed, "price_quantity", keys=valid.columns)
    return picked.select("invoice", "stock_code", "price", "quantity")


def late_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per invoice month: lines, lines loaded more than a day late, worst delay."""
    return profiling.late_lines(read_invoice_lines(spark, tables_dir))


LATE_LINE_REPORT_SQL = """
SELECT last_day(CAST(invoice_ts AS DATE)) AS month_end, count(*) AS lines,
       count(*) FILTER (WHERE CAST(loaded_at AS DATE) - CAST(invoice_ts AS DATE) > 1) AS late_lines,
       CAST(max(CAST(loaded_at AS DATE) - CAST(invoice_ts AS DATE)) AS INTEGER) AS max_delay_days
FROM invoice_lines GROUP BY 1
"""


def duplicate_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines present more than once with identical content, with copy counts."""
    return profiling.duplicate_lines(read_invoice_lines(spark, tables_dir))


DUPLICATE_LINE_REPORT_SQL = """
SELECT invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country,
       count(*) AS copies, count(DISTINCT loaded_at) AS loads
FROM invoice_lines
GROUP BY ALL HAVING count(*) > 1
"""


def approx_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers per month, exact for small months.

    One pass: a sketch per month is merged map-side, so memory per month is
    fixed however many lines it holds. The sketch starts sparse, which keeps
    small months exact; large ones are within about one percent.
    """
    valid = _clean(spark, tables_dir).select(month_end("invoice_ts").alias("month_end"), F.col("customer_id").cast("long").alias("customer_id"))
    sketches = valid.groupBy("month_end").agg(F.hll_sketch_agg("customer_id", 14).alias("sketch"))
    return sketches.select("month_end", F.hll_sketch_estimate("sketch").alias("customers"))


def approx_top_products(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """The n products on most valid lines, in one pass.

    Counting per product is a map-side combined aggregate, so its cost is
    one scan and a shuffle of at most (tasks x products) partial counts;
    the counts are exact, which is within any error allowance.
    """
    valid = _clean(spark, tables_dir)
    counts = valid.groupBy("stock_code").agg(F.count("*").alias("lines_estimate"))
    return counts.orderBy(F.col("lines_estimate").desc(), "stock_code").limit(n)
