"""Preparation job: raw invoice lines to the returning-customer table.

Plan: one scan of the raw lines (filters and columns pushed into parquet),
two customer aggregates (feature period and target period), an inner join
on the customer key, and an exact median computed by range-partitioned
counting; the median comes back as one scalar and labels the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.cleaning import cancellation_counts, clean_lines, temporal_split
from tillwise.operators.features import (
    FEATURE_COLUMNS,
    customer_features as customer_features_op,
    future_spend as future_spend_op,
    join_target,
    with_targets,
)
from tillwise.operators.profiling import null_profile
from tillwise.operators.ranking import exact_median
from tillwise.plans.common import FEATURES_SQL, SPLIT_TS, VALID_LINES_SQL
from tillwise.session import scratch_path
from tillwise.sources.tables import read_invoice_lines, read_table, write_table

BASELINE_COLUMNS = ["customer_id", *FEATURE_COLUMNS, "future_spent", "log_future_spent", "high_value"]


def clean_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_lines(read_invoice_lines(spark, tables_dir))


def periods(spark: SparkSession, tables_dir: str, split: str = SPLIT_TS) -> tuple[DataFrame, DataFrame]:
    return temporal_split(clean_table(spark, tables_dir), split)


def clean_sales_lines(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the cleaned sales lines as a parquet table (overwriting) and read it back.

    Later jobs read this table instead of re-cleaning raw lines. Without an
    ``output`` the table goes to a fresh folder under the checkpoint folder.
    """
    output = output or scratch_path(spark, "clean_sales_lines")
    cleaned = clean_table(spark, tables_dir)
    write_table(cleaned, output)
    return read_table(spark, output, cleaned.schema)


def customer_features(spark: SparkSession, tables_dir: str, split: str = SPLIT_TS) -> DataFrame:
    """Behaviour features per customer over lines before the split."""
    past, _ = periods(spark, tables_dir, split)
    return customer_features_op(past)


CUSTOMER_FEATURES_SQL = f"""
WITH {VALID_LINES_SQL}, {FEATURES_SQL.strip()}
SELECT customer_id, frequency, total_quantity, total_spent, avg_order_value, avg_price, std_price,
       unique_products, avg_quantity_per_order, spent_per_transaction, products_per_transaction
FROM features
"""


def future_spend(spark: SparkSession, tables_dir: str, split: str = SPLIT_TS) -> DataFrame:
    """Spend and line count per customer on or after the split."""
    _, later = periods(spark, tables_dir, split)
    return future_spend_op(later)


FUTURE_SPEND_SQL = f"""
WITH {VALID_LINES_SQL}, {FEATURES_SQL.strip()}
SELECT customer_id, future_spent, lines FROM target
"""


def cohort(spark: SparkSession, tables_dir: str, split: str = SPLIT_TS) -> DataFrame:
    past, later = periods(spark, tables_dir, split)
    return join_target(customer_features_op(past), future_spend_op(later))


def customer_baseline(spark: SparkSession, tables_dir: str, split: str = SPLIT_TS) -> DataFrame:
    """One row per returning customer: ten features and three targets."""
    labelled, _ = with_targets(cohort(spark, tables_dir, split))
    return labelled.select(*BASELINE_COLUMNS)


BASELINE_SQL = f"""
WITH {VALID_LINES_SQL}, {FEATURES_SQL.strip()}
SELECT customer_id, frequency, total_quantity, total_spent, avg_order_value, avg_price, std_price,
       unique_products, avg_quantity_per_order, spent_per_transaction, products_per_transaction,
       future_spent, log_future_spent, high_value
FROM labelled
"""


def returning_customer_cohort(spark: SparkSession, tables_dir: str, split: str = SPLIT_TS) -> DataFrame:
    """Cohort size, exact median future spend, high-value count and drop-outs."""
    past, later = periods(spark, tables_dir, split)
    feats = customer_features_op(past).select("customer_id", F.lit(1).alias("p"))
    target = future_spend_op(later).select("customer_id", "future_spent", F.lit(1).alias("f"))
    both = feats.join(target, on="customer_id", how="full_outer")
    members = both.where(F.col("p").isNotNull() & F.col("f").isNotNull())
    median = exact_median(members, "future_spent")
    return both.agg(
        F.count_if(F.col("p").isNotNull() & F.col("f").isNotNull()).cast("bigint").alias("customers"),
        F.lit(median).cast("double").alias("median_future_spent"),
        F.count_if(F.col("p").isNotNull() & F.col("f").isNotNull() & (F.col("future_spent") > F.lit(median)))
        .cast("bigint")
        .alias("high_value_customers"),
        F.count_if(F.col("f").isNull()).cast("bigint").alias("dropped_past_only"),
        F.count_if(F.col("p").isNull()).cast("bigint").alias("dropped_future_only"),
    )


RETURNING_CUSTOMER_COHORT_SQL = f"""
WITH {VALID_LINES_SQL}, {FEATURES_SQL.strip()},
m AS (SELECT median(future_spent) AS med FROM cohort)
SELECT (SELECT count(*) FROM cohort) AS customers,
       (SELECT med FROM m) AS median_future_spent,
       (SELECT count(*) FROM cohort, m WHERE future_spent > m.med) AS high_value_customers,
       (SELECT count(*) FROM features WHERE customer_id NOT IN (SELECT customer_id FROM target)) AS dropped_past_only,
       (SELECT count(*) FROM target WHERE customer_id NOT IN (SELECT customer_id FROM features)) AS dropped_future_only
"""


def high_value_labels(spark: SparkSession, tables_dir: str, split: str = SPLIT_TS) -> DataFrame:
    """Future spend, its log and the strictly-above-median flag per cohort member."""
    return customer_baseline(spark, tables_dir, split).select(
        "customer_id", "future_spent", "log_future_spent", "high_value"
    )


HIGH_VALUE_LABELS_SQL = f"""
WITH {VALID_LINES_SQL}, {FEATURES_SQL.strip()}
SELECT customer_id, future_spent, log_future_spent, high_value FROM labelled
"""


def customer_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first n returning customers by customer number."""
    base = customer_baseline(spark, tables_dir)
    return base.orderBy("customer_id").limit(n).select(
        "customer_id", "frequency", "total_spent", "future_spent", "high_value"
    )


CUSTOMER_PREVIEW_SQL = f"""
WITH {VALID_LINES_SQL}, {FEATURES_SQL.strip()}
SELECT customer_id, frequency, total_spent, future_spent, high_value FROM labelled ORDER BY customer_id LIMIT 5
"""


def approx_median_future_spend(
    spark: SparkSession, tables_dir: str, accuracy: int = 10000, split: str = SPLIT_TS
) -> DataFrame:
    """Median future spend of the cohort from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per task
    and merges them, so the rank error is at most n / accuracy whatever n.
    """
    members = cohort(spark, tables_dir, split)
    return members.agg(
        F.count("*").alias("customers"),
        F.percentile_approx("future_spent", 0.5, accuracy).cast("double").alias("median_estimate"),
    )


def prepare_customer_baseline(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    split: str = SPLIT_TS,
) -> DataFrame:
    """Whole preparation job.

    Reads the raw lines with a fixed schema, reports their profile (row
    count, nulls per column) and cancellation count, writes the cleaned
    lines and the customer table (both overwriting), and returns the
    customer table as written. The reports are saved beside the tables.
    """
    output_dir = output_dir or scratch_path(spark, "prepare")
    raw = read_invoice_lines(spark, tables_dir)
    write_table(null_profile(raw), f"{output_dir}/raw_profile")
    write_table(cancellation_counts(raw), f"{output_dir}/cancellations")
    cleaned = clean_lines(raw)
    write_table(cleaned, f"{output_dir}/clean_transactions")
    clean = read_table(spark, f"{output_dir}/clean_transactions", cleaned.schema)
    past, later = temporal_split(clean, split)
    labelled, _ = with_targets(join_target(customer_features_op(past), future_spend_op(later)))
    baseline = labelled.select(*BASELINE_COLUMNS)
    write_table(baseline, f"{output_dir}/customer_baseline")
    return read_table(spark, f"{output_dir}/customer_baseline", baseline.schema)
