"""Cleaning of raw invoice lines into valid sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import (
    customer_key,
    is_anonymous,
    is_cancellation,
    is_valid_sale,
    line_total,
)

CLEAN_COLUMNS = [
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "price",
    "customer_id",
    "country",
    "line_total",
]


def drop_anonymous(df: DataFrame, customer: str = "customer_id") -> DataFrame:
    """Keep lines that name a customer (null and NaN ids are dropped)."""
    return df.where(~is_anonymous(customer))


def flag_cancellations(df: DataFrame, invoice: str = "invoice", prefix: str = "C") -> DataFrame:
    return df.withColumn("is_cancelled", is_cancellation(invoice, prefix))


def cancellation_counts(df: DataFrame) -> DataFrame:
    """Lines with a customer, and how many of them are cancellations.

    Repeated rows count each time; quantity and price play no part.
    """
    named = drop_anonymous(df.select("invoice", "customer_id"))
    return named.agg(
        F.count("*").alias("lines_with_customer"),
        F.count_if(is_cancellation("invoice")).cast("bigint").alias("cancelled_lines"),
    )


def valid_sales(df: DataFrame) -> DataFrame:
    """Lines with a customer, not cancelled, quantity > 0 and price > 0."""
    return df.where(is_valid_sale())


def with_line_total(df: DataFrame) -> DataFrame:
    return df.withColumn("line_total", line_total())


def clean_lines(raw: DataFrame) -> DataFrame:
    """Raw invoice lines to the cleaned sales-line table.

    One row per valid input row (repeats stay), text kept exactly,
    ``customer_id`` as a bigint and the exact decimal ``line_total``.
    """
    return (
        valid_sales(raw)
        .withColumn("customer_id", customer_key())
        .withColumn("line_total", line_total())
        .select(*CLEAN_COLUMNS)
    )


def temporal_split(df: DataFrame, split: str, ts: str = "invoice_ts") -> tuple[DataFrame, DataFrame]:
    """Lines strictly before ``split`` and lines at or after it."""
    cut = F.lit(split).cast("timestamp_ntz")
    return df.where(F.col(ts) < cut), df.where(F.col(ts) >= cut)
