"""Profiles and summaries of invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.functions.columns import month_end


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: Spark type, row count, nulls (NaN counts as null), share.

    All counts come from a single aggregation pass; the result is unpivoted
    into rows on the executors.
    """
    aggs = [F.count("*").alias("_rows")]
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        missing = c.isNull()
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(f"n_{field.name}"))
    counts = df.agg(*aggs)
    stack = ", ".join(
        f"'{f.name}', '{f.dataType.simpleString()}', `n_{f.name}`" for f in df.schema.fields
    )
    long = counts.selectExpr(
        "_rows", f"stack({len(df.schema.fields)}, {stack}) as (column_name, data_type, null_count)"
    )
    return long.select(
        "column_name",
        "data_type",
        F.col("_rows").cast("bigint").alias("row_count"),
        F.col("null_count").cast("bigint").alias("null_count"),
        F.when(F.col("_rows") > 0, F.bround(F.col("null_count") * 100.0 / F.col("_rows"), 1)).alias("null_percent"),
    )


def sales_summary(valid: DataFrame) -> DataFrame:
    """Count, first and last date and distinct customers of valid lines."""
    return valid.agg(
        F.count("*").alias("valid_lines"),
        F.to_date(F.min("invoice_ts")).alias("first_date"),
        F.to_date(F.max("invoice_ts")).alias("last_date"),
        F.count_distinct("customer_id").alias("customers"),
    )


def period_ranges(valid: DataFrame, split: str) -> DataFrame:
    """Date range, lines and customers of the periods before and after ``split``."""
    cut = F.lit(split).cast("timestamp_ntz")
    period = F.when(F.col("invoice_ts") < cut, F.lit("features")).otherwise(F.lit("target"))
    return (
        valid.withColumn("period", period)
        .groupBy("period")
        .agg(
            F.to_date(F.min("invoice_ts")).alias("first_date"),
            F.to_date(F.max("invoice_ts")).alias("last_date"),
            F.count("*").alias("lines"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )


def log_histogram(df: DataFrame, column: str, bins: int = 100) -> DataFrame:
    """Counts in ``bins`` bins of equal width on a log10 scale, empty bins kept.

    The min and max come back as two scalars and become literals; binning
    is a map-side combined group-by over at most ``bins`` keys; the grid of
    bins is generated by Spark and left-joined to the counts.
    """
    spark = df.sparkSession
    positive = df.where(F.col(column) > 0).select(F.log10(F.col(column).cast("double")).alias("x"))
    bounds = positive.agg(F.min("x").alias("a"), F.max("x").alias("b")).first()
    schema = "bin int, lower double, upper double, lines bigint"
    if bounds["a"] is None:
        return spark.createDataFrame([], schema)
    a, b = float(bounds["a"]), float(bounds["b"])
    if a == b:
        raw_bin = F.lit(1)
    else:
        raw_bin = F.floor((F.col("x") - F.lit(a)) / F.lit((b - a) / bins)).cast("int") + 1
    counted = (
        positive.select(F.least(F.greatest(raw_bin, F.lit(1)), F.lit(bins)).alias("bin"))
        .groupBy("bin")
        .agg(F.count("*").alias("lines"))
    )
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if a == b:
        lower = upper = F.lit(10.0**a)
    else:
        w = (b - a) / bins
        lower = F.pow(F.lit(10.0), F.lit(a) + (F.col("bin") - 1) * F.lit(w))
        upper = F.pow(F.lit(10.0), F.lit(a) + F.col("bin") * F.lit(w))
    return grid.join(counted, on="bin", how="left").select(
        "bin",
        lower.alias("lower"),
        upper.alias("upper"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
    )


def revenue_by(df: DataFrame, key: str, amount: str = "line_total") -> DataFrame:
    """Exact revenue per non-null key value (text compared exactly)."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.sum(amount).cast("double").alias("revenue"))
    )


def top_by(df: DataFrame, value: str, key: str, n: int) -> DataFrame:
    """The n rows with the largest ``value``, ties by ``key``; rank from 1.

    Spark plans this as a distributed top-n (``TakeOrderedAndProject``);
    the rank is numbered over those n rows only.
    """
    top = df.orderBy(F.col(value).desc(), F.col(key).asc()).limit(n)
    w = Window.orderBy(F.col(value).desc(), F.col(key).asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def monthly_revenue(valid_with_total: DataFrame) -> DataFrame:
    """Revenue and lines per calendar month with zero-filled gaps.

    The per-month aggregate is tiny (one row per month); the calendar is a
    Spark-generated sequence from the first to the last month.
    """
    per_month = valid_with_total.groupBy(month_end("invoice_ts").alias("month_end")).agg(
        F.sum("line_total").alias("_revenue"), F.count("*").alias("lines")
    )
    span = per_month.agg(F.min("month_end").alias("first"), F.max("month_end").alias("last"))
    calendar = span.where(F.col("first").isNotNull()).select(
        F.explode(
            F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.expr("interval 1 month"))
        ).alias("month_start")
    ).select(F.last_day("month_start").alias("month_end"))
    return calendar.join(per_month, on="month_end", how="left").select(
        "month_end",
        F.coalesce(F.col("_revenue").cast("double"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
    )


def late_lines(df: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Per invoice month: lines, lines loaded more than a day late, worst delay."""
    delay = F.datediff(F.to_date("loaded_at"), F.to_date("invoice_ts"))
    return (
        df.select(month_end("invoice_ts").alias("month_end"), delay.alias("delay_days"))
        .groupBy("month_end")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(F.col("delay_days") > late_after_days).cast("bigint").alias("late_lines"),
            F.max("delay_days").cast("int").alias("max_delay_days"),
        )
    )


DUPLICATE_KEY = [
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "price",
    "customer_id",
    "country",
]


def duplicate_lines(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Groups of identical lines (load time ignored) with more than one copy.

    Grouping treats nulls as equal. The group-by is combined map-side, so a
    line copied many times is counted without being gathered.
    """
    key = key or DUPLICATE_KEY
    return (
        df.groupBy(*key)
        .agg(F.count("*").alias("copies"), F.count_distinct("loaded_at").alias("loads"))
        .where(F.col("copies") > 1)
    )
