"""Per-customer features, targets and scaling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.ranking import exact_median
from tillwise.session import cut_lineage

FEATURE_COLUMNS = [
    "frequency",
    "total_quantity",
    "total_spent",
    "avg_order_value",
    "avg_price",
    "std_price",
    "unique_products",
    "avg_quantity_per_order",
    "spent_per_transaction",
    "products_per_transaction",
]

# The six features that describe a customer for segmentation, in order.
SEGMENT_FEATURES = [
    "frequency",
    "total_quantity",
    "total_spent",
    "avg_price",
    "unique_products",
    "spent_per_transaction",
]


def customer_features(clean: DataFrame) -> DataFrame:
    """Behaviour features per customer over cleaned lines.

    Distinct invoices and products are counted apart from the sums: each
    pass then shuffles only its own short rows, combined per task first, so a
    customer with a tenth of all lines never lands whole in one task.
    Money is summed as exact decimals.
    """
    sums = clean.groupBy("customer_id").agg(
        F.sum("quantity").alias("total_quantity"),
        F.sum("line_total").alias("_spent"),
        F.count("*").alias("_lines"),
        F.avg("price").alias("avg_price"),
        F.stddev_samp("price").alias("_std"),
    )
    invoices = clean.select("customer_id", "invoice").distinct().select("customer_id", F.col("invoice").isNotNull().cast("long").alias("_i"), F.lit(0).cast("long").alias("_p"))
    products = clean.select("customer_id", "stock_code").distinct().select("customer_id", F.lit(0).cast("long").alias("_i"), F.col("stock_code").isNotNull().cast("long").alias("_p"))
    counts = invoices.unionByName(products).groupBy(F.col("customer_id").alias("_id")).agg(F.sum("_i").alias("frequency"), F.sum("_p").alias("unique_products"))
    agg = sums.join(counts, F.col("customer_id").eqNullSafe(F.col("_id")))
    spent = F.col("_spent").cast("double")
    return agg.select(
        "customer_id",
        F.col("frequency").cast("bigint").alias("frequency"),
        F.col("total_quantity").cast("bigint").alias("total_quantity"),
        spent.alias("total_spent"),
        (spent / F.col("_lines")).alias("avg_order_value"),
        F.col("avg_price").cast("double").alias("avg_price"),
        F.coalesce(F.col("_std"), F.lit(0.0)).alias("std_price"),
        F.col("unique_products").cast("bigint").alias("unique_products"),
        (F.col("total_quantity") / F.col("frequency")).alias("avg_quantity_per_order"),
        (spent / F.col("frequency")).alias("spent_per_transaction"),
        (F.col("unique_products") / F.col("frequency")).alias("products_per_transaction"),
    )


def future_spend(clean: DataFrame) -> DataFrame:
    """Total spend and line count per customer over target-period lines."""
    return clean.groupBy("customer_id").agg(
        F.sum("line_total").cast("double").alias("future_spent"),
        F.count("*").alias("lines"),
    )


def join_target(features: DataFrame, target: DataFrame) -> DataFrame:
    """Customers seen in both periods (inner equi-join on the key)."""
    return features.join(target.select("customer_id", "future_spent"), on="customer_id", how="inner")


def with_targets(cohort: DataFrame, median: float | None = None) -> tuple[DataFrame, float | None]:
    """Add ln(1 + future_spent) and the high-value flag (strictly above median).

    The median is exact and computed distributedly; only the scalar comes
    back to the driver and is folded into the plan as a literal. The cohort is
    stored first, so that its lines are not aggregated again for the labels.
    """
    if median is None:
        cohort = cut_lineage(cohort)
        median = exact_median(cohort, "future_spent")
    flag = (F.col("future_spent") > F.lit(median)).cast("int") if median is not None else F.lit(0)
    out = cohort.withColumn("log_future_spent", F.log1p("future_spent")).withColumn("high_value", flag)
    return out, median


def fit_standardizer(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation per column; a zero deviation becomes 1."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    out = {}
    for c in columns:
        m = row[f"m_{c}"] or 0.0
        s = row[f"s_{c}"]
        out[c] = (float(m), float(s) if s and s > 0 else 1.0)
    return out


def apply_standardizer(df: DataFrame, stats: dict[str, tuple[float, float]], columns: Sequence[str] | None = None) -> DataFrame:
    columns = list(columns or stats)
    return df.withColumns({c: (F.col(c) - F.lit(stats[c][0])) / F.lit(stats[c][1]) for c in columns})


def fit_array_standardizer(df: DataFrame, column: str, dims: int) -> list[tuple[float, float]]:
    """Mean and population deviation of every position of an array column."""
    aggs = []
    for j in range(dims):
        v = F.element_at(column, j + 1)
        aggs += [F.avg(v).alias(f"m{j}"), F.stddev_pop(v).alias(f"s{j}")]
    row = df.agg(*aggs).first()
    out = []
    for j in range(dims):
        s = row[f"s{j}"]
        out.append((float(row[f"m{j}"] or 0.0), float(s) if s and s > 0 else 1.0))
    return out


def apply_array_standardizer(df: DataFrame, column: str, stats: list[tuple[float, float]], out: str = "scaled") -> DataFrame:
    """z-score every position of an array column with the given moments."""
    parts = [(F.element_at(column, j + 1) - F.lit(m)) / F.lit(s) for j, (m, s) in enumerate(stats)]
    return df.withColumn(out, F.array(*parts))


def standardize_array(df: DataFrame, column: str = "features", dims: int = 6, out: str = "scaled") -> DataFrame:
    return apply_array_standardizer(df, column, fit_array_standardizer(df, column, dims), out)
