"""Fixed-schema readers and an overwriting writer.

Every reader declares its schema, so nothing is inferred and a file with a
drifted schema fails loudly instead of changing types downstream. Parquet
readers let Catalyst push filters and column pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INVOICE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_ts", T.TimestampNTZType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("customer_id", T.DoubleType()),
        T.StructField("country", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

EXPORT_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

STOCK_ITEMS_SCHEMA = T.StructType(
    [
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("list_price", T.DoubleType()),
        T.StructField("category", T.StringType()),
        T.StructField("first_listed", T.TimestampNTZType()),
    ]
)

SEGMENT_POINTS_SCHEMA = T.StructType(
    [
        T.StructField("point_id", T.LongType()),
        T.StructField("tier", T.IntegerType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
    ]
)

MODEL_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("row_id", T.LongType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("score", T.DoubleType()),
    ]
)

# Header names of the raw CSV export and the column each one becomes.
CSV_COLUMNS = {
    "Invoice": "invoice",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_ts",
    "Price": "price",
    "Customer ID": "customer_id",
    "Country": "country",
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` stored as parquet under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a stored table; with a schema nothing is inferred."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", "true").option("escape", '"')
    return reader.load(path)


def read_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "invoice_lines"), INVOICE_LINES_SCHEMA)


def read_export_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "export_rows"), EXPORT_ROWS_SCHEMA)


def read_stock_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "stock_items"), STOCK_ITEMS_SCHEMA)


def read_segment_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "segment_points"), SEGMENT_POINTS_SCHEMA)


def read_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "model_scores"), MODEL_SCORES_SCHEMA)


def read_transactions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Scan headed CSV exports of invoice lines into the invoice-line schema.

    All columns are read as text (no inference), then the eight known
    headers are renamed and cast; unknown headers pass through as text.
    Quoted fields may hold commas and doubled quotes. ``Customer ID`` keeps
    its float form (``13085.0``), as in the stored line table.
    """
    raw = (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("inferSchema", "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    cols = []
    for name in raw.columns:
        target = CSV_COLUMNS.get(name.lstrip("﻿"))
        c = F.col(f"`{name}`")
        if target is None:
            cols.append(c)
        elif target == "quantity":
            cols.append(F.expr(f"try_cast(`{name}` as bigint)").alias(target))
        elif target in ("price", "customer_id"):
            cols.append(F.expr(f"try_cast(`{name}` as double)").alias(target))
        elif target == "invoice_ts":
            cols.append(F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")).cast(T.TimestampNTZType()).alias(target))
        else:
            cols.append(c.alias(target))
    return raw.select(*cols)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Write ``df`` to ``path``, replacing any earlier run.

    The write is parallel: one file per task, no ``coalesce(1)``.
    """
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true").option("escape", '"')
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_transactions_csv(df: DataFrame, path: str) -> str:
    """Write invoice lines as headed CSV in the export layout (overwriting).

    Known columns get their export header back and timestamps are written
    as ``yyyy-MM-dd HH:mm:ss``, so ``read_transactions_csv`` reads the
    files back to the same rows.
    """
    back = {v: k for k, v in CSV_COLUMNS.items()}
    cols = []
    for name in df.columns:
        c = F.col(f"`{name}`")
        if name == "invoice_ts":
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        cols.append(c.alias(back.get(name, name)))
    (
        df.select(*cols)
        .write.mode("overwrite")
        .option("header", "true")
        .option("escape", '"')
        .option("nullValue", "")
        .csv(path)
    )
    return path
