"""Monthly revenue kept current as invoice lines load (Structured Streaming).

Lines stream in load order. Valid lines are aggregated per calendar
month of the invoice, in Spark's state store, with exact decimal sums;
every trigger emits the months it changed (update mode), so a late line
updates a month already reported. The sink writes each batch's changed
months under its batch id, overwriting on replay, and the current table
is the latest version of every month. Restarts resume from the
checkpointed state, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import is_valid_sale, line_total, month_end
from tillwise.sources.tables import INVOICE_LINES_SCHEMA

UPDATES_SCHEMA = "month_end date, revenue decimal(38,4), lines bigint, late_lines bigint, batch_id bigint"


def monthly_updates(lines: DataFrame) -> DataFrame:
    """Streaming aggregate: revenue, lines and late lines per invoice month."""
    valid = lines.where(is_valid_sale()).select(
        month_end("invoice_ts").alias("month_end"), line_total().alias("line_total"), "loaded_at"
    )
    closes = F.to_timestamp_ntz(F.concat(F.date_add("month_end", 1).cast("string"), F.lit(" 23:59:59")))
    return valid.groupBy("month_end").agg(
        F.sum("line_total").cast("decimal(38,4)").alias("revenue"),
        F.count("*").alias("lines"),
        F.count_if(F.col("loaded_at") > closes).cast("bigint").alias("late_lines"),
    )


def run_monthly_stream(spark: SparkSession, source: str, output_dir: str, checkpoint: str, files_per_batch: int | None = 1, available_now: bool = True, pattern: str | None = None):
    """Run the stream over ``source``, a folder or a glob; without ``files_per_batch`` a batch takes all that has landed."""
    reader = spark.readStream.schema(INVOICE_LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    lines = reader.parquet(source)

    def sink(df: DataFrame, batch_id: int) -> None:
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{output_dir}/updates/batch={batch_id}"
        )

    writer = monthly_updates(lines).writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def current_months(spark: SparkSession, output_dir: str) -> DataFrame:
    """Latest reported figures of every month."""
    updates = spark.read.schema(UPDATES_SCHEMA).parquet(f"{output_dir}/updates")
    latest = Window.partitionBy("month_end").orderBy(F.col("batch_id").desc())
    return (
        updates.withColumn("_r", F.row_number().over(latest))
        .where(F.col("_r") == 1)
        .select("month_end", F.col("revenue").cast("double").alias("revenue"), "lines", "late_lines")
    )
