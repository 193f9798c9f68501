"""As-of join: for every event, the latest earlier record with the same key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_before(events: DataFrame, records: DataFrame, keys: Sequence[str], at: str, value: Column, period: str = "month") -> DataFrame:
    """``events`` with ``found_at`` and ``found``: time and value of the latest record not after them.

    Both tables hold ``keys`` and the time ``at``; of records with the same
    keys and time the smallest ``value`` counts. Every event stays once, with
    nulls if there is no record, and so do events with a null key or time.

    Times are handled period by period, so that a key with very many rows is
    spread over many tasks: within a period a window finds the record, and what
    a period inherits comes from a table with one row per key and period.
    """
    found = records.groupBy(*keys, at).agg(F.min(value).alias("found"))
    asked = events.select(*keys, at).distinct().withColumn("asked", F.lit(True))
    part = F.date_trunc(period, F.col(at))
    times = found.join(asked, [*keys, at], "full").withColumns({"part": part, "record": F.when(F.col("found").isNotNull(), F.struct(F.col(at).alias("at"), "found"))})
    earlier = Window.partitionBy(*keys, "part").orderBy(at)
    within = times.withColumn("own", F.last("record", ignorenulls=True).over(earlier)).filter("asked")
    lasts = times.groupBy(*keys, "part").agg(F.max("record").alias("last"))
    before = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    inherited = lasts.withColumn("inherited", F.last("last", ignorenulls=True).over(before)).drop("last")
    answers = within.join(inherited, [*keys, "part"]).select(*keys, at, F.coalesce("own", "inherited").alias("answer"))
    return events.join(answers, [*keys, at], "left").select(*events.columns, F.col("answer.at").alias("found_at"), F.col("answer.found").alias("found"))
