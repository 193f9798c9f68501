"""Global ranks, running sums, exact quantiles and seeded splits.

An unpartitioned ``Window`` sorts everything in one task. Instead these
operators range-partition the rows (Spark samples the sort key, so a value
shared by many rows is split by the tie-break columns), count each range,
turn the counts into offsets, and finish with a window inside each range.
Every task holds one range; only per-range counts reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import seeded_hash
from tillwise.session import cut_lineage


def _as_cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _range_count(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def global_running_sums(
    df: DataFrame,
    order: Sequence[str | Column],
    weights: dict[str, Column] | None = None,
    by: Sequence[str] = (),
    partitions: int | None = None,
    suffix: str = "_before",
) -> DataFrame:
    """Add, per weight, the sum of that weight over all rows that sort earlier.

    ``order`` must be a total order within each ``by`` group (add a unique
    tie-break) when ranks must be distinct. ``by`` should have few values:
    per-range offsets for every group are broadcast.
    With no weights a single column ``rank`` (0-based) is added.
    """
    by = list(by)
    order_cols = _as_cols(order)
    if not weights:
        weights = {"rank": F.lit(1).cast("bigint")}
        names = {"rank": "rank"}
    else:
        names = {w: f"{w}{suffix}" for w in weights}
    ranged = df.repartitionByRange(_range_count(df, partitions), *[F.col(b) for b in by], *order_cols)
    ranged = ranged.withColumn("_range", F.spark_partition_id())
    for w, expr in weights.items():
        ranged = ranged.withColumn(f"_w_{w}", expr)
    ranged = cut_lineage(ranged)

    totals = ranged.groupBy("_range", *by).agg(*[F.sum(f"_w_{w}").alias(f"_t_{w}") for w in weights])
    prior = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range", *by, *[F.coalesce(F.sum(f"_t_{w}").over(prior), F.lit(0)).alias(f"_o_{w}") for w in weights]
    )
    inside = Window.partitionBy("_range", *by).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    out = ranged.join(F.broadcast(offsets), on=["_range", *by])
    for w in weights:
        out = out.withColumn(names[w], F.col(f"_o_{w}") + F.coalesce(F.sum(f"_w_{w}").over(inside), F.lit(0)))
    drop = ["_range"] + [f"_w_{w}" for w in weights] + [f"_o_{w}" for w in weights]
    return out.drop(*drop)


def global_rank(
    df: DataFrame, order: Sequence[str | Column], by: Sequence[str] = (), partitions: int | None = None, name: str = "rank"
) -> DataFrame:
    """0-based position of each row in ``order`` (within ``by`` groups)."""
    ranked = global_running_sums(df, order, None, by, partitions)
    return ranked.withColumnRenamed("rank", name) if name != "rank" else ranked


def exact_quantiles(df: DataFrame, column: str, probabilities: Sequence[float]) -> list[float | None]:
    """Exact quantiles with linear interpolation (NumPy's default).

    Equal values are first counted together, so a value held by a third of
    all rows is one row here. Distinct values are then ranked with running
    counts; only the few values around each wanted rank reach the driver.
    """
    values = df.select(F.col(column).alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    counted = values.groupBy("v").agg(F.count("*").alias("c"))
    cum = global_running_sums(counted, ["v"], {"c": F.col("c")})
    cum = cum.withColumn("lo", F.col("c_before")).withColumn("hi", F.col("c_before") + F.col("c") - 1)
    n_row = cum.agg(F.sum("c").alias("n")).first()
    n = int(n_row["n"] or 0)
    if n == 0:
        return [None for _ in probabilities]
    wanted: dict[int, float] = {}
    positions = []
    for p in probabilities:
        pos = p * (n - 1)
        k0 = int(math.floor(pos))
        k1 = min(k0 + 1, n - 1)
        positions.append((pos, k0, k1))
        wanted[k0] = 0.0
        wanted[k1] = 0.0
    ranks = sorted(wanted)
    cond = None
    for k in ranks:
        c = (F.col("lo") <= k) & (F.col("hi") >= k)
        cond = c if cond is None else (cond | c)
    rows = cum.where(cond).select("v", "lo", "hi").collect()
    for k in ranks:
        for r in rows:
            if r["lo"] <= k <= r["hi"]:
                wanted[k] = float(r["v"])
                break
    out = []
    for pos, k0, k1 in positions:
        frac = pos - k0
        out.append(wanted[k0] + (wanted[k1] - wanted[k0]) * frac if k1 != k0 else wanted[k0])
    return out


def exact_median(df: DataFrame, column: str) -> float | None:
    """Median; the mean of the two middle values for an even count."""
    return exact_quantiles(df, column, [0.5])[0]


def holdout_split(
    df: DataFrame, key: str, test_size: float = 0.2, seed: int = 42, partitions: int | None = None
) -> DataFrame:
    """Seeded, shuffled train/test split with exactly ceil(test_size * n) test rows.

    Rows are ordered by a seeded hash of the key, so the split does not
    depend on partitioning; the first ceil(test_size * n) are the test part.
    """
    hashed = df.withColumn("_h", seeded_hash(seed, "holdout", key))
    n = hashed.count()
    n_test = int(math.ceil(test_size * n - 1e-9))
    ranked = global_rank(hashed, ["_h", key], partitions=partitions, name="_pos")
    return ranked.withColumn("is_test", F.col("_pos") < F.lit(n_test)).drop("_h", "_pos")


def assign_folds(
    df: DataFrame,
    key: str,
    k: int = 5,
    seed: int = 42,
    stratify: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Seeded shuffled folds 0..k-1 whose sizes differ by at most one.

    With ``stratify`` the rule holds within every class, which keeps the
    class shares of all folds alike.
    """
    purpose = "strata" if stratify else "folds"
    hashed = df.withColumn("_h", seeded_hash(seed, purpose, key))
    by = [stratify] if stratify else []
    ranked = global_rank(hashed, ["_h", key], by=by, partitions=partitions, name="_pos")
    return ranked.withColumn("fold", (F.col("_pos") % k).cast("int")).drop("_h", "_pos")


def sample_rows(df: DataFrame, n: int, seed: int = 42, purpose: str = "sample", keys: Sequence[str] | None = None) -> DataFrame:
    """Seeded sample of min(n, rows) rows without replacement.

    Rows are ordered by a seeded hash of ``keys`` (all columns by default,
    so identical rows are interchangeable) and the first n are kept; Spark
    runs this as a distributed top-n, so only n rows per task move.
    """
    keys = list(keys or df.columns)
    hashed = df.withColumn("_h", seeded_hash(seed, purpose, *keys))
    return hashed.orderBy("_h", *keys).limit(n).drop("_h")
