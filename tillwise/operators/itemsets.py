"""Baskets, frequent itemsets and association rules.

Itemsets come from MLlib's parallel FP-growth. Its support cut is a
rounded count, so it mines a hair below the wanted support and the exact
rule ``freq * 100 >= pct * n`` is applied afterwards. Rules are derived
from the itemsets themselves (every split of a frequent set), because
MLlib's own rule table only emits one-item consequents.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_items(lines: DataFrame, item: str = "stock_code", n: int = 50) -> DataFrame:
    """The n items on most lines (not units or invoices), ties by item; rank from 1."""
    counts = lines.groupBy(item).agg(F.count("*").alias("lines"))
    top = counts.orderBy(F.col("lines").desc(), F.col(item).asc()).limit(n)
    w = Window.orderBy(F.col("lines").desc(), F.col(item).asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def keep_items(lines: DataFrame, items: DataFrame, item: str = "stock_code") -> DataFrame:
    """Lines whose item is in ``items`` (a short list; broadcast semi-join)."""
    return lines.join(F.broadcast(items.select(item)), on=item, how="left_semi")


def baskets(lines: DataFrame, basket: str = "invoice", item: str = "stock_code", quantity: str = "quantity") -> DataFrame:
    """One row per basket: the items whose summed quantity is > 0, sorted.

    Quantities are combined per (basket, item) map-side first, so a basket
    that repeats an item many times is reduced before the basket shuffle.
    """
    per_item = lines.groupBy(basket, item).agg(F.sum(quantity).alias("_q")).where(F.col("_q") > 0)
    out = per_item.groupBy(basket).agg(F.sort_array(F.collect_set(item)).alias("items"))
    return out.withColumn("size", F.size("items").cast("int"))


def frequent_itemsets(baskets_df: DataFrame, min_support: float, items: str = "items") -> tuple[DataFrame, int]:
    """All item sets in at least ``min_support`` of the baskets, any size.

    Returns the itemsets (sorted ``items``, ``freq``, ``support``) and the
    number of baskets n.
    """
    n = baskets_df.count()
    schema = "items array<string>, freq bigint, support double"
    if n == 0:
        return baskets_df.sparkSession.createDataFrame([], schema), 0
    mined_support = max(min_support * (1 - 1e-6) - 1.0 / (2 * n), 0.0)
    model = FPGrowth(itemsCol=items, minSupport=mined_support, minConfidence=1.0).fit(baskets_df.select(items))
    freq = model.freqItemsets.select(F.sort_array("items").alias("items"), F.col("freq").cast("bigint"))
    pct = F.lit(min_support).cast("decimal(20,10)")
    exact = freq.where(F.col("freq").cast("decimal(38,10)") >= pct * F.lit(n).cast("decimal(38,10)"))
    return exact.withColumn("support", F.col("freq") / F.lit(n)), n


def association_rules(itemsets: DataFrame, n: int, min_lift: float) -> DataFrame:
    """Every rule A -> B with A, B disjoint, non-empty and A u B frequent.

    Each frequent set of size s >= 2 is split by the bitmasks 1 .. 2^s - 2;
    the support counts of A and B are looked up by joining the itemsets
    again (every subset of a frequent set is frequent). Lift is one
    division of counts, and the threshold is checked on exact decimals.
    """
    sets = itemsets.where(F.size("items") >= 2).select(F.col("items").alias("s_items"), F.col("freq").alias("s_freq"))
    masks = sets.withColumn(
        "mask", F.explode(F.sequence(F.lit(1), F.expr("shiftleft(1, size(s_items)) - 2")))
    )
    split = masks.select(
        "s_freq",
        F.expr("filter(s_items, (x, i) -> ((mask >> i) & 1) = 1)").alias("antecedent"),
        F.expr("filter(s_items, (x, i) -> ((mask >> i) & 1) = 0)").alias("consequent"),
    )
    lookup = itemsets.select("items", "freq")
    rules = split.join(
        lookup.withColumnsRenamed({"items": "antecedent", "freq": "a_freq"}), on="antecedent"
    ).join(lookup.withColumnsRenamed({"items": "consequent", "freq": "c_freq"}), on="consequent")
    num = F.col("s_freq").cast("decimal(38,0)") * F.lit(n).cast("decimal(38,0)")
    den = F.col("a_freq").cast("decimal(38,0)") * F.col("c_freq").cast("decimal(38,0)")
    keep = num >= den * F.lit(min_lift).cast("decimal(20,10)")
    return rules.where(keep).select(
        "antecedent",
        "consequent",
        (F.col("a_freq") / F.lit(n)).alias("antecedent_support"),
        (F.col("c_freq") / F.lit(n)).alias("consequent_support"),
        (F.col("s_freq") / F.lit(n)).alias("support"),
        (F.col("s_freq") / F.col("a_freq")).alias("confidence"),
        ((F.col("s_freq") * F.lit(float(n))) / (F.col("a_freq").cast("double") * F.col("c_freq"))).alias("lift"),
    )


def top_rules(rules: DataFrame, n: int = 10) -> DataFrame:
    """The n rules with the highest lift; ties by the joined antecedent, then consequent."""
    a = F.array_join("antecedent", ",")
    c = F.array_join("consequent", ",")
    top = rules.orderBy(F.col("lift").desc(), a, c).limit(n)
    w = Window.orderBy(F.col("lift").desc(), a, c)
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def recommend(purchases: DataFrame, rules: DataFrame, customer: str = "customer_id", item: str = "stock_code") -> DataFrame:
    """Items that a customer lacks but some applicable rule names, best first.

    A rule applies to a customer who has its whole antecedent. Each rule is
    looked up under one item of its antecedent, the one that the fewest
    customers have, and only for them is the rest compared. Returns
    ``customer, rank, item, confidence, lift`` with the highest confidence and
    the highest lift among the applicable rules; ties go by item.
    """
    named = rules.select(F.explode(F.array_union("antecedent", "consequent")).alias(item)).distinct()
    bought = purchases.select(customer, item).filter(F.col(customer).isNotNull()).distinct().join(named, item)
    counts = bought.groupBy(item).count()
    first = rules.withColumn("rule", F.struct("antecedent", "consequent", "confidence", "lift")).select("rule", F.explode("rule.antecedent").alias(item))
    rarest = first.join(counts, item).groupBy("rule").agg(F.min_by(item, F.struct("count", item)).alias(item))
    # A customer's list is no longer than the number of items in the rules.
    owned = bought.groupBy(customer).agg(F.collect_set(item).alias("owned"))
    candidates = owned.select(customer, "owned", F.explode("owned").alias(item)).join(rarest, item)
    applied = candidates.filter(F.size(F.array_except("rule.antecedent", "owned")) == 0)
    offers = applied.select(customer, F.explode(F.array_except("rule.consequent", "owned")).alias(item), "rule.confidence", "rule.lift")
    best = offers.groupBy(customer, item).agg(F.max("confidence").alias("confidence"), F.max("lift").alias("lift"))
    order = Window.partitionBy(customer).orderBy(F.desc("confidence"), F.desc("lift"), item)
    return best.select(customer, F.row_number().over(order).cast("int").alias("rank"), item, "confidence", "lift")
