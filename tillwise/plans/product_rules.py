"""Rules job: products often bought together among the most common products.

Plan: one scan of valid lines, a top-50 count (distributed top-n), a
broadcast semi-join of the lines to those 50 codes, baskets grouped by
invoice, FP-growth itemsets, and rules joined back to the itemsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import itemsets as ops
from tillwise.operators.cleaning import clean_lines
from tillwise.plans.common import VALID_LINES_SQL
from tillwise.session import cut_lineage
from tillwise.sources.tables import read_invoice_lines

TOP_PRODUCTS = 50
MIN_SUPPORT = 0.03
MIN_LIFT = 1.5
TOP_RULES = 10


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_lines(read_invoice_lines(spark, tables_dir)).select("invoice", "stock_code", "quantity")


def top_products_by_lines(spark: SparkSession, tables_dir: str, n: int = TOP_PRODUCTS) -> DataFrame:
    """The n products on the most valid lines; rank 1 is the most frequent."""
    return ops.top_items(_valid(spark, tables_dir), "stock_code", n).select("rank", "stock_code", "lines")


TOP_PRODUCTS_BY_LINES_SQL = f"""
WITH {VALID_LINES_SQL},
c AS (SELECT stock_code, count(*) AS lines FROM valid GROUP BY stock_code)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, stock_code) AS INTEGER) AS rank, stock_code, lines
FROM c ORDER BY lines DESC, stock_code LIMIT 50
"""


def invoice_baskets(spark: SparkSession, tables_dir: str, n: int = TOP_PRODUCTS) -> DataFrame:
    """One basket per invoice holding any of the top products (summed quantity > 0)."""
    lines = _valid(spark, tables_dir)
    top = ops.top_items(lines, "stock_code", n)
    return ops.baskets(ops.keep_items(lines, top, "stock_code"))


INVOICE_BASKETS_SQL = f"""
WITH {VALID_LINES_SQL},
c AS (SELECT stock_code, count(*) AS lines FROM valid GROUP BY stock_code),
top AS (SELECT stock_code FROM c ORDER BY lines DESC, stock_code LIMIT 50),
q AS (SELECT invoice, stock_code, sum(quantity) AS q FROM valid WHERE stock_code IN (SELECT stock_code FROM top)
      GROUP BY invoice, stock_code HAVING sum(quantity) > 0)
SELECT invoice, list_sort(list(stock_code)) AS items, CAST(count(*) AS INTEGER) AS size FROM q GROUP BY invoice
"""


def _itemsets(spark: SparkSession, tables_dir: str, min_support: float) -> tuple[DataFrame, int]:
    return ops.frequent_itemsets(invoice_baskets(spark, tables_dir), min_support)


def frequent_itemsets(spark: SparkSession, tables_dir: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Every product set in at least ``min_support`` of the top-product baskets."""
    sets, _ = _itemsets(spark, tables_dir, min_support)
    return sets


_ITEMSETS_SQL = f"""
WITH RECURSIVE {VALID_LINES_SQL},
c AS (SELECT stock_code, count(*) AS lines FROM valid GROUP BY stock_code),
top AS (SELECT stock_code FROM c ORDER BY lines DESC, stock_code LIMIT 50),
q AS (SELECT invoice, stock_code FROM valid WHERE stock_code IN (SELECT stock_code FROM top)
      GROUP BY invoice, stock_code HAVING sum(quantity) > 0),
b AS (SELECT invoice, list(stock_code) AS items FROM q GROUP BY invoice),
n AS (SELECT count(*) AS n FROM b),
single AS (SELECT stock_code AS item, count(*) AS freq FROM q GROUP BY stock_code),
fi(items, last, freq) AS (
  SELECT [item], item, freq FROM single, n WHERE freq * 100 >= 3 * n.n
  UNION ALL
  SELECT list_append(fi.items, s.item), s.item,
         (SELECT count(*) FROM b WHERE list_has_all(b.items, list_append(fi.items, s.item)))
  FROM fi JOIN single s ON s.item > fi.last, n
  WHERE s.freq * 100 >= 3 * n.n
    AND (SELECT count(*) FROM b WHERE list_has_all(b.items, list_append(fi.items, s.item))) * 100 >= 3 * n.n
)"""

FREQUENT_ITEMSETS_SQL = (
    _ITEMSETS_SQL
    + """
SELECT items, CAST(freq AS BIGINT) AS freq, freq / (SELECT n FROM n) AS support FROM fi
"""
)


def association_rules(
    spark: SparkSession, tables_dir: str, min_support: float = MIN_SUPPORT, min_lift: float = MIN_LIFT
) -> DataFrame:
    """Every rule between frequent product sets with lift at least ``min_lift``."""
    sets, n = _itemsets(spark, tables_dir, min_support)
    return ops.association_rules(sets, n, min_lift)


_RULES_SQL = (
    _ITEMSETS_SQL
    + """,
sets AS (SELECT items, freq FROM fi WHERE len(items) >= 2),
splits AS (
  SELECT freq AS s_freq,
         list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS antecedent,
         list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 0) AS consequent
  FROM sets, range(1, (1 << len(items)) - 1) t(m)
),
rules AS (
  SELECT s.antecedent, s.consequent, a.freq AS a_freq, c.freq AS c_freq, s.s_freq, (SELECT n FROM n) AS n
  FROM splits s JOIN fi a ON a.items = s.antecedent JOIN fi c ON c.items = s.consequent
  WHERE CAST(s.s_freq AS HUGEINT) * (SELECT n FROM n) * 2 >= CAST(a.freq AS HUGEINT) * c.freq * 3
)"""
)

ASSOCIATION_RULES_SQL = (
    _RULES_SQL
    + """
SELECT antecedent, consequent, a_freq / n AS antecedent_support, c_freq / n AS consequent_support,
       s_freq / n AS support, s_freq / a_freq AS confidence,
       (s_freq * CAST(n AS DOUBLE)) / (CAST(a_freq AS DOUBLE) * c_freq) AS lift
FROM rules
"""
)


def top_rules_by_lift(spark: SparkSession, tables_dir: str, n: int = TOP_RULES) -> DataFrame:
    """The n rules with the highest lift; rank 1 is the highest."""
    return ops.top_rules(association_rules(spark, tables_dir), n).select(
        "rank", "antecedent", "consequent", "support", "confidence", "lift"
    )


TOP_RULES_BY_LIFT_SQL = (
    _RULES_SQL
    + """,
scored AS (
  SELECT antecedent, consequent, s_freq / n AS support, s_freq / a_freq AS confidence,
         (s_freq * CAST(n AS DOUBLE)) / (CAST(a_freq AS DOUBLE) * c_freq) AS lift
  FROM rules
)
SELECT CAST(row_number() OVER (ORDER BY lift DESC, array_to_string(antecedent, ','), array_to_string(consequent, ',')) AS INTEGER) AS rank,
       antecedent, consequent, support, confidence, lift
FROM scored ORDER BY lift DESC, array_to_string(antecedent, ','), array_to_string(consequent, ',') LIMIT 10
"""
)


def mine_product_rules(
    spark: SparkSession,
    tables_dir: str,
    top_products: int = TOP_PRODUCTS,
    min_support: float = MIN_SUPPORT,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """Whole rules job from cleaned lines to the rule table."""
    lines = _valid(spark, tables_dir)
    top = ops.top_items(lines, "stock_code", top_products)
    basket_df = ops.baskets(ops.keep_items(lines, top, "stock_code")).cache()
    sets, n = ops.frequent_itemsets(basket_df, min_support)
    rules = ops.association_rules(sets, n, min_lift)
    return rules.select("antecedent", "consequent", "support", "confidence", "lift")


MINE_PRODUCT_RULES_SQL = (
    _RULES_SQL
    + """
SELECT antecedent, consequent, s_freq / n AS support, s_freq / a_freq AS confidence,
       (s_freq * CAST(n AS DOUBLE)) / (CAST(a_freq AS DOUBLE) * c_freq) AS lift
FROM rules
"""
)


def recommend_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that each customer has not bought yet but the mined rules suggest, best first."""
    rules = cut_lineage(mine_product_rules(spark, tables_dir))
    return ops.recommend(clean_lines(read_invoice_lines(spark, tables_dir)), rules)


RECOMMEND_PRODUCTS_SQL = (
    _RULES_SQL
    + """,
owned AS (SELECT customer_id, list(DISTINCT stock_code) AS items FROM valid GROUP BY customer_id),
offers AS (
  SELECT customer_id, unnest(consequent) AS stock_code, items, s_freq / a_freq AS confidence,
         (s_freq * CAST(n AS DOUBLE)) / (CAST(a_freq AS DOUBLE) * c_freq) AS lift
  FROM owned JOIN rules ON list_has_all(items, antecedent)
),
best AS (
  SELECT customer_id, stock_code, max(confidence) AS confidence, max(lift) AS lift
  FROM offers WHERE NOT list_contains(items, stock_code) GROUP BY customer_id, stock_code
)
SELECT customer_id,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY confidence DESC, lift DESC, stock_code) AS INTEGER) AS rank,
       stock_code, confidence, lift
FROM best
"""
)
