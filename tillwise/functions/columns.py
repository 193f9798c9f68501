"""Column expressions for invoice lines.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation and can be pushed towards the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Invoice numbers of cancellations start with this upper-case letter.
CANCELLATION_PREFIX = "C"

# Money is summed exactly as decimal(18,4), then turned into double at output.
MONEY_TYPE = "decimal(18,4)"


def is_anonymous(customer: str = "customer_id") -> Column:
    """True for a line without a customer; a NaN id counts as missing."""
    c = F.col(customer)
    return c.isNull() | F.isnan(c)


def is_cancellation(invoice: str = "invoice", prefix: str = CANCELLATION_PREFIX) -> Column:
    """True when the invoice text starts with the (case-sensitive) prefix."""
    return F.coalesce(F.col(invoice).startswith(prefix), F.lit(False))


def is_valid_sale(
    invoice: str = "invoice",
    quantity: str = "quantity",
    price: str = "price",
    customer: str = "customer_id",
) -> Column:
    """A sale that counts: a customer, not cancelled, positive quantity and price.

    NaN prices compare greater than 0 in Spark, so they are excluded
    explicitly; the positive-price rule also drops adjustments with a
    negative price and free lines.
    """
    p = F.col(price)
    return (
        ~is_anonymous(customer)
        & ~is_cancellation(invoice)
        & (F.col(quantity) > 0)
        & (p > 0)
        & ~F.isnan(p)
    )


def customer_key(customer: str = "customer_id") -> Column:
    """The whole-valued float customer number as a bigint (floor, no rounding)."""
    return F.floor(F.col(customer)).cast("bigint")


def line_total(quantity: str = "quantity", price: str = "price") -> Column:
    """quantity * price held exactly as decimal(18,4)."""
    return (F.col(quantity).cast("decimal(18,0)") * F.col(price).cast(MONEY_TYPE)).cast(MONEY_TYPE)


def money_to_double(c: Column) -> Column:
    return c.cast("double")


def month_end(ts: str | Column) -> Column:
    """Last calendar day of the month of a timestamp."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.last_day(F.to_date(col))


def seeded_hash(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A stable 52-bit integer from md5('seed:purpose:key...').

    The same seed gives the same value on any partitioning and in any
    engine that implements md5, so seeded shuffles are reproducible.
    """
    parts: list[Column] = [F.lit(f"{seed}:{purpose}")]
    for k in keys:
        col = F.col(k) if isinstance(k, str) else k
        parts.append(F.coalesce(col.cast("string"), F.lit("\u0000")))
    text = F.concat_ws(":", *parts)
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint")
