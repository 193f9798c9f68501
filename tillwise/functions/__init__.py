"""Column expressions shared by the operators (all JVM-side built-ins)."""

from tillwise.functions.columns import (
    customer_key,
    is_anonymous,
    is_cancellation,
    is_valid_sale,
    line_total,
    money_to_double,
    month_end,
    seeded_hash,
)

__all__ = [
    "customer_key",
    "is_anonymous",
    "is_cancellation",
    "is_valid_sale",
    "line_total",
    "money_to_double",
    "month_end",
    "seeded_hash",
]
