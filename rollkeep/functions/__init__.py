"""Column expressions shared by the operators."""

from rollkeep.functions.measures import (
    DEFAULT_LG_K,
    amount_total,
    lines_count,
    orders_estimate,
    orders_exact,
)

__all__ = [
    "DEFAULT_LG_K",
    "amount_total",
    "lines_count",
    "orders_estimate",
    "orders_exact",
]
