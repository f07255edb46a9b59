"""Declared layouts and readers for order documents, the landed feed and stored totals."""

from rollkeep.sources.layout import (
    FEED_LAYOUT,
    ITEM_TYPE,
    ITEMS_TYPE,
    ORDER_LAYOUT,
    ORDER_LAYOUT_ITEMS_AS_STRUCT,
    ROLLUP_LAYOUT,
    TOTALS_LAYOUT,
    order_layout_ddl,
)
from rollkeep.sources.tables import read_table

__all__ = [
    "FEED_LAYOUT",
    "ITEM_TYPE",
    "ITEMS_TYPE",
    "ORDER_LAYOUT",
    "ORDER_LAYOUT_ITEMS_AS_STRUCT",
    "ROLLUP_LAYOUT",
    "TOTALS_LAYOUT",
    "order_layout_ddl",
    "read_table",
]
