"""Declared layouts of the order data.

Layouts are always declared, never inferred: JSON keys bind to these
fields by exact name, absent keys read as NULL and undeclared keys are
ignored. Money is exact ``decimal(18,2)``; the 32-bit float layout of the
stored totals is kept for compatibility with tables declared that way.
"""

from __future__ import annotations

from pyspark.sql import types as T



def record(**fields: T.DataType) -> T.StructType:
    """A layout of the named fields, all of which may be NULL."""
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields.items()])


# Fields of one line item, in the declared order.
ITEM_FIELDS = [
    ("order_item_id", T.LongType()),
    ("order_item_product_id", T.LongType()),
    ("order_item_quantity", T.LongType()),
    ("order_item_product_price", T.DecimalType(18, 2)),
    ("order_item_subtotal", T.DecimalType(18, 2)),
]

# Order header fields, in the declared order; line_items follows them.
HEADER_FIELDS = [
    ("order_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("customer_fname", T.StringType()),
    ("customer_lname", T.StringType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("pincode", T.LongType()),
]

# Flattened names of the item fields, as every rollup reads them.
ITEM_RENAMES = [
    ("order_item_id", "item_id"),
    ("order_item_product_id", "product_id"),
    ("order_item_quantity", "quantity"),
    ("order_item_product_price", "price"),
    ("order_item_subtotal", "subtotal"),
]

# The array key spelled by an older producer of the feed.
LEGACY_ITEMS_KEY = "line_iems"

ITEM_TYPE = T.StructType([T.StructField(n, t, True) for n, t in ITEM_FIELDS])
ITEMS_TYPE = T.ArrayType(ITEM_TYPE, True)

ORDER_LAYOUT = T.StructType(
    [T.StructField(n, t, True) for n, t in HEADER_FIELDS]
    + [T.StructField("line_items", ITEMS_TYPE, True)]
)

# The same layout with line_items wrongly declared as one struct.
ORDER_LAYOUT_ITEMS_AS_STRUCT = T.StructType(
    [T.StructField(n, t, True) for n, t in HEADER_FIELDS]
    + [T.StructField("line_items", ITEM_TYPE, True)]
)

# One row per line of a landed JSON Lines file.
FEED_LAYOUT = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("landed_at", T.TimestampType(), True),
    T.StructField("line", T.StringType(), True),
])

# The stored per-customer totals, as the target table was declared.
TOTALS_LAYOUT = T.StructType([
    T.StructField("customer_id", T.LongType(), True),
    T.StructField("orders_placed", T.LongType(), True),
    T.StructField("products_purchased", T.LongType(), True),
    T.StructField("amount_spent", T.FloatType(), True),
])

# The rollup as this package produces it: exact counts, amount as double.
ROLLUP_LAYOUT = T.StructType([
    T.StructField("customer_id", T.LongType(), True),
    T.StructField("orders_placed", T.LongType(), True),
    T.StructField("products_purchased", T.LongType(), True),
    T.StructField("amount_spent", T.DoubleType(), True),
])

# The same with money as an exact decimal, for amounts that are added up over
# batches. The digits beyond cents hold starting totals that were stored as
# floats; such totals must be finite.
EXACT_ROLLUP_LAYOUT = T.StructType(
    ROLLUP_LAYOUT.fields[:-1] + [T.StructField("amount_spent", T.DecimalType(38, 20), True)]
)


def order_layout_ddl(money: str = "decimal(18,2)") -> str:
    """The orders layout as a DDL string, with a chosen money type.

    ``money="float"`` gives the 32-bit float layout some producers declare.
    """
    items = ",".join(
        f"{n}:{money if isinstance(t, T.DecimalType) else t.simpleString()}"
        for n, t in ITEM_FIELDS
    )
    head = ", ".join(f"{n} {t.simpleString()}" for n, t in HEADER_FIELDS)
    return f"{head}, line_items array<struct<{items}>>"
