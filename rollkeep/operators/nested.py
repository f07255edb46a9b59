"""Unnest, flatten and project nested order documents.

Every function takes and returns a DataFrame and works on batch and
streaming input alike: none of them holds state or needs a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollkeep.sources.layout import HEADER_FIELDS, ITEM_FIELDS, ITEM_RENAMES

HEADER = tuple(n for n, _ in HEADER_FIELDS)
# Header columns carried into line rows; customer names are dropped.
LINE_HEADER = ("order_id", "customer_id", "city", "state", "pincode")
LINE_COLUMNS = LINE_HEADER + tuple(new for _, new in ITEM_RENAMES)


def project_orders(orders: DataFrame, columns: Sequence[str] = LINE_HEADER + ("line_items",)) -> DataFrame:
    """Keep the named columns of every order row, dropping the rest."""
    return orders.select(*columns)


def explode_items(
    orders: DataFrame,
    items_col: str = "line_items",
    header: Sequence[str] = HEADER,
    element: str = "lines",
) -> DataFrame:
    """One row per element of ``items_col``, with the header columns repeated.

    The element struct is kept whole as ``element``. NULL and empty arrays
    give no row, so orders without items disappear.
    """
    return orders.select(*header, F.explode(F.col(items_col)).alias(element))


def explode_with_fields(
    orders: DataFrame,
    items_col: str = "line_items",
    header: Sequence[str] = HEADER,
    element: str = "lines",
) -> DataFrame:
    """Explode and read the element's fields in the same step, keeping the struct too."""
    exploded = orders.withColumn(element, F.explode(F.col(items_col)))
    return exploded.select(*header, *[F.col(f"{element}.{n}").alias(n) for n, _ in ITEM_FIELDS], element)


def lateral_view_items(orders: DataFrame, items_col: str = "line_items", header: Sequence[str] = HEADER) -> DataFrame:
    """Unnest in the FROM position, keeping only the item fields.

    The fields follow the header with subtotal before price, as the feed
    lists them. Written as Spark SQL ``LATERAL VIEW`` over the input.
    """
    head = ", ".join(f"o.{c}" for c in header)
    return orders.sparkSession.sql(
        f"""
        SELECT {head},
               item.order_item_id, item.order_item_product_id, item.order_item_quantity,
               item.order_item_subtotal, item.order_item_product_price
        FROM {{orders}} o LATERAL VIEW explode(o.{items_col}) items AS item
        """,
        orders=orders,
    )


def flatten_items(
    orders: DataFrame,
    items_col: str = "line_items",
    header: Sequence[str] = LINE_HEADER,
    fields: Sequence[str] | None = None,
    position: str | None = None,
    from_text: bool = False,
) -> DataFrame:
    """Line rows: the header columns plus the item fields, renamed.

    ``item_id, product_id, quantity, price, subtotal`` come from the
    element's fields unchanged; the subtotal is never recomputed. This is
    the relation every rollup reads.

    ``fields`` names the item fields to keep (all five by default). With a
    subset, the per-field arrays are zipped and exploded instead of the
    whole item array, so a columnar scan reads only those nested fields.
    ``position`` names an extra column with the item's 0-based place in its
    order's array. ``from_text`` says that the orders are parsed from text in
    the same query: exploding a bare column makes the optimizer add a filter on
    it below the parse, which then parses every line once more.
    """
    items = F.col(items_col)
    if from_text:
        items = F.coalesce(items, F.array())
    wanted = [(old, new) for old, new in ITEM_RENAMES if fields is None or new in fields]
    if position is not None and (fields is None or len(wanted) == len(ITEM_RENAMES)):
        exploded = orders.select(*header, F.posexplode(items).alias(position, "__item"))
        return exploded.select(*header, *[F.col(f"__item.{old}").alias(new) for old, new in wanted], position)
    if fields is None or len(wanted) == len(ITEM_RENAMES):
        exploded = orders.select(*header, F.explode(items).alias("__item"))
        return exploded.select(*header, *[F.col(f"__item.{old}").alias(new) for old, new in wanted])
    zipped = F.arrays_zip(*[F.col(f"{items_col}.{old}").alias(new) for old, new in wanted])
    exploded = orders.select(*header, F.explode(zipped).alias("__item"))
    return exploded.select(*header, *[F.col(f"__item.{new}").alias(new) for _, new in wanted])


def preview(orders: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` whole rows, with no ordering: a cheap look at the data."""
    return orders.limit(n)


def itemless_orders(orders: DataFrame, items_col: str = "line_items") -> DataFrame:
    """Orders whose item array is NULL or empty, which no rollup can see.

    ``items_state`` is ``null_array`` or ``empty_array``; repeated input
    rows stay repeated.
    """
    items = F.col(items_col)
    state = F.when(items.isNull(), F.lit("null_array")).when(F.size(items) == 0, F.lit("empty_array"))
    return orders.select("order_id", "customer_id", state.alias("items_state")).where(F.col("items_state").isNotNull())
