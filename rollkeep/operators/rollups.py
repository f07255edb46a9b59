"""Grouped rollups over line rows.

A rollup is one grouped pass computing three measures per key: distinct
orders, lines and money. Spark plans the exact distinct count as a
two-level aggregation (first on key and order id, then on key), so a key
holding a large share of the rows is spread over many tasks before it is
reduced; the other measures are combined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollkeep.functions.measures import (
    DEFAULT_LG_K,
    amount_total,
    lines_count,
    orders_estimate,
    orders_exact,
)

CUSTOMER_MEASURES = ("orders_placed", "products_purchased", "amount_spent")
GROUP_MEASURES = ("orders_count", "lines_count", "amount_total")


def rollup(
    lines: DataFrame,
    keys: Sequence[str] = ("customer_id",),
    names: Sequence[str] = CUSTOMER_MEASURES,
    order_count: str = "exact",
    lg_k: int = DEFAULT_LG_K,
) -> DataFrame:
    """Group line rows by ``keys`` and compute orders, lines and amount.

    ``order_count`` is ``"exact"`` (distinct count), ``"estimate"``
    (a HyperLogLog sketch with ``2**lg_k`` buckets, bounded space
    per key) or ``None`` to leave the order measure out. NULL keys form a
    group of their own.
    """
    orders_name, lines_name, amount_name = names
    measures = []
    if order_count == "exact":
        measures.append(orders_exact().alias(orders_name))
    elif order_count == "estimate":
        measures.append(orders_estimate(lg_k=lg_k).alias(orders_name))
    elif order_count is not None:
        raise ValueError(f"order_count must be 'exact', 'estimate' or None, not {order_count!r}")
    measures += [lines_count().alias(lines_name), amount_total().alias(amount_name)]
    return lines.groupBy(*keys).agg(*measures)


def customer_rollup(lines: DataFrame, order_count: str = "exact") -> DataFrame:
    """Per customer: orders_placed, products_purchased, amount_spent."""
    return rollup(lines, ("customer_id",), CUSTOMER_MEASURES, order_count)


def single_measure(lines: DataFrame, measure: str, keys: Sequence[str] = ("customer_id",)) -> DataFrame:
    """One measure of the customer rollup on its own.

    ``measure`` is ``orders_placed`` (exact), ``orders_estimate``,
    ``products_purchased`` or ``amount_spent``.
    """
    exprs = {
        "orders_placed": orders_exact().alias("orders_placed"),
        "orders_estimate": orders_estimate().alias("orders_placed"),
        "products_purchased": lines_count().alias("products_purchased"),
        "amount_spent": amount_total().alias("amount_spent"),
    }
    return lines.groupBy(*keys).agg(exprs[measure])


def estimate_check(lines: DataFrame, keys: Sequence[str] = ("customer_id",), lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Exact and estimated order counts side by side, with a bound check.

    ``within_bound`` holds when ``|estimate - exact| <= max(4, 0.15 * exact)``.
    Repeated orders are dropped first, so one sketch is built per key and
    not one per order.
    """
    out = lines.select(*keys, "order_id").distinct().groupBy(*keys).agg(
        F.count("order_id").alias("orders_exact"),
        orders_estimate(lg_k=lg_k).alias("orders_est"),
    )
    bound = F.greatest(F.lit(4.0), F.col("orders_exact") * F.lit(0.15))
    return out.withColumn("within_bound", F.abs(F.col("orders_est") - F.col("orders_exact")) <= bound)


def running_total(df: DataFrame, order_col: str, value_col: str, out_col: str, block: int = 1024) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over rows up to this one in ``order_col`` order.

    Computed in two levels so no task sees every row: a running sum
    within blocks of ``block`` consecutive order values (a window
    partitioned by block), plus the total of all earlier blocks (a running
    sum over one row per block). ``order_col`` must be an integer.
    """
    with_block = df.withColumn("__block", F.floor(F.col(order_col) / F.lit(block)))
    within = Window.partitionBy("__block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        with_block.groupBy("__block").agg(F.sum(value_col).alias("__sum"))
        .withColumn("__offset", F.coalesce(F.sum("__sum").over(earlier), F.lit(0)))
        .select("__block", "__offset")
    )
    return (
        with_block.withColumn("__within", F.sum(value_col).over(within))
        .join(offsets, "__block")
        .withColumn(out_col, F.col("__offset") + F.col("__within"))
        .drop("__block", "__within", "__offset")
    )
