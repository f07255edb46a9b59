"""Column expressions for the rollup measures.

The measures are defined over line rows (one row per order line):

* orders: distinct non-null order ids, exact or estimated;
* lines: line rows with a non-null item id (lines, not units);
* amount: the exact decimal sum of non-null subtotals, returned as double
  and NULL when every subtotal is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size of the order-count sketch: 2**11 HyperLogLog buckets, about 2% relative
# standard error. Small sets are kept as exact lists of hashes until they outgrow
# the buckets, so small counts are estimated almost exactly.
DEFAULT_LG_K = 11


def orders_exact(order_col: str = "order_id") -> Column:
    """Exact number of distinct non-null order ids."""
    return F.count_distinct(F.col(order_col))


def orders_estimate(order_col: str = "order_id", lg_k: int = DEFAULT_LG_K) -> Column:
    """Estimate of distinct non-null order ids from a sketch of bounded size per group.

    The sketch (HyperLogLog with ``2**lg_k`` buckets) never grows past its
    bound however many orders a group has, and merges across partitions,
    so it can live in streaming state.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(order_col), lg_k))


def lines_count(item_col: str = "item_id") -> Column:
    """Number of rows with a non-null item id."""
    return F.count(F.col(item_col))


def amount_total(subtotal_col: str = "subtotal") -> Column:
    """Exact decimal sum of non-null subtotals, cast to double last."""
    return F.sum(F.col(subtotal_col)).cast("double")
