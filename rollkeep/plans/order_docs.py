"""Batch jobs over the archived order documents and the stored totals.

Each job takes the session and the folder holding the tables
(``order_docs.parquet``, ``customer_totals.parquet``) and returns a
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollkeep.operators import nested, review
from rollkeep.operators import rollups
from rollkeep.operators.heavy_keys import heavy_keys
from rollkeep.operators.rollups import GROUP_MEASURES
from rollkeep.sources.tables import read_table
from rollkeep.workdir import in_ranges


def order_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order documents under their declared layout."""
    return read_table(spark, tables_dir, "order_docs")


def doc_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line rows of the order documents with all ten columns."""
    return nested.flatten_items(order_docs(spark, tables_dir))


# What a rollup reads from each line: the order, the line's id and its amount.
ROLLUP_ITEM_FIELDS = ("item_id", "subtotal")


def rollup_lines(spark: SparkSession, tables_dir: str, keys=("customer_id",)) -> DataFrame:
    """Line rows narrowed to what a rollup by ``keys`` reads.

    Only the needed item fields are unnested, so the scan of the nested
    documents skips the others.
    """
    header = tuple(dict.fromkeys(("order_id",) + tuple(k for k in keys if k in nested.LINE_HEADER)))
    fields = tuple(k for k in keys if k not in nested.LINE_HEADER) + ROLLUP_ITEM_FIELDS
    return nested.flatten_items(order_docs(spark, tables_dir), header=header, fields=fields)


def customer_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: distinct orders, lines and money, in one grouped pass."""
    return rollups.customer_rollup(rollup_lines(spark, tables_dir))


def customer_line_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer, the order lines with an item id."""
    return rollups.single_measure(rollup_lines(spark, tables_dir), "products_purchased")


def customer_amount_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer, the exact sum of line subtotals as double."""
    return rollups.single_measure(rollup_lines(spark, tables_dir), "amount_spent")


def customer_order_count_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer, the exact number of distinct orders with a line."""
    return rollups.single_measure(rollup_lines(spark, tables_dir), "orders_placed")


def customer_order_count_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer, a fixed-space estimate of distinct orders (about 5% error)."""
    return rollups.single_measure(rollup_lines(spark, tables_dir), "orders_estimate")


def approx_order_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact and estimated order counts per customer with the error bound checked."""
    return rollups.estimate_check(rollup_lines(spark, tables_dir))


def product_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, lines and money per product."""
    return rollups.rollup(rollup_lines(spark, tables_dir, ("product_id",)), ("product_id",), GROUP_MEASURES)


def state_city_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, lines and money per (state, city) as written on each order."""
    return rollups.rollup(rollup_lines(spark, tables_dir, ("state", "city")), ("state", "city"), GROUP_MEASURES)


def itemless_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order documents with a NULL or empty item array."""
    return nested.itemless_orders(order_docs(spark, tables_dir))


def line_items_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per line item with the order header repeated and the item struct whole."""
    return nested.explode_items(order_docs(spark, tables_dir))


def line_items_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flattened line rows, names dropped and item fields renamed."""
    return doc_lines(spark, tables_dir)


def line_items_explode_with_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exploded items with both the five fields and the struct."""
    return nested.explode_with_fields(order_docs(spark, tables_dir))


def line_items_lateral_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items unnested in SQL's FROM position, fields only, subtotal before price."""
    return nested.lateral_view_items(order_docs(spark, tables_dir))


def line_subtotal_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose subtotal is not exactly price x quantity."""
    return review.subtotal_mismatch(doc_lines(spark, tables_dir))


def order_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order documents without the customer names."""
    return nested.project_orders(order_docs(spark, tables_dir))


def order_preview_ten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Any ten whole order documents."""
    return nested.preview(order_docs(spark, tables_dir), 10)


def totals_table_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored per-customer totals as they are."""
    return read_table(spark, tables_dir, "customer_totals")


def customer_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose orders carry more than one address, for address cleanup.

    An address is the (city, state, pincode) written on an order, compared
    exactly as stored, NULL parts included. ``addresses`` counts a
    customer's distinct addresses and ``orders`` their distinct non-null
    order ids; only customers with two or more addresses are listed.
    """
    docs = order_docs(spark, tables_dir)
    return (
        docs.groupBy("customer_id")
        .agg(
            F.count_distinct(F.struct("city", "state", "pincode")).alias("addresses"),
            F.count_distinct("order_id").alias("orders"),
        )
        .where(F.col("addresses") >= 2)
    )


def repeated_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids sent more than once, with what the copies add to the rollups.

    Documents arrive unduplicated: a re-sent order repeats whole or with a
    line fewer, and each copy adds its lines and money to the rollups again.
    Per non-null order id with two or more rows: ``copies``; ``versions``,
    the distinct (customer, items) contents among them; ``lines_total``,
    the lines over all copies; ``lines_largest``, the lines of the largest
    copy; so ``lines_total - lines_largest`` is what the repeats add. All
    measures combine map-side, so a much-repeated id is reduced in parts.
    """
    docs = order_docs(spark, tables_dir).where(F.col("order_id").isNotNull())
    items = F.col("line_items")
    n_lines = F.when(items.isNotNull(), F.size(items)).otherwise(F.lit(0))
    return (
        docs.groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.struct("customer_id", "line_items")).alias("versions"),
            F.sum(n_lines).cast("bigint").alias("lines_total"),
            F.max(n_lines).cast("bigint").alias("lines_largest"),
        )
        .where(F.col("copies") >= 2)
    )


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that orders hold together, and how far that exceeds chance.

    An order's products are the distinct product ids over all rows with its
    id, so repeated and amended documents count once. ``lift`` compares the
    orders with both products to what independent choices would give; above
    1 they sell together. Lines without an order or product id are left out.
    """
    held = nested.flatten_items(order_docs(spark, tables_dir), header=("order_id",), fields=("product_id",)).where(
        "order_id IS NOT NULL AND product_id IS NOT NULL").distinct()
    pairs = (
        held.withColumnRenamed("product_id", "product_a").join(held.withColumnRenamed("product_id", "product_b"), "order_id")
        .where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")))
    orders = held.groupBy("product_id").agg(F.count("*").alias("orders"))
    all_orders = held.agg(F.count_distinct("order_id")).scalar()
    return (
        pairs.join(orders.toDF("product_a", "orders_a"), "product_a").join(orders.toDF("product_b", "orders_b"), "product_b")
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                (F.col("orders_together").cast("double") * all_orders
                 / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


def customer_spend_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers by money spent, with each one's share and that of all down to them.

    Equal amounts rank by customer id. Amounts are exact decimals until the
    result. Each range of amounts is ranked on its own, on top of the count
    and sum of the ranges before it, so no task sees every customer.
    """
    spent = rollup_lines(spark, tables_dir).groupBy("customer_id").agg(F.sum("subtotal").alias("amount")).where(
        "customer_id IS NOT NULL AND amount IS NOT NULL")
    order = (F.desc("amount"), F.asc("customer_id"))
    rows = in_ranges(spent, "spend-ranking", *order)
    down_to = Window.partitionBy("__range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    through = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranges = rows.groupBy("__range").agg(F.count("*").alias("n"), F.sum("amount").alias("sum")).select(
        "__range", (F.sum("n").over(through) - F.col("n")).alias("n_before"),
        (F.sum("sum").over(through) - F.col("sum")).alias("sum_before"), F.sum("sum").over(everything).alias("total"))
    total = F.nullif(F.col("total").cast("double"), F.lit(0.0))
    return (
        rows.withColumn("place", F.count("*").over(down_to)).withColumn("running", F.sum("amount").over(down_to))
        .join(ranges, "__range").select(
            "customer_id", (F.col("n_before") + F.col("place")).alias("spend_rank"),
            F.col("amount").cast("double").alias("amount_spent"), (F.col("amount").cast("double") / total).alias("share"),
            ((F.col("sum_before") + F.col("running")).cast("double") / total).alias("running_share")))


def heavy_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with more than a thousandth of all order lines, found in one pass and fixed memory."""
    return heavy_keys(rollup_lines(spark, tables_dir), "customer_id")
