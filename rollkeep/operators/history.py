"""Dated history of a customer's addresses."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollkeep.workdir import in_ranges

ARRIVAL = ("landed_at", "file_name", "line_no")


def address_history(orders: DataFrame) -> DataFrame:
    """One row per customer and unbroken run of orders with the same address.

    ``orders`` come in ``ARRIVAL`` order. Orders without a customer or a full
    address are left out, and a re-sent order counts where it first arrived.
    The state's ASCII case doesn't matter. Runs are found within ranges of a
    customer's orders and then tied together, so a customer with a large share
    of all orders is spread over many tasks.
    """
    no_id = F.col("order_id").isNull()
    whole = F.col("customer_id").isNotNull() & F.col("city").isNotNull() & F.col("state").isNotNull() & F.col("pincode").isNotNull()
    # Incomplete orders drop out after the grouping, since a filter on parsed fields would parse the lines again.
    firsts = (
        orders.groupBy("customer_id", "order_id", F.when(no_id, F.col("file_name")), F.when(no_id, F.col("line_no")))
        .agg(F.min(F.when(whole, F.struct(*ARRIVAL, "city", "state", "pincode"))).alias("first"))
        .where("first IS NOT NULL").select("customer_id", "first.*")
        .withColumn("address", F.struct("city", F.translate("state", ascii_lowercase, ascii_uppercase).alias("state"), "pincode")))
    rows = in_ranges(firsts, "address-history", "customer_id", *ARRIVAL)

    own = Window.partitionBy("__range", "customer_id").orderBy(*ARRIVAL)
    starts = ~F.col("address").eqNullSafe(F.lag("address").over(own))
    runs = (
        rows.withColumn("starts", starts.cast("bigint")).withColumn("run", F.sum("starts").over(own))
        .groupBy("__range", "customer_id", "run")
        .agg(F.min(F.struct(*ARRIVAL, "city", "state", "pincode", "address")).alias("first"), F.count("*").alias("orders")))

    # A range's first run goes on from the range before if the address is the same.
    earlier = Window.partitionBy("customer_id").orderBy("__range")
    parts = runs.groupBy("__range", "customer_id").agg(
        F.max("run").alias("runs"), F.min_by("first.address", "run").alias("begins"), F.max_by("first.address", "run").alias("ends"))
    parts = parts.withColumn("goes_on", F.col("begins").eqNullSafe(F.lag("ends").over(earlier)).cast("bigint"))
    parts = parts.select("__range", "customer_id", (
        F.sum(F.col("runs") - F.col("goes_on")).over(earlier) - F.col("runs")).alias("before"))
    versions = (
        runs.join(parts, ["__range", "customer_id"]).groupBy("customer_id", (F.col("run") + F.col("before")).alias("version"))
        .agg(F.min("first").alias("first"), F.sum("orders").alias("orders")))
    following = versions.select(
        "customer_id", (F.col("version") - 1).alias("version"), F.col("first.landed_at").alias("valid_to"))
    return versions.join(following, ["customer_id", "version"], "left").select(
        "customer_id", "version", "first.city", "first.state", "first.pincode",
        F.col("first.landed_at").alias("valid_from"), "valid_to", "orders")
