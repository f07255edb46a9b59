"""Alerts for orders far larger than what their customer usually spends.

The stream's state knows which orders have come before, so an order sent again
neither alerts nor counts twice. What each customer has spent so far is a small
table of totals, to which every batch adds its own. An order is compared with the
customer's totals of all earlier batches and of the earlier lines of its own batch, so
the alerts don't depend on where batches begin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rollkeep.sources import json_lines
from rollkeep.sources.layout import record
from rollkeep.sources.summaries import FOLD_EVERY, Summaries, write_partition
from rollkeep.streaming.maintain import AVAILABLE_NOW, ROCKSDB_STATE, BatchHook, for_each_batch

MONEY = T.DecimalType(38, 2)
ALERTS = record(
    order_id=T.LongType(), customer_id=T.LongType(), file_name=T.StringType(), line_no=T.LongType(), landed_at=T.TimestampType(),
    order_total=MONEY, earlier_orders=T.LongType(), usual_total=T.DoubleType())
SPENT = record(customer_id=T.LongType(), orders=T.LongType(), total=MONEY)


def order_totals(feed: DataFrame) -> DataFrame:
    """One row per order of raw feed lines that has an id, a customer and an amount, with its place and total."""
    orders = json_lines.parse_order_lines(feed, keep=("file_name", "line_no", "landed_at"), legacy_alias=True)
    paid = F.filter(F.transform("line_items", lambda item: item["order_item_subtotal"]), lambda amount: amount.isNotNull())
    total = F.aggregate(paid, F.lit(0).cast(MONEY), lambda so_far, amount: (so_far + amount).cast(MONEY))
    return json_lines.rows_where(
        orders, F.col("order_id").isNotNull() & F.col("customer_id").isNotNull() & (F.size(paid) > 0),
        "order_id", "customer_id", "file_name", "line_no", "landed_at", total.alias("order_total"))


def first_sightings(orders: DataFrame) -> DataFrame:
    """The first line of every order in a stream of :func:`order_totals`, given out in the batch that brings it.

    All lines of a batch have the same current time, so an order that has come
    at one time only hasn't come in an earlier batch.
    """
    line = F.struct("landed_at", "file_name", "line_no", "order_total")
    seen = orders.withColumn("taken", F.current_timestamp()).groupBy("order_id", "customer_id").agg(
        F.min(line).alias("line"), F.min("taken").alias("first_taken"), F.max("taken").alias("last_taken"))
    return seen.where("first_taken = last_taken").select("order_id", "customer_id", "line.*")


def unusual_orders(orders: DataFrame, spent: DataFrame, times: int, least_earlier: int) -> DataFrame:
    """The ``orders`` of more than ``times`` their customer's mean so far, given what was ``spent`` before them."""
    before = Window.partitionBy("customer_id").orderBy("landed_at", "file_name", "line_no", "order_id").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.coalesce("orders", F.lit(0)) + F.count("*").over(before)
    zero = F.lit(0).cast(MONEY)
    total = (F.coalesce("total", zero) + F.coalesce(F.sum("order_total").over(before), zero)).cast(MONEY)
    compared = orders.join(spent, "customer_id", "left").withColumns({"earlier_orders": earlier, "earlier_total": total})
    # Without a division, so that the comparison is exact.
    unusual = (F.col("earlier_total") > 0) & (F.col("order_total") * F.col("earlier_orders") > F.col("earlier_total") * times)
    return compared.where((F.col("earlier_orders") >= least_earlier) & unusual).withColumn(
        "usual_total", F.col("earlier_total").cast("double") / F.col("earlier_orders"))


def alert_on_unusual_orders(
    feed: DataFrame, root: str, after_write: BatchHook | None = None, trigger: dict | None = AVAILABLE_NOW, wait: bool = True,
    times: int = 10, least_earlier: int = 5, fold_every: int = FOLD_EVERY,
) -> StreamingQuery:
    """Write the alerts of each batch of raw feed lines to ``<root>/alerts``, partitioned by batch.

    An order alerts if it is worth more than ``times`` the mean of the customer's
    earlier orders, of which there must be ``least_earlier``. Flagged orders count
    as earlier ones too. A batch that runs again gives the same alerts in place of the first ones.
    """
    spent = Summaries(
        feed.sparkSession, f"{root}/spent", SPENT,
        lambda rows: rows.groupBy("customer_id").agg(F.sum("orders").alias("orders"), F.sum("total").alias("total")), fold_every)

    def store(batch: DataFrame, batch_id: int) -> None:
        # Kept for the two writes, as the stream's state should be asked once.
        orders = batch.persist()
        try:
            found = unusual_orders(orders, spent.read(before=batch_id), times, least_earlier)
            write_partition(found.select(*ALERTS.fieldNames()), f"{root}/alerts", batch_id=batch_id)
            spent.add(orders.groupBy("customer_id").agg(F.count("*").alias("orders"), F.sum("order_total").cast(MONEY).alias("total")), batch_id)
        finally:
            orders.unpersist()
        if after_write is not None:
            after_write(batch_id)

    return for_each_batch(first_sightings(order_totals(feed)), root, store, "update", trigger, wait, ROCKSDB_STATE)


def alerts(spark, root: str) -> DataFrame:
    """All alerts so far."""
    # Before the first alert there may be no file to read columns from.
    return spark.read.schema(T.StructType([*ALERTS.fields, T.StructField("batch_id", T.LongType())])).parquet(f"{root}/alerts")
