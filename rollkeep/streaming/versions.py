"""Customer totals in which each order counts once, in its latest version.

Orders are sent again, often amended, and every rollup that adds up what arrives
counts their lines and money again. Here a table remembers for each order what its
current version added. When a newer version arrives, there are two changes: the old
version's share with a minus, and the new one's. Changes are added up per customer and
batch, so an order can also move to another customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rollkeep.sources import json_lines
from rollkeep.sources.layout import record
from rollkeep.sources.summaries import FOLD_EVERY, Summaries
from rollkeep.streaming.maintain import AVAILABLE_NOW, BatchHook, for_each_batch

# What an order adds to its customer, or takes back.
_COUNTS = {name: T.LongType() for name in ("orders", "line_rows", "products", "amounts")}
CHANGES = record(customer_id=T.LongType(), **_COUNTS, amount=T.DecimalType(38, 2))
SHARE = CHANGES.fieldNames()
VERSIONS = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("arrival", T.StringType()), *CHANGES.fields])


def order_shares(feed: DataFrame) -> DataFrame:
    """One row per order of raw feed lines: when it arrived, and what it adds to its customer.

    The legacy items key counts. Orders whose items are NULL are left out; those with an empty array add nothing.
    """
    orders = json_lines.parse_order_lines(feed, keep=("file_name", "line_no", "landed_at"), legacy_alias=True)
    items = F.coalesce("line_items", F.array())
    paid = F.filter(F.transform(items, lambda item: item["order_item_subtotal"]), lambda amount: amount.isNotNull())
    arrival = F.concat_ws("\x00", F.lpad(F.unix_micros("landed_at").cast("string"), 20, "0"), "file_name", F.lpad(F.col("line_no").cast("string"), 20, "0"))
    return json_lines.rows_where(
        orders, F.col("line_items").isNotNull(), "order_id", arrival.alias("arrival"), "customer_id",
        F.when(F.col("order_id").isNotNull() & (F.size(items) > 0), 1).otherwise(0).cast("bigint").alias("orders"),
        F.size(items).cast("bigint").alias("line_rows"),
        F.size(F.filter(items, lambda item: item["order_item_id"].isNotNull())).cast("bigint").alias("products"),
        F.size(paid).cast("bigint").alias("amounts"),
        F.aggregate(paid, F.lit(0).cast("decimal(38,2)"), lambda total, amount: (total + amount).cast("decimal(38,2)")).alias("amount"))


def newest_versions(versions: DataFrame) -> DataFrame:
    """One row per order of rows laid out as :data:`VERSIONS`: the last version to arrive."""
    return versions.groupBy("order_id").agg(F.max(F.struct("arrival", *SHARE)).alias("newest")).select("order_id", "newest.*")


def changes_of(newest: DataFrame, current: DataFrame) -> DataFrame:
    """What a batch's ``newest`` versions add, and what the ``current`` ones that they replace take back."""
    old = current.select("order_id", F.struct("arrival", *SHARE).alias("old"))
    replaced = newest.join(old, "order_id", "left").where("old IS NULL OR old.arrival < arrival")
    taken_back = F.struct("old.customer_id", *[(-F.col(f"old.{name}")).alias(name) for name in SHARE[1:]])
    shares = F.array(F.struct(*SHARE), F.when(F.col("old").isNotNull(), taken_back))
    return replaced.select(F.explode(shares).alias("share")).where("share IS NOT NULL").select("share.*")


def add_changes(changes: DataFrame) -> DataFrame:
    return changes.groupBy("customer_id").agg(*[F.sum(name).alias(name) for name in CHANGES.fieldNames()[1:]])


def rollup_of_changes(changes: DataFrame) -> DataFrame:
    """The customer rollup that merged changes amount to; customers left without lines have no row."""
    return changes.where("line_rows > 0").select(
        "customer_id", F.col("orders").alias("orders_placed"), F.col("products").alias("products_purchased"),
        F.when(F.col("amounts") > 0, F.col("amount").cast("double")).alias("amount_spent"))


def keep_latest_versions(
    feed: DataFrame, root: str, after_write: BatchHook | None = None, trigger: dict | None = AVAILABLE_NOW, wait: bool = True,
    fold_every: int = FOLD_EVERY,
) -> tuple[Summaries, StreamingQuery]:
    """Keep the rollup of the latest order versions in a stream of raw feed lines.

    Read it with ``rollup_of_changes(summaries.read())``; it is current after every
    batch. Versions are ordered by when their line landed, whatever the batches. A batch that
    runs again is compared with the versions before it and overwrites what it wrote.
    """
    current = Summaries(feed.sparkSession, f"{root}/versions", VERSIONS, newest_versions, fold_every)
    summaries = Summaries(feed.sparkSession, f"{root}/changes", CHANGES, add_changes, fold_every)

    def store(batch: DataFrame, batch_id: int) -> None:
        # Kept for the two writes, which would otherwise each parse the batch.
        shares = batch.persist()
        try:
            newest = newest_versions(shares.where("order_id IS NOT NULL"))
            # Orders without an id have no versions, so all of them count.
            changes = changes_of(newest, current.read(before=batch_id)).unionByName(shares.where("order_id IS NULL").select(*SHARE))
            summaries.add(add_changes(changes), batch_id)
            current.add(newest, batch_id)
        finally:
            shares.unpersist()
        if after_write is not None:
            after_write(batch_id)

    return summaries, for_each_batch(order_shares(feed), root, store, trigger=trigger, wait=wait)
