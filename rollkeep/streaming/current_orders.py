"""The current state of every order, kept from a stream of raw feed lines.

Producers send orders again when they change, and some of their lines are broken.
Each batch's lines are read, mended where that is possible, and reduced to one
row per order: its standing version, and how many versions came when. Such rows
merge in any grouping, so reading the table merges those of all batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rollkeep.sources.json_lines import classify_lines
from rollkeep.sources.layout import ORDER_LAYOUT, record
from rollkeep.sources.line_repair import mend_lines
from rollkeep.sources.summaries import FOLD_EVERY, Summaries, write_partition
from rollkeep.streaming.maintain import AVAILABLE_NOW, BatchHook, for_each_batch
from rollkeep.streaming.quarantine import QUARANTINED

PLACE = ("file_name", "line_no", "landed_at")
VERSION = [*ORDER_LAYOUT.fieldNames(), *PLACE]
CURRENT = record(
    **{f.name: f.dataType for f in ORDER_LAYOUT.fields}, file_name=T.StringType(), line_no=T.LongType(), landed_at=T.TimestampType(),
    versions=T.LongType(), first_landed=T.TimestampType(), last_landed=T.TimestampType())


def standing_orders(versions: DataFrame) -> DataFrame:
    """One row per order of rows laid out as :data:`CURRENT`.

    The last version with items stands, an empty array included, or else the last of all.
    """
    rank = F.struct(F.col("line_items").isNotNull(), "landed_at", "file_name", "line_no")
    merged = versions.groupBy("order_id").agg(
        F.max_by(F.struct(*VERSION), rank).alias("standing"), F.sum("versions").alias("versions"),
        F.min("first_landed").alias("first_landed"), F.max("last_landed").alias("last_landed"))
    return merged.select("standing.*", "versions", "first_landed", "last_landed")


def keep_current_orders(
    feed: DataFrame, root: str, after_write: BatchHook | None = None, trigger: dict | None = AVAILABLE_NOW, wait: bool = True,
    fold_every: int = FOLD_EVERY,
) -> tuple[Summaries, StreamingQuery]:
    """Keep the orders table of a stream of raw feed lines; ``summaries.read()`` is its current state.

    Lines beyond repair go to ``<root>/quarantine`` with their text and what is wrong
    with them. Orders without an id are left out. A batch that runs again
    overwrites what it wrote to both tables.
    """
    orders = Summaries(feed.sparkSession, f"{root}/orders", CURRENT, standing_orders, fold_every)

    def store(batch: DataFrame, batch_id: int) -> None:
        # Kept for the two writes, which would otherwise each parse the batch.
        lines = classify_lines(batch, keep=PLACE, legacy_alias=True).persist()
        # Kept too: a filter on mended lines would otherwise mend and parse them anew for each time it names one.
        mended = mend_lines(lines.where("reason IS NOT NULL").select(*PLACE, "raw"), PLACE).persist()
        try:
            write_partition(mended.where("reason IS NOT NULL").select(*QUARANTINED.fieldNames()[:-1]), f"{root}/quarantine", batch_id=batch_id)
            read = lines.where("reason IS NULL").select(*VERSION).unionByName(mended.where("reason IS NULL").select(*VERSION))
            landed = F.col("landed_at")
            versions = read.where("order_id IS NOT NULL").select(
                "*", F.lit(1).alias("versions"), landed.alias("first_landed"), landed.alias("last_landed"))
            orders.add(standing_orders(versions), batch_id)
        finally:
            mended.unpersist()
            lines.unpersist()
        if after_write is not None:
            after_write(batch_id)

    return orders, for_each_batch(feed, root, store, trigger=trigger, wait=wait)
