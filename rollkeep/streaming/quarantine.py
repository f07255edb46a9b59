"""Stream feed lines into an orders table and a quarantine table together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rollkeep.sources import json_lines
from rollkeep.sources.layout import ORDER_LAYOUT, record
from rollkeep.sources.summaries import write_partition
from rollkeep.streaming.file_numbers import FileNumbers
from rollkeep.streaming.maintain import AVAILABLE_NOW, BatchHook, for_each_batch

PLACE = {"file_name": T.StringType(), "line_no": T.LongType()}
BATCH = {"batch_id": T.LongType()}
QUARANTINED = record(**PLACE, landed_at=T.TimestampType(), raw=T.StringType(), reason=T.StringType(), **BATCH)
ORDERS = record(**PLACE, **{f.name: f.dataType for f in ORDER_LAYOUT.fields}, **BATCH)


def split_orders(
    feed: DataFrame, root: str, between_writes: BatchHook | None = None, trigger: dict | None = AVAILABLE_NOW, wait: bool = True,
    file_by_file: bool = False,
) -> StreamingQuery:
    """Write each batch's clean orders to ``<root>/orders`` and its bad lines to ``<root>/quarantine``.

    Both tables are partitioned by batch. If a batch fails between the two
    writes, it runs again under the same id and overwrites the partition that it had
    already written, so every line that isn't blank stands in one table, once.
    ``between_writes`` runs between them.

    With ``file_by_file``, each landed file is a batch with partitions of its own, however many
    files a micro-batch takes, and ``between_writes`` gets the number of the last one.
    """
    numbers = FileNumbers(feed.sparkSession, f"{root}/files") if file_by_file else None

    def store(batch: DataFrame, batch_id: int) -> None:
        # Kept for the two writes, which would otherwise each parse the batch.
        lines, number = json_lines.classify_lines(batch, keep=("file_name", "line_no", "landed_at")), F.lit(batch_id)
        if numbers is not None:
            files = numbers.number(batch, batch_id)
            # One small row for each file of the micro-batch.
            lines, number = lines.join(F.broadcast(files), "file_name"), F.col("batch_id")
            batch_id = files.agg(F.max("batch_id")).first()[0]
        columns = [] if numbers is None else ["batch_id"]
        lines.persist()
        try:
            write_partition(lines.where("reason IS NULL").select(*ORDERS.fieldNames()[:-1], *columns), f"{root}/orders", batch_id=number)
            if between_writes is not None:
                between_writes(batch_id)
            write_partition(lines.where("reason IS NOT NULL").select(*QUARANTINED.fieldNames()[:-1], *columns), f"{root}/quarantine", batch_id=number)
        finally:
            lines.unpersist()

    return for_each_batch(feed, root, store, trigger=trigger, wait=wait)


def stored_lines(spark, root: str) -> DataFrame:
    """Every line of both tables, with the batch that stored it and the table it is in."""
    orders = spark.read.schema(ORDERS).parquet(f"{root}/orders")
    quarantined = spark.read.schema(QUARANTINED).parquet(f"{root}/quarantine")
    place = ["file_name", "line_no", "batch_id"]
    return orders.select(*place, F.lit("orders").alias("stored_in"), "order_id").unionByName(
        quarantined.select(*place, F.lit("quarantine").alias("stored_in"), "reason", "raw"), allowMissingColumns=True)
