"""Compare a rollup table with the running totals in its stream's checkpoint, and mend it.

A table that was restored from a backup lags behind its stream: the stream only
writes customers that new files touch, so all others would stay stale for good. The
checkpoint still holds every customer's totals, and the feed needn't be read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollkeep.sources.summaries import Summaries
from rollkeep.streaming.running import KEY

MEASURES = {"orders": "orders_placed", "lines": "products_purchased", "amount": "amount_spent"}
# The running totals' state: first sightings, items, and the sum of money with whether it has none.
TOTALS_STATE = "struct<orders:bigint,lines:bigint,amount:decimal(38,2),no_amount:boolean>"


def _totals_operator(spark: SparkSession, checkpoint: str) -> tuple[int, int]:
    """The operator that keeps the totals, and the last batch that its state covers."""
    found = spark.read.format("state-metadata").load(checkpoint).where("operatorName = 'stateStoreSave'").first()
    return found.operatorId, found.maxBatchId


def running_totals(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Every customer's exact totals as the checkpoint of an upserting rollup stream holds them."""
    operator, _ = _totals_operator(spark, checkpoint)
    state = spark.read.format("statestore").option("operatorId", operator).load(checkpoint)
    total = state.select(F.col(f"key.{KEY}").alias(KEY), F.col("value").cast(TOTALS_STATE).alias("v"))
    return total.select(
        KEY, F.col("v.orders").alias("orders_placed"), F.col("v.lines").alias("products_purchased"),
        F.when(~F.col("v.no_amount"), F.col("v.amount").cast("double")).alias("amount_spent"))


def audit(totals: DataFrame, table: DataFrame) -> DataFrame:
    """Customers whose row in ``table`` is missing or differs from ``totals``, with both sides' measures."""
    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(KEY, F.struct(*[F.col(column).alias(f"{name}_{short}") for short, column in MEASURES.items()]).alias(name))

    # At most one row of each side per customer, met in one grouping that also matches a NULL customer.
    both = side(totals, "state").unionByName(side(table, "table"), allowMissingColumns=True).groupBy(KEY).agg(
        F.max("state").alias("state"), F.max("table").alias("table"))
    same = [F.col(f"state.state_{m}").eqNullSafe(F.col(f"table.table_{m}")) for m in MEASURES]
    status = F.when(F.col("table").isNull(), "missing").when(~(same[0] & same[1] & same[2]), "stale")
    return both.where("state IS NOT NULL").withColumn("status", status).where("status IS NOT NULL").select(KEY, "state.*", "table.*", "status")


def mend(versions: Summaries, listed: DataFrame, checkpoint: str) -> None:
    """Put the checkpoint's totals of the ``listed`` customers into a table of row versions.

    They stand as what the last batch wrote, so the stream's next batch comes after them.
    """
    _, last = _totals_operator(listed.sparkSession, checkpoint)
    rows = listed.select(KEY, *[F.col(f"state_{short}").alias(column) for short, column in MEASURES.items()])
    versions.add(rows.withColumn("from_batch", F.lit(last).cast("bigint")), last)
