"""Customer rollups from stored summaries of each batch, with no running state.

A summary holds what later batches need to be added to it exactly, or within
a known error, so no earlier file is read again:

* exact order counts keep one bit for each order id, in words of 64 ids, so an
  id that comes again in another batch sets the same bit;
* estimated order counts keep a sketch of fixed greatest size for each
  customer and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rollkeep.functions.measures import DEFAULT_LG_K, lines_count
from rollkeep.operators import nested
from rollkeep.sources import json_lines
from rollkeep.sources.layout import record
from rollkeep.sources.summaries import FOLD_EVERY, Summaries
from rollkeep.streaming.maintain import AVAILABLE_NOW, BatchHook, for_each_batch

AMOUNTS = {"products_purchased": T.LongType(), "amount_spent": T.DecimalType(38, 2)}
ID_WORDS = record(customer_id=T.LongType(), id_word=T.LongType(), id_bits=T.LongType(), **AMOUNTS)
DAY_SKETCHES = record(day=T.DateType(), customer_id=T.LongType(), landed=T.BooleanType(), orders=T.BinaryType(), **AMOUNTS)
# Ids in one word: 2 ** 6.
WORD_BITS = 6


def _amounts() -> list:
    return [F.sum("products_purchased").alias("products_purchased"), F.sum("amount_spent").alias("amount_spent")]


def id_words(lines: DataFrame, *keys: str) -> DataFrame:
    """Per customer (and any other ``keys``) and word of 64 order ids: the ids seen as bits, lines and money.

    Lines without an order id stand in a word of their own without bits.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("order_id").bitwiseAND(F.lit(2**WORD_BITS - 1)).cast("int"))
    return lines.groupBy(*keys, "customer_id", F.shiftright("order_id", WORD_BITS).alias("id_word")).agg(
        F.coalesce(F.bit_or(bit), F.lit(0)).alias("id_bits"), lines_count().alias("products_purchased"), F.sum("subtotal").alias("amount_spent"))


def merge_id_words(words: DataFrame) -> DataFrame:
    return words.groupBy("customer_id", "id_word").agg(F.bit_or("id_bits").alias("id_bits"), *_amounts())


def rollup_of_words(words: DataFrame) -> DataFrame:
    """The customer rollup that merged id words stand for."""
    return words.groupBy("customer_id").agg(
        F.sum(F.bit_count("id_bits")).cast("bigint").alias("orders_placed"), F.sum("products_purchased").alias("products_purchased"),
        F.sum("amount_spent").cast("double").alias("amount_spent"))


def keep_id_words(
    lines: DataFrame, root: str, after_write: BatchHook | None = None, trigger: dict | None = AVAILABLE_NOW, wait: bool = True,
    fold_every: int = FOLD_EVERY,
) -> tuple[Summaries, StreamingQuery]:
    """Keep the exact customer rollup of a stream of line rows; read it with ``rollup_of_words(summaries.read())``.

    It is current after every batch, and an order id counts once for a customer in
    however many batches it comes. ``after_write`` runs once a batch is stored, before it is committed.
    """
    summaries = Summaries(lines.sparkSession, f"{root}/words", ID_WORDS, merge_id_words, fold_every)

    def store(batch: DataFrame, batch_id: int) -> None:
        summaries.add(id_words(batch), batch_id)
        if after_write is not None:
            after_write(batch_id)

    return summaries, for_each_batch(lines, root, store, trigger=trigger, wait=wait)


def day_sketches(feed: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Per UTC day of landing and customer: a sketch of the order ids, lines and money.

    A row with ``landed`` set marks each day on which a file landed, with or without orders.
    """
    utc_day = F.to_date(F.to_utc_timestamp("landed_at", F.current_timezone()))
    orders = json_lines.parse_order_lines(feed, keep=("landed_at",))
    lines = nested.flatten_items(orders, header=("landed_at", *nested.LINE_HEADER), from_text=True)
    sums = lines.groupBy(utc_day.alias("day"), "customer_id").agg(
        F.hll_sketch_agg("order_id", lg_k).alias("orders"), lines_count().alias("products_purchased"), F.sum("subtotal").alias("amount_spent"))
    days = feed.select(utc_day.alias("day"), F.lit(True).alias("landed")).distinct()
    return sums.withColumn("landed", F.lit(False)).unionByName(days, allowMissingColumns=True)


def merge_day_sketches(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("day", "customer_id", "landed").agg(F.hll_union_agg("orders").alias("orders"), *_amounts())


def recent_totals(sketches: DataFrame, days: int = 3) -> DataFrame:
    """Per day and customer, the totals over that day and the ``days - 1`` before it, with estimated order counts.

    Covers all days up to the last on which a file landed.
    """
    last = sketches.where("landed").agg(F.max("day").alias("last_day"))
    ahead = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    spread = sketches.where("NOT landed").withColumn("day", ahead)
    # The last day is a single row.
    return spread.join(F.broadcast(last), F.col("day") <= F.col("last_day")).groupBy("day", "customer_id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("orders_placed"), F.sum("products_purchased").alias("products_purchased"),
        F.sum("amount_spent").cast("double").alias("amount_spent"))


def keep_day_sketches(
    feed: DataFrame, root: str, trigger: dict | None = AVAILABLE_NOW, wait: bool = True, fold_every: int = FOLD_EVERY,
) -> tuple[Summaries, StreamingQuery]:
    """Keep daily summaries of a stream of raw feed lines; read them with ``recent_totals(summaries.read())``.

    A customer's summary of a day never outgrows its sketch, and the feed is read once.
    """
    summaries = Summaries(feed.sparkSession, f"{root}/days", DAY_SKETCHES, merge_day_sketches, fold_every)
    return summaries, for_each_batch(
        feed, root, lambda batch, batch_id: summaries.add(day_sketches(batch), batch_id), trigger=trigger, wait=wait)
