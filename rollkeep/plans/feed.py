"""Batch jobs over the landed feed: scans, rollups and per-file reports.

The feed table has one row per line of each landed JSON Lines file
(``file_name, line_no, landed_at, line``). Lines are parsed under the
declared orders layout, never inferred. A file is the unit of arrival:
files are ordered by ``(landed_at, file_name)`` and numbered from 0,
which is the batch id a one-file-per-batch stream gives them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from rollkeep.operators import nested, review
from rollkeep.operators.history import ARRIVAL, address_history
from rollkeep.operators.key_profile import key_profile
from rollkeep.operators.withdrawal import FileRollup
from rollkeep.operators import rollups
from rollkeep.plans.order_docs import rollup_lines
from rollkeep.sources import json_lines, line_repair
from rollkeep.sources.batch_table import BatchTable
from rollkeep.sources.layout import ORDER_LAYOUT, ORDER_LAYOUT_ITEMS_AS_STRUCT, ROLLUP_LAYOUT
from rollkeep.sources.tables import read_table
from rollkeep.workdir import in_ranges, new_work_dir

log = logging.getLogger(__name__)


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed feed: one row per line of each landed file."""
    return read_table(spark, tables_dir, "order_feed")


def parsed_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed orders of the feed, one per non-blank line, keyed by (file_name, line_no)."""
    return json_lines.parse_order_lines(feed_lines(spark, tables_dir))


def feed_line_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nested.flatten_items(parsed_feed(spark, tables_dir), from_text=True)


def write_orders_table(orders: DataFrame, path: str) -> DataFrame:
    """Write parsed orders as a columnar table and return a reader of it."""
    orders.write.mode("errorifexists").parquet(path)
    return orders.sparkSession.read.parquet(path)


def order_batch_scan(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Parse every landed line under the declared layout into an orders table.

    The table is written to ``table_path`` (a fresh folder by default).
    """
    return write_orders_table(parsed_feed(spark, tables_dir), table_path or new_work_dir(spark, "orders"))


def order_scan_struct_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the feed with line_items wrongly declared as one struct.

    Arrays under that key read as NULL; every line still gives its row.
    """
    return json_lines.parse_order_lines(feed_lines(spark, tables_dir), layout=ORDER_LAYOUT_ITEMS_AS_STRUCT)


def order_scan_key_alias(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Parse the feed accepting the legacy ``line_iems`` key for the items.

    Writes the orders table to ``<root>/orders`` and reports, through an
    observation of that same write (no second pass), how many rows have
    NULL items with and without the alias; the report is logged and
    stored in ``<root>/report``.
    """
    root = root or new_work_dir(spark, "orders-alias")
    parsed = json_lines.parse_order_lines(feed_lines(spark, tables_dir), legacy_alias=True, legacy_flag="__legacy")
    report = Observation("items_alias_report")
    observed = parsed.observe(
        report,
        F.count_if(F.col("line_items").isNull()).alias("null_items_with_alias"),
        F.count_if(F.col("line_items").isNull() | F.col("__legacy")).alias("null_items_without_alias"),
    ).drop("__legacy")
    table = write_orders_table(observed, f"{root}/orders")
    counts = report.get
    log.info("line_items NULL counts: %s", counts)
    spark.createDataFrame(
        [(counts["null_items_without_alias"], counts["null_items_with_alias"])],
        "null_items_without_alias bigint, null_items_with_alias bigint",
    ).write.parquet(f"{root}/report")
    return table


def order_scan_corrupt_capture(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Split the feed into clean orders and quarantined bad lines.

    One write puts every line under ``<root>/lines``, in a folder for each
    ``reason``. Clean orders have the reason ``clean`` and no raw text;
    malformed lines and lines with a field of the wrong JSON type keep their
    raw text and are returned.
    """
    lines = feed_lines(spark, tables_dir)
    classified = json_lines.classify_lines(lines, keep=("file_name", "line_no", "landed_at"))
    root = root or new_work_dir(spark, "scan")
    classified.withColumns({
        "raw": F.when(F.col("reason").isNotNull(), F.col("raw")), "reason": F.coalesce("reason", F.lit("clean")),
    }).write.partitionBy("reason").parquet(f"{root}/lines")
    return spark.read.schema(classified.schema).parquet(f"{root}/lines").where("reason != 'clean'").select(
        "file_name", "line_no", "landed_at", "raw", "reason")


def feed_line_repair(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Mend the feed's bad lines and put the mended orders into the orders table.

    ``<root>/orders`` first gets every order as it was read, those of bad lines in
    a folder of their own. The mended orders then replace that folder. Lines
    beyond repair go with raw text and reason to ``<root>/quarantine``. Returns
    the mended orders.
    """
    root = root or new_work_dir(spark, "repair")
    read = json_lines.classify_lines(feed_lines(spark, tables_dir), legacy_alias=True)
    read.withColumns({
        "raw": F.when(F.col("reason").isNotNull(), F.col("raw")), "part": F.when(F.col("reason").isNull(), "sound").otherwise("bad"),
    }).write.partitionBy("part").parquet(f"{root}/orders")
    bad = spark.read.schema(f"{read.schema.toDDL()}, part string").parquet(f"{root}/orders").where("part = 'bad'")
    line_repair.mend_lines(bad, ["file_name", "line_no"]).write.parquet(f"{root}/mended")
    mended = spark.read.schema(read.schema).parquet(f"{root}/mended")
    mended.where("reason IS NOT NULL").select("file_name", "line_no", "raw", "reason").write.parquet(f"{root}/quarantine")
    repaired = mended.where("reason IS NULL").select("file_name", "line_no", *ORDER_LAYOUT.fieldNames())
    repaired.write.mode("overwrite").parquet(f"{root}/orders/part=bad")
    return repaired


def feed_customer_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer rollup recomputed over every landed line."""
    return rollups.customer_rollup(feed_line_rows(spark, tables_dir))


def feed_rollup_with_alias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer rollup over the feed with legacy-key files recovered."""
    parsed = json_lines.parse_order_lines(feed_lines(spark, tables_dir), legacy_alias=True)
    return rollups.customer_rollup(nested.flatten_items(parsed, from_text=True))


def archive_and_feed_rollup(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Full refresh of the customer rollup over archived documents and the feed.

    Both sources are flattened into one multiset of line rows; an order
    id present in both counts once. The result table at ``root`` (a fresh
    folder by default) is replaced by the new rollup: it is written as the
    table's next version, so readers switch from the old rollup to the new
    one whole.
    """
    docs = rollup_lines(spark, tables_dir)
    lines = docs.unionByName(feed_line_rows(spark, tables_dir).select(*docs.columns))
    table = BatchTable(spark, root or new_work_dir(spark, "customer-rollup"), ROLLUP_LAYOUT, slots=2).create()
    table.write(rollups.customer_rollup(lines), table.last_batch() + 1)
    return table.latest()


def money_precision_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose feed total would drift by a cent or more under float money."""
    return review.float_money_drift(feed_line_rows(spark, tables_dir))


# ---------------------------------------------------------------- per-file


def file_batches(feed: DataFrame) -> DataFrame:
    """One row per landed file with its batch id in ``(landed_at, file_name)`` order.

    Files are numbered in two levels so no task has to sort them all:
    within each landing hour by a window partitioned on the hour, and
    across hours by a running sum over the per-hour file counts, which has
    one row per hour of the feed's time span, however many files land.
    """
    files = feed.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    hour = F.coalesce(F.date_trunc("hour", F.col("landed_at")), F.lit("9999-12-31").cast("timestamp"))
    files = files.withColumn("__hour", hour)
    in_hour = Window.partitionBy("__hour").orderBy(F.col("landed_at").asc_nulls_last(), F.col("file_name"))
    ranked = files.withColumn("__rank", F.row_number().over(in_hour))
    earlier_hours = Window.orderBy("__hour").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        files.groupBy("__hour").agg(F.count(F.lit(1)).alias("__n"))
        .withColumn("__offset", F.coalesce(F.sum("__n").over(earlier_hours), F.lit(0)))
        .select("__hour", "__offset")
    )
    return ranked.join(offsets, "__hour").select(
        "file_name", "landed_at", (F.col("__offset") + F.col("__rank") - 1).cast("bigint").alias("batch_id")
    )


def feed_ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines, blanks, unparsable lines, orders, itemless orders, line rows."""
    feed = feed_lines(spark, tables_dir)
    shaped = json_lines.with_line_shape(feed)
    read = ~F.col("blank") & ~F.col("malformed")
    per_file = shaped.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("blank").alias("blank_lines"),
        F.count_if("malformed").alias("malformed_lines"),
        F.count_if(read).alias("orders_read"),
        F.count_if(read & (F.col("n_items") == 0)).alias("orders_without_items"),
        F.sum("n_items").alias("line_rows"),
    )
    return file_batches(feed).join(per_file, "file_name").select(
        "file_name", "landed_at", "batch_id", "lines", "blank_lines", "malformed_lines",
        "orders_read", "orders_without_items", F.coalesce("line_rows", F.lit(0)).cast("bigint").alias("line_rows"),
    )


def file_line_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line rows of the feed with the name of the file each came from."""
    parsed = json_lines.parse_order_lines(feed_lines(spark, tables_dir), keep=("file_name", "line_no"))
    return nested.flatten_items(parsed, header=("file_name",) + nested.LINE_HEADER, from_text=True)


def batch_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's own customer rollup, keyed by batch id (the per-batch deltas).

    Rolled up per file first, so only one row per (file, customer) meets
    the file numbering.
    """
    per_file = rollups.rollup(file_line_rows(spark, tables_dir), ("file_name", "customer_id"))
    return per_file.join(files_ids(feed_lines(spark, tables_dir)), "file_name").select(
        "batch_id", "customer_id", "orders_placed", "products_purchased", "amount_spent"
    )


def batch_emission_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows emitted per batch by update mode and by complete mode.

    Update mode emits the customers a batch touched; complete mode emits
    every customer seen so far, which is the running count of customers
    by the batch that first touched them.
    """
    feed = feed_lines(spark, tables_dir)
    files = file_batches(feed)
    touched = (
        file_line_rows(spark, tables_dir)
        .groupBy("file_name", "customer_id")
        .agg(F.count(F.lit(1)).alias("lines"))
        .join(files.select("file_name", "batch_id"), "file_name")
    )
    per_batch = touched.groupBy("batch_id").agg(
        F.sum("lines").alias("line_rows"), F.count(F.lit(1)).alias("update_rows")
    )
    first_seen = (
        touched.groupBy("customer_id").agg(F.min("batch_id").alias("batch_id"))
        .groupBy("batch_id").agg(F.count(F.lit(1)).alias("__new"))
    )
    per_file = files.join(per_batch, "batch_id", "left").join(first_seen, "batch_id", "left").withColumn(
        "__new", F.coalesce("__new", F.lit(0))
    )
    return rollups.running_total(per_file, "batch_id", "__new", "complete_rows").select(
        "batch_id",
        "file_name",
        "landed_at",
        F.coalesce("line_rows", F.lit(0)).cast("bigint").alias("line_rows"),
        F.coalesce("update_rows", F.lit(0)).cast("bigint").alias("update_rows"),
        F.col("complete_rows").cast("bigint"),
    )


def cross_batch_order_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids parsed from two or more landed files, with their batch span.

    Such ids are counted once per file by per-batch accumulation.
    """
    feed = feed_lines(spark, tables_dir)
    parsed = json_lines.parse_order_lines(feed, keep=("file_name",))
    # Counting the ids drops NULL ones after the grouping; a filter on the parsed id would parse every line again.
    per_file = parsed.groupBy("order_id", "file_name").agg(F.count("order_id").alias("n")).where("n > 0")
    return (
        per_file.join(files_ids(feed), "file_name")
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("n").alias("occurrences"),
            F.min("batch_id").alias("first_batch"),
            F.max("batch_id").alias("last_batch"),
        )
        .where(F.col("files") >= 2)
    )


def files_ids(feed: DataFrame) -> DataFrame:
    """File name to batch id."""
    return file_batches(feed).select("file_name", "batch_id")


def feed_quarantine_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file and reason, the number of quarantined lines.

    Tracks producer quality over time: malformed lines and lines with a
    mistyped field, counted per file with the file's batch id.
    """
    feed = feed_lines(spark, tables_dir)
    # Good lines drop out by their count after the grouping, so that no filter parses the lines again.
    counts = json_lines.classify_lines(feed, keep=("file_name",)).groupBy("file_name", "reason").agg(
        F.count("reason").alias("bad_lines")).where("bad_lines > 0")
    return counts.join(files_ids(feed), "file_name").select("batch_id", "file_name", "reason", "bad_lines")


def feed_late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files that arrived after a file whose name sorts after theirs.

    Producers name files in sequence, so such a file landed out of order; a
    stream that takes files as they land sees it after its successors.
    ``late_by_seconds`` is the time from the first landing of any
    later-named file to this file's own landing. Files are split into ranges
    of names: the earliest later landing comes from the file's own range or
    from the ranges after it, which have one row each.
    """
    files = in_ranges(file_batches(feed_lines(spark, tables_dir)), "file-ranges", "file_name")
    in_range = Window.partitionBy("__range").orderBy("file_name").rowsBetween(1, Window.unboundedFollowing)
    later_ranges = Window.orderBy("__range").rowsBetween(1, Window.unboundedFollowing)
    beyond = files.groupBy("__range").agg(F.min("landed_at").alias("__first")).select(
        "__range", F.min("__first").over(later_ranges).alias("__beyond"))
    first_after = files.withColumn("__within", F.min("landed_at").over(in_range)).join(beyond, "__range").withColumn(
        "__first_after", F.least("__within", "__beyond"))
    late_by = F.col("landed_at").cast("long") - F.col("__first_after").cast("long")
    return (
        first_after.where(F.col("__first_after") < F.col("landed_at"))
        .select("file_name", "landed_at", "batch_id", late_by.alias("late_by_seconds"))
    )


def customer_address_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each customer lived when an order arrived, as dated versions of the address."""
    return address_history(json_lines.parse_order_lines(feed_lines(spark, tables_dir), keep=ARRIVAL))


def feed_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key and value type that the landed lines carry, against the declared orders layout."""
    return key_profile(feed_lines(spark, tables_dir), ORDER_LAYOUT)


def feed_file_withdrawal(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Withdraw the file with the most line rows from the feed's rollup; returns what changes for its customers.

    Of several such files, the first by name.
    """
    table = FileRollup(spark, root or new_work_dir(spark, "by-file"))
    lines = file_line_rows(spark, tables_dir)
    table.deliver(lines)
    largest = lines.groupBy("file_name").count().orderBy(F.desc("count"), "file_name").first()
    return table.withdraw(largest.file_name if largest else "")
