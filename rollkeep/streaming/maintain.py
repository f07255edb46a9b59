"""Keep the customer rollup current from a stream of landed orders.

Three strategies, each writing to a batch-keyed table (see
:class:`rollkeep.sources.batch_table.BatchTable`) so that a micro-batch
that runs again under the same id after a failure is applied once:

* :func:`maintain_snapshot` - running totals in streaming state; after
  every batch the whole current rollup is written (complete mode).
* :func:`maintain_upsert` - running totals in streaming state; after
  every batch only the customers it touched are written with their new
  totals (update mode), and readers take each customer's newest row.
* :func:`maintain_accumulate` - no streaming state; each batch's own
  rollup is written as a delta, and readers add the deltas up. Suited to
  unbounded input, but an order id that arrives in several batches is
  counted once per batch.

Every job keeps its checkpoint and table under one root folder, creates
the table before the stream starts, and by default processes what has
landed and stops (``availableNow``); pass ``trigger=None`` with
``wait=False`` to keep it running. The returned table's ``stream`` is the
running query; it shows failures and stops the job. The stateful jobs start with the
RocksDB state store (``state_confs``) unless given other settings.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rollkeep.functions.measures import lines_count, orders_exact
from rollkeep.sources import json_lines
from rollkeep.sources.batch_table import ACCUMULATED, SEED_BATCH, UPSERTED, BatchTable
from rollkeep.sources.layout import EXACT_ROLLUP_LAYOUT, ROLLUP_LAYOUT
from rollkeep.streaming import sources
from rollkeep.streaming.file_numbers import FileNumbers
from rollkeep.streaming.file_totals import FileTotals, TakenFiles
from rollkeep.streaming.running import running_rollup

AVAILABLE_NOW = {"availableNow": True}

# Batches between two folds of a table, which bounds what its readers list.
COMPACT_EVERY = 100

# Snapshots kept in complete mode: readers of one finish while the next is written.
KEPT_SNAPSHOTS = 2

# State store settings for the stateful jobs: RocksDB keeps state on local
# disk instead of the JVM heap, and changelog checkpointing uploads only
# each batch's changes. Exact order counts keep every (customer, order)
# pair in state, which outgrows executor memory on large inputs.
ROCKSDB_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchHook = Callable[[int], None]


@dataclass(frozen=True)
class StreamRoot:
    """The folders of one maintained table: checkpoint and batch-keyed table."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root.rstrip('/')}/checkpoint"

    @property
    def table_path(self) -> str:
        return f"{self.root.rstrip('/')}/table"

    @property
    def files_path(self) -> str:
        return f"{self.root.rstrip('/')}/files"

    @property
    def output_path(self) -> str:
        return f"{self.root.rstrip('/')}/output"


def _run(
    writer, trigger: dict | None, wait: bool, path: str | None = None, confs: dict | None = None, spark=None
) -> StreamingQuery:
    if trigger:
        writer = writer.trigger(**trigger)
    query = _start_with(spark, writer, path, confs or {})
    if wait:
        query.awaitTermination()
    return query


def _start_with(spark, writer, path: str | None, confs: dict) -> StreamingQuery:
    """Start the query with ``confs`` set, restoring the session's own values after.

    A query takes its settings when it starts (and a restarted query takes
    its state store settings from its checkpoint), so the session is left
    as the caller had it.
    """
    if not confs or spark is None:
        return writer.start(path) if path else writer.start()
    saved = {k: spark.conf.get(k, None) for k in confs}
    for k, v in confs.items():
        spark.conf.set(k, v)
    try:
        return writer.start(path) if path else writer.start()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def for_each_batch(
    stream: DataFrame,
    root: str,
    action: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    trigger: dict | None = AVAILABLE_NOW,
    wait: bool = True,
    confs: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Run ``action(batch_df, batch_id)`` once per micro-batch.

    The action sees an ordinary DataFrame, so any batch operation is
    allowed inside it. A batch that fails is run again under the same id
    after a restart; actions should key their writes by that id.
    ``confs`` are session settings the query starts with; ``query_name``
    names the query, so a running one can be found in ``spark.streams``.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", StreamRoot(root).checkpoint)
        .foreachBatch(action)
    )
    if query_name:
        writer = writer.queryName(query_name)
    return _run(writer, trigger, wait, confs=confs, spark=stream.sparkSession)


def _table_writer(
    table: BatchTable,
    transform=None,
    after_write: BatchHook | None = None,
    compact: tuple[str, int] | None = None,
):
    def write(batch: DataFrame, batch_id: int) -> None:
        if compact is not None and batch_id > 0 and batch_id % compact[1] == 0:
            # Only the batches before this one, which may run again.
            table.compact(compact[0], "customer_id", upto=batch_id - 1)
        table.write(transform(batch) if transform else batch, batch_id)
        if after_write is not None:
            after_write(batch_id)

    return write


def _file_rollups_writer(
    table: BatchTable, numbers: FileNumbers, rows_of: Callable[[DataFrame], DataFrame], after_write: BatchHook | None, compact_every: int | None,
):
    """Write the own rollup of every landed file in a micro-batch, under the file's number."""
    def write(feed: DataFrame, taken: int) -> None:
        files = numbers.number(feed, taken)
        first, last = files.agg(F.min("batch_id"), F.max("batch_id")).first()
        if last is None:
            return
        if compact_every and taken > 0 and taken % compact_every == 0:
            # Only the files before these, which may run again.
            table.compact(ACCUMULATED, "customer_id", upto=first - 1)
        # One small row for each file of the micro-batch.
        rows = rows_of(feed).join(F.broadcast(files), "file_name")
        table.write(batch_delta(rows, "batch_id"), last, files)
        if after_write is not None:
            after_write(last)

    return write


def rollup_table(
    spark,
    root: str,
    seed: DataFrame | None = None,
    layout: T.StructType = ROLLUP_LAYOUT,
    stored_layout: T.StructType | None = None,
    slots: int | None = None,
) -> BatchTable:
    """The batch-keyed result table of a job rooted at ``root``, created if absent.

    Refuses a table that already holds batches when the job's checkpoint is
    gone: the stream would number its batches from 0 again and mix them up
    with the stored ones.
    """
    paths = StreamRoot(root)
    table = BatchTable(spark, paths.table_path, layout, stored_layout, slots).create(seed)
    if table.last_batch() > SEED_BATCH and not _has_files(spark, f"{paths.checkpoint}/commits"):
        raise RuntimeError(f"{table.root} holds batches but {paths.checkpoint} has no commits")
    return table


def _has_files(spark, path: str) -> bool:
    try:
        return not spark.read.text(path).isEmpty()
    except AnalysisException:
        return False


def maintain_snapshot(
    lines: DataFrame,
    root: str,
    order_count: str = "estimate",
    trigger: dict | None = AVAILABLE_NOW,
    wait: bool = True,
    state_confs: dict | None = ROCKSDB_STATE,
    query_name: str | None = None,
    slots: int | None = KEPT_SNAPSHOTS,
    rows_of: Callable[[DataFrame], DataFrame] | None = None,
) -> BatchTable:
    """Rewrite the whole rollup after every batch; read it with ``latest()``.

    The order count defaults to the fixed-size estimate, since complete
    mode re-emits every customer on every batch anyway. Only the newest snapshots
    stay on disk, as many as ``slots``; ``None`` keeps them all readable through ``history()``.

    With ``rows_of``, such as ``sources.line_rows``, the stream brings raw feed lines, and the rollup
    is written after each landed file, under the file's number, however many files a
    micro-batch takes. ``slots`` then counts micro-batches.
    """
    table = rollup_table(lines.sparkSession, root, slots=slots)
    if rows_of is not None:
        totals = FileTotals(lines.sparkSession, root, order_count)

        def write(batch: DataFrame, taken: int) -> None:
            totals.take(batch, taken, lambda new: table.write(new.everyone(), new.last, new.files, turn=taken))

        table.stream = for_each_batch(totals.stream(lines, rows_of), root, write, "append", trigger, wait, state_confs, query_name)
        return table
    query = running_rollup(lines, order_count)
    table.stream = for_each_batch(query, root, _table_writer(table), "complete", trigger, wait, state_confs, query_name)
    return table


def maintain_upsert(
    lines: DataFrame,
    root: str,
    order_count: str = "exact",
    trigger: dict | None = AVAILABLE_NOW,
    wait: bool = True,
    state_confs: dict | None = ROCKSDB_STATE,
    compact_every: int | None = COMPACT_EVERY,
    query_name: str | None = None,
    rows_of: Callable[[DataFrame], DataFrame] | None = None,
) -> BatchTable:
    """Write the touched customers' totals after every batch; read with ``upserted()``.

    A replayed batch writes the same totals again, which changes nothing.
    ``compact_every`` folds the table every that many batches, so reads
    stay cheap however long the stream runs; ``None`` keeps every batch's
    rows readable through ``history()``.

    With ``rows_of``, such as ``sources.line_rows``, the stream brings raw feed lines, and totals are
    written after each landed file, under the file's number, however many files a
    micro-batch takes. ``compact_every`` then counts micro-batches.
    """
    table = rollup_table(lines.sparkSession, root)
    if rows_of is not None:
        totals = FileTotals(lines.sparkSession, root, order_count)

        def write(batch: DataFrame, taken: int) -> None:
            def store(new: TakenFiles) -> None:
                if compact_every and taken > 0 and taken % compact_every == 0:
                    # Only the files before these, which may run again.
                    table.compact(UPSERTED, "customer_id", upto=new.first - 1)
                table.write(new.touched(), new.last, new.files)

            totals.take(batch, taken, store)

        table.stream = for_each_batch(totals.stream(lines, rows_of), root, write, "append", trigger, wait, state_confs, query_name)
        return table
    query = running_rollup(lines, order_count)
    writer = _table_writer(table, compact=(UPSERTED, compact_every) if compact_every else None)
    table.stream = for_each_batch(query, root, writer, "update", trigger, wait, state_confs, query_name)
    return table


def batch_delta(lines: DataFrame, *keys: str) -> DataFrame:
    """A batch's own customer rollup (for each value of any ``keys``), with money left as an exact decimal to be added up."""
    return lines.groupBy(*keys, "customer_id").agg(
        orders_exact().alias("orders_placed"),
        lines_count().alias("products_purchased"),
        F.sum("subtotal").alias("amount_spent"),
    )


def maintain_accumulate(
    lines: DataFrame,
    root: str,
    seed: DataFrame | None = None,
    after_write: BatchHook | None = None,
    trigger: dict | None = AVAILABLE_NOW,
    wait: bool = True,
    compact_every: int | None = COMPACT_EVERY,
    query_name: str | None = None,
    rows_of: Callable[[DataFrame], DataFrame] | None = None,
) -> BatchTable:
    """Add each batch's own rollup to the table; read with ``accumulated()``.

    No streaming state is kept: the stream only parses and flattens, and
    each batch is rolled up as an ordinary DataFrame, where an exact
    distinct count is allowed. ``seed`` gives the table's starting totals.
    ``after_write`` runs after a batch's delta is stored and before the
    batch is committed. ``compact_every`` folds the deltas every that many
    batches; ``None`` keeps each batch's delta readable. Money is added up
    exactly and turned into a double last.

    Every micro-batch has a fixed cost, which outweighs the work on small files. With
    ``rows_of``, such as ``sources.line_rows``, the stream brings raw feed lines instead of
    line rows, and each landed file is a batch with a rollup of its own, however
    many files a micro-batch takes. ``after_write`` then gets the last file's number,
    and ``compact_every`` counts micro-batches.
    """
    table = rollup_table(lines.sparkSession, root, seed, stored_layout=EXACT_ROLLUP_LAYOUT)
    if rows_of is not None:
        numbers = FileNumbers(lines.sparkSession, StreamRoot(root).files_path)
        writer = _file_rollups_writer(table, numbers, rows_of, after_write, compact_every)
    else:
        writer = _table_writer(table, batch_delta, after_write, (ACCUMULATED, compact_every) if compact_every else None)
    table.stream = for_each_batch(lines, root, writer, "append", trigger, wait, query_name=query_name)
    return table


def fold_and_compare(table: BatchTable) -> DataFrame:
    """Fold a table of per-batch rollups and show each customer's totals before and after.

    ``agree`` is false where folding changed a total. ``batches_folded`` counts
    the batches with a row for the customer, and ``folded_through`` is the last
    batch that the fold covers.
    """
    measures = {"orders": "orders_placed", "lines": "products_purchased", "amount": "amount_spent"}

    def totals(when: str) -> DataFrame:
        return table.accumulated("customer_id").select(
            "customer_id", *[F.col(column).alias(f"{name}_{when}") for name, column in measures.items()])

    before = totals("before")
    batches = table.history().where("batch_id >= 0").groupBy("customer_id").agg(F.count("*").alias("batches_folded"))
    through = table.compact(ACCUMULATED, "customer_id")
    parts = before.unionByName(totals("after"), allowMissingColumns=True).unionByName(batches, allowMissingColumns=True)
    # Each column has one value per customer, in one of the three parts.
    columns = [c for c in parts.columns if c != "customer_id"]
    found = parts.groupBy("customer_id").agg(*[F.max(c).alias(c) for c in columns])
    same = [F.col(f"{name}_before").eqNullSafe(F.col(f"{name}_after")) for name in measures]
    return found.select(
        "customer_id", *columns[:-1], (same[0] & same[1] & same[2]).alias("agree"),
        F.coalesce("batches_folded", F.lit(0)).cast("bigint").alias("batches_folded"),
        F.lit(through).cast("bigint").alias("folded_through"))


def record_batch_deltas(
    lines: DataFrame,
    root: str,
    trigger: dict | None = AVAILABLE_NOW,
    wait: bool = True,
    rows_of: Callable[[DataFrame], DataFrame] | None = None,
) -> BatchTable:
    """Store each batch's own customer rollup under its batch id, holding no state."""
    return maintain_accumulate(lines, root, trigger=trigger, wait=wait, compact_every=None, rows_of=rows_of)


def append_parsed_orders(
    raw_lines: DataFrame,
    root: str,
    trigger: dict | None = AVAILABLE_NOW,
    wait: bool = True,
) -> str:
    """Append every landed file's parsed orders to a Parquet orders table.

    The file sink logs each batch it commits, so after a restart no file
    is appended twice and none is skipped. Returns the table's path.
    """
    out = StreamRoot(root)
    writer = (
        sources.parsed_orders(raw_lines)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", out.checkpoint)
    )
    _run(writer, trigger, wait, out.output_path)
    return out.output_path


def append_line_rows(
    raw_lines: DataFrame,
    root: str,
    trigger: dict | None = AVAILABLE_NOW,
    wait: bool = True,
) -> str:
    """Parse, flatten and append line rows to a line-level Parquet table, holding no state."""
    out = StreamRoot(root)
    writer = (
        sources.line_rows(raw_lines)
        .drop(sources.LINE_POSITION)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", out.checkpoint)
    )
    _run(writer, trigger, wait, out.output_path)
    return out.output_path


# Layout of the per-batch line counts kept by :func:`record_line_counts`.
LINE_COUNT_LAYOUT = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_rows", T.LongType()),
])


def record_line_counts(
    raw_lines: DataFrame,
    root: str,
    trigger: dict | None = AVAILABLE_NOW,
    wait: bool = True,
) -> BatchTable:
    """Per micro-batch, store the batch's file and its number of line rows.

    The count is written under the batch id, so a batch that runs again
    leaves one row, not two.
    """
    table = rollup_table(raw_lines.sparkSession, root, layout=LINE_COUNT_LAYOUT)

    def count(batch: DataFrame) -> DataFrame:
        return json_lines.with_line_shape(batch).agg(
            F.min("file_name").alias("file_name"),
            F.coalesce(F.sum("n_items"), F.lit(0)).alias("line_rows"),
        )

    table.stream = for_each_batch(raw_lines, root, _table_writer(table, count), "append", trigger, wait)
    return table
