"""Jobs that update or check the stored per-customer totals.

The stored totals live in a batch-keyed table (see
:class:`rollkeep.sources.batch_table.BatchTable`) seeded from
``customer_totals``; a merge writes the table's next version, so the
target is updated, not just returned, and readers never see a partial
merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollkeep.operators import merge
from rollkeep.plans.order_docs import customer_rollup
from rollkeep.sources.batch_table import BatchTable
from rollkeep.sources.layout import ROLLUP_LAYOUT
from rollkeep.sources.tables import read_table
from rollkeep.workdir import new_work_dir


def stored_totals_table(spark: SparkSession, tables_dir: str, root: str | None = None) -> BatchTable:
    """A batch-keyed totals table seeded from ``customer_totals``.

    Money is widened exactly from the stored 32-bit float to double.
    Creating it again at the same root keeps what is there.
    """
    root = root or new_work_dir(spark, "customer-totals")
    return BatchTable(spark, root, ROLLUP_LAYOUT).create(read_table(spark, tables_dir, "customer_totals"))


def apply_merge(table: BatchTable, source: DataFrame, how: str) -> DataFrame:
    """Merge ``source`` into the table's newest version as its next version.

    ``how`` is ``replace`` (upsert, idempotent) or ``accumulate`` (add).
    """
    last = table.last_batch()
    current = table.latest()
    merged = merge.merge_replace(current, source) if how == "replace" else merge.merge_accumulate(current, source)
    table.write(merged, batch_id=last + 1)
    return table.latest()


def totals_merge_replace(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Upsert a fresh customer rollup of the documents into the stored totals.

    ``root`` holds the totals table (a fresh copy of the stored totals by
    default); running again with the same root changes nothing.
    """
    table = stored_totals_table(spark, tables_dir, root)
    return apply_merge(table, customer_rollup(spark, tables_dir), "replace")


def totals_merge_accumulate(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Add a fresh customer rollup of the documents onto the stored totals.

    Each run at the same ``root`` adds the rollup once more.
    """
    table = stored_totals_table(spark, tables_dir, root)
    return apply_merge(table, customer_rollup(spark, tables_dir), "accumulate")


def totals_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored against recomputed totals per customer, each labelled with a status."""
    stored = read_table(spark, tables_dir, "customer_totals")
    return merge.reconcile(stored, customer_rollup(spark, tables_dir))
