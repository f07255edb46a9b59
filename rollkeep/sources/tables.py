"""Readers for the Parquet tables the jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollkeep.sources.layout import FEED_LAYOUT, ORDER_LAYOUT, TOTALS_LAYOUT

# Declared layouts of the named input tables; others are read as stored.
_LAYOUTS = {
    "order_docs": ORDER_LAYOUT,
    "order_feed": FEED_LAYOUT,
    "customer_totals": TOTALS_LAYOUT,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``<tables_dir>/<name>.parquet``.

    Known tables are read under their declared layout, so a file written
    with extra or reordered columns still binds by name and a missing
    column fails loudly at analysis instead of being guessed.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    layout = _LAYOUTS.get(name)
    reader = spark.read
    if layout is not None:
        reader = reader.schema(layout)
    return reader.parquet(path)
