"""Streaming sources for landed order files.

A landing folder receives one file per landed feed file. Two layouts are
read:

* raw-line files (Parquet with ``file_name, line_no, landed_at, line``),
  which keep each line's provenance and raw text; parsing happens in the
  stream, so bad lines can be quarantined and legacy keys recovered;
* JSON Lines files, read directly under the declared orders layout.

Files are taken in modification-time order, which is their landing
order. ``files_per_batch=1`` makes every landed file its own micro-batch,
so batch ids number the files; larger values trade that for throughput.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollkeep.operators import nested
from rollkeep.sources import json_lines
from rollkeep.sources.layout import FEED_LAYOUT, ORDER_LAYOUT

PROVENANCE = ("file_name", "line_no")


def landed_lines(spark: SparkSession, landing_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """Stream the raw lines of files as they land in ``landing_dir``."""
    reader = spark.readStream.schema(FEED_LAYOUT).option("maxFileAge", json_lines.ANY_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def landed_json_orders(spark: SparkSession, landing_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """Stream JSON Lines order files under the declared layout, never inferred."""
    return json_lines.read_json_orders(spark, landing_dir, ORDER_LAYOUT, streaming=True, files_per_batch=files_per_batch)


def parsed_orders(lines: DataFrame, legacy_alias: bool = False) -> DataFrame:
    """Parsed orders of raw lines, keyed by ``(file_name, line_no)``."""
    return json_lines.parse_order_lines(lines, keep=PROVENANCE, legacy_alias=legacy_alias)


# Column with each line's 0-based place among its order's items.
LINE_POSITION = "line_pos"


def line_rows(lines: DataFrame, legacy_alias: bool = False) -> DataFrame:
    """Line rows of raw lines, with the source line's provenance first.

    ``line_pos`` gives each line's place in its order, so the first line of
    every order can stand for the order where only orders matter.
    """
    return nested.flatten_items(
        parsed_orders(lines, legacy_alias), header=PROVENANCE + nested.LINE_HEADER, position=LINE_POSITION,
        from_text=True,
    )
