"""Find the keys that hold a large share of all rows, in one pass and fixed memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys that a sketch keeps apart, for each key that can be heavy. Counts are then off by less than a twelfth of the share.
TRACKED_PER_HEAVY_KEY = 50


def heavy_keys(rows: DataFrame, key: str, share: float = 0.001, slack: float = 0.1) -> DataFrame:
    """Every value of ``key`` in more than ``share`` of the rows, with about how many rows it has.

    A sketch of frequent items of fixed size goes through each task's rows, and the
    tasks' sketches merge, in any order. A key is listed from ``share * (1 - slack)``
    of the rows by its estimate, so none with more than ``share`` is missed. NULL counts as a
    key. While there are fewer keys than the sketch tracks, counts are exact.
    """
    least = share * (1 - slack)
    most_keys = int(1 / least) + 1
    sketch = F.expr(f"approx_top_k({key}, {most_keys}, {int(TRACKED_PER_HEAVY_KEY / share)})")
    found = rows.agg(F.count("*").alias("total"), sketch.alias("top")).select("total", F.explode("top").alias("t"))
    return found.where(F.col("t.count") > least * F.col("total")).select(
        F.col("t.item").alias(key), F.col("t.count").alias("lines"), (F.col("t.count") / F.col("total")).alias("share"))
