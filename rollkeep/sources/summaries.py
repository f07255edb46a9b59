"""Summaries of a stream's batches, kept as a table that Spark writes and reads by partition.

    <root>/batches/batch_id=N   the summary of batch N
    <root>/folded/upto=N        all summaries up to batch N, merged

A batch that runs again after a failure overwrites its own partition, so it
counts once. What a merge gives must not depend on how rows were grouped
before, as with sums, bit sets and sketches; then reading the newest folded
rows and the batches after them equals reading all batches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Batches between two folds, which bounds how many folders a reader opens.
FOLD_EVERY = 100


def write_partition(rows: DataFrame, path: str, **partition: int | Column) -> None:
    """Write ``rows`` as one partition of the table at ``path``, in place of what it held.

    A column in place of a number spreads them over a partition for each of its values.
    """
    for name, value in partition.items():
        rows = rows.withColumn(name, F.lit(value).cast("bigint"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition).parquet(path)


@dataclass(frozen=True)
class Summaries:
    """The summaries under ``root``, each with the columns of ``layout``; ``merge`` combines any number of them."""

    spark: SparkSession
    root: str
    layout: T.StructType
    merge: Callable[[DataFrame], DataFrame]
    fold_every: int = FOLD_EVERY

    def __post_init__(self) -> None:
        # Writing no rows makes the folders, so that a table without partitions can be read too.
        for name, partition in (("batches", "batch_id"), ("folded", "upto")):
            rows = self.spark.createDataFrame([], self._stored_layout(partition))
            rows.write.mode("append").partitionBy(partition).parquet(f"{self.root}/{name}")

    def add(self, summary: DataFrame, batch_id: int) -> None:
        """Store the summary of a batch; now and then fold those before it first."""
        if batch_id and batch_id % self.fold_every == 0:
            write_partition(self.read(before=batch_id), f"{self.root}/folded", upto=batch_id - 1)
        write_partition(summary.select(*self.layout.fieldNames()), f"{self.root}/batches", batch_id=batch_id)

    def add_each(self, summaries: DataFrame, first: int) -> None:
        """Store the summaries of several batches from ``first`` on, each row with its ``batch_id``; fold those before them first."""
        if first:
            write_partition(self.read(before=first), f"{self.root}/folded", upto=first - 1)
        # One file for each batch.
        write_partition(
            summaries.select(*self.layout.fieldNames(), "batch_id").repartition("batch_id"), f"{self.root}/batches", batch_id=F.col("batch_id"))

    def read(self, before: int | None = None) -> DataFrame:
        """All summaries merged, or those of the batches before ``before``.

        Only the newest fold that fits and the batches after it are opened.
        """
        folded, batches = self._table("folded", "upto"), self.batches()
        if before is not None:
            folded, batches = folded.where(F.col("upto") < before), batches.where(F.col("batch_id") < before)
        last = folded.agg(F.max("upto")).first()[0]
        if last is not None:
            batches = batches.where(F.col("batch_id") > last).drop("batch_id").unionByName(folded.where(F.col("upto") == last).drop("upto"))
        merged = self.merge(batches)
        return merged.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.layout.fields])

    def batches(self) -> DataFrame:
        """The summary of every batch as it was stored, with its ``batch_id``."""
        return self._table("batches", "batch_id")

    def _stored_layout(self, partition: str) -> T.StructType:
        return T.StructType([*self.layout.fields, T.StructField(partition, T.LongType())])

    def _table(self, name: str, partition: str) -> DataFrame:
        return self.spark.read.schema(self._stored_layout(partition)).parquet(f"{self.root}/{name}")
