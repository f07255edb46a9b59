"""Take a source file back out of a stored customer rollup, or put a corrected one in its place.

    <root>/shares     what each delivery of a file adds to its customers
    <root>/delivered  which delivery of a file counts; the newest entry for a file holds
    <root>/rollup     the customer rollup of all that counts

A share has the order ids as bits, since another file may carry the same
order. Shares and rollup are stored by groups of customers, so a change reads and
rewrites only the groups that hold a customer of the file, and never the feed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollkeep.sources.layout import ROLLUP_LAYOUT, record
from rollkeep.streaming.stateless import ID_WORDS, id_words, merge_id_words, rollup_of_words
from rollkeep.workdir import new_work_dir

GROUPS = 256
KEY, GROUP = "customer_id", "customer_group"
MEASURES = {"orders": "orders_placed", "lines": "products_purchased", "amount": "amount_spent"}

FILE = {"file_name": T.StringType()}
GROUPED = {GROUP: T.IntegerType()}
LAYOUTS = {
    "shares": record(**FILE, **{f.name: f.dataType for f in ID_WORDS.fields}, delivery=T.LongType(), **GROUPED),
    "delivered": record(**FILE, number=T.LongType(), counts=T.BooleanType()),
    # A customer that lost all lines stays as a row that isn't present, so that its group is overwritten.
    "rollup": record(**{f.name: f.dataType for f in ROLLUP_LAYOUT.fields}, present=T.BooleanType(), **GROUPED),
}


@dataclass(frozen=True)
class FileRollup:
    """A customer rollup from which whole files can be withdrawn. One job at a time may change it."""

    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        # Writing no rows makes the folders.
        for name in LAYOUTS:
            self._write(self.spark.createDataFrame([], LAYOUTS[name]), name, "append")

    def deliver(self, lines: DataFrame) -> None:
        """Add line rows with their ``file_name``. A file that was delivered before is replaced."""
        number = self._next_number()
        group = F.pmod(F.xxhash64(KEY), F.lit(GROUPS)).cast("int")
        shares = id_words(lines, "file_name").withColumns({"delivery": F.lit(number), GROUP: group})
        self._write(shares.repartition(GROUP), "shares", "append")
        new = self._read("shares").where(F.col("delivery") == number)
        replaced = self._counted().join(new.select("file_name").distinct(), "file_name", "left_semi")
        customers = stored_apart(new.select(KEY, GROUP).unionByName(replaced.select(KEY, GROUP)).distinct())
        self._enter(lines.select("file_name").distinct(), number, True)
        self._renew(customers)

    def withdraw(self, file_name: str) -> DataFrame:
        """Take a file out, and return the measures of each of its customers before and after.

        A customer without lines in other files has none after, and loses its row. A
        file that doesn't count any more changes nothing and gives no rows.
        """
        customers = stored_apart(self._counted().where(F.col("file_name") == file_name).select(KEY, GROUP).distinct())
        before = stored_apart(self._of("rollup", customers))
        self._enter(self.spark.createDataFrame([(file_name,)], "file_name string"), self._next_number(), False)
        self._renew(customers)
        rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
            rollup.select(KEY, *[F.col(column).alias(f"{name}_{when}") for name, column in MEASURES.items()])
            for when, rollup in (("before", before), ("after", self._of("rollup", customers)))])
        # Each measure stands in one of a customer's two rows.
        return rows.groupBy(KEY).agg(*[F.max(c).alias(c) for c in rows.columns if c != KEY])

    def rollup(self) -> DataFrame:
        """The customer rollup of all files that count."""
        return self._read("rollup").where("present").select(*ROLLUP_LAYOUT.fieldNames())

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.schema(LAYOUTS[name]).parquet(f"{self.root}/{name}")

    def _write(self, rows: DataFrame, name: str, mode: str) -> None:
        writer = rows.select(*LAYOUTS[name].fieldNames()).write.mode(mode).option("partitionOverwriteMode", "dynamic")
        (writer.partitionBy(GROUP) if GROUP in rows.columns else writer).parquet(f"{self.root}/{name}")

    def _next_number(self) -> int:
        """Deliveries and withdrawals are numbered in order."""
        return self._read("delivered").agg(F.coalesce(F.max("number"), F.lit(-1)) + 1).first()[0]

    def _enter(self, files: DataFrame, number: int, counts: bool) -> None:
        self._write(files.withColumns({"number": F.lit(number), "counts": F.lit(counts)}), "delivered", "append")

    def _counted(self) -> DataFrame:
        """The shares of each file's newest delivery, without withdrawn files."""
        newest = self._read("delivered").groupBy("file_name").agg(F.max(F.struct("number", "counts")).alias("newest"))
        valid = newest.where("newest.counts").select("file_name", F.col("newest.number").alias("delivery"))
        return self._read("shares").join(valid, ["file_name", "delivery"])

    def _of(self, table: str | DataFrame, customers: DataFrame, others: bool = False) -> DataFrame:
        """The rows of some customers, or of the ``others`` in their groups.

        There are at most GROUPS groups, and folders of groups without such a customer aren't opened.
        """
        rows = self._read(table) if isinstance(table, str) else table
        groups = customers.select(F.col(GROUP).alias("g")).distinct()
        wanted = customers.select(F.col(KEY).alias("c"))
        return rows.join(F.broadcast(groups), F.col(GROUP) == F.col("g"), "left_semi").join(
            wanted, F.col(KEY).eqNullSafe(F.col("c")), "left_anti" if others else "left_semi")

    def _renew(self, customers: DataFrame) -> None:
        """Compute the rollup rows of ``customers`` again, and rewrite their groups."""
        found = rollup_of_words(merge_id_words(self._of(self._counted(), customers))).withColumn("present", F.lit(True))
        nothing = customers.select(KEY, F.lit(0).alias("orders_placed"), F.lit(0).alias("products_purchased"), F.lit(False).alias("present"))
        fresh = found.unionByName(nothing, allowMissingColumns=True).groupBy(KEY).agg(
            *[F.max(name).alias(name) for name in [*MEASURES.values(), "present"]]).withColumn(
            GROUP, F.pmod(F.xxhash64(KEY), F.lit(GROUPS)).cast("int"))
        # Stored apart first, since the groups they come from are replaced.
        rows = stored_apart(fresh.unionByName(self._of("rollup", customers, others=True)))
        self._write(rows.repartition(GROUP), "rollup", "overwrite")


def stored_apart(rows: DataFrame) -> DataFrame:
    path = new_work_dir(rows.sparkSession, "withdrawal")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
