"""A result table written by Spark one batch at a time.

    <root>/batches/slot=N             the rows of batch N, and of earlier ones written with it
    <root>/folded/kind=KIND/upto=N    all batches up to N, read as KIND and stored

A batch that runs again after a failure overwrites its own partition, so it is
applied once. Every write has a row that marks the batch, which tells an empty
batch from none. Batch ``-1`` holds the starting contents. The current table is a
plain query over the partitions:

* :meth:`BatchTable.latest` - the newest batch, for tables rewritten
  whole on every batch;
* :meth:`BatchTable.upserted` - per key, the row of the highest batch, for
  tables that receive the changed keys' new values;
* :meth:`BatchTable.accumulated` - per key, the sum over all batches, for
  tables that receive per-batch deltas.

:meth:`BatchTable.compact` stores such a read, and later reads of that kind open only
the newest one and the batches after it. One job at a time may write to a table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

SEED_BATCH = -1

# The three ways to read the table, which are also the kinds of fold.
LATEST, UPSERTED, ACCUMULATED = "latest", "upserted", "accumulated"


class BatchTable:
    """A table at ``root`` whose rows are written per batch id.

    ``stored_layout`` keeps columns in another type than readers get, such as
    exact decimals for money that is added up over batches and read as double.
    With ``slots``, only that many of the newest batches stay stored, which is enough for
    a table rewritten whole on every batch. ``stream`` is the streaming query that feeds
    the table, if one does.
    """

    stream: StreamingQuery | None = None

    def __init__(self, spark: SparkSession, root: str, layout: T.StructType, stored_layout: T.StructType | None = None, slots: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.layout = layout
        self.stored_layout = stored_layout or layout
        self.slots = slots

    # ------------------------------------------------------------ writing

    def create(self, seed: DataFrame | None = None) -> BatchTable:
        """Create the table with ``seed`` rows (or empty) unless it has any batch."""
        nothing = self.spark.createDataFrame([], self.stored_layout)
        # Only markers, so that both folders exist and have their columns.
        self._marked(nothing, kind=F.lit(""), upto=F.lit(SEED_BATCH - 1)).write.mode("ignore").partitionBy("kind", "upto").parquet(f"{self.root}/folded")
        self._marked(nothing, batch_id=F.lit(None), slot=F.lit(SEED_BATCH - 1)).write.mode("ignore").partitionBy("slot").parquet(f"{self.root}/batches")
        if self.last_batch() is None:
            self.write(seed if seed is not None else nothing, SEED_BATCH)
        return self

    def write(self, rows: DataFrame, batch_id: int, batches: DataFrame | None = None, turn: int | None = None) -> None:
        """Write the rows of ``batch_id``, in place of any that an earlier run of it wrote.

        To write several batches at once, list them in ``batches``, of which ``batch_id`` is the
        last; each row then names its batch in a column ``batch_id``. In a table with ``slots``,
        ``turn`` counts such writes, so that each takes the place of the oldest.
        """
        slot = (batch_id if turn is None else turn) % self.slots if self.slots else batch_id
        if batches is not None:
            marks = batches.select("batch_id", F.lit(True).alias("mark"))
            marked = _as(rows, self.stored_layout, "batch_id").withColumn("mark", F.lit(False)).unionByName(marks, allowMissingColumns=True)
            self._put(marked.withColumn("slot", F.lit(slot).cast("bigint")), "batches", "slot")
            return
        self._put(self._marked(_as(rows, self.stored_layout), batch_id=F.lit(batch_id), slot=F.lit(slot)), "batches", "slot")

    def compact(self, kind: str, key: str | Sequence[str] | None = None, upto: int | None = None) -> int | None:
        """Store a ``kind`` read of the batches so far (or up to ``upto``); returns the last batch id it covers."""
        last = self.last_batch() if upto is None else upto
        if last is not None:
            rows = self.spark.sql(self._query(kind, key, self.stored_layout, last))
            self._put(self._marked(rows, kind=F.lit(kind), upto=F.lit(last)), "folded", "kind", "upto")
        return last

    def _marked(self, rows: DataFrame, **others) -> DataFrame:
        """The rows and one that only marks the batch, with the same values in ``others``."""
        mark = self.spark.range(1, numPartitions=1).select(F.lit(True).alias("mark"))
        marked = rows.withColumn("mark", F.lit(False)).unionByName(mark, allowMissingColumns=True)
        return marked.withColumns({name: value if name == "kind" else value.cast("bigint") for name, value in others.items()})

    def _put(self, rows: DataFrame, folder: str, *partition: str) -> None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition).parquet(f"{self.root}/{folder}")

    # ------------------------------------------------------------ reading

    def history(self) -> DataFrame:
        """Every stored batch's rows, with the batch id that wrote them."""
        return _as(self._batches().where("NOT mark"), self.layout, "batch_id")

    def batch_ids(self) -> list[int]:
        """Ids of the batches stored since the last fold, empty ones included."""
        last = self.spark.read.parquet(f"{self.root}/folded").agg(F.max("upto")).first()[0]
        return sorted(r.batch_id for r in self._batches().where(F.col("mark") & (F.col("batch_id") > last)).select("batch_id").collect())

    def last_batch(self) -> int | None:
        """The highest batch id written."""
        return self._batches().agg(F.max("batch_id")).first()[0]

    def latest(self) -> DataFrame:
        """The rows of the newest batch."""
        return self.spark.sql(self._query(LATEST))

    def upserted(self, key: str | Sequence[str]) -> DataFrame:
        """Per key, the values written by the highest batch id."""
        return self.spark.sql(self._query(UPSERTED, key))

    def accumulated(self, key: str | Sequence[str]) -> DataFrame:
        """Per key, each value summed over all batches (NULL only if all are NULL)."""
        return self.spark.sql(self._query(ACCUMULATED, key))

    def publish(self, name: str, kind: str, key: str | Sequence[str] | None = None) -> None:
        """Make the table readable in SQL under ``name``, as a temporary view that always shows its newest state."""
        self.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS {self._query(kind, key)}")

    def _batches(self) -> DataFrame:
        extra = [T.StructField("batch_id", T.LongType()), T.StructField("mark", T.BooleanType()), T.StructField("slot", T.LongType())]
        return self.spark.read.schema(T.StructType([*self.stored_layout.fields, *extra])).parquet(f"{self.root}/batches")

    def _query(self, kind: str, key: str | Sequence[str] | None = None, layout: T.StructType | None = None, upto: int | None = None) -> str:
        """SQL of a read: the newest fold of its kind, and the batches after it."""
        columns = [f.name for f in self.stored_layout.fields]
        keys = [key] if isinstance(key, str) else list(key or ())
        measure = {LATEST: "{0}", UPSERTED: "max_by({0}, batch_id)", ACCUMULATED: "sum({0})"}[kind]
        stored_types = {f.name: f.dataType.simpleString() for f in self.stored_layout.fields}
        values = ", ".join(
            f"CAST({f'`{f.name}`' if f.name in keys else 'CAST(' + measure.format(f'`{f.name}`') + f' AS {stored_types[f.name]})'}"
            f" AS {f.dataType.simpleString()}) AS `{f.name}`" for f in (layout or self.layout).fields)
        named, until = ", ".join(f"`{c}`" for c in columns), f"<= {upto}" if upto is not None else "IS NOT NULL"
        after = "true" if self.slots else "slot > (SELECT last FROM fold)"
        chosen = "AND batch_id = (SELECT max(batch_id) FROM stored)" if kind == LATEST else f"GROUP BY {', '.join(f'`{k}`' for k in keys)}"
        return f"""
            WITH fold AS (
              SELECT coalesce(max(upto), {SEED_BATCH - 1}) AS last FROM parquet.`{self.root}/folded` WHERE kind = '{kind}' AND upto {until}
            ), stored AS (
              SELECT {named}, mark, batch_id FROM parquet.`{self.root}/batches` WHERE batch_id {until} AND {after}
              UNION ALL
              SELECT {named}, mark, upto FROM parquet.`{self.root}/folded` WHERE kind = '{kind}' AND upto = (SELECT last FROM fold)
            )
            SELECT {values} FROM stored WHERE NOT mark {chosen}"""


def _as(rows: DataFrame, layout: T.StructType, *others: str) -> DataFrame:
    """The columns of ``layout`` in their declared types, after any ``others``."""
    return rows.select(*others, *[F.col(f.name).cast(f.dataType).alias(f.name) for f in layout.fields])
