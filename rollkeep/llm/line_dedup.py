"""Remove lines that many documents share.

The lines of all documents are counted by hash. Those found in enough
documents go into shards, each with a minimal perfect hash: a function that
gives every line of the shard its own slot without storing the line. The
slots index small arrays: a fingerprint that tells other lines apart, and the
document that keeps the line. The shards stay in storage. Documents send the
hashes of their lines, not the lines, to the tasks that hold the shards, and
each task looks them up in one shard after the other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollkeep.llm.batches import struct_array, text_slices
from rollkeep.llm.stored import stored

WHITE_SPACE = b" \t\n\r\x0b\x0c"
NO_ID = -(1 << 63)


def line_key(line: bytes, least_chars: int) -> bytes | None:
    """What two lines must share to be copies, or None for a line too short to count."""
    key = line.strip(WHITE_SPACE).lower()
    return key if len(key) >= least_chars and len(key.decode()) >= least_chars else None


def key_hash(key: bytes) -> tuple[int, int]:
    """A line's 64-bit hash and 32-bit fingerprint, signed."""
    digest = xxhash.xxh3_128_digest(key)
    return int.from_bytes(digest[:8], "little", signed=True), int.from_bytes(digest[8:12], "little", signed=True)


class PerfectHash:
    """A minimal perfect hash over distinct pairs of hash and fingerprint, as levels of bit tables.

    A pair takes the slot it falls on in the first level where it has that
    slot to itself. Its index is the number of slots taken before it.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks = [np.cumsum(level) - 1 for level in levels]
        self.starts = np.cumsum([0, *(int(level.sum()) for level in levels)])

    @staticmethod
    def place(hashes: np.ndarray, prints: np.ndarray, level: int, size: int) -> np.ndarray:
        # The fingerprint is mixed anew for each level, so that lines with equal hashes part as well.
        own = (prints.astype(np.uint64) + np.uint64((level + 1) << 32)) * np.uint64(0x9E3779B97F4A7C15)
        x = (hashes.view(np.uint64) ^ own ^ (own >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
        return ((x ^ (x >> np.uint64(29))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, hashes: np.ndarray, prints: np.ndarray) -> PerfectHash:
        levels = []
        while len(hashes):
            size = 2 * len(hashes) + 1
            at = cls.place(hashes, prints, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            left = ~alone[at]
            hashes, prints = hashes[left], prints[left]
        return cls(levels)

    def index(self, hashes: np.ndarray, prints: np.ndarray) -> np.ndarray:
        """Each pair's index, or -1 if no level has its slot. Other pairs may get any index."""
        out = np.full(len(hashes), -1, dtype=np.int64)
        left = np.arange(len(hashes))
        for n, level in enumerate(self.levels):
            at = self.place(hashes[left], prints[left], n, len(level))
            own = level[at]
            out[left[own]] = self.starts[n] + self.ranks[n][at[own]]
            left = left[~own]
        return out


SHARD = "shard int, sizes array<bigint>, levels binary, prints binary, keepers binary"


def build_shard(rows: pa.Table) -> pa.Table:
    """One row with the perfect hash of a shard's lines and the arrays it indexes."""
    hashes, prints = rows["hash"].to_numpy(), rows["print"].to_numpy()
    found = PerfectHash.build(hashes, prints)
    order = np.argsort(found.index(hashes, prints))
    return pa.table({
        "shard": pa.array([rows["shard"][0].as_py()], pa.int32()),
        "sizes": pa.array([[len(level) for level in found.levels]], pa.list_(pa.int64())),
        "levels": [np.packbits(np.concatenate(found.levels)).tobytes()],
        "prints": [prints[order].astype(np.int32).tobytes()],
        "keepers": [rows["keeper"].to_numpy()[order].astype(np.int64).tobytes()],
    })


class Shard:
    """A shard's arrays: which document keeps a line, by its hash and fingerprint."""

    def __init__(self, sizes: list[int], levels: bytes, prints: bytes, keepers: bytes):
        bits = np.unpackbits(np.frombuffer(levels, np.uint8), count=sum(sizes)).view(bool)
        self.hash = PerfectHash(np.split(bits, np.cumsum(sizes)[:-1]))
        self.prints, self.keepers = np.frombuffer(prints, np.int32), np.frombuffer(keepers, np.int64)

    def kept_elsewhere(self, hashes: np.ndarray, prints: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Whether another document than the own one keeps the line."""
        slot = self.hash.index(hashes, prints)
        return (slot >= 0) & (self.prints[slot] == prints) & (self.keepers[slot] != rows)


def line_keys(text: Column, least_chars: int) -> Column:
    """Hash and fingerprint of each distinct line of a text that is long enough to count."""

    @F.arrow_udf("array<struct<hash:bigint,print:int>>")
    def keys(texts: pa.Array) -> pa.Array:
        out = []
        for part in text_slices(texts):
            for t in part:
                own = {line_key(line, least_chars) for line in t.split(b"\n")} - {None}
                out.append([dict(zip(("hash", "print"), key_hash(k), strict=True)) for k in own])
        return pa.array(out, pa.list_(pa.struct([("hash", pa.int64()), ("print", pa.int32())])))

    return keys(text)


def shared_lines(docs: DataFrame, least_docs: int, least_chars: int) -> DataFrame:
    """(hash, print, n_docs, keeper) of the lines found in at least ``least_docs`` documents."""
    return (
        docs.select("doc_id", F.explode(line_keys(F.col("text"), least_chars)).alias("line"))
        .select("doc_id", "line.*")
        .groupBy("hash", "print")
        .agg(F.count("*").alias("n_docs"), F.coalesce(F.max("doc_id"), F.lit(NO_ID)).alias("keeper"))
        .where(F.col("n_docs") >= least_docs)
    )


def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines that go, from rows ordered by shard, where a shard's arrays come before the lines to look up."""
    held, shard = None, None
    for batch in batches:
        numbers = batch.column("shard").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(numbers)]
        for start, stop in zip(edges, edges[1:]):
            if start < stop and batch.column("levels")[start].is_valid:
                held = numbers[start]
                shard = Shard(*(batch.column(c)[start].as_py() for c in ("sizes", "levels", "prints", "keepers")))
                start += 1
            # A shard that no shared line falls into has no arrays.
            if start < stop and numbers[start] == held:
                lines = batch.slice(start, stop - start)
                hashes, prints, rows = (lines.column(c).to_numpy() for c in ("hash", "print", "row_id"))
                gone = pa.array(shard.kept_elsewhere(hashes, prints.astype(np.int32), rows))
                yield lines.select(["row_id", "row_text", "hash"]).filter(gone)


def lost_lines(lines: DataFrame, found: DataFrame, shard_lines: int) -> DataFrame:
    """(row_id, row_text, hash) of the ``lines`` that another document keeps.

    Every shard and its lines go to one task, but a shard whose lines stand in
    very many documents is copied to several, which share its lines.
    """
    n_tasks = int(found.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_found, n_held = found.agg(F.count("*"), F.coalesce(F.sum("n_docs"), F.lit(0))).first()
    n_shards = max(n_tasks, math.ceil(n_found / shard_lines))
    shard = F.pmod("hash", F.lit(n_shards)).cast("int").alias("shard")
    placed = found.select("*", shard)
    shards = placed.groupBy("shard").applyInArrow(build_shard, SHARD)
    # Shards with more than twice a task's fair share of the work; there are fewer of them than tasks.
    copies = F.ceil(F.sum("n_docs") * n_tasks / F.lit(2 * max(1, n_held))).cast("int")
    spread = F.broadcast(placed.groupBy("shard").agg(copies.alias("copies")).where("copies > 1"))
    n_copies = F.coalesce("copies", F.lit(1))
    asked = lines.select("*", shard).join(spread, "shard", "left").withColumn(
        "task", F.col("shard") + F.pmod(F.xxhash64("row_id", "row_text"), n_copies).cast("int")).drop("copies")
    arrays = shards.join(spread, "shard", "left").withColumn(
        "task", F.explode(F.sequence(F.col("shard"), F.col("shard") + n_copies - 1))).drop("copies")
    both = asked.unionByName(arrays, allowMissingColumns=True)
    dealt = both.repartitionById(n_tasks, F.pmod("task", F.lit(n_tasks)).cast("int"))
    return dealt.sortWithinPartitions("shard", F.col("levels").isNull()).mapInArrow(
        look_up, "row_id bigint, row_text bigint, hash bigint")


LINES = "struct<n_lines:bigint,n_dropped:bigint,kept:string>"


def sifted(text: Column, lost: Column, least_chars: int) -> Column:
    """A text's number of lines, of those dropped, and what stays, given the hashes of the lines that go."""

    @F.arrow_udf(LINES)
    def sift(texts: pa.Array, lost: pa.Array) -> pa.Array:
        n_lines, n_kept, kept = [], [], []
        for part in text_slices(texts):
            for t, gone in zip(part, lost.slice(len(kept), len(part)).to_pylist(), strict=True):
                lines = own = t.split(b"\n")
                if gone:
                    hashes = set(gone)
                    own = [x for x in lines if (key := line_key(x, least_chars)) is None or key_hash(key)[0] not in hashes]
                n_lines.append(len(lines))
                n_kept.append(len(own))
                kept.append(b"\n".join(own).decode())
        return struct_array({
            "n_lines": pa.array(n_lines, pa.int64()),
            "n_dropped": pa.array(np.array(n_lines, np.int64) - np.array(n_kept, np.int64)),
            "kept": pa.array(kept, pa.string()),
        })

    return sift(text, lost)


def drop_shared_lines(docs: DataFrame, least_docs: int = 3, least_chars: int = 20,
                      shard_lines: int = 1_000_000) -> DataFrame:
    """All columns of ``docs`` with shared lines removed from text, and a struct ``lines``.

    Lines are compared without white space at their ends and with A-Z in
    lower case. A line of at least ``least_chars`` characters found in at
    least ``least_docs`` rows stays only in the row with the largest doc_id
    that holds it. ``lines`` has n_lines before the removal, n_dropped, and
    the remaining text as kept. A null text counts as one empty line. Repeated
    rows count as documents of their own; rows that share the largest doc_id
    all keep the line, and a null doc_id is less than any other. An existing
    column named lines is replaced; all others stay as they are.

    ``shard_lines`` is the number of shared lines that one task holds at a time.
    """
    found = stored(shared_lines(docs, least_docs, least_chars), "shared-lines")
    # What a row loses depends on its doc_id and text alone, so these two name it.
    named = docs.select(
        F.struct("*").alias("row"), F.coalesce("doc_id", F.lit(NO_ID)).alias("row_id"), F.xxhash64("text").alias("row_text"))
    lines = named.select("row_id", "row_text", F.explode(line_keys(F.col("row.text"), least_chars)).alias("line")).select(
        "row_id", "row_text", "line.*")
    lost = stored(
        lost_lines(lines, found, shard_lines).groupBy("row_id", "row_text").agg(F.collect_set("hash").alias("lost")), "lost-lines")
    out = named.join(lost, ["row_id", "row_text"], "left").withColumn("lines", sifted(F.col("row.text"), F.col("lost"), least_chars))
    columns = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("text", "lines")]
    text = F.when(F.col("row.text").isNotNull(), F.col("lines.kept")).alias("text")
    at = [c for c in docs.columns if c != "lines"].index("text")
    return out.select(*columns[:at], text, *columns[at:], "lines")
