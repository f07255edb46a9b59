"""Documents that contain passages of a benchmark.

A window is a run of words of one benchmark item. A document that contains a
window contains every shingle of it, so the window's rarest shingle is enough
to find it (the prefix of a set join where the whole set must match). The
steps:

1. Scan the documents once. Shingles are looked up in a bit table of all
   benchmark shingles, and only runs of words made of such shingles go on,
   if they are long enough to hold a window.
2. Count the runs' shingles over all documents, and index each window by its
   rarest one.
3. Join the runs' shingles with that index, drop matches whose window would
   begin before or end after the run, and compare the words themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollkeep.llm.batches import struct_array, text_slices
from rollkeep.llm.stored import stored

WINDOW_WORDS = 13
SHINGLE_WORDS = 5
TABLE_BITS = 24

# Lower-cases A-Z; all other ASCII characters but letters and digits separate words.
_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def split_words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


def shingle_cells(words: list[bytes], width: int) -> np.ndarray:
    """The bit table cell of the shingle that starts at each word."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    return _cells(hashes, width)


def _cells(hashes: np.ndarray, width: int) -> np.ndarray:
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64)
    mixed = np.full(n, width, dtype=np.uint64)
    for k in range(width):
        mixed = mixed * np.uint64(0xD6E8FEB86659FD93) + hashes[k : k + n]
    return ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


ITEM = "struct<words:array<string>,cells:array<int>>"


def item_shingles(texts: pa.Array) -> pa.Array:
    """An item's words, and the table cells of its shingles (of the whole item if it is shorter)."""
    words = [split_words(t) for part in text_slices(texts) for t in part]
    cells = [shingle_cells(w, min(SHINGLE_WORDS, len(w))) if w else [] for w in words]
    return struct_array({
        "words": pa.array([[w.decode() for w in own] for own in words], pa.list_(pa.string())),
        "cells": pa.array([[int(c) for c in own] for own in cells], pa.list_(pa.int32())),
    })


def benchmark_runs(text: Column, table: bytes, shortest: dict[int, int]) -> Column:
    """The text's word count and its runs of words made of benchmark shingles.

    ``table`` is the packed bit table. ``shortest`` has, for each width of
    shingle in use, the length of the shortest window indexed by it.
    """

    @F.arrow_udf("struct<n_words:bigint,runs:array<struct<start:int,words:array<string>>>>")
    def find(texts: pa.Array) -> pa.Array:
        known = np.unpackbits(np.frombuffer(table, dtype=np.uint8)).view(bool)
        counts, runs = [], []
        for part in text_slices(texts):
            words = [split_words(t) for t in part]
            flat = [w for own in words for w in own]
            ends = np.cumsum([len(own) for own in words])
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, flat), dtype=np.uint64, count=len(flat))
            doc = np.repeat(np.arange(len(words)), [len(own) for own in words])
            found: list[list[dict]] = [[] for _ in words]
            for width, least in shortest.items():
                cells = _cells(hashes, width)
                hit = known[cells] & (doc[: len(cells)] == doc[width - 1 :]) if len(cells) else np.zeros(0, bool)
                edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.view(np.int8), [0]])))
                for begin, stop in edges.reshape(-1, 2):
                    # A run of hits may pass from one document's end to the next one's start.
                    while begin < stop:
                        at = doc[begin]
                        end = min(stop + width - 1, ends[at])
                        if end - begin >= least:
                            found[at].append({
                                "start": int(begin - (ends[at] - len(words[at]))),
                                "words": [w.decode() for w in flat[begin:end]],
                            })
                        begin = end if end == ends[at] else stop
            counts += [len(own) for own in words]
            runs += found
        kind = pa.list_(pa.struct([("start", pa.int32()), ("words", pa.list_(pa.string()))]))
        return struct_array({"n_words": pa.array(counts, pa.int64()), "runs": pa.array(runs, kind)})

    return find(text)


def _shingles(words: str) -> Column:
    """(offset, shingle hash) of each shingle in an array of words."""
    width = f"least({SHINGLE_WORDS}, size({words}))"
    return F.expr(
        f"transform(sequence(0, size({words}) - {width}), i -> "
        f"struct(i AS at, xxhash64(slice({words}, i + 1, {width})) AS shingle))")


def benchmark_windows(items: DataFrame) -> DataFrame:
    """(item_id, window): every run of WINDOW_WORDS words, or the whole of a shorter item."""
    return items.select("item_id", F.explode(F.expr(
        f"transform(sequence(0, greatest(size(words) - {WINDOW_WORDS}, 0)), i -> slice(words, i + 1, {WINDOW_WORDS}))"
    )).alias("window")).distinct()


def find_contamination(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.05) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_hit, items and contaminated.

    n_hit counts the document's words inside any occurrence of a benchmark
    window, and items lists the items that such windows belong to, sorted as
    strings. A document is contaminated if n_hit is at least ``least_share``
    of its words. Null texts have no words and items without words match
    nothing; with an empty benchmark nothing is hit.
    """
    items = stored(
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.arrow_udf(item_shingles, ITEM)("text").alias("s"))
        .select("item_id", "s.*").where(F.size("words") > 0), "benchmark")
    # At most one cell per bit of the table reaches the driver, whatever the benchmark's size.
    table = np.zeros(1 << TABLE_BITS, dtype=bool)
    for batch in items.select(F.explode("cells").alias("cell")).distinct().toArrow().to_batches():
        table[batch.column(0).to_numpy(zero_copy_only=False)] = True
    length = F.least(F.size("words"), F.lit(WINDOW_WORDS))
    shortest = {r[0]: r[1] for r in items.groupBy(F.least(F.size("words"), F.lit(SHINGLE_WORDS)))
                .agg(F.min(length)).collect()}

    scanned = stored(docs.select(
        "doc_id", benchmark_runs(F.col("text"), np.packbits(table).tobytes(), shortest).alias("f"),
    ).select(F.monotonically_increasing_id().alias("row"), "doc_id", "f.*"), "benchmark-runs")
    runs = scanned.select("row", F.explode("runs").alias("run")).select("row", "run.*")
    # A run may also hold items shorter than a full shingle; those are indexed by their own width.
    widths = sorted(shortest)
    places = F.flatten(F.array(*(F.expr(
        f"transform(sequence(0, size(words) - {w}), i -> struct(i AS at, xxhash64(slice(words, i + 1, {w})) AS shingle))"
        if w == 1 else
        f"if(size(words) < {w}, array(), transform(sequence(0, size(words) - {w}), "
        f"i -> struct(i AS at, xxhash64(slice(words, i + 1, {w})) AS shingle)))") for w in widths))) if widths else (
        F.expr("cast(array() AS array<struct<at:int,shingle:bigint>>)"))
    seen = runs.select("row", "start", "words", F.explode(places).alias("p")).select("row", "start", "words", "p.*")

    counts = seen.groupBy("shingle").agg(F.count("*").alias("n_seen"))
    prefixes = (
        benchmark_windows(items)
        .select("item_id", "window", F.explode(_shingles("window")).alias("p"))
        .select("item_id", "window", "p.*")
        .join(counts, "shingle")  # a shingle that no document has cannot lead to a match
        .groupBy("item_id", "window")
        .agg(F.min(F.struct("n_seen", "shingle", "at")).alias("rarest"), F.count("*").alias("n_found"))
        # All of a window's shingles must occur somewhere.
        .where(F.col("n_found") == F.size("window") - F.least(F.size("window"), F.lit(SHINGLE_WORDS)) + 1)
        .select("item_id", "window", F.col("rarest.shingle").alias("shingle"), F.col("rarest.at").alias("offset"))
    )
    begin = F.col("at") - F.col("offset")
    hits = (
        seen.join(prefixes, "shingle")
        .where((begin >= 0) & (begin + F.size("window") <= F.size("words")))
        .where(F.expr("slice(words, at - offset + 1, size(window)) = window"))
        .groupBy("row")
        .agg(F.array_sort(F.collect_set(F.struct(
                (F.col("start") + begin).alias("begin"),
                (F.col("start") + begin + F.size("window")).alias("end")))).alias("spans"),
             F.array_sort(F.collect_set("item_id")).alias("items"))
        .select("row", "items", F.expr(
            "aggregate(spans, struct(0 AS upto, 0L AS n), (a, s) -> struct("
            "greatest(a.upto, s.end) AS upto, a.n + greatest(0, s.end - greatest(a.upto, s.begin)) AS n)).n"
        ).alias("n_hit"))
    )
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("bigint")
    return scanned.join(hits, "row", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.expr("cast(array() AS array<string>)")).alias("items"),
        ((n_hit > 0) & (n_hit >= least_share * F.col("n_words"))).alias("contaminated"))
