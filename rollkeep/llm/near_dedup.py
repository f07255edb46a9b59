"""Groups of near-duplicate documents, by MinHash.

1. Each text becomes its set of word shingles. Texts with equal sets form one
   node, so exact copies cost nothing further.
2. The minima of many hash functions over the set make a signature. Nodes that
   agree on all minima of a band share a bucket.
3. Every node of a bucket is compared by signature with a few pivots of the
   bucket, and exactly, on the full sets, with the most similar one. This finds
   nearly all links with a fixed number of comparisons a node, also in a
   bucket of millions. The groups so found are tied together by the most
   similar pair between each two of them.
4. Buckets that still hold several components may hide links between them.
   Their nodes are joined by their rarest shingles, which loses no link and
   doesn't pair up nodes that are only somewhat similar.
5. Connected components of the links are the groups.

Spark takes exploded rows for as small as the rows they come from. Joins of bands,
pairs and shingles are therefore marked as merge joins, so that no such table is
collected on the driver to be broadcast.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollkeep.llm.batches import struct_array, text_slices
from rollkeep.llm.components import connected_components
from rollkeep.llm.stored import stored

# A pair at the least similarity of 0.8 shares a band of 6 minima with probability 0.26,
# and so misses all 40 bands once in 190,000 times. Pairs below 0.2 hardly ever share one.
BANDS, BAND_ROWS = 40, 6
HASHES = BANDS * BAND_ROWS
PIVOTS = 6
# Bits of the filter that finds the rows of wanted documents: 4 MB, however many are wanted.
FILTER_BITS = 2**25
# 240 minima estimate a similarity of 0.8 with a standard error of 0.026. Pairs pass up to four of them below.
BYTE_MARGIN = 0.105


def hash_functions() -> tuple[np.ndarray, np.ndarray]:
    """Multipliers (odd) and offsets of the universal hash functions."""
    rng = np.random.default_rng(20)
    return rng.integers(0, 2**31, HASHES, np.uint32) * 2 + 1, rng.integers(0, 2**32, HASHES, np.uint32)


def shingle_sets(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted within it, and how many each has."""
    words = [t.lower().split() for t in texts]
    counts = np.array([len(w) for w in words], dtype=np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(words)), np.uint64, int(counts.sum()))
    starts = np.cumsum(counts) - counts
    shingles, owners = [], []
    full = np.flatnonzero(counts >= width)
    if len(full):
        n = counts[full] - width + 1
        owner = np.repeat(full, n)
        at = np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n) + starts[owner]
        mixed = np.zeros(len(at), np.uint64)
        for k in range(width):
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93) + hashes[at + k]
        shingles.append(mixed)
        owners.append(owner)
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        shingles.append(np.array([xxhash.xxh3_64_intdigest(b" ".join(words[i]))], np.uint64))
        owners.append(np.array([i]))
    if not shingles:
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    value, owner = np.concatenate(shingles), np.concatenate(owners)
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[new], np.bincount(owner[new], minlength=len(texts))


def signatures(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The minima of all hash functions over each set that is not empty, one row a set."""
    filled = counts[counts > 0]
    starts = np.cumsum(filled) - filled
    folded = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(filled), HASHES), np.uint32)
    for k, (a, b) in enumerate(zip(*hash_functions(), strict=True)):
        out[:, k] = np.minimum.reduceat(folded * a + b, starts)
    return out


def hashed_bytes(minima: np.ndarray) -> np.ndarray:
    """One byte of each minimum's hash.

    The multipliers are odd, so a minimum's own low bits depend only on those
    of its shingle and would agree or differ in all functions alike.
    """
    return ((minima ^ (minima >> np.uint32(15))) * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)


SKETCH = "struct<n_shingles:bigint,set_id:binary,signature:binary>"


def sketched(text: Column, width: int) -> Column:
    """A text's number of shingles, a digest of its shingle set, and its signature.

    The signature keeps a byte of each minimum's hash. All but the number are
    null for a text without words.
    """

    def sketch(texts: pa.Array) -> pa.Array:
        n, ids, kept = [], [], []
        for part in text_slices(texts, 2 << 20):
            shingles, counts = shingle_sets(part, width)
            n += counts.tolist()
            if not len(shingles):
                nothing = [None] * len(part)
                ids, kept = ids + nothing, kept + nothing
                continue
            kept_bytes = hashed_bytes(signatures(shingles, counts))
            ends, row = np.cumsum(counts), 0
            for count, end in zip(counts, ends, strict=True):
                if count:
                    ids.append(xxhash.xxh3_128_digest(shingles[end - count : end].tobytes()))
                    kept.append(kept_bytes[row].tobytes())
                    row += 1
                else:
                    ids, kept = [*ids, None], [*kept, None]
        return struct_array({
            "n_shingles": pa.array(n, pa.int64()), "set_id": pa.array(ids, pa.binary()),
            "signature": pa.array(kept, pa.binary())})

    return F.arrow_udf(sketch, SKETCH)(text)


def band_keys(signatures: pa.Array) -> pa.Array:
    """One number for each band of a signature: the bytes of its minima after the band's own number."""
    rows = np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(len(signatures), BANDS, BAND_ROWS).astype(np.int64)
    keys = np.full((len(signatures), BANDS), 0) + np.arange(BANDS)
    for k in range(BAND_ROWS):
        keys = keys << 8 | rows[:, :, k]
    return pa.array(list(keys), pa.list_(pa.int64()))


def shingle_set(text: Column, width: int) -> Column:
    """A text's sorted distinct shingle hashes as packed 64-bit integers."""

    def pack(texts: pa.Array) -> pa.Array:
        out = []
        for part in text_slices(texts):
            shingles, counts = shingle_sets(part, width)
            out += [own.tobytes() for own in np.split(shingles, np.cumsum(counts)[:-1])]
        return pa.array(out, pa.binary())

    return F.arrow_udf(pack, "binary")(text)


def agreement(a: pa.Array, b: pa.Array) -> pa.Array:
    """Share of equal bytes of two signatures."""
    shape = (len(a), HASHES)
    left, right = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(shape) for x in (a, b))
    return pa.array((left == right).mean(axis=1), pa.float64())


def common_shingles(a: pa.Array, b: pa.Array) -> pa.Array:
    """Size of the intersection of two packed shingle sets."""
    sets = ((np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)) for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True))
    return pa.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in sets], pa.int64())


def likely(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The (a, b, estimate) of ``pairs`` whose signatures agree about enough."""
    signed = nodes.select("node", "signature").hint("merge")
    estimate = F.arrow_udf(agreement, "double").asNondeterministic()("signature_a", "signature_b")
    return (
        pairs.join(signed.toDF("a", "signature_a"), "a").join(signed.toDF("b", "signature_b"), "b")
        .select("a", "b", estimate.alias("estimate")).where(F.col("estimate") >= percent / 100 - BYTE_MARGIN))


def rows_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose node is in ``wanted``, a table of distinct nodes.

    A bitmap of hashed nodes drops nearly all other rows where they are read, so
    that their texts are not shuffled. The join after it is exact.
    """
    hashed = 1 + F.pmod(F.xxhash64("node"), F.lit(FILTER_BITS))
    place = F.bitmap_bit_position(hashed)
    bits = wanted.groupBy(F.bitmap_bucket_number(hashed).alias("bucket")).agg(F.bitmap_construct_agg(place).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    maybe = docs.withColumn("bucket", F.bitmap_bucket_number(hashed)).join(F.broadcast(bits), "bucket").where(
        F.getbit(byte, place.bitwiseAND(F.lit(7)).cast("int")) == 1)
    return maybe.select(docs.columns).join(wanted.hint("merge"), "node")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (a, b) of ``pairs`` whose shingle sets are at least ``percent`` similar."""
    both = F.arrow_udf(common_shingles, "bigint").asNondeterministic()("set_a", "set_b")
    size = (F.octet_length("set_a") + F.octet_length("set_b")) / 8
    sets = sets.hint("merge")
    return (
        pairs.select("a", "b").join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
        .select("a", "b", both.alias("common"), size.alias("size"))
        .where(100 * F.col("common") >= percent * (F.col("size") - F.col("common"))).select("a", "b"))


def closest_between(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """For each two components, the pair (a, b) with the highest estimate between them."""
    groups = groups.hint("merge")
    sides = pairs.join(groups.toDF("a", "group_a"), "a", "left").join(groups.toDF("b", "group_b"), "b", "left")
    x, y = F.coalesce("group_a", "a"), F.coalesce("group_b", "b")
    return (
        sides.where(x != y).groupBy(F.least(x, y), F.greatest(x, y))
        .agg(F.max(F.struct("estimate", "a", "b")).alias("best")).select("best.a", "best.b"))


def in_mixed_buckets(banded: DataFrame, groups: DataFrame) -> DataFrame:
    """The (node, component) of all nodes that share a bucket with a node of another component."""
    placed = banded.join(groups.hint("merge"), "node", "left").select("band", "node", F.coalesce("component", "node").alias("component"))
    # First by component, so that a bucket's largest group is reduced before it comes together.
    parts = placed.groupBy("band", "component").agg(F.lit(1).alias("part"))
    mixed = parts.groupBy("band").agg(F.count("*").alias("n_parts")).where("n_parts > 1")
    return placed.join(mixed.hint("merge"), "band").select("node", "component").distinct()


def unpacked(shingles: pa.Array) -> pa.Array:
    return pa.array([np.frombuffer(own, np.int64) for own in shingles.to_pylist()], pa.list_(pa.int64()))


def left_apart(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of ``members`` in different components whose sets may be ``percent`` similar.

    Each set's shingles are put in one order, the rarest first. Two sets that are similar
    enough share one of the first few, and stand at places there that leave room for
    the common shingles they need. Nodes just too unlike for a link differ in more
    rare shingles than that, so a large bucket of them gives hardly any pairs.
    """
    shingle = F.explode(F.arrow_udf(unpacked, "array<bigint>")("shingles"))
    rows = stored(
        members.join(sets.hint("merge"), "node").select("node", "component", (F.octet_length("shingles") / 8).cast("bigint").alias("n"), shingle.alias("shingle")),
        "near-shingles")
    counted = rows.groupBy("shingle", "component").agg(F.count("*").alias("n")).groupBy("shingle").agg(
        F.sum("n").alias("n_sets"), F.count("*").alias("n_parts"))
    place = F.row_number().over(Window.partitionBy("node").orderBy("n_sets", "shingle"))
    ordered = rows.join(counted.hint("merge"), "shingle").withColumn("place", place)
    # Common shingles that two sets need: of these sizes, and of n and a set no smaller or no larger.
    def needed(sizes: Column) -> Column:
        return F.ceil(percent * sizes / (100 + percent))

    first = stored(
        ordered.where((F.col("n_parts") > 1) & (F.col("place") <= F.col("n") - F.ceil(percent * F.col("n") / 100) + 1)).drop("n_sets", "n_parts"),
        "near-first-shingles")
    smaller = first.where(F.col("place") <= F.col("n") - needed(2 * F.col("n")) + 1).toDF("shingle", *(f"{c}_a" for c in first.columns[1:]))
    larger = first.toDF("shingle", *(f"{c}_b" for c in first.columns[1:]))
    room = 1 + F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
    near = (
        (F.col("component_a") != F.col("component_b")) & (F.struct("n_a", "node_a") < F.struct("n_b", "node_b"))
        & (100 * F.col("n_a") >= percent * F.col("n_b")) & (room >= needed(F.col("n_a") + F.col("n_b"))))
    return smaller.join(larger.hint("merge"), "shingle").where(near).select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def group_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id and kept.

    Words are separated by ASCII white space and compared with A-Z in lower
    case; a text of fewer than ``width`` words is one shingle. component_id is
    the smallest doc_id of the group, and kept marks that document. A text
    without words is a group of its own. Rows that share a doc_id count as one
    document. A row without doc_id is compared with nothing and kept.
    """
    sketches = stored(docs.select("doc_id", sketched(F.col("text"), width).alias("s")).select("doc_id", "s.*"), "near-sketches")
    # One node for each distinct set, named by its smallest doc_id.
    nodes = stored(
        sketches.where("set_id IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_id")
        .agg(F.min("doc_id").alias("node"), F.first("signature").alias("signature")), "near-nodes")
    banded = nodes.select("node", F.explode(F.arrow_udf(band_keys, "array<bigint>")("signature")).alias("band"))
    drawn = [F.min(F.struct(F.xxhash64("node", F.lit(k)).alias("draw"), "node")).getField("node") for k in range(PIVOTS)]
    # Most bands are one node's own. They go first, so that little is left to shuffle with the pivots.
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    banded = stored(banded.join(shared.hint("merge"), "band"), "near-bands")
    buckets = banded.groupBy("band").agg(F.array_distinct(F.array(*drawn)).alias("pivots"))
    pairs = banded.join(buckets.hint("merge"), "band").select(F.explode("pivots").alias("a"), F.col("node").alias("b")).where("a != b").distinct()
    pairs = stored(likely(pairs, nodes, percent), "near-pairs")

    # Texts of the nodes in likely pairs, found again by doc_id.
    needed = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    named = docs.select(F.col("doc_id").alias("node"), "text")

    def sets_of(wanted: DataFrame) -> DataFrame:
        return stored(rows_of(named, wanted).select("node", shingle_set(F.col("text"), width).alias("shingles")), "near-sets")

    sets = sets_of(needed)
    closest = pairs.groupBy("b").agg(F.max(F.struct("estimate", "a")).alias("best")).select(F.col("best.a").alias("a"), "b")
    first = stored(confirmed(closest, sets, percent), "near-links")
    first = stored(first.unionByName(confirmed(
        closest_between(pairs, connected_components(first)), sets, percent)), "near-links")
    groups = stored(connected_components(first), "near-groups")
    members = stored(in_mixed_buckets(banded, groups), "near-mixed")
    sets = sets.unionByName(sets_of(members.select("node").join(needed, "node", "left_anti")))
    second = confirmed(left_apart(members, sets, percent), sets, percent)
    groups = connected_components(first.unionByName(second))

    named_sets = nodes.join(groups.hint("merge"), "node", "left").select(
        "set_id", F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return sketches.select("doc_id", "n_shingles", "set_id").join(named_sets.hint("merge"), "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
