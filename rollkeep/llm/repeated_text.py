"""Remove long strings that occur more than once anywhere in the documents.

Every string of a fixed length (a window) names an anchor: the place inside it
where a short string has the smallest hash. Equal windows have equal anchors
at the same place, so only places with the same anchor need comparing.

1. Neighbouring windows with one anchor form a segment. A document becomes a
   few segments, each with the hashes of its anchor and of its content.
2. Segments whose anchor occurs once are done. Segments with equal content
   are repeated as a whole.
3. What is left are edges of repeated passages. One segment of each distinct
   content is cut into blocks of a few windows, whose longer common part serves
   as their anchor, and step 2 is done again.
4. One block of each distinct content that is left goes on window by window,
   and equal windows are found by hash.
5. The bytes of all repeated windows are cut out of their documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollkeep.llm.batches import struct_array, text_slices
from rollkeep.llm.stored import stored

WINDOW = 200
ANCHOR = 100
BLOCK = 16
_NO_ID = -(1 << 63)
_FACTOR = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(11).integers(0, 2**64, 256, np.uint64)


class Hashes:
    """Hashes of any substring of some bytes, from sums of byte values times powers of an odd factor."""

    def __init__(self, data: bytes):
        n = len(data)
        values = _BYTE_VALUES[np.frombuffer(data, np.uint8)]
        self.inverse = np.full(n + 1, pow(_FACTOR, -1, 2**64), np.uint64)
        powers = np.full(n + 1, _FACTOR, np.uint64)
        powers[0] = self.inverse[0] = 1
        np.multiply.accumulate(powers, out=powers)
        np.multiply.accumulate(self.inverse, out=self.inverse)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers[:n])])

    def of(self, starts: np.ndarray, length) -> np.ndarray:
        x = (self.sums[starts + length] - self.sums[starts]) * self.inverse[starts]
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    n = len(values) - width + 1
    padded = np.concatenate([values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def segments(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Text number, anchor hash, content hash, first window, number of windows and distance to the anchor of every segment."""
    data = b"".join(texts)
    if len(data) < WINDOW:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    hashes = Hashes(data)
    anchors = hashes.of(np.arange(len(data) - ANCHOR + 1), ANCHOR)
    # The low bits hold the place, so that the first of equal anchors wins in every copy.
    place_bits = np.uint64(len(data).bit_length())
    keyed = (anchors >> place_bits << place_bits) | np.arange(len(anchors), dtype=np.uint64)
    anchor_at = (_window_minima(keyed, WINDOW - ANCHOR + 1) & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)
    lengths = np.array([len(t) for t in texts])
    begins = np.cumsum(lengths) - lengths
    doc = np.repeat(np.arange(len(texts)), lengths)
    starts = np.flatnonzero(doc[: len(anchor_at)] == doc[WINDOW - 1 :])
    if not len(starts):
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    new = np.ones(len(starts), bool)
    new[1:] = (anchor_at[starts[1:]] != anchor_at[starts[:-1]]) | (doc[starts[1:]] != doc[starts[:-1]])
    first = np.flatnonzero(new)
    n, start = np.diff(np.append(first, len(starts))), starts[first]
    at = anchor_at[start]
    content = hashes.of(start, n + WINDOW - 1) + (at - start).astype(np.uint64) * np.uint64(_FACTOR)
    return doc[start], anchors[at].view(np.int64), content.view(np.int64), start - begins[doc[start]], n, at - start


PARTS = "array<struct<anchor:bigint,content:bigint,start:int,n:int,lead:int>>"


def _part_lists(offsets: np.ndarray, anchor, content, start, n, lead) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), struct_array({
        "anchor": pa.array(anchor, pa.int64()), "content": pa.array(content, pa.int64()),
        "start": pa.array(start, pa.int32()), "n": pa.array(n, pa.int32()), "lead": pa.array(lead, pa.int32())}))


def text_segments(texts: pa.Array) -> pa.Array:
    parts = [_part_lists(np.zeros(1), *([] for _ in range(5)))]
    for part in text_slices(texts, 4 << 20):
        doc, *columns = segments(part)
        parts.append(_part_lists(np.searchsorted(doc, np.arange(len(part) + 1)), *columns))
    return pa.concat_arrays(parts)


def segment_blocks(texts: pa.Array, wanted: pa.Array) -> pa.Array:
    """The wanted segments in blocks of up to ``BLOCK`` windows, at fixed distances from the segment's anchor.

    A block's anchor is what all windows at these distances have in common.
    """
    parts = [_part_lists(np.zeros(1), *([] for _ in range(5)))]
    for text, own in zip((t for part in text_slices(texts) for t in part), wanted.to_pylist(), strict=True):
        hashes = Hashes(text)
        begin, count, lead = (np.array([s[c] for s in own], np.int64) for c in ("start", "n", "lead"))
        segment = np.repeat(np.arange(len(own)), count)
        window = np.arange(len(segment)) - np.repeat(np.cumsum(count) - count, count) + begin[segment]
        anchor_at = (begin + lead)[segment]
        block = (anchor_at - window) // BLOCK
        first = np.flatnonzero(np.append(True, (block[1:] != block[:-1]) | (segment[1:] != segment[:-1])))
        n, start = np.diff(np.append(first, len(segment))), window[first]
        common = anchor_at[first] - block[first] * BLOCK
        content = hashes.of(start, n + WINDOW - 1) + (common - start).astype(np.uint64) * np.uint64(_FACTOR)
        parts.append(_part_lists(
            np.array([0, len(first)]), hashes.of(common, WINDOW - BLOCK + 1).view(np.int64), content.view(np.int64), start, n, common - start))
    return pa.concat_arrays(parts)


def window_hashes(texts: pa.Array, wanted: pa.Array) -> pa.Array:
    """Hash and place of each window of the wanted segments, and whether its content occurs just once."""
    out = []
    for text, own in zip((t for part in text_slices(texts) for t in part), wanted.to_pylist(), strict=True):
        hashes = Hashes(text)
        places = np.concatenate([np.arange(s["start"], s["start"] + s["n"]) for s in own])
        single = np.repeat([s["single"] for s in own], [s["n"] for s in own])
        out.append([{"window": w, "at": p, "single": x} for w, p, x in zip(
            hashes.of(places, WINDOW).view(np.int64).tolist(), places.tolist(), single.tolist(), strict=True)])
    return pa.array(out, pa.list_(pa.struct([("window", pa.int64()), ("at", pa.int32()), ("single", pa.bool_())])))


CUT = "struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept:binary,spans:array<struct<begin:int,end:int>>>"


def cut_spans(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """Each text without the given ranges of bytes; overlapping and touching ranges are one span."""
    rows = []
    for text, own in zip((t for part in text_slices(texts) for t in part), ranges.to_pylist(), strict=True):
        spans: list[list[int]] = []
        for r in sorted(own or (), key=lambda r: r["begin"]):
            if spans and r["begin"] <= spans[-1][1]:
                spans[-1][1] = max(spans[-1][1], r["end"])
            else:
                spans.append([r["begin"], r["end"]])
        edges = [0, *(x for s in spans for x in s), len(text)]
        kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
        rows.append({"n_bytes": len(text), "n_removed": len(text) - len(kept), "n_spans": len(spans), "kept": kept,
                     "spans": [{"begin": a, "end": b} for a, b in spans]})
    return pa.array(rows, pa.struct([
        ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary()),
        ("spans", pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())])))]))


# A row's doc_id and text name it; equal rows lose the same bytes.
KEY = ["row_id", "text_id"]


def repeated_parts(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The byte ranges of parts that are repeated as a whole, and by text the parts to look into.

    Those are one part of each distinct content, where an anchor has several.
    """
    shared = found.groupBy("anchor").agg(F.count("*").alias("n_anchor")).where("n_anchor > 1").select("anchor")
    found = stored(found.join(shared, "anchor"), "parts")
    contents = stored(found.groupBy("anchor", "content").agg(
        F.count("*").alias("n_copies"), F.min(F.struct(*KEY, "start", "n", "lead")).alias("one")), "parts")
    whole = (
        found.join(contents.where("n_copies > 1").select("anchor", "content"), ["anchor", "content"])
        .select(*KEY, F.col("start").alias("begin"), (F.col("start") + F.col("n") + WINDOW - 1).alias("end")))
    mixed = contents.groupBy("anchor").agg(F.count("*").alias("n_contents")).where("n_contents > 1").select("anchor")
    wanted = contents.join(mixed, "anchor").select("one.*", (F.col("n_copies") == 1).alias("single")).groupBy(*KEY).agg(
        F.collect_list(F.struct("start", "n", "lead", "single")).alias("wanted"))
    return whole, wanted


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans, the kept bytes and the removed spans.

    A byte goes if any string of 200 bytes around it also starts elsewhere,
    in the same document or another; no copy stays. Strings never cross
    documents. Texts are taken as UTF-8, so the kept bytes may split a
    character. A null text is empty; repeated rows are copies of each other.
    """
    named = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(_NO_ID)).alias("row_id"), F.xxhash64("text").alias("text_id"))
    whole, wanted = repeated_parts(stored(named.where(F.octet_length("text") >= WINDOW).select(
        *KEY, F.explode(F.arrow_udf(text_segments, PARTS)("text")).alias("s")).select(*KEY, "s.*"), "parts"))
    blocks, wanted = repeated_parts(stored(named.join(wanted, KEY).select(
        *KEY, F.explode(F.arrow_udf(segment_blocks, PARTS)("text", "wanted")).alias("s")).select(*KEY, "s.*"), "parts"))
    hashes = "array<struct<window:bigint,at:int,single:boolean>>"
    windows = stored(named.join(wanted, KEY).select(
        *KEY, F.explode(F.arrow_udf(window_hashes, hashes)("text", "wanted")).alias("w")).select(*KEY, "w.*"), "windows")
    again = windows.groupBy("window").agg(F.count("*").alias("n"), F.max("single").alias("any")).where("n > 1 AND any")
    edges = windows.where("single").join(again.select("window"), "window").select(
        *KEY, F.col("at").alias("begin"), (F.col("at") + WINDOW).alias("end"))

    ranges = whole.unionByName(blocks).unionByName(edges).groupBy(*KEY).agg(F.collect_set(F.struct("begin", "end")).alias("ranges"))
    return named.join(ranges, KEY, "left").select(
        "doc_id", F.arrow_udf(cut_spans, CUT)("text", "ranges").alias("c")).select("doc_id", "c.*")
