"""Short fingerprints of texts, compared without the texts.

A text is cut into phrases by its own content: each symbol is labelled by how it
differs from its left neighbour (deterministic coin tossing), a few rounds bring the
labels below six, and a phrase starts where a label exceeds both of its
neighbours'. Each phrase gets a name made from its symbols, and the names are the next
level's symbols, up to one name for the whole text. Where a phrase starts depends
only on a few symbols around it, so a passage has the same phrases inside
wherever it stands.

The fingerprint keeps a small sample of the names of all phrases that are long enough to
tell texts apart: in each of ``BINS`` bins, the name with the smallest hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollkeep.llm.batches import text_slices

BINS = 64
# Phrases of fewer bytes occur in most texts of a language.
LEAST_BYTES = 5
# Rounds of coin tossing after which 64-bit names have labels below six.
TOSSES = 4
NO_NAME = np.uint64(2**64 - 1)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread each number over 64 bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.cumprod(np.full(n, 0x9E3779B97F4A7C15, dtype=np.uint64))


def _labels(names: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Labels below six that differ between neighbours, whose names must differ.

    ``begins`` marks the first symbol of each text, which is compared with its own complement.
    """
    labels = names
    for _ in range(TOSSES):
        differ = np.empty_like(labels)
        differ[1:] = labels[1:] ^ labels[:-1]
        differ[begins] = 1
        lowest = differ & (~differ + labels.dtype.type(1))
        place = np.bitwise_count(lowest - labels.dtype.type(1))
        labels = 2 * place + ((labels & lowest) != 0)
    return labels


def _grouped(names: np.ndarray, sizes: np.ndarray, starts: np.ndarray, begins: np.ndarray) -> tuple:
    """One name and size for each group of symbols that begins at ``starts``."""
    counts = np.diff(np.append(starts, len(names)))
    place = np.arange(len(names)) - np.repeat(starts, counts)
    parts = names * _powers(int(counts.max()))[place]
    joined = _mixed(np.add.reduceat(parts, starts) + counts.astype(np.uint64))
    return np.where(counts > 1, joined, names[starts]), np.add.reduceat(sizes, starts), begins[starts]


def _levels(data: np.ndarray, begins: np.ndarray):
    """(names, sizes in bytes, begins) of the phrases of each level, from the bytes of all texts upwards."""
    names, sizes = _mixed(data.astype(np.uint64) + np.uint64(1)), np.ones(len(data), dtype=np.int64)
    yield names, sizes, begins
    while True:
        # Equal neighbours become one symbol first, so that all neighbours differ.
        change = np.append(True, names[1:] != names[:-1]) | begins
        if not change.all():
            names, sizes, begins = _grouped(names, sizes, np.flatnonzero(change), begins)
            yield names, sizes, begins
        if begins.all():
            return
        labels = _labels(names, begins)
        peak = np.zeros(len(names), dtype=bool)
        peak[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:]) & ~begins[2:]
        names, sizes, begins = _grouped(names, sizes, np.flatnonzero(peak | begins), begins)
        yield names, sizes, begins


def fingerprints_of(texts: list[bytes]) -> np.ndarray:
    """A row of BINS 16-bit samples for each text; 0 where a bin has no name."""
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    least = np.full(len(texts) * BINS, NO_NAME)
    used = np.flatnonzero(lengths)
    if len(used):
        data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        begins = np.zeros(len(data), dtype=bool)
        begins[np.cumsum(lengths)[used] - lengths[used]] = True
        whole = lengths[used]
        for names, sizes, begins in _levels(data, begins):
            owner = np.cumsum(begins) - 1
            chosen = np.flatnonzero((sizes >= LEAST_BYTES) | (sizes == whole[owner]))
            hashes = _mixed(names[chosen])
            np.minimum.at(least, used[owner[chosen]] * BINS + (hashes % np.uint64(BINS)).astype(np.int64), hashes)
    samples = _mixed(least) % np.uint64(2**16 - 1) + np.uint64(1)
    return np.where(least == NO_NAME, 0, samples).astype(np.uint16).reshape(len(texts), BINS)


def _fingerprint(texts: pa.Array) -> pa.Array:
    rows = [row.astype("<u2").tobytes() for part in text_slices(texts, 2 << 20) for row in fingerprints_of(part)]
    return pa.array(rows, pa.binary())


def _likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    x, y = (np.frombuffer(b"".join(side.to_pylist()), dtype="<u2").reshape(len(side), BINS) for side in (a, b))
    either = ((x > 0) | (y > 0)).sum(axis=1)
    same = ((x == y) & (x > 0)).sum(axis=1)
    return pa.array(np.where(either > 0, same / np.maximum(either, 1), 1.0))


def fingerprint(text: Column) -> Column:
    """The fingerprint of each text, 2 x BINS bytes. Equal texts have equal ones; a null text counts as empty."""
    return F.arrow_udf(_fingerprint, "binary")(text)


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of phrases that two texts have in common, from their fingerprints: 0 to 1.

    Two empty texts are alike, and an empty one is unlike any other.
    """
    return F.arrow_udf(_likeness, "double")(a, b)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``fingerprint`` of the whole text."""
    return docs.withColumn("fingerprint", fingerprint(F.col("text")))
