"""Find stretches of a text that repeat the same words over and over, and collapse them.

A run is a stretch of at least ``LEAST_WORDS`` words and three periods in
which words one period apart are the same, and which no neighbouring word
continues. For each period, positions on a grid as wide as the period's shortest run
allows are looked at: in every run, some grid position starts ``WINDOW`` words
that stand again one period later. How far the repetition reaches from there is then
read exactly from a grammar of the words, to the right, and to the left on
the reversed words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollkeep.llm.batches import text_slices
from rollkeep.llm.grammar import Grammar

LEAST_WORDS = 24
WINDOW = 8
# Grid positions whose runs are worked out at once.
CANDIDATES = 1 << 18

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(RUN)), ("collapsed", pa.string())])
FOUND_SQL = "struct<n_words:bigint,runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


def least_length(period):
    return np.maximum(LEAST_WORDS, 3 * period)


def _windows(words: np.ndarray) -> np.ndarray:
    """A hash of the WINDOW words from each position on."""
    words = words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    n = len(words) - WINDOW + 1
    hashes = np.zeros(n, dtype=np.uint64)
    for k in range(WINDOW):
        hashes = hashes * np.uint64(0xD6E8FEB86659FD93) + (words[k : k + n] ^ (words[k : k + n] >> np.uint64(29)))
    return hashes


def _grid(words: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position, period) of every grid position whose words stand again one period later.

    Texts stand in ``words`` from the longest to the shortest, each ending
    before ``ends``, so those long enough for a period come first.
    """
    windows = _windows(words)
    places, periods = [], []
    long_enough = np.searchsorted(-lengths, -least_length(np.arange(1, lengths[0] // 3 + 1)), side="right")
    for period, n in enumerate(long_enough.tolist(), 1):
        stop = ends[n - 1] - WINDOW + 1
        step = int(least_length(period)) - period - WINDOW + 1
        found = np.flatnonzero(windows[: stop - period : step] == windows[period : stop : step])
        if len(found):
            places.append(found * step)
            periods.append(np.full(len(found), period))
    return np.concatenate(places or [np.zeros(0, int)]), np.concatenate(periods or [np.zeros(0, int)])


def _extended(words: np.ndarray, places: np.ndarray, periods: np.ndarray) -> Iterator[np.ndarray]:
    """Rows of (start, end, period) of the runs through the grid positions, some more than once."""
    forward, backward, last = Grammar(words), Grammar(words[::-1]), len(words) - 1
    for i in range(0, len(places), CANDIDATES):
        at, period = places[i : i + CANDIDATES], periods[i : i + CANDIDATES]
        end = at + period + forward.common_extension(at, at + period)
        start = at - backward.common_extension(last - at + 1, last - at - period + 1)
        runs = np.stack([start, end, period], axis=1)[end - start >= least_length(period)]
        yield np.unique(runs, axis=0)


def runs_of_texts(texts: list[list[bytes]]) -> dict[int, np.ndarray]:
    """Text number -> its runs as rows of (start, length, period), for the texts that have any."""
    lengths = np.array([len(words) for words in texts], dtype=np.int64)
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] >= LEAST_WORDS]
    if not len(order):
        return {}
    lengths = lengths[order]
    coded = pa.array(chain.from_iterable(texts[i] for i in order), pa.large_binary()).dictionary_encode()
    n_known, codes = len(coded.dictionary), coded.indices.to_numpy()

    # A symbol of its own before, between and after the texts keeps runs within them.
    def joined(parts: list[np.ndarray]) -> np.ndarray:
        marks = np.arange(n_known, n_known + len(parts) + 1)
        return np.concatenate([marks[:1], *chain.from_iterable(zip(parts, marks[1:, None], strict=True))])

    bounds = np.cumsum(lengths)
    parts = np.split(codes, bounds[:-1])
    starts = np.concatenate([[0], bounds[:-1]]) + np.arange(1, len(order) + 1)
    places, periods = _grid(joined(parts), starts + lengths, lengths)
    text = np.searchsorted(starts, places, side="right") - 1
    # The same words one period later may already stand in the next text.
    within = places + periods < (starts + lengths)[text]
    places, periods, text = places[within], periods[within], text[within]
    if not len(places):
        return {}
    # Only the texts with a candidate need a grammar.
    texts_left, text = np.unique(text, return_inverse=True)
    new_starts = np.concatenate([[0], np.cumsum(lengths[texts_left])[:-1]]) + np.arange(1, len(texts_left) + 1)
    places = places - starts[texts_left][text] + new_starts[text]
    runs = np.unique(np.concatenate(list(_extended(joined([parts[i] for i in texts_left]), places, periods))), axis=0)
    # A run is found under its period and multiples of it; the smallest comes first.
    runs = runs[np.concatenate([[True], np.any(runs[1:, :2] != runs[:-1, :2], axis=1)])] if len(runs) else runs
    owner = np.searchsorted(new_starts, runs[:, 0], side="right") - 1
    runs = np.stack([runs[:, 0] - new_starts[owner], runs[:, 1] - runs[:, 0], runs[:, 2]], axis=1)
    runs, owner = (x[np.lexsort((runs[:, 2], runs[:, 0], owner))] for x in (runs, owner))
    cuts = np.flatnonzero(np.diff(owner)) + 1
    return {int(order[texts_left[o[0]]]): r for o, r in zip(np.split(owner, cuts), np.split(runs, cuts), strict=True) if len(o)}


def _collapsed(words: list[bytes], runs: np.ndarray | None) -> str:
    if runs is not None:
        inside = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(inside, runs[:, 0] + runs[:, 2], 1)
        np.add.at(inside, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(inside)[:-1] == 0)]
    return b" ".join(words).decode()


def _find(texts: pa.Array) -> pa.Array:
    rows = []
    for part in text_slices(texts):
        words = [text.split() for text in part]
        runs = runs_of_texts(words)
        for i, own in enumerate(words):
            found = runs.get(i)
            listed = [] if found is None else [dict(zip(("start", "length", "period"), run, strict=True)) for run in found.tolist()]
            rows.append({"n_words": len(own), "runs": listed, "collapsed": _collapsed(own, found)})
    return pa.array(rows, FOUND)


def periodic_runs(text: Column) -> Column:
    """Struct of n_words, runs (start, length and period in words, by start and period) and collapsed.

    ``collapsed`` is the text's words joined by one space, without those that only
    repeat: each run keeps its first period. Words are separated by ASCII white
    space. A null text has no words. Any length of text is looked at as a whole.
    """
    return F.arrow_udf(_find, FOUND_SQL)(text)


def strongest_run(runs: str) -> Column:
    """The run with the greatest length by period, the first of equals; null without runs."""

    def order(a: Column, b: Column) -> Column:
        by_ratio = b["length"] * a["period"] - a["length"] * b["period"]
        return F.signum(F.when(by_ratio != 0, by_ratio).when(
            a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])).cast("int")

    return F.get(F.array_sort(runs, order), F.lit(0))


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``repetition``, as :func:`periodic_runs` gives it."""
    return docs.withColumn("repetition", periodic_runs(F.col("text")))
