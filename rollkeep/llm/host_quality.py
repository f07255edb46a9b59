"""Quality rules for documents, judged with the record of the host they come from.

Every document is measured once from its whole text. Rule failures are then
added up by host. A small host's failure rate says little, so each rate is
shrunk towards that of all hosts with a beta prior fitted to the spread of
the hosts' own rates. Documents of a host whose shrunk rate is too high go,
and so do those that break a rule themselves.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollkeep.llm.batches import struct_array, text_slices
from rollkeep.llm.stored import stored

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\r\x0b\x0c"
WINDOW = 8
# Hosts are joined in this many parts, so that one host's documents spread over as many tasks.
HOST_PARTS = 32


def repeated_words(words: list[list[bytes]]) -> np.ndarray:
    """Per document, its words inside any run of WINDOW words that occurs more than once in it."""
    counts = np.array([len(w) for w in words], dtype=np.int64)
    ends = np.cumsum(counts)
    n = int(ends[-1]) if len(ends) else 0
    if n < WINDOW:
        return np.zeros(len(words), dtype=np.int64)
    doc = np.repeat(np.arange(len(words), dtype=np.uint64), counts)
    hashes = np.fromiter(map(hash, chain.from_iterable(words)), dtype=np.int64, count=n).view(np.uint64)
    runs = doc[: n - WINDOW + 1] * np.uint64(0x9E3779B97F4A7C15)
    for k in range(WINDOW):
        runs = runs * np.uint64(0xD6E8FEB86659FD93) + hashes[k : n - WINDOW + 1 + k]
    inside = doc[: n - WINDOW + 1] == doc[WINDOW - 1 :]
    ordered = np.sort(runs[inside])
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(again):
        return np.zeros(len(words), dtype=np.int64)
    at = np.minimum(np.searchsorted(again, runs), len(again) - 1)
    change = np.zeros(n + 1, dtype=np.int64)
    starts = np.flatnonzero(inside & (again[at] == runs))
    change[starts] += 1
    change[starts + WINDOW] -= 1
    covered = np.concatenate([[0], np.cumsum(np.cumsum(change[:n]) > 0)])
    return covered[ends] - covered[ends - counts]


MEASURES = "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_lines:bigint,n_dup_lines:bigint,n_repeat_words:bigint>"


def text_measures(texts: pa.Array) -> pa.Array:
    rows, repeats = [], []
    for part in text_slices(texts):
        words = [t.split() for t in part]
        repeats.append(repeated_words(words))
        for text, own in zip(part, words, strict=True):
            lines = [line for line in text.split(b"\n") if line.strip()]
            rows.append((
                len(own),
                len(text.translate(None, WHITE_SPACE).decode()),
                len(text) - len(text.translate(None, SYMBOLS)),
                len(lines),
                len(lines) - len(set(lines)),
            ))
    columns = zip(*rows, strict=True) if rows else [()] * 5
    names = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines")
    out = {name: pa.array(values, pa.int64()) for name, values in zip(names, columns, strict=True)}
    return struct_array(out | {"n_repeat_words": pa.array(np.concatenate(repeats) if repeats else [], pa.int64())})


def host_rates(judged: DataFrame) -> DataFrame:
    """Per host: documents, failed documents and the failure rate shrunk by the hosts' beta prior.

    The prior matches the mean and the variance of the hosts' rates, less the
    variance that chance alone gives hosts of their size. Its weight stays
    between 1 and 1,000 documents. Rows with a null host form one host.
    """
    hosts = judged.groupBy("host").agg(
        F.count("*").alias("n_docs"), F.sum(F.col("failed").cast("bigint")).alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_docs")
    spread = hosts.agg(
        (F.sum("n_failed") / F.sum("n_docs")).alias("mean"),
        F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("variance"),
        F.avg(1 / F.col("n_docs")).alias("chance"),
    )
    noise = F.col("mean") * (1 - F.col("mean"))
    between = F.greatest(F.col("variance") - noise * F.col("chance"), F.lit(1e-9))
    prior = spread.select("mean", F.least(F.greatest(noise / between - 1, F.lit(1.0)), F.lit(1000.0)).alias("weight"))
    # The prior is a single row, so this adds two constants to every host.
    return hosts.join(F.broadcast(prior)).select(
        "host", "n_docs", "n_failed",
        ((F.col("n_failed") + F.col("mean") * F.col("weight")) / (F.col("n_docs") + F.col("weight"))).alias("rate"))


def judge_by_host(docs: DataFrame, host: str = "source", most_failed: float = 0.5,
                  most_symbols: float = 0.1, most_dup_lines: float = 0.3) -> DataFrame:
    """One row per row of ``docs``: its measures, base_failed, the host's rate, and kept.

    base_failed: fewer than 20 words, or over 30 % of the words in repeated
    runs. A document fails the rules if base_failed, if it has more than
    ``most_symbols`` symbols a word, or if over ``most_dup_lines`` of its lines
    repeat an earlier one. Documents that fail are dropped, and so is all of a
    host whose shrunk failure rate exceeds ``most_failed``. A null text has no
    words and fails.
    """
    words, repeats = F.col("n_words"), F.col("n_repeat_words")
    # Measured once: both the host rates and the result read these narrow rows.
    judged = stored(
        docs.select("doc_id", F.col(host).alias("host"), F.arrow_udf(text_measures, MEASURES)("text").alias("m"))
        .select("doc_id", "host", "m.*")
        .withColumn("base_failed", (words < 20) | (100 * repeats > 30 * words))
        .withColumn("failed", F.col("base_failed") | (F.col("n_symbols") > most_symbols * words)
                    | (F.col("n_dup_lines") > most_dup_lines * F.col("n_lines")))
        .withColumn("part", F.pmod(F.monotonically_increasing_id(), F.lit(HOST_PARTS)).cast("int")),
        "quality")
    rates = host_rates(judged).select(
        F.col("host").alias("rated_host"), F.col("rate").alias("host_rate"),
        F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))).alias("rated_part"))
    same = F.col("host").eqNullSafe(F.col("rated_host")) & (F.col("part") == F.col("rated_part"))
    return judged.join(rates, same).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("failed") & (F.col("host_rate") <= most_failed)).alias("kept"), "host", "host_rate")
