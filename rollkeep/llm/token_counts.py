"""Token counts of documents under a piece vocabulary.

A piece never spans the start of a new word or a line break, so a text's
count is the sum over its pre-tokens (a word with the spaces before it, or a
line break). Natural text repeats few distinct pre-tokens: each slice of
documents counts the pieces of every distinct pre-token once and joins those
counts to the documents' pre-token frequencies. No shuffle is needed, since a
pre-token's count depends on the vocabulary alone.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollkeep.llm.batches import text_slices

PRE_TOKEN = re.compile("\n|[ ▁]*[^ ▁\n]+|[ ▁]+")
KNOWN_PRE_TOKENS = 400_000


class PieceCounts:
    """Pieces per pre-token, remembered between slices up to a fixed number of entries."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        # The encoder puts a space before every string it is given. A line
        # break in front keeps that space apart from the pre-token.
        self.lead = len(self.pieces.encode("\n"))
        self.known: dict[str, int] = {}

    def of_texts(self, texts: list[bytes]) -> list[int]:
        frequencies = [Counter(PRE_TOKEN.findall(" " + t.decode())) if t else Counter() for t in texts]
        if len(self.known) > KNOWN_PRE_TOKENS:
            self.known.clear()
        new = list(set().union(*frequencies) - self.known.keys())
        encoded = self.pieces.encode(["\n" + p for p in new], num_threads=1)
        self.known.update(zip(new, (len(ids) - self.lead for ids in encoded), strict=True))
        known = self.known
        return [sum(known[p] * n for p, n in f.items()) for f in frequencies]


@lru_cache(maxsize=2)
def _counts(model: bytes) -> PieceCounts:
    return PieceCounts(model)


def token_count(text: Column, model_file: str) -> Column:
    """Tokens of a text under a sentencepiece model, without begin or end tokens; 0 for null.

    The model file is read here, on the driver, and travels with the job.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        counts = _counts(model)
        return pa.array([n for part in text_slices(texts) for n in counts.of_texts(part)], pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_tokens and whether n_tokens exceeds ``limit``.

    A null or empty text has 0 bytes and 0 tokens; repeated rows each give a row.
    """
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_count(F.col("text"), model_file).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
