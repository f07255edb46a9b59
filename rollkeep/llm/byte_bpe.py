"""Byte-level BPE encoding and decoding with a published vocabulary.

Text is cut into pre-tokens; each pre-token's bytes start as single symbols
on a doubly linked list, and a priority queue hands out the adjacent pair
with the lowest merge rank. A merge leaves older queue entries of its
neighbours stale; they are skipped when they come up. Decoding concatenates
the vocabulary's byte strings.
"""

from __future__ import annotations

import heapq
import json
from array import array
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollkeep.llm.batches import text_slices

# Words, contractions, numbers and other runs with one leading space, then white space.
PRE_TOKEN = regex.compile(r" ?\p{L}+|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
KNOWN_PRE_TOKENS = 300_000
# Low bits of a queue entry, for a symbol's place. Small entries are much faster; longer pre-tokens take more bits.
PLACE_BITS, LONG_PLACE_BITS = 14, 40


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files, mapped to the byte.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class PreTokens(dict):
    """Packed ids of pre-tokens met lately, by pre-token; others are merged when they are looked up.

    When the table fills, the common ones move on to a new table as they come up, so
    that they are never merged again.
    """

    def __init__(self, merge: Callable[[bytes], list[int]], earlier: dict[str, bytes] | None = None):
        super().__init__()
        self.merge, self.earlier = merge, earlier or {}

    def __missing__(self, pre_token: str) -> bytes:
        ids = self.earlier.get(pre_token) or array("I", self.merge(pre_token.encode())).tobytes()
        if len(pre_token) <= 64:
            self[pre_token] = ids
        return ids

    def renewed(self) -> PreTokens:
        self.earlier = {}
        return PreTokens(self.merge, self)


class BytePairCodec:
    """Encodes and decodes texts with the vocabulary of a tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters = byte_letters()
        vocab = {bytes(letters[c] for c in piece): i for piece, i in spec["model"]["vocab"].items()}
        self.byte_ids = [vocab[bytes([b])] for b in range(256)]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        # Merge ranks by left id and then right id, and the merged id by rank.
        self.ranks, self.merged = [{} for _ in self.strings], []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = (bytes(letters[c] for c in s) for s in (pair.split(" ") if isinstance(pair, str) else pair))
            self.ranks[vocab[left]][vocab[right]] = rank
            self.merged.append(vocab[left + right])
        # The rank of every pair of bytes, or -1.
        self.byte_ranks = {(a, b): self.ranks[i].get(j, -1) for a, i in enumerate(self.byte_ids) for b, j in enumerate(self.byte_ids)}
        self.special_split = regex.compile(
            "(" + "|".join(regex.escape(s) for s in sorted(self.special, key=len, reverse=True)) + ")")
        for piece, i in [*vocab.items(), *((s.encode(), i) for s, i in self.special.items())]:
            self.strings[i] = piece
        self.known = PreTokens(self.merge)

    def merge(self, pre_token: bytes) -> list[int]:
        """Ids of one pre-token."""
        ids = list(map(self.byte_ids.__getitem__, pre_token))
        end, ranks, merged = len(ids), self.ranks, self.merged
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        # The present rank of the pair that starts at each symbol, or -1.
        rank_at = [*map(self.byte_ranks.__getitem__, zip(pre_token, pre_token[1:])), -1]
        bits = PLACE_BITS if end < 1 << PLACE_BITS else LONG_PLACE_BITS
        place = (1 << bits) - 1
        queue = [rank << bits | i for i, rank in enumerate(rank_at) if rank >= 0]
        heapq.heapify(queue)
        push, pop = heapq.heappush, heapq.heappop
        while queue:
            entry = pop(queue)
            left, rank = entry & place, entry >> bits
            if rank_at[left] != rank:
                continue  # stale: one side has merged since
            right = after[left]
            symbol = ids[left] = merged[rank]
            ids[right] = rank_at[right] = rank_at[left] = -1
            after[left] = following = after[right]
            if following < end:
                before[following] = left
                new = ranks[symbol].get(ids[following])
                if new is not None:
                    rank_at[left] = new
                    push(queue, new << bits | left)
            previous = before[left]
            if previous >= 0:
                new = ranks[ids[previous]].get(symbol)
                if new is None:
                    rank_at[previous] = -1
                else:
                    rank_at[previous] = new
                    push(queue, new << bits | previous)
        return [i for i in ids if i >= 0]

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers.

        Special tokens' strings inside the text become their ids.
        """
        ids_of, parts = self.known.__getitem__, []
        for i, part in enumerate(self.special_split.split(text) if self.special else [text]):
            if i % 2:
                parts.append(self.special[part].to_bytes(4, "little"))
            else:
                parts.extend(map(ids_of, PRE_TOKEN.findall(part)))
        if len(self.known) > KNOWN_PRE_TOKENS:
            self.known = self.known.renewed()
        return b"".join(parts)

    def decode(self, ids: bytes) -> str:
        """The text of little-endian ids; bytes that form no character become U+FFFD."""
        numbers = array("I", ids)
        return b"".join(map(self.strings.__getitem__, numbers)).decode("utf-8", errors="replace")


@lru_cache(maxsize=2)
def codec(definition: str) -> BytePairCodec:
    return BytePairCodec(definition)


def _definition(tokenizer_file: str) -> str:
    with open(tokenizer_file, encoding="utf-8") as f:
        return f.read()


def encoded(text: Column, tokenizer_file: str) -> Column:
    """The text's token ids as packed little-endian unsigned 32-bit integers (null as empty)."""
    definition = _definition(tokenizer_file)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        bpe = codec(definition)
        return pa.array([bpe.encode(t.decode()) for part in text_slices(texts) for t in part], pa.binary())

    return encode(text)


def decoded(ids: Column, tokenizer_file: str) -> Column:
    """The text of packed token ids (null as empty)."""
    definition = _definition(tokenizer_file)

    @F.arrow_udf("string")
    def decode(packed: pa.Array) -> pa.Array:
        bpe = codec(definition)
        return pa.array([bpe.decode(b.as_py() or b"") for b in packed], pa.string())

    return decode(ids)


def encoded_and_decoded(text: Column, tokenizer_file: str) -> Column:
    """The text's packed token ids as ``ids`` and the text decoded from them as ``decoded``.

    ``decoded(encoded(text))`` next to ``encoded(text)`` would make Spark encode every text twice.
    """
    definition = _definition(tokenizer_file)

    @F.arrow_udf("struct<ids:binary,decoded:string>")
    def code(texts: pa.Array) -> pa.Array:
        bpe = codec(definition)
        ids = [bpe.encode(t.decode()) for part in text_slices(texts) for t in part]
        return pa.StructArray.from_arrays(
            [pa.array(ids, pa.binary()), pa.array(map(bpe.decode, ids), pa.string())], names=["ids", "decoded"])

    return code(text)


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per row of ``docs``: doc_id, the packed ids of its text and the text decoded from them.

    A null or empty text gives no ids and an empty decoded text.
    """
    return docs.select("doc_id", encoded_and_decoded(F.col("text"), tokenizer_file).alias("coded")).select("doc_id", "coded.*")
