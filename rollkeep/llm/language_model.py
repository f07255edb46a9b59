"""Scores of texts under a hierarchical Pitman-Yor language model.

Words are dishes, and the word before sets the restaurant: every word that
anything follows has one of its own, and so do text starts. All restaurants
share one parent, whose customers are their tables, above a uniform base.
Training counts (context, word) pairs over all training texts, then resamples
the seating of every dish (Gibbs sampling) given the rest. Pairs, words and
contexts are rows of stored tables, as all three grow with the texts.
Predictive probabilities are averaged over the last seatings.

Scoring first finds the probability of each distinct pair. Pairs that make up
at least 1/1,000,000 of the tokens of training and the scored texts are looked up in arrays
sent to every task (there can be no more than 1,000,000 of them), and the rarer
ones are joined, so no join has a pair that many tokens share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollkeep.llm.batches import text_slices
from rollkeep.llm.stored import stored

END = xxhash.xxh3_64_intdigest(b"\n")  # no word holds a line break
SENT_SHARE = 1 / 1_000_000
SWEEPS, AVERAGED = 3, 2
DISCOUNT, STRENGTH = 0.7, 5.0


def held_out() -> Column:
    """A tenth of the documents, by id, that training never sees; rows without id are not learned from either."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))


def token_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' words in lower case, each text closed by END, and the texts' lengths."""
    words = [t.lower().split() for t in texts]
    counts = np.array([len(w) + 1 for w in words], np.int64)
    out = np.full(int(counts.sum()), END, np.uint64)
    is_word = np.ones(len(out), bool)
    is_word[np.cumsum(counts) - 1] = False
    out[is_word] = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(words)), np.uint64, int(is_word.sum()))
    return out.view(np.int64), counts


def contexts_of(tokens: np.ndarray) -> np.ndarray:
    """The word before each token; a text's first word follows the END of the text before."""
    return np.append(np.array([END], np.uint64).view(np.int64), tokens[:-1])[: len(tokens)]


def pair_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """One hash for each pair of hashes, the same as ``pair_key`` gives."""
    c = contexts.view(np.uint64)
    return ((c << np.uint64(1)) ^ (c >> np.uint64(63)) ^ words.view(np.uint64)).view(np.int64)


def pair_key() -> Column:
    context = F.col("context")
    return F.shiftleft(context, 1).bitwiseXOR(F.shiftrightunsigned(context, 63)).bitwiseXOR(F.col("word"))


def pair_counts(texts: DataFrame) -> DataFrame:
    """(context, word, n): how often each word follows each other one, counted in parts that are still to be added up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text"), 16 << 20):
                words = token_hashes(part)[0]
                contexts = contexts_of(words)
                _, first, n = np.unique(pair_keys(contexts, words), return_index=True, return_counts=True)
                order = np.argsort(contexts[first])  # neighbours with one context compress well
                first, n = first[order], n[order]
                yield pa.RecordBatch.from_pydict({"context": contexts[first], "word": words[first], "n": n})

    return texts.select("text").mapInArrow(count, "context bigint, word bigint, n bigint")


def seat(n: np.ndarray, openness: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Sample how many tables serve each dish to its ``n`` customers.

    ``openness`` is the weight of opening a table. Customers come one by one,
    and once eight or more sit, in groups of an eighth of them.
    """
    tables = (n > 0).astype(np.int64)
    left = np.flatnonzero(n > 1)
    seated = np.ones(len(left), np.int64)
    while len(left):
        coming = np.minimum(n[left] - seated, np.maximum(1, seated // 8))
        weight = openness[left]
        tables[left] += rng.binomial(coming, weight / (weight + seated - discount * tables[left]))
        seated += coming
        more = seated < n[left]
        left, seated = left[more], seated[more]
    return tables


def seated(number: int, word: Column, n: Column, openness: Column) -> Column:
    """A new number of tables for each dish."""

    def draw(word: pa.Array, n: pa.Array, openness: pa.Array) -> pa.Array:
        if not len(word):
            return pa.array([], pa.int64())
        # The same rows give the same draws if a lost task runs again.
        rng = np.random.default_rng([number, word[0].as_py() & 0xFFFFFFFF, len(word)])
        return pa.array(seat(n.to_numpy(), openness.to_numpy(), DISCOUNT, rng), pa.int64())

    return F.arrow_udf(draw, "bigint").asNondeterministic()(word, n, openness)


@dataclass
class Sample:
    """What one seating says: the parent's probability of each word and of an unseen one, and each restaurant's tables."""

    parents: DataFrame
    unseen: float
    contexts: DataFrame
    parent_tables: int


def sample_of(seating: DataFrame, words: DataFrame, contexts: DataFrame, n_words: int, parent_tables: int, number: int) -> Sample:
    """Total the tables of a seating by word and by context, and seat the parent's customers."""

    def tables_by(key: str, lone: DataFrame) -> DataFrame:
        both = lone.select(key, F.col("lone").alias("tables")).unionByName(seating.select(key, "tables"))
        return both.groupBy(key).agg(F.sum("tables").alias("tables"))

    openness = F.lit((STRENGTH + DISCOUNT * parent_tables) / (n_words + 1))
    parent = tables_by("word", words).withColumnRenamed("tables", "customers")
    parent = stored(parent.withColumn("tables", seated(number, F.col("word"), F.col("customers"), openness)), "parent")
    customers, tables = parent.agg(F.coalesce(F.sum("customers"), F.lit(0)), F.coalesce(F.sum("tables"), F.lit(0))).first()
    base, total = (STRENGTH + DISCOUNT * tables) / (n_words + 1), STRENGTH + customers
    return Sample(
        parent.select("word", ((F.col("customers") - DISCOUNT * F.col("tables") + base) / total).alias("parent")),
        base / total, stored(tables_by("context", contexts), "contexts"), tables)


@dataclass
class Model:
    """A trained model.

    ``pairs`` has each pair's count and mean number of tables, ``words`` each
    word's count and the parent's probability of it in each kept sample, and
    ``contexts`` each restaurant's customers and probability of asking the parent.
    """

    pairs: DataFrame
    words: DataFrame
    contexts: DataFrame
    unseen: list[float]
    n_tokens: int
    n_words: int


def train(texts: DataFrame) -> Model:
    """Fit the model to all rows of ``texts``."""
    pairs = stored(pair_counts(texts).groupBy("context", "word").agg(F.sum("n").alias("n")), "pairs")
    lone = F.sum((F.col("n") == 1).cast("bigint")).alias("lone")
    words = stored(pairs.groupBy("word").agg(F.sum("n").alias("n"), lone), "words")
    contexts = stored(pairs.groupBy("context").agg(F.sum("n").alias("customers"), lone), "contexts")
    n_words, n_tokens = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    # A single customer always has one table, so only the other pairs are seated again.
    one = F.lit(1).cast("bigint")
    seating = pairs.where("n > 1").select("context", "word", "n", one.alias("tables"), (one - one).alias("summed"))
    sample = sample_of(seating, words, contexts, n_words, n_words, 0)
    samples = []
    for number in range(1, SWEEPS + 1):
        openness = (STRENGTH + DISCOUNT * F.col("all_tables")) * F.col("parent")
        seating = stored(
            seating.join(sample.parents, "word").join(sample.contexts.withColumnRenamed("tables", "all_tables"), "context")
            .select("context", "word", "n", seated(number, F.col("word"), F.col("n"), openness).alias("tables"),
                    (F.col("summed") + F.col("tables") * int(bool(samples))).alias("summed")), "seating")
        sample = sample_of(seating, words, contexts, n_words, sample.parent_tables, number)
        if number > SWEEPS - AVERAGED:
            samples.append(sample)
    backoff = []
    for k, kept in enumerate(samples):
        words = words.join(kept.parents.withColumnRenamed("parent", f"p{k}"), "word")
        contexts = contexts.join(kept.contexts.withColumnRenamed("tables", f"t{k}"), "context")
        backoff.append((STRENGTH + DISCOUNT * F.col(f"t{k}")) / (STRENGTH + F.col("customers")))
    mean_tables = (F.col("summed") + F.col("tables")) / AVERAGED
    return Model(
        pairs.where("n = 1").select("context", "word", "n", F.lit(1.0).alias("tables")).unionByName(
            seating.select("context", "word", "n", mean_tables.alias("tables"))),
        words.select("word", F.col("n").alias("count"), F.array(*(f"p{k}" for k in range(AVERAGED))).alias("parents")),
        contexts.select("context", "customers", F.array(*backoff).alias("backoff")),
        [kept.unseen for kept in samples], n_tokens, n_words)


def with_probabilities(pairs: DataFrame, model: Model) -> DataFrame:
    """Each pair of the training texts or of ``pairs`` once: context, word, n, count and p.

    n is the pair's count in both, count the word's in training, and p its
    probability after the context.
    """
    own = F.col("n") - DISCOUNT * F.col("tables")
    both = (
        model.pairs.select("context", "word", "n", own.alias("own"))
        .unionByName(pairs.select("context", "word", "n", F.lit(0.0).alias("own")))
        .groupBy("context", "word").agg(F.sum("n").alias("n"), F.sum("own").alias("own")))
    # An empty restaurant always asks the parent.
    above = sum((F.coalesce(F.col("backoff")[k], F.lit(1.0)) * F.coalesce(F.col("parents")[k], F.lit(unseen))
                 for k, unseen in enumerate(model.unseen)), F.lit(0.0)) / AVERAGED
    p = F.col("own") / (STRENGTH + F.coalesce("customers", F.lit(0))) + above
    return both.join(model.words, "word", "left").join(model.contexts, "context", "left").select(
        "context", "word", "n", F.coalesce("count", F.lit(0)).alias("count"), p.alias("p"))


def score_texts(docs: DataFrame, model: Model, new: DataFrame | None = None) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_tokens, n_known, base_score and score.

    score is the model's log10 probability of the text with its end;
    base_score is that of a unigram model with 0.1 added to every count. A null
    or empty text consists of its end. ``new`` has all rows of ``docs`` that the
    model was not trained on; without it, every row counts as one.
    """
    pairs = stored(with_probabilities(pair_counts(docs if new is None else new), model).select(pair_key().alias("pair"), "n", "count", "p"), "pairs")
    least = (pairs.agg(F.sum("n")).first()[0] or 0) * SENT_SHARE
    frequent = pairs.where(F.col("n") >= least).select("pair", "count", "p").toArrow().sort_by("pair")
    sent = docs.sparkSession.sparkContext.broadcast({c: frequent[c].to_numpy() for c in frequent.column_names})
    floor, smooth = 0.1, model.n_tokens + 0.1 * (model.n_words + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = sent.value
        known, base, p = table["count"] > 0, np.log10((table["count"] + floor) / smooth), np.log10(table["p"])
        for batch in batches:
            done = 0
            for part in text_slices(batch.column("text")):
                tokens, counts = token_hashes(part)
                pair = pair_keys(contexts_of(tokens), tokens)
                doc = np.repeat(np.arange(len(part)), counts)
                at = np.minimum(np.searchsorted(table["pair"], pair), max(0, len(known) - 1))
                held = table["pair"][at] == pair if len(known) else np.zeros(len(pair), bool)
                at, own = at[held], doc[held]
                offsets = pa.array(np.searchsorted(doc[~held], np.arange(len(part) + 1)), pa.int32())
                yield pa.RecordBatch.from_pydict({
                    "row": batch.column("row").slice(done, len(part)), "doc_id": batch.column("doc_id").slice(done, len(part)),
                    "n_tokens": counts, "known": np.bincount(own[known[at]], minlength=len(part)),
                    "base": np.bincount(own, base[at], len(part)).astype(float), "model": np.bincount(own, p[at], len(part)).astype(float),
                    "rare": pa.ListArray.from_arrays(offsets, pa.array(pair[~held])),
                })
                done += len(part)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        score, f"row bigint, doc_id {id_type}, n_tokens bigint, known bigint, base double, model double, rare array<bigint>"), "scores")
    rare = (
        scored.select("row", F.explode("rare").alias("pair")).join(pairs.where(F.col("n") < least), "pair")
        .groupBy("row").agg(
            F.sum((F.col("count") > 0).cast("bigint")).alias("rare_known"),
            F.sum(F.log10((F.col("count") + floor) / smooth)).alias("rare_base"), F.sum(F.log10("p")).alias("rare_model")))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"),
        (F.col("model") + F.coalesce("rare_model", F.lit(0.0))).alias("score"))
