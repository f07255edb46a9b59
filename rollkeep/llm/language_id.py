"""Language identification with a small convolutional network over bytes.

The network embeds each byte of a fixed-length window, slides filters of
several widths over it, keeps each filter's strongest response and turns
those into language probabilities. It is trained with numpy on a bounded
sample of labelled documents. A document is cut into windows from end to
end, and its prediction combines those of all its windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollkeep.llm.batches import struct_array, text_slices

WINDOW_BYTES = 200
WIDTHS = (2, 3, 4, 5)
FILTERS = 16
EMBEDDED = 8
UNKNOWN = "und"


def windows(text: bytes) -> bytes:
    """The text in lower case, filled up with zero bytes to whole windows."""
    lowered = text.decode().lower().encode()
    return lowered.ljust(max(1, -(-len(lowered) // WINDOW_BYTES)) * WINDOW_BYTES, b"\0")


@dataclass
class ByteConvNet:
    """The network's weights: one embedding per byte value, filters by width, and the output layer."""

    languages: list[str]
    embedding: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def untrained(cls, languages: list[str], rng: np.random.Generator) -> ByteConvNet:
        def drawn(*shape, scale):
            return (rng.standard_normal(shape) * scale).astype(np.float32)

        return cls(
            languages, drawn(256, EMBEDDED, scale=0.5),
            [drawn(w * EMBEDDED, FILTERS, scale=(2 / (w * EMBEDDED)) ** 0.5) for w in WIDTHS],
            [np.zeros(FILTERS, np.float32) for _ in WIDTHS],
            drawn(len(WIDTHS) * FILTERS, len(languages), scale=0.1), np.zeros(len(languages), np.float32))

    def weights(self) -> list[np.ndarray]:
        return [self.embedding, *self.filters, *self.biases, self.out, self.out_bias]

    def pooled(self, x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each window's strongest response per filter, and where it occurs."""
        embedded = self.embedding[x]
        best, places = [], []
        for width, weights, bias in zip(WIDTHS, self.filters, self.biases, strict=True):
            n = x.shape[1] - width + 1
            spans = sliding_window_view(embedded, width, axis=1).transpose(0, 1, 3, 2).reshape(-1, width * EMBEDDED)
            response = (spans @ weights).reshape(len(x), n, FILTERS)
            at = response.argmax(axis=1) if self.training else None
            top = response.max(axis=1)
            best.append(np.maximum(top + bias, 0))
            places.append(at)
        return np.concatenate(best, axis=1), places

    training = False

    def log_probabilities(self, x: np.ndarray) -> np.ndarray:
        scores = self.pooled(x)[0] @ self.out + self.out_bias
        scores = scores - scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    def gradients(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy, in the order of ``weights``."""
        hidden, places = self.pooled(x)
        scores = hidden @ self.out + self.out_bias
        p = np.exp(scores - scores.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        p[np.arange(len(y)), y] -= 1
        p /= len(y)
        back = (p @ self.out.T) * (hidden > 0)
        embedding, filters, biases = np.zeros_like(self.embedding), [], []
        row = np.arange(len(x))[:, None, None]
        for k, (width, weights, at) in enumerate(zip(WIDTHS, self.filters, places, strict=True)):
            own = back[:, k * FILTERS : (k + 1) * FILTERS]
            chosen = x[row, at[:, :, None] + np.arange(width)]  # window, filter, byte of the span
            spans = self.embedding[chosen].reshape(len(x), FILTERS, width * EMBEDDED)
            filters.append(np.einsum("bf,bfd->df", own, spans, optimize=True))
            biases.append(own.sum(axis=0))
            np.add.at(embedding, chosen, (own[:, :, None] * weights.T).reshape(len(x), FILTERS, width, EMBEDDED))
        return [embedding, *filters, *biases, hidden.T @ p, p.sum(axis=0)]


def train(x: np.ndarray, y: np.ndarray, languages: list[str], epochs: int = 6, batch: int = 64,
          rate: float = 3e-3, seed: int = 1) -> ByteConvNet:
    """Fit the network to windows ``x`` with language numbers ``y`` by Adam."""
    rng = np.random.default_rng(seed)
    net = ByteConvNet.untrained(languages, rng)
    net.training = True
    mean = [np.zeros_like(w) for w in net.weights()]
    square = [np.zeros_like(w) for w in net.weights()]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for start in range(0, len(x), batch):
            own = order[start : start + batch]
            step += 1
            for w, g, m, s in zip(net.weights(), net.gradients(x[own], y[own]), mean, square, strict=True):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    net.training = False
    return net


def sample_windows(labelled: DataFrame, docs_per_language: int, windows_per_doc: int,
                   most_languages: int) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Training windows of up to ``docs_per_language`` documents of each of the commonest languages.

    Documents are picked by a hash of their id, and windows lie evenly
    spread over each document.
    """
    counts = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n"))
              .orderBy(F.desc("n"), "lang").limit(most_languages).collect()}
    languages = sorted(counts)
    if not languages:
        return np.zeros((0, WINDOW_BYTES), np.uint8), np.zeros(0, np.int64), []

    def spread(texts: pa.Array) -> pa.Array:
        out = []
        for part in text_slices(texts):
            for t in part:
                own = np.frombuffer(windows(t), np.uint8).reshape(-1, WINDOW_BYTES)
                at = np.unique(np.linspace(0, len(own) - 1, windows_per_doc).astype(int))
                out.append(own[at].tobytes())
        return pa.array(out, pa.binary())

    # Twice the share that is wanted, so that nearly always enough rows pass; the rest is cut below.
    share = F.create_map(*(F.lit(v) for k in languages for v in (k, 2.0 * docs_per_language / counts[k])))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003))
    picked = (
        labelled.where(F.col("lang").isin(languages)).where(draw / 1_000_003 < share[F.col("lang")])
        .select("lang", draw.alias("draw"), F.arrow_udf(spread, "binary")("text").alias("windows"))
        .orderBy("draw", "lang", "windows").limit(2 * docs_per_language * len(languages)).collect())
    x, y, taken = [], [], dict.fromkeys(languages, 0)
    for r in picked:
        if taken[r.lang] < docs_per_language:
            taken[r.lang] += 1
            own = np.frombuffer(r.windows, np.uint8).reshape(-1, WINDOW_BYTES)
            x.append(own)
            y += [languages.index(r.lang)] * len(own)
    return np.concatenate(x), np.array(y), languages


def predicted(text: Column, net: ByteConvNet | None) -> Column:
    """Struct of lang_pred and score for a text."""

    def predict(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        names, scores = [], []
        for part in text_slices(texts, 1 << 20):
            cut = [windows(t) for t in part]
            x = np.frombuffer(b"".join(cut), np.uint8).reshape(-1, WINDOW_BYTES)
            each = np.concatenate([net.log_probabilities(x[i : i + 512]) for i in range(0, len(x), 512)])
            counts = np.array([len(c) // WINDOW_BYTES for c in cut])
            starts = np.cumsum(counts) - counts
            mean = np.add.reduceat(each, starts) / counts[:, None]
            p = np.exp(mean - mean.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            names += [net.languages[i] for i in p.argmax(axis=1)]
            scores.append(p.max(axis=1).astype(np.float64))
        letters = has_letter.to_pylist()
        return struct_array({
            "lang_pred": pa.array([n if ok else UNKNOWN for n, ok in zip(names, letters, strict=True)], pa.string()),
            "score": pa.array([float(s) if ok else 0.0 for s, ok in zip(
                np.concatenate(scores) if scores else [], letters, strict=True)], pa.float64()),
        })

    if net is None:
        return F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    has_letter = F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))
    return F.arrow_udf(predict, "struct<lang_pred:string,score:double>").asNondeterministic()(text, has_letter)


def held_out() -> Column:
    """A fifth of the documents, by id, that training never sees."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train_on(docs: DataFrame, docs_per_language: int = 400, windows_per_doc: int = 6,
             most_languages: int = 200) -> ByteConvNet | None:
    """Train on labelled documents outside the held-out fifth; None if there are none.

    The sample is bounded by the three parameters. Rows without doc_id, text
    or lang are not learned from.
    """
    labelled = docs.select("doc_id", "text", "lang").dropna().where(~held_out())
    x, y, languages = sample_windows(labelled, docs_per_language, windows_per_doc, most_languages)
    return train(x, y, languages) if languages else None


def identify_languages(docs: DataFrame, net: ByteConvNet | None) -> DataFrame:
    """All columns of ``docs`` and a struct ``language`` with lang_pred and score.

    A null text or one without a letter is ``und`` with score 0, and so is
    every text if there was nothing to learn from. An existing column named
    language is replaced.
    """
    return docs.withColumn("language", predicted(F.col("text"), net))
