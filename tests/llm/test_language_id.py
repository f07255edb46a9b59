import random
import zlib

import numpy as np
from rollkeep.llm.language_id import ByteConvNet, held_out, identify_languages, train_on

# Invented vocabularies of two made-up languages.
WORDS = {"aa": "the thing with other from shall ought".split(), "bb": "der ist nicht schön über auch zwischen".split()}


def texts(n, seed):
    rng = random.Random(seed)
    return [(i, " ".join(rng.choices(WORDS[lang], k=rng.randint(3, 200))), lang)
            for i in range(n) for lang in [rng.choice(["aa", "bb"])]]


def test_held_out_accuracy(spark, rows):
    own = texts(600, 1)
    odd = [(10_000 + i, t, None) for i, t, *_ in rows]
    docs = spark.createDataFrame([*own, *odd, (None, "der ist auch", "bb")], "doc_id long, text string, lang string").withColumn(
        "language", held_out()).repartition(3)
    found = identify_languages(docs, train_on(docs, docs_per_language=150)).collect()
    assert len(found) == len(own) + len(odd) + 1
    tested = [r for r in found if r.lang and r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    assert 80 < len(tested) < 160
    assert sum(r.language.lang_pred == r.lang for r in tested) > 0.97 * len(tested)
    for r in found:
        empty = not any(c.isalpha() for c in r.text or "")
        assert (r.language.lang_pred == "und") == empty, repr(r.text)
        assert 0 <= r.language.score <= 1


def test_gradients_equal_small_differences():
    rng = np.random.default_rng(2)
    net = ByteConvNet.untrained(["a", "b", "c"], rng)
    net.training = True
    for name in ("embedding", "out", "out_bias"):
        setattr(net, name, getattr(net, name).astype(np.float64))
    net.filters, net.biases = [[w.astype(np.float64) for w in ws] for ws in (net.filters, net.biases)]
    x, y = rng.integers(97, 110, (5, 200)).astype(np.uint8), np.array([0, 1, 2, 1, 0])

    def loss():
        return -net.log_probabilities(x)[np.arange(5), y].mean()

    for weights, gradient in zip(net.weights(), net.gradients(x, y), strict=True):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        before, step = weights[at], 1e-6
        weights[at] = before + step
        up = loss()
        weights[at] = before - step
        down = loss()
        weights[at] = before
        assert np.isclose((up - down) / (2 * step), gradient[at], rtol=1e-3, atol=1e-7)


def test_nothing_to_learn_from(spark, no_docs):
    docs = spark.createDataFrame([(1, "text", None), (2, None, "en")], "doc_id long, text string, lang string")
    assert {r.language.lang_pred for r in identify_languages(docs, train_on(docs)).collect()} == {"und"}
    assert identify_languages(no_docs, train_on(no_docs)).collect() == []
