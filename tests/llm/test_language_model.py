import math
import random
import re
import zlib
from collections import Counter

import numpy as np
from rollkeep.llm import language_model as lm
from samples import made_texts


def tokens(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), "\n"]


def chained(n):
    """Invented texts in which the next word depends on the last one."""
    rng = random.Random(6)
    follows = {a: rng.sample("the of river stone and light old garden under seven".split(), 3) for a in "the of river stone and light old garden under seven".split()}
    out = []
    for _ in range(n):
        words = ["the"]
        while len(words) < 60:
            words.append(rng.choice(follows[words[-1]]))
        out.append(" ".join(words))
    return out


def test_base_scores_and_gain_over_them(spark, rows, monkeypatch):
    monkeypatch.setattr(lm, "SENT_SHARE", 1 / 100)  # so that some words are joined
    texts = [*((i, t) for i, t, *_ in rows), *enumerate(chained(300), 1000)]
    docs = spark.createDataFrame([(*r, "clash") for r in texts], "doc_id long, text string, n string").repartition(3)
    trained = [t for i, t in texts if zlib.crc32(str(i).encode()) % 10]
    model = lm.train(docs.where(~lm.held_out()))
    got = {r.doc_id: r for r in lm.score_texts(docs, model, docs.where(lm.held_out())).collect()}
    counts = Counter(w for t in trained for w in tokens(t))
    total = sum(counts.values())
    assert (model.n_tokens, model.n_words, len(got)) == (total, len(counts), len(texts))
    unseen = []
    for i, text in texts:
        own = tokens(text)
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        r = got[i]
        assert (r.n_tokens, r.n_known) == (len(own), sum(counts[w] > 0 for w in own))
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
        if i >= 1000 and zlib.crc32(str(i).encode()) % 10 == 0:
            unseen.append(r)
    assert sum(r.score for r in unseen) > 0.8 * sum(r.base_score for r in unseen)


def test_probabilities_of_all_words_sum_to_one(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(made_texts(80, seed=2), 1)], "doc_id long, text string")
    model = lm.train(docs)
    words = model.words.select("word").union(spark.createDataFrame([(1,)], "word long"))  # and an unseen one
    contexts = model.contexts.select("context").union(spark.createDataFrame([(2,)], "context long"))
    sums = lm.with_probabilities(contexts.crossJoin(words).selectExpr("*", "1L AS n"), model).groupBy("context").agg({"p": "sum"}).collect()
    assert len(sums) == model.n_words + 1  # every word but END, the start of a text (known as END), and an unseen one
    assert all(abs(total - 1) < 1e-6 for _, total in sums), sums


def test_rare_words_set_what_follows(spark):
    # 600 invented words, each a few thousandths of the tokens at most and always followed by its own partner.
    rng = random.Random(5)
    texts = [" ".join(f"a{k} b{k}" for k in rng.choices(range(600), k=40)) for _ in range(300)]
    docs = spark.createDataFrame([*enumerate(texts, 1), (1001, "a7 b7"), (1002, "a7 b8")], "doc_id long, text string")
    model = lm.train(docs.where("doc_id < 1000"))
    score = {r.doc_id: r.score for r in lm.score_texts(docs.where("doc_id > 1000"), model).collect()}
    assert score[1001] > score[1002] + 2


def test_empty_training_and_empty_table(spark, no_docs):
    model = lm.train(no_docs)
    assert lm.score_texts(no_docs, model).collect() == []
    docs = spark.createDataFrame([(1, "a word"), (None, None)], "doc_id long, text string")
    assert [r.n_tokens for r in lm.score_texts(docs, model).orderBy("doc_id").collect()] == [1, 3]
