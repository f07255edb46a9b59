import random

import numpy as np
from pyspark.sql import functions as F

from rollkeep.llm import fingerprints
from rollkeep.llm.fingerprints import fingerprint, fingerprint_documents, likeness
from samples import made_texts


def phrases(text: bytes) -> dict[int, tuple[int, int]]:
    """Name -> a place (start and end) of every phrase of at least LEAST_BYTES."""
    begins = np.zeros(len(text), dtype=bool)
    begins[0] = True
    found = {}
    for names, sizes, _ in fingerprints._levels(np.frombuffer(text, np.uint8), begins):
        ends = np.cumsum(sizes)
        found |= {int(n): (int(e - s), int(e)) for n, s, e in zip(names, sizes, ends) if s >= fingerprints.LEAST_BYTES}
    return found


def made_up_passage(rng, n):
    return bytes(rng.choices(b"abcdefghij  ", k=n))


def test_a_passage_has_the_same_phrases_inside_wherever_it_stands():
    rng = random.Random(1)
    passage = made_up_passage(rng, 2000)
    inside = [name for name, (start, end) in phrases(passage).items() if start >= 300 and end <= 1700 and end - start < 100]
    assert len(inside) > 200
    for before in (1, 2, 7, 300):
        other = phrases(made_up_passage(rng, before) + passage + made_up_passage(rng, 50))
        assert all(name in other for name in inside)


def test_labels_are_small_and_differ_between_neighbours():
    rng = np.random.default_rng(2)
    names = rng.integers(0, 2**64, 5000, dtype=np.uint64)
    begins = rng.random(5000) < 0.1
    begins[0] = True
    labels = fingerprints._labels(names, begins)
    assert labels.max() < 6
    assert np.all((labels[1:] != labels[:-1]) | begins[1:])


def test_likeness_follows_the_share_of_common_phrases(spark):
    rng = random.Random(3)
    pairs = []
    for share in (0, 0.2, 0.5, 0.8, 1) * 12:
        text = made_up_passage(rng, 3000)
        keep = int(share * len(text))
        pairs.append((text.decode(), (text[:keep] + made_up_passage(rng, len(text) - keep)).decode()))
    found = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("likeness")).collect()
    errors = []
    for r in found:
        a, b = set(phrases(r.a.encode())), set(phrases(r.b.encode()))
        errors.append(r.likeness - len(a & b) / len(a | b))
    assert max(map(abs, errors)) < 0.3 and abs(np.mean(errors)) < 0.03


def test_equal_texts_have_equal_fingerprints_whatever_stands_beside_them(spark, docs, rows):
    got = {r.doc_id: bytes(r.fingerprint) for r in fingerprint_documents(docs).collect()}
    texts = {i: (t or "").encode() for i, t, *_ in rows}
    assert all(got[i] == fingerprints.fingerprints_of([t])[0].tobytes() for i, t in texts.items())
    assert len({got[i] for i, t in texts.items() if t}) == len(set(texts.values()) - {b""})


def test_odd_texts(spark, no_docs):
    assert fingerprint_documents(no_docs).collect() == []
    pairs = [(None, ""), ("", "a"), ("a", "a"), ("a", "b"), ("x" * 5000, "x" * 5000), ("x" * 5000, "x" * 4999),
             ("é" * 3, "é" * 3), (made_texts(1)[0] * 3000, made_texts(1)[0] * 3000)]
    got = [r[0] for r in spark.createDataFrame(pairs, "a string, b string").coalesce(1).select(
        likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect()]
    assert got == [1, 0, 1, 0, 1, 0, 1, 1]
