import random

import numpy as np
import pytest
from rollkeep.llm import near_dedup
from rollkeep.llm.components import connected_components
from rollkeep.llm.near_dedup import group_near_duplicates, shingle_sets, signatures
from rollkeep.llm.stored import stored
from samples import made_texts


def shingles(text, width):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


def brute_force(rows, width, percent):
    sets = {i: shingles(t, width) for i, t in rows}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((root(i), root(j)))
                group[y] = x
    return {i: (len(s), root(i)) for i, s in sets.items()}


@pytest.mark.parametrize("width", [2, 5])
def test_groups_equal_comparing_all_pairs(spark, rows, width):
    rng = random.Random(3)
    texts = {i: t for i, t, *_ in rows}
    # Chains of edits: neighbours are similar, the ends are not.
    text = " ".join(made_texts(12, seed=4)).split()
    for i in range(1000, 1040):
        for _ in range(6):
            text[rng.randrange(len(text))] = f"w{rng.randrange(10**6)}"
        texts[i] = " ".join(text)
    table = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, component int").repartition(3)
    want = brute_force(texts.items(), width, 80)
    got = {r.doc_id: r for r in group_near_duplicates(table, width=width).collect()}
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == want
    assert all(r.kept == (i == r.component_id) for i, r in got.items())


def test_short_text_with_many_one_word_variants(spark):
    # Each variant is exactly 80 % similar to the first text, and the variants are only 67 % similar to each other.
    base = "old garden wall number 3"
    texts = [(7, base), *((i, f"{base} x{i}") for i in range(1000, 1600))]
    got = group_near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), width=2).collect()
    assert {r.doc_id: r.component_id for r in got} == dict.fromkeys((i for i, _ in texts), 7)


def test_signatures_estimate_similarity():
    rng = random.Random(8)
    base = [f"w{i}" for i in range(400)]
    near = [w if rng.random() < 0.95 else f"x{i}" for i, w in enumerate(base)]
    a, b = signatures(*shingle_sets([" ".join(base).encode(), " ".join(near).encode()], 2))
    x, y = shingles(" ".join(base), 2), shingles(" ".join(near), 2)
    assert abs((a == b).mean() - len(x & y) / len(x | y)) < 0.12
    assert np.array_equal(*signatures(*shingle_sets([b"one two", b"ONE\ttwo"], 2)))


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(60)]
    star = [(500, i) for i in range(501, 700)]
    links = spark.createDataFrame([*path, *star, (9, 9), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == dict.fromkeys(range(61), 0) | dict.fromkeys(range(500, 700), 500)


def test_empty_table_and_rows_without_id(spark, no_docs):
    assert group_near_duplicates(no_docs).collect() == []
    rows = [(None, "a b c d e f"), (None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (5, None)]
    got = group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [
        (0, 0, True), (0, 0, True), (4, 4, True), (4, 4, True), (5, 5, True)]


def test_tables_that_grow_are_not_broadcast(spark, rows, monkeypatch, capsys):
    plans = {}

    def watched(df, name):
        df.explain()
        plans[name] = plans.get(name, "") + capsys.readouterr().out
        return stored(df, name)

    monkeypatch.setattr(near_dedup, "stored", watched)
    group_near_duplicates(spark.createDataFrame([(i, t) for i, t, *_ in rows], "doc_id long, text string"))
    assert all("Join" in plans[name] for name in ("near-bands", "near-pairs", "near-links", "near-first-shingles"))
    assert not [name for name in ("near-bands", "near-pairs", "near-links", "near-first-shingles") if "Broadcast" in plans[name]]


def test_rows_of_wanted_documents(spark):
    docs = spark.range(-50, 3000).selectExpr("IF(id = 7, NULL, id) AS node", "'text' AS text")
    wanted = spark.range(0, 9000, 3).selectExpr("id AS node")
    got = near_dedup.rows_of(docs, wanted)
    assert sorted(r.node for r in got.collect()) == list(range(0, 3000, 3))
