import random
from collections import Counter

from rollkeep.llm.repeated_text import remove_repeated_text
from samples import made_texts


def test_removed_bytes_equal_a_brute_force_search(spark, rows):
    rng = random.Random(2)
    texts = [t for _, t, *_ in rows] + [" ".join(made_texts(6, seed=s)) for s in range(12)]
    passage = texts[-1][:450]
    for i in range(12):
        cut = rng.randrange(100)
        texts.append(f"own start {i} " + passage[cut : cut + rng.randrange(190, 300)] + f" {i} own end " + texts[-1][50:120])
    texts += [texts[-1], "é" * 350, passage[:200], passage[1:200]]
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, start int").repartition(3)
    got = {r.doc_id: r for r in remove_repeated_text(table).collect()}
    assert len(got) == len(texts)
    for i, d in enumerate(data):
        gone = {k for s in range(len(d) - 199) if seen[d[s : s + 200]] > 1 for k in range(s, s + 200)}
        spans = sum(k - 1 not in gone for k in gone)
        kept = bytes(b for k, b in enumerate(d) if k not in gone)
        r = got[i]
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == (len(d), len(gone), spans, kept), i
    assert sum(r.n_removed > 0 for r in got.values()) > 10


def test_empty_table_and_repeated_rows(spark, no_docs):
    assert remove_repeated_text(no_docs).collect() == []
    text = " ".join(map(str, range(200)))
    docs = spark.createDataFrame([(None, text), (None, text), (3, text[9:]), (3, None)], "doc_id long, text string")
    assert sorted(r.n_bytes - r.n_removed for r in remove_repeated_text(docs).collect()) == [0, 0, 0, 0]
