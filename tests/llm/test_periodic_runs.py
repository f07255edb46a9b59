import random
import re

import numpy as np

from rollkeep.llm.grammar import Grammar
from rollkeep.llm.periodic_runs import find_periodic_runs, runs_of_texts, strongest_run


def plain_runs(words):
    """Runs by looking at every period at every position."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            stop = start + period
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            if stop - start >= max(24, 3 * period):
                found.setdefault((start, stop), period)
            start = max(start + 1, stop - period + 1)
    return sorted((start, stop - start, period) for (start, stop), period in found.items())


def repetitive_texts():
    """Made-up texts with runs of many periods, side by side, nested and slightly broken."""
    rng = random.Random(3)
    texts = ["a " * 200, "a b " * 12, "a " * 23, "a " * 24, "x y z " * 8 + "x", " ".join("abc" * 9 + "d") * 4]
    for _ in range(80):
        words = []
        for _ in range(rng.randint(1, 5)):
            unit = [rng.choice("abcdé") for _ in range(rng.randint(1, 14))]
            words += unit * rng.randint(1, 9) + unit[: rng.randrange(len(unit))]
        if rng.random() < 0.4:
            words[rng.randrange(len(words))] = "broken"
        texts.append("\n ".join(words))
        if rng.random() < 0.3:
            texts.append(" ".join(words * 3))
    return texts


def test_runs_and_collapsed_text_equal_a_plain_search(spark, rows):
    texts = repetitive_texts() + [t for _, t, *_ in rows]
    table = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, runs int").repartition(3)
    got = {r.doc_id: r for r in find_periodic_runs(table).withColumn("best", strongest_run("repetition.runs")).collect()}
    assert len(got) == len(texts)
    several = 0
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want = plain_runs(words)
        found = got[i].repetition
        assert [tuple(run) for run in found.runs] == want, text
        again = {k for start, length, period in want for k in range(start + period, start + length)}
        assert (found.n_words, found.collapsed) == (len(words), " ".join(w for k, w in enumerate(words) if k not in again))
        best = min(want, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        assert (tuple(got[i].best) if got[i].best else None) == best
        several += len(want) > 1
    assert several > 10


def test_no_run_goes_on_in_the_next_text():
    # Made-up texts of equal length, each of which begins with the words that the others end with.
    shared = [b"w%d" % i for i in range(24)]
    texts = [[*shared, *(b"own%d-%d" % (k, i) for i in range(80 + k)), *shared] for k in range(6)]
    assert runs_of_texts(texts) == {}
    assert list(runs_of_texts([*texts, texts[0] + shared * 3])) == [6]


def test_common_extensions_equal_a_plain_comparison():
    rng = np.random.default_rng(1)
    for n in (2, 3, 10, 40, 90):
        for kinds in (1, 2, 5):
            half = rng.integers(0, kinds, n)
            symbols = np.concatenate([half, [kinds], half, [kinds + 1]])
            a, b = (x.ravel() for x in np.meshgrid(np.arange(len(symbols)), np.arange(len(symbols))))
            a, b = a[a != b], b[a != b]
            for i, j, length in zip(a, b, Grammar(symbols).common_extension(a, b), strict=True):
                differ = np.flatnonzero(symbols[i:][: len(symbols) - max(i, j)] != symbols[j:][: len(symbols) - max(i, j)])
                assert length == (differ[0] if len(differ) else len(symbols) - max(i, j))


def test_empty_table(no_docs):
    assert find_periodic_runs(no_docs).collect() == []
