import re
from collections import defaultdict

import numpy as np
import pytest
from rollkeep.llm.line_dedup import PerfectHash, drop_shared_lines


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line))


@pytest.mark.parametrize("shard_lines", [1_000_000, 3])
def test_lines_equal_a_plain_pass(docs, rows, shard_lines):
    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    got = {r.doc_id: r for r in drop_shared_lines(docs, shard_lines=shard_lines).collect()}
    assert len(got) == len(rows)
    n_dropped = 0
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or doc_id == max(holders[key(x)])]
        r = got[doc_id]
        assert (r.lines.n_lines, r.lines.n_dropped, r.lines.kept) == (len(lines), len(lines) - len(kept), "\n".join(kept))
        assert r.text == (None if text is None else "\n".join(kept))
        n_dropped += r.lines.n_dropped
    assert n_dropped > 20


def test_perfect_hash_gives_every_key_its_own_index():
    rng = np.random.default_rng(1)
    hashes = rng.integers(-(2**63), 2**63, 50_000)
    hashes[1] = hashes[0]  # two lines with one hash differ in their fingerprints
    prints = rng.integers(-(2**31), 2**31, 50_000).astype(np.int32)
    found = PerfectHash.build(hashes, prints)
    assert sorted(found.index(hashes, prints)) == list(range(50_000))
    assert PerfectHash.build(hashes[:0], prints[:0]).index(hashes[:3], prints[:3]).tolist() == [-1, -1, -1]


def test_empty_table(no_docs):
    assert drop_shared_lines(no_docs).collect() == []


def test_null_ids_and_repeated_rows(spark):
    line = "a line that is long enough to count"
    rows = [(None, line), (None, line), (None, line), (3, f"{line}\n{line} two"), (3, f"{line}\n{line} two")]
    got = drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in got) == ["", "", "", f"{line}\n{line} two", f"{line}\n{line} two"]


def test_columns_of_the_caller_stay(spark):
    line = "a line that is long enough to count"
    docs = spark.createDataFrame(
        [(i, i, line, "t", "l", "h") for i in range(4)], "row_id long, doc_id long, text string, row_text string, lost string, hash string")
    got = drop_shared_lines(docs)
    assert got.columns == [*docs.columns, "lines"]
    assert {r[:6] for r in got.collect()} == {(i, i, line if i == 3 else "", "t", "l", "h") for i in range(4)}


def test_line_of_most_documents_is_dealt_over_tasks(spark):
    line = "a line that nearly every document has"
    docs = spark.range(5000).selectExpr("id AS doc_id", f"concat('{line}', '\n', 'own line of document number ', id) AS text")
    got = drop_shared_lines(docs).groupBy("lines.n_dropped").count().collect()
    assert {tuple(r) for r in got} == {(1, 4999), (0, 1)}
