import re
from collections import Counter

from rollkeep.llm.host_quality import judge_by_host

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_measures_equal_a_plain_count(docs, rows):
    got = {r.doc_id: r for r in judge_by_host(docs, most_failed=1.0).collect()}
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        r, want = got[doc_id], measured(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, repr(text)
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (r.kept and r.base_failed)
    assert any(r.n_repeat_words for r in got.values()) and any(r.kept for r in got.values())


def test_bad_hosts_go_and_small_ones_get_the_benefit_of_the_doubt(spark):
    good = " ".join(f"word{i}" for i in range(40))
    rows = [(i, good, "good") for i in range(200)]
    rows += [(1000 + i, "short" if i % 10 else good, "bad") for i in range(200)]
    rows += [(2000 + 10 * h + i, good if i else "short", f"small{h}") for h in range(30) for i in range(2)]
    rows += [(3000, good, None)]
    got = {r.doc_id: r for r in judge_by_host(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(got[i].kept for i in range(200)) and got[3000].kept
    assert not any(got[1000 + i].kept for i in range(200))
    assert all(got[2000 + 10 * h + 1].kept for h in range(30))


def test_empty_table(no_docs):
    assert judge_by_host(no_docs).collect() == []
