import re

from rollkeep.llm.contamination import find_contamination
from samples import made_texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items):
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        own = words_of(item)
        n = min(13, len(own))
        for k in range(len(own) - n + 1) if own else ():
            for i in range(len(words) - n + 1):
                if words[i : i + n] == own[k : k + n]:
                    hit |= set(range(i, i + n))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def test_hits_equal_a_brute_force_search(spark, docs, rows):
    texts = [t for _, t, *_ in rows if t]
    items = [(1, texts[30]), (2, texts[45]), (3, "river stone"), (4, "élan"), (5, None), (6, ""), (10, texts[30]), (7, "not in any text at all"),
             (8, " ".join(words_of(texts[50])[3:22])), (9, "the of and river stone old"), (None, "seven paths under"), *enumerate(made_texts(5, seed=9), 20)]
    got = {r.doc_id: r for r in find_contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        n, hit, found = brute_force(text, [x for x in items if x[0] is not None])
        r = got[doc_id]
        assert (r.n_words, r["items"]) == (n, found), repr(text)
        assert r.n_hit >= hit
        assert r.contaminated == (r.n_hit > 0 and 20 * r.n_hit >= n)
        assert r.n_hit == brute_force(text, items)[1]


def test_empty_tables(spark, docs, no_docs, rows):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    got = find_contamination(docs, benchmark).collect()
    assert len(got) == len(rows) and not any(r.n_hit or r.contaminated or r["items"] for r in got)
    assert find_contamination(no_docs, benchmark).collect() == []
