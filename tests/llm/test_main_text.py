from rollkeep.llm.main_text import best_region, extract_main_text

STORY = "<h1>A  made-up\n story</h1><p>First <b>bold</b> words &amp; more&nbsp;words here.<p>Second<br>line, with 1 &lt; 2.</p>"
TEXT = "A made-up story\nFirst bold words & more words here.\nSecond line, with 1 < 2."


def page(article, tag="article"):
    """An invented page with everything that stands beside an article."""
    return (
        "<!DOCTYPE html><html><head><title>Not this</title><style>p > b {}</style><script>var t = '</p>';</script></head><body>"
        "<header><p>Site name in the header</p></header><nav><ul><li><a href='/a>b'>One link</a></li><li><a>Other link</a></li></ul></nav>"
        f"<div class='ad top'>Buy these words now, they are good words.</div><{tag}>{article}</{tag}>"
        "<aside>Words at the side</aside><form>Name <input> <button>Send</button></form>"
        "<div id=comments><p>A reader's long comment about all of this, with many words in it.</p></div>"
        "<!-- <p>hidden</p> --><footer>&copy; the footer</footer></body></html>")


def test_article_without_what_surrounds_it(spark):
    inner = STORY + '<div class="advert">Advert between paragraphs</div><p>Last.</p>'
    pages = [page(STORY)] * 5 + [page(inner), page(STORY, "div"), page(STORY)[:-60], None, "", "<p></p>", "<nav>only a menu</nav>", "a < b", page("x " * 50_000)]
    table = spark.createDataFrame([(i, f"u{i}", p, 3) for i, p in enumerate(pages)], "page_id long, url string, html string, text int")
    got = {r.page_id: r for r in extract_main_text(table.repartition(2)).collect()}
    want = [TEXT] * 5 + [TEXT + "\nLast.", TEXT, TEXT, "", "", "", "", "a < b", "x " * 49_999 + "x"]
    assert [got[i].text for i in range(len(pages))] == want
    assert all(r.n_chars == len(r.text) and r.url == f"u{i}" for i, r in got.items())


def test_best_region():
    assert best_region([-1, 2, -1, 3, -5, 3]) == (1, 4)
    assert best_region([-1, -2]) == best_region([]) == (0, 0)


def test_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
