"""The main text of web pages: the best-scoring contiguous region.

A page is a sequence of words and tags. Tags cost a little; words gain or
cost by the elements around them. The weights come from pages that mark their
article themselves: they tell how often words inside each kind of element, and
each kind of tag, belong to the article. One linear scan finds the contiguous
region with the highest sum, which is the article even on pages that don't
mark it. Elements inside that region whose words score below zero, such as an
advert between two paragraphs, are left out.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollkeep.llm.batches import text_slices

# Comments, elements whose content is no markup, then single tags (quoted values may hold ">").
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|template|iframe|svg|select)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?/][^>]*>", re.I | re.S)
NAMES = re.compile(r"""(?:\b(?:class|id|role))\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements that run within a line of text; all others start a block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
             "span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements, and words in class, id or role, that mark text beside the article.
BESIDE = set("aside button dialog footer form header nav".split())
BESIDE_NAMES = set("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies footer header "
                   "menu nav navbar navigation newsletter notice popup promo related share sharing sidebar social "
                   "sponsored subscribe widget".split())
ARTICLE = {"article", "main"}


@dataclass
class Weights:
    """Learned log odds of belonging to the article: of words by enclosing element, and of tags."""

    words: dict[str, float] = field(default_factory=dict)
    tags: dict[str, float] = field(default_factory=dict)

    def word(self, marks: frozenset[str]) -> float:
        """The lowest weight of the elements around a word; kinds never seen don't count."""
        return max(-3.0, min((self.words[m] for m in marks if m in self.words), default=1.0))

    def tag(self, name: str) -> float:
        return -0.05 + max(-0.3, min(0.0, self.tags.get(name, 0.0)))


def element_marks(name: str, attributes: str) -> frozenset[str]:
    """What an element is known by: its name, its class, id and role words, and whether it stands beside the article."""
    words = {w.lower() for m in NAMES.finditer(attributes) for v in m.groups() if v for w in v.split()}
    parts = {p for w in words for p in re.split(r"[-_]+", w)}
    beside = name in BESIDE or parts & BESIDE_NAMES
    return frozenset({name, *(f".{w}" for w in words), *(["beside"] if beside else [])})


def page_tokens(page: str):
    """Yield (tag name, None, None) for tags and ("", text, marks) for text, in page order.

    Elements left open are closed with the element around them, and a new
    block closes an open paragraph.
    """
    stack: list[tuple[str, frozenset[str]]] = [("", frozenset())]
    at = 0
    for m in TOKEN.finditer(page):
        if m.start() > at:
            yield "", page[at : m.start()], stack[-1][1]
        at = m.end()
        if not m[3]:
            continue
        name = m[3].lower()
        if m[2]:
            open_at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), None)
            if open_at:
                del stack[open_at:]
        elif name not in EMPTY:
            if name not in INLINE:
                paragraph = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] not in INLINE), 0)
                if stack[paragraph][0] == "p":
                    del stack[paragraph:]
            stack.append((name, stack[-1][1] | element_marks(name, m[4])))
        yield name, None, None
    if at < len(page):
        yield "", page[at:], stack[-1][1]


def count_labels(page: str, counts: Counter) -> None:
    """Add a marked page's words and tags to ``counts`` as (kind, mark, inside the article)."""
    inside = False
    for name, text, marks in page_tokens(page):
        if text is None:
            counts["tag", name, inside] += 1
        elif n := len(text.split()):
            inside = bool(marks & ARTICLE) and "beside" not in marks
            # A paragraph in a footer says something about footers, not about paragraphs.
            for mark in () if "beside" in marks else marks:
                counts["word", mark, inside] += n


def learn(pages: DataFrame, most_pages: int = 2000) -> Weights:
    """Weights from up to ``most_pages`` pages that mark their article, picked by a hash of the page."""
    marked = pages.where(F.regexp_like("html", F.lit(r"(?i)<(article|main)\b")))

    def label(texts: pa.Array) -> pa.Array:
        out = []
        for part in text_slices(texts):
            for page in part:
                counts: Counter = Counter()
                count_labels(page.decode(), counts)
                out.append([{"kind": k, "mark": m, "inside": i, "n": n} for (k, m, i), n in counts.items()])
        return pa.array(out, pa.list_(pa.struct(
            [("kind", pa.string()), ("mark", pa.string()), ("inside", pa.bool_()), ("n", pa.int64())])))

    sample = marked.select("html", F.xxhash64("html").alias("draw")).orderBy("draw").limit(most_pages)
    seen = F.arrow_udf(label, "array<struct<kind:string,mark:string,inside:boolean,n:bigint>>")("html")
    counted = (
        sample.select(F.explode(seen).alias("c")).groupBy("c.kind", "c.mark")
        .agg(F.sum(F.when(F.col("c.inside"), F.col("c.n")).otherwise(0)).alias("inside"),
             F.sum(F.when(~F.col("c.inside"), F.col("c.n")).otherwise(0)).alias("outside"))
        # Names that few words carry, such as ids of a single page, say nothing about others.
        .where("inside + outside >= 20").orderBy(F.desc(F.expr("inside + outside")), "mark").limit(20_000))
    found = Weights(words={"beside": -3.0})
    for r in counted.collect():
        odds = math.log((r.inside + 1) / (r.outside + 1))
        if r.kind == "tag":
            found.tags[r.mark] = odds
        elif r.mark != "beside":
            found.words[r.mark] = odds
    return found


def best_region(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous run with the highest sum above zero; (0, 0) if there is none."""
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, found = total, (start, i + 1)
    return found


def main_text(page: str, weights: Weights) -> str:
    """The blocks of the page's best region, joined by line breaks."""
    tokens, scores, known = [], [], {}
    for name, text, marks in page_tokens(page):
        if text is None:
            scores.append(weights.tag(name))
        else:
            if marks not in known:
                known[marks] = weights.word(marks)
            # A long advert inside the article must not cut off a short last paragraph, so it costs no more than a short one.
            n_words = len(text.split())
            scores.append(known[marks] * (n_words if known[marks] > 0 else min(n_words, 1)))
        tokens.append((name, text))
    start, end = best_region(scores)
    blocks, block = [], []
    for (name, text), score in zip(tokens[start:end], scores[start:end], strict=True):
        if text is not None:
            if score >= 0:
                block.append(text)
        elif name == "br":
            block.append(" ")
        elif name not in INLINE:
            blocks.append("".join(block))
            block = []
    blocks.append("".join(block))
    cleaned = (" ".join(html.unescape(b).split()) for b in blocks)
    return "\n".join(b for b in cleaned if b)


def extracted(page: Column, weights: Weights) -> Column:
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.decode(), weights) for part in text_slices(pages) for p in part], pa.string())

    return F.arrow_udf(extract, "string")(page)


def extract_main_text(pages: DataFrame, weights: Weights | None = None) -> DataFrame:
    """One row per row of ``pages``: page_id, url, text and n_chars.

    A null or empty page, or one without any text worth keeping, gives an
    empty text.
    """
    weights = weights or learn(pages)
    return pages.select("page_id", "url", extracted(F.col("html"), weights).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("bigint"))
