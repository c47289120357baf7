"""The main text of web pages, without boilerplate.

Markup tells menus, forms, comments and the like, and what lies outside a page's
article.  What is left is compared with the host's other pages: a suffix array
over their words finds the runs that most of them share, and blocks that such
runs cover are dropped.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


TAG = re.compile(r"""<!--.*?(?:-->|\Z)
    |<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<more>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    |</?[a-zA-Z!?][^>]*+(?:>|\Z)""", re.S | re.X)
# Elements whose text isn't markup; they end only at their own end tag.
RAW = {"script", "style", "textarea", "title", "iframe", "noscript", "template", "xmp"}
DROPPED = {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "svg", "object",
           "canvas", "audio", "video"}
MAIN = {"article", "main"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div",
          "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
          "header", "hr", "html", "li", "main", "menu", "nav", "ol", "option", "p", "pre", "section", "summary",
          "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements whose end tag may be left out, and the tags that end them as well.
CELLS = {"td", "th", "tr", "tbody", "tfoot", "thead"}
ENDED = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "td": CELLS, "th": CELLS,
         "tr": CELLS - {"td", "th"}, **dict.fromkeys(("tbody", "tfoot", "thead"), {"tbody", "tfoot", "thead"})}
# Elements with items of their own, whose tags don't end an item around them.
LISTS = {"ul", "ol", "menu", "dl", "table"}
PAIRED = (BLOCKS | DROPPED) - ENDED.keys() - VOID
ATTRIBUTE = re.compile(r"""([^\s=/"'>]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s"'>]++))?+""")
# Names in class, id or role that mark boilerplate, alone or with words that say
# nothing of a topic: "share-buttons" is boilerplate, "search-methods" isn't.
NAMED = set("""ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo promoted related replies search share sharing sidebar social sponsor
    sponsored subscribe widget""".split())
NEUTRAL = set("""area articles bar block bottom box button buttons container content form global header icons info inner
    item items law left links list main outer overlay page panel policy post posts primary right secondary section signup site
    slot text title top unit wrap wrapper""".split())
# Inside an article, ids of other elements are targets of links to its parts.
BOXES = {"div", "ul", "ol"}
# Readers' comments aren't repeated; these words mark any of these elements.
COMMENTS = {"comment", "comments"}
COMMENT_BOXES = BOXES | {"article", "section", "li", "details"}

# Words of a run, and pages of a host that are compared with each other: hosts
# with more text are cut into parts of about this size.
RUN = 8
PART_BYTES = 16 << 20


def _is_boilerplate(name: str, more: str, inside: bool) -> bool:
    """Whether an element's class, id or role marks it as boilerplate."""
    named = NAMED if inside else NAMED | {"header"}
    for key, value in ATTRIBUTE.findall(more):
        key = key.lower()
        if key in ("class", "role") or key == "id" and not (inside and name not in BOXES):
            for label in value.strip("\"'").lower().split():
                parts = {w.rstrip("0123456789") for w in re.split("[-_]+", label)} - {""}
                if parts & named and parts <= named | NEUTRAL or parts & COMMENTS and name in COMMENT_BOXES:
                    return True
    return False


def blocks_of(page: str | None) -> tuple[list[str], bool]:
    """The page's text blocks in order, and whether an article or main element
    told them from the rest."""
    page = page or ""
    blocks: list[tuple[str, bool]] = []
    text: list[str] = []
    inside: list[str] = []
    skipped, at, articles = "", 0, 0
    opened: Counter = Counter()  # elements around the current one
    within: Counter = Counter()  # elements inside the skipped one, itself included

    def close() -> None:
        block = " ".join("".join(text).split())
        if block:
            blocks.append((block, bool(inside)))
        text.clear()

    while True:
        tag = TAG.search(page, at)
        if not skipped:
            text.append(html.unescape(page[at:tag.start() if tag else len(page)]))
        if not tag:
            break
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        ends, more = bool(tag["end"]), tag["more"]
        if name in RAW and not ends:
            close_tag = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
            at = close_tag.end() if close_tag else len(page)
            continue
        if skipped:
            in_table = within["table"] or skipped in CELLS
            if name in ENDED.get(skipped, ()) and not any(within[x] for x in LISTS):
                skipped = ""
            elif name not in PAIRED:
                continue
            elif not ends:
                within[name] += 1
                continue
            elif within[name]:
                within[name] -= 1
                if name == skipped and not within[name]:
                    skipped = ""
                continue
            elif opened[name] and (name == "table" or not in_table):
                skipped = ""  # an element around the skipped one ends, and it with it
            else:
                continue
        if name in BLOCKS:
            close()
        elif name == "br":
            text.append(" ")
        if ends:
            opened[name] -= opened[name] > 0
            if name in inside:
                del inside[len(inside) - 1 - inside[::-1].index(name):]
            continue
        # A page's own article is never dropped, whatever its names are.
        own = name in ("html", "body", "main") or name == "article" and not articles
        articles += name == "article"
        drop = name in DROPPED or not inside and name == "header" or bool(more) and not own and _is_boilerplate(
            name, more, bool(inside))
        if drop and name not in VOID:
            skipped, within = name, Counter({name: 1} if name in PAIRED else {})
            continue
        if name in PAIRED:
            opened[name] += 1
        if name in MAIN:
            inside.append(name)
    close()
    main = [b for b, is_inside in blocks if is_inside]
    return (main, True) if main else ([b for b, _ in blocks], False)


def common_words(pages: list[list[str]]) -> list[np.ndarray]:
    """Which words of each page lie in a run of RUN words that more than half of
    the pages have, and at least three."""
    numbers: dict[str, int] = {}
    streams = [[numbers.setdefault(w, len(numbers)) for w in page] for page in pages]
    sizes = np.array([len(x) for x in streams])
    # Between pages stands a number that is found nowhere else.
    text = np.concatenate([np.array([*x, len(numbers) + k], np.int64) for k, x in enumerate(streams)])
    page = np.repeat(np.arange(len(pages)), sizes + 1)
    # Sort all suffixes by their first word, then two, four and RUN words.
    rank, width = text, 1
    while width < RUN:
        after = np.append(rank[width:], np.zeros(min(width, len(rank)), np.int64))
        rank = np.unique(rank * (rank.max() + 2) + after + 1, return_inverse=True)[1]
        width *= 2
    suffixes = np.argsort(rank, kind="stable")
    # Suffixes that begin alike are neighbours, in the order of their pages.
    group, of_page = rank[suffixes], page[suffixes]
    another = np.append(True, (np.diff(group) > 0) | (np.diff(of_page) > 0))
    common = np.bincount(group, another)[rank] > max(2, len(pages) / 2)
    covered = np.cumsum(common) - np.append(np.zeros(RUN), np.cumsum(common))[:len(text)] > 0
    return [c[:-1] for c in np.split(covered, np.cumsum(sizes + 1)[:-1])]


def _without_common(blocks: list[str], covered: np.ndarray, marked: bool) -> str:
    """The blocks that common runs don't wholly cover.  All are kept if none is
    left, as on copies of a page.  Where an element has marked the article, they
    are also kept if half of it would go: then its text is what is copied."""
    ends = np.cumsum([len(b.split()) for b in blocks])
    kept = [b for b, part in zip(blocks, np.split(covered, ends[:-1])) if not part.all()]
    if not kept or marked and 2 * sum(map(len, kept)) < sum(map(len, blocks)):
        kept = blocks
    return "\n\n".join(kept)


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of each row of ``pages``, which has
    ``page_id``, ``url`` and ``html``.  Blocks are joined by an empty line; a
    page without text, or a null html, gives an empty text.  Pages without a url
    are compared with each other."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@]*@)?([^/:?#]*)", 1))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html",
                        host.alias("host"))
    large = rows.groupBy("host").agg(F.ceil(F.sum(F.octet_length("html")) / PART_BYTES).alias("parts")).where("parts > 1")
    # Broadcast, so that pages aren't shuffled for this: there is less than one
    # such host for each PART_BYTES of html.
    dealt = rows.join(F.broadcast(large), "host", "left").withColumn(
        "part", F.pmod(F.xxhash64("page_id"), F.coalesce("parts", F.lit(1)))).drop("parts")
    found = "page_id long, url string, host string, part long, marked boolean, blocks array<string>"

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks, marked = zip(*(blocks_of(page.as_py()) for page in batch["html"])) if len(batch) else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("page_id", "url", "host", "part")), pa.array(marked, pa.bool_()),
                 pa.array(blocks, pa.list_(pa.string()))], names=["page_id", "url", "host", "part", "marked", "blocks"])

    def unique(table: pa.Table) -> pa.Table:
        blocks = table["blocks"].to_pylist()
        covered = common_words([" ".join(b).split() for b in blocks])
        texts = [_without_common(*row) if row[0] else "" for row in zip(blocks, covered, table["marked"].to_pylist())]
        return pa.table({"page_id": table["page_id"], "url": table["url"], "text": pa.array(texts, pa.string())})

    return dealt.mapInArrow(extract, found).groupBy("host", "part").applyInArrow(unique, "page_id long, url string, text string")
