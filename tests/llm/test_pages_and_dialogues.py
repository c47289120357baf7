"""Page extraction, archives and dialogues over small invented rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from tillstar.llm.page_text import RUN, blocks_of, common_words, page_texts
from tillstar.llm.perspectives import perspectives
from tillstar.llm.warc import ARCHIVE_BYTES, archives, read_archives, records_of, write_archives
from tillstar.session import fresh_dir

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body>
<nav><a href="/">Home</a></nav><div class="cookie-notice">We use <b>cookies</b></div>
<article><header><h1>A &amp; B</h1></header><p>One<br>two&nbsp;three <b>four<p>Next   line
<div id="comments"><p>First!</p><div>nested</div></div><form><input></form></article>
<aside>More</aside><footer>&copy; us</footer></body></html>"""


def test_article_text_is_kept_and_the_rest_dropped():
    assert blocks_of(PAGE) == (["A & B", "One two three four", "Next line"], True)
    assert blocks_of("<article><p>cut off <b>he") == (["cut off he"], True)
    assert blocks_of(None) == blocks_of("<style>p{}") == ([], False)
    assert blocks_of("1 < 2 and <!-- open") == (["1 < 2 and"], False)


def test_names_of_topics_are_no_boilerplate():
    page = """<div class="sidebar">Left</div><article class="post category-social tag-search"><h2 id="related-work">Work</h2>
        <section id="search-methods"><p>Methods</p></section><h3 id="comments">On comments</h3>
        <div class="wide share-buttons">Share</div><div data-id="ad" title="class=ad">Kept</div></article>"""
    assert blocks_of(page) == (["Work", "Methods", "On comments", "Kept"], True)


def test_comments_and_notices_are_dropped():
    page = """<div class="cookie-law-info">We use cookies</div><article class="comment-worthy"><p>Text</p>
        <section class="user-comments"><p>Great!</p></section></article><article class="comment"><p>Indeed</p></article>
        <article><p>More</p></article>"""
    assert blocks_of(page) == (["Text", "More"], True)


def test_skipped_elements_end_without_their_end_tag():
    for page in ("<ul><li>a<li class=ad>x<ul><li>y</ul>z<li>b</ul>c", "<ul><li>a<li>b<li class=ad>x<ol><li>y</li></ol></ul>c",
                 "<table><tr><td>a<td class=ad>x<table><tr><td>y</table><td>b</table>c",
                 "<table><tr><td>a<td class=ad>x<tr><td>b<tr class=ad><td>y</table>c",
                 "<dl><dt>a<dd class=ad>x<dt>b<dd class=ad>y</dl>c", "a<p>b<p class=ad>x<div>c</div>",
                 "<section>a<p>b</p><div class=ad><div>x</div>y</section>c"):
        assert blocks_of(f"<article>{page}</article>after") == (["a", "b", "c"], True), page


def test_repeated_text_of_a_host_is_dropped(spark):
    menu = "<div>Home of the finest invented gardening advice on this whole site</div>"
    pages = [(i, f"https://a.example/{i}", f"{menu}<div>{'unique words of page number ' + str(i) * 9}</div>") for i in range(4)]
    pages += [(10, "https://b.example/", menu), (11, None, None), (12, "x", ""), (13, "https://c.example", PAGE)]
    found = {r.page_id: r.text for r in page_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {**{i: "unique words of page number " + str(i) * 9 for i in range(4)},
                     10: "Home of the finest invented gardening advice on this whole site", 11: "", 12: "",
                     13: "A & B\n\nOne two three four\n\nNext line"}


def test_common_runs_equal_a_plain_search():
    r = random.Random(6)
    shared = [r.choices("abcdefgh", k=k) for k in (9, 12, 7)]
    for n in (1, 2, 3, 8):
        pages = [[w for k in range(4) for w in (r.choice(shared) if r.random() < 0.7 else r.choices("xyzabc", k=5))] for _ in range(n)] + [[]]
        runs = Counter(run for p in pages for run in {tuple(p[k:k + RUN]) for k in range(len(p) - RUN + 1)})
        for page, found in zip(pages, common_words(pages)):
            starts = [k for k in range(len(page) - RUN + 1) if runs[tuple(page[k:k + RUN])] > max(2, len(pages) / 2)]
            assert found.tolist() == [any(k <= at < k + RUN for k in starts) for at in range(len(page))]


def test_unmarked_boilerplate_inside_articles_is_dropped(spark):
    """Most pages of the host share a notice; some copy a whole article."""
    def prose(seed):
        return " ".join(random.Random(seed).choices(["garden", "rose", "soil", "water", "sun", "leaf", "seed", "root"], k=30))

    notice = "Support our work and read the next issue of this invented paper"
    articles = [prose(i) for i in range(6)] + [prose(100)] * 8
    pages = [(i, "https://a.example/x", f"<article><p>{text}</p><p>{notice}</p><p>Page {i}</p></article>") for i, text in enumerate(articles)]
    found = {r.page_id: r.text for r in page_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for i, text in enumerate(articles[:6]):
        assert found[i] == f"{text}\n\nPage {i}"
    assert all(found[i].startswith(articles[i]) for i in range(6, 14))
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert page_texts(none).count() == 0


@pytest.mark.parametrize("archive_bytes,files", [(ARCHIVE_BYTES, 1), (2000, 5)])
def test_archives_give_back_all_payloads(spark, archive_bytes, files):
    long, other = "<p>é" + "x" * 200, "y" * 5000
    pages = [(5, "u", long), (3, None, long), (9, "a b\nc", long), (1, "u", "short"), (2, "u", "short"), (4, "u", None), (6, "u", ""),
             *((100 + i, "u", other + str(i)) for i in range(50))]
    path = fresh_dir(spark, "test-archives")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path, archive_bytes)
    assert spark.read.format("binaryFile").load(path).where("length > 0").count() >= files
    found = {r.page_id: r for r in read_archives(spark, path).collect()}
    assert len(found) == len(pages)
    for i, _, html in pages:
        payload, r = (html or "").encode(), found[i]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        revisit = html == long and i != 3
        assert (r.record_type, r.refers_to) == (("revisit", 3) if revisit else ("response", None))
        assert r.payload == (None if revisit else payload)


def test_records_of_any_length_are_read_and_a_cut_one_is_noticed():
    # Digests as invented text that hardly compresses.
    records = ["".join(hashlib.sha256(f"{n} {k}".encode()).hexdigest() for k in range(n)).encode()
               for n in (1, 0, 50, 127, 128, 2000, 3)]
    content, = archives(iter(records))
    assert list(records_of(content)) == records
    several = list(archives(iter(records), 100))
    assert len(several) > 3 and [r for whole in several for r in records_of(whole)] == records
    with pytest.raises(ValueError, match="cut off"):
        list(records_of(content[:-1]))


def test_every_speaker_becomes_the_assistant_once(spark):
    # Made-up dialogue turns.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", None), (1, 3, "ann", "Bye"),
             (2, 0, "system", "alone"), (3, None, None, "?"), *((4, k, "ab"[k % 2], f"t{k}") for k in range(700))]
    rows = perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    dialogues = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.position):
        dialogues[r.conv_id, r.speaker].append(r)
    assert set(dialogues) == {(1, "ann"), (1, "bob"), (3, "unknown"), (4, "a"), (4, "b")}
    whole = {k: "".join(r.content for r in v) for k, v in dialogues.items()}
    assert whole[1, "bob"] == "<|system|>\nBe kind.\n<|user|>\nann: Hi\n<|assistant|>\n\n<|user|>\nann: Bye\n"
    for key, part in dialogues.items():
        assert [r.position for r in part] == list(range(1, len(part) + 1))
        learned = [whole[key][r.learn_from:r.learn_to] for r in part if r.learn_from is not None]
        assert learned == [r.content.removeprefix("<|assistant|>\n") for r in part if r.role == "assistant"]
