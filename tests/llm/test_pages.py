"""Main text, archives and URL filters of web pages; the pages are made up for the tests."""

from __future__ import annotations

import hashlib
import tempfile

import pytest

from payfold.llm import urls, warc
from payfold.llm.main_text import extract, main_text

SCHEMA = "page_id bigint, url string, html string, text string, host string"


def page_table(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(2)


@pytest.mark.parametrize("html, text", [
    ("""<html><head><title>T</title><script>var a = "</p><p>no";</script></head><body>
        <header><p>Site name</p></header><nav><ul><li><a href="/">Home</a></ul></nav>
        <div class="cookie-notice">We use cookies</div>
        <article><header><h1>A  &lt;title&gt;</h1></header><p>One<br>two&nbsp;three &amp;amp; <b>bold</b>ly
        <div class="ad"><div>Buy</div>now</div><p>End.<form><input value="a>b">Send</form></article>
        <aside>More</aside><section id="comments"><article><p>First!</p></article></section>
        <footer>&copy; Us</footer></body></html>""", "A <title>\nOne two three &amp; boldly\nEnd."),
    ("<p>Short page", "Short page"),
    ("<div class='menu'><a>x</a></div><div>" + "Long text. " * 20 + "</div><p>Last one.</p>",
     ("Long text. " * 20).strip() + "\nLast one."),
    ("<!-- a <p>b</p> --><main>1 < 2 <!-- open", "1 < 2"),
    ("<script>never closed <p>a</p>", ""), ("", ""), (None, ""), ("<" * 5000, "<" * 5000)])
def test_main_text(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("html, text", [
    ('<article class="has-sidebar"><h2 class="section-header">Head</h2><p>Text</article>', "Head\nText"),
    ('<article><p class="notice">Note<p>One</p><p>Two</p></article>', "One\nTwo"),
    ('<article><ul><li class="ad">Buy<ul><li>now</ul><li>One</ul><ul><li class="ad">Buy</ul><p>Two</article>', "One\nTwo"),
    ('<form><div class="banner"><main>a <b>b</b> c</main></div></form>', "a b c"),
    ('<div class="sidebar"><article>The only one</article></div>', "The only one")])
def test_elements_around_articles_and_without_end_tags(html, text):
    assert main_text(html) == text


LONG = ("Long text. " * 20).strip()


@pytest.mark.parametrize("name", ["ad-slot", "ad-container", "comment-list", "user-comments", "cookie-bar", "site-footer"])
def test_parts_with_telling_names_fall_out(name):
    assert main_text(f"<article><p>{LONG}</p><div class='{name}'><p>{LONG}</p></div><p>End.</article>") == f"{LONG}\nEnd."


@pytest.mark.parametrize("html, text", [
    (f"<article><section class='search'><p>{LONG}</section></article>", LONG),
    (f"<div id='related'><div class='sidebar'>{LONG}</div><div class='menu'>Home</div></div>", LONG),
    (f"<div class='comments'>{LONG}</div>", "")])
def test_names_do_not_hide_a_page_s_only_text(html, text):
    assert main_text(html) == text




@pytest.mark.parametrize("html, text", [
    (f"<div>Home</div><div>News</div><div><h1>Title</h1><p>{LONG}<p>Short<p>{LONG}<p>The end</div><div>Imprint</div>",
     f"Title\n{LONG}\nShort\n{LONG}\nThe end"),
    (f"<table><tr><td>Home<br>News<td>{LONG}<p>So it ends<td>Weather<p>12 degrees</table>", f"{LONG}\nSo it ends"),
    (f"<div>{'<a href=x>A link of many words</a> ' * 9}</div><div><h1>Title</h1></div><div>{LONG}</div><div>End.</div>",
     f"Title\n{LONG}\nEnd."),
    (f"<article><div><ul><li>Share<li>Print</ul></div><h1>Title</h1><p>{LONG}<ul><li>a<li>b</ul></article>",
     f"Title\n{LONG}\na\nb")])
def test_short_lines_beside_the_text_fall_out(html, text):
    assert main_text(html) == text


def test_extraction_keeps_every_page(spark):
    pages = page_table(spark, [(1, "u", "<article><p>é\n a"), (2, None, None), (2, None, None)])
    assert sorted(map(tuple, extract(pages).collect()), key=str) == [(1, "u", "é a", 3), (2, None, "", 0), (2, None, "", 0)]
    assert extract(pages.limit(0)).count() == 0


def test_archives_hold_every_page(spark, monkeypatch):
    same, short = "<p>same é</p>" * 200, "<p>short</p>"
    pages = {1: same, 2: same, 3: short, 4: short, 5: None, 6: same + " ", 7: same}
    folder = tempfile.mkdtemp(prefix="payfold-test-")
    table = page_table(spark, [(i, f"http://h/{i}\r\nX: y" if i % 2 else None, h) for i, h in pages.items()])
    index = warc.write_archive(table, folder)
    found = {r.page_id: r for r in warc.read_archive(spark, index).collect()}
    for i, html in pages.items():
        payload = (html or "").encode()
        revisit = i in (1, 2)
        assert (found[i].payload_bytes, found[i].payload_digest, found[i].record_type, found[i].refers_to) == (
            len(payload), hashlib.sha1(payload).hexdigest(), *(("revisit", 7) if revisit else ("response", None)))
        assert found[i].payload == (b"" if revisit else payload)
    for r in index.collect():
        fields, payload = warc.read_record(r.bundle, r.frame, r.start, r.length)
        assert fields["WARC-Record-ID"] == f"<urn:page:{r.page_id}>" and payload == found[r.page_id].payload
    none = warc.write_archive(table.limit(0), folder)
    assert warc.read_archive(spark, none).count() == 0


@pytest.mark.parametrize("part, damaged", [
    (b"a page", b"a pale"), (b"Content-Length: 65", b"Content-Length: 64"), (b"X-Payload-Length: 6", b"X-Payload-Length: 7")])
def test_damaged_payloads_are_found(part, damaged):
    record = warc.page_record(1, None, b"a page", hashlib.sha1(b"a page").hexdigest())
    assert [payload for _, payload in warc.parse_records(record)] == [b"a page"] and part in record
    with pytest.raises(ValueError, match="damaged"):
        list(warc.parse_records(record.replace(part, damaged)))  # deliberately damaged for the test


def test_frames_are_split_and_found(monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 1000)
    bundle = warc.BundleWriter(tempfile.mkdtemp(prefix="payfold-test-"))
    payloads = [bytes([65 + i]) * (300 * i) for i in range(8)]
    places = [bundle.add(warc.page_record(i, None, p, hashlib.sha1(p).hexdigest())) for i, p in enumerate(payloads)]
    bundle.close()
    assert places[-1][1] >= 5
    assert [warc.read_record(*p)[1] for p in places] == payloads


def test_url_parts_and_rules(spark):
    rows = [(1, "HTTP://A.Net/x?y#z"), (2, "http://b.example.net/en/1"), (3, "http://example.net/de/"),
            (4, "nothing"), (5, None), (6, "https://notnet/a"), (7, "http://c.org?u=/fr/"), (8, "x://d.org/fr/a//b")]
    pages = page_table(spark, [(i, u, None) for i, u in rows])
    labelled = spark.createDataFrame([], "url string, good int")
    found = {r.page_id: tuple(r)[1:] for r in urls.judge_urls(
        pages, labelled, allow=["example.net/en/", "org/fr/"], block=["net/"]).collect()}
    assert found == {
        1: ("a.net", "/x", "net/", "block"), 2: ("b.example.net", "/en/1", "example.net/en/", "allow"),
        3: ("example.net", "/de/", "net/", "block"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
        6: ("notnet", "/a", None, "allow"), 7: ("c.org", "", None, "allow"), 8: ("d.org", "/fr/a//b", "org/fr/", "allow")}


def test_bad_branches_are_rejected(spark):
    good = [(f"http://h.org/news/{i}", 1) for i in range(60)] + [(f"http://h.org/spam/{i}", 0) for i in range(60)]
    good += [("http://few.org/a/1", 0), (None, 0), ("http://h.org/news/1", None)]
    good += [(f"http://other.org/{i}", 1) for i in range(200)]
    labelled = spark.createDataFrame(good, "url string, good int")
    addresses = ["http://h.org/news/999", "http://h.org/spam/999/deep/er", "http://h.org/other", "http://few.org/a/2"]
    pages = page_table(spark, [(i, u, None) for i, u in enumerate(addresses)])
    verdicts = {r.page_id: r.verdict for r in urls.judge_urls(pages, labelled, [], []).collect()}
    assert verdicts == {0: "allow", 1: "block", 2: "allow", 3: "allow"}


def test_branches_differ_at_any_depth(spark):
    start = "http://h.org/a/b/c/d/e/f/g/h"
    rows = [(f"{start}/{part}/{i}", good) for part, good in (("news", 1), ("spam", 0)) for i in range(60)]
    pages = page_table(spark, [(1, f"{start}/news/999", None), (2, f"{start}/spam/999", None)])
    found = urls.judge_urls(pages, spark.createDataFrame(rows, "url string, good int"), [], []).collect()
    assert {r.page_id: r.verdict for r in found} == {1: "allow", 2: "block"}
