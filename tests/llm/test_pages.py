"""Page text, page addresses and web archives on pages made up for the tests."""

from __future__ import annotations

import hashlib
import re
import time

import pytest

from pharmgraph.llm.html_text import extract_text, main_text
from pharmgraph.llm.url_filter import RULES, judge_urls
from pharmgraph.llm.warc import read_warc, write_warc

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
<header class="site"><h1>Site name</h1></header><nav><ul><li><a href="/">Home</a></ul></nav>
<div class="cookie-notice"><p>We use cookies, lots of them, really.</p></div>
<div id="wrap"><article><header><h1>A  title</h1></header>
<p>First, a paragraph with <a href="x">a link</a> &amp; more&nbsp;text.<script>var t="</p>";</script>
<p><b>Second,<br>broken</b> line<ul><li>one<li>two</ul><!-- <p>no</p> -->
<form><p>Sign up, now, please, thank you.</p></form>
<blockquote>Quoted &lt;p&gt; &eacute;</blockquote></article>
<aside><p>Side, side, side, side.</p></aside>
<div class="comments"><p>Reader says: this is long, very long, longer than the article, and so on.</p></div></div>
<footer>&copy; site</footer></body></html>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE).split("\n") == [
        "A title", "First, a paragraph with a link & more text.", "Second, broken line", "one", "two", "Quoted <p> é",
    ]


def test_page_without_semantic_elements():
    text = "<p>Some text, more of it, and more.</p>"
    menu = "<div>" + "<a href=/>Go, there</a> " * 9 + "</div>"
    assert main_text(f"<body>{menu}<div>{text}<div>{text}</div></div>{menu}</body>") == "\n".join(
        ["Some text, more of it, and more."] * 2
    )


@pytest.mark.parametrize(
    "opening",
    [
        "<article class='post no-sidebar'>", "<main class='has-sidebar'>", "<article class='comment-status-open'>",
        "<article class='comments'>", "<div class='layout-no-sidebar'>", "<div class='sidebar-right'>", "<span id=widget>",
    ],
)
def test_names_do_not_drop_the_article(opening):
    menu = "<div class='main-nav'><p>Home, news, sport</p></div><div class='ad-slot'>Buy, now</div>"
    page = f"<body>{menu}{opening}<p>Some text, more of it, and more, with a lot to read, day by day.</p>{menu}</body>"
    assert main_text(page) == "Some text, more of it, and more, with a lot to read, day by day."


ARTICLE = "<p>Some text, more of it, and more, with a lot to read, day by day.</p>"


@pytest.mark.parametrize(
    "page",
    [
        f"<html><head><title>T</title><meta charset=utf-8><body>{ARTICLE}</body>",
        f"<head><link rel=x><div>{ARTICLE}</div>",
        f"<body><form method=post action=/><div class=main-menu><p>Home, news</p></div><div>{ARTICLE}</div></form>",
        f"<body><form><main>{ARTICLE}</main></form>",
        f"<body><svg/><div>{ARTICLE}</div><svg viewBox='0 0 1 1' />",
        f"<body><article>{ARTICLE}<div class='user-comments'><p>I say, no.</p></div></article>",
        f"<body><article>{ARTICLE}</article><div class='page-footer-links'><p>About us, and more.</p></div>",
    ],
)
def test_unusual_pages_keep_just_their_article(page):
    assert main_text(page) == ARTICLE[3:-4]


def test_deeply_nested_elements_take_time_in_proportion():
    def seconds(depth):
        page = "<div>a, b" * depth
        start = time.process_time()
        assert main_text(page).count("a, b") == depth
        return time.process_time() - start

    assert seconds(8000) < 8 * seconds(2000) + 0.5


def test_long_comments_do_not_replace_the_article():
    comments = "<div><div class=comments><p>" + "I say, you say, they say. " * 20 + "</p></div></div>"
    assert main_text(f"<body><main><article><p>A short text.</p></article></main>{comments}</body>") == "A short text."


@pytest.mark.parametrize("html", [None, "", "   ", "<nav><a>x</a></nav>", "<p></p>", "<div", "<p title='", "</p></div>"])
def test_nothing_to_extract(html):
    assert main_text(html) == ""


def test_pages_keep_their_rows(spark):
    rows = [(1, None, PAGE, "x"), (2, "u", None, "y"), (2, "u", None, "y"), (None, "v", "plain", "z")]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert sorted((r.page_id or 0, r.url or "", len(r.text) > 0) for r in got) == [
        (0, "v", True), (1, "", True), (2, "u", False), (2, "u", False),
    ]


def _judged(url):
    host = path = ""
    if "://" in (url or ""):
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    host = host.lower()
    fits = [(len(h + p), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_urls_follow_rules_then_templates(spark):
    urls = [None, "", "no host", "http://", "HTTP://A.Example.ORG/es/1?x=/en/", "http://example.org/en/12", "x://org", "x://a.org/"]
    urls += ["http://com/de/1#a", "http://notcom/de/1", "http://b.com/fr/", "http://org.net?u=http://c.com/de/", "ftp://d.com//de/"]
    urls += [f"http://shop.net/{part}/{i}" for part in ("spam", "news") for i in range(40)]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    labels = [(i, int("/spam/" in (u or ""))) for i, u in enumerate(urls) if i % 2]
    got = {r.page_id: r for r in judge_urls(pages, spark.createDataFrame(labels, "page_id long, bad int")).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        host, path, rule, verdict = _judged(url)
        row = got[i]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == (verdict or ("block" if "/spam/" in (url or "") else "allow"))
    assert {r.template for r in got.values() if r.host == "shop.net"} == {"/spam/*", "/news/*"}
    unlabelled = judge_urls(pages, spark.createDataFrame([], "page_id long, bad int")).where("rule is null")
    assert {r.verdict for r in unlabelled.collect()} == {"allow"}


def test_urls_that_differ_far_down_are_told_apart(spark):
    urls = [f"http://shop.net/a/b/c/d/{part}/{i}" for part in ("spam", "news") for i in range(40)]
    urls += ["http://shop.net/a", "http://shop.net/a/b/c/d/spam/x/y/z"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([(i, int("/spam/" in u)) for i, u in enumerate(urls[:80]) if i % 2], "page_id long, bad int")
    got = {r.page_id: r.verdict for r in judge_urls(pages, labels).collect()}
    assert got == {i: "block" if "/spam/" in u else "allow" for i, u in enumerate(urls)}


def test_archives_give_back_every_payload(spark, tmp_path):
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\n"  # a record inside a payload
    kinds = [None, "", "x" * 99, "y" * 300, inner, "WARC/1.1\r\n", f"a {inner * 3} b", "WARC/1.1\r\n" * 50, "é\r\n\r\n" * 70]
    rows = [(i, f"http://a/{i}\r\nX: y" if i % 2 else None, kinds[i % 9] and kinds[i % 9] + str(i % 18)) for i in range(300)]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")  # records lie across splits
    try:
        pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2)
        write_warc(pages, str(tmp_path / "warc"))
        got = read_warc(spark, str(tmp_path / "warc")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    first, want = {}, set()
    for i, _, html in rows:
        payload = (html or "").encode()
        keeper = first.setdefault(payload, i) if len(payload) >= 100 else i
        refers_to = None if keeper == i else f"<urn:page:{keeper}>"
        want.add((f"<urn:page:{i}>", refers_to, len(payload), hashlib.sha256(payload).hexdigest()))
    assert len(got) == len(rows)
    assert {(r.record_id, r.refers_to, r.payload_bytes, r.payload_digest) for r in got} == want
    assert all((r.record_type == "revisit") == (r.refers_to is not None) for r in got)


def test_archive_of_no_pages(spark, tmp_path):
    write_warc(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "warc"))
    assert read_warc(spark, str(tmp_path / "warc")).count() == 0
