"""Page and file operators on small made-up pages."""

import base64
import hashlib
import time

import pytest

from plume.llm import licenses, url_filter, warc, wrappers


def page(title, paragraphs, host_part="<nav><ul><li><a>Home</a></li><li><a>News</a></li></ul></nav>"):
    body = "".join(f"<p>{p}</p>" for p in paragraphs)
    return (f"<html><head><title>{title}</title><style>p{{}}</style></head><body>{host_part}<div class='ad'>Buy now</div>"
            f"<article><h1>{title}</h1>{body}<div class=\"comments\"><p>First!</p></div></article>"
            f"<script>var x='</p>';</script><footer>&copy; us</footer></body></html>")


def test_article_text(spark):
    rows = [(1, "http://a.example/1", page("One", ["x &amp; y", "two\n  lines"])),
            (2, "http://a.example/2", page("Two", [])), (3, "http://a.example/3", None), (4, None, page("Three", ["z"])),
            (1, "http://a.example/1", page("One", ["x &amp; y", "two\n  lines"])), (5, "http://b.example/", "")]
    found = wrappers.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.text, r.n_chars) for r in found) == [
        (1, "One\nx & y\ntwo lines", 19), (1, "One\nx & y\ntwo lines", 19), (2, "Two", 3), (3, "", 0), (4, "Three\nz", 7),
        (5, "", 0)]


def article_texts(spark, pages):
    rows = [(k, url, html) for k, (url, html) in enumerate(pages)]
    found = wrappers.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found)]


def test_names_that_only_mention_outside_parts_keep_the_article(spark):
    assert article_texts(spark, [
        ("http://a.example/", "<body class='has-sidebar'><article class='post no-comments'><p>one</p></article></body>"),
        ("http://b.example/", "<div class='content with-header'><p>two</p><div class='wide sidebar'>x</div></div>"),
        ("http://c.example/", "<main id=comments><figure><img><figcaption>three</figcaption></figure></main>"),
    ]) == ["one", "two", "three"]


def test_each_page_has_its_own_article_element(spark):
    layouts = ["<article><p>one</p></article><p>more</p>", "<main><p>two</p></main><p>more</p>", "<div><p>three</p></div>"]
    for url in "http://a.example/{}", None:
        pages = [(url and url.format(k), html) for k, html in enumerate(layouts)]
        assert article_texts(spark, pages) == ["one", "two", "three"]


def test_text_that_a_host_repeats_is_no_article_text(spark):
    box = "<div class='box'>Call us today</div>"
    pages = [(f"http://a.example/{k}", f"{box}<div><p>text {k}</p><p>Call us today</p></div>" if k else "<div>alone</div>")
             for k in range(6)]
    copies = [(f"http://b.example/{k}", f"<div id=n{k}>one article</div>") for k in range(4)]
    versions = [("http://c.example/", f"<div>one article</div><div><p>read {k} times</p></div>") for k in range(4)]
    hostless = [(None, f"{box}<p>{k}</p>") for k in range(4)]
    assert article_texts(spark, pages + copies + versions + hostless) == [
        "alone", *(f"text {k}" for k in range(1, 6)), *["one article"] * 4,
        *(f"one article\nread {k} times" for k in range(4)), *(f"Call us today\n{k}" for k in range(4))]


def test_parts_of_names_mark_what_is_outside(spark):
    names = ["cookie-banner", "newsletter-box", "comment-list", "comments-area", "site-header"]
    boxes = "".join(f"<div class='{n}'>{n}</div>" for n in names)
    assert article_texts(spark, [
        ("http://a.example/", f"<div class='has-comments'>{boxes}<div class='entry-header'><h1>T</h1></div><p>one</p></div>"),
        ("http://b.example/", "<main><article>teaser</article><p>body</p></main>"),
        ("http://c.example/", "<header>site</header><article><header><h1>Title</h1><a>by Ann</a></header><p>x</p></article>"),
    ]) == ["T\none", "teaser\nbody", "Title\nx"]


def test_lines_that_articles_repeat_stay(spark):
    pages = [(f"http://a.example/{k}", f"<article><div><b>Join us</b></div><p>By Ann</p><p>text {k}</p></article>") for k in range(6)]
    assert article_texts(spark, pages) == [f"By Ann\ntext {k}" for k in range(6)]


def test_large_hosts_are_aligned_in_parts(spark, monkeypatch):
    monkeypatch.setattr(wrappers, "ALIGNED", 4)
    pages = [(f"http://a.example/{k}", "<div>Top</div>" * (k % 5 > 0) + "".join(f"<p>{k} {j}</p>" for j in range(1 + k % 3)) + "<div>End</div>")
             for k in range(70)]
    assert article_texts(spark, pages) == ["\n".join(f"{k} {j}" for j in range(1 + k % 3)) for k in range(70)]


def test_wrappers_have_optional_and_repeated_parts():
    top, line, end = (1, 10, False), (2, 0, False), (3, 30, False)
    pages = [[top, (2, 100 + k, False), (2, 200 + k, False), end] if k else [(2, 99, False), end] for k in range(5)]
    assert wrappers.align(wrappers.page_wrappers(pages)) == (5, [
        (*top, 4, True, False), (*line, 5, False, True), (*end, 5, False, False)])


@pytest.mark.parametrize("piece", ["<a ", "<div>", "<div>x", "<!", "</p>", "<p class='", "<b <i>x</u>"])
def test_malformed_pages_take_linear_time(piece):
    start = time.process_time()
    wrappers.article_blocks(piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 5


def test_archive_round_trip(spark, scratch):
    html = ["<p>é</p>\r\n\r\nWARC/1.1\r\n", "<p>same</p>", "<p>same</p>", "", None, "x" * 300_000]
    rows = [(k, f"http://a.example/{k}", h) for k, h in enumerate(html)] + [(1, "http://a.example/1", "<p>same</p>"), (None, None, "<p>same</p>")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch}/pages")
    warc.write_archives(spark.read.parquet(f"{scratch}/pages"), f"{scratch}/warc", "2025-01-01T00:00:00Z")
    records = warc.resolve_revisits(warc.read_archives(spark, f"{scratch}/warc")).collect()
    assert len(records) == len(rows)
    kept = {r.payload_digest: bytes(r.payload) for r in records if r.record_type == "response"}
    assert sorted(kept.values()) == sorted({(h or "").encode() for h in html})
    for digest, payload in kept.items():
        assert digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    same = [r for r in records if r.payload_bytes == 11]
    assert sorted((r.record_type, r.original_page_id) for r in same) == [("response", None)] + [("revisit", "1")] * 3


def test_rules_come_before_the_trees(spark):
    rules = [("block", "net/"), ("allow", "example.net/en/")]
    urls = ["http://A.example.NET/en/1?x=1", "http://a.example.net/de", "http://notexample.net/en/", "http://x.net", None, "x",
            *(f"http://h{k}.example.net/en/{k}" for k in range(30)), *(f"http://h{k}.bad.net/{k}{k}" for k in range(30))]
    rows = spark.createDataFrame([(k, u, "clash") for k, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r.page_id: r for r in url_filter.judge(rows, rules).collect()}
    assert [(found[k].host, found[k].path, found[k].rule) for k in range(6)] == [
        ("a.example.net", "/en/1", "example.net/en/"), ("a.example.net", "/de", "net/"), ("notexample.net", "/en/", "net/"),
        ("x.net", "", None), ("", "", None), ("", "", None)]
    assert {r.verdict for r in found.values()} <= {"allow", "block"} and found[0].verdict == "allow"


def test_trees_learn_how_urls_are_written(spark):
    """Sites are seen once each, so only the way a URL is written tells the held-out ones apart."""
    def url(k, end):
        path = f"p{k * 7919}?id={k}&s={k * 31}&ref=9" if k % 2 else f"news/{'abcdefgh'[k % 8]}-story"
        return f"http://{'qrstuvwx'[k % 8]}{'lmno'[k % 4]}{k}.{end}/{path}"

    labelled = [(k, url(k, "net" if k % 2 else "org")) for k in range(400)]
    held_out = [(k, url(k, "com")) for k in range(400, 600)]
    rows = spark.createDataFrame(labelled + held_out, "page_id long, url string")
    found = url_filter.judge(rows, [("block", "net/"), ("allow", "org/")]).where("page_id >= 400").collect()
    right = sum(r.verdict == ("block" if r.page_id % 2 else "allow") for r in found)
    assert len(found) == 200 and right >= 190


def test_licences_pass_down_the_tree(spark):
    rows = [("r/LICENSE", "Released under the MIT License."), ("r/a/b/code", "some text"), ("r/a/own", "x\nLicensed under CC BY-NC 4.0.\ny"),
            ("r/c/LICENSE.txt", "Licensed under the Apache License, Version 2.0."), ("r/c/d/code", None), ("other", "text"), (None, "text")]
    found = {r.path: (r.license, r.inherited_from) for r in licenses.file_licences(
        spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {"r/LICENSE": ("MIT", None), "r/a/b/code": ("MIT", "r/LICENSE"), "r/a/own": ("CC-BY-NC-4.0", None),
                     "r/c/LICENSE.txt": ("Apache-2.0", None), "r/c/d/code": ("Apache-2.0", "r/c/LICENSE.txt"),
                     "other": (None, None), None: (None, None)}


def test_full_licence_texts_and_file_headers(spark):
    texts = licenses.TEXTS
    header = texts["GPL-3.0"].split("How to Apply")[1].split("This program is free")[1].split("Also add")[0]
    header = "\n".join(f" * {line.strip()}" for line in f"Copyright (C) 2020 A. Body\n\nThis program is free{header}".splitlines())
    mit = texts["MIT"].replace("<year> <copyright holders>", "2020 A. Body")
    rows = [("m/LICENSE", mit), ("m/src/code", "text"), ("b/LICENSE.txt", texts["BSD-3-Clause"].replace("The Regents", "A. Body")),
            ("c/LICENSE", texts["BSD-2-Clause"]), ("g/COPYING", texts["GPL-3.0"]), ("h/COPYING", texts["GPL-2.0"]),
            ("a/COPYING", texts["GPL-3.0"].replace("GNU GENERAL", "GNU AFFERO GENERAL", 1)), ("x/main.c", f"/*\n{header}\n */\n\nint x;"),
            ("y/main.c", "/*\n" + "\n".join(f" * {line}" for line in mit.splitlines()) + "\n */\n\nint x;"), ("z/LICENSE", "MIT License")]
    rows += [(f"other/{k}", f"the file of {k} and the others") for k in range(200)]
    found = {r.path: r.license for r in licenses.file_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert {path: licence for path, licence in found.items() if licence} == {
        "m/LICENSE": "MIT", "m/src/code": "MIT", "b/LICENSE.txt": "BSD-3-Clause", "c/LICENSE": "BSD-2-Clause", "g/COPYING": "GPL-3.0",
        "h/COPYING": "GPL-2.0", "a/COPYING": "AGPL-3.0", "x/main.c": "GPL-3.0", "y/main.c": "MIT", "z/LICENSE": "MIT"}


@pytest.mark.parametrize("make", [
    lambda s: wrappers.main_text(s.createDataFrame([], "page_id long, url string, html string")),
    lambda s: url_filter.judge(s.createDataFrame([], "page_id long, url string"), [("block", "net/")]),
    lambda s: licenses.file_licences(s.createDataFrame([], "path string, text string")),
])
def test_empty_tables(spark, make):
    assert make(spark).count() == 0
