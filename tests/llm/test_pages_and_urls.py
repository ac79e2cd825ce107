import time

from auditlake.llm.main_text import extract, main_text
from auditlake.llm.url_filter import judged_urls

# A made-up page with furniture around the article.
PAGE = """<html><head><title>T</title><style>p{}</style></head><body>
<header class="top"><p>Buy our stuff today, it is good.</p></header><nav><a href=a>Home</a></nav>
<div class="cookie-notice">We use cookies to make it all better, honest.</div>
<div id="page"><div class="sidebar"><p>Side text that is fairly long and dull to read.</p></div>
<div class="post"><h1>Title &amp; more</h1><p>First  para with <a href=x>a link</a><br>and text.</p>
<p>Second&nbsp;para is <b>bo</b>ld.</p><ul><li>one<li>two</ul><script>var t="</p>";</script><p>Third.</p></div>
<section id="comments"><p>I disagree with everything here, says a reader at great length indeed.</p></section>
<form><p>Subscribe</p><input></form></div><footer>&copy; F</footer></body></html>"""


def test_article_without_furniture():
    assert extract(PAGE) == "Title & more\nFirst para with a link and text.\nSecond para is bold.\none\ntwo\nThird."


def test_article_inside_apparent_furniture():
    for start, end in (("<form>", "</form>"), ('<div class="site has-sidebar">', "</div>"), ('<form><div class="content-with-sidebar">', "</div></form>")):
        assert extract(PAGE.replace('<div id="page">', start + '<div id="page">').replace("<form><p>Sub", end + "<form><p>Sub")) == extract(PAGE)


def test_linked_names_in_article_stay_and_long_comments_go():
    table = "<table>" + "".join(f"<tr><td><a href=x>Name {i}</a>" for i in range(4)) + "</table>"
    page = PAGE.replace("<p>Third.</p>", table + "<p>Third.</p>").replace("<p>I disagree", "<p>" + "No, never. " * 200 + "<p>I disagree")
    assert extract(page) == extract(PAGE).replace("Third.", "Name 0\nName 1\nName 2\nName 3\nThird.")


def test_article_parts_with_names_like_furniture_stay():
    # Made-up parts of an article; the last two are furniture by name or by their links.
    parts = ['<div class="share-price">Shares rose to 12 today.</div>', '<p class="search-method">Three registers were searched.</p>',
             '<section id="related-work"><p>Others described earlier work.</p></section>',
             '<div class="comment-list"><p>First! I agree.</p></div>', '<div class="related-reading-now"><a href=x>One more story</a></div>']
    text = "<p>" + "A sentence of the article with several words. " * 9 + "</p>"
    got = extract(f"<nav><a href=/>Home</a></nav><article><h1>Title</h1>{text}{''.join(parts)}{text}</article>")
    assert got.split("\n")[2:-1] == ["Shares rose to 12 today.", "Three registers were searched.", "Others described earlier work."]


def test_broken_pages_take_time_in_proportion():
    def seconds(page):
        start = time.process_time()
        assert "text" in extract("<p>text</p>" + page)
        return time.process_time() - start

    for piece in ("<span>", "<a ", "<!-- > ", "<li><p>", "<span></b>", "</"):
        assert seconds(piece * 16_000) < 12 * seconds(piece * 4_000) + 0.5


def test_odd_pages():
    assert [extract(x) for x in (None, "", " ", "plain", "<p>a<p>b", "</div></p>", "<b><i>x")] == ["", "", "", "plain", "a\nb", "", "x"]
    assert extract("<div>" * 3000 + "deep") == "deep"
    assert len(extract("<p>" + "word " * 200_000)) == 999_999


def test_main_text_column(spark):
    df = spark.createDataFrame([(1, PAGE), (2, None)], "page_id long, html string")
    got = {r.page_id: r.text for r in df.select("page_id", main_text("html").alias("text")).collect()}
    assert got[2] == "" and got[1].endswith("Third.")
    assert df.limit(0).select(main_text("html").alias("text")).count() == 0


RULES = {"org/": "allow", "example.org/es/": "block", "com/de/": "block"}


def verdicts(spark, urls, rules=RULES):
    df = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged_urls(df, rules).collect()}


def test_rules_hosts_and_paths(spark):
    urls = ["https://M.Example.ORG/es/1?x=/", "http://badexample.org/es/1", "http://a.org", "x://a.com/de/2#f", None, "no url",
            "http://a.com:80/de/2", "http://É.net/A"]
    assert verdicts(spark, urls) == {
        0: ("m.example.org", "/es/1", "example.org/es/", "block"), 1: ("badexample.org", "/es/1", "org/", "allow"),
        2: ("a.org", "", None, "allow"), 3: ("a.com", "/de/2", "com/de/", "block"), 4: ("", "", None, "allow"),
        5: ("", "", None, "allow"), 6: ("a.com:80", "/de/2", None, "allow"), 7: ("É.net", "/A", None, "allow")}
    assert verdicts(spark, []) == {}


def test_template_of_blocked_pages_is_rejected(spark):
    # Numbered pages of one folder: most are blocked by rule, the others share their template.
    urls = [f"http://s.net/bad/1{i}" for i in range(60)] + [f"http://s.net/bad/2{i}" for i in range(5)]
    urls += [f"http://s.net/good/{i}" for i in range(60)]
    got = verdicts(spark, urls, {"s.net/bad/1": "block", "s.net/good/1": "allow"})
    assert {got[i][3] for i in range(65)} == {"block"}
    assert {got[i][3] for i in range(65, 125)} == {"allow"}
