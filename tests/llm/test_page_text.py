import re
from html import unescape

from tessera.llm import page_text

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="<p>no</p>";</script></head><body class="has-sidebar">
<div id="cookie-notice">We use cookies</div><header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav>
<div class="post-12 entry"><h1>A &amp; B&nbsp;&copy</h1><p>One <b>t</b>wo<br>three<p title="a > b">Four &lt;5&gt; a < b &&& c
 <div class="ad-box">Buy</div><ul><li>x<li>y</ul><table><tr><td>1<td>2</table><form><input value=1>Send</form><!-- no <p>no</p> --></div>
<div class="comments"><p>First! A very long comment that says more than the article itself does, again and again, again and again.</p></div>
<aside>Aside</aside><footer>Foot</footer></body></html>"""


def test_text_of_a_made_up_page():
    want = "A & B © One two three Four <5> a < b &&& c x y 1 2"
    assert page_text.best_path(PAGE)[0] == "/div.entry.post-"
    assert page_text.text_at(PAGE, "/div.entry.post-") == want
    assert page_text.text_at(PAGE, "/article") == want


def test_odd_markup():
    for html, want in [("plain", "plain"), ("", ""), ("<", "<"), ("<p", "<p"), ("<p>a</b></div>b", "a b"), ("<!-- open", ""), ("<script>x", ""), ("<article>a<i>b</i>c</article>", "abc"), ("<div><p>aaa<b>b</div>c", "aaab")]:
        assert page_text.text_at(html, page_text.best_path(html)[0]) == want, html
    deep = "<div>" * 3000 + "x" + "</div>" * 3000
    assert page_text.text_at(deep, None) == "x"


def test_wrappers_are_not_set_apart():
    """Made-up pages whose wrappers have names or tags of things that are otherwise left out."""
    text = "The article goes on for a while and says something."
    comments = "<div id=comments><article>A comment that is longer than the article, as it goes on and on and on and on.</article></div>"
    for before, after in [
        ('<div class="layout has-sidebar">', "</div>"), ('<div class="ad-free">', "</div>"), ("<form action=/page.aspx>", "</form>"),
        ('<div class="menu">', "</div>"), ("<form><div class=widget>", "</div></form>"),
    ]:
        for tag in ("article", "main", "div"):
            page = f"<body>{before}<{tag}><p>{text}</p></{tag}><div class=sidebar>Side</div>{comments if tag != 'div' else ''}{after}</body>"
            assert page_text.text_at(page, None) == text, page
    assert page_text.text_at(f"<article>{text}</article><form>Send</form><div class=sidebar-right>{text * 9}</div>{comments}", None) == text


def test_all_parts_of_an_article_are_kept():
    """Made-up articles in several containers, and a page that has hardly any text at its host's path."""
    long = "long text " * 40
    whole = " ".join(f"Title Lead {long}".split())
    for page in [
        "<article><h1>Title</h1><p>Lead</p><div class=body>{}</div></article>",
        "<main><h1>Title</h1><article><p>Lead</p><div class=body>{}</div></article></main>",
        "<div class=post><h1>Title</h1><p>Lead</p><div class=body>{}</div></div>",
        "<h1>Title</h1><p>Lead</p><div class=body>{}</div>",
        "<article><div class=top>Title</div><div class=lead>Lead</div><div class=body>{}</div></article>",
    ]:
        page = f"<body><nav>Menu</nav>{page.format(long)}<footer>Foot</footer></body>"
        assert page_text.text_at(page, page_text.best_path(page)[0]) == whole, page
    halves = f"<article><div class=a>{long}</div><div class=b>{long}</div></article>"
    assert page_text.text_at(halves, page_text.best_path(halves)[0]) == (long * 2).strip()
    assert page_text.text_at(f"<div class=story>x</div><article>{long}</article>", "/div.story") == long.strip()


def test_pages_of_a_host_agree(spark):
    """Made-up pages: one has less text in its article than in the box beside it."""
    page = lambda text, box: f"<body><div class=box>{box}</div><article><p>{text}</p></article></body>"
    rows = [(k, f"https://www.a.example/{k}", page("word " * 30, "box"), 1.0) for k in range(5)]
    rows += [(5, "http://A.example:80/x", page("short", "a long box " * 5), 1.0), (5, "http://b.example", page("short", "a long box " * 5), 1.0), (6, None, None, None), (7, "::", "", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text double")
    got = sorted((r.page_id, r.url or "", r.text) for r in page_text.extract_main_text(pages).collect())
    assert got[5:] == [(5, "http://A.example:80/x", "short"), (5, "http://b.example", ("a long box " * 5).strip()), (6, "", ""), (7, "::", "")]
    assert got[0][2] == ("word " * 30).strip()
    assert page_text.extract_main_text(pages.limit(0)).count() == 0


def test_page_main_text(spark, sf):
    got = page_text.page_main_text(spark, sf).collect()
    assert len(got) == spark.read.parquet(f"{sf}/pages.parquet").count()
    assert all(r.n_chars == len(r.text) > 0 and "©" not in r.text and "track(" not in r.text for r in got)


def test_marked_elements_end_where_they_should():
    """Made-up articles with marked elements that have no end tag, and with inner elements of the same name."""
    text = "long text " * 9
    for part, want in [
        ('<img class="banner" src=x>', ""), ('<input class="search">', ""), ("<link rel=x class=widget>", ""), ('<img class="banner"/>', ""),
        ('<span class="share">share <span>this</span> page</span>', ""), ('<span class="share">a <span>b <span>c</span></span> d</span>', ""),
        ("<span>x<span>y</span>z</span>", "xyz"), ('<b class="ad">Buy <b>now</b>!</b>', ""), ('<span class="share">a</span><span>b</span>', "b"),
    ]:
        for tag in ("article", "div"):
            page = f"<body><{tag}><h1>Title</h1>{part}<p>{text}</p>End</{tag}></body>"
            assert page_text.text_at(page, None) == " ".join(f"Title {want} {text} End".split()), page


def test_given_pages_equal_a_plain_reading(spark, sf):
    """Where a page has one article, its text is what stands between the tags."""
    plain = 0
    for page in spark.read.parquet(f"{sf}/pages.parquet").collect():
        parts = re.findall(r"<article>(.*?)</article>", page.html, re.S)
        if len(parts) != 1 or re.search(r"<(form|aside|nav|footer|script|button)\b|class=|id=", parts[0]):
            continue
        cut = re.sub(r"<!--.*?-->", "", parts[0], flags=re.S)
        cut = re.sub(r"</?(p|h1|h2|h3|ul|ol|li|table|tr|td|th|div|section|br|blockquote|pre)\b[^>]*>", " ", cut)
        want = " ".join(unescape(re.sub(r"</?[a-z][^>]*>", "", cut)).split())
        assert page_text.text_at(page.html, page_text.best_path(page.html)[0]) == want
        plain += 1
    assert plain > 20
