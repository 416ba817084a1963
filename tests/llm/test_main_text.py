"""Main texts of invented pages whose articles are known, and the wrappers of their sites."""

import itertools

import pytest
from pyspark.sql import functions as F

from voltlake.llm import main_text
from voltlake.llm.main_text import Part, extract_main_text, infer_wrappers, read_elements, wrapper_expression

NEWS = """<!DOCTYPE html><HTML><head><title>T{k}</title><style>p{{}}</style><script>x="</p><article>"</script></head>
<body class="has-sidebar"><header><h1>The Daily</h1></header><nav><ul><li><a href="/">Home</a><li>News {k}</ul></nav>
<article class="post no-comments"><header><h1>Title&nbsp;{k} &amp;amp;</h1></header><p>First <b>bold</b>{k}
line<br>two<p>Second</p>{more}<form>Your mail <input></form><div class="cookie-notice">We use cookies {k}</div>
<article>A nested reply {k}</article></article><section id="comments"><p>Nice {k}!</p></section>
<aside>Also read {k}</aside><footer>&copy; {k}</footer>"""
PLAIN = """<body><div id="top-menu"><a>Home</a></div><div class="wrap"><div><h2>Head {k}</h2>
<p>Long text number {k} with many words in it</p><p>More text {k}</p></div></div><div>Call us</div></body>"""


def news(k):
    more = "<ul><li>a<li>b</ul>" if k % 2 else ""
    text = f"Title {k} &amp;\nFirst bold{k} line two\nSecond" + ("\na\nb" if k % 2 else "")
    return NEWS.format(k=k, more=more), text


def plain(k):
    return PLAIN.format(k=k), f"Head {k}\nLong text number {k} with many words in it\nMore text {k}"


@pytest.fixture(scope="module")
def pages(spark):
    made = [(f"http://News.example/{k}", *news(k)) for k in range(12)]
    made += [(f"https://plain.example/{k}", *plain(k)) for k in range(7)]
    made += [("http://one.example/", "<div><p>Only page</p></div><nav>x</nav>", "Only page"),
             ("http://two.example/", "<main><p>1 < 2 &lt; 3</p></main>", "1 < 2 < 3"), ("http://news.example", None, ""),
             ("http://news.example", "", ""), (None, "<article>no url</article>", "no url"),
             ("no host", "<article></article><p>not this</p>", ""), ("http://x.example", "just text", "just text"),
             ("http://y.example", "<!-- <article>never closed", ""),
             ("http://z.example", "<article>" + "<div>" * 3000 + "deep", "deep"),
             ("http://z.example", "<article><p>" + "word " * 50_000, ("word " * 50_000).strip())]
    rows = [(k, *row, "clash", "clash") for k, row in enumerate(made)]
    rows += [rows[3], (None, *made[4], None, None)]
    return spark.createDataFrame(
        rows, "page_id long, url string, html string, wanted string, host string, slots string").repartition(5)


def test_known_articles(pages):
    found = extract_main_text(pages)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    wanted = pages.select("page_id", "url", F.col("wanted").alias("text"), F.length("wanted").cast("long"))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, map(tuple, wanted.collect())))
    assert extract_main_text(pages.limit(0)).collect() == []


def test_wrappers_do_not_depend_on_how_pages_are_dealt(pages, monkeypatch):
    monkeypatch.setattr(main_text, "FAN_IN", 2)
    found = {r["host"]: wrapper_expression(r["wrapper"]) for r in infer_wrappers(pages).collect()}
    assert found["news.example"] == (
        'html(-head(-title -style -script) body(-header(h1("The Daily")) -nav(ul(li(#)+)) '
        'article(header(h1(#)) p(#)+ ul(li(#)+)? '
        '-form("Your mail") -div(#) -article(#)) -section(p(#)) -aside(#) -footer(#)))')
    assert len(found) == pages.where("html <> ''").select(main_text.url_parts(F.col("url"))[0]).distinct().count()


def test_mismatches_become_optional_or_repeated():
    pages = ["<p>a</p><h2>b</h2>", "<p>a</p><p>c</p>", "<h2>b</h2><p>a</p><h2>d</h2><table></table>"]
    for order in itertools.permutations(pages):
        whole = Part()
        for page in order:
            whole.read(page)
        split = Part()
        for page in order:
            one = Part()
            one.read(page)
            split.merge(Part.unpack(one.pack()))
        assert {"p", "h2"} <= set(whole.groups[0]) and whole.again == split.again == {"p", "h2"}
        assert whole.expression().endswith("table?") and split.expression().endswith("table?")


def test_elements_left_open():
    opened = [value for kind, value in read_elements("<ul><li>a<ul><li>b</ul><li>c</ul><p>d<div>e") if value]
    assert opened == ["ul", "li", "a", "ul", "li", "b", "li", "c", "p", "d", "div", "e"]
    kinds = [kind for kind, _ in read_elements("<b><p>x</i></div></p><a href='>'>y</a>")]
    assert kinds == ["open", "text", "close", "text"]
