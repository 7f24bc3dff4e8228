"""Page text and near-duplicate vectors on small made-up rows."""

import numpy as np

from logwell.llm import pages, vectors

PAGE = """<html><head><title>t</title><style>p{{}}</style></head><body><nav><a href="/">Home</a></nav>
<div class="ad">Buy {n}</div><article><h1>Title {n}</h1><p>One &amp; <b>two</b>\n  three {n}<br>four<p>five {n}</p>
<form><input>send</form><div id="comments">so true {n}</div></article><footer>(c)</footer></body></html>"""


def test_main_text_leaves_furniture_out(spark):
    rows = [(n, f"http://a.example/{n}", PAGE.format(n=n)) for n in range(5)] + [(9, None, None), (10, "x", "")]
    got = {r.page_id: r.text for r in pages.extract_pages(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Title 3 One & two three 3 four five 3"
    assert got[9] == got[10] == ""


def test_the_varying_element_is_the_content_slot():
    page = "<body><div>same words</div><section><p>{}</p></section></body>"
    trees = [pages.parse_page(page.format(t * 20)) for t in ("one ", "two ", "six ")]
    assert pages.content_slot(trees) == ["body", "section"]


def test_no_article_text_is_lost_on_any_layout(spark):
    # Made-up pages of one host with two layouts; each body is far longer than its headline.
    news = '<body><article><h1>Head {n}</h1><div>{body}</div></article></body>'
    blog = '<body><div class="logo">The blog</div><div class="content"><h2>Post {n}</h2><p>{body}</p></div></body>'
    rows = [(n, f"http://b.example/{n}", (news if n < 8 else blog).format(n=n, body=f"word{n} " * 90)) for n in range(16)]
    got = {r.page_id: r.text for r in pages.extract_pages(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {n: " ".join([f"{'Head' if n < 8 else 'Post'} {n}"] + [f"word{n}"] * 90) for n in range(16)}


def test_template_is_what_pages_repeat_whatever_its_name():
    # Made-up pages; only the letter offer and the comments are the same part of every page.
    page = """<body class="no-sidebar"><article><h1>Head {n}</h1><div>Read our letter</div><p class="notice">Note {n}</p>
        <div class="notice">{body}</div><div class="comments">so true {n}</div></article></body>"""
    html = [page.format(n=n, body=f"word{n} " * 30) for n in range(4)]
    learned = pages.learn([pages.parse_page(h) for h in html])
    assert [pages.main_text(h, *learned) for h in html] == [
        " ".join([f"Head {n} Note {n}"] + [f"word{n}"] * 30) for n in range(4)]
    copies = [pages.parse_page(html[0] + f"<script>{n}</script>") for n in range(4)]
    assert pages.main_text(html[0], *pages.learn(copies)).startswith("Head 0 Read our letter Note 0 word0")


def test_odd_markup_loses_no_text(spark):
    # Made-up pages that real sites send too: very deep, left open, or with sections no browser knows.
    deep = "<body>" + "".join(f"<div>a{n}<b>!</b>" for n in range(50_000)) + "<script>no</script>" + "</div>z" * 50_000
    unclosed = "<body>" + "<i><div>x" * 5_000
    rows = [(1, "u", deep), (2, "u", unclosed), (3, "u", "<p>one<![foo]>two</p><![ <p>three"), (4, "u", "<p>one"), (4, "u", "<p>one")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, slot string")
    got = [(r.page_id, r.text) for r in pages.extract_pages(table).collect()]
    text = dict(got)
    assert text[1] == " ".join([f"a{n}!" for n in range(50_000)] + ["z"] * 50_000)
    assert text[2] == " ".join(["x"] * 5_000)
    assert text[3].startswith("onetwo") and got.count((4, "one")) == 2
    assert pages.extract_pages(table.limit(0)).count() == 0


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((30, 16))
    x = [*(centres[rng.integers(30, size=250)] + 0.12 * rng.standard_normal((250, 16))).tolist()]
    x += [x[0]] * 5
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None]]
    rows = [(i, v) for i, v in enumerate(x + odd)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.vector_links(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = np.array(x) / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    root = np.arange(len(x))
    for _ in range(len(x)):
        root = np.array([root[near[i]].min() for i in range(len(x))])
    want = {i: (int(near[i].sum()) - 1, int(root[i])) for i in range(len(x))} | {i: (0, i) for i in range(len(x), len(rows))}
    assert got.keys() == want.keys()
    assert sum(a[0] for a in got.values()) >= 0.99 * sum(a[0] for a in want.values())
    assert all(got[i][0] <= want[i][0] for i in got)
    assert sum(got[i][1] == want[i][1] for i in got) >= 0.99 * len(got)
