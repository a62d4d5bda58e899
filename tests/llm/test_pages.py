import html
import itertools
import re

import numpy as np

from msglog.llm import pages
from msglog.tables import load


def test_articles_of_the_table_are_found_whole(spark, sf001):
    source = {r["page_id"]: r["html"] for r in load(spark, sf001, "pages").collect()}
    right = 0
    for r in pages.page_texts(spark, sf001).collect():
        article = re.search(r"<article>(.*)</article>", source[r["page_id"]] or "", re.DOTALL)
        blocks = re.split(r"</?(?:p|h\d|div|li|ul)>", article[1]) if article else []
        blocks = [" ".join(html.unescape(re.sub(r"<[^>]*>", lambda m: " " if m[0] == "<br>" else "", b)).split()) for b in blocks]
        right += r["text"] == "\n".join(filter(None, blocks))
        assert r["n_chars"] == len(r["text"])
    assert right == len(source)


def test_labelled_pages_kept_back_from_training():
    model = pages.train([pages.parse(p) for p in pages.labelled_pages(300)])
    right = total = 0
    for tree in (pages.parse(p) for p in pages.labelled_pages(100, seed=99)):
        unary = np.array([model.score(f) for f in tree.features])
        likely, _ = pages.Forest([tree]).marginals(unary, model.pairs)
        for node, _ in tree.texts:
            right += (likely[node] > 0.5) == tree.label[node]
            total += 1
    assert right / total > 0.96


def test_messages_give_the_marginals_of_all_assignments():
    tree = pages.parse("<div><p>a<p>b</div>c")
    rng = np.random.default_rng(2)
    n = len(tree.parent)
    unary, pairs = rng.normal(size=n), rng.normal(size=(2, 2, 2))
    likely, joint = pages.Forest([tree]).marginals(unary, pairs)
    weight, states = [], list(itertools.product((0, 1), repeat=n))
    for s in states:
        kinds = [int(f[0] == "text") for f in tree.features]
        weight.append(np.exp(sum(u * x for u, x in zip(unary, s)) + sum(pairs[kinds[i], s[p], s[i]] for i, p in enumerate(tree.parent) if p >= 0)))
    weight, states = np.array(weight) / sum(weight), np.array(states)
    assert np.allclose(likely, weight @ states)
    assert np.allclose(joint[n - 1, 1, 1], weight @ (states[:, n - 1] * states[:, tree.parent[n - 1]]))


def test_odd_markup(spark):
    rows = [
        (1, None), (2, ""), (3, "<article>Caf&eacute; &amp; <b>t</b>ea&nbsp;&#x1F600;<br>x<script>var a='</p>'; if (a<b) c</script> y</article"),
        (4, "<nav><a href='/'>Home</a></nav><main><p>One  two.<p>Three\n four &lt;b&gt;.</main><footer>Foot</footer>"),
        (5, "<div class=\"content\">" + "<div>" * 3000 + "deep text here."), (6, "<article><p>" + "long text. " * 50_000 + "</p></article>"),
        (7, "<a href=\"unclosed><p>x" * 300), (8, "<!-- open comment"), (4, "<article>again</article>"),
    ]
    df = spark.createDataFrame(rows, "page_id long, html string").selectExpr("*", "cast(null as string) AS url", "1 AS text")
    got = {(r["page_id"], r["text"]) for r in pages.extract_main_text(df, pages.default_model()).collect()}
    assert {(1, ""), (2, ""), (4, "One two.\nThree four <b>."), (4, "again"), (8, "")} <= got
    assert (3, "Café & tea \U0001f600 x y") in got and (6, ("long text. " * 50_000).strip()) in got
    assert pages.extract_main_text(df.limit(0), pages.default_model()).count() == 0


def test_comments_notices_and_forms_around_an_article():
    page = (
        "<body><header><h1>Site</h1><p>Best site.</p></header><div class='cookie-notice'>We use cookies here.</div><main><h1>Title</h1><p>First part.</p>"
        "<aside class='ad'>Buy this now.</aside><p>Second part.</p></main><section class='comments'><p>I liked this text very much.</p></section>"
        "<form><label>Mail</label><p>Get our news.</p></form><footer>End</footer></body>"
    )
    assert pages.main_texts([page], pages.default_model()) == ["Title\nFirst part.\nSecond part."]


def test_articles_without_telling_names():
    article = "<h1>On rivers</h1><p>Every river begins somewhere small.</p><p>It gathers what the hills give it, and goes on to the sea.</p>"
    want = "On rivers\nEvery river begins somewhere small.\nIt gathers what the hills give it, and goes on to the sea."
    menu = "<ul><li><a href='/a'>Start</a></li><li><a href='/b'>Karte</a></li><li><a href='/c'>Kontakt</a></li></ul>"
    pages_ = [
        f"<div>{article}</div>", f"<html><body><div>{article}</div></body></html>", f"<div class='kopfzeile'>{menu}</div><div class='inhalt'>{article}</div>",
        f"<body><div>{menu}</div><section id='beitrag'>{article}</section><div>{menu}</div></body>", f"<table><tr><td>{menu}</td><td>{article}</td></tr></table>",
    ]
    assert pages.main_texts(pages_, pages.default_model()) == [want] * len(pages_)


def test_unclosed_media_and_formulas_lose_nothing():
    page = "<article><p>First part.</p><video src='x'><p>Then <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p><svg><p>Last part.</p></article>"
    assert pages.main_texts([page], pages.default_model()) == ["First part.\nThen x=2 holds.\nLast part."]
