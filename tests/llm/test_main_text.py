import numpy as np
import pytest

from storlens.llm.main_text import NUMBERS, PATH, WORDS, BlockLabeller, extract, fit
from storlens.llm.page_blocks import blocks

#: A made-up page with the usual parts around an article.
PAGE = """<!doctype html><html><head><title>Not this</title><script>var t = "</p>";</script></head><body>
<header><a href="/">Home</a></header><nav><ul><li><a href="/a">One<li><a href="/b">Two</ul></nav>
<div class="cookie-notice">We use cookies.</div>{open}<h1>A title</h1><p>First &amp; para\n graph, <b>bold</b>.<p>Second one.
<div class="advert">Buy now</div><p>Third.</p><form><label>Mail</label><input></form>{close}
<aside>Most read</aside><section id="comments"><h3>Comments</h3><p>Nice one, thanks for the article.</p></section><footer>&copy; me</footer>"""
TEXT = "A title\nFirst & para graph, bold.\nSecond one.\nThird."


def test_blocks_know_their_elements():
    found = blocks('<ul><li>One<li class="sideBar-left">Two <a href="x">link</a></ul>a < b<!-- no --><br>c')
    assert [(b.path, b.text, b.linked) for b in found] == [(("ul", "li"), "One", 0), (("ul", "li", "side", "bar", "left"), "Two link", 4), ((), "a < b c", 0)]


@pytest.mark.parametrize("tag", ["<svg/>", '<svg class="icon" />', '<iframe src="x"/>', "<video-player>", "<svg><path/></svg>", "<script src=/a/>x</script>", "<script>a</script>"])
def test_text_behind_hidden_and_custom_elements_stays(tag):
    assert [b.text for b in blocks(f"<p>One</p>{tag}<p>Two</p>")] == ["One", "Two"]


def test_gradients_match_differences():
    draw = np.random.default_rng(0)
    labeller = BlockLabeller()
    labeller.weights = {name: w.astype(float) for name, w in labeller.weights.items()}
    x, there = draw.normal(size=(2, 5, PATH + WORDS + NUMBERS)), np.array([[1, 1, 1, 1, 1], [1, 1, 1, 0, 0]], dtype=float)
    labels = (draw.random((2, 5)) > 0.5) * there
    found, _ = labeller.gradients(x, there, labels)
    for name, w in labeller.weights.items():
        at = tuple(draw.integers(n) for n in w.shape)
        value, losses = w[at], []
        for change in (1e-3, -1e-3):
            w[at] = value + change
            losses.append(labeller.gradients(x, there, labels)[1])
        w[at] = value
        assert found[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-3, abs=1e-4)


def test_main_text_of_common_layouts(spark):
    layouts = [("<article>", "</article>"), ("<main>", "</main>"), ('<div class="entry-content">', "</div>"), ('<div id="content">', "</div>")]
    rows = [(k, "u", PAGE.replace("{open}", a).replace("{close}", b), "x") for k, (a, b) in enumerate(layouts)]
    rows += [(10, None, None, "x"), (11, "u", "", "x"), (12, "u", "<article>" + "<p>Long text here.</p>" * 5000 + "</article>", "x"), (0, *rows[0][1:])]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = extract(table, fit(table)).collect()
    assert len(found) == len(rows)
    texts = {r["page_id"]: r["text"] for r in found}
    assert [texts[k] for k in range(4)] == [TEXT] * 4
    assert texts[10] == texts[11] == "" and texts[12] == "\n".join(["Long text here."] * 5000)
