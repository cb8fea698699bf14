import random
import tracemalloc

import numpy as np
import pytest

from courtline.llm.page_text import MAIN, Reader, extract_text, inputs_of, made_up_page, main_texts, padded, page_blocks, trained_reader


def test_blocks_of_broken_markup():
    html = ("<html><head><title>no</title><style>p{}</style><script>var t='</p>';</script></head><body><!-- no --><p>a &amp; b\n <b>c<br>d"
            "<p>e&nbsp;f<ul><li>g<li>h</ul><div class='Ad box'>i <a href=x>j</a></div>&copy; k")
    blocks = page_blocks(html)
    assert [text for _, text, _ in blocks] == ["a & b c d", "e f", "g", "h", "i j", "© k"]
    assert blocks[4][0] == ("html", "body", "div", "ad", "box") and 0 < blocks[4][2] < 1
    assert page_blocks(None) == page_blocks("") == page_blocks("<!-- no") == []


@pytest.mark.parametrize(("html", "texts"), [
    ("<html><head><title>T</title><p>Article text", ["Article text"]),
    ("<head><meta charset=utf-8><style>p{}</style>Bare text<p>more", ["Bare text", "more"]),
    ("<title>T</title><template><p>no</p></template><h1>A</h1>", ["A"]),
    ("text<!-- hidden comment", ["text"]), ("a<div class='x", ["a"]), ("a</di", ["a"]), ("1 < 2 <3", ["1 < 2 <3"]), ("a &amp", ["a &"]),
])
def test_omitted_and_unfinished_markup(html, texts):
    assert [text for _, text, _ in page_blocks(html)] == texts


def test_a_very_long_page_needs_little_memory():
    pages = ["<p>short one</p>"] * 300 + ["<article>" + "<p>A few words of text.</p>" * 50_000 + "</article>"]
    reader = trained_reader()
    tracemalloc.start()
    texts = main_texts(pages, reader)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(texts) == 301 and texts[-1].count("\n") > 49_000 and peak < 250e6


def test_slopes_equal_small_changes_of_the_loss():
    rng, reader = np.random.default_rng(0), Reader()
    reader.weights = {k: w.astype(np.float64) for k, w in reader.weights.items()}
    width = len(reader.weights["in>"])
    rows, sizes = padded([rng.normal(size=(n, width)) for n in (4, 2, 5)])
    labels = (rng.random(rows.shape[:2]) > 0.5).astype(float)
    inside = np.arange(rows.shape[1]) < sizes[:, None]

    def loss():
        chance, _ = reader.chances(rows, sizes)
        return -np.log(np.where(labels > 0, chance, 1 - chance))[inside].mean()

    slopes = reader.slopes(rows, sizes, labels)
    for name, weight in reader.weights.items():
        for _ in range(4):
            at = tuple(rng.integers(0, n) for n in weight.shape)
            kept = weight[at]
            weight[at] = kept + 1e-5
            above = loss()
            weight[at] = kept - 1e-5
            below = loss()
            weight[at] = kept
            assert slopes[name][at] == pytest.approx((above - below) / 2e-5, abs=1e-5)


def test_finds_the_main_blocks_of_pages_it_has_not_seen():
    pick, right, total = random.Random(77), 0, 0
    for _ in range(150):
        blocks = page_blocks(made_up_page(pick))
        labels = np.array([text.startswith(MAIN) for _, text, _ in blocks])
        rows = inputs_of([(path, text.lstrip(MAIN) or "-", linked) for path, text, linked in blocks])
        right += int(((trained_reader().chances(*padded([rows]))[0][0] > 0.5) == labels).sum())
        total += len(labels)
    assert right / total > 0.95


def test_extracts_the_article(spark):
    html = ("<html><body><nav><ul><li><a href=/>Home</a></li></ul></nav><article><h1>A title</h1><p>First  words &lt;here&gt;.</p>"
            "<p>More words follow here.</p></article><footer>&copy; nobody</footer></body></html>")
    rows = [(1, "u", html, 0), (1, "u", html, 0), (2, None, None, 0), (3, "v", "", 0)]
    got = sorted((r.page_id, r.text) for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect())
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    assert got == [(1, "A title\nFirst words <here>.\nMore words follow here.")] * 2 + [(2, ""), (3, "")]
