"""Articles inside themes' classes, stray angle brackets, and the most likely labels of a page."""

import itertools
import time

import numpy as np
import pytest

from sessionlake.llm.block_labels import features, train_block_labels
from sessionlake.llm.html_blocks import blocks
from sessionlake.llm.page_samples import labelled_pages


@pytest.fixture(scope="module")
def model():
    return train_block_labels(labelled_pages())


def _main(model, html):
    page = blocks(html)
    return [b.text for b, kept in zip(page, model.decode(features(page))) if kept]


ARTICLE = "<h1>A title</h1><p>The first paragraph of the text, which is long enough.</p><p>A second one follows here.</p>"
TEXTS = ["A title", "The first paragraph of the text, which is long enough.", "A second one follows here."]


@pytest.mark.parametrize("before, after", [
    ('<body class="header-fixed sidebar-open"><main>', "</main></body>"),
    ('<article class="post comments-enabled">', "</article>"),
    ('<html class="no-menu"><body class="sidebar comments"><article>', "</article></body></html>"),
    ('<div class="wrapper has-sidebar"><article>', "</article></div>"),
    ('<form action="/"><div class="menu"><main>', "</main></div></form>"),
])
def test_classes_of_the_whole_page_lose_no_article(model, before, after):
    menu, foot = "<nav><ul><li><a href='/'>Home</a></li></ul></nav>", "<footer><p>&copy; Someone</p></footer>"
    assert _main(model, before + ARTICLE + after) == TEXTS
    assert _main(model, before.replace("<main>", menu + "<main>") + ARTICLE + after + foot) == TEXTS


def test_comments_and_menus_still_go(model):
    html = f'<main>{ARTICLE}<section class="comments"><p>I liked it a lot.</p></section></main><div class="sidebar"><p>Read more.</p></div>'
    assert _main(model, html) == TEXTS


@pytest.mark.parametrize("piece", ["i <n ", "<a '", "<a ='<b ' ", '<a "<b" ', "don't <b ", "<p x=\"1\" <"])
def test_stray_brackets_take_linear_time(piece):
    begin = time.process_time()
    blocks(piece * (1_000_000 // len(piece)))
    assert time.process_time() - begin < 20


def test_stray_brackets_stay_text():
    assert [b.text for b in blocks("<p>if i <n and don't <b>stop</b></p><p title='a > b'>x</p>")] == ["if i <n and don't stop", "x"]


def test_labels_are_the_most_likely_of_all(model):
    rng = np.random.default_rng(2)
    for size in range(1, 9):
        rows = rng.normal(size=(size, len(model.weights)))
        own = rows @ model.weights

        def weight(labels):
            return sum(o for o, y in zip(own, labels) if y) + sum(model.change[a, b] for a, b in zip(labels, labels[1:]))

        best = max(itertools.product((0, 1), repeat=size), key=weight)
        assert [int(y) for y in model.decode(rows)] == list(best)
