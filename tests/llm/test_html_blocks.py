"""Main text of pages with awkward layouts or broken markup. All pages are made up for the tests."""

from __future__ import annotations

import itertools
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from amaka.llm import html_text

TEXT = "The river rose over night and by noon the lower market stood under water again."
MORE = "Traders carried their goods up the hill where the school had opened its doors."
MENU = "<nav><a href=/>Home</a></nav>"


@pytest.mark.parametrize(
    ("page", "kept"),
    [
        (f"{MENU}<article><h1><a href=x>Flood</a></h1><p>{TEXT}</p></article>", ["Flood", TEXT]),
        (f"<article><p>{TEXT}</p><p><a href=x>See the map</a></p><p>{MORE}</p></article>", [TEXT, "See the map", MORE]),
        (f"<article><p>{TEXT}</p><ul><li><a>Hill<li><a>Dam</ul><p>{MORE}</p></article>", [TEXT, "Hill", "Dam", MORE]),
        (f'<article><div class="entry-header"><h1>Flood</h1></div><p>{TEXT}</p></article>', ["Flood", TEXT]),
        (f'<div class="post has-comments"><h1>Flood</h1><p>{TEXT}</p></div>', ["Flood", TEXT]),
        (f'<form id="page">{MENU}<h1>Flood</h1><p>{TEXT}</p><p>{MORE}</p></form>', ["Flood", TEXT, MORE]),
        (f'<div class="search widget"><h1>Flood</h1><p>{TEXT}</p></div>', ["Flood", TEXT]),
        (f'<div data-id="footer"><p title="a > b">{TEXT}</p></div>', [TEXT]),
        (f"<article><p>{TEXT}</p><svg/><p>{MORE}</p></article><p <b", [TEXT, MORE]),
        (f'<article><h1>Flood</h1><p>{TEXT}</p></article><div class="comments"><article><p>{MORE}</p><p>{MORE}</p><p>{MORE}</p></article></div>', ["Flood", TEXT]),
        (f'<article><h1>Flood</h1><p>{TEXT}</p><div class="newsletter"><p>{MORE}</p></div></article>', ["Flood", TEXT]),
        (f"<article><h1>Flood</h1><p>{TEXT}</p><form><p>{MORE}</p></form></article><aside><p>{MORE}</p></aside>", ["Flood", TEXT]),
    ],
)
def test_layouts(page, kept):
    assert html_text.main_text(page) == "\n".join(kept)


def test_tree_keeps_all_running_text_of_articles_and_nothing_of_furniture():
    """Over a grid of all features, so that no neighbours can turn the verdict."""
    flags, words, density = (0, 1), (1, 4, 12, 35, 400), (0.0, 0.3, 1.0)
    grid = np.array(list(itertools.product((-1, 1), flags, flags, words, density, (0, *words), density, (0, *words), density)), float)
    main = html_text.classify(html_text.block_tree(), grid)
    assert not main[grid[:, 0] == -1].any()
    assert main[(grid[:, 0] == 1) & (grid[:, 4] < 0.5)].all()


@pytest.mark.parametrize("part", ['<a "', '<a ="', '<a =">"', "<div>", '<div class="ad">x', "<script ", "<script></script ", "<!--", "<!", "</", "<p class=", "<"])
def test_broken_pages_take_one_pass(part):
    start = time.perf_counter()
    html_text.main_text(part * (3_000_000 // len(part)) + "</b></i></section>" * 1000)
    assert time.perf_counter() - start < 30  # a scan that goes back takes hours


def test_odd_tables(spark):
    rows = [(1, "u", f"<p>{TEXT}</p>", "a"), (1, "u", f"<p>{TEXT}</p>", "b"), (None, None, None, "c"), (2, "v", f"<p>{TEXT * 20_000}</p>", "d")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = html_text.extract(pages)
    assert got.columns == ["page_id", "url", "text"]
    assert sorted((r.page_id or 0, r.n) for r in got.select("page_id", F.length("text").alias("n")).collect()) == [
        (0, 0), (1, len(TEXT)), (1, len(TEXT)), (2, 20_000 * len(TEXT)),
    ]
    assert html_text.extract(pages.limit(0)).count() == 0
