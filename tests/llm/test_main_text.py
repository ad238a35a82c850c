"""Main text extraction on small made-up pages."""

from __future__ import annotations

import random

import pytest

from plaudit.llm.main_text import extract_main_text, shared_lines, text_lines


def test_shared_lines_are_a_longest_common_subsequence():
    draw = random.Random(3)
    for _ in range(400):
        a, b = (draw.choices("abcd", k=draw.randint(0, 9)) for _ in range(2))
        size = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                size[i + 1][j + 1] = size[i][j] + 1 if x == y else max(size[i][j + 1], size[i + 1][j])
        found = [a[i] for i in sorted(shared_lines(a, b))]
        rest = iter(b)
        assert len(found) == size[-1][-1] and all(line in rest for line in found)


def test_article_without_its_surroundings():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header>
    <nav><ul><li><a href="/">Home</a></ul></nav><div class="ad box">Buy<div>now</div></div><!-- <p>x -->
    <article><h1>One &amp; two</h1><p><b>First</b>  line<br>goes\n on &#233;.<p>a < b, 3>2</p>
    <div id='comments'><p>Nice!</p></div><form><p>Mail</p></form></article>
    <aside>More</aside><footer>&copy; me"""
    assert [text for _, text in text_lines(page)] == ["One & two", "First line goes on é.", "a < b, 3>2"]
    assert text_lines("") == [] and text_lines("<p") == [] and text_lines("just text") == [(0, "just text")]


STORY = "<h1>Tin cups</h1><p>They last for years and years.<p>Wash them by hand, and never in the machine."


@pytest.mark.parametrize(
    "page",
    [
        f'<div class="content-sidebar-wrap"><article>{STORY}</article></div><div class="sidebar">More</div>',
        f'<div class="has-sidebar"><main>{STORY}</main></div>',
        f'<article class="post tag-banner">{STORY}</article><div class=comments><p>{"Nice! " * 9}</div>',
        f'<article><p class="notice">Ad{STORY}</article>',
        f'<article><ul><li class="share">Share<ul><li>Mail<li>Print</ul><li></ul>{STORY}</article>',
        f'<article><table><tr><td class=ad>Buy<table><tr><td>now</table><tr><td></table>{STORY}</article>',
    ],
)
def test_articles_survive_misleading_names_and_missing_end_tags(page):
    expected = ["Tin cups", "They last for years and years.", "Wash them by hand, and never in the machine."]
    assert [text for _, text in text_lines(page)] == expected


def test_long_comments_stay_out():
    page = f'<article><h1>Cups</h1><div>Short but true, says the owner.</div></article><div id=comments>{"<article><p>Nice</p></article>" * 40}</div>'
    assert [text for _, text in text_lines(page)] == ["Cups", "Short but true, says the owner."]


def test_differencing_removes_the_template(spark):
    def page(i: int) -> str:
        body = "".join(f"<div>Story {i} sentence {j} is only here, at length.</div>" for j in range(3))
        return f"<body><div>Welcome to us</div>{body}<div>Call 555</div></body>"

    rows = [(i, f"http://h.example/{i % 3}/{i}", page(i), "x") for i in range(12)]
    rows += [(20, "http://h.example/9/20", page(20), "x"), (21, "http://h.example/9/20?a=1", page(20), "x")]
    rows += [(30, None, None, "x"), (31, "http://alone.example/", "<p>Only</p>", "x"), (32, "::", "", "x")]
    rows.append(rows[-2])
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = extract_main_text(pages.repartition(1)).collect()
    assert len(found) == len(rows)
    texts = {row.page_id: row.text for row in found}
    for i in range(1, 11):
        assert texts[i] == "\n\n".join(f"Story {i} sentence {j} is only here, at length." for j in range(3))
    assert "Story 20 sentence 2" in texts[20] and "Story 20 sentence 2" in texts[21]
    assert (texts[30], texts[31], texts[32]) == ("", "Only", "")
    assert all(row.n_chars == len(row.text) for row in found)
    assert extract_main_text(pages.where("false")).count() == 0
