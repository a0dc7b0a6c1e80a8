"""Site templates go and articles stay, on made-up pages."""

from __future__ import annotations

import time

import pytest

from tillroll.llm import html_text

ROWS = "page_id bigint, url string, html string"


def _texts(spark, pages: list[str]) -> list[str]:
    rows = spark.createDataFrame([(i, f"http://a.example/{i}", page) for i, page in enumerate(pages)], ROWS)
    return [r["text"] for r in html_text.extract_text(rows).orderBy("page_id").collect()]


def test_page_under_six_urls_keeps_its_text(spark):
    page = "<body><div><div>Part one.</div><div>Part two.</div><p>End</p></div></body>"
    assert _texts(spark, [page] * 3 + [page + "<!-- seen -->"] * 3) == ["Part one.\nPart two.\nEnd"] * 6


def test_list_that_six_articles_use_stays(spark):
    pages = [f"<article><p>Question {i}?</p><ul><li>yes</li><li>no</li></ul><p>Answer {i}.</p></article>" for i in range(6)]
    assert _texts(spark, pages) == [f"Question {i}?\nyes\nno\nAnswer {i}." for i in range(6)]


def test_template_without_telltale_tag_or_class_goes(spark):
    page = ("<body><div>Our shop<ul><li>Home<li>News</ul></div><div><p>Story number {0} is about {0}.</p></div>"
            "<div><b>Call us</b></div></body>")
    assert _texts(spark, [page.format(i) for i in range(6)]) == [f"Story number {i} is about {i}." for i in range(6)]


@pytest.mark.parametrize("part", ['<a href="x>t ', "<b><p>x</i>", "<b><li>x", "<div>x", "<a ", "<td>x<tr>", "<!--"])
def test_broken_page_of_a_megabyte_is_read_quickly(part):
    start = time.monotonic()
    html_text.main_text("<p>text</p>" + part * (1_000_000 // len(part)))
    assert time.monotonic() - start < 20
