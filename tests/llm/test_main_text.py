"""Tests for main text extraction. All pages are synthetic."""

import html
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm.main_text import find_dense_spans, with_main_text
from starmart.llm.queries import page_texts
from starmart.sources.frames import create_dataframe
from tests.llm.corpus import prose, with_conflicting_columns

TITLE = "A title"
PARAGRAPHS = [prose(1, 60), "Short.", prose(2, 40), "The end."]
ARTICLE = "\n".join([TITLE, *PARAGRAPHS])
BLOCKS = [f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS]
BODY = f"<h1>{TITLE}</h1>{''.join(BLOCKS)}"
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6)) + "</ul>"
)
NOTE = f"<p>{prose(3, 25)}</p>"
LONG_NOTE = f"<p>{prose(4, 200)}</p>"
LEAD_AND_BODY = "<div class=lead>{}{}</div><div class=body>{}{}</div>".format(*BLOCKS)
SHORT_LINES = "<h2>Parts</h2><ul><li>Rope<li>Sail<li>Mast</ul>"


def insert_into_body(fragment):
    return BODY.replace(BLOCKS[2], fragment + BLOCKS[2])


PAGES = {
    "semantic tags": (
        f"<title>Site</title><style>p{{}}</style><script>a='</p><p>x'</script><header><h1>Site</h1>"
        f"{NOTE}</header><nav>{MENU}</nav><main><article><header><h1>{TITLE}</h1></header>"
        f"{''.join(BLOCKS)}<footer>{NOTE}</footer></article><section><article>{LONG_NOTE}</article>"
        f"</section></main><aside>{LONG_NOTE}</aside><form>{NOTE}</form><footer>{NOTE}</footer>",
        ARTICLE,
    ),
    "telling names": (
        f'<div class="cookieBar">{NOTE}</div><div class="post has-comments">{BODY}'
        f'<div id="comments">{LONG_NOTE * 9}</div></div><div class="side-widget">{LONG_NOTE}</div>',
        ARTICLE,
    ),
    "no hints at all": (
        f"<div>{MENU}</div><div>{prose(5, 20)}</div><div><div>{BODY}</div><div>{NOTE}{MENU}</div>"
        f"</div><div><div>{NOTE}</div><div>{LONG_NOTE}</div></div><div>{prose(6, 9)}</div>",
        ARTICLE,
    ),
    "table layout": (
        f"<table><tr><td>{MENU}<td>{BODY}<td>{NOTE}</tr><tr><td>{prose(7, 9)}</table>",
        ARTICLE,
    ),
    "loose notices": (f"<body>{NOTE}<div>{BODY}</div>{NOTE}</body>", ARTICLE),
    "notices beside an article": (
        f"<main>{NOTE}<article>{BODY}</article>{NOTE}</main>",
        ARTICLE,
    ),
    "nested articles": (
        f"<article>{BODY}<article>{LONG_NOTE}</article></article>",
        ARTICLE,
    ),
    "title in its own box": (
        f'<div>{NOTE}</div><div><div class="a"><h1>{TITLE}</h1></div>'
        f"<div>{''.join(BLOCKS)}</div></div>",
        ARTICLE,
    ),
    "sections": (
        f"<div><h1>{TITLE}</h1>{BLOCKS[0]}<section>{BLOCKS[1]}{BLOCKS[2]}</section>"
        f"<section>{BLOCKS[3]}</section></div><div>{NOTE}</div>",
        ARTICLE,
    ),
    "paragraphs as boxes": (
        f"<div>{BODY.replace('p>', 'div>')}</div><div>{NOTE}</div>",
        ARTICLE,
    ),
    "wrapped paragraphs": (
        f"<div><h1>{TITLE}</h1>"
        + "".join(
            f"<div class=c{index}>{block}</div>" for index, block in enumerate(BLOCKS)
        )
        + f"</div><div>{NOTE}</div>",
        ARTICLE,
    ),
    "continued in a like box": (
        f"<div class=x>{insert_into_body(f'</div><div class=y>{NOTE}</div><div class=x>')}</div>",
        ARTICLE,
    ),
    "lead and body in boxes": (
        f"<div><h1>{TITLE}</h1>{LEAD_AND_BODY}</div><div>{NOTE}</div>",
        ARTICLE,
    ),
    "title, lead and body in boxes": (
        f"<div><div class=a><h1>{TITLE}</h1></div>{LEAD_AND_BODY}<div class=ad>{NOTE}</div></div>"
        f"<div>{NOTE}</div>",
        ARTICLE,
    ),
    "a body far longer than its lead": (
        f"<div><h1>{TITLE}</h1><div class=lead>{''.join(BLOCKS)}</div>"
        f"<div class=body>{LONG_NOTE * 5}</div></div><div>{NOTE}</div>",
        "\n".join([ARTICLE, *[prose(4, 200)] * 5]),
    ),
    "a box of short lines": (
        f"<div><h1>{TITLE}</h1>{LEAD_AND_BODY}<div class=facts>{SHORT_LINES}</div></div>",
        f"{ARTICLE}\nParts\nRope\nSail\nMast",
    ),
    "short opening lines": (
        f"<body>Welcome<div>{SHORT_LINES}{''.join(BLOCKS)}</div></body>",
        "\n".join(["Parts", "Rope", "Sail", "Mast", *PARAGRAPHS]),
    ),
    "an article under the site's name": (
        f"<div><h1>Site</h1><article>{BODY}</article><div>{NOTE * 2}</div></div>",
        ARTICLE,
    ),
    "linked title": (
        f"<article>{BODY.replace(TITLE, f'<a href=/>{TITLE}</a>')}",
        ARTICLE,
    ),
    "an advert inside": (
        f"<div>{insert_into_body(f'<div class=ad>{NOTE}</div>')}</div>",
        ARTICLE,
    ),
    "a link list inside": (
        f"<div>{insert_into_body(MENU)}</div><div>{NOTE}</div>",
        ARTICLE,
    ),
    "wrapped in a form": (
        f'<form><div class="sidebar-layout">{BODY}</div></form>',
        ARTICLE,
    ),
    "a misleading name": (
        f'<div class="comments-open">{BODY}</div><div class="comments">{LONG_NOTE}</div>',
        ARTICLE,
    ),
    "inline markup": (
        "<P>Fish &amp;\n <b>ch</b>ips&#33;&nbsp; &lt;p&gt; <a href=/x>and</a> more<!-- <p>no -->"
        "<br>Next<ul><li>One<li>Two</ul><table><tr><td>Cell</td></tr></table><p hidden>Unseen",
        "Fish & chips! <p> and more\nNext\nOne\nTwo\nCell",
    ),
    "equal stretches": ("<div><p>one<p>two</div><div><p>six<p>ten</div>", "one\ntwo"),
    "tiny article": (f"<div>{NOTE}</div><article><h1>A</h1><p>B</article>", "A\nB"),
    "very long": (f"<div>{NOTE * 5_000}</div>", "\n".join([prose(3, 25)] * 5_000)),
    "very deep": ("<div>" * 5_000 + "text" + "</span>" * 5_000, "text"),
    "broken": ("</div><![if x]><![?]><p>Left <i>open<script>if (a", "Left open"),
    "plain text": ("just  words", "just words"),
    "no article": (f"<div>{MENU}</div><div class=ad>{NOTE}</div><footer>{NOTE}", ""),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [(name, page) for name, (page, _) in PAGES.items()] * 2
    pages = with_conflicting_columns(
        create_dataframe(spark, rows, "name string, html string")
    )
    return with_main_text(pages.withColumn("text", F.lit(0))).collect()


@pytest.mark.parametrize("name", PAGES)
def test_extracts_article_text(extracted, name):
    assert [row.text for row in extracted if row.name == name] == [PAGES[name][1]] * 2


def test_dense_span_starts_at_threshold_and_ends_at_window_sized_gap():
    lengths = np.array([2, 0, 0, 3, 9, 0, 0, 1, 0, 0, 0, 4, 0, 0, 0, 7, 7])
    assert find_dense_spans(lengths, 3, surge_length=10) == [slice(3, 8), slice(15, 17)]


def test_empty_input_returns_no_rows(spark):
    assert with_main_text(create_dataframe(spark, [], "html string")).collect() == []


@pytest.mark.parametrize(("hints", "accuracy"), [(True, 1.0), (False, 0.97)])
def test_extraction_accuracy_on_sample_pages(spark, sample_source, hints, accuracy):
    def extract_article(page):
        blocks = re.split(
            "<p>|<br>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = spark.read.parquet(f"{sample_source}/pages.parquet")
    expected = {row.page_id: extract_article(row.html) for row in pages.collect()}
    if not hints:
        generic_html = F.regexp_replace(
            "html", '(</?)(?:nav|article|footer|div class="ad")>', "$1div>"
        )
        pages = pages.withColumn("html", generic_html)
    actual = page_texts(spark, {"pages": pages}).collect()
    assert all(row.n_chars == len(row.text) for row in actual)
    assert sum(row.text == expected[row.page_id] for row in actual) >= accuracy * len(
        expected
    )
