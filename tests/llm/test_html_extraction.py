"""Tests for main-text extraction on hand-written synthetic pages and held-out layouts."""

import itertools

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.samples import assert_columns_preserved, prose, with_conflicting_columns
from twinsift.llm.html_extraction import (
    PageForest,
    default_extractor,
    train_extractor,
    with_main_text,
)
from twinsift.llm.html_layouts import generate_labelled_pages
from twinsift.llm.html_tree import PageTree

TITLE, ONE, TWO, THREE = (
    prose(seed, size, size) for seed, size in enumerate((6, 60, 45, 30))
)
NOISE = prose(7, 14, 14)
CHATTER = prose(8, 90, 90)
NAV_LINKS_HTML = "<ul>" + "<li><a href='/'>Home page</a>" * 5 + "</ul>"

LAYOUTS = {
    "semantic": f"""<!DOCTYPE html><html><head><title>{TITLE}</title><style>p {{}}</style></head><body>
        <header><h1><a href="/">Site</a></h1><p>{NOISE}</p><nav>{NAV_LINKS_HTML}</nav></header>
        <main><article><h1>{TITLE}</h1><p>{ONE}</p><aside><p>{NOISE}</p></aside><p>{TWO}</p><p>{THREE}</p></article>
        <section id="comments"><h2>Two answers</h2><article><p>{CHATTER}</p></article><p>{CHATTER}</p></section></main>
        <aside><h3>About</h3><p>{CHATTER}</p></aside><footer><p>{NOISE}</p></footer></body></html>""",
    "named": f"""<div id="cookieBanner"><p>{NOISE}</p><button>Fine</button></div><div class="top-menu">{NAV_LINKS_HTML}</div>
        <div class="wrap has-sidebar"><div class="post"><h1>{TITLE}</h1><div class="entry-content"><p>{ONE}
        <div class="ad-slot">{NOISE}</div><p>{TWO}<blockquote>{THREE}</blockquote></div>
        <div class="comment-list"><div class="comment"><b>Kim</b><p>{CHATTER}</div></div></div>
        <div class="sidebar"><p>{CHATTER}</p></div></div><div id="footer">{NOISE}</div>""",
    "unnamed": f"""<div class="a1">{NAV_LINKS_HTML}</div><div><div class="q"><h1>{TITLE}</h1><p>{ONE}</p><p>{TWO}</p>
        <div><a href="/buy">{NOISE}</a></div><p>{THREE}</p></div><div><h3>More</h3>{NAV_LINKS_HTML}</div></div>
        <form><p>{NOISE}</p><label>Mail</label><input></form><div>&copy; 2020 Site <a href="/">Terms</a></div>""",
    "table": f"""<table><tr><td>{NAV_LINKS_HTML}<td><h1>{TITLE}</h1><p>{ONE}<p>{TWO}<p>{THREE}</tr>
        <tr><td colspan=2><a href="/">Contact</a> | <a href="/">Imprint</a></table>""",
    "sections": f"""<nav>{NAV_LINKS_HTML}</nav><article><header><h1><a href="/">{TITLE}</a></h1></header>
        <section><p>{ONE}</section><section><p>{TWO}</section><section><p>{THREE}</section>
        <footer>{NOISE}</footer></article>""",
    "misleading names": f"""<div class="nav">{NAV_LINKS_HTML}</div><div class="layout-sidebar comments-open">
        <div class="post tag-news"><h1>{TITLE}</h1><p>{ONE}<p>{TWO}<p>{THREE}</div>
        <div class="sidebar-content"><p>{NOISE}</div></div><div class="footer-text">{NOISE}</div>""",
    "bare": f"<h1>{TITLE}</h1><p>{ONE}</p><script>let p = '<p>{NOISE}</p>'</script><p>{TWO}</p><p>{THREE}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_hand_written_page(layout):
    assert PageForest([LAYOUTS[layout]]).main_texts(default_extractor()) == [
        "\n\n".join([TITLE, ONE, TWO, THREE])
    ]


def test_precision_and_recall_on_held_out_layouts():
    pages, texts = zip(*generate_labelled_pages(range(10_000, 10_400)))
    actual, expected = (
        {
            (page, block)
            for page, text in enumerate(page_texts)
            for block in text.split("\n\n")
        }
        for page_texts in (PageForest(pages).main_texts(default_extractor()), texts)
    )
    assert len(actual & expected) > 0.97 * max(len(actual), len(expected))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<P>a &amp;lt; &#233;&nbsp;b<br>c<b>d</b>\n e<p>f</b>g</i>",
            ["a &lt; é b cd e", "fg"],
        ),
        (
            "1 < 2 <a title='x>y' href=/>link</a><!-- <p>no</p> --><hr>end<!-- open",
            ["1 < 2 link", "end"],
        ),
        (
            "<div>a<div hidden><p>b</div>c<span style='display: none'>d</span></div></div>e",
            ["a", "c", "e"],
        ),
        (
            "<svg/><svg><text>a</text></svg>b<textarea><p>c</textarea><select><option>d</select><script>e",
            ["b"],
        ),
        (f"&#{'0' * 5000}65; &#{'9' * 5000};<p class='cut", ["A �"]),
    ],
    ids=["references", "comments", "hidden", "controls", "cut off"],
)
def test_parses_text_blocks_from_malformed_html(html, blocks):
    assert [node.text for node in PageTree(html).nodes if node.text] == blocks


def test_decode_finds_optimal_consistent_labelling():
    forest = PageForest(["<div>a<p>bbb</p><ul><li>cc<li>d</ul></div>"])
    rng = np.random.default_rng(1)
    labellings = np.array(
        list(itertools.product([True], *[[False, True]] * (len(forest.parent) - 1)))
    )
    consistent = labellings[(labellings <= labellings[:, forest.parent]).all(axis=1)]
    for margins in rng.normal(size=(50, len(forest.parent))):
        assert (
            forest.decode(margins)
            == consistent[(consistent @ (margins * forest.chars)).argmax()]
        ).all()


def test_handles_edge_case_pages(spark):
    paragraphs = prose(1, 170_000, 50).split("\n")
    cases = {
        None: "",
        "": "",
        f"<nav>{NAV_LINKS_HTML}</nav><footer>{NOISE}</footer>": "",
        ONE: ONE,
        f"<article><p>{ONE}<p>All rights reserved.</article>": f"{ONE}\n\nAll rights reserved.",
        "<div>" * 5000 + f"<article><p>{ONE}": ONE,
        f"<nav>{NAV_LINKS_HTML}</nav><article><p>{'<p>'.join(paragraphs)}": "\n\n".join(
            paragraphs
        ),
    }
    pages = spark.createDataFrame(
        [(None, html) for html in cases] * 2, "page_id long, html string"
    )
    extracted = with_main_text(with_conflicting_columns(pages, "text"))
    assert_same_rows(extracted.select("html", "text"), [*cases.items()] * 2)
    assert_columns_preserved(extracted)
    assert with_main_text(pages.limit(0)).isEmpty()


def test_trains_extractor_on_custom_labels(spark):
    rows = [
        (
            f"<article><p>{prose(n, 30)}</p></article><footer>{prose(n, 9)}</footer>",
            prose(n, 9),
        )
        for n in range(60)
    ]
    train_df, test_df = (
        spark.createDataFrame(split, "html string, text string")
        for split in (rows[:50], rows[50:])
    )
    assert_same_rows(
        with_main_text(test_df, train_extractor(train_df, max_pages=40)), rows[50:]
    )
    with pytest.raises(ValueError, match="no labelled page"):
        train_extractor(train_df.limit(0))
