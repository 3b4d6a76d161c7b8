"""Tests for main text extraction. Pages not taken from the sample dataset are synthetic."""

import re
import time
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmill.llm.main_text import Label, extract_main_text, propagate_labels, main_text
from starmill.llm.queries import page_main_texts
from tests.support.compare import collect_sorted_rows

PROSE = (
    "The keeper of the light rowed to the island in the morning, and it was not until dusk that he came back. "
    * 2
)
PROSE = PROSE.strip()
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/shop">Shop</a></ul>'
KEYWORDS = "cheap boats oars sails ropes anchors buoys lanterns compasses charts nets hooks paddles masts"
FRAGMENTS = [
    *"<>/=\"' &#;a\n",
    "<p",
    "</p>",
    "<!--",
    "<article>",
    "<b class=ad>",
    "<script>",
    "</b>",
]


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            f"{MENU}<p>Log in<h1>Sea</h1><p>{PROSE}<p>Yes.<p>{PROSE}<p>{KEYWORDS}<p>Top",
            ["Sea", PROSE, "Yes.", PROSE],
        ),
        (
            f"{MENU}<div><p>{PROSE}<p>{KEYWORDS}<p>End.</div><div>Imprint</div><p>© Island",
            [PROSE, KEYWORDS, "End."],
        ),
        (
            f"<p>{PROSE}</p><div id=comments><article><p>{PROSE} Nice!</article></div>",
            [PROSE],
        ),
        (
            f'<div class="cookie-notice">{PROSE}</div><article>Short</article><div>Other</div>',
            ["Short"],
        ),
        (
            f"<header>Site</header><article><header><h1>Own</h1></header>{MENU}<p>a | b</article>",
            ["Own", "a | b"],
        ),
        (
            f"<main><p>One<aside>{PROSE}</aside><form><p>Mail</form><p hidden>No<p>Two</main>",
            ["One", "Two"],
        ),
        (
            f'<div class="wrap has-sidebar"><p>{PROSE}</div><div role="navigation">{PROSE}</div>',
            [PROSE],
        ),
        (
            f"<article>Teaser</article>{MENU}<div><p>{PROSE}<p>{PROSE}<p>{PROSE}</div>",
            [PROSE] * 3,
        ),
        (
            "<article>a &amp;lt; b&nbsp;&#x263A; \n\t<b>c</b>d</article>",
            ["a &lt; b ☺ cd"],
        ),
        ("<article>d<br>e<br> <br>f < g</article>", ["d e", "f < g"]),
        (
            '<article>a<script>"</p><p>"</script><!-- <p>no --><style>p{}</style>b</article>',
            ["ab"],
        ),
        (
            '<article><p title="a > b">Read <button>Like</button>on <img src=x>now',
            ["Read on now"],
        ),
        ('<article><p>Cut <a href="', ["Cut"]),
        (
            f"{MENU}<p>{'Смотритель маяка приплыл утром. ' * 8}",
            [("Смотритель маяка приплыл утром. " * 8).strip()],
        ),
        (
            f"<form><nav>{PROSE}</nav><h1>Title</h1><p>{PROSE}<div id=cookieBar>{PROSE}</div></form>",
            ["Title", PROSE],
        ),
        (
            f'<div class="content-sidebar"><article>Short</article><div class=sidebar>{PROSE}</div></div>',
            ["Short"],
        ),
        (f"<header><h1>Site</h1></header>{MENU}", []),
    ],
)
def test_extracts_only_article_text(html, blocks):
    assert main_text(html) == "\n\n".join(blocks)


@pytest.mark.parametrize(
    "html, blocks",
    [
        (f"<article>Teaser</article><div><p>{PROSE}</div>", [PROSE]),
        (
            f"<div id=content>{f'<p>{PROSE}' * 14}</div>{MENU}{f'<article>{PROSE[:150]}</article>' * 10}",
            [PROSE] * 14,
        ),
        (
            f"<article><p>{PROSE}</article>{MENU}<div><p>{PROSE} More.</div>",
            [PROSE, f"{PROSE} More."],
        ),
        (
            f"<article><h1>Sea</h1><p>Grey waves</article>{MENU}<div><p>{PROSE}</div>",
            ["Sea", "Grey waves", PROSE],
        ),
    ],
    ids=["teaser", "many teasers", "continued outside", "short article"],
)
def test_keeps_prose_outside_content_region(html, blocks):
    assert main_text(html) == "\n\n".join(blocks)


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            f"<main><p>Log in<h1>Sea</h1><p>{PROSE}<p>{KEYWORDS}<p>Top</main>",
            ["Sea", PROSE],
        ),
        (
            f"<main><div><p>{PROSE}<p>End.</div><div>{KEYWORDS}</div><div>Imprint</div></main>",
            [PROSE, "End."],
        ),
        (
            f'<article><p>{PROSE}<p>Next: <a href="/b">Boats</a><p>Top<p>© Island</article>',
            [PROSE],
        ),
    ],
    ids=["loose in main", "boxed in main", "in an article"],
)
def test_removes_unmarked_boilerplate_inside_content_region(html, blocks):
    assert main_text(html) == "\n\n".join(blocks)


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            f"<article><p>{PROSE}<div class=ad>Buy</div><table><tr><td>1<td>2</table></article>",
            [PROSE, "1", "2"],
        ),
        (
            f"<main><p>{PROSE}<pre>{KEYWORDS}</pre><p>{PROSE}</main>",
            [PROSE, KEYWORDS, PROSE],
        ),
        (
            f'<article><p>{PROSE} <a href="/b">{PROSE}</a></article>',
            [f"{PROSE} {PROSE}"],
        ),
    ],
    ids=["table after an advert", "list amid prose", "prose with links"],
)
def test_keeps_ambiguous_blocks_inside_content_region(html, blocks):
    assert main_text(html) == "\n\n".join(blocks)


@pytest.mark.parametrize(
    "given_labels, decided",
    [
        ("GSG", "GGG"),
        ("GSB", "GBB"),
        ("SG", "BG"),
        ("BNG", "BGG"),
        ("BNB", "BBB"),
        ("BSNSG", "BBGGG"),
        ("", ""),
    ],
)
def test_propagates_neighbor_labels_to_ambiguous_blocks(given_labels, decided):
    label_by_initial = {label.name[0]: label for label in Label}
    assert propagate_labels([label_by_initial[letter] for letter in given_labels]) == [
        label_by_initial[letter] for letter in decided
    ]


@settings(deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    assert all(
        block == " ".join(block.split())
        for block in main_text("".join(fragments)).split("\n\n")
    )


@pytest.mark.parametrize(
    "unit",
    [
        "<div>",
        "<b></i>",
        "<a x='",
        "<!--",
        "<",
        "<a ",
        "&#" + "9" * 5000,
        "<b><p>x</b>",
    ],
)
def test_parses_pathological_markup_in_linear_time(unit):
    start_time = time.process_time()
    main_text(unit * (300_000 // len(unit)))
    assert time.process_time() - start_time < 5


def test_handles_edge_case_rows(spark):
    long_page = f"<p>{PROSE}" * 10_000
    rows = [
        (1, None, "x", 0),
        (2, "", "x", 0),
        (None, long_page, None, 0),
        *[(3, "<article>😀</article>", "x", 0)] * 2,
    ]
    pages = spark.createDataFrame(
        rows, "page_id long, html string, text string, n_chars int"
    )
    long_text = "\n\n".join([PROSE] * 10_000)
    expected = [
        (None, long_text, len(long_text)),
        (1, "", 0),
        (2, "", 0),
        (3, "😀", 1),
        (3, "😀", 1),
    ]
    assert (
        collect_sorted_rows(extract_main_text(pages), "page_id", "text", "n_chars")
        == expected
    )
    assert extract_main_text(pages.limit(0)).collect() == []


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir, sample):
    def extract_article(html):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", html)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<.*?>", " ", block)).split())
                    for block in blocks
                ),
            )
        )

    expected = {
        page["page_id"]: extract_article(page["html"]) for page in sample("pages")
    }
    assert (
        dict(collect_sorted_rows(page_main_texts(spark, sample_dir), "page_id", "text"))
        == expected
    )
